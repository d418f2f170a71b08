"""Jobs that keep stored tables complete and current; each can be run again on the same target folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import INDICATOR_TYPES
from tidemark.operators import feature_store, gaps
from tidemark.operators import warehouse as wh
from tidemark.plans.common import Inputs, read_back
from tidemark.plans.warehouse import append_closed_candles, full_history_frame
from tidemark.sources import messages as msg

CANDLE = "symbol_id long, interval_id long, open_time timestamp, close_time timestamp, open_price decimal(20,10), high_price decimal(20,10), low_price decimal(20,10), close_price decimal(20,10), volume decimal(38,18)"


def feature_store_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rule values added or changed since the stored indicator and rule-value tables were last brought up to date.

    ``folder`` holds both tables and the candles appended so far.  On first use they
    are built from the stored candles; then new closed candles are appended and the
    series they belong to are refreshed.  A second run on the folder returns no rows.
    """
    inp = Inputs(spark, root)
    folder = folder or inp.folder("feature_store")
    if not wh.is_folder(spark, f"{folder}/fact_indicator"):
        feature_store.refresh(spark, inp.kline_bar, inp.rules, folder, report=False)
    append_closed_candles(inp, inp.kline_update, f"{folder}/kline_appended")
    history = wh.full_history(inp.kline_bar, feature_store.stored(spark, f"{folder}/kline_appended", CANDLE))
    return feature_store.refresh(spark, history, inp.rules, folder)


def candle_gap_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every missing candle of every series, rebuilt where finer candles cover it.

    Under ``folder``, rebuilt candles are appended to ``kline_rebuilt``, and the rest
    replaces the request list ``kline_request``.  Rebuilt candles count as present in
    later runs, which append nothing and return only what is still missing.
    """
    inp = Inputs(spark, root)
    folder = folder or inp.folder("gap_repair")
    store = f"{folder}/kline_rebuilt"
    history = wh.full_history(full_history_frame(inp), feature_store.stored(spark, store, CANDLE))
    found = gaps.repaired_candles(history, inp.bar_interval).checkpoint()
    names = [c.split()[0] for c in CANDLE.split(", ")]
    wh.idempotent_append(spark, found.where("status = 'REBUILT'").select(*names), store, wh.CANDLE_KEY, range_col="open_time")
    found.where("status = 'MISSING'").select(*wh.CANDLE_KEY).write.mode("overwrite").parquet(f"{folder}/kline_request")
    return found.drop("close_time")


def dim_upsert_names(spark: SparkSession, root: str) -> DataFrame:
    """Interval and indicator-type dimensions, extended with names seen in messages and rules; existing ids stay."""
    inp = Inputs(spark, root)
    types = spark.createDataFrame(list(enumerate(INDICATOR_TYPES, 1)), "id long, name string")
    seen = {"interval": (inp.bar_interval.select(F.col("interval_id").cast("long").alias("id"), F.col("interval_name").alias("name")),
                         msg.interval_candidates(inp.kline_update)),
            "indicator_type": (types, inp.metric_rule.where("indicator_name <> ''").select(F.col("indicator_name").alias("name")))}
    folder, parts = inp.folder("dim_names"), []
    for dimension, (known, names) in seen.items():
        out = wh.dim_upsert(known, names, "id", "name")
        out.write.mode("overwrite").parquet(f"{folder}/{dimension}")
        parts.append(read_back(spark, f"{folder}/{dimension}", out, [F.lit(dimension).alias("dimension"), "id", "name", "is_new"]))
    return parts[0].unionByName(parts[1])
