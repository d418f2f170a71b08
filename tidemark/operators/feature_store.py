"""Stored indicators and rule values, kept up to date as candles arrive.

Both tables are partitioned by series.  A series is stale when a candle has no
stored PRICE row or another close.  Smoothed indicators depend on all earlier
candles, so a stale series is computed anew and its partitions are replaced;
other series are neither read whole nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import SERIES
from tidemark.operators import indicators as ind
from tidemark.operators import warehouse as wh
from tidemark.operators.metrics import Rule, evaluate_rules

FACTS = "symbol_id long, interval_id long, type_id int, type_name string, timestamp timestamp, value double"
VALUES = "symbol_id long, interval_id long, calculating_at timestamp, metric_id long, metric_value decimal(8,4)"
STALE = "symbol_id long, interval_id long"
CHANGES = "symbol_id long, interval_id long, calculating_at timestamp, metric_id long, old_value decimal(8,4), new_value decimal(8,4), change string"
VALUE_KEY = ["symbol_id", "interval_id", "calculating_at", "metric_id"]


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty before its first write."""
    if not wh.is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_series(rows: DataFrame, path: str, overwrite: str = "dynamic") -> None:
    """Write ``rows``, each series of which lies in few tasks, in place of what their series (``static``: all series) held."""
    with wh.files_open_together(rows.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("interval_id", "symbol_id").parquet(path)


def replace_series(rows: DataFrame, path: str) -> None:
    """Write ``rows`` in place of what their series held; one task writes a series."""
    write_series(rows.repartition(*SERIES), path)


def stale_series(bars: DataFrame, facts: DataFrame) -> DataFrame:
    """Series with a candle that the stored indicators lack or hold with another close."""
    price = facts.where(F.col("type_name") == "PRICE").select(*SERIES, F.col("timestamp").alias("close_time"), F.col("value").alias("close"))
    now = bars.select(*SERIES, "close_time", F.col("close_price").cast("double").alias("close"))
    return now.join(price, [*SERIES, "close_time", "close"], "left_anti").select(*SERIES).distinct()


def rule_values(facts: DataFrame, bars: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every rule on every bar, from stored indicators."""
    wide = ind.features_from_facts(facts, bars).withColumn("open_time", F.col("close_time"))
    return evaluate_rules(wide, rules)


def refresh(spark: SparkSession, bars: DataFrame, rules: list[Rule], folder: str, report: bool = True) -> DataFrame | None:
    """Bring both tables under ``folder`` to the state of ``bars``; returns the rule values added or changed.

    Without ``report`` the changes are not looked for.  The stale series are noted
    in the folder until both tables hold them, so the next run does them again if
    this one fails.  Rules are evaluated from the stored indicators, and their values
    are written beside the table first, to be compared with those it holds.
    """
    facts_path, values_path, new_path, noted = (f"{folder}/{t}" for t in ("fact_indicator", "fact_metric_value", "fact_metric_value_new", "stale_series"))
    found = stale_series(bars, stored(spark, facts_path, FACTS)).union(stored(spark, noted, STALE)).distinct().checkpoint()
    if found.isEmpty():
        return spark.createDataFrame([], CHANGES) if report else None
    found.write.mode("overwrite").parquet(noted)
    stale = stored(spark, noted, STALE)  # a file's size is known, so joins can broadcast it
    redo = bars.join(stale, list(SERIES), "left_semi")
    write_series(ind.indicator_facts(ind.indicator_frame(redo)), facts_path)
    facts = stored(spark, facts_path, FACTS).join(stale, list(SERIES), "left_semi")
    write_series(rule_values(facts, redo, rules), new_path, "static")
    new, changes = stored(spark, new_path, VALUES), None
    if report:
        old = stored(spark, values_path, VALUES).join(stale, list(SERIES), "left_semi").withColumnRenamed("metric_value", "old_value")
        changes = (new.withColumnRenamed("metric_value", "new_value").join(old, VALUE_KEY, "left")
                   .where(~F.col("new_value").eqNullSafe(F.col("old_value")))
                   .select(*VALUE_KEY, "old_value", "new_value", F.when(F.col("old_value").isNull(), "ADDED").otherwise("CHANGED").alias("change"))).checkpoint()
    write_series(new, values_path)
    spark.createDataFrame([], STALE).write.mode("overwrite").parquet(noted)
    return changes
