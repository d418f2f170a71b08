"""Live trading signals from the stream of candle messages, and what a restart leaves unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import INDICATOR_TYPES
from tidemark.functions.columns import SERIES
from tidemark.operators import metrics as mt
from tidemark.operators import signals as sg
from tidemark.operators import warehouse as wh
from tidemark.operators.feature_store import replace_series
from tidemark.operators.indicators import indicator_frame
from tidemark.plans.common import Inputs
from tidemark.sources import messages as msg
from tidemark.streaming import jobs

SIGNALS = ("symbol_id long, interval_id long, signal_time timestamp, signal_type string, guard_reason string, buy_score double, "
           "sell_score double, entry_price double, take_profit_price double, stop_loss_price double, market_bias string")
COLUMNS = [c.split()[0] for c in SIGNALS.split(", ")]


def series_signals(history: DataFrame, new: DataFrame, rules_df: DataFrame, rules: list[mt.Rule]) -> DataFrame:
    """Signals of the candles ``new``, from indicators and rules over ``history``; no row where no rule applies."""
    wide = indicator_frame(history).checkpoint()  # read for the rules and again for the prices
    times = new.select(*SERIES, F.col("close_time").alias("calculating_at")).distinct()
    values = mt.evaluate_rules(wide, rules).join(times, [*SERIES, "calculating_at"], "left_semi")
    return sg.signal_generate(sg.side_scores(values, rules_df, rules), wide).select(*COLUMNS)


def update_signals(decoded: DataFrame, batch_id: int, inp: Inputs, folder: str) -> DataFrame | None:
    """Take a micro-batch's closed candles into ``folder`` and compute the signals of their series anew.

    Returns these series, or None where the batch adds no candle.
    """
    spark, candles = decoded.sparkSession, f"{folder}/kline_streamed"
    closed = decoded.where("closed").select(*jobs.RECEIVED.fieldNames())
    fresh = wh.new_rows(msg.earliest(closed, *wh.CANDLE_KEY).checkpoint(), inp.kline_bar, wh.CANDLE_KEY, range_col="open_time").checkpoint()
    jobs.write_batch(fresh, candles, batch_id)
    if fresh.isEmpty():
        return None
    touched = fresh.select(*SERIES).distinct()
    added = jobs.ingested_candles(spark, candles).join(touched, list(SERIES), "left_semi")
    stored = inp.kline_bar.join(touched, list(SERIES), "left_semi")
    replace_series(series_signals(wh.full_history(stored, added), added, inp.metric_rule, inp.rules), f"{folder}/signals")
    return touched


def signal_stream(stream: DataFrame, inp: Inputs, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One signal for each closed candle that the stream adds to the stored ones, kept in ``folder``/signals.

    The state that outlives a restart is the table of candles received so far.  A
    micro-batch touches only series with new candles: their signals are computed over
    the whole history and replace the stored ones, so a late candle corrects later
    signals and a repeated batch changes nothing.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        update_signals(msg.decode_messages(msg.classify_messages(df, inp.market_symbol, inp.bar_interval)), batch_id, inp, folder)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def stored_signals(spark: SparkSession, folder: str) -> DataFrame:
    if not wh.is_folder(spark, f"{folder}/signals"):
        return spark.createDataFrame([], SIGNALS)
    return spark.read.schema(SIGNALS).parquet(f"{folder}/signals").select(*COLUMNS)


def stream_signals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Signals for all candles that only the stream carries; with a ``folder``, a later call goes on where the last one ended."""
    inp = Inputs(spark, root)
    folder = folder or inp.folder("stream_signals")
    jobs.run_to_end(signal_stream(jobs.landed_stream(spark, root, "kline_update.parquet", jobs.MESSAGES), inp, folder, f"{folder}/_checkpoint"))
    return stored_signals(spark, folder)


def indicator_stream_restart(spark: SparkSession, root: str, stop_after: int = 1, batches: int = 4) -> DataFrame:
    """Indicators of one unbroken stream beside those of a stream stopped after micro-batch ``stop_after`` and restarted.

    The candle history is landed in ``batches`` slices of time, one micro-batch each.
    The second stream finds slices up to ``stop_after`` only, ends, and goes on from
    its checkpoint once the rest has landed.
    """
    from tidemark.plans.warehouse import full_history_frame

    inp = Inputs(spark, root)
    folder = inp.folder("indicator_stream_restart")
    history = full_history_frame(inp).select(*jobs.CANDLES.fieldNames()).checkpoint()
    low, high = history.agg(F.min(F.unix_micros("close_time")), F.max(F.unix_micros("close_time"))).first()
    part = F.least(F.floor((F.unix_micros("close_time") - F.lit(low)) * batches / F.lit((high or 0) - (low or 0) + 1)), F.lit(batches - 1))
    facts = {"once": f"{folder}/once", "restarted": f"{folder}/restarted"}

    def run(name: str, slices: range) -> None:
        landed = f"{folder}/landed-{name}"
        for k in slices:
            history.where(part == k).repartition(1).write.mode("append").parquet(landed)
        source = spark.readStream.schema(jobs.CANDLES).option("maxFilesPerTrigger", 1).parquet(landed)
        jobs.run_to_end(jobs.stream_indicator_facts(source, facts[name], f"{folder}/checkpoint-{name}"))

    run("once", range(batches))
    run("restarted", range(stop_after + 1))
    before = spark.read.schema(jobs.FACTS).parquet(facts["restarted"]).groupBy(*SERIES, "type_id").agg(F.count("*").alias("rows_before_stop")).checkpoint()
    run("restarted", range(stop_after + 1, batches))
    once, again = (jobs.indicator_view(spark, path, history) for path in facts.values())
    return compare_runs(once, again).join(before, [*SERIES, "type_id"], "left").select(
        *SERIES, "type_id", "rows_once", "rows_restarted", F.coalesce("rows_before_stop", F.lit(0)).alias("rows_before_stop"),
        "last_once", "last_restarted", "differing")


def compare_runs(once: DataFrame, again: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Row counts, last values and number of differing timestamps of two runs, for each series and indicator type.

    On-balance volume is a running sum that may pass near zero, so it is compared
    with the largest amount it reaches in its series.
    """
    keys = [*SERIES, "type_id", "timestamp"]
    both = once.select(*keys, F.struct("value").alias("a")).join(again.select(*keys, F.struct("value").alias("b")), keys, "full")
    a, b = F.col("a.value"), F.col("b.value")
    scale = F.greatest(F.abs(a), F.abs(b))
    size = both.groupBy(*SERIES, "type_id").agg(F.max(scale).alias("most"))
    obv = INDICATOR_TYPES.index("OBV") + 1
    near = F.abs(a - b) <= tolerance * F.when(F.col("type_id") == obv, F.col("most")).otherwise(scale)
    same = F.col("a").isNotNull() & F.col("b").isNotNull() & (a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))
    return both.join(size, [*SERIES, "type_id"]).groupBy(*SERIES, "type_id").agg(
        F.count("a").alias("rows_once"), F.count("b").alias("rows_restarted"), F.max_by("a.value", F.when(F.col("a").isNotNull(), F.col("timestamp"))).alias("last_once"),
        F.max_by("b.value", F.when(F.col("b").isNotNull(), F.col("timestamp"))).alias("last_restarted"), F.count_if(~same).alias("differing"))
