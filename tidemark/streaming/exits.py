"""Live exits: a trade ends with the first price update that touches one of its levels.

Every micro-batch of candle messages first brings the signals up to date, then
looks for updates that end a trade.  A trade is known by its series, time, side
and levels.  New ones, and those that a late candle gave other levels, are held
against all updates received so far; known ones only against the batch.  Each
batch writes what it found to a folder of its own, which a retry replaces, and
the earliest-received update of all folders counts, so files may land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import DEFAULT, SIDES
from tidemark.functions.columns import SERIES, add_seconds
from tidemark.operators import warehouse as wh
from tidemark.operators.outcomes import trade_pnl_expr
from tidemark.plans.common import Inputs
from tidemark.sources import messages as msg
from tidemark.streaming import jobs
from tidemark.streaming.signals import stored_signals, update_signals

TRADE = [*SERIES, "signal_time", "signal_type", "entry_price", "take_profit_price", "stop_loss_price"]
FOUND = ("symbol_id long, interval_id long, signal_time timestamp, signal_type string, entry_price double, take_profit_price double, "
         "stop_loss_price double, last_open timestamp, hit struct<exit_time: timestamp, exit_msg_id: long, result_status: string, exit_price: double>")
UPDATES = ("msg_id long, received_at timestamp, symbol_id long, interval_id long, open_time timestamp, close_time timestamp, open_price decimal(20,10), "
           "high_price decimal(20,10), low_price decimal(20,10), close_price decimal(20,10), volume decimal(38,18), closed boolean")


def first_exits(trades: DataFrame, updates: DataFrame, intervals: DataFrame, horizon: int = DEFAULT.analytics.horizon) -> DataFrame:
    """The trades with ``last_open``, the start of their last candle, and ``hit``, the first update that ends them, null if none does.

    An update that touches both levels is a loss.  The closed message of the last
    of ``horizon`` candles ends a trade at its close.  Updates meet trades by equal
    series and candle, so a busy series is spread over as many keys as it has candles.
    """
    seconds = F.broadcast(intervals.select("interval_id", "seconds"))  # a fixed table of a few rows
    trades = trades.join(seconds, "interval_id").select(*TRADE, "seconds", add_seconds("signal_time", (horizon - 1) * F.col("seconds")).alias("last_open"))
    steps = trades.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))).withColumn("open_time", add_seconds("signal_time", F.col("step") * F.col("seconds")))
    prices = updates.select(*SERIES, "open_time", "received_at", "msg_id", "closed", *[F.col(f"{c}_price").cast("double").alias(c) for c in ("high", "low", "close")])
    buy, profit, loss = F.col("signal_type") == "BUY", F.col("take_profit_price"), F.col("stop_loss_price")
    wins = F.when(buy, F.col("high") >= profit).otherwise(F.col("low") <= profit)
    loses = F.when(buy, F.col("low") <= loss).otherwise(F.col("high") >= loss)
    ends = wins | loses | (F.col("closed") & (F.col("open_time") == F.col("last_open")))
    hit = F.struct(F.col("received_at").alias("exit_time"), F.col("msg_id").alias("exit_msg_id"),
                   F.when(loses, "LOSS").when(wins, "WIN").otherwise("EXPIRED").alias("result_status"),
                   F.when(loses, loss).when(wins, profit).otherwise(F.col("close")).alias("exit_price"))
    found = steps.join(prices, [*SERIES, "open_time"]).where(ends).groupBy(*TRADE).agg(F.min(hit).alias("hit"))
    return trades.select(*TRADE, "last_open").join(found, TRADE, "left")


def exit_stream(stream: DataFrame, inp: Inputs, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep signals and their exits in ``folder``; ``trade_exits`` reads them."""
    spark = stream.sparkSession
    updates, exits = f"{folder}/updates", f"{folder}/exits"

    def batch(df: DataFrame, batch_id: int) -> None:
        jobs.write_batch(msg.decode_messages(msg.classify_messages(df, inp.market_symbol, inp.bar_interval)), updates, batch_id)
        now = spark.read.schema(UPDATES).parquet(f"{updates}/batch_id={batch_id}")
        touched = update_signals(now, batch_id, inp, folder)
        earlier = spark.createDataFrame([], FOUND)
        if wh.is_folder(spark, exits):
            earlier = spark.read.schema(f"{FOUND}, batch_id long").parquet(exits).where(F.col("batch_id") < batch_id).drop("batch_id")
        low, high = now.agg(F.min("open_time"), F.max("open_time")).first()
        known = earlier.where((F.col("last_open") >= F.lit(low)) & (F.col("signal_time") <= F.lit(high))).select(*TRADE).distinct()
        found = first_exits(known, now, inp.bar_interval).where("hit is not null")
        if touched is not None:
            trades = current_trades(spark, folder).join(touched, list(SERIES), "left_semi").join(earlier.select(*TRADE), TRADE, "left_anti").checkpoint()
            since = trades.agg(F.min("signal_time")).first()[0]
            seen = jobs.read_batches(spark, updates, UPDATES).where(F.col("open_time") >= F.lit(since))
            found = found.unionByName(first_exits(trades, seen, inp.bar_interval))
        jobs.write_batch(found, exits, batch_id)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def current_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The BUY and SELL signals that now stand in ``folder``, ended or not."""
    return stored_signals(spark, folder).where(F.col("signal_type").isin(*SIDES)).select(*TRADE)


def trade_exits(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each trade with its exit; PENDING and null where no update has ended it."""
    hits = jobs.read_batches(spark, f"{folder}/exits", FOUND).groupBy(*TRADE).agg(F.min("hit").alias("hit"))
    rows = current_trades(spark, folder).join(hits, TRADE, "left").select(*TRADE, "hit.*")
    return rows.select(*SERIES, "signal_time", "signal_type", F.coalesce("result_status", F.lit("PENDING")).alias("result_status"), "exit_price",
                       trade_pnl_expr("signal_type", "exit_price", "entry_price").alias("pnl_pct"), "exit_time", "exit_msg_id")


def stream_trade_exits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Exits of all trades that the stream of candle messages opens; with a ``folder``, a later call goes on where the last one ended."""
    inp = Inputs(spark, root)
    folder = folder or inp.folder("stream_trade_exits")
    jobs.run_to_end(exit_stream(jobs.landed_stream(spark, root, "kline_update.parquet", jobs.MESSAGES), inp, folder, f"{folder}/_checkpoint"))
    return trade_exits(spark, folder)
