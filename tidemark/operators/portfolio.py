"""One account that follows every trade signal, open positions included.

A position's unrealised result is side * (price / entry - 1), so all open
positions of a coin are worth price * sum(side / entry) - sum(side).  Both sums
only change when a position opens or closes; running sums over the time grid
value the account without pairing positions with times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import TWO_HOURS
from tidemark.functions.columns import side_sign
from tidemark.operators.outcomes import tradable, trade_outcome

PRICE_INTERVAL = 1  # 15-minute candles


def _slot(ts: str, step: int, up: bool = True) -> Column:
    """Number of the first grid time at or after an instant, or of the last one at or before it."""
    micros = F.unix_micros(ts) + (step * 1_000_000 - 1 if up else 0)
    return ((micros - F.pmod(micros, F.lit(step * 1_000_000))) / (step * 1_000_000)).cast("long")


def portfolio_equity(signals: DataFrame, bars: DataFrame, step: int = TWO_HOURS, price_interval: int = PRICE_INTERVAL) -> DataFrame:
    """Realised and unrealised percentages, equity and drawdown at every multiple of ``step`` seconds.

    Equal stakes; a position opens at its signal and closes when its outcome is
    confirmed.  Prices are the latest closes of ``price_interval``; a position
    without one adds 0.  The grid runs from the first position to the last
    candle, so windows hold at most one row for each grid time and coin.
    """
    positions = tradable(signals).where("entry_price > 0")
    closed = trade_outcome(positions, bars).select("signal_id", "confirmed_at", "pnl_pct")
    sign = side_sign("signal_type")
    positions = positions.join(closed, "signal_id", "left").select(
        "symbol_id", _slot("signal_time", step).alias("opened"), _slot("confirmed_at", step).alias("closed"), "pnl_pct",
        sign.alias("side"), (sign / F.col("entry_price").cast("double")).alias("units")).checkpoint()
    first = positions.agg(F.min("opened")).first()[0]
    last = bars.agg(F.max("close_time").alias("latest")).select(_slot("latest", step, up=False)).first()[0]
    none = "time timestamp, open_buys long, open_sells long, realised double, unrealised double, equity double, drawdown double"
    if first is None or last is None or first > last:
        return signals.sparkSession.createDataFrame([], none)

    def events(at: str, way: int) -> DataFrame:
        """Changes of each coin's open positions; several in one slot add up."""
        return positions.where(F.col(at).isNotNull()).groupBy("symbol_id", F.col(at).alias("slot")).agg(
            (way * F.count_if(F.col("side") > 0)).alias("buys"), (way * F.count_if(F.col("side") < 0)).alias("sells"), (way * F.sum("units")).alias("units"),
            F.sum("pnl_pct" if way < 0 else F.lit(0.0)).alias("realised"), F.lit(None).cast("struct<close_time:timestamp,price:double>").alias("latest"))

    coins = positions.select("symbol_id").distinct()
    prices = (bars.where(F.col("interval_id") == price_interval).join(coins, "symbol_id", "left_semi").groupBy("symbol_id", _slot("close_time", step).alias("slot"))
              .agg(F.max(F.struct("close_time", F.col("close_price").cast("double").alias("price"))).alias("latest")))
    grid = coins.select("symbol_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("slot"))
    rows = events("opened", 1).unionByName(events("closed", -1)).unionByName(prices, allowMissingColumns=True).unionByName(grid, allowMissingColumns=True)
    rows = rows.groupBy("symbol_id", "slot").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("buys", "sells", "units", "realised")], F.max("latest.price").alias("price"))
    so_far = Window.partitionBy("symbol_id").orderBy("slot")
    coin = rows.select("slot", *[F.sum(c).over(so_far).alias(c) for c in ("buys", "sells", "units", "realised")], F.last("price", ignorenulls=True).over(so_far).alias("price"))
    value = F.when(F.col("buys") + F.col("sells") > 0, 100 * (F.col("price") * F.col("units") - (F.col("buys") - F.col("sells"))))
    account = coin.where(F.col("slot").between(first, last)).groupBy("slot").agg(
        F.sum("buys").alias("open_buys"), F.sum("sells").alias("open_sells"), F.sum("realised").alias("realised"), F.coalesce(F.sum(value), F.lit(0.0)).alias("unrealised"))
    equity = account.withColumn("equity", F.col("realised") + F.col("unrealised"))
    peak = F.greatest(F.lit(0.0), F.max("equity").over(Window.orderBy("slot")))  # one row for each grid time
    return equity.select(F.timestamp_seconds(F.col("slot") * step).alias("time"), "open_buys", "open_sells", "realised", "unrealised", "equity", (F.col("equity") - peak).alias("drawdown"))
