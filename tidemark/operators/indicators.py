"""Technical indicators per candle series.

Sliding and running indicators (SMA, Bollinger bands, OBV) are Spark window
functions.  The recursive smoothers (EMA, Wilder's RSI, ATR, DI and ADX,
MACD) cannot be written as window frames, because each value depends on the
previous output, so they run in one grouped pandas kernel per series.  A
series holds at most span / interval bars, which bounds the kernel's memory;
``ema_overlap_chunks`` splits long series into warmed-up time chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT, INDICATOR_TYPES
from tidemark.functions.columns import SERIES, series_window

NAN = float("nan")


class Smoother:
    """smooth(x, n, a): mean of the first n non-null inputs, then e += a * (x - e)."""

    __slots__ = ("n", "a", "count", "total", "value")

    def __init__(self, n: int, a: float, count: int = 0, total: float = 0.0, value=None):
        self.n, self.a, self.count, self.total, self.value = n, a, count, total, value

    def run(self, xs) -> np.ndarray:
        """Outputs for inputs that follow the saved state; a missing input repeats the last output."""
        x = np.asarray(xs, dtype="float64")
        out, start = np.full(len(x), NAN), 0
        if self.value is None:
            seed = np.flatnonzero(~np.isnan(x))[:self.n - self.count]
            self.count += len(seed)
            self.total += float(x[seed].sum())
            if self.count < self.n:
                return out
            self.value, start = self.total / self.n, int(seed[-1]) + 1
            out[start - 1] = self.value
        steps = pd.Series(np.concatenate(([self.value], x[start:])))
        smoothed = steps.ewm(alpha=self.a, adjust=False, ignore_na=True).mean().to_numpy()
        out[start:], self.value = smoothed[1:], float(smoothed[-1])
        return out

    def state(self) -> list:
        return [self.count, self.total, self.value]

    @classmethod
    def restore(cls, n: int, a: float, saved) -> "Smoother":
        if not saved:
            return cls(n, a)
        return cls(n, a, saved[0], saved[1], saved[2])


def ema_alpha(n: int) -> float:
    return 2.0 / (n + 1)


RECURSIVE_COLUMNS = ("ema9", "ema20", "ema21", "ema50", "ema200", "rsi14", "atr14", "plus_di14",
                     "minus_di14", "adx14", "macd", "macd_signal", "macd_hist")


class RecursiveState:
    """Smoother state of one series, so a stream can resume where it stopped."""

    def __init__(self, cfg=DEFAULT.indicators, saved: dict | None = None):
        saved = saved or {}
        s = saved.get("smoothers", {})
        self.cfg = cfg
        wilder = {"gain": cfg.rsi_period, "loss": cfg.rsi_period, "tr": cfg.atr_period,
                  "pdm": cfg.di_period, "mdm": cfg.di_period, "dx": cfg.di_period}
        self.smoothers = {f"ema{p}": Smoother.restore(p, ema_alpha(p), s.get(f"ema{p}"))
                          for p in sorted({*cfg.ema_periods, cfg.macd_fast, cfg.macd_slow})}
        self.smoothers.update({k: Smoother.restore(n, 1.0 / n, s.get(k)) for k, n in wilder.items()})
        self.smoothers["signal"] = Smoother.restore(cfg.macd_signal, ema_alpha(cfg.macd_signal), s.get("signal"))
        self.prev = saved.get("prev")  # [high, low, close] of the last bar

    def to_dict(self) -> dict:
        return {"smoothers": {k: v.state() for k, v in self.smoothers.items()}, "prev": self.prev}

    def advance(self, high, low, close) -> dict:
        """Recursive indicator values for bars that follow the saved state, in order.

        Bar-to-bar inputs (gains, true range, directional moves) are array
        expressions; each smoother then runs once over its input sequence.
        """
        cfg, sm = self.cfg, self.smoothers
        h, lo, c = (np.asarray(v, dtype="float64") for v in (high, low, close))
        n = len(c)
        out = {}
        if n == 0:
            return {k: [] for k in [f"ema{p}" for p in cfg.ema_periods] + list(RECURSIVE_COLUMNS[5:])}
        ph, pl, pc = (np.empty(n) for _ in range(3))
        ph[1:], pl[1:], pc[1:] = h[:-1], lo[:-1], c[:-1]
        ph[0], pl[0], pc[0] = self.prev if self.prev is not None else (NAN, NAN, NAN)
        with np.errstate(invalid="ignore"):
            d = c - pc
            gain = np.where(d > 0, d, 0.0)
            loss = np.where(d < 0, -d, 0.0)
            tr = np.maximum(np.maximum(h - lo, np.abs(h - pc)), np.abs(lo - pc))
            up, down = h - ph, pl - lo
            pdm = np.where((up > down) & (up > 0), up, 0.0)
            mdm = np.where((down > up) & (down > 0), down, 0.0)
        first = np.isnan(pc)
        for arr in (gain, loss, tr, pdm, mdm):
            arr[first] = NAN
        ema = {p: sm[f"ema{p}"].run(c) for p in sorted({*cfg.ema_periods, cfg.macd_fast,
                                                                              cfg.macd_slow})}
        for p in cfg.ema_periods:
            out[f"ema{p}"] = ema[p]
        g = sm["gain"].run(gain)
        ls = sm["loss"].run(loss)
        atr = sm["tr"].run(tr)
        sp = sm["pdm"].run(pdm)
        sn = sm["mdm"].run(mdm)
        with np.errstate(invalid="ignore", divide="ignore"):
            both_zero = (g == 0) & (ls == 0)
            out["rsi14"] = np.where(both_zero, 50.0, 100.0 * g / (g + ls))
            known = ~(np.isnan(atr) | np.isnan(sp) | np.isnan(sn))
            live = known & (atr != 0)
            p_di = np.where(live, 100.0 * sp / atr, NAN)
            m_di = np.where(live, 100.0 * sn / atr, NAN)
            total = p_di + m_di
            dx = np.where(live, np.where(total == 0, 0.0, 100.0 * np.abs(p_di - m_di) / total), NAN)
            dx = np.where(known & (atr == 0), 0.0, dx)
        out["atr14"], out["plus_di14"], out["minus_di14"] = atr, p_di, m_di
        out["adx14"] = sm["dx"].run(dx)
        macd = ema[cfg.macd_fast] - ema[cfg.macd_slow]
        sig = sm["signal"].run(macd)
        out["macd"], out["macd_signal"], out["macd_hist"] = macd, sig, macd - sig
        self.prev = [float(h[-1]), float(lo[-1]), float(c[-1])]
        return out


def _stoch(rsi: pd.Series, n: int) -> pd.Series:
    lo = rsi.rolling(n, min_periods=n).min()
    hi = rsi.rolling(n, min_periods=n).max()
    rng = hi - lo
    return ((rsi - lo) / rng).where(rng != 0)


def recursive_kernel(pdf: pd.DataFrame, cfg=DEFAULT.indicators) -> pd.DataFrame:
    """Grouped-map body: one series in, the same rows plus recursive indicators out."""
    pdf = pdf.sort_values("open_time", kind="stable").reset_index(drop=True)
    out = RecursiveState(cfg).advance(pdf["high"].tolist(), pdf["low"].tolist(), pdf["close"].tolist())
    for k, v in out.items():
        pdf[k] = np.asarray(v, dtype="float64")
    pdf["stoch_rsi"] = _stoch(pdf["rsi14"], cfg.stoch_period)
    return pdf


WIDE_COLUMNS = ("symbol_id", "interval_id", "open_time", "close_time", "open", "high", "low", "close", "volume",
                "sma14", "ema9", "ema20", "ema21", "ema50", "ema200", "rsi14", "macd_hist", "stoch_rsi",
                "atr14", "bb_up14", "bb_down14", "adx14", "plus_di14", "minus_di14", "obv", "macd",
                "macd_signal", "bb_width", "price")


def window_indicators(bars: DataFrame, cfg=DEFAULT.indicators) -> DataFrame:
    """Double-typed bar values plus SMA, Bollinger bands, OBV and price (JVM windows)."""
    w = series_window()
    frame = w.rowsBetween(1 - cfg.sma_period, 0)
    bb = w.rowsBetween(1 - cfg.bb_period, 0)
    c = F.col("close_price")
    prev = F.lag(c).over(w)
    signed = F.when(c > prev, F.col("volume")).when(c < prev, -F.col("volume")).otherwise(F.lit(0))
    obv = F.sum(signed).over(w.rowsBetween(Window.unboundedPreceding, 0))
    cd = c.cast("double")
    sma = F.when(F.count(cd).over(frame) == cfg.sma_period, F.avg(cd).over(frame))
    mid = F.when(F.count(cd).over(bb) == cfg.bb_period, F.avg(cd).over(bb))
    sd = F.stddev_pop(cd).over(bb)
    return bars.select(
        "symbol_id", "interval_id", "open_time", "close_time",
        F.col("open_price").cast("double").alias("open"), F.col("high_price").cast("double").alias("high"),
        F.col("low_price").cast("double").alias("low"), cd.alias("close"),
        F.col("volume").cast("double").alias("volume"),
        sma.alias("sma14"), (mid + F.lit(cfg.bb_k) * sd).alias("bb_up14"),
        (mid - F.lit(cfg.bb_k) * sd).alias("bb_down14"), obv.alias("obv_exact"), cd.alias("price"),
    ).withColumn("bb_width", F.try_divide(F.col("bb_up14") - F.col("bb_down14"), F.col("sma14")))


def indicator_frame(bars: DataFrame, cfg=DEFAULT.indicators) -> DataFrame:
    """Wide frame: every candle with all 20 indicator types as columns.

    The window stage and the kernel both cluster by series, so the kernel's
    grouping reuses the window's shuffle.
    """
    base = window_indicators(bars, cfg).withColumn("obv", F.col("obv_exact").cast("double")).drop("obv_exact")
    out_schema = ", ".join(
        [f"{c} {t}" for c, t in zip(base.columns, [f.dataType.simpleString() for f in base.schema.fields])]
        + [f"{c} double" for c in (*RECURSIVE_COLUMNS, "stoch_rsi")])
    wide = base.groupBy(*SERIES).applyInPandas(lambda p: recursive_kernel(p, cfg), out_schema)
    return wide.select(*WIDE_COLUMNS)


def recursive_indicators(bars: DataFrame, *wanted: str, cfg=DEFAULT.indicators) -> DataFrame:
    """Only the wanted recursive indicators of each candle; highs and lows are read only where they count."""
    ranges = {"atr14", "plus_di14", "minus_di14", "adx14"} & set(wanted)
    prices = [F.col(f"{c}_price").cast("double").alias(c) for c in (("high", "low", "close") if ranges else ("close",))]
    keys = [*SERIES, "close_time"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        whole = pdf if ranges else pdf.assign(high=pdf["close"], low=pdf["close"])
        return recursive_kernel(whole, cfg)[[*keys, *wanted]]
    base = bars.select(*SERIES, "open_time", "close_time", *prices)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in base.select(*keys).schema] + [f"{c} double" for c in wanted])
    return base.groupBy(*SERIES).applyInPandas(run, schema)


def indicator_facts(wide: DataFrame) -> DataFrame:
    """Long form: one row per candle and indicator type, stamped with close time."""
    cells = [F.struct(F.lit(i + 1).alias("type_id"), F.lit(name).alias("type_name"),
                      F.col(name.lower()).alias("value")) for i, name in enumerate(INDICATOR_TYPES)]
    return (wide.select("symbol_id", "interval_id", F.col("close_time").alias("timestamp"),
                        F.explode(F.array(*cells)).alias("x"))
            .select("symbol_id", "interval_id", F.col("x.type_id").cast("int").alias("type_id"),
                    "x.type_name", "timestamp", F.col("x.value").cast("double").alias("value")))


def features_from_facts(facts: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored long-form indicators pivoted back beside their candle (equi-join on close time)."""
    names = [n.lower() for n in INDICATOR_TYPES]
    # one aggregation, so a candle's rows shrink to one before the shuffle; NaN holds the place of a null that comes first
    first = [F.first(F.when(F.lower("type_name") == n, F.coalesce("value", F.lit(NAN))), ignorenulls=True) for n in names]
    pivot = facts.groupBy("symbol_id", "interval_id", "timestamp").agg(*[F.nullif(v, F.lit(NAN)).alias(n) for n, v in zip(names, first)])
    candle = bars.select("symbol_id", "interval_id", "close_time",
                         *[F.col(f"{c}_price").cast("double").alias(c) for c in ("open", "high", "low", "close")],
                         F.col("volume").cast("double").alias("volume"))
    return candle.join(pivot.withColumnRenamed("timestamp", "close_time"),
                       ["symbol_id", "interval_id", "close_time"], "left").select(
        "symbol_id", "interval_id", "close_time", "open", "high", "low", "close", "volume", *names)


def sma(bars: DataFrame, n: int = 14) -> DataFrame:
    w = series_window().rowsBetween(1 - n, 0)
    c = F.col("close_price").cast("double")
    return bars.select("symbol_id", "interval_id", "close_time",
                       F.when(F.count(c).over(w) == n, F.avg(c).over(w)).alias(f"sma{n}"))


def bollinger(bars: DataFrame, cfg=DEFAULT.indicators) -> DataFrame:
    return window_indicators(bars, cfg).select("symbol_id", "interval_id", "close_time", "bb_up14",
                                               "bb_down14", "bb_width")


def obv(bars: DataFrame) -> DataFrame:
    """On-balance volume as an exact decimal running sum."""
    return window_indicators(bars).select("symbol_id", "interval_id", "close_time",
                                          F.col("obv_exact").cast("decimal(38,18)").alias("obv"))


def ema_overlap_chunks(bars: DataFrame, period: int = 200, chunk_bars: int = 2800,
                       warmup_bars: int = 2800) -> DataFrame:
    """EMA of close on long series, computed as independent warmed-up chunks.

    Each bar gets its row index from per-(series, chunk) counts and a prefix
    sum over the chunk grid, so no window spans a whole series.  Chunk k
    covers indices [k*L, (k+1)*L) and is replayed from index k*L - warmup;
    chunk 0 starts at the series start and is exact.  A restarted chunk's
    seed error decays by (1 - a)^warmup, about 1e-12 for EMA200 at 2,800 bars.
    Chunk ids come from the time grid first (a fixed bar span) and the exact
    index is derived from counts, so a chunk is bounded by ``chunk_bars``.
    """
    secs = F.unix_seconds("open_time")
    b = bars.select("symbol_id", "interval_id", "open_time", "close_time",
                    F.col("close_price").cast("double").alias("close"),
                    F.floor(secs / F.lit(86400 * 7)).alias("week"))
    counts = b.groupBy(*SERIES, "week").agg(F.count(F.lit(1)).alias("n"))
    grid = Window.partitionBy(*SERIES).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(grid), F.lit(0)))
    inner = Window.partitionBy(*SERIES, "week").orderBy("open_time")
    idx = (b.join(counts.select(*SERIES, "week", "before"), [*SERIES, "week"])
           .withColumn("idx", F.col("before") + F.row_number().over(inner) - F.lit(1)))
    own = F.floor(F.col("idx") / F.lit(chunk_bars)).cast("long")
    # a bar is also warm-up for the next chunk when it lies within `warmup_bars` of its start
    nxt = F.floor((F.col("idx") + F.lit(warmup_bars)) / F.lit(chunk_bars)).cast("long")
    exploded = idx.withColumn("chunk", F.explode(F.sequence(own, nxt))) \
        .withColumn("is_warmup", F.col("chunk") != own)
    schema = "symbol_id long, interval_id long, close_time timestamp, chunk long, idx long, is_warmup boolean, ema double"
    alpha = ema_alpha(period)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx").reset_index(drop=True)
        vals = Smoother(period, alpha).run(pdf["close"])
        pdf["ema"] = vals
        return pdf[["symbol_id", "interval_id", "close_time", "chunk", "idx", "is_warmup", "ema"]]

    out = exploded.groupBy(*SERIES, "chunk").applyInPandas(run, schema)
    return (out.where(~F.col("is_warmup"))
            .select("symbol_id", "interval_id", "close_time",
                    F.when(F.col("idx") >= period - 1, F.col("ema")).alias(f"ema{period}")))

