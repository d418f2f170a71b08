"""Rule metrics: the catalog, the rule families and the rule-value facts.

The catalog is a small table of rules-as-data.  It is the one thing the
engine collects to the driver: each active rule becomes a Column expression,
so all rules evaluate in one projection over the feature frame and the
output is produced by one explode, with no join against the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import CROSS_DIRECTIONS, DEFAULT, THRESHOLD_DIRECTIONS, TREND_DIRECTIONS
from tidemark.functions.columns import series_window

RULE_COLUMNS = ("metric_id", "metric_code", "indicator_name", "direction", "threshold_start", "threshold_end",
                "window_size", "metric_weight", "side", "category", "inclusive", "symbol_id", "interval_id")


def active_rules(rules: DataFrame) -> DataFrame:
    """Rules whose flag is true or unset (unset means the default, active)."""
    return rules.where(F.coalesce(F.col("is_active"), F.lit(True)))


def metric_catalog(rules: DataFrame) -> DataFrame:
    """Active rules with each side's total of positive weights over the catalog."""
    act = active_rules(rules)
    pos = F.when(F.col("metric_weight") > 0, F.col("metric_weight")).otherwise(F.lit(0))
    totals = act.groupBy("side").agg(F.sum(pos).cast("decimal(16,2)").alias("side_total"))
    return (act.join(F.broadcast(totals), "side", "left")
            .select("metric_id", "metric_code", "indicator_name", "direction", "threshold_start", "threshold_end",
                    "window_size", "metric_weight", "side", "category", "symbol_id", "interval_id", "side_total"))


@dataclass(frozen=True)
class Rule:
    metric_id: int
    metric_code: str
    indicator: str
    direction: str
    start: object
    end: object
    window: int
    weight: object
    side: str
    category: str
    inclusive: bool
    symbol_id: object
    interval_id: object

    @property
    def family(self) -> str:
        if self.start is not None and self.end is not None:
            return "band"
        if self.direction in THRESHOLD_DIRECTIONS:
            return "threshold" if (self.start is not None or self.end is not None) else "price_level"
        if self.direction in CROSS_DIRECTIONS:
            return "cross"
        if self.direction in TREND_DIRECTIONS:
            return "trend"
        if self.direction == "EXPAND":
            return "volatility"
        if self.direction == "REJECT":
            return "reject"
        return "unknown"

    def applies(self) -> Column:
        cond = F.lit(True)
        if self.symbol_id is not None:
            cond = cond & (F.col("symbol_id") == F.lit(self.symbol_id))
        if self.interval_id is not None:
            cond = cond & (F.col("interval_id") == F.lit(self.interval_id))
        return cond


def load_rules(rules: DataFrame, active_only: bool = True) -> list[Rule]:
    """Collect the catalog, a table of fixed size, as Rule objects."""
    src = active_rules(rules) if active_only else rules
    rows = src.select(*RULE_COLUMNS).collect()
    return [Rule(r.metric_id, r.metric_code, r.indicator_name, r.direction, r.threshold_start, r.threshold_end,
                 int(r.window_size or 1), r.metric_weight, r.side, r.category,
                 True if r.inclusive is None else bool(r.inclusive), r.symbol_id, r.interval_id)
            for r in sorted(rows, key=lambda r: r.metric_id)]


def _x(rule: Rule) -> Column:
    return F.col(rule.indicator.lower())


def _lagged(name: str, k: int) -> str:
    return f"_lag{k}_{name}"


def fires(rule: Rule) -> Column:
    """Boolean firing condition of one rule over the feature frame (may be null)."""
    x = _x(rule)
    fam = rule.family
    if fam == "band":
        return (x >= F.lit(rule.start).cast("double")) & (x <= F.lit(rule.end).cast("double"))
    if fam == "threshold":
        t = F.lit(rule.start if rule.start is not None else rule.end).cast("double")
        if rule.direction == "ABOVE":
            return (x >= t) if rule.inclusive else (x > t)
        return x < t
    if fam == "price_level":
        c = F.col("close")
        if rule.direction == "ABOVE":
            return (c >= x) if rule.inclusive else (c > x)
        return c < x
    if fam == "cross":
        d, prev = F.col("_macd_gap"), F.col(_lagged("_macd_gap", 1))
        if rule.direction == "CROSS_UP":
            return (prev <= 0) & (d > 0)
        return (prev >= 0) & (d < 0)
    if fam == "trend":
        prev = F.col(_lagged(rule.indicator.lower(), rule.window))
        return (x > prev) if rule.direction == "TREND_UP" else (x < prev)
    if fam == "volatility":
        return F.col("bb_width") > F.col(_lagged("bb_width", rule.window))
    if fam == "reject":
        return (F.col("high") >= x) & (F.col("close") < x)
    return F.lit(False)


def _needed_lags(rules: list[Rule]) -> set[tuple[str, int]]:
    lags = set()
    for r in rules:
        if r.family == "cross":
            lags.add(("_macd_gap", 1))
        elif r.family == "trend":
            lags.add((r.indicator.lower(), r.window))
        elif r.family == "volatility":
            lags.add(("bb_width", r.window))
    return lags


def evaluate_rules(wide: DataFrame, rules: list[Rule], families=None, with_squeeze: bool = False,
                   squeeze_width: float = DEFAULT.signals.squeeze_width) -> DataFrame:
    """One row per bar and applicable rule with metric_value 1 or 0 (never null).

    All look-backs share one series window (one sort), and the rows are
    generated by exploding an array of per-rule structs.
    """
    chosen = [r for r in rules if families is None or r.family in families]
    frame = wide.withColumn("_macd_gap", F.col("macd") - F.col("macd_signal"))
    w = series_window()
    lag_cols = [F.lag(name, k).over(w).alias(_lagged(name, k)) for name, k in sorted(_needed_lags(chosen))]
    frame = frame.select("*", *lag_cols)
    one, zero = F.lit(1).cast("decimal(8,4)"), F.lit(0).cast("decimal(8,4)")
    cells = [F.struct(F.lit(r.metric_id).cast("long").alias("metric_id"),
                      F.when(F.coalesce(fires(r), F.lit(False)), one).otherwise(zero).alias("metric_value"),
                      r.applies().alias("applies")) for r in chosen]
    extra = [(F.col("bb_width") < F.lit(squeeze_width)).alias("squeeze")] if with_squeeze else []
    out_cols = ["symbol_id", "interval_id", "calculating_at", "r.metric_id", "r.metric_value"]
    out_cols += ["squeeze"] if with_squeeze else []
    arr = F.filter(F.array(*cells), lambda c: c["applies"]) if cells else F.array().cast(
        "array<struct<metric_id:bigint,metric_value:decimal(8,4),applies:boolean>>")
    return (frame.select("symbol_id", "interval_id", F.col("close_time").alias("calculating_at"), *extra,
                         F.explode(arr).alias("r"))
            .select(*out_cols))


def metric_features(values: DataFrame, rules: DataFrame, signals: DataFrame) -> DataFrame:
    """Stored rule values of each signal's bar, with the rule code (inactive rules included)."""
    sig = signals.select("signal_id", "symbol_id", "interval_id", F.col("signal_time").alias("calculating_at"))
    codes = F.broadcast(rules.select("metric_id", "metric_code"))
    return (sig.join(values.select("symbol_id", "interval_id", "calculating_at", "metric_id", "metric_value"),
                     ["symbol_id", "interval_id", "calculating_at"])
            .join(codes, "metric_id", "left")
            .select("signal_id", "metric_id", "metric_code", "metric_value"))


def volume_breakout(bars: DataFrame, cfg=DEFAULT.analytics) -> DataFrame:
    """Breakouts beyond the prior ``n``-bar range, confirmed by volume."""
    n = cfg.breakout_bars
    w = series_window().rowsBetween(-n, -1)
    h, l, c, v = (F.col(x).cast("double") for x in ("high_price", "low_price", "close_price", "volume"))
    b = bars.select("symbol_id", "interval_id", "close_time", c.alias("close"), v.alias("volume"),
                    F.count(F.lit(1)).over(w).alias("_n"), F.max(h).over(w).alias("prior_high"),
                    F.min(l).over(w).alias("prior_low"), F.avg(v).over(w).alias("prior_volume"))
    direction = F.when(F.col("close") > F.col("prior_high"), "UP").when(F.col("close") < F.col("prior_low"), "DOWN")
    return (b.where(F.col("_n") == n).withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("symbol_id", "interval_id", "close_time", "direction", "prior_high", "prior_low", "prior_volume",
                    (F.col("volume") >= F.lit(cfg.breakout_volume_ratio) * F.col("prior_volume")).alias("confirmed")))


def volume_divergence(bars: DataFrame, cfg=DEFAULT.analytics) -> DataFrame:
    """Bars where price and on-balance volume moved in opposite directions over ``n`` bars."""
    n = cfg.divergence_bars
    w = series_window()
    c = F.col("close_price")
    prev = F.lag(c).over(w)
    signed = F.when(c > prev, F.col("volume")).when(c < prev, -F.col("volume")).otherwise(F.lit(0))
    b = bars.select("symbol_id", "interval_id", "open_time", "close_time", c.cast("double").alias("close"),
                    F.sum(signed).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("obv"),
                    F.row_number().over(w).alias("_i"))
    pc = F.col("close") - F.lag("close", n).over(w)
    oc = (F.col("obv") - F.lag("obv", n).over(w)).cast("double")
    b = b.select("*", pc.alias("price_change"), oc.alias("obv_change")).where(F.col("_i") > n)
    kind = (F.when((F.col("price_change") > 0) & (F.col("obv_change") < 0), "BEARISH")
            .when((F.col("price_change") < 0) & (F.col("obv_change") > 0), "BULLISH"))
    return b.select("symbol_id", "interval_id", "close_time", "price_change", "obv_change",
                    kind.isNotNull().alias("divergence"), kind.alias("kind"))
