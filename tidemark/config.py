"""Every tunable number of the engine, kept in one place."""

from __future__ import annotations

from dataclasses import dataclass, field

# Indicator types of the fact table, in type_id order (1-based).
INDICATOR_TYPES = (
    "SMA14", "EMA9", "EMA20", "EMA21", "EMA50", "EMA200", "RSI14", "MACD_HIST",
    "STOCH_RSI", "ATR14", "BB_UP14", "BB_DOWN14", "ADX14", "PLUS_DI14",
    "MINUS_DI14", "OBV", "MACD", "MACD_SIGNAL", "BB_WIDTH", "PRICE",
)

# Rule directions grouped by the family that evaluates them.
THRESHOLD_DIRECTIONS = ("ABOVE", "BELOW")
CROSS_DIRECTIONS = ("CROSS_UP", "CROSS_DOWN")
TREND_DIRECTIONS = ("TREND_UP", "TREND_DOWN")

SIDES = ("BUY", "SELL")
CATEGORIES = ("Trend", "Momentum", "Volume", "Volatility")
SIGNAL_TYPES = ("BUY", "SELL", "SIDEWAY")

TWO_HOURS = 7200
DAY = 86400


@dataclass(frozen=True)
class IndicatorSettings:
    sma_period: int = 14
    ema_periods: tuple = (9, 20, 21, 50, 200)
    rsi_period: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    stoch_period: int = 14
    atr_period: int = 14
    bb_period: int = 14
    bb_k: float = 2.0
    di_period: int = 14


@dataclass(frozen=True)
class SignalSettings:
    conflict_min: float = 2.00
    min_edge: float = 1.00
    confidence_low: float = 0.40
    confidence_high: float = 0.90
    squeeze_width: float = 0.01
    take_profit_atr: float = 2.0
    stop_loss_atr: float = 1.5


@dataclass(frozen=True)
class AnalyticsSettings:
    horizon: int = 12
    rolling_trades: int = 20
    degradation_falls: int = 3
    trending_adx: float = 20.0
    expansion_width: float = 0.03
    radar_adx_scale: float = 50.0
    radar_width_scale: float = 0.06
    regression_bars: int = 50
    regression_z: float = 2.0
    significance_z: float = 1.96
    reweight_prior: float = 50.0
    train_days: int = 10
    test_days: int = 5
    step_days: int = 5
    breakout_bars: int = 20
    breakout_volume_ratio: float = 1.5
    divergence_bars: int = 14


@dataclass(frozen=True)
class MiningSettings:
    min_support: float = 0.10
    min_confidence: float = 0.60
    min_lift: float = 1.0
    top_k: int = 10


@dataclass(frozen=True)
class NewsSettings:
    label_threshold: float = 0.05
    window_seconds: int = TWO_HOURS
    asof_tolerance_seconds: int = DAY
    default_weight: float = 1.0


@dataclass(frozen=True)
class Settings:
    indicators: IndicatorSettings = field(default_factory=IndicatorSettings)
    signals: SignalSettings = field(default_factory=SignalSettings)
    analytics: AnalyticsSettings = field(default_factory=AnalyticsSettings)
    mining: MiningSettings = field(default_factory=MiningSettings)
    news: NewsSettings = field(default_factory=NewsSettings)


DEFAULT = Settings()
