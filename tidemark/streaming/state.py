"""Per-series indicator state for streams: smoothers plus the short tails windows need.

Values follow the batch definitions step for step: SMA is a sequential sum
over the frame divided by its length, the band deviation uses the same
streaming moment update as Spark's stddev_pop, OBV is an exact decimal
running sum, and the recursive smoothers are the batch kernel's own.
"""

from __future__ import annotations

import json
from decimal import Decimal

import numpy as np
import pandas as pd

from tidemark.config import DEFAULT, INDICATOR_TYPES
from tidemark.operators.indicators import NAN, RecursiveState

LATE = "LATE"


def _frames(earlier: list, values: np.ndarray, n: int) -> np.ndarray:
    """A row for each value with the ``n`` latest ones up to it, NaN where there are fewer."""
    whole = np.concatenate([np.full(n, NAN), np.asarray(earlier, dtype="float64"), values])
    return np.lib.stride_tricks.sliding_window_view(whole[len(whole) - len(values) - n + 1:], n)


def _mean(frames: np.ndarray) -> np.ndarray:
    s = np.zeros(len(frames))
    for v in frames.T:
        s += v
    return s / frames.shape[1]


def _stddev_pop(frames: np.ndarray) -> np.ndarray:
    avg, m2 = np.zeros(len(frames)), np.zeros(len(frames))
    for n, x in enumerate(frames.T, 1):
        delta = x - avg
        delta_n = delta / n
        avg += delta_n
        m2 += delta * (delta - delta_n)
    return np.sqrt(m2 / frames.shape[1])


class SeriesState:
    """Everything needed to extend one series' indicators by the next closed bars."""

    def __init__(self, saved: str | None = None, cfg=DEFAULT.indicators):
        d = json.loads(saved) if saved else {}
        self.cfg = cfg
        self.recursive = RecursiveState(cfg, d.get("recursive"))
        self.closes = d.get("closes", [])
        self.rsis = [NAN if v is None else v for v in d.get("rsis", [])]
        self.obv = Decimal(d.get("obv", "0"))
        self.prev_close = Decimal(d["prev_close"]) if d.get("prev_close") is not None else None
        self.last_open = d.get("last_open")

    def dump(self) -> str:
        return json.dumps({"recursive": self.recursive.to_dict(), "closes": self.closes,
                           "rsis": [None if v != v else v for v in self.rsis], "obv": str(self.obv),
                           "prev_close": None if self.prev_close is None else str(self.prev_close),
                           "last_open": self.last_open})

    def advance(self, bars: pd.DataFrame) -> pd.DataFrame:
        """Long-form indicator rows for bars newer than the last one seen, in order.

        An older bar cannot be added to smoothed values any more; it gives one
        row of type ``LATE``, which marks its series for recomputation.
        """
        cfg = self.cfg
        bars = bars.sort_values("open_time", kind="stable")
        key = bars["open_time"].astype("int64") // 1000
        if self.last_open is not None and (key <= self.last_open).any():
            late = bars[key <= self.last_open]
            marks = pd.DataFrame({"type_id": np.zeros(len(late), dtype="int32"), "type_name": LATE,
                                  "timestamp": late["close_time"].to_numpy(), "value": NAN})
            newer = bars[key > self.last_open]
            return marks if newer.empty else pd.concat([marks, self.advance(newer)], ignore_index=True)
        if bars.empty:
            return pd.DataFrame()
        high = bars["high_price"].astype(float).tolist()
        low = bars["low_price"].astype(float).tolist()
        close_dec, vol_dec = ([v if isinstance(v, Decimal) else Decimal(str(v)) for v in bars[c].tolist()] for c in ("close_price", "volume"))
        close = np.array([float(v) for v in close_dec])
        rec = self.recursive.advance(high, low, close)
        n = len(close)
        values = {name.upper(): v for name, v in rec.items()}
        obv = np.empty(n)
        for i, (c, volume) in enumerate(zip(close_dec, vol_dec)):
            if self.prev_close is not None:
                if c > self.prev_close:
                    self.obv += volume
                elif c < self.prev_close:
                    self.obv -= volume
            self.prev_close = c
            obv[i] = self.obv
        frames = _frames(self.closes, close, cfg.bb_period)
        mid, sd = _mean(frames), _stddev_pop(frames)
        up, down = mid + cfg.bb_k * sd, mid - cfg.bb_k * sd
        rsi = np.asarray(rec["rsi14"], dtype="float64")
        last = _frames(self.rsis, rsi, cfg.stoch_period)
        lo, hi = last.min(axis=1), last.max(axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            width = np.where(mid != 0, (up - down) / mid, NAN)
            stoch = np.where(hi != lo, (rsi - lo) / (hi - lo), NAN)
        values |= {"SMA14": _mean(_frames(self.closes, close, cfg.sma_period)), "BB_UP14": up, "BB_DOWN14": down, "BB_WIDTH": width,
                   "STOCH_RSI": stoch, "OBV": obv, "PRICE": close}
        table = np.column_stack([values[name] for name in INDICATOR_TYPES])
        keep = max(cfg.sma_period, cfg.bb_period, cfg.stoch_period)
        self.closes = (self.closes + close[-keep:].tolist())[-keep:]
        self.rsis = (self.rsis + rsi[-keep:].tolist())[-cfg.stoch_period:]
        self.last_open = int(key.iloc[-1])
        k = len(INDICATOR_TYPES)
        return pd.DataFrame({
            "type_id": np.tile(np.arange(1, k + 1, dtype="int32"), n),
            "type_name": np.tile(np.asarray(INDICATOR_TYPES, dtype=object), n),
            "timestamp": np.repeat(bars["close_time"].to_numpy(), k),
            "value": table.ravel(),
        })
