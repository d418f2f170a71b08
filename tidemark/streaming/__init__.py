"""Structured Streaming jobs over landed tables."""

from tidemark.streaming.exits import stream_trade_exits
from tidemark.streaming.jobs import (  # re-exported job entry points
    candle_stream_ingest, stream_dedup, stream_indicators, stream_live_candles, stream_sentiment,
)
from tidemark.streaming.signals import indicator_stream_restart, stream_signals

__all__ = ["indicator_stream_restart", "stream_signals", "stream_trade_exits", "candle_stream_ingest", "stream_dedup", "stream_indicators", "stream_live_candles", "stream_sentiment"]
