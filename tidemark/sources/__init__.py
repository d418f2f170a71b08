"""Readers for stored tables, raw candle messages and fetched pages."""
