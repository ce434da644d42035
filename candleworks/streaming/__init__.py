"""Structured Streaming: the trade topic into final candles, the store and the tail."""
