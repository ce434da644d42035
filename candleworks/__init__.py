"""candleworks: Spark-native market-trade analytics.

Batch and Structured Streaming jobs share one set of DataFrame operators that
decode trade messages, fold them into event-time OHLC/VWAP candles, keep an
idempotent candle store, check candles against a schema and quality rules,
export them, and report on the feed (lateness, resends, gaps, latency).

Operators are plain ``DataFrame -> DataFrame`` functions; I/O lives at the
edges in :mod:`candleworks.sources` and :mod:`candleworks.sinks`; named jobs
over the raw tables live in :mod:`candleworks.plans`.
"""

__version__ = "0.1.0"
