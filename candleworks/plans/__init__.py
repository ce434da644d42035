"""Named jobs over the landed tables, each a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one Parquet dataset per table (``trade_messages``,
``trade_pages``, ``poll_cursors``, ``candle_writes``). Jobs that write
(store, tail, exports, topic, cursor log) write under a fresh folder below the
session's checkpoint folder and return what they read back.

Where a job's result can be stated in plain SQL, the module defines it as a
``<NAME>_SQL`` constant in DuckDB's dialect over the same tables; the tests
compare the job with it.
"""
