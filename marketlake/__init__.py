"""marketlake: a multi-tenant store of market time series built on Spark.

Price bars, fundamentals, news, option snapshots and model signals are
validated, normalised and merged by key into time-chunked Parquet tables,
read back through tenant-scoped range, latest-value and roll-up queries,
exported to and restored from NDJSON and CSV, and audited through the
run-tracking and write logs of the ingestion jobs.

Operators are plain functions from DataFrames to a DataFrame
(``marketlake.operators``); ``marketlake.plans`` wires them to tables on disk
and ``marketlake.streaming`` runs them continuously with Structured Streaming.
"""

__all__ = ["specs", "session"]
