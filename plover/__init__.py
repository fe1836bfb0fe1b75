"""plover: tweet, web-log, flow and change-log analytics as Spark DataFrame jobs.

Every operator takes and returns DataFrames so that the same code runs in batch
jobs and inside Structured Streaming micro-batches.  I/O lives in ``sources`` and
``sinks``; per-column expressions in ``functions``; DataFrame-to-DataFrame
operators in ``operators``; whole jobs over a folder of tables in ``plans``; and
streaming jobs in ``streaming``.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
