"""Structured Streaming jobs.

Each ``start_*`` function starts one streaming query with its own checkpoint
and returns the ``StreamingQuery``.  Sinks are either Spark's exactly-once file
sink or a ``foreachBatch`` writer that writes one folder per batch id with
overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it.
"""
