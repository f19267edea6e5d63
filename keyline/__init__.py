"""keyline: keyed event-log and changelog analytics on Apache Spark.

Plain DataFrame functions for batch and Structured Streaming: read partitioned
logs, decode and validate records, route keys to partitions, turn changelogs
into tables, join streams with tables and with each other, aggregate over keys
and event-time windows, query materialized results, and replay, compact, retain
and audit logs.  Ready-made jobs live in ``keyline.plans`` and
``keyline.streaming``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
