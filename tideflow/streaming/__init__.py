"""Structured Streaming forms of the jobs.

Sources are Parquet tables read as file streams. State is Spark's own: deduplication,
aggregations, joins and timers. Sinks are file sinks (exactly once through Spark's sink
log) or tables to which each batch adds the rows it changed, under its number, so that a
restarted query that runs a batch again changes nothing.
"""
