"""tideflow: event-stream and app-table analytics on Spark.

The package turns the jobs of a shop-review app and a sensor line feed into
Spark DataFrame and Structured Streaming jobs:

- ``sources``   readers, parsers and sinks (sensor lines, tables, caches, files)
- ``functions`` column expressions (tokens, format rules, distances, ids, UTC time)
- ``operators`` DataFrame-to-DataFrame building blocks (ordered prefixes,
  windows, joins, ranking, lateness, social graph, geo, commerce, tables)
- ``plans``     complete jobs over the app tables, one function per job taking
  ``(spark, tables_dir)``
- ``streaming`` Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
