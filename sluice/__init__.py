"""sluice: batch and streaming jobs for sensor readings and text lines on Spark.

The package is a set of functions from DataFrame to DataFrame.  Operators take
column names, work on tables and streams alike where Spark allows it, and keep
the heavy work inside Spark SQL expressions so that Catalyst can prune, push
down and code-generate it.  Python runs only for user callbacks, per-key stream
state and external store clients.

Layout:

* ``functions``  -- column expressions: tokenising, strict integer parsing,
  reading lines, JSON and text rendering.
* ``sources``    -- declared schemas and readers for tables, text files,
  message topics, literal collections and generated readings.
* ``operators``  -- word counts, keyed running aggregates, redistribution,
  merges, deduplication, per-task lifecycle maps, key-value merges.
* ``streaming``  -- per-key state for running aggregates on streams and the
  stream jobs built on it.
* ``sinks``      -- text, JSON, key-value store, document index, JDBC, topic
  and user writers.
* ``plans``      -- end-to-end jobs that read the input tables from a folder
  and return the result DataFrame.
"""

__version__ = "0.1.0"
