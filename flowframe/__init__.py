"""flowframe: event-stream and table analytics on Spark.

The package is organised by what a data team reaches for:

* ``functions``  - column expressions (text cleaning, JSON fields, topic message
  decoding, geodesy, time helpers) that stay inside Spark's code generation;
* ``operators``  - DataFrame -> DataFrame building blocks (skew-safe keyed scans,
  event-time windows, changelogs, accumulator aggregates, count windows);
* ``sources``    - readers and writers (topic rows, text/CSV/JSON files, Avro
  messages, bulk index actions);
* ``streaming``  - running Structured Streaming queries to completion with
  checkpoints, and keyed stateful processors;
* ``plans``      - the ready-made jobs, each a function of ``(spark, tables_dir)``
  that reads the named Parquet tables and returns a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
