"""tableflow: load, clean and summarise Q&A posts and a user feed with Spark.

The package is a set of plain functions over Spark DataFrames:

* ``tableflow.functions`` - column expressions (lenient casts, JSON decoding of
  user API bodies, calendar helpers).
* ``tableflow.sources`` - readers and writers (CSV, JSON Lines, landed zip
  archives, snapshot tables).
* ``tableflow.operators`` - reusable relational building blocks (parent/child
  counts, keyed upsert, backfill selection, approximate summaries).
* ``tableflow.plans`` - the batch jobs and reports built from those blocks.
* ``tableflow.streaming`` - the same jobs as restartable Structured Streaming
  queries.

Transforms stay lazy, never collect rows to the driver and never create a
session: the caller owns the ``SparkSession``.
"""

__version__ = "0.1.0"
