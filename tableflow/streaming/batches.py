"""Helpers for exactly-once micro-batch outputs written with ``foreachBatch``.

Structured Streaming may replay the last micro-batch after a failure.  Every
batch therefore writes its output to its own folder, ``<root>/batch_id=<n>``,
in overwrite mode: a replay rewrites the same folder instead of adding a
second copy.  Lookups of "already emitted" keys read only the folders of
earlier batches (partition pruning on ``batch_id``), so a replayed batch does
not hide its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableflow.sources.snapshots import path_exists

BATCH_COL = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's output, replacing a replayed attempt.

    With ``partition_by`` the batch folder is split by that column, so later
    lookups can read only the partitions they need.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(batch_folder(root, batch_id))


def earlier_batches(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None if there are none."""
    if not path_exists(spark, root):
        return None
    rows = spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(root)
    return rows.filter(F.col(BATCH_COL) < F.lit(batch_id)).drop(BATCH_COL)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written so far (empty with ``schema`` if nothing was written)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(root).drop(BATCH_COL)


def new_keys_only(spark: SparkSession, batch: DataFrame, root: str, schema: str, key: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` whose ``key`` no earlier batch has written to ``root``.

    Nothing about the feed bounds when a key may come again, so every key
    written so far is consulted - but only its key column: the earlier
    output is semi-joined with the batch's distinct keys (the small side,
    which adaptive execution broadcasts), and the few keys found are then
    removed from the batch.
    """
    seen = earlier_batches(spark, root, schema, batch_id)
    if seen is None:
        return batch
    keys = batch.select(key).distinct()
    already = seen.select(key).join(keys, key, "left_semi")
    return batch.join(already, key, "left_anti")


# Spark's file source skips files much older than the newest one it has seen,
# by default seven days; landing folders get such files, so none is too old.
LATE_FILES = {"maxFileAge": "36500d"}


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable via ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
