"""Keyed upsert of a stream into a snapshot table.

The target table is its own state: every micro-batch publishes a complete
snapshot (version = batch id + 1) that keeps, per key, the ordering value of
the record that wrote it.  Rows that predate the stream carry a null ordering
value and count as older than any record.  A record replaces the stored row
only with a greater ordering value, so late records and replayed batches
change nothing and the final table is the same for any batching or arrival
order.  Checkpointing is Spark's: a restart reads only input not yet
committed, and a replayed batch finds its snapshot already published.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.operators.keyed import upsert_versioned
from tableflow.sources.snapshots import publish_snapshot, read_snapshot, snapshot_versions
from tableflow.streaming.batches import run_until_caught_up


def stream_upsert(
    stream: DataFrame,
    initial: DataFrame,
    keys: Iterable[str],
    order_by: str,
    workdir: str,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    release: Callable[[int], None] | None = None,
) -> DataFrame:
    """Fold ``stream`` into a table that starts as ``initial``; return the table.

    ``prepare(batch, batch_id)`` turns a micro-batch into records with the
    columns of ``initial`` plus ``order_by`` (and may write side outputs such
    as a quarantine); without it the batch is used as is.  ``release(batch_id)``
    runs after the batch's snapshot is published, for example to unpersist
    what ``prepare`` cached.  Snapshots go to ``<workdir>/table`` and the
    checkpoint to ``<workdir>/checkpoint``.
    """
    keys = list(keys)
    spark = stream.sparkSession
    columns = initial.columns
    root = f"{workdir}/table"
    if not snapshot_versions(spark, root):
        publish_snapshot(initial.select(F.lit(None).cast("bigint").alias(order_by), *columns), root, version=0)
    schema = read_snapshot(spark, root, version=0).schema

    def fold(batch: DataFrame, batch_id: int) -> None:
        records = prepare(batch, batch_id) if prepare else batch
        try:
            previous = spark.read.schema(schema).parquet(f"{root}/v{batch_id:08d}")
            merged = upsert_versioned(previous, records.select(order_by, *columns), keys, order_by)
            publish_snapshot(merged, root, version=batch_id + 1)
        finally:
            if release:
                release(batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(fold), f"{workdir}/checkpoint")
    return read_snapshot(spark, root).select(*columns)
