"""User ingest as a restartable stream.

Landed bodies fold into the users table batch by batch with
:func:`tableflow.streaming.keyed.stream_upsert`, ordered by ``seq``: each
micro-batch is decoded once, its rejected fetches are quarantined with seq
and reason, and its valid users are upserted by e-mail.  A complete users
snapshot is published per micro-batch; late landings of older fetches and
replayed batches change nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.functions.responses import USER_COLUMNS, decode_bodies
from tableflow.streaming.batches import write_batch
from tableflow.streaming.keyed import stream_upsert


def ingest_users_stream(stream: DataFrame, stored: DataFrame, workdir: str) -> DataFrame:
    """Fold the feed ``stream`` into ``stored`` users; returns the final table.

    Writes ``<workdir>/table`` (one users snapshot per micro-batch, keeping
    each row's ``seq``), ``<workdir>/quarantine`` (rejected fetches per batch)
    and ``<workdir>/checkpoint``.
    """

    cached: dict[int, DataFrame] = {}

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        # Bodies are parsed once; the narrow decoded rows serve both outputs.
        decoded = decode_bodies(batch).withColumn("fetched_us", F.unix_micros("fetched_at"))
        decoded = decoded.select("seq", "fetched_us", "fetched_at", "valid", "reason", *USER_COLUMNS)
        decoded = cached[batch_id] = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        rejected = decoded.filter(~F.col("valid")).select("seq", "fetched_at", "reason")
        write_batch(rejected, f"{workdir}/quarantine", batch_id)
        return decoded.filter(F.col("valid")).select("seq", "fetched_us", *USER_COLUMNS)

    def release(batch_id: int) -> None:
        decoded = cached.pop(batch_id, None)
        if decoded is not None:
            decoded.unpersist()

    # The time of the fetch stands before the values, so it settles equal seq.
    initial = stored.select(F.lit(None).cast("bigint").alias("fetched_us"), *USER_COLUMNS)
    return stream_upsert(stream, initial, ["email"], "seq", workdir, prepare, release).select(*USER_COLUMNS)
