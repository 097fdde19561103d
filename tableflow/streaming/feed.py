"""Streams over the user feed: deduplication, quarantine, daily counts, routing.

The feed is a folder of landed files (Parquet with the ``responses`` schema)
read by Spark's file source in landing order, a bounded number of files per
micro-batch.  Each job keeps its progress in a checkpoint folder, so a
restart reads only files not yet processed.

The feed is at-least-once: a fetch (``seq``) can land twice.  Jobs that must
emit a fetch once reduce each batch to one row per ``seq`` (its earliest
landing, chosen by a partial aggregate rather than a window) and drop the
``seq`` values that earlier batches already emitted.  A ``seq`` may land
again at any later time (and, in dirty feeds, with another fetch time), so
the lookup covers every emitted ``seq``; it reads only that key column and
joins it with the batch's keys, so its cost is a key scan, not a data scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.calendar import local_day, local_midnight
from tableflow.functions.responses import decode_bodies
from tableflow.plans.calendar import ROUTED_SCHEMA, routed
from tableflow.plans.users import DECODED_RESPONSES_CTE
from tableflow.sources.tables import RESPONSES_SCHEMA
from tableflow.streaming.batches import LATE_FILES, new_keys_only, read_batches, run_until_caught_up, write_batch

DEDUP_SCHEMA = "seq bigint, fetched_at timestamp, landed_at timestamp, body string"
QUARANTINE_SCHEMA = "seq bigint, fetched_at timestamp, reason string"
FETCH_DAY_SCHEMA = "seq bigint, landed_at timestamp, on_time boolean, local_day date"


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed feed as a stream, under its declared schema."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA).options(**LATE_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def first_landing(batch: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``seq``: the values of its earliest landing in ``batch``."""
    others = [c for c in columns if c not in ("seq", "landed_at")]
    best = F.min(F.struct("landed_at", *others)).alias("_first")
    return batch.groupBy("seq").agg(best).select("seq", *[F.col("_first").getField(c).alias(c) for c in ["landed_at", *others]])


def dedup_feed(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Emit each fetch once, with its earliest landing; returns all emitted rows."""
    spark = stream.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        firsts = first_landing(batch, ["seq", "fetched_at", "landed_at", "body"])
        fresh = new_keys_only(spark, firsts, out, DEDUP_SCHEMA, "seq", batch_id)
        write_batch(fresh.select("seq", "fetched_at", "landed_at", "body"), out, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(fold), checkpoint)
    return read_batches(spark, out, DEDUP_SCHEMA)


def quarantine_feed(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Emit each rejected fetch once with its reason; returns the quarantine."""
    spark = stream.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        rejected = decode_bodies(batch).filter(~F.col("valid")).select("seq", "fetched_at", "landed_at", "reason")
        firsts = first_landing(rejected, ["seq", "fetched_at", "landed_at", "reason"])
        fresh = new_keys_only(spark, firsts, out, QUARANTINE_SCHEMA, "seq", batch_id)
        write_batch(fresh.select("seq", "fetched_at", "reason"), out, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(fold), checkpoint)
    return read_batches(spark, out, QUARANTINE_SCHEMA)


def daily_counts_feed(stream: DataFrame, out: str, late_out: str, checkpoint: str, grace_hours: int = 24) -> DataFrame:
    """On-time and late fetches per local day, with late fetches side-output.

    A fetch is on time when its first landing is no later than
    ``grace_hours`` after the end of its local day.  Each batch records one
    row per new fetch (its day and lateness); late ones also go to
    ``late_out``.  The daily counts are an aggregate over the recorded fetches.
    """
    spark = stream.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        firsts = first_landing(batch, ["seq", "fetched_at", "landed_at"])
        firsts = firsts.withColumn("local_day", local_day("fetched_at"))
        fresh = new_keys_only(spark, firsts, out, FETCH_DAY_SCHEMA, "seq", batch_id)
        deadline = local_midnight(F.date_add("local_day", 1)) + F.expr(f"INTERVAL {grace_hours} HOURS")
        rows = fresh.select("seq", "landed_at", (F.col("landed_at") <= deadline).alias("on_time"), "local_day")
        write_batch(rows, out, batch_id, "local_day")
        written = spark.read.schema(FETCH_DAY_SCHEMA).parquet(f"{out}/batch_id={batch_id}")
        write_batch(written.filter(~F.col("on_time")), late_out, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(fold), checkpoint)
    fetches = read_batches(spark, out, FETCH_DAY_SCHEMA)
    return fetches.groupBy("local_day").agg(
        F.count_if(F.col("on_time")).alias("on_time"), F.count_if(~F.col("on_time")).alias("late")
    )


def route_feed(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append Monday-to-Saturday fetches to one folder per route.

    Uses the file sink, whose commit log makes the output exactly-once across
    restarts; Sunday fetches are never written.
    """
    writer = routed(stream).writeStream.format("parquet").partitionBy("route").option("path", out)
    run_until_caught_up(writer, checkpoint)
    spark = stream.sparkSession
    return spark.read.schema(ROUTED_SCHEMA).parquet(out).select("seq", "fetched_at", "day", "route")


# ------------------------------------------------- reference SQL (DuckDB)

RESPONSES_DEDUP_SQL = """
SELECT seq, fetched_at, landed_at, body FROM responses
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY landed_at, fetched_at, body NULLS FIRST) = 1
"""

RESPONSES_PER_DAY_SQL = """
WITH f AS (
  SELECT seq, landed_at, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS local_day FROM responses
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY landed_at, fetched_at) = 1),
c AS (
  SELECT local_day,
         timezone('UTC', landed_at) <= CAST(local_day + INTERVAL 2 DAY AS TIMESTAMP) - INTERVAL 7 HOUR AS on_time
  FROM f)
SELECT local_day, count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE NOT on_time) AS late
FROM c GROUP BY local_day
"""

REJECTED_RESPONSES_SQL = (
    "WITH "
    + DECODED_RESPONSES_CTE
    + """
SELECT seq, fetched_at, reason FROM decoded WHERE NOT valid
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY landed_at, fetched_at, reason) = 1
"""
)
