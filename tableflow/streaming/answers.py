"""Answers per question kept current as answer rows stream in.

The stream side is a native streaming aggregation: answers with a non-null
``Id`` and ``ParentId`` are counted per ``ParentId``, with the running counts
in Spark's state store (one row per parent; partial aggregation keeps a hot
parent from concentrating rows).  Each micro-batch joins the complete running
counts with the static per-question row counts and publishes the full count
table as a snapshot, so answers that arrive before their question is ever
mentioned still count, and the result equals the batch report for any
batching.  The question side (rows per Id) is aggregated once and staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.sources.snapshots import path_exists, publish_snapshot, read_snapshot
from tableflow.sources.tables import ANSWERS_SCHEMA
from tableflow.streaming.batches import LATE_FILES, run_until_caught_up

COUNTS_SCHEMA = "Id bigint, number_of_answers bigint"


def read_answer_stream(spark, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed answer files as a stream under the declared answers schema."""
    reader = spark.readStream.schema(ANSWERS_SCHEMA).options(**LATE_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def answers_per_question_live(answers: DataFrame, questions: DataFrame, workdir: str) -> DataFrame:
    """Fold the answer ``answers`` stream into counts against static ``questions``.

    Publishes ``<workdir>/counts`` after every micro-batch and returns the
    latest snapshot.
    """
    spark = answers.sparkSession
    running = (
        answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("Id"))
        .agg(F.count(F.lit(1)).alias("_kids"))
    )
    # Question rows per Id are computed once and staged, not per micro-batch.
    parents_path = f"{workdir}/question_counts"
    if not path_exists(spark, f"{parents_path}/_SUCCESS"):
        parents = questions.filter(F.col("Id").isNotNull()).groupBy("Id").agg(F.count(F.lit(1)).alias("_parents"))
        parents.write.mode("overwrite").parquet(parents_path)
    parents = spark.read.schema("Id bigint, _parents bigint").parquet(parents_path)
    counts_root = f"{workdir}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.join(parents, "Id").select("Id", (F.col("_parents") * F.col("_kids")).alias("number_of_answers"))
        publish_snapshot(counts, counts_root, version=batch_id + 1)

    writer = running.writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, f"{workdir}/checkpoint")
    return read_snapshot(spark, counts_root, COUNTS_SCHEMA)
