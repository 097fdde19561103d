"""The landing folder as a file stream.

Spark's ``binaryFile`` source lists the landing folder and hands each new
file to one micro-batch (oldest modification time first); its checkpoint
records which files were processed, so a restart reads only new files.  Each
batch unpacks archives, appends accepted question and answer records to
their tables, quarantines sources with a bad header and records one summary
row per accepted source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources.landing import answer_records, question_records, source_summary, unpack_landed
from tableflow.streaming.batches import LATE_FILES, read_batches, run_until_caught_up, write_batch

SOURCES_SCHEMA = "path string, member string, kind string, records bigint"
# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """New files below ``landing_dir`` as a stream of (path, content).

    ``path`` is relative to ``landing_dir``.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    reader = reader.options(**LATE_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing_dir)
    # Spark lists files with their full URI; keep the part below the folder.
    root = landing_dir.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("path"), "^.*?\\Q" + root + "\\E", "")
    return files.select(relative.alias("path"), "content")


def ingest_landing(files: DataFrame, workdir: str) -> DataFrame:
    """Load each landed file once; returns one row per accepted source.

    Writes ``<workdir>/questions`` and ``<workdir>/answers`` (records),
    ``<workdir>/quarantine`` (rejected sources), ``<workdir>/sources``
    (accepted sources with record counts) and ``<workdir>/checkpoint``.
    """
    spark = files.sparkSession

    def fold(batch: DataFrame, batch_id: int) -> None:
        parsed = unpack_landed(batch)
        parsed.write.mode("overwrite").parquet(f"{workdir}/parsed/batch_id={batch_id}")
        staged = spark.read.parquet(f"{workdir}/parsed/batch_id={batch_id}")
        write_batch(question_records(staged), f"{workdir}/questions", batch_id)
        write_batch(answer_records(staged), f"{workdir}/answers", batch_id)
        summary = source_summary(staged)
        write_batch(summary.filter(F.col("kind").isin("bad_header", "unreadable")), f"{workdir}/quarantine", batch_id)
        write_batch(summary.filter(F.col("kind").isin("questions", "answers")), f"{workdir}/sources", batch_id)

    run_until_caught_up(files.writeStream.foreachBatch(fold), f"{workdir}/checkpoint")
    return read_batches(spark, f"{workdir}/sources", SOURCES_SCHEMA)
