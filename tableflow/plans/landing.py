"""Landing-folder jobs: check, unpack and load landed Q&A exports.

Landed files arrive as zip archives (whatever their name says), plain CSV,
header-only CSV, CSV with a reordered header, HTML error pages saved as CSV
and notes.  :mod:`tableflow.sources.landing` parses them in one pass; the
jobs here classify sources, quarantine those with a bad header, load the
accepted records and keep a load log so that a file is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.operators.incremental import skip_loaded
from tableflow.sources.landing import (
    answer_records,
    question_records,
    source_summary,
    stage_parsed,
    unpack_landed,
)
from tableflow.sources.snapshots import path_exists
from tableflow.sources.tables import read_table
from tableflow.sources.untyped import SORTS, import_untyped
from tableflow.sources.workspace import run_dir

LOAD_LOG_SCHEMA = "path string, loaded_at timestamp, rows_loaded bigint"


def is_zip(content: str = "content"):
    """True where the bytes start with the zip local-file signature."""
    return F.substring(F.col(content), 1, 4) == F.lit(bytes([0x50, 0x4B, 0x03, 0x04]))


def rejected_sources(parsed: DataFrame) -> DataFrame:
    """CSV sources whose first line is neither accepted header."""
    summary = source_summary(parsed)
    return summary.filter(F.col("kind").isin("bad_header", "unreadable")).select(
        "path", "member", F.lit("bad header").alias("reason")
    )


def landed_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file (and archive member) with its kind and record count."""
    parsed = unpack_landed(read_table(spark, tables_dir, "landed_files"))
    return source_summary(parsed).select(
        "path",
        "member",
        F.when(F.col("kind") == "unreadable", F.lit("bad_header")).otherwise(F.col("kind")).alias("kind"),
        "records",
    )


def landed_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question rows of the plain (not zipped) landed CSV files.

    A plain ``.csv`` whose first line is not exactly the questions header is
    rejected whole and listed with the reason ``bad header``.
    """
    landed = read_table(spark, tables_dir, "landed_files")
    plain = landed.filter(~is_zip() & F.col("path").endswith(".csv"))
    workdir = run_dir(spark, "landed_csv_ingest")
    parsed = stage_parsed(unpack_landed(plain), f"{workdir}/parsed")
    summary = source_summary(parsed)
    rejected = summary.filter(F.col("kind") != "questions").select("path", "member", F.lit("bad header").alias("reason"))
    rejected.write.mode("overwrite").parquet(f"{workdir}/rejected")
    return question_records(parsed).drop("member")


def zip_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows of every ``.csv`` member of the landed zip archives.

    Members whose header is neither the questions nor the answers header are
    listed as rejected.
    """
    landed = read_table(spark, tables_dir, "landed_files")
    archives = landed.filter(is_zip())
    workdir = run_dir(spark, "zip_csv_ingest")
    parsed = stage_parsed(unpack_landed(archives), f"{workdir}/parsed")
    rejected_sources(parsed).write.mode("overwrite").parquet(f"{workdir}/rejected")
    return answer_records(parsed)


def csv_import_untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load arrived CSV files of any layout; tells for each column of each source what it holds and the type found."""
    report = import_untyped(read_table(spark, tables_dir, "arrived_files"), run_dir(spark, "csv_import_untyped"))
    return report.select("path", "member", "position", "column_name", *SORTS, "column_type")


def skip_loaded_files(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    """Landed files whose path is not in the load log (all with ``overwrite``)."""
    landed = read_table(spark, tables_dir, "landed_files").select("path", "modified_at", "size_bytes")
    loaded = read_table(spark, tables_dir, "loaded_inputs")
    return skip_loaded(landed, loaded, ["path"], overwrite=overwrite)


def _append_once(rows: DataFrame, table: str) -> None:
    """Append rows of files that ``table`` has no rows of; an append is whole or not there at all."""
    if path_exists(rows.sparkSession, table):
        held = rows.sparkSession.read.schema("path string").parquet(table)
        rows = rows.join(held, "path", "left_anti")
    rows.write.mode("append").parquet(table)


def load_new_files(
    spark: SparkSession,
    landed: DataFrame,
    load_log: str,
    questions_table: str,
    answers_table: str,
    quarantine: str,
    staging: str,
) -> DataFrame:
    """Load the landed files not yet in the load log.

    Appends accepted question and answer records to their tables, rejected
    sources to the quarantine and one log row per loaded file to the load
    log.  Returns one row per (file, kind) of accepted sources with the
    number of records.  Files already logged are never read again, so a
    rerun right after loads nothing.  The log is written last: a rerun after a
    break reads the files again and adds only what the tables still lack.
    """
    log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(load_log)
    new = skip_loaded(landed.select("path", "content"), log, ["path"])
    parsed = stage_parsed(unpack_landed(new), staging)
    _append_once(question_records(parsed).drop("member"), questions_table)
    _append_once(answer_records(parsed).drop("member"), answers_table)
    _append_once(rejected_sources(parsed), quarantine)
    summary = source_summary(parsed)
    loaded = (
        summary.filter(F.col("kind").isin("questions", "answers"))
        .groupBy("path", "kind")
        .agg(F.sum("records").cast("bigint").alias("records"))
    )
    files = summary.groupBy("path").agg(
        F.sum(F.when(F.col("kind").isin("questions", "answers"), F.col("records"))).cast("bigint").alias("rows_loaded")
    )
    files.select("path", F.current_timestamp().alias("loaded_at"), "rows_loaded").write.mode("append").parquet(load_log)
    return loaded


def qa_etl_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only landed files missing from the load log; records per (file, kind)."""
    workdir = run_dir(spark, "qa_etl_incremental")
    load_log = f"{workdir}/loaded_inputs"
    read_table(spark, tables_dir, "loaded_inputs").write.mode("overwrite").parquet(load_log)
    return load_new_files(
        spark,
        read_table(spark, tables_dir, "landed_files"),
        load_log,
        f"{workdir}/questions",
        f"{workdir}/answers",
        f"{workdir}/quarantine",
        f"{workdir}/parsed",
    )


# ------------------------------------------------- reference SQL (DuckDB)

SKIP_LOADED_FILES_SQL = """
SELECT path, modified_at, size_bytes FROM landed_files
WHERE path NOT IN (SELECT path FROM loaded_inputs WHERE path IS NOT NULL)
"""
