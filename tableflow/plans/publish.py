"""Publishing jobs: export, re-import and replace tables.

The answer counts are exported as headered CSV part files (header
``Id,Number of answers``) and imported back into an ``outputs`` table, which
each run replaces whole.  Loads into the question, answer and users tables
are whole-table replacements or create-if-missing, as a document store or a
keyed SQL table would do them, expressed on snapshot folders.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableflow.functions.calendar import utc_date
from tableflow.functions.responses import USER_COLUMNS
from tableflow.operators.relational import require_not_null
from tableflow.plans.qa import count_answers_per_question, normalise_answers, normalise_questions
from tableflow.sources.files import csv_export, csv_ingest, csv_parts_scan, json_export, json_scan
from tableflow.sources.landing import (
    answer_records,
    question_records,
    source_summary,
    unpack_landed,
)
from tableflow.sources.snapshots import (
    publish_snapshot,
    publish_together,
    read_snapshot,
    side_by_side,
    staged,
    table_ensure,
    table_replace,
)
from tableflow.sources.tables import ANSWERS_SCHEMA, QUESTIONS_SCHEMA, USERS_SCHEMA_REQUIRED, read_table
from tableflow.sources.workspace import run_dir

# Column name of the count in the exported CSV.
EXPORT_COUNT_COLUMN = "Number of answers"
EXPORT_SCHEMA = f"Id bigint, `{EXPORT_COUNT_COLUMN}` bigint"


def export_counts(counts: DataFrame, path: str) -> None:
    """Write the counts as headered CSV parts ``Id,Number of answers``."""
    csv_export(counts.select("Id", F.col("number_of_answers").alias(EXPORT_COUNT_COLUMN)), path)


def import_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read every exported ``.csv`` part below ``path`` back as typed counts."""
    parts = csv_parts_scan(spark, path, EXPORT_SCHEMA)
    return parts.select("Id", F.col(EXPORT_COUNT_COLUMN).alias("number_of_answers"))


def publish_outputs(spark: SparkSession, export_path: str, outputs_root: str) -> DataFrame:
    """Import all exported parts into the outputs table, replacing it."""
    return table_replace(import_counts(spark, export_path), outputs_root).select("Id", "number_of_answers")


def answers_per_question_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the answer counts as headered CSV parts and read every part back."""
    counts = count_answers_per_question(read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "answers"))
    path = f"{run_dir(spark, 'answers_per_question_export')}/outputs"
    export_counts(counts, path)
    return import_counts(spark, path)


def outputs_publish(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Count, export and publish ``runs`` times; the table holds one copy."""
    workdir = run_dir(spark, "outputs_publish")
    questions, answers = read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "answers")
    out = None
    for _ in range(runs):
        export_counts(count_answers_per_question(questions, answers), f"{workdir}/export")
        out = publish_outputs(spark, f"{workdir}/export", f"{workdir}/outputs")
    return out


def count_job(spark: SparkSession, questions_path: str, answers_path: str, output_path: str, preview_rows: int = 20) -> DataFrame:
    """The submitted counting application.

    Reads both tables under the declared raw schemas, normalises owner ids
    and dates, counts answers per question, prints a preview of the first
    rows by Id and writes the result as headered CSV parts to
    ``output_path``, replacing earlier output.  Returns the written result.
    """
    questions = normalise_questions(spark.read.schema(QUESTIONS_SCHEMA).parquet(questions_path))
    answers = normalise_answers(spark.read.schema(ANSWERS_SCHEMA).parquet(answers_path))
    counts = count_answers_per_question(questions, answers)
    export_counts(counts, output_path)
    written = import_counts(spark, output_path)
    written.orderBy("Id").show(preview_rows, truncate=False)
    return written


def answers_per_question_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counting application over ``tables_dir``, exporting to a fresh folder."""
    return count_job(
        spark,
        f"{tables_dir.rstrip('/')}/questions.parquet",
        f"{tables_dir.rstrip('/')}/answers.parquet",
        f"{run_dir(spark, 'answers_per_question_job')}/outputs",
    )


class MissingInput(ValueError):
    """A run of the Q&A job found no source of some kind; ``kinds`` names them."""

    def __init__(self, kinds: list[str]):
        super().__init__(f"no landed source of: {', '.join(kinds)}")
        self.kinds = kinds


def require_inputs(sources: DataFrame) -> None:
    """Raise :class:`MissingInput` unless there is an accepted source of questions and one of answers."""
    found = {r["kind"] for r in sources.select("kind").distinct().collect()}
    missing = [kind for kind in ("questions", "answers") if kind not in found]
    if missing:
        raise MissingInput(missing)


def load_tables(sources: DataFrame, questions: DataFrame, answers: DataFrame, workdir: str) -> dict[str, DataFrame]:
    """Replace the questions, answers and outputs tables by normalised rows and their counts; returns them.

    ``sources`` has one row per landed source; rejected ones are listed in
    ``<workdir>/rejected``.  The counts are exported as headered CSV parts and
    imported again.  Raises :class:`MissingInput` before it writes anything.
    """
    spark = sources.sparkSession
    require_inputs(sources)
    rejected = sources.filter(F.col("kind").isin("bad_header", "unreadable")).select("path", "member", F.lit("bad header").alias("reason"))
    side_by_side(
        spark,
        lambda: rejected.write.mode("overwrite").parquet(f"{workdir}/rejected"),
        lambda: export_counts(count_answers_per_question(questions, answers), f"{workdir}/export"),
    )
    outputs = import_counts(spark, f"{workdir}/export")
    return publish_together({"questions": questions, "answers": answers, "outputs": outputs}, workdir)


def typed_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Questions and answers of ``parsed`` with normalised owner ids and dates, and with their source."""
    return normalise_questions(question_records(parsed)), normalise_answers(answer_records(parsed))


def load_parsed(parsed: DataFrame, workdir: str) -> dict[str, DataFrame]:
    """:func:`load_tables` for all sources and records of ``parsed``."""
    questions, answers = (records.drop("path", "member") for records in typed_records(parsed))
    return load_tables(source_summary(parsed), questions, answers, workdir)


def qa_job(spark: SparkSession, landed: DataFrame, workdir: str) -> DataFrame:
    """The whole Q&A job from landed files to the published outputs table.

    Unpacks archives and CSVs (zip detected by content), rejects and lists
    sources whose header is neither accepted one, and replaces the questions,
    answers and outputs tables together.  The files are unpacked once, into the
    shared work space; without any questions or any answers source the job then
    raises :class:`MissingInput` before it writes anything to ``workdir``.
    """
    return load_parsed(staged(unpack_landed(landed), "qa-parsed"), workdir)["outputs"].select("Id", "number_of_answers")


RUNS_SCHEMA = "run_day date, missing string, question_rows bigint, answer_rows bigint, answered_questions bigint"


def replay_daily_runs(spark: SparkSession, landed: DataFrame, workdir: str) -> DataFrame:
    """Run the Q&A job once for each UTC day on which files were modified, with all files up to that day.

    A run without questions or without answers fails and leaves all tables as
    they are; later days still run.  Returns the run log, ``<workdir>/runs``:
    the missing inputs of each day, or the rows loaded and the questions with an
    answer.  The files are unpacked and their records typed once; each run loads
    the days it needs.
    """
    days = landed.select("path", utc_date("modified_at").alias("run_day"))
    parsed = staged(unpack_landed(landed), "qa-parsed")

    def by_day(rows: DataFrame, name: str) -> DataFrame:
        # Few files for each day, as every later run opens them again; a day with many rows is still split.
        dated = rows.join(days, "path").drop(*([] if name == "sources" else ["path", "member"]))
        dated.hint("rebalance", "run_day").write.partitionBy("run_day").parquet(f"{workdir}/landed/{name}")
        return spark.read.schema(dated.schema).parquet(f"{workdir}/landed/{name}")

    questions, answers = typed_records(parsed)
    landed_rows = {"sources": source_summary(parsed), "questions": questions, "answers": answers}
    landed_rows = dict(zip(landed_rows, side_by_side(spark, *[partial(by_day, rows, name) for name, rows in landed_rows.items()])))
    for day in [r["run_day"] for r in days.select("run_day").distinct().orderBy("run_day").collect()]:
        until = [rows.filter(F.col("run_day") <= F.lit(day)).drop("run_day") for rows in landed_rows.values()]
        try:
            tables = load_tables(*until, f"{workdir}/tables")
            record = (day, None, *side_by_side(spark, *[tables[name].count for name in ("questions", "answers", "outputs")]))
        except MissingInput as error:
            record = (day, ",".join(error.kinds), None, None, None)
        row = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(record, StructType.fromDDL(RUNS_SCHEMA))]
        spark.range(1, numPartitions=1).select(*row).write.mode("append").parquet(f"{workdir}/runs")
    return spark.read.schema(RUNS_SCHEMA).parquet(f"{workdir}/runs") if days.head(1) else spark.createDataFrame([], RUNS_SCHEMA)


def qa_etl_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the daily Q&A job over the landed files; one row of the run log for each day."""
    return replay_daily_runs(spark, read_table(spark, tables_dir, "landed_files"), run_dir(spark, "qa_etl_daily_runs"))


def qa_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole Q&A job over the landed files; returns the published outputs table."""
    return qa_job(spark, read_table(spark, tables_dir, "landed_files"), run_dir(spark, "qa_etl"))


def questions_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw questions written as headered CSV and read back unchanged."""
    path = f"{run_dir(spark, 'questions_csv_roundtrip')}/questions"
    csv_export(read_table(spark, tables_dir, "questions"), path)
    return csv_ingest(spark, path, QUESTIONS_SCHEMA)


def questions_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw questions written as JSON Lines and read back by field name."""
    path = f"{run_dir(spark, 'questions_json_roundtrip')}/questions"
    json_export(read_table(spark, tables_dir, "questions"), path)
    return json_scan(spark, path, QUESTIONS_SCHEMA)


def questions_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all questions, then replace the table with those scoring above 0."""
    root = f"{run_dir(spark, 'questions_table_replace')}/questions"
    table_replace(read_table(spark, tables_dir, "questions"), root)
    subset = read_snapshot(spark, root).filter(F.col("Score") > 0)
    return table_replace(subset, root)


def insert_required(spark: SparkSession, root: str, rows: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Insert ``rows`` into table ``root``, refusing rows with a null in ``required``.

    Returns (table content after the insert, refused rows).
    """
    accepted, refused = require_not_null(rows, required)
    current = read_snapshot(spark, root)
    version = publish_snapshot(current.unionByName(accepted.select(*current.columns)), root)
    return read_snapshot(spark, root, version=version), refused


def users_table_ensure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the users table, insert the stored users, ensure it again."""
    root = f"{run_dir(spark, 'users_table_ensure')}/users"
    table_ensure(spark, root, USERS_SCHEMA_REQUIRED)
    insert_required(spark, root, read_table(spark, tables_dir, "users"), list(USER_COLUMNS))
    return table_ensure(spark, root, USERS_SCHEMA_REQUIRED)


# ------------------------------------------------- reference SQL (DuckDB)

RAW_QUESTIONS_SQL = """
SELECT Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body FROM questions
"""

QUESTIONS_TABLE_REPLACE_SQL = """
SELECT Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body FROM questions WHERE Score > 0
"""

USERS_TABLE_ENSURE_SQL = """
SELECT firstname, lastname, country, username, password, email FROM users
WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND country IS NOT NULL
  AND username IS NOT NULL AND password IS NOT NULL AND email IS NOT NULL
"""
