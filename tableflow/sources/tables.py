"""Declared schemas and readers of the input tables.

Every table is Parquet and is read with its declared schema, so no job ever
infers types from the data.  Column pruning and filter pushdown reach the
Parquet scan because the readers stay declarative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw question posts as exported: every column nullable, nothing unique.
QUESTIONS_SCHEMA = (
    "Id bigint, OwnerUserId string, CreationDate string, ClosedDate string, "
    "Score int, Title string, Body string"
)
# Raw answer posts; ParentId refers to questions.Id.
ANSWERS_SCHEMA = "Id bigint, OwnerUserId string, CreationDate string, ParentId bigint, Score int, Body string"
# One row per landed body of the user API.
RESPONSES_SCHEMA = "seq bigint, fetched_at timestamp, landed_at timestamp, body string"
# The keyed users table: six required text columns, key email.
USERS_SCHEMA = "firstname string, lastname string, country string, username string, password string, email string"
USERS_SCHEMA_REQUIRED = (
    "firstname string not null, lastname string not null, country string not null, "
    "username string not null, password string not null, email string not null"
)
# Files found in the landing folder, with their bytes.
LANDED_FILES_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"
# Files in order of arrival, which may be long after their modification time.
ARRIVED_FILES_SCHEMA = "path string, modified_at timestamp, arrived_at timestamp, size_bytes bigint, content binary"
# Load log of landed files.
LOADED_INPUTS_SCHEMA = "path string, loaded_at timestamp, rows_loaded bigint"
# Daily runs already done (run_day is a local day).
FINISHED_DAYS_SCHEMA = "run_day date, finished_at timestamp"

SCHEMAS = {
    "questions": QUESTIONS_SCHEMA,
    "answers": ANSWERS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "users": USERS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "arrived_files": ARRIVED_FILES_SCHEMA,
    "loaded_inputs": LOADED_INPUTS_SCHEMA,
    "finished_days": FINISHED_DAYS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def collection_scan(spark: SparkSession, source: str, schema: str, format: str = "json", **options) -> DataFrame:
    """Read schemaless documents (JSON Lines by default) under a declared schema.

    Fields are matched by name; a document missing a field gives null.
    """
    return spark.read.format(format).schema(schema).options(**options).load(source)
