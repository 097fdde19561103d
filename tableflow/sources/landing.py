"""Unpacking of landed files: zip archives and plain CSV held as bytes.

The landing table has one row per file with its raw ``content``.  Archives are
recognised by their bytes (a zip saved under a ``.csv`` name is still an
archive), every ``.csv`` member or plain ``.csv`` file becomes a *source*, and
a source is accepted only when its first line is exactly the questions or the
answers header.  A reordered header, an HTML error page saved as ``.csv`` or a
note is never read by position.

Archives are split into their members first
(:mod:`tableflow.sources.archives`), which are then parsed side by side, each
as a stream by :mod:`csv`, which keeps quoted newlines and doubled quotes.  The
output is one row per source (``record_no = 0``) plus one row per data record
(``record_no >= 1``) holding the raw field texts, so a single pass feeds both
the file check and the typed tables.  Output batches are bounded by rows.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.functions.casts import whole_number
from tableflow.sources.archives import BROKEN, csv_text, first_line, split_sources

# Header lines of the two CSV exports, as they must appear on the first line.
QUESTIONS_HEADER = "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body"
ANSWERS_HEADER = "Id,OwnerUserId,CreationDate,ParentId,Score,Body"

PARSED_SCHEMA = "path string, member string, kind string, records bigint, record_no bigint, fields array<string>"


HEADERS = {QUESTIONS_HEADER: "questions", ANSWERS_HEADER: "answers"}


def unpack_landed(landed: DataFrame, batch_rows: int = 10_000) -> DataFrame:
    """Sources and raw records of landed files (see module doc).

    ``landed`` needs ``path`` and ``content``; only those columns are read.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        rows: list[tuple] = []

        def frame() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["path", "member", "kind", "records", "record_no", "fields"])

        for batch in batches:
            for path, member, form, content in zip(*(batch[c] for c in ("path", "member", "form", "content"))):
                count = None
                if not (member or path).endswith(".csv") and (member or form != BROKEN):
                    kind = "ignored"
                elif (text := csv_text(form, content)) is None:
                    kind = "unreadable"
                else:
                    kind = HEADERS.get(first_line(text), "bad_header")
                    if kind != "bad_header":
                        count = 0
                        for record in csv.reader(text):
                            if record:
                                count += 1
                                rows.append((path, member, kind, None, count, record))
                                if len(rows) >= batch_rows:
                                    yield frame()
                                    rows = []
                rows.append((path, member, kind, count, 0, None))
        yield frame()

    return split_sources(landed).mapInPandas(parse, PARSED_SCHEMA)


def source_summary(parsed: DataFrame) -> DataFrame:
    """One row per source: path, member, kind and record count."""
    return parsed.filter(F.col("record_no") == 0).select("path", "member", "kind", "records")


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def question_records(parsed: DataFrame) -> DataFrame:
    """Typed question rows of accepted sources, with their source path and member."""
    return parsed.filter((F.col("kind") == "questions") & (F.col("record_no") > 0)).select(
        "path",
        "member",
        whole_number(_field(0), "bigint").alias("Id"),
        _field(1).alias("OwnerUserId"),
        _field(2).alias("CreationDate"),
        _field(3).alias("ClosedDate"),
        whole_number(_field(4), "int").alias("Score"),
        _field(5).alias("Title"),
        _field(6).alias("Body"),
    )


def answer_records(parsed: DataFrame) -> DataFrame:
    """Typed answer rows of accepted sources, with their source path and member."""
    return parsed.filter((F.col("kind") == "answers") & (F.col("record_no") > 0)).select(
        "path",
        "member",
        whole_number(_field(0), "bigint").alias("Id"),
        _field(1).alias("OwnerUserId"),
        _field(2).alias("CreationDate"),
        whole_number(_field(3), "bigint").alias("ParentId"),
        whole_number(_field(4), "int").alias("Score"),
        _field(5).alias("Body"),
    )


def stage_parsed(parsed: DataFrame, path: str) -> DataFrame:
    """Write the parsed landing output once and read it back.

    Later steps (file check, question and answer tables) then read Parquet
    instead of unpacking the archives again, and the lineage is cut.
    """
    parsed.write.mode("overwrite").parquet(path)
    return parsed.sparkSession.read.schema(PARSED_SCHEMA).parquet(path)
