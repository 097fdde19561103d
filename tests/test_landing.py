"""Landed file parsing against a brute-force reading of the same bytes."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import duckdb

from tableflow.plans.landing import landed_csv_ingest, landed_file_check, skip_loaded_files, zip_csv_ingest
from tableflow.plans.publish import qa_etl
from tableflow.sources.landing import ANSWERS_HEADER, QUESTIONS_HEADER, source_summary, unpack_landed


def brute_sources(tables_dir):
    """(path, member, kind, records, rows) per source, read with the standard library."""
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{os.path.join(tables_dir, 'landed_files.parquet')}')").fetchall()
    out = []

    def source(path, member, name, data):
        if not name.endswith(".csv"):
            out.append((path, member, "ignored", None, []))
            return
        text = data.decode("utf-8", errors="replace")
        first, _, rest = text.partition("\n")
        kind = {QUESTIONS_HEADER: "questions", ANSWERS_HEADER: "answers"}.get(first.rstrip("\r"))
        if kind is None:
            out.append((path, member, "bad_header", None, []))
            return
        records = [r for r in csv.reader(io.StringIO(rest, newline="")) if r]
        out.append((path, member, kind, len(records), records))

    for path, content in rows:
        data = bytes(content)
        if data[:4] == b"PK\x03\x04":
            archive = zipfile.ZipFile(io.BytesIO(data))
            for info in archive.infolist():
                source(path, info.filename, info.filename, archive.read(info))
        else:
            source(path, None, path, data)
    return out


def test_file_check_matches_brute_force(spark, sf001):
    expected = sorted((p, m, k, n) for p, m, k, n, _ in brute_sources(sf001))
    got = sorted(tuple(r) for r in landed_file_check(spark, sf001).collect())
    assert got == expected
    assert {k for _, _, k, _ in got} >= {"questions", "answers", "bad_header", "ignored"}


def test_plain_and_zip_ingest_match_brute_force(spark, sf001):
    sources = brute_sources(sf001)
    plain = [(p, r) for p, m, k, _, recs in sources if m is None and k == "questions" for r in recs]
    got = landed_csv_ingest(spark, sf001).collect()
    assert sorted((r.path, r.Title, r.Body, r.OwnerUserId) for r in got) == sorted((p, r[5], r[6], r[1]) for p, r in plain)
    zipped = [(p, m, r) for p, m, k, _, recs in sources if m is not None and k == "answers" for r in recs]
    got = zip_csv_ingest(spark, sf001).collect()
    assert sorted((r.path, r.member, r.Body) for r in got) == sorted((p, m, r[5]) for p, m, r in zipped)


def test_qa_etl_counts_landed_posts(spark, sf001):
    sources = brute_sources(sf001)

    def whole(v):
        return int(v) if v.lstrip("+-").isdigit() else None

    qids = [whole(r[0]) for _, _, k, _, recs in sources if k == "questions" for r in recs]
    parents = [whole(r[3]) for _, _, k, _, recs in sources if k == "answers" for r in recs if whole(r[0]) is not None]
    expected = {}
    for q in set(x for x in qids if x is not None):
        n = sum(1 for p in parents if p == q)
        if n:
            expected[q] = qids.count(q) * n
    got = {r.Id: r.number_of_answers for r in qa_etl(spark, sf001).collect()}
    assert got == expected


def test_zip_detected_by_content(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("Answers_1.csv", ANSWERS_HEADER + "\n1,7,2020-01-01,5,0,\"x,\n\"\"y\"\"\"\n")
        archive.writestr("Answers_2.csv", ANSWERS_HEADER + "\n")
        archive.writestr("notes.txt", "hello")
    files = spark.createDataFrame(
        [("a/named_like.csv", buffer.getvalue()), ("b/page.csv", b"<html></html>\n"), ("c/q.csv", (QUESTIONS_HEADER + "\n").encode())],
        "path string, content binary",
    )
    got = sorted(tuple(r) for r in source_summary(unpack_landed(files)).collect())
    assert got == [
        ("a/named_like.csv", "Answers_1.csv", "answers", 1),
        ("a/named_like.csv", "Answers_2.csv", "answers", 0),
        ("a/named_like.csv", "notes.txt", "ignored", None),
        ("b/page.csv", None, "bad_header", None),
        ("c/q.csv", None, "questions", 0),
    ]
    body = unpack_landed(files).filter("record_no = 1").collect()[0].fields[5]
    assert body == 'x,\n"y"'


def test_skip_loaded_overwrite_returns_everything(spark, sf001):
    assert skip_loaded_files(spark, sf001, overwrite=True).count() == spark.read.parquet(
        os.path.join(sf001, "landed_files.parquet")
    ).count()


def test_incremental_load_matches_brute_force(spark, sf001, scratch):
    loaded_paths = {
        r[0]
        for r in duckdb.sql(f"SELECT path FROM read_parquet('{os.path.join(sf001, 'loaded_inputs.parquet')}')").fetchall()
    }
    expected = {}
    for path, _, kind, records, _ in brute_sources(sf001):
        if path not in loaded_paths and kind in ("questions", "answers"):
            expected[(path, kind)] = expected.get((path, kind), 0) + records
    from tableflow.plans.landing import load_new_files
    from tableflow.sources.tables import read_table

    log = scratch + "/log"
    read_table(spark, sf001, "loaded_inputs").write.parquet(log)
    got = load_new_files(
        spark, read_table(spark, sf001, "landed_files"), log, scratch + "/q", scratch + "/a", scratch + "/x", scratch + "/p"
    ).collect()
    assert {(r.path, r.kind): r.records for r in got} == expected
    appended = spark.read.parquet(scratch + "/q").count() + spark.read.parquet(scratch + "/a").count()
    assert appended == sum(expected.values())
