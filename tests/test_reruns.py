"""Late files, damaged input and second runs; all records below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from tableflow.functions.responses import decode_bodies
from tableflow.plans import landing, publish
from tableflow.plans.calendar import backfill
from tableflow.plans.users import replay_day, run_user_ingest
from tableflow.sources.landing import ANSWERS_HEADER, source_summary, unpack_landed
from tableflow.sources.snapshots import publish_snapshot, read_snapshot
from tableflow.streaming.feed import dedup_feed, read_feed

USER = {
    "name": {"first": "Ann", "last": "Lee"},
    "location": {"country": "Peru"},
    "login": {"username": "u", "password": "p"},
    "email": "ann@mail.example",
}


def feed(spark, rows):
    columns = "seq bigint, fetched_at timestamp, landed_at timestamp, body string"
    return spark.createDataFrame([(s, t, t, b) for s, t, b in rows], columns)


def test_only_the_first_result_counts(spark):
    bodies = [
        {"results": [USER, "junk"]},
        {"results": [{**USER, "login": "none"}]},
        {"results": [{**USER, "location": ["x"]}]},
    ]
    rows = spark.createDataFrame([(i, json.dumps(b)) for i, b in enumerate(bodies)], "seq int, body string")
    assert [r.reason for r in decode_bodies(rows).orderBy("seq").collect()] == [None, "username,password", "country"]


def test_a_restarted_stream_reads_late_files(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    source = f"{scratch}/feed"
    feed(spark, [(1, day, "a")]).coalesce(1).write.parquet(source)
    assert dedup_feed(read_feed(spark, source), f"{scratch}/out", f"{scratch}/checkpoint").count() == 1
    before = set(os.listdir(source))
    feed(spark, [(2, day, "b")]).coalesce(1).write.mode("append").parquet(source)
    late = time.time() - 8 * 86_400
    for name in set(os.listdir(source)) - before:
        os.utime(f"{source}/{name}", (late, late))
    assert dedup_feed(read_feed(spark, source), f"{scratch}/out", f"{scratch}/checkpoint").count() == 2


def test_damaged_archives_give_no_rows_and_long_fields_load(spark):
    text = f'{ANSWERS_HEADER}\n1,2,2024-01-01,3,4,"{"x" * 200_000}"\n'
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("Answers_1.csv", text)
    broken = bytearray(whole.getvalue())
    broken[60] ^= 0xFF
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    files = [("a.zip", whole.getvalue()), ("b.zip", bytes(broken)), ("c.csv", empty.getvalue())]
    parsed = unpack_landed(spark.createDataFrame(files, "path string, content binary"))
    assert {(r.path, r.kind, r.records) for r in source_summary(parsed).collect()} == {("a.zip", "answers", 1), ("b.zip", "unreadable", None)}
    assert [r.path for r in parsed.filter("record_no > 0").collect()] == ["a.zip"]


def test_a_second_ingest_changes_nothing(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    fetches = feed(spark, [(1, day, json.dumps({"results": [USER]})), (2, day, "{bad")])
    stored = spark.createDataFrame([("Z", "Z", "Mali", "z", "z", "z@mail.example")], "firstname string, lastname string, country string, username string, password string, email string")
    runs = [sorted(map(tuple, run_user_ingest(spark, fetches, stored, scratch).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_a_second_backfill_selects_nothing(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (2, 3)]
    fetches = feed(spark, [(d.day, dt.datetime(2024, 1, d.day, 5), "x") for d in days])
    done = spark.createDataFrame([], "run_day date, finished_at timestamp")
    run = lambda done: backfill(fetches, done, f"{scratch}/days", f"{scratch}/done", dt.date(2024, 1, 1), dt.date(2024, 1, 5), True)
    first = run(done)
    assert first.count() == 2
    logged = read_snapshot(spark, f"{scratch}/done")
    assert run(logged).count() == 0
    assert read_snapshot(spark, f"{scratch}/done").count() == 2


def test_a_replayed_day_keeps_newer_fetches(spark, scratch):
    columns = "firstname string, lastname string, country string, username string, password string, email string, seq bigint"
    publish_snapshot(spark.createDataFrame([], columns), f"{scratch}/users", version=0)
    rows = [("Ann", "Lee", c, "u", "p", "ann@mail.example", s, dt.date(2024, 1, d)) for c, s, d in (("Peru", 9, 1), ("Chile", 5, 2))]
    daily = spark.createDataFrame(rows, columns + ", local_day date")
    for version in (1, 2):
        replay_day(spark, daily, f"{scratch}/users", dt.date(2024, 1, version), version)
    assert [r.country for r in read_snapshot(spark, f"{scratch}/users", version=2).collect()] == ["Peru"]


def test_load_broken_off_before_its_log_adds_no_row_twice(spark, scratch):
    # Made-up file; the log of the first load is left unread, as if it had never been written.
    content = b"Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n1,2,2020-01-01,NA,3,t,b\n"
    landed = spark.createDataFrame([("a.csv", bytearray(content))], "path string, content binary")
    tables = [f"{scratch}/{name}" for name in ("questions", "answers", "quarantine")]
    for run in range(2):
        log = f"{scratch}/log-{run}"
        spark.createDataFrame([], landing.LOAD_LOG_SCHEMA).write.parquet(log)
        loaded = landing.load_new_files(spark, landed, log, *tables, f"{scratch}/parsed-{run}").collect()
        assert [(r.path, r.records) for r in loaded] == [("a.csv", 1)]
    assert spark.read.parquet(tables[0]).count() == 1


def test_qa_job_stores_normalised_tables_and_needs_both_inputs(spark, scratch):
    # Made-up exports.
    questions = b"Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n1, 7 ,2020-01-01T10:00:00Z,NA,3,t,b\n"
    answers = b"Id,OwnerUserId,CreationDate,ParentId,Score,Body\n5,8,2020-01-02,1,3,b\n"
    files = [("q.csv", bytearray(questions)), ("a.csv", bytearray(answers))]
    landed = spark.createDataFrame(files, "path string, content binary")
    assert [tuple(r) for r in publish.qa_job(spark, landed, f"{scratch}/etl").collect()] == [(1, 1)]
    stored = read_snapshot(spark, f"{scratch}/etl/questions").first()
    assert (stored.OwnerUserId, str(stored.CreationDate), stored.ClosedDate) == (7, "2020-01-01", None)
    with pytest.raises(ValueError, match="answers"):
        publish.qa_job(spark, landed.filter("path = 'q.csv'"), f"{scratch}/etl")
    assert read_snapshot(spark, f"{scratch}/etl/questions").count() == 1
