"""The daily Q&A job day by day, and tables that are replaced together."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tableflow.plans import publish, submit
from tableflow.plans.publish import MissingInput, load_parsed, qa_etl_daily_runs, qa_job, replay_daily_runs
from tableflow.sources.landing import ANSWERS_HEADER, QUESTIONS_HEADER, unpack_landed
from tableflow.sources.snapshots import path_exists, publish_snapshot, read_release, read_snapshot, snapshot_versions
from test_landing import brute_sources

# Made-up exports.
QUESTIONS = f"{QUESTIONS_HEADER}\n1,7,2020-01-01,NA,3,t,b\n2,7,2020-01-01,NA,3,t,b\n".encode()
ANSWERS = f"{ANSWERS_HEADER}\n5,8,2020-01-02,1,3,b\nNA,8,2020-01-02,2,3,b\n".encode()


def landed(spark, *files):
    rows = [(path, dt.datetime(2024, 1, day, 23, 30, tzinfo=dt.timezone.utc), bytearray(content)) for path, day, content in files]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")


def test_a_day_with_a_missing_input_leaves_the_tables_alone(spark, scratch):
    files = landed(
        spark, ("page.csv", 1, b"<html>"), ("a.csv", 2, ANSWERS), ("q.csv", 4, QUESTIONS), ("late.csv", 7, f"{ANSWERS_HEADER}\n6,8,2020-01-02,2,3,b\n".encode())
    )
    runs = replay_daily_runs(spark, files, scratch).orderBy("run_day").collect()
    assert [(r.run_day.day, *r[1:]) for r in runs] == [(1, "questions,answers", None, None, None), (2, "questions", None, None, None), (4, None, 2, 2, 1), (7, None, 2, 3, 2)]
    assert {tuple(r) for r in read_release(spark, f"{scratch}/tables", "outputs").collect()} == {(1, 1), (2, 1)}
    with pytest.raises(MissingInput, match="questions"):
        load_parsed(unpack_landed(files.filter("path = 'a.csv'")), f"{scratch}/tables")
    assert read_release(spark, f"{scratch}/tables", "answers").count() == 3


def test_records_are_typed_once_for_all_days(spark, scratch, monkeypatch):
    typed = []
    for name in ("normalise_questions", "normalise_answers"):
        plain = getattr(publish, name)
        monkeypatch.setattr(publish, name, lambda rows, name=name, plain=plain: typed.append(name) or plain(rows))
    files = landed(spark, ("q.csv", 1, QUESTIONS), ("a.csv", 2, ANSWERS), ("page.csv", 3, b"<html>"), ("again.csv", 4, ANSWERS))
    runs = replay_daily_runs(spark, files, scratch).orderBy("run_day").collect()
    assert [r.answer_rows for r in runs] == [None, 2, 2, 4]
    assert sorted(typed) == ["normalise_answers", "normalise_questions"]
    # Every successful run has replaced the whole tables, and the rejected sources are those of the last one.
    assert [read_snapshot(spark, f"{scratch}/tables/answers", version=v).count() for v in snapshot_versions(spark, f"{scratch}/tables/answers")] == [2, 2, 4]
    assert [r.path for r in spark.read.parquet(f"{scratch}/tables/rejected").collect()] == ["page.csv"]


def test_a_missing_input_is_named_before_any_write(spark, scratch):
    with pytest.raises(MissingInput, match="answers"):
        qa_job(spark, landed(spark, ("q.csv", 1, QUESTIONS)), scratch)
    assert not path_exists(spark, scratch)


def test_a_run_broken_off_shows_no_new_table(spark, scratch):
    load_parsed(unpack_landed(landed(spark, ("q.csv", 1, QUESTIONS), ("a.csv", 1, ANSWERS))), scratch)
    publish_snapshot(spark.range(5), f"{scratch}/questions")  # as if the next run had ended here
    assert read_release(spark, scratch, "questions").count() == 2


def test_runs_equal_a_plain_reading(spark, sf001):
    table = os.path.join(sf001, "landed_files.parquet")
    days = dict(duckdb.sql(f"SELECT path, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) FROM read_parquet('{table}')").fetchall())
    sources, expected = brute_sources(sf001), []
    for day in sorted(set(days.values())):
        rows = {kind: [r for p, _, k, _, recs in sources if k == kind and days[p] <= day for r in recs] for kind in ("questions", "answers")}
        missing = [kind for kind in rows if not any(k == kind and days[p] <= day for p, _, k, _, _ in sources)]
        if missing:
            expected.append((day, ",".join(missing), None, None, None))
        else:
            parents = {r[3] for r in rows["answers"] if r[0].isdigit()}
            answered = {r[0] for r in rows["questions"] if r[0].isdigit()} & parents
            expected.append((day, None, len(rows["questions"]), len(rows["answers"]), len(answered)))
    assert [tuple(r) for r in qa_etl_daily_runs(spark, sf001).orderBy("run_day").collect()] == expected


def test_the_submitted_job_publishes_the_counts(spark, scratch, monkeypatch):
    files = landed(spark, ("q.csv", 1, QUESTIONS), ("a.csv", 1, ANSWERS))
    files.selectExpr("path", "modified_at", "length(content) as size_bytes", "content").write.parquet(f"{scratch}/landed")
    monkeypatch.setattr(type(spark), "stop", lambda self: None)  # the tests go on with this session
    submit.main(["qa-etl", "--landed", f"{scratch}/landed", "--workdir", f"{scratch}/etl"])
    assert [tuple(r) for r in read_release(spark, f"{scratch}/etl", "outputs").collect()] == [(1, 1)]
