"""Stream jobs: results independent of batching, restarts neither lose nor repeat.

The feed rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os


from tableflow.functions.responses import USER_COLUMNS
from tableflow.plans.users import ingest_users
from tableflow.sources.tables import RESPONSES_SCHEMA
from tableflow.streaming.answers import answers_per_question_live, read_answer_stream
from tableflow.streaming.feed import daily_counts_feed, dedup_feed, quarantine_feed, route_feed
from tableflow.streaming.users import ingest_users_stream

USERS_DDL = ", ".join(f"{c} string" for c in USER_COLUMNS)
T0 = dt.datetime(2024, 1, 6, 16, 0, tzinfo=dt.timezone.utc)  # a Saturday, 23:00 local


def fake_body(email, country="Peru"):
    return json.dumps(
        {"results": [{"name": {"first": "F", "last": "L"}, "location": {"country": country},
                      "login": {"username": "u", "password": "p"}, "email": email}]}
    )


def feed_rows():
    rows = []
    for i in range(1, 13):
        fetched = T0 + dt.timedelta(hours=3 * i)
        email = ["a@x.org", "b@x.org", "a@x.org", "c@x.org"][i % 4]
        rows.append((i, fetched, fetched + dt.timedelta(minutes=1), fake_body(email, country=f"C{i}")))
    rows.append((5, rows[4][1], rows[4][2] + dt.timedelta(days=3), rows[4][3]))  # repeated landing
    rows.append((13, T0, T0 + dt.timedelta(days=4), fake_body("d@x.org")))  # lands late
    rows.append((14, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2), "{broken"))
    rows.append((2, rows[1][1], rows[1][2] + dt.timedelta(hours=5), rows[1][3]))  # repeated landing
    return sorted(rows, key=lambda r: r[2])


def land(spark, rows, folder, parts):
    """Write ``rows`` as ``parts`` files, oldest landing first."""
    size = -(-len(rows) // parts)
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, RESPONSES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k:03d}")
            local = folder[len("file:"):] if folder.startswith("file:") else folder
            for name in os.listdir(f"{local}/part{k:03d}"):
                os.utime(f"{local}/part{k:03d}/{name}", (1_700_000_000 + k, 1_700_000_000 + k))


def stream_of(spark, folder):
    return spark.readStream.schema(RESPONSES_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)


def test_user_stream_equals_batch_for_any_batching(spark, scratch):
    rows = feed_rows()
    stored = spark.createDataFrame([("S", "T", "Old", "u0", "p0", "a@x.org"), ("S", "T", "Keep", "u9", "p9", "z@x.org")], USERS_DDL)
    batch = sorted(ingest_users(spark.createDataFrame(rows, RESPONSES_SCHEMA), stored).collect())
    for parts in (1, 3, 7):
        folder = f"{scratch}/feed{parts}"
        land(spark, rows, folder, parts)
        got = ingest_users_stream(stream_of(spark, folder), stored, f"{scratch}/job{parts}").collect()
        assert sorted(got) == batch


def test_user_stream_restart_reads_only_new_files(spark, scratch):
    rows = feed_rows()
    stored = spark.createDataFrame([], USERS_DDL)
    folder = f"{scratch}/feed"
    land(spark, rows[:8], folder, 2)
    ingest_users_stream(stream_of(spark, folder), stored, f"{scratch}/job")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    spark.createDataFrame(rows[8:], RESPONSES_SCHEMA).coalesce(1).write.parquet(f"{folder}/later")
    for name in os.listdir(f"{local}/later"):
        os.utime(f"{local}/later/{name}", (1_800_000_000, 1_800_000_000))
    got = ingest_users_stream(stream_of(spark, folder), stored, f"{scratch}/job").collect()
    assert sorted(got) == sorted(ingest_users(spark.createDataFrame(rows, RESPONSES_SCHEMA), stored).collect())


def test_dedup_quarantine_and_daily_counts(spark, scratch):
    rows = feed_rows()
    folder = f"{scratch}/feed"
    land(spark, rows, folder, 4)
    dedup = dedup_feed(stream_of(spark, folder), f"{scratch}/d", f"{scratch}/dc").collect()
    assert sorted(r.seq for r in dedup) == list(range(1, 15))
    first = {}
    for seq, _, landed, _ in rows:
        first[seq] = min(first.get(seq, landed), landed)
    assert all(r.landed_at.replace(tzinfo=dt.timezone.utc) == first[r.seq] for r in dedup)
    # A restart with nothing new emits nothing more.
    again = dedup_feed(stream_of(spark, folder), f"{scratch}/d", f"{scratch}/dc").collect()
    assert len(again) == len(dedup)
    rejected = quarantine_feed(stream_of(spark, folder), f"{scratch}/q", f"{scratch}/qc").collect()
    assert [(r.seq, r.reason) for r in rejected] == [(14, "undecodable")]
    counts = daily_counts_feed(stream_of(spark, folder), f"{scratch}/f", f"{scratch}/late", f"{scratch}/fc").collect()
    assert sum(r.on_time + r.late for r in counts) == 14
    assert sum(r.late for r in counts) == 1
    assert spark.read.parquet(f"{scratch}/late").count() == 1


def test_route_stream_skips_sunday(spark, scratch):
    rows = feed_rows()
    folder = f"{scratch}/feed"
    land(spark, rows, folder, 3)
    routed = route_feed(stream_of(spark, folder), f"{scratch}/r", f"{scratch}/rc").collect()
    sundays = sum(1 for r in rows if r[1].weekday() == 6)
    assert len(routed) + sundays == len(rows)
    assert all(r.route == "task_for_" + r.day and r.day != "sunday" for r in routed)


def test_answer_stream_counts_match_batch(spark, scratch):
    questions = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "Id bigint")
    answers = [(10 + i, "1", "2020-01-01", [1, 2, 2, 9, None][i % 5], 0, "b") for i in range(20)]
    folder = f"{scratch}/answers"
    for k in range(4):
        spark.createDataFrame(answers[k * 5:(k + 1) * 5], "Id bigint, OwnerUserId string, CreationDate string, ParentId bigint, Score int, Body string").coalesce(1).write.parquet(f"{folder}/p{k}")
    stream = read_answer_stream(spark, f"{folder}/*", files_per_batch=1)
    got = sorted(tuple(r) for r in answers_per_question_live(stream, questions, f"{scratch}/job").collect())
    assert got == [(1, 4), (2, 16)]


def test_landing_stream_reads_each_file_once(spark, scratch):
    import io
    import zipfile

    from tableflow.sources.landing import ANSWERS_HEADER, QUESTIONS_HEADER
    from tableflow.streaming.landing import ingest_landing, read_landing

    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    landing = os.path.join(local, "landing")
    os.makedirs(os.path.join(landing, "day1"))
    os.makedirs(os.path.join(landing, "day2"))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("Answers.csv", ANSWERS_HEADER + '\n1,7,2020-01-01,5,0,"multi\nline"\n2,NA,2020-01-02,5,1,x\n')
    # Made-up landed files: an archive named like a CSV, a plain CSV and an HTML page.
    files = {
        "day1/answers.csv": buffer.getvalue(),
        "day1/questions.csv": (QUESTIONS_HEADER + "\n5,9,2020-01-01,NA,3,Title,Body\n").encode(),
        "day1/page.csv": b"<html>sign in</html>\n",
    }
    for i, (name, data) in enumerate(files.items()):
        with open(os.path.join(landing, name), "wb") as handle:
            handle.write(data)
        os.utime(os.path.join(landing, name), (1_700_000_000 + i, 1_700_000_000 + i))
    job = scratch + "/job"
    first = ingest_landing(read_landing(spark, landing, files_per_batch=1), job).collect()
    assert sorted(tuple(r) for r in first) == [
        ("day1/answers.csv", "Answers.csv", "answers", 2),
        ("day1/questions.csv", None, "questions", 1),
    ]
    with open(os.path.join(landing, "day2", "more.csv"), "wb") as handle:
        handle.write((QUESTIONS_HEADER + "\n6,9,2020-01-02,NA,1,T,B\n7,9,2020-01-02,NA,1,T,B\n").encode())
    os.utime(os.path.join(landing, "day2", "more.csv"), (1_800_000_000, 1_800_000_000))
    second = ingest_landing(read_landing(spark, landing, files_per_batch=1), job).collect()
    assert len(second) == 3 and ("day2/more.csv", None, "questions", 2) in [tuple(r) for r in second]
    assert spark.read.parquet(job + "/questions").count() == 3
    assert spark.read.parquet(job + "/quarantine").count() == 1


def test_stream_upsert_recovers_from_a_failed_batch(spark, scratch):
    import pytest

    from tableflow.streaming.keyed import stream_upsert

    schema = "seq bigint, k string, v string"
    folder = f"{scratch}/records"
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    batches = [[(1, "a", "one"), (2, "b", "two")], [(3, "a", "three"), (1, "c", "late")], [(4, "b", "four")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/p{i}")
        for name in os.listdir(f"{local}/p{i}"):
            os.utime(f"{local}/p{i}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    initial = spark.createDataFrame([("a", "stored"), ("z", "kept")], "k string, v string")

    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(folder)

    def failing(batch, batch_id):
        if batch_id == 1:
            raise RuntimeError("made-up failure of the second batch")
        return batch

    with pytest.raises(Exception):
        stream_upsert(stream(), initial, ["k"], "seq", f"{scratch}/job", failing)
    got = stream_upsert(stream(), initial, ["k"], "seq", f"{scratch}/job")
    assert sorted(tuple(r) for r in got.collect()) == [("a", "three"), ("b", "four"), ("c", "late"), ("z", "kept")]


def test_dedup_keeps_a_fetch_once_across_days(spark, scratch):
    # Made-up dirty feed: seq 7 lands again two days later with another fetch time.
    rows = [
        (7, T0, T0 + dt.timedelta(minutes=1), None),
        (8, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2), fake_body("e@x.org")),
        (7, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, minutes=1), fake_body("f@x.org")),
    ]
    folder = f"{scratch}/feed"
    land(spark, rows, folder, 3)
    dedup = dedup_feed(stream_of(spark, folder), f"{scratch}/d", f"{scratch}/dc").collect()
    assert sorted((r.seq, r.body) for r in dedup) == [(7, None), (8, fake_body("e@x.org"))]
    counts = daily_counts_feed(stream_of(spark, folder), f"{scratch}/f", f"{scratch}/late", f"{scratch}/fc").collect()
    assert sum(r.on_time + r.late for r in counts) == 2
