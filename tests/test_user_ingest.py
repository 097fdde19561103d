"""Body decoding, validation and the keyed upsert on hand-written fetches.

All names, addresses and passwords below are made up for the tests.
"""

from __future__ import annotations

import json
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableflow.functions.responses import USER_COLUMNS, decode_bodies
from tableflow.plans.users import run_user_ingest


def body(*users, extra=None) -> str:
    """A made-up API body holding ``users`` as results."""
    results = []
    for u in users:
        first, last, country, username, password, email = u
        results.append(
            {
                "name": {"title": "Mx", "first": first, "last": last},
                "location": {"country": country, "city": "Nowhere"},
                "login": {"username": username, "password": password, "uuid": "x"},
                "email": email,
                "gender": "n",
                **(extra or {}),
            }
        )
    return json.dumps({"results": results, "info": {"seed": "t"}}, ensure_ascii=False)


def user(email, first="Ann", last="Lee", country="Peru"):
    return (first, last, country, "u_" + email.split("@")[0], "pw", email)


STORED = [user("a@example.com", country="Chile"), user("z@example.com", country="Mali")]

FETCHES = [
    (1, body(user("a@example.com", country="Peru"))),
    (2, body(user("a@example.com", last="O'Neil", country="Korea, South"))),
    (3, body(user("A@example.com"))),
    (4, body(user("b@example.com"), user("c@example.com"))),
    (5, body(user("d@example.com", first="", last="Nguyễn"), extra={"phone": "1"})),
    (6, body(user("z@example.com", country=None))),
    (7, '{"results": []}'),
    (8, '{"error": "x"}'),
    (9, "{bad"),
]


def fetches_df(spark, fetches):
    return spark.createDataFrame(
        [(seq, b) for seq, b in fetches], "seq bigint, body string"
    ).withColumn("fetched_at", F.timestamp_seconds(F.col("seq") + 1_700_000_000)).withColumn(
        "landed_at", F.col("fetched_at")
    )


def test_decode_reasons(spark):
    rows = [
        (1, None),
        (2, "<html>error</html>"),
        (3, "[1, 2]"),
        (4, '{"results": "n/a"}'),
        (5, '{"results": []}'),
        (6, body(user("x@example.com", country=None))),
        (7, json.dumps({"results": [{"email": "y@example.com", "name": {"first": "Y"}}]})),
        (8, body(user("ok@example.com"))),
        (9, '{"results": [{"email": "t@example.com"'),
        (10, body(("Ann", "Lee", "Peru", "u_n", "pw", 42))),  # e-mail is a number, not a string
    ]
    df = decode_bodies(spark.createDataFrame(rows, "seq bigint, body string")).orderBy("seq").collect()
    assert [r.reason for r in df] == [
        "undecodable",
        "undecodable",
        "undecodable",
        "no_result",
        "no_result",
        "country",
        "lastname,country,username,password",
        None,
        "undecodable",
        "email",
    ]
    assert [r.valid for r in df] == [False] * 7 + [True, False, False]
    assert [r.n_results for r in df] == [None, None, None, None, 0, 1, 1, 1, None, 1]


def test_ingest_keeps_latest_and_rejects(spark, scratch):
    stored = spark.createDataFrame(STORED, ", ".join(f"{c} string" for c in USER_COLUMNS))
    out = run_user_ingest(spark, fetches_df(spark, FETCHES), stored, scratch)
    got = {r.email: r for r in out.collect()}
    assert sorted(got) == ["A@example.com", "a@example.com", "b@example.com", "d@example.com", "z@example.com"]
    assert got["a@example.com"].lastname == "O'Neil" and got["a@example.com"].country == "Korea, South"
    assert got["d@example.com"].firstname == "" and got["d@example.com"].lastname == "Nguyễn"
    assert got["z@example.com"].country == "Mali"
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert sorted((r.seq, r.reason) for r in rejected) == [(6, "country"), (7, "no_result"), (8, "no_result"), (9, "undecodable")]


def test_csv_staging_gives_the_same_table(spark, scratch):
    stored = spark.createDataFrame(STORED, ", ".join(f"{c} string" for c in USER_COLUMNS))
    via_json = run_user_ingest(spark, fetches_df(spark, FETCHES), stored, scratch + "/j")
    via_csv = run_user_ingest(spark, fetches_df(spark, FETCHES), stored, scratch + "/c", staging="csv")
    assert sorted(via_json.collect()) == sorted(via_csv.collect())


emails = st.sampled_from(["a@x.org", "A@x.org", "b@x.org", " c@x.org"])
texts = st.text(alphabet="ab ,'\"é\n", max_size=4)
batch_rows = st.lists(st.tuples(st.integers(1, 50), emails, texts), max_size=12)


def test_replay_day_reruns_alone_from_previous_snapshot(spark, scratch):
    import datetime as dt

    from tableflow.plans.users import replay_day
    from tableflow.sources.snapshots import publish_snapshot, read_snapshot, snapshot_versions

    ddl = ", ".join(f"{c} string" for c in USER_COLUMNS)
    stored = spark.createDataFrame(STORED, ddl)
    day1, day2 = dt.date(2023, 11, 1), dt.date(2023, 11, 2)
    # At most one row per e-mail and day, as the replay stages them.
    daily = spark.createDataFrame(
        [(1, *user("a@example.com", country="Peru"), day1), (2, *user("b@example.com"), day2), (3, *user("a@example.com", country="Fiji"), day2)],
        f"seq bigint, {ddl}, local_day date",
    )
    root = scratch + "/users"
    publish_snapshot(stored.withColumn("seq", F.lit(None).cast("bigint")), root, version=0)
    replay_day(spark, daily, root, day1, 1)
    # Day 2 "fails" before publishing; rerunning it alone from snapshot 1 completes the replay.
    replay_day(spark, daily, root, day2, 2)
    replay_day(spark, daily, root, day2, 2)
    assert snapshot_versions(spark, root) == [0, 1, 2]
    got = {r.email: r.country for r in read_snapshot(spark, root, version=2).collect()}
    assert got == {"a@example.com": "Fiji", "b@example.com": "Peru", "z@example.com": "Mali"}
    assert {r.email: r.country for r in read_snapshot(spark, root, version=1).collect()}["a@example.com"] == "Peru"


def test_users_table_ensure_refuses_nulls_and_keeps_rows(spark, scratch):
    from tableflow.plans.publish import insert_required
    from tableflow.sources.snapshots import table_ensure
    from tableflow.sources.tables import USERS_SCHEMA_REQUIRED

    root = scratch + "/users"
    assert table_ensure(spark, root, USERS_SCHEMA_REQUIRED).count() == 0
    rows = spark.createDataFrame(
        [("", "Lee", "Peru", "u1", "p", "a@x.org"), ("B", None, "Peru", "u2", "p", "b@x.org"), ("C", "D", "E", "u3", "p", None)],
        ", ".join(f"{c} string" for c in USER_COLUMNS),
    )
    table, refused = insert_required(spark, root, rows, list(USER_COLUMNS))
    assert [r.email for r in table.collect()] == ["a@x.org"]
    assert sorted(r.reason for r in refused.collect()) == ["email", "lastname"]
    again = table_ensure(spark, root, USERS_SCHEMA_REQUIRED)
    assert [tuple(r) for r in again.collect()] == [("", "Lee", "Peru", "u1", "p", "a@x.org")]
