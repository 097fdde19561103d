"""User-feed reports on a small hand-built feed of odd bodies, against their SQL.

Names, addresses and passwords below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import duck
from helpers import rows_of

from tableflow.plans import calendar, users
from tableflow.sources.tables import RESPONSES_SCHEMA, USERS_SCHEMA

UTC = dt.timezone.utc


def result(first, last, country, username, password, email):
    return {"name": {"first": first, "last": last}, "location": {"country": country},
            "login": {"username": username, "password": password}, "email": email}


def body(*results):
    return json.dumps({"results": list(results), "info": {}}, ensure_ascii=False)


def at(day, hour):
    return dt.datetime(2023, 12, day, hour, 0, tzinfo=UTC)


FEED = [
    (1, at(1, 10), at(1, 10), body(result("Ann", "O'Neil", "Korea, South", "ann", "p1", "ann@x.org"))),
    (2, at(1, 18), at(1, 19), body(result("Ann", "Lee", "Peru", "ann", "p2", "ann@x.org"), result("Bo", "X", "Y", "bo", "p", "bo@x.org"))),
    (2, at(1, 18), at(4, 2), body(result("Ann", "Lee", "Peru", "ann", "p2", "ann@x.org"), result("Bo", "X", "Y", "bo", "p", "bo@x.org"))),
    (3, at(2, 9), at(2, 9), body(result("", "Nguyễn", "Viet Nam", "ng", "p3", "Ann@x.org"))),
    (4, at(2, 12), at(2, 12), body(result("Cy", "Z", None, "cy", "p4", "cy@x.org"))),
    (5, at(3, 8), at(3, 8), '{"results": []}'),
    (6, at(3, 9), at(3, 9), '{"error": "rate limited"}'),
    (7, at(3, 10), at(3, 10), '{"results": [{"email": "t@x.org"'),
    (8, at(3, 11), at(3, 11), "<html><body>error</body></html>"),
    (9, at(3, 12), at(3, 12), None),
    (10, at(3, 16), at(9, 1), body(result("Di", "W", "Chile", "di", "p5", "ann@x.org "))),
    (11, at(3, 17), at(3, 17), body(result("Ed", "V", "Mali", None, None, "ed@x.org"))),
    # A fetch before the schedule starts, and one seq with two fetches of an address: the later one counts.
    (0, dt.datetime(2023, 10, 29, 20, tzinfo=UTC), at(1, 1), body(result("Gil", "Early", "Mali", "g", "p6", "gil@x.org"))),
    (13, at(4, 9), at(4, 9), body(result("Hal", "Z", "Peru", "h", "p7", "hal@x.org"))),
    (13, at(4, 12), at(4, 12), body(result("Hal", "A", "Chad", "h", "p7", "hal@x.org"))),
    (3, at(5, 9), at(5, 9), body(result("Late", "Lower", "Peru", "h", "p8", "hal@x.org"))),
    (12, at(4, 1), at(4, 1), json.dumps({"results": [{"name": {"first": "F"}, "email": 42}]})),
]
STORED = [
    ("Old", "Name", "Chile", "ann0", "p0", "ann@x.org"),
    ("Zed", "Q", "Tarsis, North", "zed", "pz", "zed@x.org"),
    ("", "Empty", "Mali", "em", "pe", "empty@x.org"),
]

CASES = {
    "response_scan": (users.response_scan, users.RESPONSE_SCAN_SQL),
    "response_decode": (users.response_decode, users.RESPONSE_DECODE_SQL),
    "response_flatten": (users.response_flatten, users.RESPONSE_FLATTEN_SQL),
    "user_validate": (users.user_validate, users.USER_VALIDATE_SQL),
    "users_json_stage": (users.users_json_stage, users.STAGED_USERS_SQL),
    "users_csv_stage": (users.users_csv_stage, users.STAGED_USERS_SQL),
    "users_upsert": (users.users_upsert, users.USERS_UPSERT_SQL),
    "user_ingest": (users.user_ingest, users.USER_INGEST_SQL),
    "user_ingest_csv_staged": (users.user_ingest_csv_staged, users.USER_INGEST_SQL),
    "users_snapshot_history": (users.users_snapshot_history, users.USERS_SNAPSHOT_HISTORY_SQL),
    "user_ingest_daily_replay": (users.user_ingest_daily_replay, users.USER_INGEST_SQL),
    "user_changes": (users.user_changes, users.USER_CHANGES_SQL),
    "users_as_of_day": (users.users_as_of_day, users.USERS_AS_OF_DAY_SQL),
    "users_per_country": (users.users_per_country, users.USERS_PER_COUNTRY_SQL),
    "email_case_collisions": (users.email_case_collisions, users.EMAIL_CASE_COLLISIONS_SQL),
    "country_changes": (users.country_changes, users.COUNTRY_CHANGES_SQL),
    "daily_new_users": (users.daily_new_users, users.DAILY_NEW_USERS_SQL),
    "rejected_responses_by_reason": (users.rejected_responses_by_reason, users.REJECTED_RESPONSES_BY_REASON_SQL),
    "responses_per_local_day": (users.responses_per_local_day, users.RESPONSES_PER_LOCAL_DAY_SQL),
    "late_responses": (users.late_responses, users.LATE_RESPONSES_SQL),
    "response_weekday": (calendar.response_weekday, calendar.RESPONSE_WEEKDAY_SQL),
    "response_local_day": (calendar.response_local_day, calendar.RESPONSE_LOCAL_DAY_SQL),
    "weekday_route": (calendar.weekday_route, calendar.WEEKDAY_ROUTE_SQL),
    "daily_backfill_catchup": (calendar.daily_backfill_catchup, calendar.DAILY_BACKFILL_CATCHUP_SQL),
}


@pytest.fixture(scope="module")
def feed_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-feed"))
    spark.createDataFrame(FEED, RESPONSES_SCHEMA).coalesce(1).write.parquet(f"{folder}/responses.parquet")
    spark.createDataFrame(STORED, USERS_SCHEMA).coalesce(1).write.parquet(f"{folder}/users.parquet")
    done = [(dt.date(2023, 12, 2), dt.datetime(2023, 12, 2, 18, 0, tzinfo=UTC)), (dt.date(2023, 12, 4), at(4, 20))]
    spark.createDataFrame(done, "run_day date, finished_at timestamp").coalesce(1).write.parquet(f"{folder}/finished_days.parquet")
    for name, schema in [
        ("questions", "Id bigint, OwnerUserId string, CreationDate string, ClosedDate string, Score int, Title string, Body string"),
        ("answers", "Id bigint, OwnerUserId string, CreationDate string, ParentId bigint, Score int, Body string"),
        ("landed_files", "path string, modified_at timestamp, size_bytes bigint, content binary"),
        ("loaded_inputs", "path string, loaded_at timestamp, rows_loaded bigint"),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_feed_matches_sql(spark, feed_tables, name):
    query, sql = CASES[name]
    assert rows_of(query(spark, feed_tables).collect()) == rows_of(duck(feed_tables).execute(sql).fetchall())


def test_odd_feed_ingest_result(spark, feed_tables):
    got = {r.email: r for r in users.user_ingest(spark, feed_tables).collect()}
    assert sorted(got) == ["Ann@x.org", "ann@x.org", "ann@x.org ", "empty@x.org", "gil@x.org", "hal@x.org", "zed@x.org"]
    assert (got["ann@x.org"].lastname, got["ann@x.org"].country) == ("Lee", "Peru")
    assert got["hal@x.org"].country == "Chad"
    assert got["Ann@x.org"].firstname == "" and got["zed@x.org"].country == "Tarsis, North"
    reasons = {r.seq: r.reason for r in users.user_validate(spark, feed_tables).collect()}
    assert reasons[4] == "country" and reasons[11] == "username,password" and reasons[12] == "lastname,country,username,password,email"
    assert [reasons[s] for s in (5, 6, 7, 8, 9)] == ["no_result", "no_result", "undecodable", "undecodable", "undecodable"]


def test_history_gives_the_table_of_any_day(spark, feed_tables):
    for day in (dt.date(2023, 10, 30), dt.date(2023, 12, 2), dt.date(2023, 12, 5)):
        table = users.users_snapshot_history(spark, feed_tables, day).select(*users.USER_COLUMNS)
        assert rows_of(table.collect()) == rows_of(users.users_as_of_day(spark, feed_tables, day).collect())
