"""Weekday names, routes, local days and backfill selection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tableflow.functions.calendar import local_day, route_for_weekday, utc_date, weekday_name
from tableflow.operators.incremental import missing_days


def test_weekday_names_and_routes(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 5),), (dt.date(2023, 11, 6),), (dt.date(2023, 11, 11),)], "d date")
    got = df.select(weekday_name("d").alias("n")).select("n", route_for_weekday("n").alias("r")).collect()
    assert [(r.n, r.r) for r in got] == [("sunday", None), ("monday", "task_for_monday"), ("saturday", "task_for_saturday")]


def test_local_day_edges_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2023-11-04 16:59:59",), ("2023-11-04 17:00:00",)], "s string").select(
        F.to_utc_timestamp(F.col("s").cast("timestamp_ntz"), "UTC").alias("ts")
    )
    expected = [dt.date(2023, 11, 4), dt.date(2023, 11, 5)]
    for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(local_day("ts")).collect()]
            utc = [r[0] for r in df.select(utc_date("ts")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected
        assert utc == [dt.date(2023, 11, 4), dt.date(2023, 11, 4)]


def test_missing_days_with_and_without_catchup(spark):
    rows = spark.createDataFrame([(dt.date(2023, 11, d), d) for d in range(1, 6)], "day date, n int")
    done = spark.createDataFrame([(dt.date(2023, 11, 2),)], "run_day date")
    start, until = dt.date(2023, 11, 1), dt.date(2023, 11, 5)
    caught = missing_days(rows, "day", done, "run_day", start, until, catchup=True)
    assert sorted(r.n for r in caught.collect()) == [1, 3, 4]
    latest = missing_days(rows, "day", done, "run_day", start, until, catchup=False)
    assert [r.n for r in latest.collect()] == [4]
    done_too = done.unionByName(spark.createDataFrame([(dt.date(2023, 11, 4),)], "run_day date"))
    assert missing_days(rows, "day", done_too, "run_day", start, until, catchup=False).count() == 0
