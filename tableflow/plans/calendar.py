"""Calendar jobs over the user feed: weekday routing and daily backfill.

A daily branch sends Monday to Saturday to a task per weekday and Sunday
nowhere; here every fetch is labelled and routed by its own timestamp and the
routed rows are written to one folder per route.  The daily schedule starts
at local midnight in Asia/Ho_Chi_Minh; backfill selects the fetches of the
local days that have not run and writes them as day partitions, overwriting
only those days, then records the days as finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.calendar import local_day, local_midnight, route_for_weekday, utc_date, weekday_name
from tableflow.operators.incremental import missing_days, write_day_partitions
from tableflow.sources.snapshots import publish_snapshot
from tableflow.sources.tables import read_table
from tableflow.sources.workspace import run_dir

ROUTED_SCHEMA = "seq bigint, fetched_at timestamp, day string, route string"
BACKFILL_SCHEMA = "seq bigint, fetched_at timestamp, body string, local_day date"
SCHEDULE_START = dt.date(2023, 11, 1)
SCHEDULE_UNTIL = dt.date(2024, 2, 1)


def label_weekday(responses: DataFrame) -> DataFrame:
    """seq, fetched_at, day (weekday of the UTC date) and route (null on Sunday)."""
    day = weekday_name(utc_date("fetched_at"))
    return responses.select("seq", "fetched_at", day.alias("day")).withColumn("route", route_for_weekday("day"))


def routed(responses: DataFrame) -> DataFrame:
    """Rows with a route: Monday to Saturday."""
    return label_weekday(responses).filter(F.col("route").isNotNull())


def response_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq and the weekday name of the UTC date of each fetch (Sunday included)."""
    return label_weekday(read_table(spark, tables_dir, "responses")).select("seq", "day")


def response_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, fetched_at and the local day of the daily schedule for each fetch."""
    responses = read_table(spark, tables_dir, "responses")
    return responses.select("seq", "fetched_at", local_day("fetched_at").alias("local_day"))


def write_routes(df: DataFrame, path: str) -> DataFrame:
    """Write routed rows, one folder per route, and read them back.

    Rebalanced on the route first, so each route gets a few files of
    advisory size rather than one per upstream task.
    """
    df.hint("rebalance", "route").write.mode("overwrite").partitionBy("route").parquet(path)
    return df.sparkSession.read.schema(ROUTED_SCHEMA).parquet(path).select("seq", "fetched_at", "day", "route")


def weekday_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-to-Saturday fetches written to one folder per route and read back."""
    rows = routed(read_table(spark, tables_dir, "responses"))
    return write_routes(rows, f"{run_dir(spark, 'weekday_route')}/routes")


def backfill(
    responses: DataFrame,
    done: DataFrame,
    out: str,
    done_root: str,
    start: dt.date,
    until: dt.date,
    catchup: bool,
) -> DataFrame:
    """Write the fetches of the days not yet run and record those days.

    Rows go to ``out`` partitioned by local day, overwriting only the days
    written; the days are appended to the finished-days table at
    ``done_root`` (a new snapshot), so a second run selects nothing.
    Returns the rows written.
    """
    spark = responses.sparkSession
    # The range on the fetch time reaches the scan; the day itself is computed.
    near = responses.filter((F.col("fetched_at") >= local_midnight(F.lit(start))) & (F.col("fetched_at") < local_midnight(F.lit(until))))
    labelled = near.select("seq", "fetched_at", "body", local_day("fetched_at").alias("local_day"))
    selected = missing_days(labelled, "local_day", done, "run_day", start, until, catchup=catchup)
    # At most one day for each day of the schedule.
    days = [r["local_day"] for r in selected.select("local_day").distinct().collect()]
    write_day_partitions(selected, out, "local_day")
    written = spark.read.schema(BACKFILL_SCHEMA).parquet(out).filter(F.col("local_day").isin(days))
    filled = written.select(F.col("local_day").alias("run_day")).distinct()
    publish_snapshot(done.unionByName(filled.select("run_day", F.current_timestamp().alias("finished_at"))), done_root)
    return written.select("seq", "fetched_at", "local_day", "body")


def _backfill(spark: SparkSession, tables_dir: str, catchup: bool) -> DataFrame:
    workdir = run_dir(spark, "daily_backfill")
    return backfill(
        read_table(spark, tables_dir, "responses"),
        read_table(spark, tables_dir, "finished_days"),
        f"{workdir}/by_day",
        f"{workdir}/finished_days",
        SCHEDULE_START,
        SCHEDULE_UNTIL,
        catchup,
    )


def daily_backfill_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches of every local day of the schedule that has not run, written by day."""
    return _backfill(spark, tables_dir, catchup=True)


def daily_backfill_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches of the latest local day before the end of the schedule, unless it ran."""
    return _backfill(spark, tables_dir, catchup=False)


# ------------------------------------------------- reference SQL (DuckDB)

RESPONSE_WEEKDAY_SQL = """
SELECT seq, lower(dayname(timezone('UTC', fetched_at))) AS day FROM responses
"""

RESPONSE_LOCAL_DAY_SQL = """
SELECT seq, fetched_at, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS local_day FROM responses
"""

WEEKDAY_ROUTE_SQL = """
SELECT seq, fetched_at, lower(dayname(timezone('UTC', fetched_at))) AS day,
       'task_for_' || lower(dayname(timezone('UTC', fetched_at))) AS route
FROM responses WHERE lower(dayname(timezone('UTC', fetched_at))) <> 'sunday'
"""


def _backfill_sql(first_day: str) -> str:
    return f"""
WITH r AS (SELECT seq, fetched_at, CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS local_day, body FROM responses)
SELECT seq, fetched_at, local_day, body FROM r
WHERE local_day >= DATE '{first_day}' AND local_day < DATE '2024-02-01'
  AND local_day NOT IN (SELECT run_day FROM finished_days WHERE run_day IS NOT NULL)
"""


DAILY_BACKFILL_CATCHUP_SQL = _backfill_sql("2023-11-01")
DAILY_BACKFILL_LATEST_SQL = _backfill_sql("2024-01-31")
