"""Incremental selection: skip loaded inputs, pick the days a daily run missed.

A daily schedule with catch-up covers every day from its start that has not
run; without catch-up only the latest day is run.  Instead of one run per day,
these helpers select the rows of all missing days in one job: a range filter
on the day column (which prunes partitions of a day-partitioned table) and an
anti join against the done days.  The done-day list has at most one row per
calendar day of the schedule, a size bounded by the length of the schedule,
not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skip_loaded(incoming: DataFrame, loaded: DataFrame, keys: Iterable[str], overwrite: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose keys appear nowhere in ``loaded``.

    With ``overwrite`` every incoming row is returned (a full reload).  The
    decision is per row: how often a key is logged does not matter.
    """
    if overwrite:
        return incoming
    keys = list(keys)
    return incoming.join(loaded.select(*keys), keys, "left_anti")


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def missing_days(
    df: DataFrame,
    day_col: str,
    done: DataFrame,
    done_col: str,
    start: dt.date | str,
    until: dt.date | str,
    catchup: bool = True,
) -> DataFrame:
    """Rows of ``df`` whose day has not run yet.

    With ``catchup`` every day ``start <= d < until`` that is not in
    ``done`` counts; without it only the latest day, ``until - 1``, and only
    if it has not run.  ``until`` is an argument: nothing reads the clock.
    """
    start, until = _as_date(start), _as_date(until)
    first = start if catchup else max(start, until - dt.timedelta(days=1))
    window = df.filter((F.col(day_col) >= F.lit(first)) & (F.col(day_col) < F.lit(until)))
    done_days = done.select(F.col(done_col).alias(day_col)).filter(
        (F.col(day_col) >= F.lit(first)) & (F.col(day_col) < F.lit(until))
    )
    return window.join(done_days, day_col, "left_anti")


def write_day_partitions(df: DataFrame, path: str, day_col: str) -> None:
    """Write ``df`` partitioned by ``day_col``, replacing only the days it holds.

    The rows are rebalanced on the day first: each day's rows meet in few
    tasks (so a day gets a few files, not one per upstream task), and
    adaptive execution splits a day that holds a large share of the rows
    into advisory-size pieces.
    """
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
