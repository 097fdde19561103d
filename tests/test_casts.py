"""Lenient casts: the same results whatever the session's ANSI setting."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableflow.functions.casts import is_na, lenient_date, lenient_int, whole_number

INT_CASES = [
    ("26", 26), (" 7 ", 7), ("+5", 5), ("007", 7), ("\t8\n", 8), ("2147483647", 2147483647),
    ("12.0", 12), ("12.9", 12), ("-3.9", -3), ("5.", 5), ("-2147483648.9", -2147483648),
    (".5", 0), ("-.5", 0), (".", 0), ("-0", 0),
    ("NA", None), ("", None), ("-", None), ("1e3", None), ("1,000", None), ("1.2.3", None),
    ("2147483648", None), ("99999999999999999999", None), (" ", None), ("+", None), (None, None),
]

DATE_CASES = [
    ("2008-08-01T13:57:07Z", dt.date(2008, 8, 1)),
    ("2008-08-01T23:30:00-07:00", dt.date(2008, 8, 1)),
    ("2008-08-01 junk", dt.date(2008, 8, 1)),
    ("2008-8-1", dt.date(2008, 8, 1)),
    ("2008-08", dt.date(2008, 8, 1)),
    ("2008", dt.date(2008, 1, 1)),
    (" 2008-08-01\n", dt.date(2008, 8, 1)),
    ("2008-08-01T10:00\nline two", dt.date(2008, 8, 1)),
    ("NA", None), ("", None), ("2023-02-30", None), ("01/08/2008", None), ("2008-13-01", None),
    ("20080-01-01", None), ("2008-08-01x", None), (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(s,) for s, _ in INT_CASES], "s string")
        got = [r[0] for r in df.select(lenient_int("s")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [v for _, v in INT_CASES]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_date(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
        got = [r[0] for r in df.select(lenient_date("s")).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert got == [v for _, v in DATE_CASES]


def test_whole_number_and_na(spark):
    df = spark.createDataFrame([("12",), ("-4",), ("NA",), ("",), ("1.5",), (" 3",), (None,)], "s string")
    got = df.select(whole_number("s").alias("n"), is_na("s").alias("na")).collect()
    assert [r.n for r in got] == [12, -4, None, None, None, None, None]
    assert [r.na for r in got] == [False, False, True, False, False, False, None]


def test_casts_match_reference_sql():
    """The DuckDB forms used by the reference SQL agree with the Spark casts."""
    import duckdb

    from tableflow.plans.qa import sql_date, sql_int

    con = duckdb.connect()
    values = [s for s, _ in INT_CASES if s is not None]
    ints = [con.execute(f"SELECT {sql_int('x')} FROM (SELECT ? AS x)", [v]).fetchone()[0] for v in values]
    assert ints == [v for s, v in INT_CASES if s is not None]
    values = [s for s, _ in DATE_CASES if s is not None]
    dates = [con.execute(f"SELECT {sql_date('x')} FROM (SELECT ? AS x)", [v]).fetchone()[0] for v in values]
    assert dates == [v for s, v in DATE_CASES if s is not None]


_NUMERIC_TEXT = st.text(alphabet=st.sampled_from(list("0123456789.+- \t\n")), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(_NUMERIC_TEXT, min_size=20, max_size=200))
def test_lenient_int_equals_the_non_ansi_cast(spark, values):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(v,) for v in values], "s string")
        differing = df.filter(~lenient_int("s").eqNullSafe(F.col("s").cast("int"))).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert differing == []
