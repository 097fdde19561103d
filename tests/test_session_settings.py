"""Results do not depend on the session time zone or ANSI mode."""

from __future__ import annotations

import pytest
from helpers import rows_of

from tableflow.plans import calendar, qa, users

TIME_ZONE_SENSITIVE = [
    calendar.response_local_day,
    calendar.response_weekday,
    users.users_upsert,
    users.late_responses,
    users.rejected_responses_by_reason,
    calendar.daily_backfill_catchup,
]
ANSI_SENSITIVE = [qa.cast_failure_report, qa.questions_normalise, qa.owner_activity, users.response_decode]


@pytest.mark.parametrize("query", TIME_ZONE_SENSITIVE, ids=lambda q: q.__name__)
def test_time_zone_independent(spark, sf001, query):
    expected = rows_of(query(spark, sf001).collect())
    for zone in ["America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = rows_of(query(spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone


@pytest.mark.parametrize("query", ANSI_SENSITIVE, ids=lambda q: q.__name__)
def test_ansi_independent(spark, sf001, query):
    results = []
    for ansi in ["true", "false"]:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(rows_of(query(spark, sf001).collect()))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
