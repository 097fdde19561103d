"""Calendar helpers: weekday names and local days.

The daily schedules run at local midnight in Asia/Ho_Chi_Minh, which has been
UTC+7 without daylight saving since 1975.  Local days are computed from the
instant, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone whose midnight starts every daily run.
SCHEDULE_ZONE = "Asia/Ho_Chi_Minh"

# Lower-case English weekday names, Monday first (Monday is index 0).
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def local_day(ts: Column | str, zone: str = SCHEDULE_ZONE) -> Column:
    """Calendar date of an instant in ``zone`` (the day a daily run covers)."""
    return F.to_date(F.from_utc_timestamp(F.to_utc_timestamp(_col(ts), F.current_timezone()), zone))


def local_midnight(day: Column | str, zone: str = SCHEDULE_ZONE) -> Column:
    """Instant at which ``day`` starts in ``zone``."""
    wall = F.to_timestamp(_col(day).cast("date").cast("string"))
    return F.from_utc_timestamp(F.to_utc_timestamp(wall, zone), F.current_timezone())


def weekday_name(day: Column | str) -> Column:
    """Lower-case English weekday name of a date: 'monday' ... 'sunday'."""
    index = F.weekday(_col(day))  # 0 = Monday ... 6 = Sunday
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), index + 1)


def route_for_weekday(day_name: Column | str) -> Column:
    """Route of a weekday: ``task_for_<day>`` Monday to Saturday, null on Sunday."""
    d = _col(day_name)
    return F.when(d != F.lit("sunday"), F.concat(F.lit("task_for_"), d))
