"""Lenient casts for loosely typed text columns.

Exported posts carry ids and dates as text with padding, ``NA`` markers,
fractions and stray offsets.  These helpers turn such text into ``int`` and
``date`` values with the forgiving rules of a non-ANSI cast, independently of
the session's ANSI setting: anything that does not convert becomes null
instead of failing the job.  Every helper is a single JVM expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that surrounds a value: space, tab, carriage return, line feed.
_WS = r"[ \t\r\n]*"

# Optional sign, integer digits, optional fraction.  The lookahead demands a
# digit or the decimal point after the sign ('.' alone is zero, '-' alone is
# not a number).  Rewritten to sign, '0', digits: '12.9' -> '012',
# '-.5' -> '-0', so the integer cast truncates toward zero.
_NUMBER = rf"^{_WS}([+-]?)(?=[0-9.])([0-9]*)(?:\.[0-9]*)?{_WS}\z"
_NUMBER_AS_INT = "$10$2"  # group 1, a literal '0', group 2

# A four digit year, optionally '-' and a one or two digit month, optionally
# '-' and a one or two digit day; then the end, or 'T' or a space followed by
# anything (a time, an offset, junk).  (?s) lets the tail span lines.
# Rewritten to 'yyyy|m|d' with empty parts for a missing month or day.
_DATE = rf"(?s)^{_WS}([0-9]{{4}})(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}}))?)?(?:{_WS}\z|[T ].*\z)"
_DATE_PARTS = "$1|$2|$3"


def lenient_int(col: Column | str) -> Column:
    """Whole part of a decimal number written as text, as a 32-bit int.

    ``' 7 '`` is 7, ``'12.9'`` is 12, ``'-3.9'`` is -3, ``'.5'`` and ``'.'``
    are 0.  Values outside the 32-bit range and anything else (``'NA'``,
    ``''``, ``'-'``, ``'1e3'``, ``'1,000'``) are null.

    One regular-expression pass: a matching value is rewritten to its
    integer digits, and only rewritten values (which always differ from the
    input) are cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, _NUMBER, _NUMBER_AS_INT)
    return F.when(digits != c, digits.try_cast("int")).cast("int")


def lenient_date(col: Column | str) -> Column:
    """Calendar date written at the start of a text value.

    The literal ``yyyy[-m[-d]]`` prefix counts; time and offset are ignored,
    so ``'2008-08-01T23:30:00-07:00'`` is 2008-08-01.  A missing month or day
    is 1.  Impossible dates (``'2011-02-30'``) and other text are null.

    One regular-expression pass rewrites a matching value to ``yyyy|m|d``
    (the rewrite always differs from the input); the parts are then padded
    and cast, which rejects impossible dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.regexp_replace(c, _DATE, _DATE_PARTS), r"\|", 3)
    month = F.get(parts, 1)
    day = F.get(parts, 2)
    month = F.when(F.length(month) > 0, F.lpad(month, 2, "0")).otherwise(F.lit("01"))
    day = F.when(F.length(day) > 0, F.lpad(day, 2, "0")).otherwise(F.lit("01"))
    text = F.concat_ws("-", F.get(parts, 0), month, day)
    matched = F.regexp_replace(c, _DATE, _DATE_PARTS) != c
    return F.when(matched, text.try_cast("date")).cast("date")


def whole_number(col: Column | str, data_type: str = "bigint") -> Column:
    """Integer field of a CSV record: an optionally signed run of digits.

    Anything else (``'NA'``, an empty field, ``'1.5'``) is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(data_type)).cast(data_type)


def is_na(col: Column | str) -> Column:
    """True where a text value is the ``NA`` marker, padding ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "") == F.lit("NA")
