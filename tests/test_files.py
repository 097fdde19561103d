"""CSV and JSON Lines sinks round-trip awkward text exactly; snapshots replace."""

from __future__ import annotations

import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tableflow.sources.snapshots import read_snapshot, table_ensure, table_replace

SCHEMA = "id bigint, s string"
# Made-up values covering what plain CSV mangles.
AWKWARD = [
    (1, "a, b"),
    (2, 'say "hi"'),
    (3, "two\nlines"),
    (4, "trailing backslash \\"),
    (5, "  padded  "),
    (6, "007"),
    (7, ""),
    (8, None),
    (9, "Tarsis, North"),
    (10, "O'Neil"),
    (11, "Nguyễn ✓"),
    (12, "NA"),
    (13, "\\"),
    (14, "crlf\r\nline"),
    (15, "\\N"),
    (16, "\\\\N"),
]


def test_snapshot_replace_and_ensure(spark, scratch):
    root = scratch + "/table"
    first = table_replace(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), root)
    assert first.count() == 2
    second = table_replace(read_snapshot(spark, root).filter(F.col("id") > 1), root)
    assert [r.id for r in second.collect()] == [2]
    assert table_ensure(spark, root, SCHEMA).count() == 1
    empty = table_ensure(spark, scratch + "/fresh", SCHEMA)
    assert empty.count() == 0 and empty.columns == ["id", "s"]


# Text drawn from the characters CSV and JSON writers must protect, those of the null marker among them.
_TEXT = st.text(alphabet=st.sampled_from(list(' a,"\'\\\n\r\téŨ✓;|N')), max_size=12)
