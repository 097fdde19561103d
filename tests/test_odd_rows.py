"""Reports on small hand-built tables full of odd values, against their SQL."""

from __future__ import annotations

import pytest
from helpers import duck
from helpers import rows_of

from tableflow.plans import qa
from tableflow.sources.tables import ANSWERS_SCHEMA, QUESTIONS_SCHEMA

QUESTIONS = [
    (1, "26", "2008-08-01T13:57:07Z", "NA", 5, "t", "b"),
    (1, "26", "2008-08-01T13:57:07Z", "NA", 5, "t", "b"),
    (1, "26", "2008-08-01T13:57:07Z", "NA", 6, "t", "b"),
    (2, " 7 ", "2008-08-01T23:30:00-07:00", " NA ", -1, " padded ", "x"),
    (3, "12.9", "2008-08", "2011-02-30", None, None, None),
    (4, "NAn", "2008", "\tNA\n", 0, "", ""),
    (5, "\t8\n", "2008-8-1 junk", "2009-01-01", 2, "a,b", 'q"uote'),
    (None, "NA", "NA", "NA", 1, "no id", "none"),
    (6, "", "", None, 3, "e", "e"),
    (7, "1e3", "01/08/2008", "2008-13-01", 4, "f", "f"),
    (8, "-3.9", " 2010-05-06 ", "2010-05-07T00:00:00Z", 9, "g", "g"),
    (9, "2147483648", "2008-08-01\tx", "2012", 1, "h", "h"),
]
ANSWERS = [
    (10, "26", "2008-08-02", 1, 1, "a"),
    (11, "26", "2008-08-03", 1, 2, "a"),
    (11, "26", "2008-08-03", 1, 2, "a"),
    (12, "7", "2008-07-01", 2, 0, "a"),
    (13, "NA", "2008-08-01", 4, None, "a"),
    (14, ".5", "2008-08-01", 99, 3, "a"),
    (15, "-", "NA", None, 1, "a"),
    (None, "26", "2008-08-01", 5, 1, "a"),
    (16, "+5", "2007-12-31", 8, -2, "a"),
]

CASES = {
    "answers_per_question": (qa.answers_per_question, qa.ANSWERS_PER_QUESTION_SQL),
    "unanswered_questions": (qa.unanswered_questions, qa.UNANSWERED_QUESTIONS_SQL),
    "orphan_answers": (qa.orphan_answers, qa.ORPHAN_ANSWERS_SQL),
    "distinct_answers_per_question": (qa.distinct_answers_per_question, qa.DISTINCT_ANSWERS_PER_QUESTION_SQL),
    "question_answer_join": (qa.question_answer_join, qa.QUESTION_ANSWER_JOIN_SQL),
    "duplicate_question_ids": (qa.duplicate_question_ids, qa.DUPLICATE_QUESTION_IDS_SQL),
    "questions_normalise": (qa.questions_normalise, qa.QUESTIONS_NORMALISE_SQL),
    "answers_normalise": (qa.answers_normalise, qa.ANSWERS_NORMALISE_SQL),
    "cast_failure_report": (qa.cast_failure_report, qa.CAST_FAILURE_REPORT_SQL),
    "questions_closed_per_day": (qa.questions_closed_per_day, qa.QUESTIONS_CLOSED_PER_DAY_SQL),
    "owner_activity": (qa.owner_activity, qa.OWNER_ACTIVITY_SQL),
    "answers_per_owner": (qa.answers_per_owner, qa.ANSWERS_PER_OWNER_SQL),
    "first_answer_delay": (qa.first_answer_delay, qa.FIRST_ANSWER_DELAY_SQL),
    "answers_before_question": (qa.answers_before_question, qa.ANSWERS_BEFORE_QUESTION_SQL),
}


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-tables"))
    spark.createDataFrame(QUESTIONS, QUESTIONS_SCHEMA).coalesce(1).write.parquet(f"{folder}/questions.parquet")
    spark.createDataFrame(ANSWERS, ANSWERS_SCHEMA).coalesce(1).write.parquet(f"{folder}/answers.parquet")
    for name, schema in [
        ("responses", "seq bigint, fetched_at timestamp, landed_at timestamp, body string"),
        ("users", "firstname string, lastname string, country string, username string, password string, email string"),
        ("landed_files", "path string, modified_at timestamp, size_bytes bigint, content binary"),
        ("loaded_inputs", "path string, loaded_at timestamp, rows_loaded bigint"),
        ("finished_days", "run_day date, finished_at timestamp"),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(spark, odd_tables, name):
    query, sql = CASES[name]
    assert rows_of(query(spark, odd_tables).collect()) == rows_of(duck(odd_tables).execute(sql).fetchall())


def test_cast_report_counts_markers_only(spark, odd_tables):
    got = {(r.table_name, r.column_name): (r.raw_null, r.na, r.failed) for r in qa.cast_failure_report(spark, odd_tables).collect()}
    # 'NA' padded with spaces or tabs is a marker; 'NAn' is a failed value.
    assert got[("questions", "ClosedDate")] == (1, 6, 2)
    assert got[("questions", "OwnerUserId")] == (0, 1, 4)
