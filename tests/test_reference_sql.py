"""Each report equals its DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest
from helpers import duck
from helpers import rows_of

from tableflow.plans import calendar, landing, publish, qa, users
from tableflow.streaming import feed

CASES = {
    "answers_per_question": (qa.answers_per_question, qa.ANSWERS_PER_QUESTION_SQL),
    "answers_per_question_preview": (qa.answers_per_question_preview, qa.ANSWERS_PER_QUESTION_PREVIEW_SQL),
    "top_answered_questions": (qa.top_answered_questions, qa.TOP_ANSWERED_QUESTIONS_SQL),
    "heavy_hitter_questions": (qa.heavy_hitter_questions, qa.HEAVY_HITTER_QUESTIONS_SQL),
    "unanswered_questions": (qa.unanswered_questions, qa.UNANSWERED_QUESTIONS_SQL),
    "orphan_answers": (qa.orphan_answers, qa.ORPHAN_ANSWERS_SQL),
    "distinct_answers_per_question": (qa.distinct_answers_per_question, qa.DISTINCT_ANSWERS_PER_QUESTION_SQL),
    "question_answer_join": (qa.question_answer_join, qa.QUESTION_ANSWER_JOIN_SQL),
    "duplicate_question_ids": (qa.duplicate_question_ids, qa.DUPLICATE_QUESTION_IDS_SQL),
    "questions_normalise": (qa.questions_normalise, qa.QUESTIONS_NORMALISE_SQL),
    "answers_normalise": (qa.answers_normalise, qa.ANSWERS_NORMALISE_SQL),
    "cast_failure_report": (qa.cast_failure_report, qa.CAST_FAILURE_REPORT_SQL),
    "answers_per_day": (qa.answers_per_day, qa.ANSWERS_PER_DAY_SQL),
    "questions_closed_per_day": (qa.questions_closed_per_day, qa.QUESTIONS_CLOSED_PER_DAY_SQL),
    "questions_per_weekday": (qa.questions_per_weekday, qa.QUESTIONS_PER_WEEKDAY_SQL),
    "questions_per_owner": (qa.questions_per_owner, qa.QUESTIONS_PER_OWNER_SQL),
    "answers_per_owner": (qa.answers_per_owner, qa.ANSWERS_PER_OWNER_SQL),
    "owner_activity": (qa.owner_activity, qa.OWNER_ACTIVITY_SQL),
    "first_answer_delay": (qa.first_answer_delay, qa.FIRST_ANSWER_DELAY_SQL),
    "answers_before_question": (qa.answers_before_question, qa.ANSWERS_BEFORE_QUESTION_SQL),
    "answer_scores_per_question": (qa.answer_scores_per_question, qa.ANSWER_SCORES_PER_QUESTION_SQL),
    "answers_per_question_export": (publish.answers_per_question_export, qa.ANSWERS_PER_QUESTION_SQL),
    "answers_per_question_job": (publish.answers_per_question_job, qa.ANSWERS_PER_QUESTION_SQL),
    "outputs_publish": (publish.outputs_publish, qa.ANSWERS_PER_QUESTION_SQL),
    "questions_csv_roundtrip": (publish.questions_csv_roundtrip, publish.RAW_QUESTIONS_SQL),
    "questions_json_roundtrip": (publish.questions_json_roundtrip, publish.RAW_QUESTIONS_SQL),
    "questions_table_replace": (publish.questions_table_replace, publish.QUESTIONS_TABLE_REPLACE_SQL),
    "users_table_ensure": (publish.users_table_ensure, publish.USERS_TABLE_ENSURE_SQL),
    "skip_loaded_files": (landing.skip_loaded_files, landing.SKIP_LOADED_FILES_SQL),
    "response_scan": (users.response_scan, users.RESPONSE_SCAN_SQL),
    "response_decode": (users.response_decode, users.RESPONSE_DECODE_SQL),
    "response_flatten": (users.response_flatten, users.RESPONSE_FLATTEN_SQL),
    "user_validate": (users.user_validate, users.USER_VALIDATE_SQL),
    "users_json_stage": (users.users_json_stage, users.STAGED_USERS_SQL),
    "users_csv_stage": (users.users_csv_stage, users.STAGED_USERS_SQL),
    "users_upsert": (users.users_upsert, users.USERS_UPSERT_SQL),
    "user_ingest": (users.user_ingest, users.USER_INGEST_SQL),
    "user_ingest_csv_staged": (users.user_ingest_csv_staged, users.USER_INGEST_SQL),
    "user_ingest_backfill": (users.user_ingest_backfill, users.USER_INGEST_BACKFILL_SQL),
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
    "daily_backfill_latest": (calendar.daily_backfill_latest, calendar.DAILY_BACKFILL_LATEST_SQL),
}


def _folders(data_dir):
    folders = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name):
    query, sql = CASES[name]
    for folder in _folders(data_dir):
        got = rows_of(query(spark, folder).collect())
        expected = rows_of(duck(folder).execute(sql).fetchall())
        assert got == expected, f"{name} differs on {folder}"


def test_stream_reference_sql_is_consistent(data_dir):
    """The stream reports' SQL agrees with the batch SQL it restates."""
    con = duck(os.path.join(data_dir, "sf0.01"))
    dedup = con.execute(feed.RESPONSES_DEDUP_SQL).fetchall()
    assert len(dedup) == con.execute("SELECT count(DISTINCT seq) FROM responses").fetchone()[0]
    per_day = con.execute(feed.RESPONSES_PER_DAY_SQL).fetchall()
    assert sum(a + b for _, a, b in per_day) == len(dedup)
