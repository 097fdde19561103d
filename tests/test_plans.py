"""Physical plan checks: JVM-only reports, pushdown and pruning."""

from __future__ import annotations

import pytest

from tableflow.plans import calendar, landing, qa, users

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    qa.answers_per_question,
    qa.top_answered_questions,
    qa.question_answer_join,
    qa.orphan_answers,
    qa.distinct_answers_per_question,
    qa.duplicate_question_ids,
    qa.cast_failure_report,
    qa.owner_activity,
    qa.answers_per_owner,
    qa.first_answer_delay,
    users.response_decode,
    users.users_upsert,
    users.user_changes,
    users.responses_per_local_day,
    users.late_responses,
    users.country_changes,
    calendar.response_local_day,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_reports_run_without_python(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_only_the_unpacker_runs_python(spark, sf001):
    assert "MapInPandas" in plan_of(landing.landed_file_check(spark, sf001))


def test_feed_filters_reach_the_scan(spark, sf001):
    plan = users.users_upsert(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan
    assert "landed_at" not in plan


def test_owner_reports_read_one_column(spark, sf001):
    plan = plan_of(qa.questions_per_owner(spark, sf001))
    assert "ReadSchema: struct<OwnerUserId:string>" in plan
