"""Reports without an exact SQL statement: bounds, laws and reruns."""

from __future__ import annotations

import math
import os

from helpers import duck
from pyspark.sql import functions as F

from tableflow.operators.incremental import missing_days
from tableflow.plans import calendar, classifier, landing, qa, users
from tableflow.sources.tables import read_table


def test_quantiles_lie_within_rank_bounds(spark, sf001):
    counts = sorted(r.number_of_answers for r in qa.answers_per_question(spark, sf001).collect())
    n = len(counts)
    got = {r.p: r.value for r in qa.answers_per_question_quantiles(spark, sf001).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == counts[-1]
    for p, value in got.items():
        target = math.ceil(p * n)
        allowed = {counts[i - 1] for i in range(max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n)) + 1)}
        assert value in allowed, p


def test_approx_distinct_owners_within_two_percent(spark, sf001):
    exact = duck(sf001).execute(
        f"SELECT count(DISTINCT o) FROM (SELECT {qa.sql_int('OwnerUserId')} AS o FROM questions "
        f"UNION ALL SELECT {qa.sql_int('OwnerUserId')} FROM answers)"
    ).fetchone()[0]
    estimate = qa.approx_distinct_owners(spark, sf001).first().owners
    assert abs(estimate - exact) <= 0.02 * exact


def test_approx_distinct_users_per_day_within_five_percent(spark, sf001):
    exact = dict(
        duck(sf001).execute(
            f"WITH {users.DECODED_RESPONSES_CTE} SELECT local_day, count(DISTINCT email) FROM decoded WHERE valid GROUP BY 1"
        ).fetchall()
    )
    got = {r.local_day: r.users for r in users.approx_distinct_users_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sample_is_a_bounded_subset_and_repeatable(spark, sf001):
    source = read_table(spark, sf001, "questions")
    n = source.count()
    first = qa.sample_questions(spark, sf001)
    rows = first.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert first.exceptAll(source).count() == 0
    assert sorted(map(str, rows)) == sorted(map(str, qa.sample_questions(spark, sf001).collect()))


def test_classifier_beats_the_base_rate_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    everything = classifier.question_close_classifier(spark, folder)
    assert everything.count() == spark.read.parquet(os.path.join(folder, "questions.parquet")).count()
    scored = everything.filter("held_out").collect()
    assert len(scored) > 100
    positives = [r.close_probability for r in scored if r.closed == 1]
    negatives = [r.close_probability for r in scored if r.closed == 0]
    # Area under the ROC curve from pairwise comparisons.
    wins = sum((p > q) + 0.5 * (p == q) for p in positives for q in negatives)
    auc = wins / (len(positives) * len(negatives))
    assert auc > 0.6


def test_backfill_twice_selects_nothing_the_second_time(spark, sf001, scratch):
    responses = read_table(spark, sf001, "responses")
    done = read_table(spark, sf001, "finished_days")
    first = calendar.backfill(
        responses, done, scratch + "/by_day", scratch + "/done", calendar.SCHEDULE_START, calendar.SCHEDULE_UNTIL, True
    )
    assert first.count() > 0
    from tableflow.sources.snapshots import read_snapshot

    recorded = read_snapshot(spark, scratch + "/done")
    labelled = responses.select(F.col("seq"), calendar.local_day("fetched_at").alias("local_day"))
    again = missing_days(labelled, "local_day", recorded, "run_day", calendar.SCHEDULE_START, calendar.SCHEDULE_UNTIL)
    assert again.count() == 0


def test_incremental_load_twice_loads_nothing(spark, sf001, scratch):
    landed = read_table(spark, sf001, "landed_files")
    log = scratch + "/log"
    read_table(spark, sf001, "loaded_inputs").write.parquet(log)
    args = (scratch + "/q", scratch + "/a", scratch + "/quarantine")
    first = landing.load_new_files(spark, landed, log, *args, scratch + "/p1").collect()
    assert first
    second = landing.load_new_files(spark, landed, log, *args, scratch + "/p2").collect()
    assert second == []


def test_rolling_users_need_only_new_responses(spark, sf001, scratch):
    days = duck(sf001).execute(f"WITH {users.DECODED_RESPONSES_CTE} SELECT DISTINCT local_day, email FROM decoded WHERE valid").fetchall()
    responses = users._responses(spark, sf001)
    middle = responses.selectExpr("percentile_approx(unix_micros(landed_at), 0.6)").first()[0]
    # Two runs; the second sees the whole feed but reads what landed later.
    users.summarise_active_users(responses.filter(f"unix_micros(landed_at) <= {middle}"), scratch)
    users.summarise_active_users(responses, scratch)
    for found in (users.active_users(spark, scratch).collect(), users.active_users_rolling(spark, sf001).collect()):
        assert {r.local_day for r in found} == {d for d, _ in days}
        for row in found:
            for span in (1, 7, 30):
                exact = len({e for d, e in days if 0 <= (row.local_day - d).days < span})
                assert abs(row[f"users_{span}d"] - exact) <= 0.05 * exact
