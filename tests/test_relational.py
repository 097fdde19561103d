"""Parent/child counts on hand-written rows, and plan shape checks."""

from __future__ import annotations

from tableflow.operators.relational import child_counts, parent_child_join
from tableflow.plans.qa import answers_per_question, count_answers_per_question


def test_counts_multiply_repeats_and_skip_nulls(spark):
    questions = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (5,), (None,)], "Id bigint")
    answers = spark.createDataFrame(
        [(10, 1), (11, 1), (11, 1), (12, 2), (13, 4), (14, 99), (15, None), (None, 5)], "Id bigint, ParentId bigint"
    )
    got = sorted(tuple(r) for r in count_answers_per_question(questions, answers).collect())
    assert got == [(1, 3), (2, 1), (4, 2)]
    pairs = parent_child_join(questions, answers.withColumnRenamed("Id", "aid"), "Id", "ParentId", child_id="aid")
    assert pairs.count() == sum(n for _, n in got)
    assert child_counts(questions, answers.limit(0), "Id", "ParentId").count() == 0


def test_flagship_reads_only_key_columns(spark, sf001):
    plan = answers_per_question(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Id:bigint>" in plan or "struct<Id:bigint>" in plan
    assert "struct<Id:bigint,ParentId:bigint>" in plan
    assert "Body" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_salted_join_splits_hot_keys_and_keeps_every_pair(spark):
    from pyspark.sql import functions as F

    from tableflow.operators.relational import hot_keys, salted_join

    # One parent draws most children; repeated child rows must all be kept.
    kids = spark.createDataFrame(
        [(i, 1 if i % 4 else (i % 7) + 2) for i in range(200)] + [(5, 1), (5, 1), (300, None)], "kid bigint, ref bigint"
    )
    parents = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (99, "z")], "pid bigint, name string")
    assert [r.ref for r in hot_keys(kids, "ref", 30).collect()] == [1]
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = kids.join(parents, F.col("ref") == F.col("pid"), how)
        salted = salted_join(kids, parents, "ref", "pid", how, rows_per_task=7)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str), how
    plan = salted_join(kids, parents, "ref", "pid", "inner", rows_per_task=7)._jdf.queryExecution()
    assert "Generate" in plan.executedPlan().toString()


def test_require_not_null_and_flatten(spark, scratch):
    from tableflow.functions.responses import first_result, flatten_paths, json_decode
    from tableflow.operators.relational import drop_null_keys, group_count, preview, project_rename, require_not_null
    from tableflow.sources.tables import collection_scan

    df = spark.createDataFrame([("a", "x", ""), (None, "y", "z"), ("b", None, None)], "k string, v string, w string")
    valid, rejected = require_not_null(df, ["k", "v", "w"])
    assert [tuple(r) for r in valid.collect()] == [("a", "x", "")]
    assert sorted(r.reason for r in rejected.collect()) == ["k", "v,w"]
    assert drop_null_keys(df, ["k"]).count() == 2
    assert project_rename(df, {"k": "key"}).columns == ["key"]
    assert sorted([tuple(r) for r in group_count(df, ["k"], "v", "n").collect()], key=str) == sorted(
        [("a", 1), (None, 1), ("b", 0)], key=str
    )
    assert [r.k for r in preview(df.filter("k is not null"), 1, [df.k.desc()]).collect()] == ["b"]
    nested = spark.createDataFrame([('{"r": [{"n": {"f": "A"}}, {"n": {"f": "B"}}]}',), ('{"r": []}',)], "j string")
    parsed = nested.select(first_result(json_decode("j", "r array<struct<n: struct<f: string>>>").getField("r")).alias("u"))
    assert [r.f for r in flatten_paths(parsed, {"f": "u.n.f"}).collect()] == ["A", None]
    docs = scratch + "/docs"
    spark.createDataFrame([("a", 1), ("b", None)], "k string, n int").write.json(docs)
    scanned = collection_scan(spark, docs, "k string, n int, missing string")
    assert sorted(tuple(r) for r in scanned.collect()) == [("a", 1, None), ("b", None, None)]
