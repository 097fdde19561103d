"""Repeated passages on small made-up texts, against the definition."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tableflow.llm import passages as module
from tableflow.llm.passages import LENGTH, remove_repeated_passages


def test_no_task_compares_a_crowded_group(spark, monkeypatch):
    monkeypatch.setattr(module, "GROUP_STRINGS", 300)
    rng = random.Random(10)
    common, rare = ("".join(rng.choices("abcdefgh", k=80)) for _ in range(2))
    texts = ["".join(rng.choices("abcdefgh", k=60)) + common + (rare if i < 3 else "") for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("text_hash", F.xxhash64("text"))
    shared, crowded = module.shared_minimizers(docs)
    pieces = module.grouped_pieces(docs, shared, crowded)
    groups = pieces.groupBy("minimizer").agg(F.sum(F.length("piece") - LENGTH + 1).alias("n")).collect()
    assert len(crowded) and groups and max(r.n for r in groups) <= 300
    assert {r.text_hash for r in module.crowded_spans(docs, crowded).collect()} == {r.text_hash for r in docs.filter("doc_id > 0").collect()}


def test_texts_without_a_common_passage_are_not_compared(spark):
    rng = random.Random(11)
    rows = [(i, "".join(rng.choices("abcdefgh", k=20_000))) for i in range(64)]
    shared, crowded = module.shared_minimizers(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert not shared.any() and not len(crowded)


@pytest.mark.parametrize("most", [module.GROUP_STRINGS, 40, 0])
def test_repeated_passages_equal_the_definition(spark, monkeypatch, most):
    monkeypatch.setattr(module, "GROUP_STRINGS", most)
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcd é", k=k)) for k in (20, 48, 60, 90)]
    texts = [None, "", "short"] + ["".join(rng.choice(passages) for _ in range(5)) for _ in range(20)]
    texts += [texts[5], "a" * 300, "a" * 200]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[6])]
    seen: set[bytes] = set()
    want = []
    for name, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        strings = [data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(LENGTH)}
        seen.update(strings)
        want.append((name, len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found), key=str) == sorted(want, key=str)
