"""Stages of the corpus preparation on small made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(11)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(4))
    # Made-up rows: copies without an id, equal rows, and two texts with one id.
    rows = [(1, a), (None, a), (2, b), (2, b), (None, c), (None, c), (3, a), (3, d), (None, f"{d} more"), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (4, ""), (4, "")], key=str)


def test_token_ids_come_with_the_text_decoded_from_them(spark):
    rows = [(1, "Two words, and 全部 é\n"), (2, ""), (3, "  x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.encoded(spark, docs, "").collect()
    assert sorted((r.doc_id, r.decoded) for r in found) == rows and all(r.n_tokens or not r.decoded for r in found)
