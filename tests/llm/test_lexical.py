"""Ranked search on small made-up texts, against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tableflow.llm import lexical as module
from tableflow.llm.lexical import search_documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counted = [(-1 if i is None else i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, c in counted for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    result = []
    for item, text in items:
        scores = []
        for doc, count in counted:
            length = 75 + 25 * count.total() * n_docs // max(1, n_terms)
            score = 0
            for t in terms(text):
                if count[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * length))
            if score:
                scores.append((-score, doc))
        result += [(item, i + 1, None if d < 0 else d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(result, key=str)


@pytest.mark.parametrize("entries", [1 << 21, 200, 1])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, entries):
    monkeypatch.setattr(module, "INDEX_ENTRIES", entries)
    rng = random.Random(41)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "ΣΑΣ", "x_y", "B2"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.2 else w for w in rng.choices(words, weights, k=n))

    docs = [(i, text(rng.randrange(1, 80))) for i in range(300)]
    # Copies with equal scores, texts without terms, a missing id and a repeated row.
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, " .. "), (None, docs[7][1]), docs[3]]
    rng.shuffle(docs)
    items = [(i, text(12)) for i in range(20)] + [(20, "w0 w0 w0 w1"), (21, "unknown"), (22, ""), (None, docs[0][1] or "w5")]
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id bigint, text string, score int").repartition(5)
    benchmark = spark.createDataFrame([*items, items[0], (23, None)], "item_id bigint, text string")
    for k in (5, 20):
        assert sorted((tuple(r) for r in search_documents(table, benchmark, k).collect()), key=str) == expected(docs, items, k)


def test_search_without_documents_or_items(spark):
    some = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    docs = some.withColumnRenamed("item_id", "doc_id")
    assert search_documents(docs.filter("false"), some).collect() == []
    assert search_documents(docs, some.filter("false")).collect() == []
