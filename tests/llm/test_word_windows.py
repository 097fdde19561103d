"""Repeated word windows on small made-up texts, against the definition."""

from __future__ import annotations

import random
import re

import pytest

from tableflow.llm import word_windows as module
from tableflow.llm.word_windows import WINDOW, remove_repeated_windows

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """Word counts and remaining words of each row; equal windows of smaller ids remove words."""
    lists = [(-1 if i is None else i, WORDS.findall(t or "")) for i, t in rows]
    least: dict[tuple, int] = {}
    for i, words in lists:
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            least[window] = min(i, least.get(window, i))
    result = []
    for (i, words), (name, _) in zip(lists, rows):
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if least[tuple(words[at : at + WINDOW])] < i:
                gone.update(range(at, at + WINDOW))
        result.append((name, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(result, key=str)


def odd_rows():
    rng = random.Random(21)
    passages = [[rng.choice(["a", "bb", "ccc", "é", "日本", "x."]) for _ in range(n)] for n in (5, 12, 13, 14, 30, 60)]
    texts = [None, "", "  \n ", "one two", "same " * 40, "same " * 13, " ".join(passages[2])]
    for _ in range(40):
        words = [w for _ in range(5) for w in rng.choice(passages)]
        texts.append("".join(w + rng.choice([" ", "\n", " \t", "  "]) for w in words))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    # Rows without an id, a repeated row, and another text under a used id.
    return rows + [(None, texts[9]), (None, texts[4]), rows[0], (12, texts[20])]


@pytest.mark.parametrize(("slice_bytes", "bucket_bytes", "row_bytes"), [(8 << 20, 8 << 20, 8 << 10), (300, 500, 50), (1, 1, 1)])
def test_repeated_windows_equal_the_definition(spark, monkeypatch, slice_bytes, bucket_bytes, row_bytes):
    monkeypatch.setattr(module, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(module, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(module, "ROW_BYTES", row_bytes)
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, n_words string, bucket int").repartition(4)
    found = remove_repeated_windows(docs)
    assert sorted((tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept").collect()), key=str) == expected(rows)


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_windows(docs).collect() == []
    rng = random.Random(22)
    long = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(700_000))  # over 4 MB
    rows = [(2, long), (1, long[2_000_000:2_500_000])]
    found = remove_repeated_windows(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)
