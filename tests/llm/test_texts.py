"""Corpus operators on small made-up texts, against brute force and the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import weakref
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableflow.llm import byte_bpe, contamination, languages, near_duplicates, neighbours, token_files, toxicity, urls
from tableflow.llm.vocabulary import per_text

ODD = ["", None, " ", "it's they'll 's", "a  b", "a \n b ", "é é", "　 x", "\x85x \x85 \n y", "日本語 😀", "abc" * 3000, "1234567 9x", "!!! ??", "ΣΑΣ ΑΣ."]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def texts(spark, values):
    """Rows with a clashing extra column; the last row is repeated."""
    rows = [(i, t, "x") for i, t in enumerate(values)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, score string")


def sentence(rng, words=30):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def test_byte_bpe_equals_the_library(spark, folder):
    with open(os.path.join(folder, byte_bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_texts(texts(spark, ODD), byte_bpe.read_ranks(folder), decode=True).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode()


def test_token_ids_are_freed_with_their_column():
    ids = np.arange(6, dtype=np.uint32)
    column = per_text(ids, np.array([0, 2, 2, 6]))
    assert column.to_pylist() == [ids[:2].tobytes(), b"", ids[2:].tobytes()]
    held = weakref.ref(ids)
    del ids, column
    assert held() is None


def test_tasks_of_a_worker_share_the_tokenizer(folder):
    with open(os.path.join(folder, token_files.TOKENIZER_FILE), encoding="utf-8") as lines:
        definition = lines.read()
    assert token_files.loaded_tokenizer(definition) is token_files.loaded_tokenizer(definition)


def test_token_files_come_back_in_order(spark, folder, scratch):
    path = os.path.join(folder, token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    tokens = token_files.tokenize(texts(spark, ODD).distinct(), path)
    token_files.write_token_files(tokens, scratch)
    start = 0
    for row in token_files.read_token_files(spark, scratch).orderBy("doc_id").collect():
        want = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_blocks_can_be_decoded_from_a_checkpoint():
    ids = np.random.default_rng(1).zipf(1.5, 400_000).clip(max=5000).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled(np.bincount(ids)))
    words, marks = coder.encode(ids)
    assert zlib.crc32(coder.decode(words, marks, len(ids))) == zlib.crc32(ids)
    half = token_files.CHECKPOINT_STEPS * token_files.LANES
    assert (coder.decode(words, marks, len(ids), first=1) == ids[half:]).all()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    values = [None, "", "one two", "ONE two"]
    for _ in range(12):
        base = sentence(rng, 60).split()
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(60)] = "other"
            values.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in values]
    least = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = near_duplicates.near_duplicates(texts(spark, values)).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), m) for i, (s, m) in enumerate(zip(sets, least))}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(5)
    items = [sentence(rng) for _ in range(4)]
    edited = items[1].replace(items[1][50:53], "#", 1)
    values = [None, "", items[0].upper(), f"{sentence(rng)} {edited}\n{sentence(rng)}", sentence(rng, 200), items[2][: len(items[2]) // 2]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (None, "x")], "item_id bigint, text string")
    found = {r.doc_id: r.benchmark_items for r in contamination.find_benchmark_items(texts(spark, values), benchmark).collect()}
    assert found == {0: [], 1: [], 2: [0], 3: [1], 4: [], 5: []}


def test_passages_equal_the_definition():
    rng = np.random.default_rng(6)
    for _ in range(50):
        at = np.flatnonzero(rng.random(40) < 0.3)
        scores = rng.random(len(at)) + 0.1
        line = np.full(40, -0.3)
        line[at] = scores
        best = max((line[a:b].sum() for a in range(40) for b in range(a + 1, 41)), default=0)
        found = toxicity.maximal_passages(at, scores, -0.3)
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))
        if len(at):
            assert max(s for _, _, s in found) == pytest.approx(best)


def test_toxic_and_foreign_texts_are_told_apart(spark, folder):
    rng = random.Random(7)
    values = [sentence(rng) + (" nasty" if i % 4 == 0 else "") for i in range(200)]
    rows = texts(spark, values).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    scored = toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows)).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in scored)
    rows = spark.createDataFrame([("the thing with that other", "en"), ("der die und nicht auch", "de")] * 20, "text string, lang string")
    model = languages.fit_languages(rows, languages.read_pieces(folder))
    found = languages.identify_languages(texts(spark, ["that thing", "und die", None, "12 !"]), model).distinct().collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "en", 1: "de", 2: "und", 3: "und"}


def test_url_rules(spark):
    pages = ["http://A.example.net/en/1", "http://x.net/a?b", "http://x.net", "https://example.com/de/", "http://b.org/fr/x#y", "no url", None]
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    found = urls.filter_urls(spark.createDataFrame([*enumerate(pages)], "id int, url string"), rules).orderBy("id").collect()
    assert [r.rule for r in found] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None]


def test_neighbours_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).toPandas()
    right = 0
    for i in range(0, 600, 50):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        right += len(set(np.argsort(-scores)[:10]) & set(found.vec_id[found.query_id == i]))
    assert right >= 0.9 * 120
