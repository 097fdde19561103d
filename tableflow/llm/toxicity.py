"""Toxicity of texts by their maximum-scoring passages.

Each word has a score: the log-odds of its use in toxic against clean texts,
drawn towards the whole sample by a Dirichlet prior.  Only words that are
surely more common in toxic texts score above zero; all others cost a little.
One scan over a text finds every maximal passage, that is, every run of words
whose score no longer or shorter run beats.  By extreme-value theory the best
passage of a clean text of ``n`` words scores above ``s`` with a chance of
about ``1 - exp(-K n exp(-lambda s))``; the passages' strength on that scale is
turned into a probability of the text being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.languages import held_out
from tableflow.llm.words import Texts, runs, slices, span_hashes, with_text_columns
from tableflow.sources.tables import table_path

# At most about so many labelled texts are used for learning; a hash of the id picks them.
SAMPLE_ROWS = 20_000
# Weight of the prior as a share of the sample, and the least z-score of a word that counts as toxic.
PRIOR_SHARE = 0.1
LEAST_Z = 3.5
# Score of every other word: a toxic passage may hold about nine such words for each toxic one.
OTHER_WORD = float(np.log(0.9))
# Passages that a clean text as long as this one has with a smaller chance are significant.
SIGNIFICANT = 0.05

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class ToxicityModel:
    """Scores of toxic words by their sorted hashes, and the calibration of passages."""

    hashes: np.ndarray
    scores: np.ndarray
    decay: float = 1.0  # lambda
    spread: float = 0.1  # K
    slope: float = 1.0
    offset: float = 0.0


def spoken_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of letters and digits, A-Z in lower case, and where each text begins among them."""
    texts = texts.lowered()
    starts, ends = runs(_LETTERS[texts.data], texts.offsets)
    return span_hashes(texts.data, starts, ends), texts.first(starts)


def maximal_passages(at: np.ndarray, scores: np.ndarray, gap: float = OTHER_WORD) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages as first word, last word and score.

    ``at`` are the positions of the words with a positive score, ascending;
    every other word scores ``gap``, below zero.  Each candidate keeps the
    sums before and after it; a new one joins earlier ones as long as that
    raises the total, so every word is handled a constant number of times.
    """
    found: list[list[float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist()):
        before = total + gap * (place - last - 1)
        total, last = before + score, place
        new = [place, place, before, total]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = [found[j][0], place, found[j][2], total]
            del found[j:]
    return [(int(a), int(b), after - before) for a, b, before, after in found]


def strength(passages: list[tuple[int, int, float]], n_words: int, model: ToxicityModel) -> float:
    """How far the strongest passage stands out: minus the logarithm of its expected count in a clean text."""
    best = max((score for _, _, score in passages), default=0.0)
    return model.decay * best - np.log(model.spread * max(n_words, 1)) if best else -np.log(model.spread * max(n_words, 1))


def text_passages(texts: Texts, model: ToxicityModel) -> Iterator[tuple[list[tuple[int, int, float]], int]]:
    """Maximal passages and word count of each text."""
    hashes, first = spoken_words(texts)
    if len(model.hashes):
        at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
        toxic = np.flatnonzero(model.hashes[at] == hashes)
        scores = model.scores[at[toxic]]
    else:
        toxic, scores = np.zeros(0, np.int64), np.zeros(0)
    cuts = np.searchsorted(toxic, first)
    for i in range(len(texts)):
        a, b = cuts[i], cuts[i + 1]
        passages = maximal_passages(toxic[a:b] - first[i], scores[a:b]) if b > a else []
        yield passages, int(first[i + 1] - first[i])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn word scores and calibration from texts labelled 0 or 1; others are ignored.

    Without texts of both labels every text gets an even score.
    """
    spark = labelled.sparkSession
    rows = labelled.filter(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("toxic"), F.col(text).alias("text"))
    rows = rows.repartition(spark.sparkContext.defaultParallelism).persist()
    try:
        texts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
        if len(texts) < 2:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
        # A word counts once for each text, so that one text cannot make a word toxic.
        words = rows.mapInArrow(_count_words, "word bigint, toxic bigint, clean bigint").groupBy("word")
        words = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
        sums = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
        found = _toxic_words(words, sums["toxic"], sums["clean"]).toPandas()
        words.unpersist()
        hashes = found["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        model = ToxicityModel(hashes[order], found["score"].to_numpy(float)[order])
        if not len(hashes):
            return model
        # Decay of passage scores in clean texts: the positive root of E[exp(lambda * score)] = 1.
        share = (found["clean"].to_numpy(float)[order] + 0.5) / sums["clean"]
        low, high = 1e-3, 50.0
        for _ in range(100):
            middle = (low + high) / 2
            growth = (share * np.exp(np.minimum(middle * model.scores, 600))).sum() + (1 - share.sum()) * np.exp(middle * OTHER_WORD)
            low, high = (middle, high) if growth < 1 else (low, middle)
        model.decay = low
        shared = spark.sparkContext.broadcast(model)
        pairs = rows.mapInArrow(_strengths(shared), "toxic int, strength double").toPandas()
        model.slope, model.offset = _logistic(pairs["strength"].to_numpy(), pairs["toxic"].to_numpy())
        return model
    finally:
        rows.unpersist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in slices(batch.column(1)):
            hashes, first = spoken_words(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            once = pd.DataFrame({"word": hashes.view(np.int64), "owner": owner}).drop_duplicates()
            toxic = batch.column(0)[start:end].to_numpy(zero_copy_only=False)[once["owner"]]
            codes, word = pd.factorize(once["word"])
            n = np.bincount(codes, minlength=len(word))
            bad = np.bincount(codes, toxic, minlength=len(word)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(word)), pa.array(bad), pa.array(n - bad)], ["word", "toxic", "clean"])


def _toxic_words(words: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words with a high z-score of their log-odds under a Dirichlet prior that follows the whole sample."""
    prior, whole = (F.col("toxic") + F.col("clean")) * PRIOR_SHARE, (toxic + clean) * PRIOR_SHARE
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (toxic + whole - a)) - F.log(b / (clean + whole - b))
    return words.withColumn("score", odds).filter(odds / F.sqrt(1 / a + 1 / b) >= LEAST_Z).select("word", "clean", "score")


def _strengths(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(1)):
                values = [strength(p, n, shared.value) for p, n in text_passages(texts, shared.value)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], pa.array(values, pa.float64())], ["toxic", "strength"])

    return run


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight penalty on the slope."""
    design, weights = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - [penalty * weights[0], 0]
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([penalty, 1e-6])
        step = np.linalg.solve(curve, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages``, the significant toxic passages, to every row.

    A passage has its first and last word, counted from 0, and its score.
    Null and empty texts have no passage and the score of any such text.
    Columns of ``docs`` with the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Texts, rows: pa.RecordBatch) -> list:
        m, scores, spans = shared.value, [], []
        for passages, n in text_passages(texts, m):
            x = m.slope * strength(passages, n, m) + m.offset
            scores.append(1 / (1 + np.exp(-np.clip(x, -30, 30))) if len(m.hashes) else 0.0)
            expected = [(p, m.spread * n * np.exp(-m.decay * p[2])) for p in passages]
            spans.append([{"first": p[0], "last": p[1], "score": p[2]} for p, e in expected if 1 - np.exp(-e) < SIGNIFICANT])
        return [scores, spans]

    return with_text_columns(docs, run, "score double, passages array<struct<first: int, last: int, score: double>>", text, drop)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents took no part in the learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic").dropna().filter(~held_out(F.col("doc_id")))
    n = labels.count()
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1e6 * SAMPLE_ROWS / max(n, 1))
    # The sample is small by its definition, so the texts need no shuffle.
    labelled = docs.join(F.broadcast(sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))), "doc_id")
    scored = score_toxicity(docs.withColumn("held_out", held_out(F.col("doc_id"))), fit_toxicity(labelled), drop=("text",))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).select("doc_id", "held_out", "score", "predicted", "passages")
