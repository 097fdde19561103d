"""Ranked full-text search: the best documents for each of many long queries.

A document's score adds up the weights of the query's terms that it holds,
damped by the document's length.  Each task indexes some thousand documents
at a time and goes through a query's terms from the rarest to the most
frequent.  A document gets an accumulator when a term first leads to it.  Once
all remaining terms together cannot lift a new document to the k-th best score
so far, no accumulator is added; those that exist are updated to the end, so
their scores are exact.  The k-th best score is carried on to the next
documents of the task, where most accumulators are then never made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.words import Texts, ragged, runs, slices, span_hashes
from tableflow.sources.tables import table_path

# Queries are answered in groups of at most this many bytes, which bounds what is broadcast.
GROUP_BYTES = 8 << 20
# A task searches its documents when their index has this many entries.
INDEX_ENTRIES = 1 << 21
NO_ID = -(1 << 63)

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[0x30:0x3A] = TERM[0x41:0x5B] = TERM[0x61:0x7B] = TERM[0x80:] = True

N_TERMS, N_DOCS = -1, -2


class Queries(NamedTuple):
    """Some queries: ``terms`` holds the sorted hashes of all their terms.

    Query ``i`` uses ``used[first[i]:first[i + 1]]`` (places in ``terms``), each
    ``times[...]`` times.
    """

    terms: np.ndarray
    first: np.ndarray
    used: np.ndarray
    times: np.ndarray


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and where the terms of each text begin."""
    texts = texts.lowered()
    starts, ends = runs(TERM[texts.data], texts.offsets)
    return span_hashes(texts.data, starts, ends), texts.first(starts)


def read_queries(texts: list[str]) -> Queries:
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0] + [len(d) for d in data])
    hashes, first = term_hashes(Texts(np.frombuffer(b"".join(data), np.uint8), offsets))
    terms, places = np.unique(hashes, return_inverse=True)
    keys, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(first)) * max(1, len(terms)) + places, return_counts=True)
    owner, used = np.divmod(keys, max(1, len(terms)))
    return Queries(terms, np.searchsorted(owner, np.arange(len(texts) + 1)), used, times)


class Finder:
    """Finds the terms of some queries in texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        # Most other words are told by 20 bits of their hash.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[terms >> np.uint64(44)] = True

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of all terms of each text; then text, term and count of every query term in it."""
        hashes, first = term_hashes(texts)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        same = self.terms[place] == hashes[at] if len(self.terms) else np.zeros(0, bool)
        text = np.searchsorted(first, at[same], side="right") - 1
        keys = np.sort(text * max(1, len(self.terms)) + place[same])
        begin = np.flatnonzero(np.diff(keys, prepend=-1))
        text, term = np.divmod(keys[begin], max(1, len(self.terms)))
        return np.diff(first), text, term, np.diff(np.append(begin, len(keys)))


def term_statistics(docs: DataFrame, queries) -> pd.Series:
    """For each query term the number of documents with it; also the counts ``N_DOCS`` and ``N_TERMS`` of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(queries.value.terms)
        held, docs, words = np.zeros(len(finder.terms), np.int64), 0, 0
        for batch in batches:
            for _, _, texts in slices(batch.column(1)):
                sizes, _, term, _ = finder.find(texts)
                held += np.bincount(term, minlength=len(held))
                docs, words = docs + int(np.count_nonzero(sizes)), words + int(sizes.sum())
        some = np.flatnonzero(held)
        terms, counts = np.append(some, [N_DOCS, N_TERMS]), np.append(held[some], [docs, words])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], ["term", "n"])

    found = docs.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return pd.Series({r["term"]: r["n"] for r in found.collect()}, dtype=np.int64)


class Index:
    """Collects documents of a task, searches them after ``most`` entries and keeps the ``k`` best of each query."""

    def __init__(self, queries: Queries, weights: np.ndarray, docs: int, terms: int, k: int, most: int):
        self.queries, self.weights, self.docs, self.terms, self.k, self.most = queries, weights, docs, terms, k, most
        self.finder = Finder(queries.terms)
        # Rarest terms first.
        self.order = [a + np.argsort(-weights[queries.used[a:b]], kind="stable") for a, b in zip(queries.first[:-1], queries.first[1:])]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.order]
        self.clear()

    def clear(self) -> None:
        self.ids, self.parts, self.rows, self.entries = [], [], 0, 0

    def add(self, texts: Texts, ids: np.ndarray) -> None:
        sizes, text, term, count = self.finder.find(texts)
        length = 100 - 25 + 25 * sizes * self.docs // max(1, self.terms)
        impact = 1_000_000_000 * count // (1000 * count + 12 * length[text])
        self.ids.append(ids)
        self.parts.append((text + self.rows, term, impact))
        self.rows, self.entries = self.rows + len(ids), self.entries + len(text)
        if self.entries >= self.most:
            self.search()

    def search(self) -> None:
        """Answer all queries from the collected documents, then forget these."""
        if self.entries:
            doc, term, impact = (np.concatenate(x) for x in zip(*self.parts))
            order = np.argsort(term, kind="stable")
            doc, impact, ids = doc[order], impact[order], np.concatenate(self.ids)
            first = np.searchsorted(term[order], np.arange(len(self.weights) + 1))
            most = np.zeros(len(self.weights), np.int64)
            some = np.flatnonzero(np.diff(first))
            most[some] = np.maximum.reduceat(impact, first[some])
            for query, places in enumerate(self.order):
                self.best[query] = self.answer(query, places, doc, impact, ids, first, most)
        self.clear()

    def answer(self, query, places, doc, impact, ids, first, most) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best documents of a query, those of earlier searches included."""
        used = self.queries.used[places]
        factor = self.weights[used] * self.queries.times[places]
        bounds = np.cumsum((factor * most[used])[::-1])[::-1]
        old_scores, old_ids = self.best[query]
        least = old_scores[-1] if len(old_scores) == self.k else 0
        scores, growing = np.zeros(self.rows, np.int64), True
        for term, times, bound in zip(used.tolist(), factor.tolist(), bounds.tolist()):
            a, b = first[term], first[term + 1]
            if growing:
                held = scores[scores > 0]
                if len(held) >= self.k:
                    least = max(least, np.partition(held, len(held) - self.k)[-self.k])
                growing = bound >= least
            there, gain = doc[a:b], impact[a:b] * times
            if not growing:
                known = scores[there] > 0
                there, gain = there[known], gain[known]
            scores[there] += gain
        found = np.flatnonzero(scores >= max(1, least))
        scores, names = np.concatenate([old_scores, scores[found]]), np.concatenate([old_ids, ids[found]])
        top = np.lexsort((names, -scores))[: self.k]
        return scores[top], names[top]


def _searched(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``query`` (place in ``texts``), ``doc_id`` and ``score`` of the best documents of every task."""
    context = docs.sparkSession.sparkContext
    queries = context.broadcast(read_queries(texts))
    counts = term_statistics(docs, queries)
    n_docs, n_terms = int(counts.get(N_DOCS, 0)), int(counts.get(N_TERMS, 0))
    held = counts.reindex(range(len(queries.value.terms)), fill_value=0)
    weights = context.broadcast(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held], np.int64))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(queries.value, weights.value, n_docs, n_terms, k, INDEX_ENTRIES)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, end, some in slices(batch.column(1)):
                index.add(some, ids[start:end])
        index.search()
        sizes = np.array([len(s) for s, _ in index.best], np.int64)
        columns = [np.repeat(np.arange(len(sizes)), sizes), *(np.concatenate([b[i] for b in index.best] or [sizes]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for the text of each item.

    Only documents with a score above 0 are returned; equal scores go by
    ``doc_id``, none first.  Null texts hold no term, and an item without a
    known term finds nothing.  Repeated rows of ``items`` count once; different
    texts under one id are searched one by one.  Each row of ``docs`` is a
    document of its own.
    """
    source = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("item")).dropna(subset=["item"]).distinct()
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("item")), F.lit(0))).first()[0]
    groups, found = max(1, -(-2 * size // GROUP_BYTES)), []
    for group in range(groups):
        rows = wanted.filter(F.pmod(F.xxhash64("id", "item"), F.lit(groups)) == group).orderBy("id", "item").collect()
        names = docs.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], "query bigint, item_id bigint")
        best = _searched(source, [r["item"] for r in rows], k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).filter(F.col("rank") <= k)
        found.append(best.join(F.broadcast(names), "query"))
    known = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return reduce(DataFrame.union, found).select("item_id", "rank", known, "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item, to judge where an item may have leaked from."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return search_documents(docs, items)
