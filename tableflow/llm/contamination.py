"""Benchmark decontamination: find benchmark items inside documents, small edits included.

If an item occurs in a text with at most ``k`` edits, then of its ``n`` runs
of ``q`` characters at least ``n - q * k`` stand in the text unchanged, on
diagonals (text position less item position) that differ by at most ``k``.
So the shared runs are counted in overlapping bands of diagonals, and only
bands that reach this bound are aligned, within the band, with the item.

Texts and items are compared as UTF-8 bytes with A-Z in lower case and each
run of white space as one blank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.words import SPACE, Texts, eight_bytes, ragged, with_text_columns
from tableflow.sources.tables import table_path

GRAM = 8
# Edits allowed for each byte of an item.
EDIT_RATE = 0.1
# Items are searched in groups of at most this many bytes, which bounds what is broadcast.
GROUP_BYTES = 8 << 20


def plain(texts: Texts) -> Texts:
    """Lower-case texts with single blanks between words and at the ends of lines."""
    texts = texts.lowered()
    space = SPACE[texts.data]
    keep = np.ones(len(space), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    inner = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(space))]
    keep[inner] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    return Texts(np.where(space, 0x20, texts.data)[keep].astype(np.uint8), place[texts.offsets])


class ItemIndex:
    """The runs of some items, with the bound that each item's matches must reach."""

    def __init__(self, names: list[int], items: list[bytes]):
        self.names, self.items = names, items
        lengths = np.array([len(i) for i in items], np.int64)
        self.grams = np.maximum(lengths - GRAM + 1, 0)
        # At least one run must be left over by the edits.
        self.edits = np.minimum((lengths * EDIT_RATE).astype(np.int64), np.maximum(self.grams - 1, 0) // GRAM)
        self.bound = self.grams - GRAM * self.edits
        data = np.frombuffer(b"".join(items), np.uint8)
        owner = np.repeat(np.arange(len(items)), self.grams)
        at = ragged(np.zeros(len(items), np.int64), self.grams)
        codes = eight_bytes(data)[at + np.repeat(np.cumsum(lengths) - lengths, self.grams)]
        order = np.argsort(codes, kind="stable")
        self.owner, self.at = owner[order], at[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def bands(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and first diagonal of every band with enough shared runs."""
        codes = eight_bytes(texts.data)[: max(0, len(texts.data) - GRAM + 1)]
        place = np.flatnonzero(self.maybe[self._slot(codes)])
        found = np.minimum(np.searchsorted(self.codes, codes[place]), len(self.codes) - 1)
        same = self.codes[found] == codes[place]
        place, found = place[same], found[same]
        hits = ragged(self.first[found], self.count[found])
        place, item = np.repeat(place, self.count[found]), self.owner[hits]
        text = np.searchsorted(texts.offsets, place, side="right") - 1
        inside = place + GRAM <= texts.offsets[text + 1]
        place, item, text, hits = place[inside], item[inside], text[inside], hits[inside]
        # Each band covers two steps, so any k + 1 neighbouring diagonals share one.
        step = self.edits[item] + 1
        band = (place - self.at[hits] + GROUP_BYTES) // step
        keys = ((text * len(self.items) + item) << 34) + band
        keys, counts = count_values(np.concatenate([keys, keys - 1]))
        item = (keys >> 34) % len(self.items)
        enough = counts >= self.bound[item]
        keys, item = keys[enough], item[enough]
        return (keys >> 34) // len(self.items), item, (keys & ((1 << 34) - 1)) * (self.edits[item] + 1) - GROUP_BYTES

    def find(self, texts: Texts) -> list[list[int]]:
        """Names of the items found in each text, in ascending order."""
        found: list[set[int]] = [set() for _ in range(len(texts))]
        if not len(self.codes):
            return [[] for _ in found]
        texts = plain(texts)
        for text, item, diagonal in zip(*(x.tolist() for x in self.bands(texts))):
            if self.names[item] in found[text]:
                continue
            edits, wanted = int(self.edits[item]), self.items[item]
            begin = max(diagonal - edits, int(texts.offsets[text]))
            end = min(diagonal + len(wanted) + 3 * edits + 2, int(texts.offsets[text + 1]))
            if aligns(wanted, texts.data[begin:end].tobytes(), edits):
                found[text].add(self.names[item])
        return [sorted(names) for names in found]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    codes, distinct = pd.factorize(values)
    return distinct, np.bincount(codes, minlength=len(distinct))


def aligns(item: bytes, region: bytes, edits: int) -> bool:
    """Whether some part of ``region`` is at most ``edits`` edits away from ``item``.

    ``region`` is a little longer than the item, so each row of the alignment
    holds just the diagonals of the band.
    """
    if item in region:
        return True
    if not edits:
        return False
    width = max(1, len(region) - len(item) + 2 * edits + 1)
    text = np.concatenate([np.full(edits, -1), np.frombuffer(region, np.uint8), np.full(width + edits, -1)]).astype(np.int16)
    steps = np.arange(width)
    # Column d of row i is the distance of the first i bytes of the item ending at region position i + d - edits.
    cost = np.where((steps >= edits) & (steps <= edits + len(region)), 0, len(item))
    for i, byte in enumerate(item):
        row = cost + (text[i : i + width] != byte)
        row[:-1] = np.minimum(row[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(row - steps) + steps
        if cost.min() > edits:
            return False
    return True


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``benchmark_items``: the ids of the items that occur in each text, ascending.

    Null and empty texts hold no item.  Items with a null id, and those of
    fewer than eight bytes, which are too short to tell a leak from chance,
    are not searched.  An item id with several texts counts if any occurs.
    A column of ``docs`` named ``benchmark_items`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("item")).dropna().distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("item")), F.lit(0))).first()[0]
    groups = max(1, -(-2 * size // GROUP_BYTES))
    result = docs.drop("benchmark_items")
    names = []
    for group in range(groups):
        rows = items.filter(F.pmod(F.xxhash64("id", "item"), F.lit(groups)) == group).orderBy("id", "item").collect()
        ids, offsets = [r["id"] for r in rows], np.cumsum([0] + [len(r["item"].encode()) for r in rows])
        tidy = plain(Texts(np.frombuffer("".join(r["item"] for r in rows).encode(), np.uint8), offsets))
        cleaned = [tidy.data[a:b].tobytes().strip() for a, b in zip(tidy.offsets[:-1], tidy.offsets[1:])]
        shared = docs.sparkSession.sparkContext.broadcast((ids, cleaned))
        names.append(f"_items_{group}")
        last = group == groups - 1
        result = with_text_columns(result, _finder(shared), f"{names[-1]} array<bigint>", text, drop if last else ())
    return result.withColumn("benchmark_items", F.array_sort(F.array_distinct(F.concat(*names)))).drop(*names)


def _finder(shared):
    state: list[ItemIndex] = []

    def run(texts: Texts, rows: pa.RecordBatch) -> list:
        if not state:
            state.append(ItemIndex(*shared.value))
        return [state[0].find(texts)]

    return run


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it and whether there are any."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")), drop=("text",))
    return found.withColumn("contaminated", F.size("benchmark_items") > 0)
