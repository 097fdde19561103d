"""Near-duplicate documents by MinHash, banding and connected components.

Every document is the set of its word shingles.  Many universal hash functions
each give the set's minimum; documents whose minima agree in a whole band of
functions are compared by one bit of every minimum and by a parity map of
their sets, and the pairs that pass are confirmed on the full sets.  Documents with the same set are one node all
along, so large groups of copies cost no more than one document.

With 32 bands of four minima a pair of similarity 0.8 shares no band with a
chance of 5e-8.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.pairs import PARTNERS, connected_components, group_pairs, small, stored
from tableflow.llm.words import Texts, mix, span_hashes, with_text_columns
from tableflow.sources.tables import table_path

BANDS = 32
BAND_ROWS = 4
# Each bit of the parity map tells whether an odd number of shingles falls on it, so two maps
# differ in no more bits than there are shingles in only one of the sets.
PARITY_WORDS = 4
COMPARED = ["n_shingles", "bits_a", "bits_b", *(f"parity_{i}" for i in range(PARITY_WORDS))]

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1, 1 << 62, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)


def shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and where each text begins.

    A text with fewer words is one shingle; one without words has none.
    """
    texts = texts.lowered()
    starts, ends = texts.words()
    hashes, first = span_hashes(texts.data, starts, ends), texts.first(starts)
    counts = np.diff(first)
    rolled = np.zeros(len(hashes), np.uint64)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = first[1:][owner] - np.arange(len(hashes))  # words from here to the end of the text
    for i in range(words):
        there = np.flatnonzero(left > i)
        rolled[there] = mix(rolled[there] * np.uint64(0x9E3779B97F4A7C15) + hashes[there + i] + np.uint64(i))
    whole = (left >= words) | (np.arange(len(hashes)) == first[:-1][owner])
    rolled, owner = rolled[whole], owner[whole]
    order = np.lexsort((rolled, owner))
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, words: int, text: str, drop: tuple[str, ...]) -> DataFrame:
    """Add a hash of the shingle set (``node``), band keys and the columns ``COMPARED`` of each text."""

    def run(texts: Texts, rows: pa.RecordBatch) -> list:
        items, first = shingles(texts, words)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        minima = np.zeros((BANDS * BAND_ROWS, len(texts)), np.uint64)
        if len(full):
            starts = first[:-1][full]
            for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                minima[i, full] = np.minimum.reduceat((items * factor + shift) >> np.uint64(16), starts)
        minima = mix(minima)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(items ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
        node = mix((sums[first[1:]] - sums[first[:-1]]) + sizes.astype(np.uint64)).view(np.int64)
        bands = np.zeros((BANDS, len(texts)), np.uint64)
        for i in range(BAND_ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + minima[i::BAND_ROWS])
        bands += np.arange(BANDS, dtype=np.uint64)[:, None]
        bits = np.packbits((minima & np.uint64(1)).astype(np.uint8), axis=0).T.copy().view(np.int64)
        offsets = pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32())
        keys = pa.ListArray.from_arrays(offsets, pa.array(bands.T.reshape(-1).view(np.int64)))
        spot = mix(items + np.uint64(0x2545F4914F6CDD1D))
        flips, lane = np.uint64(1) << (spot >> np.uint64(58)), spot % np.uint64(PARITY_WORDS)
        parity = np.zeros((PARITY_WORDS, len(texts)), np.uint64)
        if len(full):
            for i in range(PARITY_WORDS):
                parity[i, full] = np.bitwise_xor.reduceat(np.where(lane == i, flips, np.uint64(0)), starts)
        return [node, keys, sizes, bits[:, 0].copy(), bits[:, 1].copy(), *parity.view(np.int64)]

    return with_text_columns(docs, run, "node bigint, bands array<bigint>, " + ", ".join(f"{c} bigint" for c in COMPARED), text, drop)


def _alike(percent: int) -> Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]:
    """A test whether signature bits, set sizes and parity maps allow the similarity."""
    share, total = percent / 100, BANDS * BAND_ROWS
    # Minima agree with a chance equal to the similarity, bits also by luck; five standard deviations are allowed.
    equal = (1 + share) / 2
    most = total * (1 - equal + 5 * (equal * (1 - equal) / total) ** 0.5)

    def test(rows: dict[str, np.ndarray], first: np.ndarray, later: np.ndarray) -> np.ndarray:
        def different(names: list[str]) -> np.ndarray:
            return sum(np.bitwise_count((rows[c][first] ^ rows[c][later]).view(np.uint64)).astype(np.int64) for c in names)

        a, b = rows["n_shingles"][first], rows["n_shingles"][later]
        good = (different(COMPARED[1:3]) <= most) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
        good &= different(COMPARED[3:]) * (100 + percent) <= (a + b) * (100 - percent)
        return good & (rows["label"][first] != rows["label"][later])

    return test


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, text: str, percent: int) -> DataFrame:
    """The pairs of the stored table ``pairs`` (``node``, ``first_node``) whose shingle sets are similar enough."""
    wanted = pairs.select("node").union(pairs.select("first_node")).distinct()
    wanted = stored(nodes.select("node", "text_hash").join(wanted, "node", "left_semi"), "pairs")
    texts = docs.select(F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    texts = texts.join(small(wanted), "text_hash")

    def run(some: Texts, rows: pa.RecordBatch) -> list:
        items, first = shingles(some, words)
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(items.view(np.int64)))]

    sets = with_text_columns(texts, run, "items array<bigint>", "text", ("text", "text_hash"))
    sets = stored(sets.groupBy("node").agg(F.first("items").alias("items")), "pairs")
    both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("first_node"), F.col("items").alias("first_items")), "first_node")
    common = F.size(F.array_intersect("items", "first_items"))
    union = F.size("items") + F.size("first_items") - common
    return both.filter(common * 100 >= union * percent).select("node", "first_node")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Groups of near-duplicate documents: one row with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` hundredths; ``component_id`` is the smallest id that
    links lead to and ``kept`` marks the document with that id.  A text
    without words is linked with nothing.  Rows without an id take part; a
    group of only such rows has no component id and all of them are kept.
    ``text_hash`` and ``component`` tell rows and groups apart where ids do
    not; a text without words has no component.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = signatures(source.withColumn("text_hash", F.xxhash64("text")), words, "text", ("text",))
    signed = stored(signed, "signatures")
    full = signed.filter("n_shingles > 0")
    nodes = full.groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min("text_hash").alias("text_hash"), *[F.min_by(c, "text_hash").alias(c) for c in ("bands", *COMPARED)]
    )
    nodes = stored(nodes, "signatures")
    # Most bands hold one node and end here; what is compared is attached to the others alone.
    entries = nodes.select("node", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    entries = stored(entries.join(small(stored(shared.select("band"), "signatures")), "band", "left_semi"), "signatures")
    bands = entries.withColumn("label", F.col("node"))
    compared = nodes.select("node", *COMPARED)
    links = tried = None
    for keep in PARTNERS:
        pairs = _candidates(bands.join(compared, "node"), keep, percent)
        if tried is not None:
            pairs = pairs.join(tried, ["node", "first_node"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = confirmed(pairs, nodes, source, words, "text", percent)
        links = stored(found if links is None else links.union(found), "links")
        components = stored(connected_components(links, "node", "first_node"), "links")
        tried = pairs if tried is None else tried.union(pairs)
        if keep is not None:
            # Only rows of a band that are still apart are compared again, with more partners each time.
            bands = entries.join(components, "node", "left")
            bands = bands.withColumn("label", F.coalesce("component", "node")).drop("component")
            mixed = bands.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high")
            bands = bands.join(mixed, "band", "left_semi")
    named = nodes.select("node", "least").join(components, "node")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(named.join(least, "component").select("node", "component_id", "component"), "links")
    alone = nodes.select("node", "least", F.col("node").alias("component")).join(found, "node", "left_anti")
    found = stored(found.union(alone), "links")
    least_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    result = signed.select("doc_id", "text_hash", "n_shingles", "node").join(found, "node", "left").withColumn("component_id", least_id)
    component = F.when(F.col("n_shingles") > 0, F.col("component")).alias("component")
    kept = F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return result.select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "text_hash", component)


def _candidates(bands: DataFrame, keep: int | None, percent: int) -> DataFrame:
    found = group_pairs(bands.select("band", "node", "label", *COMPARED), "band", ["node"], _alike(percent), keep)
    return found.distinct()


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=4)
    return found.drop("text_hash", "component")
