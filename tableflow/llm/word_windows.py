"""Exact removal of repeated word windows: every run of 13 words that an earlier document has too.

Equal windows must meet in one task although any word can start one.  Each
window belongs to its minimiser, the pair of neighbouring words in it that
comes first in a fixed order.  Consecutive windows mostly share their
minimiser, so they travel together as one packed string to the bucket of that
pair.  There the windows are sorted, and each one that also starts in a
document with a smaller id is removed.

The order of the pairs puts long ones first, as these are rare in any
language; so frequent words do not fill a bucket.  Windows that repeat within
the same few megabytes of documents are settled on the spot and only their
first document sends them on, so a passage that very many documents share
reaches its bucket a few times for each task.  A bucket is read in parts and
keeps only the first document of each window in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.pairs import BROADCAST_ROWS, stored
from tableflow.llm.words import Texts, mix, ragged, runs, slices, span_hashes, with_text_columns
from tableflow.sources.tables import table_path

WINDOW = 13
# Documents are compared with each other on the spot in slices of about this many bytes.
SLICE_BYTES = 8 << 20
# About this much packed text falls into one bucket, and a row carries about so much of it.
BUCKET_BYTES = 8 << 20
ROW_BYTES = 8 << 10
# A window's words travel with those of its neighbours, so the text grows about so much.
OVERLAP = 3
# Pairs of words with so many bytes are long.
LONG_PAIR = 12
NO_ID = -(1 << 63)

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


class Windows:
    """The words of some texts and the windows that start at them.

    ``first`` tells where each text's words begin (one extra at the end), and
    ``whole`` marks the words that start a window.  ``keys`` and ``checks`` are
    independent 64-bit hashes of the window at each word.
    """

    def __init__(self, texts: Texts, firsts: np.ndarray | None = None):
        self.starts, self.ends = texts.words()
        self.hashes = span_hashes(texts.data, self.starts, self.ends)
        self.first = texts.first(self.starts) if firsts is None else np.searchsorted(self.starts, firsts)
        n = len(self.starts)
        self.whole = np.zeros(n, bool)
        counts = np.maximum(np.diff(self.first) - WINDOW + 1, 0)
        self.whole[ragged(self.first[:-1], counts)] = True
        self.keys, self.checks = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        if n >= WINDOW:
            keys, checks, words = mix(self.hashes), self.hashes, 1
            # Hashes of 2, 4 and 8 words; two overlapping ones of eight cover the window.
            for step in (1, 2, 4, WINDOW - 8):
                keys = mix(keys[:-step] * _FACTORS[0] + keys[step:])
                checks = checks[:-step] * _FACTORS[1] + (checks[step:] ^ (checks[step:] >> np.uint64(29))) * _FACTORS[2]
                words += step
            self.keys[: len(keys)], self.checks[: len(checks)] = keys, checks

    def minimisers(self) -> np.ndarray:
        """For each whole window a number of its minimiser; meaningless for other words."""
        lengths = self.ends - self.starts
        n = len(lengths)
        result = np.zeros(n, np.uint64)
        if n >= WINDOW:
            short = np.maximum(LONG_PAIR - lengths[:-1] - lengths[1:], 0).astype(np.uint64)
            least = (short << np.uint64(58)) | (mix(self.hashes[:-1] * _FACTORS[0] + self.hashes[1:]) >> np.uint64(6))
            width, span = WINDOW - 1, 1
            while span * 2 <= width:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            least = np.minimum(least[: n - WINDOW + 1], least[width - span : width - span + n - WINDOW + 1])
            result[: len(least)] = least
        return result


def repeated(keys: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Marks the windows that a document with a smaller id has too."""
    order = np.argsort(keys)
    if np.any((keys[order][1:] == keys[order][:-1]) & (checks[order][1:] != checks[order][:-1])):
        order = np.lexsort((checks, keys))
    a, b, ids = keys[order], checks[order], docs[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    begin = np.flatnonzero(new)
    marks = np.zeros(len(a), bool)
    if len(begin) < len(a):
        least = np.minimum.reduceat(ids, begin)
        marks[order] = ids > np.repeat(least, np.diff(np.append(begin, len(a))))
    return marks


def _copied(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte ranges of ``data`` back to back, gathered in parts to bound the index arrays."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    result = np.empty(bounds[-1], np.uint8)
    at = 0
    while at < len(begin):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (4 << 20))))
        result[bounds[at] : bounds[min(end, len(begin))]] = data[ragged(begin[at:end], lengths[at:end])]
        at = end
    return result


PACKED = "bucket bigint, packed binary, size int, runs binary"


def packed_windows(docs: DataFrame, buckets: int) -> DataFrame:
    """Packed strings of consecutive windows, by the bucket of their minimiser.

    ``packed`` is compressed and has ``size`` bytes before.  ``runs`` holds three numbers for each line of ``packed``: the document,
    the hash of its text and its number of words before the line.  Rows
    without ``packed`` hold word ranges that are repeated already, as four
    numbers each: document, text hash, begin and end.
    """

    def rows_of(texts: Texts, ids: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = Windows(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
        windows = np.flatnonzero(found.whole)
        gone = np.zeros(len(owner) + 1, bool)
        gone[windows] = repeated(found.keys[windows], found.checks[windows], ids[owner[windows]])
        place = np.arange(len(owner)) - found.first[:-1][owner]
        columns: list[tuple[int, bytes | None, int, bytes]] = []
        begin, end = runs(gone[:-1], found.first)
        if len(begin):
            spans = np.stack([ids[owner[begin]], hashes[owner[begin]], place[begin], place[end - 1] + WINDOW], axis=1)
            columns.append((int(mix(hashes[:1].view(np.uint64))[0] % np.uint64(buckets)), None, 0, spans.astype(np.int64).tobytes()))
        # Runs of windows with one minimiser; the last run of a text ends with its last whole window.
        least, sent = found.minimisers(), found.whole & ~gone[:-1]
        new = sent.copy()
        new[1:] &= ~sent[:-1] | (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        if len(first):
            last = first + np.add.reduceat(sent, first, dtype=np.int64) + WINDOW - 2
            # Words joined by single blanks, so that a run is one range of bytes.
            lengths = found.ends - found.starts + 1
            joined = _copied(np.append(texts.data, np.uint8(0x20)), found.starts, lengths)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            joined[bounds[1:] - 1] = 0x20
            bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, last, bucket = first[order], last[order], bucket[order]
            sizes = bounds[last + 1] - bounds[first]
            lines = _copied(joined, bounds[first], sizes)
            ends = np.cumsum(sizes)
            lines[ends - 1] = 0x0A
            keys = np.stack([ids[owner[first]], hashes[owner[first]], place[first]], axis=1).astype(np.int64)
            # A row ends with its bucket or when it holds enough text.
            part = np.zeros(len(first), bool)
            part[0], part[1:] = True, (bucket[1:] != bucket[:-1]) | (ends[1:] // ROW_BYTES != ends[:-1] // ROW_BYTES)
            cuts = np.append(np.flatnonzero(part), len(first)).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                text = lines[ends[a] - sizes[a] : ends[b - 1]]
                columns.append((int(bucket[a]), pa.compress(text, "zstd", asbytes=True), len(text), keys[a:b].tobytes()))
        names = ["bucket", "packed", "size", "runs"]
        types = [pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([c[i] for c in columns], t) for i, t in enumerate(types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start, end, texts in slices(batch.column(2), SLICE_BYTES):
                yield from rows_of(texts, ids[start:end], hashes[start:end])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(run, PACKED)


SPANS = "doc_id bigint, text_hash bigint, begin bigint, end bigint"


def _spans(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "text_hash", "begin", "end"])


def repeated_ranges(packed: DataFrame) -> DataFrame:
    """Word ranges of the windows that an earlier document has too."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, 3), np.int64))
        held, waiting, size, current = empty, [], 0, None

        def settle() -> pa.RecordBatch:
            """Merge the waiting rows into the windows held of this bucket."""
            nonlocal held, waiting, size
            data = np.frombuffer(b"".join(p for p, _ in waiting), np.uint8)
            lines = np.frombuffer(b"".join(r for _, r in waiting), np.int64).reshape(-1, 3)
            begins = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
            found = Windows(Texts(data, np.array([0, len(data)])), begins)
            line = np.repeat(np.arange(len(lines)), np.diff(found.first))
            at = np.flatnonzero(found.whole)
            where = lines[line[at]].copy()
            where[:, 2] += at - found.first[:-1][line[at]]
            keys, checks = np.concatenate([held[0], found.keys[at]]), np.concatenate([held[1], found.checks[at]])
            where = np.concatenate([held[2], where])
            gone = repeated(keys, checks, where[:, 0])
            held, waiting, size = (keys[~gone], checks[~gone], where[~gone]), [], 0
            where = where[gone]
            new = np.ones(len(where), bool)
            new[1:] = np.any(where[1:] != where[:-1] + np.array([0, 0, 1]), axis=1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(where))[: len(first)] - 1
            return _spans([where[first, 0], where[first, 1], where[first, 2], where[last, 2] + WINDOW])

        for batch in batches:
            for bucket, packed, length, lines in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if packed is None:
                    yield _spans(list(np.frombuffer(lines, np.int64).reshape(-1, 4).T.copy()))
                    continue
                if bucket != current or size >= BUCKET_BYTES:
                    if waiting:
                        yield settle()
                    if bucket != current:
                        held, current = empty, bucket
                waiting.append((pa.decompress(packed, length, "zstd", asbytes=True), lines))
                size += length
        if waiting:
            yield settle()

    # A hash of the column keeps Spark from leaving out the exchange or joining it with another one.
    return packed.repartition(F.xxhash64("bucket")).sortWithinPartitions("bucket").mapInArrow(compare, SPANS)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges`` with one array ``spans`` for each text, in which overlapping and adjoining ranges are one."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 40
            begin, end = (lists.flatten().field(i).to_numpy() + owner for i in range(2))
            order = np.argsort(begin)
            begin, reach = begin[order], np.maximum.accumulate(end[order])
            new = np.ones(len(begin), bool)
            new[1:] = begin[1:] > reach[:-1]
            first = np.flatnonzero(new)
            begin, end = begin[first], np.append(reach[first[1:] - 1], reach[-1:])
            cuts = pa.array(np.searchsorted(begin, np.arange(len(lists) + 1) << 40), pa.int32())
            inside = [pa.array(x & ((1 << 40) - 1)) for x in (begin, end)]
            spans = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(inside, ["begin", "end"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), spans], ["doc_id", "text_hash", "spans"])

    lists = ranges.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return lists.mapInArrow(merge, "doc_id bigint, text_hash bigint, spans array<struct<begin: bigint, end: bigint>>")


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by blanks) of every row.

    A word goes if it lies in a run of 13 consecutive words of its text that
    also starts in a document with a smaller id, whatever is removed there.
    Words are runs of anything but ASCII white space and are compared as they
    stand.  Null texts have no words and an empty ``kept``; rows without an id
    come before all others; rows that share an id never remove each other's
    words.  Other columns are left out.
    """
    key = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID))
    source = docs.select(key.alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    total = source.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    packed = packed_windows(source, 1 + OVERLAP * total // BUCKET_BYTES)
    spans = stored(merged_ranges(repeated_ranges(packed)), "windows")
    known = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    joined = source.join(F.broadcast(spans) if known <= BROADCAST_ROWS else spans, ["doc_id", "text_hash"], "left")

    def remove(texts: Texts, rows: pa.RecordBatch) -> list:
        starts, ends = texts.words()
        first = texts.first(starts)
        ranges = rows.column(rows.schema.get_field_index("spans"))
        lengths = np.nan_to_num(ranges.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        inner, base = ranges.flatten(), np.repeat(first[:-1], lengths)
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, inner.field(0).to_numpy() + base, 1)
        np.subtract.at(change, inner.field(1).to_numpy() + base, 1)
        stays = np.cumsum(change)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(stays)])[first]
        sizes = (ends - starts + 1)[stays]
        joined = _copied(np.append(texts.data, np.uint8(0x20)), starts[stays], sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        joined[bounds[1:] - 1] = 0x20
        cuts, some = bounds[left], np.diff(left) > 0
        # The blank behind the last word of each text goes.
        keep = np.ones(len(joined), bool)
        keep[cuts[1:][some] - 1] = False
        offsets = cuts - np.concatenate([[0], np.cumsum(some)])
        kept = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined[keep])])
        return [np.diff(first), np.diff(first) - np.diff(left), kept]

    done = with_text_columns(joined, remove, "n_words bigint, n_removed bigint, kept string", drop=("text", "text_hash"))
    return done.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_words", "n_removed", "kept")


def document_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat windows of earlier ones, with a checksum of the rest."""
    found = remove_repeated_windows(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
