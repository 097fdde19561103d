"""Exact passage deduplication: remove every 50-byte string that an earlier document has too.

Equal strings must meet in one task although any position can start one.  So
each string is filed under its minimizer, the 16 bytes inside it with the
smallest hash, which equal strings share.  Neighbouring strings mostly have the
same minimizer and travel together as one short segment.  Only minimizers that
occur in several documents matter; a fixed-size bit map of them keeps all other
segments from being shuffled.  Strings are then compared by 64-bit hashes.

A passage that very many documents share makes a group too large for one task.
The strings of such crowded minimizers become rows of their own: their smallest
document is found by an aggregation and joined back to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.pairs import stored
from tableflow.llm.words import Texts, eight_bytes, mix, ragged, runs, with_text_columns
from tableflow.operators.relational import salted_join
from tableflow.sources.tables import table_path

LENGTH = 50
GRAM = 16
# Bits of the map of shared minimizers; more of them only let more segments pass.
MAP_BITS = 1 << 26
# So many strings with the same minimizer are compared in one task at most; each takes about 100 bytes there.
GROUP_STRINGS = 1 << 18
_CHUNK = 1 << 20


def segments(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimizer, first and last start of each run of strings with the same minimizer."""
    data, n = texts.data, len(texts.data)
    if n < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    loads = eight_bytes(data)
    least = mix(loads[: n - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + mix(loads[8 : n - GRAM + 9]))
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n - LENGTH + 1], least[width - span : width - span + n - LENGTH + 1])
    whole = np.zeros(n, bool)
    whole[: n - LENGTH + 1] = True
    for end in texts.offsets[1:]:
        whole[max(0, end - LENGTH + 1) : end] = False
    new = np.zeros(n, bool)
    starts, _ = runs(whole, texts.offsets)
    new[starts] = True
    new[1 : len(least)] |= whole[1 : len(least)] & (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    # A segment ends before the next one or at the last whole string of its text.
    text = np.searchsorted(texts.offsets, first, side="right")
    last = np.minimum(np.append(first[1:], n) - 1, texts.offsets[text] - LENGTH)
    return least[first], first, last


def _slot(keys: np.ndarray) -> np.ndarray:
    # The lower bits; the upper ones of a minimizer are mostly zero.
    return (keys & np.uint64(MAP_BITS - 1)).astype(np.int64)


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(_CHUNK, np.uint8)
    bits[rows["place"]] = 1
    crowded = rows["place"][rows["crowded"]].tolist()
    return pd.DataFrame({"chunk": rows["chunk"][:1], "bits": [np.packbits(bits).tobytes()], "crowded": [crowded]})


def shared_minimizers(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bit map of the minimizers that occur in documents with different ids, and the crowded places in it."""

    def run(texts: Texts, rows: pa.RecordBatch) -> list:
        keys, first, last = segments(texts)
        cuts = pa.array(np.searchsorted(first, texts.offsets), pa.int32())
        return [pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays([pa.array(keys.view(np.int64)), pa.array(last - first + 1)], ["minimizer", "n"]))]

    found = with_text_columns(docs.select("doc_id", "text"), run, "found array<struct<minimizer: bigint, n: bigint>>", drop=("text",))
    found = found.select("doc_id", F.inline("found")).groupBy("minimizer")
    found = found.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.sum("n") > GROUP_STRINGS).alias("crowded")).filter("a <> b")
    # Only shared minimizers take a place in the map, so that it stays sparse.
    found = found.groupBy(F.col("minimizer").bitwiseAND(MAP_BITS - 1).alias("slot")).agg(F.max("crowded").alias("crowded"))
    found = found.select((F.col("slot") / _CHUNK).cast("int").alias("chunk"), (F.col("slot") % _CHUNK).alias("place"), "crowded")
    bits, crowded = np.zeros(MAP_BITS // 8, np.uint8), [np.zeros(0, np.int64)]
    for row in found.groupBy("chunk").applyInPandas(_packed, "chunk int, bits binary, crowded array<bigint>").collect():
        bits[row["chunk"] * _CHUNK // 8 : (row["chunk"] + 1) * _CHUNK // 8] = np.frombuffer(row["bits"], np.uint8)
        crowded.append(np.array(row["crowded"], np.int64) + row["chunk"] * _CHUNK)
    return bits, np.concatenate(crowded)


def _string_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    loads = eight_bytes(data)
    hashes = np.zeros(len(at), np.uint64)
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + loads[at + i])
    return hashes


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that a document with a smaller id has too; rows come sorted by minimizer."""
    held: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> pa.RecordBatch:
        piece = table.column("piece").combine_chunks()
        offsets = np.frombuffer(piece.buffers()[1], np.int32)[piece.offset : piece.offset + len(piece) + 1].astype(np.int64)
        data, counts = np.frombuffer(piece.buffers()[2], np.uint8), np.diff(offsets) - LENGTH + 1
        doc = table.column("doc_id").to_numpy()
        owner = np.repeat(np.arange(len(piece)), counts)
        codes, distinct = pd.factorize(_string_hashes(data, ragged(offsets[:-1], counts)))
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, codes, doc[owner])
        starts, ends = runs(least[codes] < doc[owner], np.concatenate([[0], np.cumsum(counts)]))
        row = owner[starts]
        begin = table.column("start").to_numpy()[row] + starts - (np.cumsum(counts) - counts)[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(table.column("text_hash").to_numpy()[row]), pa.array(begin), pa.array(begin + ends - starts + LENGTH - 1)],
            ["doc_id", "text_hash", "begin", "end"],
        )

    for batch in batches:
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if held and len(keys) and (cut or held[-1].column(0)[-1].as_py() != keys[0]) or (cut and not held):
            yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        if len(keys):
            held.append(batch.slice(cut))
    if held:
        yield compare(pa.Table.from_batches(held))


def grouped_pieces(docs: DataFrame, shared: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """The segments whose minimizers are shared but not crowded, with their bytes."""
    known = docs.sparkSession.sparkContext.broadcast((shared, crowded))

    def cut(texts: Texts, rows: pa.RecordBatch) -> list:
        bits, left_out = known.value
        keys, begin, last = segments(texts)
        slots = _slot(keys)
        some = np.flatnonzero(((bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1).astype(bool) & ~np.isin(slots, left_out))
        keys, begin, last = keys[some], begin[some], last[some]
        owner = np.searchsorted(texts.offsets, begin, side="right") - 1
        sizes = last - begin + LENGTH
        bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, bounds.buffers()[1], pa.py_buffer(texts.data[ragged(begin, sizes)].tobytes())])
        fields = [pa.array(keys.view(np.int64)), pa.array(begin - texts.offsets[owner]), pieces]
        cuts = pa.array(np.searchsorted(begin, texts.offsets), pa.int32())
        return [pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["minimizer", "start", "piece"]))]

    pieces = with_text_columns(docs, cut, "found array<struct<minimizer: bigint, start: bigint, piece: binary>>", drop=("text",))
    return pieces.select("doc_id", "text_hash", F.inline("found")).select("minimizer", "doc_id", "text_hash", "start", "piece")


def crowded_spans(docs: DataFrame, crowded: np.ndarray) -> DataFrame:
    """``text_hash``, ``begin`` and ``end`` of the repeated runs of strings with crowded minimizers."""
    known = docs.sparkSession.sparkContext.broadcast(crowded)

    def cut(texts: Texts, rows: pa.RecordBatch) -> list:
        keys, begin, last = segments(texts)
        some = np.flatnonzero(np.isin(_slot(keys), known.value))
        at = ragged(begin[some], last[some] - begin[some] + 1)
        owner = np.searchsorted(texts.offsets, at, side="right") - 1
        fields = [pa.array(at - texts.offsets[owner]), pa.array(_string_hashes(texts.data, at).view(np.int64))]
        cuts = pa.array(np.searchsorted(at, texts.offsets), pa.int32())
        return [pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["at", "string"]))]

    strings = with_text_columns(docs, cut, "found array<struct<at: bigint, string: bigint>>", drop=("text",))
    strings = stored(strings.select("doc_id", "text_hash", F.inline("found")), "passages")
    least = strings.groupBy(F.col("string").alias("same")).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    least = stored(least.filter("least <> most").select("same", "least"), "passages")
    again = salted_join(strings, least, "string", "same").filter("doc_id > least")
    # Neighbouring strings have the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("text_hash").orderBy("at"))
    again = again.select("text_hash", "at", (F.col("at") - rank).alias("run"))
    return again.groupBy("text_hash", "run").agg(F.min("at").alias("begin"), (F.max("at") + LENGTH).alias("end")).drop("run")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every row.

    A byte goes if it lies in a 50-byte string of its text that also stands in
    a document with a smaller id, whatever is removed there.  Null texts count
    as empty; rows without an id come before all others.
    """
    key = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63)))
    source = docs.select(key.alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    # Whole copies are settled by their hash; only the first of them is cut up.
    single = source.groupBy("text_hash").agg(F.min(F.struct("doc_id", "text")).alias("first")).select("first.*", "text_hash")
    single = stored(single, "passages")
    firsts = single.select("text_hash", F.col("doc_id").alias("first_id"))
    shared, crowded = shared_minimizers(single)
    pieces = grouped_pieces(single, shared, crowded).repartition(F.xxhash64("minimizer")).sortWithinPartitions("minimizer")
    spans = pieces.mapInArrow(_covered, "doc_id bigint, text_hash bigint, begin bigint, end bigint").select("text_hash", "begin", "end")
    if len(crowded):
        spans = spans.union(crowded_spans(single, crowded))
    spans = stored(spans.groupBy("text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "passages")
    ready = source.join(firsts, "text_hash").join(spans, "text_hash", "left").withColumn("copy", F.col("doc_id") > F.col("first_id"))

    def remove(texts: Texts, rows: pa.RecordBatch) -> list:
        result: list[list] = [[], [], [], []]
        copies, found = rows.column(rows.schema.get_field_index("copy")), rows.column(rows.schema.get_field_index("spans"))
        for i in range(len(texts)):
            data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
            change = np.zeros(len(data) + 1, np.int64)
            if copies[i].as_py() and len(data) >= LENGTH:
                change[0] = 1
            for span in found[i].as_py() or []:
                change[span["begin"]] += 1
                change[span["end"]] -= 1
            gone = np.cumsum(change)[:-1] > 0
            begins, _ = runs(gone, np.array([0, len(data)])) if len(data) else (gone, gone)
            for column, value in zip(result, (len(data), int(gone.sum()), len(begins), data[~gone].tobytes())):
                column.append(value)
        return result

    added = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    done = with_text_columns(ready, remove, added, drop=("text", "text_hash", "first_id"))
    return done.select(F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, with a checksum of the rest."""
    found = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
