"""Token files: a corpus as compressed token ids, in order and readable in parallel.

A file set is a folder with two Parquet tables:

* ``frequencies`` - how often each id occurs, scaled to a fixed sum.
* ``blocks`` - runs of whole documents in ascending order of their ids.  Each
  block is coded by itself with a range asymmetric numeral system under the
  shared frequencies: its ids are dealt over many interleaved lanes, which are
  coded side by side.  A block carries the lanes' states at several
  checkpoints, from each of which decoding can begin, and a CRC-32 of its ids.

The corpus is sorted by Spark; no task holds more than one block at a time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.vocabulary import WordIds, per_text
from tableflow.llm.words import Texts, with_text_columns
from tableflow.sources.tables import table_path
from tableflow.sources.workspace import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# A block is closed by the document that brings it to this many ids.
BLOCK_IDS = 1 << 18
LANES = 1024
# Steps (of one id per lane) between two checkpoints.
CHECKPOINT_STEPS = 128
# Frequencies add up to 2**SCALE_BITS; states stay in [2**31, 2**63).
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)
_WORD = np.uint64(32)

BLOCKS_SCHEMA = (
    "part int, block int, start bigint, n_ids bigint, ids_crc32 bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, words binary, checkpoints array<struct<word: bigint, states: binary>>"
)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2**SCALE_BITS``, at least 1 for every id that occurs."""
    total, size = counts.sum(), 1 << SCALE_BITS
    present = counts > 0
    if present.sum() > size:
        raise ValueError(f"more than {size} different ids")
    spare = size - int(present.sum())
    result = np.where(present, 1 + (counts.astype(float) * spare / max(total, 1)).astype(np.int64), 0)
    if total:
        result[counts.argmax()] += size - result.sum()
    return result


class Coder:
    """Codes and decodes blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[tuple[int, bytes]]]:
        """The 32-bit words of a block and its checkpoints: words read before it, and the lanes' states."""
        states = np.full(LANES, _LOW)
        steps = -(-len(ids) // LANES)
        out, marks, written = [], [], 0
        for step in range(steps - 1, -1, -1):
            some = ids[step * LANES : (step + 1) * LANES]
            f, x = self.frequency[some], states[: len(some)]
            full = x >= f << np.uint64(63 - SCALE_BITS)
            out.append(x[full].astype("<u4"))
            written += len(out[-1])
            x = np.where(full, x >> _WORD, x)
            quotient, rest = np.divmod(x, f)
            states[: len(some)] = (quotient << _SCALE) + rest + self.below[some]
            if step % CHECKPOINT_STEPS == 0:
                marks.append((written, states.astype("<u8").tobytes()))
        return b"".join(w.tobytes() for w in reversed(out)), [(written - w, s) for w, s in reversed(marks)]

    def decode(self, words: bytes, checkpoints: list[tuple[int, bytes]], n_ids: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from checkpoint ``first`` up to checkpoint ``last`` (else the end)."""
        if not checkpoints:
            return np.zeros(0, np.uint32)
        words, states = np.frombuffer(words, "<u4"), np.frombuffer(checkpoints[first][1], "<u8").copy()
        at, begin = checkpoints[first][0], first * CHECKPOINT_STEPS * LANES
        end = n_ids if last is None else min(n_ids, last * CHECKPOINT_STEPS * LANES)
        ids = np.empty(max(0, end - begin), np.uint32)
        for i in range(0, len(ids), LANES):
            n = min(LANES, len(ids) - i)
            x = states[:n]
            slot = x & _MASK
            some = ids[i : i + n] = self.symbol[slot]
            x = self.frequency[some] * (x >> _SCALE) + slot - self.below[some]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            states[:n] = x
        return ids


@lru_cache(maxsize=1)
def loaded_tokenizer(definition: str):
    """The tokenizer that all tasks of a worker share; the library keeps the cached words of each one it ever made."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def tokenize(docs: DataFrame, tokenizer: str, text: str = "text", end_id: int | None = END_ID, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``token_ids`` (little-endian 32-bit) by a ``tokenizers`` file that drops white space.

    No token of such a tokenizer crosses white space, so each distinct word is
    encoded once.  A null text counts as empty; ``end_id`` closes every text.
    """
    state: list[WordIds] = []

    def build() -> WordIds:
        library = loaded_tokenizer(shared.value)

        def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in library.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

        return WordIds(encode_words)

    def run(texts: Texts, rows: pa.RecordBatch) -> list:
        if not state:
            state.append(build())
        starts, ends = texts.words()
        ids, counts = state[0].of(texts, starts, ends)
        bounds = np.concatenate([[0], np.cumsum(counts)])[texts.first(starts)]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return [per_text(ids.astype("<u4"), bounds)]

    with open(tokenizer, encoding="utf-8") as definition:
        shared = docs.sparkSession.sparkContext.broadcast(definition.read())
    return with_text_columns(docs, run, "token_ids binary", text, drop)


def write_token_files(tokens: DataFrame, folder: str, doc_id: str = "doc_id", ids: str = "token_ids") -> None:
    """Write documents as a file set in ``folder``, a path that all executors reach.

    Documents stand in ascending order of ``doc_id``, null first; those with
    the same id are ordered by their token ids.  ``tokens`` is read twice, so
    it should be a stored table.
    """
    spark = tokens.sparkSession
    rows = tokens.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(ids).alias("ids"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            # The ids of all rows lie back to back; nulls hold none.
            column = batch.column(0)
            bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            if len(column) and bounds[-1] > bounds[0]:
                ids = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view("<u4")
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    counted = rows.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    # At most one row for each id of the vocabulary.
    found = counted.toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["n"]
    frequencies = scaled(counts)
    used = np.flatnonzero(frequencies)
    table = spark.createDataFrame([(int(i), int(frequencies[i])) for i in used], "id int, frequency int")
    table.coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, block, start = Coder(shared.value), TaskContext.get().partitionId(), 0, 0
        names, lengths, buffers, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal block, start, names, lengths, buffers, size
            data = b"".join(buffers)
            words, marks = coder.encode(np.frombuffer(data, "<u4"))
            row = (part, block, start, size, zlib.crc32(data), names, lengths, words, [{"word": w, "states": s} for w, s in marks])
            block, start = block + 1, start + size
            names, lengths, buffers, size = [], [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCKS)], schema=_BLOCKS)

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (value.as_buffer() or pa.py_buffer(b"")).to_pybytes()
                names.append(name)
                lengths.append(len(data) // 4)
                buffers.append(data)
                size += len(data) // 4
                if size >= BLOCK_IDS:
                    yield close()
        if names:
            yield close()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(pack, BLOCKS_SCHEMA).write.parquet(f"{folder}/blocks")


_BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("checkpoints", pa.list_(pa.struct([("word", pa.int64()), ("states", pa.binary())]))),
    ]
)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    Blocks are decoded independently; one whose ids do not match their
    checksum stops the job.
    """
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{folder}/blocks")
    # One small row for each task that wrote the blocks.
    parts = sorted(blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before = dict(zip([p["part"] for p in parts], np.concatenate([[0], np.cumsum([p["n"] for p in parts])]).tolist()))
    table = spark.read.parquet(f"{folder}/frequencies").collect()
    frequencies = np.zeros(max([r["id"] for r in table], default=0) + 1, np.int64)
    frequencies[[r["id"] for r in table]] = [r["frequency"] for r in table]
    shared = spark.sparkContext.broadcast((frequencies, before))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, before = shared.value
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids = coder.decode(row["words"], [(c["word"], c["states"]) for c in row["checkpoints"]], row["n_ids"])
                if zlib.crc32(ids.astype("<u4")) != row["ids_crc32"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                bounds = np.concatenate([[0], np.cumsum(row["doc_lengths"])]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(bounds[:-1] + row["start"] + before[row["part"]]),
                        pa.array(np.diff(bounds)),
                        per_text(ids.astype("<u4"), bounds),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    return blocks.mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")


def corpus_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return place, length and checksum of each document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    folder = run_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenize(docs, tokenizer, drop=("text",)).write.option("compression", "zstd").parquet(f"{folder}/ids")
    write_token_files(spark.read.parquet(f"{folder}/ids"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
