"""Vectorised word splitting and hashing over whole Arrow batches of texts.

The texts of a batch lie back to back in one UTF-8 buffer, so words of many
documents are found and hashed with a few numpy passes instead of a Python
loop per document.  Words are the maximal runs of bytes other than the ASCII
white space ``\\x20 \\x09-\\x0D``; such bytes never occur inside a multi-byte
UTF-8 character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts are handled in slices of about this many bytes, which bounds the
# memory of the numpy passes; a longer single text forms a slice of its own.
SLICE_BYTES = 4 << 20

# Spans up to this length are hashed eight bytes at a time, for all spans at once.
_SHORT = 64
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For each position the eight bytes from there on as a little-endian number, zeros behind the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; equal bytes give equal hashes."""
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    windows, live, done = eight_bytes(data), np.arange(len(starts)), 0
    while len(live) and done < _SHORT:
        chunk = windows[starts[live] + done] & _MASKS[np.minimum(lengths[live] - done, 8)]
        hashes[live] = mix(hashes[live] * np.uint64(0x9E3779B97F4A7C15) + chunk)
        done += 8
        live = live[lengths[live] > done]
    for i in live:
        rest = hashlib.blake2b(data[starts[i] + done : ends[i]], digest_size=8, key=int(hashes[i]).to_bytes(8, "little"))
        hashes[i] = int.from_bytes(rest.digest(), "little")
    return hashes


class Texts:
    """A slice of texts: ``data`` holds their bytes, ``offsets`` where each begins (one extra at the end)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; a word never crosses two texts."""
        return runs(~SPACE[self.data], self.offsets)

    def first(self, starts: np.ndarray) -> np.ndarray:
        """For each text the index of its first span in ``starts`` (one extra at the end)."""
        return np.searchsorted(starts, self.offsets, side="left")


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of true values, cut at ``offsets``."""
    n = len(mask)
    begin = mask.copy()
    begin[1:] &= ~mask[:-1]
    stop = np.zeros(n + 1, dtype=bool)
    stop[1:] = mask
    stop[1:n] &= ~mask[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    begin[cuts] = mask[cuts]
    stop[cuts] |= mask[cuts - 1]
    return np.flatnonzero(begin), np.flatnonzero(stop)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into ``(first row, last row + 1, texts)``; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def with_text_columns(
    df: DataFrame,
    compute: Callable[[Texts, pa.RecordBatch], list],
    added: str,
    text: str = "text",
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add columns computed from the texts of ``df``, many texts at a time.

    ``compute`` gets a slice of texts and their rows and returns one array for
    each column that the DDL string ``added`` declares.  Columns of ``df``
    with such a name, and those in ``drop``, are left out.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in drop and c not in new.names]
    source = text if text in kept else "_text"
    rows = df.select(*[F.col(f"`{c}`") for c in kept], *([] if text in kept else [F.col(text).alias(source)]))
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in slices(batch.column(batch.schema.get_field_index(source))):
                part = batch.slice(start, end - start)
                values = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(compute(texts, part), types)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + values, kept + new.names)

    return rows.mapInArrow(run, StructType([rows.schema[c] for c in kept] + list(new)))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every range, back to back."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
