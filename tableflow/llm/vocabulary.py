"""Token ids of many words at once, each distinct word encoded a single time.

A tokenizer whose tokens never cross certain cuts in a text gives the same ids
for a span between two cuts wherever it stands.  So the spans of a slice of
texts are reduced to the distinct ones, only those not met before in the task
are encoded, and the ids are put back in place with array operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from tableflow.llm.words import Texts, ragged, span_hashes

# A task forgets its words when so many are held, which bounds the memory; each takes about 40 bytes.
KNOWN_WORDS = 600_000
# Words with so many bytes are encoded at once.
ENCODED_BYTES = 256 << 10


def release_memory() -> None:
    """Give freed memory back to the system; Arrow and the C library else keep much of it while the worker lives."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


class Buffer:
    """An array that grows in place; it is moved only when it has doubled, so that memory does not fall into pieces."""

    def __init__(self, kind: type):
        self.space, self.size = np.empty(1 << 16, kind), 0

    def __len__(self) -> int:
        return self.size

    @property
    def values(self) -> np.ndarray:
        return self.space[: self.size]

    def set(self, values: np.ndarray, at: int = 0) -> None:
        """Put ``values`` from place ``at`` on; they become the end of the array."""
        self.size = at + len(values)
        if self.size > len(self.space):
            space = np.empty(max(self.size, 2 * len(self.space)), self.space.dtype)
            space[:at] = self.space[:at]
            self.space = space
        self.space[at : self.size] = values


class WordIds:
    """Encodes spans of texts and remembers them; ``encode`` gives the ids of some words back to back, and their counts."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        # Sorted hashes of the words, where the ids of each begin and how many there are.
        self.hashes, self.starts, self.counts, self.ids = (Buffer(t) for t in (np.uint64, np.int64, np.int32, np.uint32))

    def of(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans back to back, and the count of each span."""
        release_memory()
        codes, hashes = pd.factorize(span_hashes(texts.data, starts, ends))
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.hashes) > KNOWN_WORDS:
            for buffer in (self.hashes, self.starts, self.counts, self.ids):
                buffer.size = 0
        at = np.searchsorted(self.hashes.values, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes.values[at[inside]] != hashes[inside]
        fresh = np.flatnonzero(new)
        if len(fresh):
            first = np.zeros(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            first = first[fresh]
            part = np.cumsum(ends[first] - starts[first]) // ENCODED_BYTES
            cuts = np.flatnonzero(np.diff(part)) + 1
            found = []
            for some in np.split(first, cuts):
                found.append(self.encode([texts.data[a:b].tobytes() for a, b in zip(starts[some].tolist(), ends[some].tolist())]))
            ids, counts = (np.concatenate(x) for x in zip(*found))
            every = np.concatenate([self.hashes.values, hashes[fresh]])
            order = np.argsort(every)
            begins = np.cumsum(counts) - counts + len(self.ids)
            self.hashes.set(every[order])
            self.starts.set(np.concatenate([self.starts.values, begins])[order])
            self.counts.set(np.concatenate([self.counts.values, counts])[order])
            self.ids.set(ids, len(self.ids))
            at = np.searchsorted(self.hashes.values, hashes)
        place = at[codes]
        counts = self.counts.values[place].astype(np.int64)
        return self.ids.values[ragged(self.starts.values[place], counts)], counts


def per_text(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between consecutive bounds, as a binary array on top of them.

    ``pa.array`` would copy views of ``values`` and never let go of them.
    """
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))])
