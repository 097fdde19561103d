"""Byte-level BPE: token ids of whole texts, and the texts back from the ids.

Merges are replayed over thousands of distinct words of the corpus at once, and
a task keeps the ids of the words it has met.
An inverted index leads from each mergeable token pair to the positions where
it stands; the merges are applied in rank order, each at all its positions,
and only the pairs next to a merged one are entered anew.  Since no merge
crosses two words, every word ends up as if it had been encoded alone.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.vocabulary import WordIds, per_text
from tableflow.llm.words import SPACE, Texts, ragged, with_text_columns
from tableflow.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
# Unicode's white space, which a rank file's split pattern calls \s.
WIDE_WHITE = "\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WHITE = "\\t-\\r " + WIDE_WHITE
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
_WIDE_SPACE = regex.compile(f"[{WIDE_WHITE}]")


def read_ranks(tokenizer_dir: str, name: str = RANK_FILE) -> list[bytes]:
    """The tokens of a rank file; a token's place is its id."""
    with open(os.path.join(tokenizer_dir, name), "rb") as lines:
        ranks = {int(r): base64.b64decode(t) for t, r in (line.split() for line in lines if line.strip())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


_PAIR = 1 << 20


class ByteBpe:
    """Merge replay for one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens) if t}
        # Every pair of tokens that merge, as one number, with the token they give.
        self.pairs = {
            self.ranks[t[:i]] * _PAIR + self.ranks[t[i:]]: merged
            for t, merged in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[self.ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words back to back, and the count of each word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        n = len(data)
        # Position -1 and n stand for "nothing there".
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends[sizes > 0] - 1] = n
        before[(ends - sizes)[sizes > 0]] = -1
        start_ranks = np.where(after[:-1] < n, self.byte_pairs[data[:-1], data[1:]], -1) if n > 1 else np.zeros(0, np.int64)
        at = np.flatnonzero(start_ranks >= 0)
        at = at[np.argsort(start_ranks[at], kind="stable")]
        present, cuts = np.unique(start_ranks[at], return_index=True)
        index = {int(r): p.tolist() for r, p in zip(present, np.split(at, cuts[1:]))} if len(at) else {}
        queue = list(index)  # ascending, so already a heap
        token, after, before, pairs = self.single[data].tolist(), after.tolist(), before.tolist(), self.pairs
        while queue:
            merged = heapq.heappop(queue)
            places = sorted(index.pop(merged))
            for i, p in enumerate(places):
                q = after[p]
                if q == n or token[p] < 0 or pairs.get(token[p] * _PAIR + token[q]) != merged:
                    continue
                token[p], token[q] = merged, -1
                r = after[p] = after[q]
                sooner = False
                if r < n:
                    before[r] = p
                    new = pairs.get(merged * _PAIR + token[r])
                    if new is not None:
                        if new not in index:
                            index[new] = []
                            heapq.heappush(queue, new)
                        index[new].append(p)
                        sooner = new < merged
                o = before[p]
                if o >= 0:
                    new = pairs.get(token[o] * _PAIR + merged)
                    if new is not None:
                        if new not in index:
                            index[new] = []
                            heapq.heappush(queue, new)
                        index[new].append(o)
                        sooner = sooner or new < merged
                if sooner and i + 1 < len(places):
                    # A pair of lower rank has come up and goes first; the rest of this merge waits.
                    index[merged] = places[i + 1 :]
                    heapq.heappush(queue, merged)
                    break
        token = np.array(token, np.int64)
        alive = np.concatenate([[0], np.cumsum(token >= 0)])
        return token[token >= 0].astype(np.uint32), alive[ends] - alive[ends - sizes]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`replay`, with each word first split by the pattern."""
        parts = [SPLIT.findall(w.decode("utf-8")) for w in words]
        ids, counts = self.replay([p.encode("utf-8") for some in parts for p in some])
        total = np.concatenate([[0], np.cumsum(counts)])
        last = np.cumsum([len(some) for some in parts])
        return ids, np.diff(total[np.concatenate([[0], last])])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of some ids back to back, and where each id's bytes end."""
        lengths = self.lengths[ids]
        return self.flat[ragged(self.starts[ids], lengths)], np.cumsum(lengths)


def pattern_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where the split pattern always cuts: around white space.

    A word takes the blank before it along.  Of other white space between two
    words the last character stands alone, the rest stays together.
    """
    data, offsets = texts.data, texts.offsets
    starts, ends = texts.words()
    first = texts.first(starts)
    # White space before each word, and at the end of each text.
    gap = np.empty_like(starts)
    gap[1:] = ends[:-1]
    has = first[1:] > first[:-1]
    gap[first[:-1][has]] = offsets[:-1][has]
    blank = (starts > gap) & (data[np.maximum(starts - 1, 0)] == 0x20)
    lone = (starts > gap) & ~blank
    long = starts > gap + 1
    tail = offsets[:-1].copy()
    tail[has] = ends[first[1:][has] - 1]
    left = tail < offsets[1:]
    all_starts = np.concatenate([starts - blank, gap[long], starts[lone] - 1, tail[left]])
    all_ends = np.concatenate([ends, starts[long] - 1, starts[lone], offsets[1:][left]])
    order = np.argsort(all_starts, kind="stable")
    all_starts, all_ends = all_starts[order], all_ends[order]
    # Wide white space can join runs of the narrow kind; such rare texts are split as a whole.
    lead = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    following = data[np.minimum(lead + 1, max(len(data) - 1, 0))]
    lead = lead[((data[lead] == 0xC2) & np.isin(following, (0x85, 0xA0))) | ((data[lead] != 0xC2) & np.isin(following, (0x9A, 0x80, 0x81)))]
    for i in np.unique(np.searchsorted(offsets, lead, side="right") - 1):
        text = data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8")
        if _WIDE_SPACE.search(text):
            cuts = offsets[i] + np.cumsum([0] + [len(p.encode("utf-8")) for p in SPLIT.findall(text)])
            a, b = np.searchsorted(all_starts, offsets[i : i + 2])
            all_starts = np.concatenate([all_starts[:a], cuts[:-1], all_starts[b:]])
            all_ends = np.concatenate([all_ends[:a], cuts[1:], all_ends[b:]])
    return all_starts, all_ends


def encode_texts(
    docs: DataFrame, tokens: list[bytes], text: str = "text", decode: bool = False, drop: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``token_ids`` to every row: the ids of its whole text as little-endian 32-bit numbers.

    A null or empty text has no ids.  With ``decode`` the ids are also turned
    back into the text's bytes, as column ``decoded``.  Columns of ``docs``
    with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    state: list = []

    def run(texts: Texts, rows: pa.RecordBatch) -> list:
        if not state:
            bpe = ByteBpe(shared.value)
            state.extend([bpe, WordIds(bpe.encode_words)])
        bpe, words = state
        starts, ends = pattern_spans(texts)
        ids, counts = words.of(texts, starts, ends)
        bounds = np.concatenate([[0], np.cumsum(counts)])[texts.first(starts)]
        columns = [per_text(ids.astype("<u4"), bounds)]
        if decode:
            data, until = bpe.decode(ids)
            columns.append(per_text(data, np.concatenate([[0], until])[bounds]))
        return columns

    return with_text_columns(docs, run, "token_ids binary" + ", decoded binary" * decode, text, drop)


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    encoded = encode_texts(docs, read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"]), decode=True, drop=("text",))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
