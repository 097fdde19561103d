"""Language identification by unigram models over all segmentations of a text.

Every language has a probability for each piece of a fixed public vocabulary.
The likelihood of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; a forward pass over the word's bytes adds
them up.  The distinct words of a slice of texts are scored once each, all at
the same time, and a text takes the language under which its words are
likeliest.

Piece probabilities are fitted by expectation maximisation on a bounded
sample of labelled texts.  A model has one number per language and piece, so
its size does not depend on the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm.words import Texts, eight_bytes, ragged, slices, span_hashes, with_text_columns
from tableflow.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Longest piece in use, and the most bytes of a word that are cut together: a
# longer word is scored as consecutive parts of this length.
PIECE_BYTES = 8
PART_BYTES = 24
# About so many labelled texts are used for fitting; a hash of the row picks them.
SAMPLE_ROWS = 2_000
FITTING_ROUNDS = 3
# Words that are looked up together, and words whose scores a task remembers.
BLOCK_WORDS = 8_192
KNOWN_WORDS = 1_000_000
UNDETERMINED = "und"

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(PIECE_BYTES + 1)], dtype=np.uint64)


def read_pieces(tokenizer_dir: str, name: str = VOCABULARY) -> np.ndarray:
    """The pieces of up to eight bytes of a rank file as sorted numbers (little-endian bytes)."""
    with open(os.path.join(tokenizer_dir, name), "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return np.unique(np.array([int.from_bytes(p, "little") for p in pieces if len(p) <= PIECE_BYTES], dtype=np.uint64))


@dataclass
class LanguageModel:
    """Probability of each piece (column) in each language (row)."""

    languages: list[str]
    pieces: np.ndarray
    probabilities: np.ndarray


class PieceIndex:
    """Finds pieces by their number: a hash table whose shared slots are settled by binary search."""

    def __init__(self, pieces: np.ndarray):
        self.pieces = pieces
        slots = self._slot(pieces)
        self.table = np.full(1 << 20, len(pieces), np.int32)
        self.table[slots] = np.arange(len(pieces))
        self.shared = np.bincount(slots, minlength=1 << 20) > 1

    def __len__(self) -> int:
        return len(self.pieces)

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Index of each piece, or the number of pieces where there is none."""
        slots = self._slot(codes)
        found = self.table[slots]
        found[self.pieces[np.minimum(found, len(self.pieces) - 1)] != codes] = len(self.pieces)
        open_ = np.flatnonzero(self.shared[slots])
        at = np.minimum(np.searchsorted(self.pieces, codes[open_]), len(self.pieces) - 1)
        found[open_] = np.where(self.pieces[at] == codes[open_], at, len(self.pieces))
        return found


@dataclass
class Words:
    """Distinct word parts, longest first; ``ids[start, size, i]`` is the piece found in part i, or the piece count."""

    ids: np.ndarray
    lengths: np.ndarray

    def at_least(self, length: int) -> int:
        """How many parts have this length; they come first."""
        return int(np.searchsorted(-self.lengths, -length, side="right"))


def word_parts(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Lower-cased texts with the starts and ends of their words, over-long words cut into parts."""
    texts = texts.lowered()
    starts, ends = texts.words()
    parts = -(-(ends - starts) // PART_BYTES)
    if len(parts) and parts.max() > 1:
        firsts, lasts = np.repeat(starts, parts), np.repeat(ends, parts)
        starts = firsts + ragged(np.zeros(len(parts), np.int64), parts) * PART_BYTES
        ends = np.minimum(lasts, starts + PART_BYTES)
    return texts, starts, ends


def look_up(windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: PieceIndex) -> Words:
    """Find the pieces in each part, given its start and length; lengths must not rise."""
    words = Words(np.empty((int(lengths.max(initial=0)), PIECE_BYTES + 1, len(starts)), np.int32), lengths)
    for start in range(int(lengths.max(initial=0))):
        n = words.at_least(start + 1)
        codes = windows[starts[:n] + start]
        for size in range(1, min(PIECE_BYTES, PART_BYTES - start) + 1):
            n = words.at_least(start + size)
            words.ids[start, size, :n] = pieces.find(codes[:n] & _MASKS[size])
    return words


def forward(words: Words, probabilities: np.ndarray) -> np.ndarray:
    """Summed probability of the first bytes (first axis) of every part (last axis), over all segmentations."""
    table = np.append(probabilities, 0.0)
    total = np.zeros((len(words.ids) + 1, len(words.lengths)))
    total[0] = 1
    for end in range(1, len(total)):
        n = words.at_least(end)
        for size in range(1, min(PIECE_BYTES, end) + 1):
            total[end, :n] += total[end - size, :n] * table[words.ids[end - size, size, :n]]
    return total


def likelihoods(words: Words, model: LanguageModel) -> np.ndarray:
    """Log-probability of every part (row) in every language (column)."""
    rows = np.arange(len(words.lengths))
    return np.log(np.stack([forward(words, p)[words.lengths, rows] for p in model.probabilities], axis=1))


def expected_counts(words: Words, uses: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Expected count of each piece if the words, each used so often, are cut in all ways by their likelihood."""
    ahead = forward(words, probabilities)
    rows = np.arange(len(words.lengths))
    behind = np.zeros_like(ahead)
    behind[words.lengths, rows] = uses / ahead[words.lengths, rows]
    table, counts = np.append(probabilities, 0.0), np.zeros(len(probabilities) + 1)
    for start in range(len(words.ids) - 1, -1, -1):
        for size in range(1, min(PIECE_BYTES, len(words.ids) - start) + 1):
            n = words.at_least(start + size)
            piece = words.ids[start, size, :n]
            share = table[piece] * behind[start + size, :n]
            behind[start, :n] += share
            counts += np.bincount(piece, share * ahead[start, :n], len(counts))
    return counts[:-1]


def find_words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word parts of some texts.

    Returns the lower-cased texts, the start, length and hash of each distinct
    part, which of them stands at each place, and where each text begins there.
    """
    texts, starts, ends = word_parts(texts)
    codes, hashes = pd.factorize(span_hashes(texts.data, starts, ends))
    first = np.zeros(len(hashes), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return texts, starts[first], (ends - starts)[first], hashes, codes, texts.first(starts)


def blocks(texts: Texts, starts: np.ndarray, lengths: np.ndarray, pieces: PieceIndex) -> Iterator[tuple[np.ndarray, Words]]:
    """The pieces in all parts, some thousand parts at a time, with the numbers of those parts."""
    order, windows = np.argsort(-lengths, kind="stable"), eight_bytes(texts.data)
    for i in range(0, len(order), BLOCK_WORDS):
        rows = order[i : i + BLOCK_WORDS]
        yield rows, look_up(windows, starts[rows], lengths[rows], pieces)


class WordScores:
    """Log-probabilities of words by language; words seen before are not scored again."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces = model, PieceIndex(model.pieces)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(self.model.languages)))

    def of(self, texts: Texts, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Scores (rows) of the given distinct words."""
        if len(self.hashes) > KNOWN_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        fresh = np.flatnonzero(new)
        if len(fresh):
            scores = np.empty((len(fresh), len(self.model.languages)))
            for rows, words in blocks(texts, starts[fresh], lengths[fresh], self.pieces):
                scores[rows] = likelihoods(words, self.model)
            every = np.concatenate([self.hashes, hashes[fresh]])
            order = np.argsort(every)
            self.hashes, self.scores = every[order], np.concatenate([self.scores, scores])[order]
            at = np.searchsorted(self.hashes, hashes)
        return self.scores[at]


def fit_languages(
    labelled: DataFrame,
    pieces: np.ndarray,
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Fit piece probabilities for every non-null ``lang`` of ``labelled``.

    About ``sample_rows`` texts are used: all, if there are no more, else
    those that a hash picks.  Without labelled texts the model is empty.
    """
    spark = labelled.sparkSession
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    languages = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not languages:
        return LanguageModel([], pieces, np.zeros((0, len(pieces))))
    # Rare languages keep all their texts; the others share the rest evenly.
    quota = sample_rows / len(languages)
    share = F.create_map(*[F.lit(x) for name, n in languages.items() for x in (name, min(1.0, quota / n))])
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    sample = rows.filter(draw < F.element_at(share, F.col("lang"))).repartition(spark.sparkContext.defaultParallelism).persist()
    names = sorted(languages)
    probabilities = np.full((len(names), len(pieces)), 1 / len(pieces))
    try:
        for _ in range(FITTING_ROUNDS):
            model = spark.sparkContext.broadcast((names, pieces, probabilities))
            counted = sample.mapInArrow(_count_pieces(model), "lang int, piece int, uses double")
            found = counted.groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas()
            counts = np.zeros_like(probabilities)
            counts[found["lang"], found["piece"]] = found["uses"]
            common = counts.sum(axis=0) + 1
            counts += 100 * common / common.sum() + 0.01
            probabilities = counts / counts.sum(axis=1, keepdims=True)
    finally:
        sample.unpersist()
    return LanguageModel(names, pieces, probabilities)


def _count_pieces(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, pieces, probabilities = model.value
        total, index = np.zeros_like(probabilities), PieceIndex(pieces)
        for batch in batches:
            for start, end, texts in slices(batch.column(1)):
                texts, starts, lengths, _, codes, first = find_words(texts)
                languages = np.array([names.index(x) for x in batch.column(0)[start:end].to_pylist()])
                owner = np.repeat(languages, np.diff(first))
                for k in np.unique(owner):
                    uses = np.bincount(codes[owner == k], minlength=len(lengths)).astype(float)
                    used = np.flatnonzero(uses)
                    for rows, words in blocks(texts, starts[used], lengths[used], index):
                        total[k] += expected_counts(words, uses[used[rows]], probabilities[k])
        lang, piece = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(piece, pa.int32()), pa.array(total[lang, piece])], ["lang", "piece", "uses"]
        )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the model's belief in it) to every row of ``docs``.

    A null text and one without any letter are ``und`` with score 0, and so is
    every text if the model knows no language.  Of equally likely languages
    the first by name counts.  Columns with the added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    remembered: list[WordScores] = []

    def judge(texts: Texts, rows: pa.RecordBatch) -> list:
        m = shared.value
        known = np.array(rows.column(rows.schema.get_field_index("_letters")).to_pylist(), dtype=bool)
        if not m.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        if not remembered:
            remembered.append(WordScores(m))
        texts, starts, lengths, hashes, codes, first = find_words(texts)
        sums = np.zeros((len(codes) + 1, len(m.languages)))
        np.cumsum(remembered[0].of(texts, starts, lengths, hashes)[codes], axis=0, out=sums[1:])
        likelihood = sums[first[1:]] - sums[first[:-1]]
        best = likelihood.argmax(axis=1)
        score = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
        return [np.where(known, np.array(m.languages, dtype=object)[best], UNDETERMINED), np.where(known, score, 0.0)]

    lettered = docs.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return with_text_columns(lettered, judge, "lang_pred string, score double", text, drop).drop("_letters")


def held_out(doc_id: Column) -> Column:
    """One row in five, by a checksum of its id: kept out of all fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document; a fifth of them took no part in the fitting."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = read_pieces(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"), pieces)
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(judged, model, drop=("text",))
