"""Corpus preparation: the documents table turned into token ids for language-model training.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; it is
written before the next one reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.llm import byte_bpe, contamination, languages, line_dedup, near_duplicates
from tableflow.llm.pairs import small, stored
from tableflow.sources.tables import table_path


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it) and set ``lang`` to the identified one."""
    pieces = languages.read_pieces(os.environ["TOKENIZER_DIR"])
    model = languages.fit_languages(docs.filter(~languages.held_out(F.col("doc_id"))), pieces)
    judged = languages.identify_languages(docs, model)
    known = judged.filter(F.col("lang_pred") != languages.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier line; every document stays."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the smallest id; rows without an id come last.

    Rows are told apart by id and text, as ids can be missing or repeated.
    """
    found = near_duplicates.near_duplicates(docs).filter("component IS NOT NULL")
    keys = stored(found.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")), "corpus-keys")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    groups = keys.groupBy("component").agg(F.min(order).alias("first"), F.sum("n").alias("rows")).filter("rows > 1")
    several = keys.join(small(stored(groups, "corpus-keys")), "component").withColumn("stays", order.eqNullSafe(F.col("first")))
    several = several.filter("NOT stays OR n > 1").select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "stays")
    several = small(stored(several, "corpus-keys"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    # Of equal rows that stay, one is enough.
    repeated = docs.join(several.filter("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(several, same, "left_anti").union(repeated).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_benchmark_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.filter(F.size("benchmark_items") == 0).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them as ``decoded``."""
    tokens = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    found = byte_bpe.encode_texts(docs, tokens, decode=True, drop=("text",)).withColumn("decoded", F.col("decoded").cast("string"))
    return found.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("language", with_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
