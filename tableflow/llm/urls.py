"""URL rules: allow or block pages by the longest listed host and path that fits.

A listed URL is a host and a path prefix; it fits the host itself and all of
its subdomains.  Each page URL is turned into the few canonical keys under
which a fitting rule could be listed.  A blocked Bloom filter of the listed
keys, probed inside the scan, lets almost only the URLs of listed sites go on
to an exact hash join with the rules, which removes the filter's false
positives.  All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources.tables import table_path

# One block of the filter is one 64-bit word; a key sets up to four of its bits.
BITS_PER_RULE = 16
PROBES = 4

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT page_id, translate(regexp_extract(rest, '^([^/?#]*)', 1, 's'),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1, 's') AS path
    FROM parts
), ruled AS (
    SELECT *, CASE
        WHEN (host = 'example.net' OR suffix(host, '.example.net')) AND starts_with(path, '/en/') THEN 'example.net/en/'
        WHEN (host = 'example.com' OR suffix(host, '.example.com')) AND starts_with(path, '/de/') THEN 'example.com/de/'
        WHEN (host = 'org' OR suffix(host, '.org')) AND starts_with(path, '/fr/') THEN 'org/fr/'
        WHEN (host = 'net' OR suffix(host, '.net')) AND starts_with(path, '/') THEN 'net/' END AS rule
    FROM split
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for null or without ``://``."""
    rest = F.substring_index(_after_scheme(url), "/", 1)
    host = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL, from the end of the host up to ``?`` or ``#``; empty for null or without ``://``."""
    kept = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    slash = F.instr(kept, "/")
    return F.when(slash > 0, F.substring(kept, slash, F.length(kept))).otherwise(F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every ``host suffix + path prefix`` under which a fitting rule can be listed."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, F.lit("\n"), F.substring(path, F.lit(1), n))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.flatten(keys)))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that ``key`` sets in its block."""
    h = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("bigint")
    for i in range(PROBES):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return bits


def blocked_bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row whose ``filter`` array holds the blocks of a Bloom filter over ``key``."""
    spark = keys.sparkSession
    filled = keys.groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("bits"))
    whole = spark.range(blocks).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
    pairs = F.sort_array(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return whole.agg(F.transform(pairs, lambda p: p["bits"]).alias("filter"))


def maybe_listed(key: Column, bloom: Column, blocks: int) -> Column:
    """False only if ``key`` is surely not in the filter."""
    bits = _bits(key)
    return F.get(bloom, _block(key, blocks)).bitwiseAND(bits) == bits


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge the URLs of ``pages`` by ``rules`` (``host``, ``path``, ``verdict``).

    Adds ``host``, ``path``, ``rule`` (host and path of the longest fitting
    rule, else null) and ``verdict`` (the rule's, else ``default``) and keeps
    every row of ``pages``, repeated ones too.  Columns of ``pages`` with one
    of these names are replaced.  A null URL or one without ``://`` has an
    empty host and fits no rule.  Rules with a null host or path are ignored;
    of rules listed twice, ``block`` counts.
    """
    listed = (
        rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("_verdict"))
        .select(F.concat("host", F.lit("\n"), "path").alias("_key"), F.concat("host", "path").alias("_rule"), "_verdict", F.length("host").alias("_host_length"))
    )
    # Rule paths differ in length by at most the length of a URL, so this list stays small.
    found = rules.groupBy(F.length("path").alias("n")).agg(F.count(F.lit(1)).alias("rules")).filter("n IS NOT NULL").collect()
    lengths, n_rules = sorted(r["n"] for r in found), sum(r["rules"] for r in found)
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    nothing = {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    if not lengths:
        return judged.withColumns(nothing)
    blocks = max(16, -(-n_rules * BITS_PER_RULE // 64))
    bloom = blocked_bloom_filter(listed, "_key", blocks).scalar()
    probed = (
        judged.withColumn("_bloom", bloom)
        .withColumn(
            "_hits",
            F.filter(rule_keys(F.col("host"), F.col("path"), lengths), lambda k: maybe_listed(k, F.col("_bloom"), blocks)),
        )
        .drop("_bloom")
    )
    possible = F.size("_hits") > 0
    best = (
        probed.filter(possible)
        .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "_hits")
        .distinct()
        .select("_host", "_path", F.explode("_hits").alias("_key"))
        .join(listed, "_key")
        .groupBy("_host", "_path")
        .agg(F.max(F.struct(F.length("_rule").alias("length"), "_host_length", "_rule", "_verdict")).alias("_best"))
    )
    hits = (
        probed.filter(possible)
        .join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
        .withColumns({"rule": F.col("_best._rule"), "verdict": F.coalesce("_best._verdict", F.lit(default))})
        .drop("_host", "_path", "_best", "_hits")
    )
    return hits.unionByName(probed.filter(~possible).drop("_hits").withColumns(nothing))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page URL under the standard rules."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    listed = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in RULES]
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
