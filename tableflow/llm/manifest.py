"""Merkle manifest of a dataset: one digest that proves every row, and proofs for single rows.

Each row is a leaf.  The leaves of a source are taken in order of their ids;
runs of 16 neighbours are hashed together, level by level, until one digest is
left, the source's subroot.  The subroots are joined to the root in the same
way.  Every level is stored as node rows that name their parent and hold the
digests of their siblings to the left and right.

A recursive query climbs these rows to recompute the root from rows as they
are now.  All rows of a lowest run have the same siblings further up, so they
climb together, each with its own digest.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.pairs import small, stored
from tableflow.sources.tables import table_path

# So many neighbours share a parent; a power of two.
RUN = 16
_BITS = RUN.bit_length() - 1
DIGEST = 64
# The tree above the sources; their own names are empty or begin with "=".
TOP = "^"

CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT node, source, members, above FROM {runs}
    UNION ALL
    SELECT links.parent, climb.source,
           transform(climb.members, m -> named_struct(
               'doc_id', m.doc_id, 'leaf', m.leaf, 'folded', sha2(concat(links.left, m.folded, links.right), 256))),
           concat(climb.above, links.left, links.right)
    FROM climb JOIN {links} links ON climb.node = links.node
)
SELECT source, members, above FROM climb WHERE node = {root_node}
"""


class Manifest(NamedTuple):
    """The stored parts of a manifest.

    ``runs``: the leaves of each lowest run, ``links``: the parent and the
    siblings of every other node, ``subroots``: the digest of each source.
    """

    runs: DataFrame
    links: DataFrame
    subroots: DataFrame
    root: str | None
    root_node: str | None


def digest(*values: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) of each row in its ``tree`` and the ``height`` of the tree.

    Rows are dealt out by ranges, so a large tree is spread over many tasks;
    only row counts by tree and task are added up.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("_at", F.monotonically_increasing_id()), "manifest")
    # Spark puts the number of the task into the upper bits.
    task = F.shiftright("_at", 33).alias("_task")
    counts = dealt.groupBy("tree", task).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_task")) - F.col("_n")
    last = F.sum("_n").over(tree) - 1
    height = F.when(last > 0, F.ceil(F.length(F.conv(last.cast("string"), 10, 2)) / _BITS)).otherwise(0).cast("int")
    counts = counts.select("tree", "_task", (before - F.col("_first")).alias("_shift"), height.alias("height"))
    found = dealt.withColumn("_task", task).join(counts, ["tree", "_task"])
    return found.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _name(level: int) -> Column:
    return F.concat_ws("/", F.lit(level), F.col("place"), F.col("tree"))


def _around(text: Column, place: Column) -> tuple[Column, Column]:
    """The digests in ``text`` to the left and to the right of the one at ``place``."""
    return F.substr(text, F.lit(1), place * DIGEST), F.substr(text, place * DIGEST + DIGEST + 1)


def grown(nodes: DataFrame, level: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build all levels above ``nodes``: the links of all nodes to their parents, and the top node of each tree."""
    links, tops = [], []
    highest = nodes.agg(F.max("height")).first()[0] or 0
    while True:
        tops.append(nodes.filter(F.col("height") <= level).select("tree", "digest", "node"))
        if level >= highest:
            return links, tops
        runs = nodes.filter(F.col("height") > level).withColumn("parent", F.shiftright("place", _BITS))
        runs = runs.groupBy("tree", "height", F.col("parent").alias("place"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("place", "digest", "node"))).alias("children"))
        level += 1
        runs = runs.withColumn("text", F.array_join("children.digest", "")).withColumn("node", _name(level))
        runs = stored(runs, "manifest")
        children = runs.select("text", F.col("node").alias("parent"), F.posexplode("children").alias("at", "child"))
        left, right = _around(F.col("text"), F.col("at"))
        links.append(children.select("child.node", "parent", left.alias("left"), right.alias("right")))
        nodes = runs.select("tree", "height", "place", F.sha2("text", 256).alias("digest"), "node")


def build_manifest(leaves: DataFrame) -> Manifest:
    """Manifest of ``leaves``: ``source``, ``doc_id``, ``leaf`` (the digest to prove) and ``now`` (the one to test)."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    placed = numbered(leaves.select(tree.alias("tree"), "doc_id", "leaf", "now"), ["doc_id", "leaf"])
    runs = placed.groupBy("tree", "height", F.shiftright("place", _BITS).alias("run"))
    runs = runs.agg(F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "now"))).alias("leaves"))
    several = F.col("height") > 0
    runs = runs.withColumnRenamed("run", "place").withColumn("text", F.array_join("leaves.leaf", ""))
    runs = stored(runs.withColumn("node", F.when(several, _name(1)).otherwise(_name(0))), "manifest")
    lowest = F.when(several, F.sha2("text", 256)).otherwise(F.col("text"))
    links, tops = grown(runs.select("tree", "height", "place", lowest.alias("digest"), "node"), 1)
    subroots = stored(reduce(DataFrame.union, tops), "manifest")
    above = numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest", "node"), ["source"])
    more, top = grown(above, 0)
    root = reduce(DataFrame.union, top).first()

    def fold(leaf: Column, at: Column) -> Column:
        left, right = _around(F.col("text"), at)
        folded = F.when(several, F.sha2(F.concat(left, leaf["now"], right), 256)).otherwise(leaf["now"])
        return F.struct(leaf["doc_id"].alias("doc_id"), leaf["leaf"].alias("leaf"), folded.alias("folded"))

    members = F.transform("leaves", fold).alias("members")
    runs = runs.select("node", F.col("tree").alias("source"), members, F.lit("").alias("above"))
    none = runs.filter("false").select("node", F.col("node").alias("parent"), F.lit("").alias("left"), F.lit("").alias("right"))
    joined = stored(reduce(DataFrame.union, links + more, none), "manifest")
    return Manifest(stored(runs, "manifest"), joined, subroots, root and root["digest"], root and root["node"])


def verify_leaves(manifest: Manifest) -> DataFrame:
    """For every leaf its subroot, the root, a digest of its proof and the root recomputed from its present state.

    The proof of a leaf is the row of its siblings' digests, level by level.
    A leaf is ``verified`` if the recomputed root is the true one.
    """
    # A session of its own lifts the limit on rows without a change to the caller's settings.
    session = manifest.runs.sparkSession.newSession()
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    tables = {}
    for name in ("runs", "links"):
        table = getattr(manifest, name)
        tables[name] = session.read.schema(table.schema).parquet(*table.inputFiles()) if table.inputFiles() else session.createDataFrame([], table.schema)
    climbed = stored(session.sql(CLIMB_SQL, root_node=manifest.root_node or "", **tables), "manifest")
    climbed = manifest.runs.sparkSession.read.schema(climbed.schema).parquet(*climbed.inputFiles())
    rows = climbed.withColumn("text", F.array_join("members.leaf", "")).select("source", "text", "above", F.posexplode("members").alias("at", "member"))
    subroots = small(manifest.subroots.select(F.col("tree").alias("source"), F.col("digest").alias("subroot")))
    proof = F.concat(*_around(F.col("text"), F.col("at")), F.col("above"))
    return rows.join(subroots, "source").select(
        "member.doc_id",
        "member.leaf",
        "subroot",
        F.lit(manifest.root).alias("root"),
        F.sha2(proof, 256).alias("proof_sha256"),
        F.col("member.folded").alias("folded_root"),
        (F.col("member.folded") == manifest.root).alias("verified"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the manifest of the table, with one text in five changed to lower case."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lowered = F.when(changed, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("source", "doc_id", digest(*fields, F.col("text")).alias("leaf"), digest(*fields, lowered).alias("now"))
    return verify_leaves(build_manifest(leaves))
