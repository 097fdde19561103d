"""Ranks in a directed graph by iterated joins.

The score of a node is the chance that a walk is there which follows a random
edge with probability ``damping`` and else, or where no edge leads on, jumps
to any node.  Up to a common factor, these scores are the sum over all walk
lengths of what flows along the edges when every node starts with 1.  So a
round only moves what still flows: a join of the flow with the edges and a sum
for each node.  Flow ends at nodes without edges, and rounds get smaller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.operators.relational import salted_join
from tableflow.sources.snapshots import staged

# A node with more edges is split into several rows.
EDGES_PER_ROW = 1000


def _adjacency(edges: DataFrame) -> DataFrame:
    """``src``, ``share`` (of its flow for each edge) and ``targets``, at most about ``EDGES_PER_ROW`` in a row."""
    degree = edges.groupBy(F.col("src").alias("from")).agg(F.count(F.lit(1)).alias("degree"))
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("degree") / EDGES_PER_ROW)).alias("part")
    rows = salted_join(edges, degree, "src", "from").select("src", "dst", (1 / F.col("degree")).alias("share"), part)
    return rows.groupBy("src", "share", "part").agg(F.collect_list("dst").alias("targets")).drop("part")


def page_rank(edges: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``node`` and ``score`` of every node on an edge; the scores sum to 1.

    ``edges`` holds ``src`` and ``dst`` without repeats.  The flow that is left
    after a round bounds what all later rounds can add, so the rounds end when
    no score can be off by more than the share ``error``.  Each round is
    stored; a lost executor costs one round at most.
    """
    links = staged(_adjacency(edges), "rank-edges")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    flow = staged(nodes.withColumn("flow", F.lit(1.0)), "rank")
    rounds = [flow]
    while True:
        moved = flow.join(links, F.col("node") == F.col("src")).select(F.explode("targets").alias("node"), (F.col("flow") * F.col("share")).alias("flow"))
        flow = staged(moved.groupBy("node").agg((damping * F.sum("flow")).alias("flow")), "rank")
        rounds.append(flow)
        # Every score is at least 1 before they are scaled.
        if (flow.agg(F.sum("flow")).first()[0] or 0.0) * damping / (1 - damping) <= error / 2:
            break
    scores = staged(reduce(DataFrame.union, rounds).groupBy("node").agg(F.sum("flow").alias("score")), "rank")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score", F.col("score") / F.lit(total))
