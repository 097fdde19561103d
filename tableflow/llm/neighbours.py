"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

Vectors are dealt over shards of bounded size.  In each shard every vector
starts with arbitrary neighbours; Spark joins then bring together the
neighbours of its neighbours, and the nearest of them stay.  A query walks the
finished graph of every shard, from the best vectors it knows to their
neighbours, until none of the best is left to visit; the shards' answers are
merged.

Nearness is the inner product.  For the graph each vector gets one more
component that brings all to the same length, so that long vectors do not
attract all links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.llm.pairs import stored
from tableflow.sources.tables import table_path

SHARD_VECTORS = 8_192
NEIGHBOURS = 24
# Neighbours whose own neighbours are looked at in a round, and the rounds.
SPREAD = 12
ROUNDS = 4
# Best vectors that a search keeps, and how many of them it visits at a time.
BEAM = 512
VISITS = 32


def usable(embedding: str) -> Column:
    """Whether a vector is not null, has only finite components and at least one that is not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def neighbour_graph(vectors: DataFrame, longest: float) -> DataFrame:
    """``shard``, ``node`` and ``near``, the nearest other nodes of the shard, by NN-descent.

    ``vectors`` has ``shard``, ``node`` (numbered from 0 in each shard) and
    ``vector``; ``longest`` is the greatest length of a vector.
    """

    def nearest(key: tuple, points: pd.DataFrame, reached: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("node")
        flat = np.stack(points["vector"].to_numpy()).astype(np.float32)
        rest = np.sqrt(np.maximum(longest**2 - (flat.astype(float) ** 2).sum(axis=1), 0))
        flat = np.hstack([flat, rest[:, None].astype(np.float32)])
        near = []
        for node, found in zip(reached["node"], reached["found"]):
            others = np.unique(found)
            others = others[others != node]
            near.append(others[np.argsort(-(flat[others] @ flat[node]), kind="stable")[:NEIGHBOURS]])
        return pd.DataFrame({"shard": key[0], "node": reached["node"], "near": near})

    points = vectors.groupBy("shard")
    size = vectors.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
    # The first neighbours follow from a hash, so that a lost task starts again with the same ones.
    guess = F.transform(F.sequence(F.lit(1), F.lit(NEIGHBOURS)), lambda i: F.pmod(F.xxhash64("node", i), F.col("size")).cast("int"))
    reached = vectors.join(size, "shard").select("shard", "node", guess.alias("found")).toDF("shard", "node", "found")
    for i in range(ROUNDS + 1):
        near = points.cogroup(reached.groupBy("shard")).applyInPandas(nearest, "shard int, node int, near array<int>")
        graph = stored(near, "neighbours")
        if i == ROUNDS:
            return graph
        ahead = graph.select("shard", "node", F.posexplode("near").alias("place", "other")).filter(F.col("place") < SPREAD)
        back = ahead.select("shard", F.col("other").alias("node"), "place", F.col("node").alias("other"))
        # A node that many others are near to takes only the closest of them along.
        order = Window.partitionBy("shard", "node").orderBy("place", "other")
        back = back.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SPREAD)
        links = ahead.drop("place").union(back.select("shard", "node", "other"))
        lists = graph.select("shard", F.col("node").alias("other"), "near")
        both = links.join(lists, ["shard", "other"]).select("shard", "node", F.concat("near", F.array("other")).alias("near"))
        # The links in reverse are neighbours' neighbours too.
        own = graph.select("shard", "node", "near")
        reached = both.union(own).groupBy("shard", "node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("found"))


def search_shard(flat: np.ndarray, links: np.ndarray, query: np.ndarray, starts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``count`` nodes found for a query by greedy search, and their inner products with it.

    ``links`` holds the neighbours of each node, filled up with the node itself.
    """
    seen = np.zeros(len(flat), bool)
    seen[starts] = True
    nodes, scores, fresh = starts, flat[starts] @ query, np.ones(len(starts), bool)
    while True:
        todo = np.flatnonzero(fresh)[:VISITS]
        if not len(todo):
            return nodes[:count], scores[:count]
        fresh[todo] = False
        around = np.unique(links[nodes[todo]])
        around = around[~seen[around]]
        seen[around] = True
        nodes, scores = np.concatenate([nodes, around]), np.concatenate([scores, flat[around] @ query])
        fresh = np.concatenate([fresh, np.ones(len(around), bool)])
        order = np.argsort(-scores, kind="stable")[:BEAM]
        nodes, scores, fresh = nodes[order], scores[order], fresh[order]


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product that are found for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first, ties by smaller id.  A row is no neighbour of rows with its own id;
    repeated rows count once.  Rows without an id and vectors that are null,
    zero, or have null or non-finite components take no part; all vectors must
    have the same length.
    """
    rows = table.filter(F.col(vec_id).isNotNull() & usable(embedding))
    queries = rows.filter(is_query).select(F.col(vec_id).alias("query_id"), F.col(embedding).cast("array<double>").alias("query")).distinct()
    # Equal vectors are one node with its smallest ids, which are all that an answer can need.
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")).distinct()
    rows = rows.withColumn("rank", F.row_number().over(same)).filter(F.col("rank") <= k + 1)
    nodes = rows.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("first", F.get("ids", F.lit(0)))
    nodes = stored(nodes, "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = nodes.agg(F.count(F.lit(1)), F.max(length)).first()
    shards = max(1, -(-count // SHARD_VECTORS))
    place = Window.partitionBy("shard").orderBy("first", "ids")
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int"))
    nodes = stored(nodes.withColumn("node", (F.row_number().over(place) - 1).cast("int")), "vectors")
    graph = neighbour_graph(nodes.select("shard", "node", "vector"), longest or 0.0)
    ready = nodes.join(graph, ["shard", "node"])

    def search(key: tuple, points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("node")
        if not len(points) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        flat, n = np.stack(points["vector"].to_numpy()), len(points)
        # Links count in both directions; a node keeps up to twice its own number.
        links = np.repeat(np.arange(n)[:, None], 3 * NEIGHBOURS, axis=1)
        used = np.zeros(n, np.int64)
        for node, near in enumerate(points["near"]):
            links[node, : len(near)] = near
            used[node] = len(near)
        for node, near in enumerate(points["near"]):
            free = near[used[near] < links.shape[1]]
            links[free, used[free]] = node
            used[free] += 1
        starts = np.unique(np.linspace(0, n - 1, min(n, 64)).astype(np.int64))
        ids = points["ids"].to_numpy()
        found = []
        for name, query in zip(asked["query_id"], asked["query"]):
            best, scores = search_shard(flat, links, query, starts, k + 1)
            for node, score in zip(best, scores):
                found.extend((name, i, score) for i in ids[node] if i != name)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = ready.groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
