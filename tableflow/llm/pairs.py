"""Similar pairs: candidates from groups, exact verification, and connected components.

Candidate pairs come from groups of rows that share a key (a band of minima, a
rare word).  A group can hold thousands of similar rows, so its pairs are
compared inside the task that reads it and only a few per row leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources.workspace import run_dir

# Up to so many rows a lookup table is sent to all executors; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Partners that a row of a group is compared with in each pass: rows that found none go on to the next, the last has no limit.
PARTNERS = (1, 16, None)
# Groups are compared side by side, about so many rows at a time; a larger group is held whole.
TOGETHER_ROWS = 1 << 17


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps never recompute it."""
    folder = run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small; it should be a stored table."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def group_pairs(
    rows: DataFrame,
    key: str,
    order: list[str],
    similar: Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray],
    keep: int | None,
) -> DataFrame:
    """Pairs of rows with the same ``key`` that ``similar`` accepts.

    ``similar`` gets the columns of many rows and the indices of the earlier
    and later row of each pair; ``order`` tells which is earlier.  For each
    later row of a group the ``keep`` first partners are returned (all, if
    None), as columns ``order`` and ``order`` with the prefix ``first_``.
    """
    names = rows.columns
    types = dict(rows.dtypes)

    def pair(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        keys = columns[key]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(keys)))
        place = np.arange(len(keys)) - np.repeat(begin, size)
        left, right, found = [], [], np.zeros(len(keys), np.int64)
        # Compare every row with the first of its group, then with the second, and so on.
        live, step = np.flatnonzero(place > 0), 0
        while len(live):
            first = live - place[live] + step
            good = similar(columns, first, live)
            left.append(first[good])
            right.append(live[good])
            found[live[good]] += 1
            step += 1
            open_ = place[live] > step
            if keep is not None:
                open_ &= found[live] < keep
            live = live[open_]
        left = np.concatenate(left) if left else np.zeros(0, np.int64)
        right = np.concatenate(right) if right else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c][right]) for c in order] + [pa.array(columns[c][left]) for c in order],
            order + [f"first_{c}" for c in order],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        n, enough = 0, TOGETHER_ROWS
        for batch in batches:
            held.append({c: batch.column(i).to_numpy(zero_copy_only=False) for i, c in enumerate(names)})
            n += batch.num_rows
            if n < enough:
                continue
            rows = {c: np.concatenate([h[c] for h in held]) for c in names}
            # The last group may go on in the next batch.
            cut = int(np.searchsorted(rows[key], rows[key][-1], side="left"))
            if cut:
                yield pair({c: v[:cut] for c, v in rows.items()})
            held, n = [{c: v[cut:].copy() for c, v in rows.items()}], n - cut
            enough = max(TOGETHER_ROWS, 2 * n)
        if n:
            yield pair({c: np.concatenate([h[c] for h in held]) for c in names})

    schema = ", ".join([f"{c} {types[c]}" for c in order] + [f"first_{c} {types[c]}" for c in order])
    # Spark leaves out a repartition by the very column that a join below has partitioned by, and may then
    # re-plan that join without it; a hash of the column keeps the groups whole.
    return rows.repartition(F.xxhash64(key)).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with a link.

    Large-star steps hang every larger neighbour of a node on the smallest
    one, small-star steps do so for the smaller ones; alternating them ends in
    stars around the smallest nodes.  Each step is stored, so a lost executor
    costs one step at most.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    edges = stored(edges, "components")
    state = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        smaller = edges.filter("u <> v").distinct()
        edges = _star(smaller).select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = edges.union(smaller.groupBy("u").agg(F.min("v").alias("v"))).filter("u <> v").distinct()
        edges = stored(edges, "components")
        before, state = state, _summary(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _star(edges: DataFrame) -> DataFrame:
    """Every edge with the smallest of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("centre"), F.least("u", "m").alias("least"))
    return edges.join(least, F.col("u") == F.col("centre")).drop("centre")


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
