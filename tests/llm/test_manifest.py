"""Dataset manifest on small made-up tables, against a plain construction of the tree."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tableflow.llm.manifest import build_manifest, digest, verify_leaves

FIELDS = ["doc_id", "source", "text"]


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root of some nodes and for each of them its siblings by level, left and right."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            begin = i // 16 * 16
            path.append([nodes[begin:i], nodes[i + 1 : begin + 16]])
        nodes, at = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    """Leaf, subroot, root, proof digest, root of the changed row and whether it is the true one."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((-1 if row[0] is None else row[0], leaf(*row), leaf(*row[:2], row[2] and row[2].lower()), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climbed([x[1] for x in sorted(groups[s], key=lambda x: x[:2])]) for s in names}
    root, tops = climbed([trees[s][0] for s in names])
    result = []
    for s, top in zip(names, tops):
        for (_, old, new, doc_id), path in zip(sorted(groups[s], key=lambda x: x[:2]), trees[s][1]):
            folded, proof = new, []
            for left, right in path + top:
                folded = h(*left, folded, *right)
                proof += left + right
            result.append((doc_id, old, trees[s][0], root, h(*proof), folded, folded == root))
    return sorted(result, key=str)


def table(sizes):
    rng = random.Random(31)
    rows = []
    for source, n in sizes.items():
        rows += [(i * 3 + len(rows), source, rng.choice(["Upper", "lower", "", "É x", None])) for i in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        table({"a": 1}),
        table({"a": 17, "é": 1}),
        table({"a": 300, "b": 16, "": 2, None: 5, "=x": 257}),
        table({f"s{i}": 1 + i % 3 for i in range(40)}),
        # Rows without an id, and repeated rows.
        table({"a": 20}) + [(None, "a", "x"), (None, "a", "y"), (None, None, None)] + table({"a": 3}),
    ],
)
def test_manifest_equals_plain_construction(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, source string, text string, place string").repartition(5)
    now = digest(F.col("doc_id"), F.col("source"), F.lower("text"))
    found = verify_leaves(build_manifest(docs.select("source", "doc_id", digest(*map(F.col, FIELDS)).alias("leaf"), now.alias("now"))))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_manifest_of_an_empty_table(spark):
    leaves = spark.createDataFrame([], "source string, doc_id bigint, leaf string, now string")
    assert verify_leaves(build_manifest(leaves)).collect() == []
