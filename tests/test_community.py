"""Reports on owners and waiting questions, against SQL and a dense solution."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from helpers import duck, rows_of

from tableflow.operators import graph
from tableflow.plans import community

CASES = {
    "backlog": (community.question_backlog_per_day, community.QUESTION_BACKLOG_PER_DAY_SQL),
    "retention": (community.contributor_retention, community.CONTRIBUTOR_RETENTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables in the test data folder")
    query, sql = CASES[name]
    assert rows_of(query(spark, folder).collect()) == rows_of(duck(folder).execute(sql).fetchall())


def solved(edges, damping=0.85):
    """Scores from a dense system of equations."""
    nodes = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(nodes)}
    move = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        move[at[b], at[a]] = 1
    degree = move.sum(axis=0)
    move = np.where(degree > 0, move / np.maximum(degree, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * move, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores))


def test_ranks_equal_the_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_ROW", 4)
    rng = random.Random(51)
    # A node that asks a third of all questions, a cycle without a way out, and chains that end.
    edges = {(0, rng.randrange(1, 60)) for _ in range(60)} | {(rng.randrange(60), rng.randrange(60)) for _ in range(90)}
    edges |= {(100, 101), (101, 102), (102, 100), (103, 100)}
    edges = {e for e in edges if e[0] != e[1]}
    found = {r.node: r.score for r in graph.page_rank(spark.createDataFrame(sorted(edges), "src int, dst int")).collect()}
    want = solved(edges)
    assert found.keys() == want.keys() and sum(found.values()) == pytest.approx(1)
    assert all(abs(found[n] - s) <= 1e-3 * s for n, s in want.items())


def test_expertise_on_the_tables(spark, sf001):
    edges = [tuple(r) for r in community.helper_edges(*community._posts(spark, sf001)).collect()]
    assert len(edges) == len(set(edges)) and all(a != b for a, b in edges)
    found = community.owner_expertise_rank(spark, sf001).collect()
    want = solved(edges)
    assert all(abs(r.score - want[r.owner_id]) <= 1e-3 * want[r.owner_id] for r in found) and len(found) == len(want)
    assert sum(r.askers_helped for r in found) == len(edges)


def test_no_edges_give_no_ranks(spark):
    assert graph.page_rank(spark.createDataFrame([], "src int, dst int")).collect() == []
