"""The submitted counting application runs from the command line."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import duckdb


def test_count_application_writes_headered_csv(sf0001):
    out = tempfile.mkdtemp(prefix="count-app-") + "/outputs"
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    result = subprocess.run(
        [
            sys.executable, "-m", "tableflow.plans.submit", "count",
            "--questions", os.path.join(sf0001, "questions.parquet"),
            "--answers", os.path.join(sf0001, "answers.parquet"),
            "--out", out,
        ],
        capture_output=True, text=True, timeout=600, env=env,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "number_of_answers" in result.stdout
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert parts
    with open(os.path.join(out, parts[0])) as handle:
        assert handle.readline().strip() == "Id,Number of answers"
    query = 'SELECT sum("Number of answers") FROM read_csv(' + repr(out + "/*.csv") + ", header=true)"
    total = duckdb.connect().execute(query).fetchone()[0]
    assert total > 0


def test_user_ingest_application_publishes_a_snapshot(sf0001):
    work = tempfile.mkdtemp(prefix="ingest-app-")
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    result = subprocess.run(
        [
            sys.executable, "-m", "tableflow.plans.submit", "user-ingest",
            "--responses", os.path.join(sf0001, "responses.parquet"),
            "--users", os.path.join(sf0001, "users.parquet"),
            "--workdir", work,
        ],
        capture_output=True, text=True, timeout=600, env=env,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    snapshots = sorted(d for d in os.listdir(os.path.join(work, "users")) if d.startswith("v"))
    assert snapshots and os.path.exists(os.path.join(work, "users", snapshots[-1], "_SUCCESS"))
    query = "SELECT count(*), count(DISTINCT email) FROM read_parquet(" + repr(os.path.join(work, "users", snapshots[-1], "*.parquet")) + ")"
    rows, emails = duckdb.connect().execute(query).fetchone()
    assert rows == emails > 0
