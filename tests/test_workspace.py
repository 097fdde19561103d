"""Work folders come from the session's shared folder and never collide."""

from __future__ import annotations

from tableflow.sources.workspace import CHECKPOINT_DIR_KEY, run_dir, shared_dir


def test_run_dirs_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == (spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/tableflow/job/") and second.startswith(f"{base}/tableflow/job/")
