"""Snapshot tables on plain Parquet folders.

A table is a root folder holding numbered, immutable snapshots
(``v00000001``, ``v00000002`` ...).  Publishing writes the next snapshot and
readers take the newest one that carries Spark's ``_SUCCESS`` marker.  A job
may therefore read a table and publish its replacement in the same plan
without ever overwriting the files it reads, and a failed write leaves the
previous snapshot in place.  This assumes one writer per table; where a
catalog with ``MERGE``/transactional tables is available, use it instead.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.sources.workspace import run_dir

_PREFIX = "v"
_WIDTH = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the complete snapshots under ``root``, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def snapshot_path(root: str, version: int) -> str:
    """Folder of snapshot ``version`` of table ``root``."""
    return f"{root.rstrip('/')}/{_PREFIX}{version:0{_WIDTH}d}"


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete snapshot of ``root``, or None."""
    versions = snapshot_versions(spark, root)
    return snapshot_path(root, versions[-1]) if versions else None


def read_snapshot(spark: SparkSession, root: str, schema: str | None = None, version: int | None = None) -> DataFrame:
    """Newest complete snapshot of ``root`` (or the given ``version``)."""
    path = snapshot_path(root, version) if version is not None else latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared work space and read back, so that later steps never recompute it."""
    folder = run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish_snapshot(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next snapshot of ``root`` (or as ``version``).

    Returns the version written.  Writing an explicit version that already
    exists and is complete is skipped, which makes a replayed write (for
    example a re-run streaming batch) idempotent.
    """
    spark = df.sparkSession
    if version is None:
        existing = snapshot_versions(spark, root)
        version = (existing[-1] + 1) if existing else 1
    elif path_exists(spark, snapshot_path(root, version) + "/_SUCCESS"):
        return version
    df.write.mode("overwrite").parquet(snapshot_path(root, version))
    return version


def table_replace(df: DataFrame, root: str) -> DataFrame:
    """Replace the whole content of table ``root`` with ``df``.

    Nothing of an earlier load remains visible; ``df`` may itself read
    ``root``.  Returns the new content.
    """
    version = publish_snapshot(df, root)
    return read_snapshot(df.sparkSession, root, version=version)


def table_ensure(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Create table ``root`` empty with ``schema`` unless it exists; return it.

    Rows already stored are left untouched.
    """
    if not snapshot_versions(spark, root):
        publish_snapshot(spark.createDataFrame([], schema), root)
    return read_snapshot(spark, root)


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not need each other at the same time, so that small Spark jobs share the cluster; returns their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


RELEASE_SCHEMA = "name string, version int"


def publish_together(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace several tables at once; returns their new content.

    Each table gets a new snapshot below ``root``.  A release record that names
    all the new versions is written last, so :func:`read_release` gives either
    all old or all new tables, also when a run breaks off in between.
    """
    spark = next(iter(tables.values())).sparkSession
    written = side_by_side(spark, *[partial(publish_snapshot, df, f"{root}/{name}") for name, df in tables.items()])
    versions = dict(zip(tables, written))
    rows = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(version).alias("version")) for name, version in versions.items()])
    publish_snapshot(spark.range(1, numPartitions=1).select(F.inline(rows)), f"{root}/release")
    return {name: spark.read.schema(df.schema).parquet(snapshot_path(f"{root}/{name}", versions[name])) for name, df in tables.items()}


def read_release(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as of the last complete :func:`publish_together` below ``root``."""
    versions = {r["name"]: r["version"] for r in read_snapshot(spark, f"{root}/release", RELEASE_SCHEMA).collect()}
    return read_snapshot(spark, f"{root}/{name}", version=versions[name])
