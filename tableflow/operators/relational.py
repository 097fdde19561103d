"""Relational building blocks: projection, null filters, parent/child counts.

The parent/child count is the core of the Q&A reports.  A naive plan joins
every child row to its parent and then groups; with a heavily skewed parent
(one question can draw a tenth of all answers) the join sends all of that
key's rows to one task.  ``child_counts`` instead aggregates each side on its
key first - the partial aggregation collapses a hot key to one row per map
task before any shuffle - and joins the two small per-key tables.  Both
aggregates are hash-partitioned on the join key, so the join adds no further
exchange.  The product of the two counts equals the number of matching
(parent row, child row) pairs, so repeated rows still count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (source -> output name), renamed."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    return df.dropna(how="any", subset=list(keys))


def require_not_null(df: DataFrame, columns: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with all ``columns`` non-null and the rest.

    The rejected rows carry ``reason``: the names of their null columns,
    comma-joined in the order given.  Empty strings are values, not nulls.
    """
    columns = list(columns)
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.filter(complete), df.filter(~complete).withColumn("reason", reason)


def group_count(df: DataFrame, keys: Iterable[str], column: str | None = None, alias: str = "count") -> DataFrame:
    """Rows (or non-null ``column`` values) per key, repeats included."""
    counted = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(alias))


def child_counts(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_ref: str,
    child_id: str | None = None,
    alias: str = "count",
) -> DataFrame:
    """Matching (parent row, child row) pairs per parent key.

    One row per non-null parent key that at least one child row refers to;
    ``alias`` = (parent rows with the key) x (child rows referring to it).
    Child rows with a null ``child_id`` (when given) or a null reference do
    not count.  Nothing is deduplicated.
    """
    kid_filter = F.col(child_ref).isNotNull()
    if child_id is not None:
        kid_filter = kid_filter & F.col(child_id).isNotNull()
    kids = children.filter(kid_filter).groupBy(F.col(child_ref).alias(parent_key)).agg(F.count(F.lit(1)).alias("_kids"))
    folks = parents.filter(F.col(parent_key).isNotNull()).groupBy(parent_key).agg(F.count(F.lit(1)).alias("_parents"))
    return folks.join(kids, parent_key, "inner").select(
        parent_key, (F.col("_parents") * F.col("_kids")).cast("bigint").alias(alias)
    )


def hot_keys(df: DataFrame, key: str, least_rows: int) -> DataFrame:
    """Keys with more than ``least_rows`` rows and their row counts (``key``, ``rows``).

    A grouped count with partial aggregation.  At most the number of rows
    divided by ``least_rows`` keys can qualify.
    """
    counts = df.select(key).filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > least_rows)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` with the hot keys of ``big`` split up.

    Keys of ``big`` with more rows than one task should get (found by
    :func:`hot_keys`: one for each ``rows_per_task`` rows at most, so they are
    broadcast) get ``ceil(rows / rows_per_task)`` salt buckets.  Each row of
    ``big`` with a hot key takes a bucket from a hash of its values, so that
    key's rows spread over as many tasks as its size needs; the rows of
    ``small`` with a hot key are repeated once per bucket, all others keep
    bucket 0 and join as usual.  The result equals
    ``big.join(small, big_key == small_key, how)`` for ``how`` in
    ``inner``, ``left``, ``left_semi`` and ``left_anti``.  Column names of
    the two sides must not clash.
    """
    hot = hot_keys(big, big_key, rows_per_task).select(
        F.col(big_key).alias("_hot"), F.ceil(F.col("rows") / F.lit(rows_per_task)).cast("int").alias("_buckets")
    )
    hot = F.broadcast(hot)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_buckets"))
    big_salted = (
        big.join(hot, F.col(big_key) == F.col("_hot"), "left")
        .withColumn("_salt", F.coalesce(bucket, F.lit(0)).cast("int"))
        .drop("_hot", "_buckets")
    )
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)
    small_salted = (
        small.join(hot, F.col(small_key) == F.col("_hot"), "left")
        .withColumn("_salt_r", F.explode(copies))
        .drop("_hot", "_buckets")
    )
    condition = (big_salted[big_key] == small_salted[small_key]) & (big_salted["_salt"] == small_salted["_salt_r"])
    return big_salted.join(small_salted, condition, how).drop("_salt", "_salt_r")


def parent_child_join(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_ref: str,
    child_id: str | None = None,
) -> DataFrame:
    """Inner equi-join of child rows to their parent rows (every pair kept).

    Parent rows need a non-null key; child rows need a non-null reference
    and, when ``child_id`` is given, a non-null id.  A parent that draws a
    large share of the children is spread over many tasks by
    :func:`salted_join`.
    """
    kid_filter = F.col(child_ref).isNotNull()
    if child_id is not None:
        kid_filter = kid_filter & F.col(child_id).isNotNull()
    left = parents.filter(F.col(parent_key).isNotNull())
    right = children.filter(kid_filter)
    return salted_join(right, left, child_ref, parent_key, "inner")


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (a total order), optionally ranked 1..n.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition, so no full sort happens; the
    rank is then numbered over those ``n`` rows only.
    """
    head = df.orderBy(*order).limit(n)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (checkable ``show``)."""
    return top_n(df, n, order_by) if order_by else df.limit(n)
