"""User ingest: landed API bodies to a keyed users table.

A body is decoded (:func:`tableflow.functions.responses.decode_bodies`), its
first result flattened into six columns and validated; invalid fetches are
quarantined with a reason instead of failing the run.  Valid users are
upserted by e-mail (case-sensitive, exact): per address the fetch with the
highest ``seq`` replaces the whole stored row, and stored rows without a new
fetch stay as they are.

Functions named after a report take ``(spark, tables_dir)``; jobs that publish
tables write them under :func:`tableflow.sources.workspace.run_dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.functions.calendar import local_day
from tableflow.functions.responses import USER_COLUMNS, body_status, decode_bodies
from tableflow.operators.approx import approx_distinct, distinct_sketch
from tableflow.operators.incremental import missing_days
from tableflow.operators.keyed import latest_per_key, merge_latest, upsert, upsert_versioned
from tableflow.sources.files import headerless_csv_stage, json_stage
from tableflow.sources.snapshots import path_exists, publish_snapshot, read_snapshot, snapshot_versions
from tableflow.sources.tables import USERS_SCHEMA, read_table
from tableflow.sources.workspace import run_dir

KEY = "email"
# A fetch is newer with a greater seq; equal ones go by the time of the fetch, in microseconds.
FETCH = ("seq", "fetched_us")
STAGED_SCHEMA = "seq bigint, fetched_us bigint, " + USERS_SCHEMA

# ------------------------------------------------------------- transforms


def decoded(responses: DataFrame) -> DataFrame:
    """Responses with ``fetched_us`` and the decoded columns of :func:`decode_bodies`."""
    return decode_bodies(responses, "body").withColumn("fetched_us", F.unix_micros("fetched_at"))


def flat_valid_users(responses: DataFrame) -> DataFrame:
    """The columns ``FETCH`` and the six user columns of every valid response row."""
    return decoded(responses).filter(F.col("valid")).select(*FETCH, *USER_COLUMNS)


def rejected_fetches(responses: DataFrame) -> DataFrame:
    """``seq``, ``fetched_at`` and ``reason`` of every invalid response row."""
    return decoded(responses).filter(~F.col("valid")).select("seq", "fetched_at", "reason")


def apply_users(current: DataFrame, flat: DataFrame) -> DataFrame:
    """Upsert flat users (with the columns ``FETCH``) onto ``current``: the latest fetch wins."""
    return upsert(current.select(*USER_COLUMNS), flat.select(*FETCH, *USER_COLUMNS), [KEY], "seq")


def ingest_users(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Users table after folding in every valid response."""
    return apply_users(users, flat_valid_users(responses))


def user_change_kinds(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Per e-mail of the ingest result: 'inserted', 'updated' or 'unchanged'."""
    latest = latest_per_key(flat_valid_users(responses), [KEY], "seq").drop("seq")
    values = [c for c in USER_COLUMNS if c != KEY]
    old = users.select(KEY, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_stored"))
    new = latest.select(KEY, *values, F.lit(True).alias("_fetched"))
    joined = old.join(new, KEY, "full_outer")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_stored").isNull(), F.lit("inserted"))
        .when(F.col("_fetched").isNotNull() & differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(KEY, change.alias("change"))


# ------------------------------------------------------------- reports


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def response_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, fetched_at and the e-mail of the first result (null if none)."""
    d = decoded(_responses(spark, tables_dir))
    has_result = F.coalesce(F.col("n_results") > 0, F.lit(False))
    return d.select("seq", "fetched_at", F.when(has_result, F.col("email")).alias("first_email"))


def response_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, status ('ok', 'no_result', 'undecodable') and number of results."""
    d = decoded(_responses(spark, tables_dir))
    return d.select("seq", body_status().alias("status"), "n_results")


def response_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six user columns of the first result of every usable body."""
    d = decoded(_responses(spark, tables_dir))
    return d.filter(F.col("decodes") & F.coalesce(F.col("n_results") > 0, F.lit(False))).select("seq", *USER_COLUMNS)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected fetches (seq, fetched_at, reason) that the quarantine table does not hold yet."""
    rows = rejected.select("seq", "fetched_at", "reason")
    if path_exists(rows.sparkSession, path):
        held = rows.sparkSession.read.schema("seq bigint, fetched_at timestamp, reason string").parquet(path)
        rows = rows.join(held, ["seq", "fetched_at", "reason"], "left_anti")
    rows.write.mode("append").parquet(path)


def user_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, valid and reason for every row; rejected rows go to a quarantine table."""
    d = decoded(_responses(spark, tables_dir))
    quarantine(d.filter(~F.col("valid")), f"{run_dir(spark, 'user_validate')}/quarantine")
    return d.select("seq", "valid", "reason")


def users_json_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat valid users staged as JSON Lines and read back by field name."""
    flat = flat_valid_users(_responses(spark, tables_dir))
    return json_stage(flat, f"{run_dir(spark, 'users_json_stage')}/staging", STAGED_SCHEMA).select("seq", *USER_COLUMNS)


def users_csv_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat valid users staged as headerless CSV and read back by position."""
    flat = flat_valid_users(_responses(spark, tables_dir))
    return headerless_csv_stage(flat, f"{run_dir(spark, 'users_csv_stage')}/staging", STAGED_SCHEMA).select("seq", *USER_COLUMNS)


def users_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the valid fetches of December 2023 (UTC) to the stored users."""
    responses = _responses(spark, tables_dir)
    start = F.lit(dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc))
    end = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    december = responses.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))
    return apply_users(read_table(spark, tables_dir, "users"), flat_valid_users(december))


def run_user_ingest(
    spark: SparkSession,
    responses: DataFrame,
    stored: DataFrame,
    workdir: str,
    staging: str = "json",
) -> DataFrame:
    """The user ingest job; returns the published users snapshot.

    1. ensure the users table exists (rows already stored survive) and load
       ``stored`` into it;
    2. decode, validate and quarantine rejected fetches with seq and reason;
    3. stage the flat valid users and read them back: as JSON Lines by field
       name, or as headerless CSV of the six user columns by position, which
       has no ``seq`` and so holds only the latest fetch of each e-mail;
    4. upsert by e-mail, latest seq wins, and publish a complete snapshot.
    """
    users_root = f"{workdir}/users"
    # Stored users are loaded only when the table is created, so a rerun does not add them again.
    if not snapshot_versions(spark, users_root):
        publish_snapshot(stored.select(*USER_COLUMNS), users_root)
    current = read_snapshot(spark, users_root)
    # The bodies are parsed once; only the narrow decoded columns are kept
    # (spilling to disk if needed) for the quarantine and the staging.
    d = decoded(responses).select(*FETCH, "fetched_at", "valid", "reason", *USER_COLUMNS)
    d = d.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(d.filter(~F.col("valid")), f"{workdir}/quarantine")
        flat = d.filter(F.col("valid")).select(*FETCH, *USER_COLUMNS)
        if staging == "csv":
            latest = latest_per_key(flat, [KEY], "seq").select(*USER_COLUMNS)
            staged = headerless_csv_stage(latest, f"{workdir}/staging", USERS_SCHEMA)
            updated = merge_latest(current.select(*USER_COLUMNS), staged, [KEY])
        else:
            updated = apply_users(current, json_stage(flat, f"{workdir}/staging", STAGED_SCHEMA))
    finally:
        d.unpersist()
    version = publish_snapshot(updated, users_root)
    return read_snapshot(spark, users_root, version=version)


def user_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user ingest job with JSON Lines staging; returns the new users table."""
    return run_user_ingest(
        spark, _responses(spark, tables_dir), read_table(spark, tables_dir, "users"), run_dir(spark, "user_ingest")
    )


def user_ingest_csv_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user ingest job with headerless CSV staging; same result as JSON staging."""
    return run_user_ingest(
        spark,
        _responses(spark, tables_dir),
        read_table(spark, tables_dir, "users"),
        run_dir(spark, "user_ingest_csv_staged"),
        staging="csv",
    )


def user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per e-mail of the ingest result: inserted, updated or unchanged."""
    return user_change_kinds(_responses(spark, tables_dir), read_table(spark, tables_dir, "users"))


def users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per exact country value in the table the ingest produces."""
    users = ingest_users(_responses(spark, tables_dir), read_table(spark, tables_dir, "users"))
    return users.groupBy("country").agg(F.count(F.lit(1)).alias("users"))


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded addresses (trimmed, lower-cased) that cover several exact ones."""
    stored = read_table(spark, tables_dir, "users").select(KEY)
    fetched = flat_valid_users(_responses(spark, tables_dir)).select(KEY)
    exact = stored.unionByName(fetched).distinct()
    folded = F.lower(F.regexp_replace(F.col(KEY), r"(?U)^\s+|\s+$", ""))
    return (
        exact.groupBy(folded.alias("folded"))
        .agg(F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") >= 2)
    )


def country_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails whose valid fetches report more than one country.

    One row per e-mail: ``countries`` = distinct countries among its valid
    fetches, ``latest_country`` = the country of its highest-seq fetch.
    Distinct (e-mail, country) pairs are formed first - a shuffle on both
    columns, which a hot address cannot skew - and the latest country is a
    partial aggregate, so no address's fetches meet in one task.
    """
    flat = flat_valid_users(_responses(spark, tables_dir)).select(*FETCH, KEY, "country")
    spread = flat.select(KEY, "country").distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("countries"))
    latest = latest_per_key(flat, [KEY], "seq").select(KEY, F.col("country").alias("latest_country"))
    return spread.filter(F.col("countries") >= 2).join(latest, KEY).select(KEY, "countries", "latest_country")


def _with_local_day(responses: DataFrame) -> DataFrame:
    return responses.withColumn("local_day", local_day("fetched_at"))


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day, the e-mails whose first valid fetch falls on that day.

    The first day per address is a grouped minimum (partial aggregation, so
    a heavily fetched address costs one row per map task), then counted per
    day.  Stored users count as new on the day they are first fetched.
    """
    d = decoded(_with_local_day(_responses(spark, tables_dir))).filter(F.col("valid"))
    first = d.groupBy(KEY).agg(F.min("local_day").alias("local_day"))
    return first.groupBy("local_day").agg(F.count(F.lit(1)).alias("new_users"))


def rejected_responses_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rejected fetches per local day and reason."""
    rejected = decoded(_with_local_day(_responses(spark, tables_dir))).filter(~F.col("valid"))
    return (
        rejected.select("local_day", "reason", "seq")
        .distinct()
        .groupBy("local_day", "reason")
        .agg(F.count(F.lit(1)).alias("fetches"))
    )


def responses_per_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fetches and distinct valid fetches per local day.

    Rows are first reduced to one per (day, seq) - a shuffle on both columns -
    and then counted per day with partial aggregation.
    """
    d = decoded(_with_local_day(_responses(spark, tables_dir)))
    per_fetch = d.groupBy("local_day", "seq").agg(F.max(F.col("valid").cast("int")).alias("_valid"))
    return per_fetch.groupBy("local_day").agg(
        F.count(F.lit(1)).alias("fetches"), F.sum("_valid").cast("bigint").alias("valid")
    )


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct e-mails among valid fetches per local day."""
    d = decoded(_with_local_day(_responses(spark, tables_dir))).filter(F.col("valid"))
    return approx_distinct(d, KEY, "users", error=0.04, by=["local_day"])


SUMMARY_SCHEMA = "local_day date, sketch binary, landed_at timestamp"


def summarise_active_users(responses: DataFrame, store: str) -> None:
    """Add the valid users of responses not summarised yet to ``store``: one sketch for each local day and run.

    Only responses that landed since the last run are read.  Those of its very
    last moment are read again, as more may have landed then; a sketch does not
    change by that.
    """
    spark = responses.sparkSession
    if path_exists(spark, store):
        last = spark.read.schema(SUMMARY_SCHEMA).parquet(store).agg(F.max("landed_at")).first()[0]
        responses = responses if last is None else responses.filter(F.col("landed_at") >= F.lit(last))
    d = decoded(_with_local_day(responses)).filter(F.col("valid"))
    days = d.groupBy("local_day").agg(distinct_sketch(KEY, 0.04).alias("sketch"), F.max("landed_at").alias("landed_at"))
    days.write.mode("append").parquet(store)


def active_users(spark: SparkSession, store: str, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated users of the last day, week and 30 days for each local day in ``store``; reads no response."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(store)
    days = days.groupBy("local_day").agg(F.hll_union_agg("sketch").alias("sketch"))
    # Each day's sketch counts towards the days that follow.
    ahead = days.select("sketch", F.posexplode(F.sequence("local_day", F.date_add("local_day", max(spans) - 1))).alias("age", "local_day"))
    users = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("sketch")))).cast("double").alias(f"users_{n}d") for n in spans
    ]
    return ahead.groupBy("local_day").agg(F.min("age").alias("age"), *users).filter("age = 0").drop("age")


def active_users_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the feed by local day and estimate the active users of each day, week and 30 days."""
    store = f"{run_dir(spark, 'active_users_rolling')}/days"
    summarise_active_users(_responses(spark, tables_dir), store)
    return active_users(spark, store)


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that first landed after their local day's last run finished."""
    responses = _responses(spark, tables_dir)
    first = responses.groupBy("seq").agg(
        F.min("landed_at").alias("landed_at"), F.min(local_day("fetched_at")).alias("local_day")
    )
    runs = (
        read_table(spark, tables_dir, "finished_days")
        .groupBy(F.col("run_day").alias("local_day"))
        .agg(F.max("finished_at").alias("last_run"))
    )
    return first.join(runs, "local_day").filter(F.col("landed_at") > F.col("last_run")).select(
        "seq", "local_day", "landed_at", "last_run"
    )


# ----------------------------------------------------- calendar-driven runs

SCHEDULE_START = dt.date(2023, 11, 1)
SCHEDULE_UNTIL = dt.date(2024, 2, 1)


def user_ingest_backfill(
    spark: SparkSession, tables_dir: str, start: dt.date = SCHEDULE_START, until: dt.date = SCHEDULE_UNTIL
) -> DataFrame:
    """Upsert only the fetches of local days that have not run; mark them done.

    Publishes the users snapshot and a finished-days table extended with the
    filled days, so a second run right after selects nothing.
    """
    workdir = run_dir(spark, "user_ingest_backfill")
    responses = _with_local_day(_responses(spark, tables_dir))
    done = read_table(spark, tables_dir, "finished_days")
    selected = missing_days(responses, "local_day", done, "run_day", start, until, catchup=True)
    users = run_user_ingest(spark, selected.drop("local_day"), read_table(spark, tables_dir, "users"), workdir)
    filled = selected.select(F.col("local_day").alias("run_day")).distinct()
    record = filled.select("run_day", F.current_timestamp().alias("finished_at"))
    publish_snapshot(done.unionByName(record), f"{workdir}/finished_days")
    return users


def users_as_of_day(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """The users table as it stood at the end of local ``day``.

    The stored users with the valid fetches of local days up to ``day``
    applied (latest seq per e-mail wins): the table a daily run of ``day``
    leaves behind, computed in one job instead of replaying each day.
    """
    responses = _with_local_day(_responses(spark, tables_dir)).filter(F.col("local_day") <= F.lit(day))
    return ingest_users(responses.drop("local_day"), read_table(spark, tables_dir, "users"))


def user_history(responses: DataFrame, users: DataFrame, start: dt.date = SCHEDULE_START) -> DataFrame:
    """Every daily users table at once: one row for each e-mail and unbroken run of days with the same values.

    The table of a day holds the stored ``users`` with all valid fetches up to
    that local day applied.  Days run from ``start``, or the first fetch if
    earlier, to the last fetch; ``from_day`` and ``to_day`` are the ends of a
    run.  Only changes are compared: each e-mail has one row for each day on
    which it was fetched, however often that was.
    """
    fetches = decoded(_with_local_day(responses))
    first, last = fetches.agg(F.min("local_day"), F.max("local_day")).first()
    start = min(start, first or start)
    flat = fetches.filter(F.col("valid")).select("local_day", *FETCH, *USER_COLUMNS)
    never = [F.lit(None).cast("bigint").alias(c) for c in FETCH]
    # Stored rows come from before the first day.
    stored = users.select(F.date_sub(F.lit(start), 1).alias("local_day"), *never, *USER_COLUMNS)
    changes = latest_per_key(flat, ["local_day", KEY], "seq").unionByName(stored)
    days = Window.partitionBy(KEY).orderBy("local_day")
    values = [c for c in USER_COLUMNS if c != KEY]
    newest = F.max(F.struct(*FETCH, *values)).over(days.rowsBetween(Window.unboundedPreceding, 0))
    state = changes.select(KEY, "local_day", newest.alias("newest")).select(KEY, "local_day", F.struct(*[f"newest.{c}" for c in values]).alias("state"))
    before = F.lag("state").over(days)
    state = state.withColumn("changed", before.isNull() | (before != F.col("state"))).filter("changed")
    until = F.coalesce(F.date_sub(F.lead("local_day").over(days), 1), F.lit(last).cast("date"))
    runs = state.select(KEY, "state.*", F.greatest("local_day", F.lit(start)).alias("from_day"), until.alias("to_day"))
    return runs.filter(F.col("from_day") <= F.col("to_day")).select(KEY, *values, "from_day", "to_day")


def users_snapshot_history(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Publish the history of the users table; returns it, or with ``day`` only the rows of that day's table."""
    history = user_history(_responses(spark, tables_dir), read_table(spark, tables_dir, "users"))
    root = f"{run_dir(spark, 'users_snapshot_history')}/users"
    found = read_snapshot(spark, root, version=publish_snapshot(history, root))
    return found if day is None else found.filter(F.lit(day).between(F.col("from_day"), F.col("to_day")))


def user_ingest_daily_replay(
    spark: SparkSession, tables_dir: str, start: dt.date = SCHEDULE_START, until: dt.date | None = None
) -> DataFrame:
    """Replay the daily runs in day order, one users snapshot per day.

    The valid flat users are first written once, partitioned by local day,
    so each day's run reads only its own partition.  Run ``d`` upserts that
    partition onto snapshot ``d - 1`` and publishes snapshot ``d``; a failed
    day can be rerun alone from the snapshot before it.  Without ``until``
    the replay runs through the last local day that has a fetch, and it begins
    with the first one if that is before ``start``, so the final table equals a
    single ingest of the whole feed.  The loop runs once per calendar day of
    the schedule, not per row.
    """
    workdir = run_dir(spark, "user_ingest_daily_replay")
    by_day = f"{workdir}/valid_by_day"
    flat = decoded(_with_local_day(_responses(spark, tables_dir))).filter(F.col("valid"))
    if until is not None:
        flat = flat.filter(F.col("local_day") < F.lit(until))
    # Each day's latest fetch per e-mail is picked once for all days (a partial
    # aggregate); every day's run is then a single merge.
    latest = latest_per_key(flat.select("local_day", *FETCH, *USER_COLUMNS), ["local_day", KEY], "seq")
    latest.hint("rebalance", "local_day").write.mode("overwrite").partitionBy("local_day").parquet(by_day)
    daily = spark.read.schema(f"{STAGED_SCHEMA}, local_day date").parquet(by_day)
    first, last = daily.agg(F.min("local_day"), F.max("local_day")).first()
    start = min(start, first or start)
    if until is None:
        until = (last + dt.timedelta(days=1)) if last is not None else start
    users_root = f"{workdir}/users"
    never = [F.lit(None).cast("bigint").alias(c) for c in FETCH]
    publish_snapshot(read_table(spark, tables_dir, "users").select(*never, *USER_COLUMNS), users_root, version=0)
    day, version = start, 0
    while day < until:
        version += 1
        replay_day(spark, daily, users_root, day, version)
        day += dt.timedelta(days=1)
    return read_snapshot(spark, users_root, version=version).select(*USER_COLUMNS)


def replay_day(spark: SparkSession, daily: DataFrame, users_root: str, day: dt.date, version: int) -> None:
    """One daily run: apply ``day``'s latest user per e-mail onto snapshot ``version - 1``.

    ``daily`` holds, per local day, at most one row per e-mail (its highest
    seq that day).  Snapshots keep the seq of each user, so a fetch with a
    lower seq on a later day does not replace a newer one.
    """
    previous = read_snapshot(spark, users_root, version=version - 1)
    batch = daily.filter(F.col("local_day") == F.lit(day)).select(*previous.columns)
    publish_snapshot(upsert_versioned(previous, batch, [KEY], "seq"), users_root, version=version)


# ------------------------------------------------- reference SQL (DuckDB)
# Each constant states a report's result in DuckDB SQL over views named after
# the tables; tests compare the Spark result with it.

_FIELD_PATHS = {
    "firstname": "$.results[0].name.first",
    "lastname": "$.results[0].name.last",
    "country": "$.results[0].location.country",
    "username": "$.results[0].login.username",
    "password": "$.results[0].login.password",
    "email": "$.results[0].email",
}
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in USER_COLUMNS)
_MISSING = "concat_ws(',', " + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in USER_COLUMNS) + ")"

# decoded(seq, fetched_at, landed_at, body, local_day, decodes, n_results, six columns, valid, reason)
DECODED_RESPONSES_CTE = (
    """decoded_0 AS (
  SELECT seq, fetched_at, landed_at, body,
         CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE) AS local_day,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS decodes
  FROM responses),
decoded_1 AS (
  SELECT *,
         CASE WHEN decodes AND json_type(body, '$.results') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results,
"""
    + ",\n".join(
        f"         CASE WHEN decodes AND json_type(body, '{p}') = 'VARCHAR' THEN json_extract_string(body, '{p}') END AS {c}"
        for c, p in _FIELD_PATHS.items()
    )
    + f"""
  FROM decoded_0),
decoded AS (
  SELECT *,
         decodes AND coalesce(n_results > 0, false) AND {_ALL_PRESENT} AS valid,
         CASE WHEN NOT decodes THEN 'undecodable'
              WHEN NOT coalesce(n_results > 0, false) THEN 'no_result'
              WHEN NOT ({_ALL_PRESENT}) THEN {_MISSING} END AS reason
  FROM decoded_1)"""
)

_COLS = ", ".join(USER_COLUMNS)
# Ties on seq go to the later fetch, then to the greatest values, as the Spark pick (max of a struct) does.
_COLS_DESC = ", ".join(f"{c} DESC" for c in ("fetched_at", *USER_COLUMNS))

RESPONSE_SCAN_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT seq, fetched_at, CASE WHEN coalesce(n_results > 0, false) THEN email END AS first_email FROM decoded
"""

RESPONSE_DECODE_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT seq, CASE WHEN NOT decodes THEN 'undecodable' WHEN coalesce(n_results > 0, false) THEN 'ok' ELSE 'no_result' END AS status,
       n_results
FROM decoded
"""

RESPONSE_FLATTEN_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT seq, {_COLS} FROM decoded WHERE decodes AND coalesce(n_results > 0, false)
"""

USER_VALIDATE_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT seq, valid, reason FROM decoded
"""

STAGED_USERS_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT seq, {_COLS} FROM decoded WHERE valid
"""


def _upsert_sql(batch_filter: str, stored: str = "users") -> str:
    return f"""
WITH {DECODED_RESPONSES_CTE},
latest AS (
  SELECT {_COLS} FROM decoded WHERE valid AND ({batch_filter})
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq DESC, {_COLS_DESC}) = 1)
SELECT {_COLS} FROM latest
UNION ALL
SELECT {_COLS} FROM {stored} WHERE email NOT IN (SELECT email FROM latest)
"""


USER_INGEST_SQL = _upsert_sql("true")

USERS_UPSERT_SQL = _upsert_sql(
    "fetched_at >= TIMESTAMPTZ '2023-12-01 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
)

USER_INGEST_BACKFILL_SQL = _upsert_sql(
    "local_day >= DATE '2023-11-01' AND local_day < DATE '2024-02-01' "
    "AND local_day NOT IN (SELECT run_day FROM finished_days WHERE run_day IS NOT NULL)"
)

USER_CHANGES_SQL = f"""
WITH {DECODED_RESPONSES_CTE},
latest AS (
  SELECT {_COLS} FROM decoded WHERE valid
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq DESC, {_COLS_DESC}) = 1)
SELECT coalesce(l.email, u.email) AS email,
       CASE WHEN u.email IS NULL THEN 'inserted'
            WHEN l.email IS NOT NULL AND (l.firstname IS DISTINCT FROM u.firstname OR l.lastname IS DISTINCT FROM u.lastname
                 OR l.country IS DISTINCT FROM u.country OR l.username IS DISTINCT FROM u.username
                 OR l.password IS DISTINCT FROM u.password) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM latest l FULL OUTER JOIN users u ON l.email = u.email
"""

USERS_PER_COUNTRY_SQL = f"""
SELECT country, count(*) AS users FROM ({USER_INGEST_SQL}) GROUP BY country
"""

EMAIL_CASE_COLLISIONS_SQL = f"""
WITH {DECODED_RESPONSES_CTE},
exact AS (SELECT email FROM users UNION SELECT email FROM decoded WHERE valid)
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS folded, count(*) AS variants FROM exact GROUP BY 1 HAVING count(*) >= 2
"""

REJECTED_RESPONSES_BY_REASON_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT local_day, reason, count(DISTINCT seq) AS fetches FROM decoded WHERE NOT valid GROUP BY local_day, reason
"""

RESPONSES_PER_LOCAL_DAY_SQL = f"""
WITH {DECODED_RESPONSES_CTE}
SELECT local_day, count(DISTINCT seq) AS fetches, count(DISTINCT seq) FILTER (WHERE valid) AS valid
FROM decoded GROUP BY local_day
"""

LATE_RESPONSES_SQL = """
WITH first AS (
  SELECT seq, min(landed_at) AS landed_at, min(CAST(timezone('UTC', fetched_at) + INTERVAL 7 HOUR AS DATE)) AS local_day
  FROM responses GROUP BY seq),
runs AS (SELECT run_day, max(finished_at) AS last_run FROM finished_days GROUP BY run_day)
SELECT seq, local_day, landed_at, last_run FROM first JOIN runs ON first.local_day = runs.run_day
WHERE landed_at > last_run
"""

COUNTRY_CHANGES_SQL = f"""
WITH {DECODED_RESPONSES_CTE},
v AS (SELECT seq, fetched_at, email, country FROM decoded WHERE valid)
SELECT email, count(DISTINCT country) AS countries,
       max_by(country, (seq, fetched_at, country)) AS latest_country
FROM v GROUP BY email HAVING count(DISTINCT country) >= 2
"""

DAILY_NEW_USERS_SQL = f"""
WITH {DECODED_RESPONSES_CTE},
first AS (SELECT email, min(local_day) AS local_day FROM decoded WHERE valid GROUP BY email)
SELECT local_day, count(*) AS new_users FROM first GROUP BY local_day
"""

USERS_AS_OF_DAY_SQL = _upsert_sql("local_day <= DATE '2023-12-31'")

# Day by day, without a look at what changed.
USERS_SNAPSHOT_HISTORY_SQL = f"""
WITH {DECODED_RESPONSES_CTE},
span AS (SELECT least(min(local_day), DATE '2023-11-01') AS a, max(local_day) AS b FROM decoded),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
fetched AS (
  SELECT day, {_COLS} FROM days JOIN decoded ON valid AND local_day <= day
  QUALIFY row_number() OVER (PARTITION BY day, email ORDER BY seq DESC, {_COLS_DESC}) = 1),
tables AS (
  SELECT day, {_COLS} FROM fetched
  UNION ALL
  SELECT day, {_COLS} FROM days, users WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.day = days.day AND f.email = users.email)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY {_COLS} ORDER BY day) AS INTEGER) AS run FROM tables)
SELECT email, firstname, lastname, country, username, password, min(day) AS from_day, max(day) AS to_day
FROM runs GROUP BY email, firstname, lastname, country, username, password, run
"""
