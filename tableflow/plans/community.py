"""Reports on the people behind the posts: expertise, waiting questions, retention.

Owner ids and dates are converted as in :mod:`tableflow.plans.qa`; posts whose
values do not convert are left out of the report concerned.  Every report
first reduces the posts to one row for each question, owner or pair of owners,
so repeated rows change nothing and no question or owner fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableflow.operators.graph import page_rank
from tableflow.operators.relational import salted_join
from tableflow.plans.qa import normalise_answers, normalise_questions
from tableflow.sources.snapshots import staged
from tableflow.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    questions, answers = (read_table(spark, tables_dir, name) for name in ("questions", "answers"))
    return normalise_questions(questions), normalise_answers(answers)


def helper_edges(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``src`` asked a question that ``dst``, someone else, answered; one row for each such pair."""
    asked = questions.select("Id", F.col("OwnerUserId").alias("src")).dropna().distinct()
    answered = answers.filter(F.col("Id").isNotNull()).select("ParentId", F.col("OwnerUserId").alias("dst")).dropna().distinct()
    return salted_join(answered, asked, "ParentId", "Id").filter("src <> dst").select("src", "dst").distinct()


def owner_expertise_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners by how sought-after they are as answerers, by people who are sought-after themselves.

    The score is a page rank (damping 0.85) over the edges from askers to those
    who answered them; ``askers_helped`` counts an owner's askers.
    """
    edges = staged(helper_edges(*_posts(spark, tables_dir)), "expertise-edges")
    helped = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("askers_helped"))
    ranked = page_rank(edges).join(helped, "node", "left")
    return ranked.select(F.col("node").alias("owner_id"), "score", F.coalesce("askers_helped", F.lit(0)).cast("bigint").alias("askers_helped"))


def question_backlog_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions asked and settled on each day, and those waiting at its end.

    A question is settled by its first answer or its closure, whichever comes
    first, but not before it was asked.  Each question is an arrival and a
    departure; these are counted by day before the running total is taken.
    """
    questions, answers = _posts(spark, tables_dir)
    asked = questions.groupBy("Id").agg(F.min("CreationDate").alias("asked"), F.min("ClosedDate").alias("closed")).dropna(subset=["Id", "asked"])
    first = answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull())
    first = first.groupBy(F.col("ParentId").alias("Id")).agg(F.min("CreationDate").alias("answered"))
    settled = F.greatest("asked", F.least("closed", "answered"))
    settled = F.when(F.coalesce("closed", "answered").isNotNull(), settled)
    events = asked.join(first, "Id", "left").select(F.explode(F.array(F.struct(F.col("asked").alias("day"), F.lit(1).alias("n")), F.struct(settled.alias("day"), F.lit(-1).alias("n")))).alias("event"))
    days = events.select("event.*").dropna().groupBy("day").agg(F.count_if(F.col("n") > 0).alias("asked"), F.count_if(F.col("n") < 0).alias("settled"))
    # One row a day is left here, so the running total needs no more than one task.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("waiting", F.sum(F.col("asked") - F.col("settled")).over(so_far))


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the owners who first posted in a month post again in each later month.

    The months in which an owner was active are gathered as one small set for
    each owner, which tasks merge before anything is shuffled.
    """
    posts = [p.select("OwnerUserId", F.col("CreationDate").alias("day")).dropna() for p in _posts(spark, tables_dir)]
    month = F.year("day") * 12 + F.month("day") - 1
    owners = posts[0].union(posts[1]).groupBy("OwnerUserId").agg(F.collect_set(month).alias("months"))
    active = owners.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active_owners"))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_owners"))).over(Window.partitionBy("first"))
    start = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.select(start.alias("cohort_month"), "months_since", "active_owners", (F.col("active_owners") / cohort).alias("retention"))


# ------------------------------------------------- reference SQL (DuckDB)

# The lenient casts, for text without signs, exponents or partial dates.
_POSTS_CTE = """
raw AS (
  SELECT 'q' AS kind, Id, Id AS question, OwnerUserId AS o, CreationDate AS c, ClosedDate AS x FROM questions
  UNION ALL SELECT 'a', Id, ParentId, OwnerUserId, CreationDate, NULL FROM answers),
posts AS (
  SELECT kind, Id, question, TRY_CAST(regexp_extract(o, '^\\s*([0-9]+)(\\.[0-9]*)?\\s*$', 1) AS INTEGER) AS owner,
         TRY_CAST(regexp_extract(c, '^\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(\\s*$|[T ].*)', 1) AS DATE) AS created,
         TRY_CAST(regexp_extract(x, '^\\s*([0-9]{4}-[0-9]{2}-[0-9]{2})(\\s*$|[T ].*)', 1) AS DATE) AS closed
  FROM raw)"""

QUESTION_BACKLOG_PER_DAY_SQL = f"""
WITH {_POSTS_CTE},
q AS (SELECT question, min(created) FILTER (kind = 'q') AS asked, least(min(closed), min(created) FILTER (kind = 'a' AND Id IS NOT NULL)) AS settled
      FROM posts WHERE question IS NOT NULL GROUP BY question),
known AS (SELECT asked, greatest(asked, settled) AS settled, settled IS NOT NULL AS done FROM q WHERE asked IS NOT NULL),
days AS (SELECT asked AS day FROM known UNION SELECT settled FROM known WHERE done)
SELECT day, (SELECT count(*) FROM known WHERE asked = day), (SELECT count(*) FROM known WHERE done AND settled = day),
       (SELECT count(*) FROM known WHERE asked <= day AND NOT (done AND settled <= day))
FROM days
"""

CONTRIBUTOR_RETENTION_SQL = f"""
WITH {_POSTS_CTE},
active AS (SELECT DISTINCT owner, date_trunc('month', created) AS month FROM posts WHERE owner IS NOT NULL AND created IS NOT NULL),
cohorts AS (SELECT owner, min(month) AS first FROM active GROUP BY owner),
sizes AS (SELECT first, count(*) AS n FROM cohorts GROUP BY first)
SELECT CAST(first AS DATE) AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       count(*) AS active_owners, count(*) / any_value(n) AS retention
FROM active JOIN cohorts USING (owner) JOIN sizes USING (first) GROUP BY 1, 2
"""
