"""Q&A reports over the question and answer posts.

Transforms take the raw ``questions`` and ``answers`` DataFrames; the
functions named after a report take ``(spark, tables_dir)`` and read the
tables themselves.  Counting rules shared by all reports:

* Nothing is deduplicated unless a report says so: a question id present
  *m* times with *n* answers counts *m x n*.
* An answer counts only with a non-null ``Id`` and ``ParentId``; unanswered
  questions and orphan answers are absent rather than reported as zero.
* Owner ids and dates are normalised with the lenient casts of
  :mod:`tableflow.functions.casts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.functions.calendar import weekday_name
from tableflow.functions.casts import is_na, lenient_date, lenient_int
from tableflow.operators.approx import approx_distinct, heavy_hitters, quantiles
from tableflow.operators.relational import child_counts, parent_child_join, salted_join, top_n
from tableflow.sources.tables import read_table

# ---------------------------------------------------------------- normalise


def normalise_questions(questions: DataFrame) -> DataFrame:
    """Owner id to int, creation and closing dates to date; column order kept."""
    return questions.withColumns(
        {
            "OwnerUserId": lenient_int("OwnerUserId"),
            "CreationDate": lenient_date("CreationDate"),
            "ClosedDate": lenient_date("ClosedDate"),
        }
    )


def normalise_answers(answers: DataFrame) -> DataFrame:
    """Owner id to int and creation date to date; column order kept."""
    return answers.withColumns({"OwnerUserId": lenient_int("OwnerUserId"), "CreationDate": lenient_date("CreationDate")})


def questions_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions with owner id as int and both dates as date; rows and order kept."""
    return normalise_questions(read_table(spark, tables_dir, "questions"))


def answers_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers with owner id as int and creation date as date; rows and order kept."""
    return normalise_answers(read_table(spark, tables_dir, "answers"))


# ----------------------------------------------------- answers per question


def count_answers_per_question(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers per answered question: ``Id``, ``number_of_answers``.

    ``number_of_answers`` = (question rows with the Id) x (answer rows with a
    non-null Id and that ParentId).  Aggregates below the join, so a question
    that draws a large share of all answers never lands in one task.
    """
    return child_counts(questions, answers, "Id", "ParentId", child_id="Id", alias="number_of_answers")


def _qa(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "answers")


def answers_per_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: Id and number_of_answers per answered question, nothing deduplicated."""
    return count_answers_per_question(*_qa(spark, tables_dir))


def answers_per_question_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 answer counts with the smallest Id, in Id order."""
    return top_n(answers_per_question(spark, tables_dir), 20, [F.col("Id").asc()])


def top_answered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most answered questions, ties to the smaller Id, ranked 1..20."""
    counts = answers_per_question(spark, tables_dir)
    return top_n(counts, 20, [F.col("number_of_answers").desc(), F.col("Id").asc()], rank_col="rank")


def answers_per_question_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile and maximum of the answer counts."""
    return quantiles(answers_per_question(spark, tables_dir), "number_of_answers", [0.5, 0.9, 0.99, 1.0])


def heavy_hitter_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent ids holding at least 1% of answers (non-null Id and ParentId)."""
    answers = read_table(spark, tables_dir, "answers").filter(F.col("Id").isNotNull())
    return heavy_hitters(answers, "ParentId", 0.01, alias="answers")


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct question ids that no answer with a non-null Id refers to."""
    questions, answers = _qa(spark, tables_dir)
    ids = questions.select("Id").filter(F.col("Id").isNotNull()).distinct()
    # Distinct references first: the partial aggregate collapses a hot parent.
    refs = answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull()).select(F.col("ParentId").alias("Id")).distinct()
    return ids.join(refs, "Id", "left_anti")


def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows whose non-null ParentId matches no question Id.

    Every answer row is kept or dropped individually, so a hot parent's rows
    are spread over many tasks by a salted anti join.
    """
    questions, answers = _qa(spark, tables_dir)
    ids = questions.select(F.col("Id").alias("_qid")).filter(F.col("_qid").isNotNull()).distinct()
    kids = answers.filter(F.col("ParentId").isNotNull()).select("Id", "ParentId", "CreationDate")
    return salted_join(kids, ids, "ParentId", "_qid", "left_anti")


def distinct_answers_per_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct answer ids per existing question, immune to repeated rows.

    Deduplicates on (ParentId, Id) first - a shuffle on both columns that a
    hot ParentId cannot skew - then counts per ParentId with partial
    aggregation, instead of a single-key distinct count.
    """
    questions, answers = _qa(spark, tables_dir)
    pairs = answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull()).select("ParentId", "Id").distinct()
    counts = pairs.groupBy(F.col("ParentId").alias("Id")).agg(F.count(F.lit(1)).alias("answers"))
    ids = questions.select("Id").filter(F.col("Id").isNotNull())
    return counts.join(ids, "Id", "left_semi")


def question_answer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (question row, answer row) pair: question title beside the answer."""
    questions, answers = _qa(spark, tables_dir)
    q = questions.select("Id", "Title")
    a = answers.select(
        F.col("Id").alias("answer_id"),
        F.col("ParentId"),
        F.col("OwnerUserId").alias("answer_owner"),
        F.col("CreationDate").alias("answer_created"),
    )
    pairs = parent_child_join(q, a, "Id", "ParentId", child_id="answer_id")
    return pairs.select("Id", "Title", "answer_id", "answer_owner", "answer_created")


def duplicate_question_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question ids loaded more than once: copies and distinct versions.

    Ids with repeats are found with a cheap per-id count first; only their
    rows are then compared in full (all seven columns, null equal to null).
    """
    questions = read_table(spark, tables_dir, "questions").filter(F.col("Id").isNotNull())
    repeated = questions.groupBy("Id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    rows = questions.join(repeated.select("Id"), "Id", "left_semi")
    versions = rows.groupBy(*questions.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("Id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(per_id, "Id").select("Id", "copies", "versions")


# ------------------------------------------------------------ daily counts


def answers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows per normalised creation date (rows without a date left out)."""
    day = lenient_date("CreationDate")
    return (
        read_table(spark, tables_dir, "answers")
        .select(day.alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("answers"))
    )


def questions_closed_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question rows per normalised closing date (open questions, marked NA, left out)."""
    day = lenient_date("ClosedDate")
    return (
        read_table(spark, tables_dir, "questions")
        .select(day.alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("closed"))
    )


def questions_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question rows per weekday name of the normalised creation date."""
    created = lenient_date("CreationDate")
    return (
        read_table(spark, tables_dir, "questions")
        .select(created.alias("_d"))
        .filter(F.col("_d").isNotNull())
        .groupBy(weekday_name("_d").alias("day"))
        .agg(F.count(F.lit(1)).alias("questions"))
    )


# ---------------------------------------------------------------- owners


def questions_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question rows per normalised owner id (null owners left out)."""
    owner = lenient_int("OwnerUserId")
    return (
        read_table(spark, tables_dir, "questions")
        .select(owner.alias("OwnerUserId"))
        .filter(F.col("OwnerUserId").isNotNull())
        .groupBy("OwnerUserId")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def answers_per_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers written and distinct (non-null) parents answered per owner.

    The distinct count is done as a de-duplication on (owner, parent) and a
    count, so a prolific owner does not concentrate a distinct set in one task.
    """
    answers = read_table(spark, tables_dir, "answers").select(lenient_int("OwnerUserId").alias("OwnerUserId"), "ParentId")
    answers = answers.filter(F.col("OwnerUserId").isNotNull())
    written = answers.groupBy("OwnerUserId").agg(F.count(F.lit(1)).alias("answers"))
    parents = (
        answers.filter(F.col("ParentId").isNotNull())
        .select("OwnerUserId", "ParentId")
        .distinct()
        .groupBy("OwnerUserId")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    return written.join(parents, "OwnerUserId", "left").select(
        "OwnerUserId", "answers", F.coalesce(F.col("questions"), F.lit(0)).cast("bigint").alias("questions")
    )


def owner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions asked and answers written per owner, either side included.

    One union and one grouped aggregate with conditional counts: no join.
    """
    questions, answers = _qa(spark, tables_dir)
    both = questions.select(lenient_int("OwnerUserId").alias("OwnerUserId"), F.lit(1).alias("_q")).unionByName(
        answers.select(lenient_int("OwnerUserId").alias("OwnerUserId"), F.lit(0).alias("_q"))
    )
    return (
        both.filter(F.col("OwnerUserId").isNotNull())
        .groupBy("OwnerUserId")
        .agg(
            F.sum("_q").cast("bigint").alias("questions"),
            F.sum(1 - F.col("_q")).cast("bigint").alias("answers"),
        )
    )


def approx_distinct_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct normalised owner ids across questions and answers."""
    questions, answers = _qa(spark, tables_dir)
    owners = questions.select(lenient_int("OwnerUserId").alias("owner")).unionByName(
        answers.select(lenient_int("OwnerUserId").alias("owner"))
    )
    return approx_distinct(owners, "owner", "owners", error=0.02)


def answer_scores_per_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows, mean and best answer score per existing question.

    Answers need a non-null Id and a ParentId that is a question Id; each
    answer row counts once however often its question is repeated.  The
    per-parent aggregate is partial, so a hot question is cheap; the join
    is between two per-Id tables.
    """
    questions, answers = _qa(spark, tables_dir)
    per_parent = (
        answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("Id"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.avg("Score").alias("mean_score"),
            F.max("Score").alias("best_score"),
        )
    )
    ids = questions.select("Id").filter(F.col("Id").isNotNull())
    return per_parent.join(ids, "Id", "left_semi")


# ---------------------------------------------------------- answer timing


def _question_dates(questions: DataFrame) -> DataFrame:
    """Earliest normalised creation date per question Id (one row per Id)."""
    return (
        questions.filter(F.col("Id").isNotNull())
        .groupBy("Id")
        .agg(F.min(lenient_date("CreationDate")).alias("asked"))
        .filter(F.col("asked").isNotNull())
    )


def first_answer_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a question's creation to its first answer.

    One row per question Id with at least one answer (non-null Id) whose
    creation date normalises: ``asked`` is the earliest normalised creation
    date of the question's rows, ``first_answer`` the earliest of its
    answers, ``days`` the difference (negative when an answer is stamped
    before its question).  Both sides are reduced to one row per Id before
    the join, so a hot question costs nothing extra.
    """
    questions, answers = _qa(spark, tables_dir)
    firsts = (
        answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("Id"))
        .agg(F.min(lenient_date("CreationDate")).alias("first_answer"))
        .filter(F.col("first_answer").isNotNull())
    )
    joined = _question_dates(questions).join(firsts, "Id")
    return joined.select("Id", "asked", "first_answer", F.datediff("first_answer", "asked").alias("days"))


def answers_before_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose normalised creation date precedes their question's.

    One row per answer row (repeats kept, non-null Id and ParentId) whose
    date is earlier than the question's earliest normalised creation date.
    The question side is one row per Id; the answer side keeps every row, so
    a hot question's answers are spread by a salted join.
    """
    questions, answers = _qa(spark, tables_dir)
    rows = answers.filter(F.col("Id").isNotNull() & F.col("ParentId").isNotNull()).select(
        "Id", "ParentId", lenient_date("CreationDate").alias("answered")
    )
    asked = _question_dates(questions).select(F.col("Id").alias("_qid"), "asked")
    joined = salted_join(rows, asked, "ParentId", "_qid", "inner")
    return joined.filter(F.col("answered") < F.col("asked")).select("Id", "ParentId", "answered", "asked")


# ------------------------------------------------------------ data quality


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loosely typed column: rows, nulls, 'NA' markers and failed casts.

    One pass per table; each column contributes four conditional counts.
    """
    checks = {
        "questions": [("OwnerUserId", lenient_int), ("CreationDate", lenient_date), ("ClosedDate", lenient_date)],
        "answers": [("OwnerUserId", lenient_int), ("CreationDate", lenient_date)],
    }
    reports = []
    for table, columns in checks.items():
        df = read_table(spark, tables_dir, table)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for name, cast in columns:
            raw = F.col(name)
            aggs += [
                F.count_if(raw.isNull()).alias(f"{name}__null"),
                F.count_if(raw.isNotNull() & is_na(raw)).alias(f"{name}__na"),
                F.count_if(raw.isNotNull() & ~is_na(raw) & cast(raw).isNull()).alias(f"{name}__failed"),
            ]
        summary = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col("rows"),
                F.col(f"{name}__null").alias("raw_null"),
                F.col(f"{name}__na").alias("na"),
                F.col(f"{name}__failed").alias("failed"),
            )
            for name, _ in columns
        ]
        reports.append(summary.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def sample_questions(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20231101) -> DataFrame:
    """Each raw question row kept independently with probability ``fraction``."""
    return read_table(spark, tables_dir, "questions").sample(withReplacement=False, fraction=fraction, seed=seed)


# ------------------------------------------------- reference SQL (DuckDB)
# Each constant states a report's result in DuckDB SQL over views named after
# the tables; tests compare the Spark result with it.

# DuckDB form of lenient_int and lenient_date ({x} is the column).
_NUMBER_RE = r"^[ \t\r\n]*([+-]?)([0-9]*)(\.[0-9]*)?[ \t\r\n]*$"
_DATE_RE = r"^[ \t\r\n]*([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?([ \t\r\n]*$|[T ])"
_SQL_INT = (
    "(CASE WHEN regexp_matches({x}, '" + _NUMBER_RE + "') "
    "AND (regexp_extract({x}, '" + _NUMBER_RE + "', 2) <> '' OR regexp_extract({x}, '" + _NUMBER_RE + "', 3) <> '') "
    "THEN TRY_CAST(regexp_extract({x}, '" + _NUMBER_RE + "', 1) || "
    "CASE WHEN regexp_extract({x}, '" + _NUMBER_RE + "', 2) = '' THEN '0' "
    "ELSE regexp_extract({x}, '" + _NUMBER_RE + "', 2) END AS INTEGER) END)"
)
_SQL_DATE = (
    "(CASE WHEN regexp_matches({x}, '" + _DATE_RE + "') "
    "THEN TRY_CAST(regexp_extract({x}, '" + _DATE_RE + "', 1) || '-' || "
    "lpad(coalesce(nullif(regexp_extract({x}, '" + _DATE_RE + "', 3), ''), '1'), 2, '0') || '-' || "
    "lpad(coalesce(nullif(regexp_extract({x}, '" + _DATE_RE + "', 5), ''), '1'), 2, '0') AS DATE) END)"
)


def sql_int(column: str) -> str:
    """DuckDB expression equal to :func:`lenient_int` of ``column``."""
    return _SQL_INT.replace("{x}", column)


def sql_date(column: str) -> str:
    """DuckDB expression equal to :func:`lenient_date` of ``column``."""
    return _SQL_DATE.replace("{x}", column)


ANSWERS_PER_QUESTION_SQL = """
WITH q AS (SELECT Id, count(*) AS m FROM questions WHERE Id IS NOT NULL GROUP BY Id),
     a AS (SELECT ParentId, count(*) AS n FROM answers WHERE Id IS NOT NULL AND ParentId IS NOT NULL GROUP BY ParentId)
SELECT q.Id AS Id, CAST(m * n AS BIGINT) AS number_of_answers FROM q JOIN a ON q.Id = a.ParentId
"""

ANSWERS_PER_QUESTION_PREVIEW_SQL = f"""
SELECT * FROM ({ANSWERS_PER_QUESTION_SQL}) ORDER BY Id LIMIT 20
"""

TOP_ANSWERED_QUESTIONS_SQL = f"""
SELECT Id, number_of_answers, CAST(row_number() OVER (ORDER BY number_of_answers DESC, Id) AS INTEGER) AS rank
FROM ({ANSWERS_PER_QUESTION_SQL}) ORDER BY number_of_answers DESC, Id LIMIT 20
"""

HEAVY_HITTER_QUESTIONS_SQL = """
WITH a AS (SELECT ParentId FROM answers WHERE Id IS NOT NULL AND ParentId IS NOT NULL)
SELECT ParentId, CAST(count(*) AS DOUBLE) AS answers FROM a GROUP BY ParentId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM a)
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT Id FROM questions WHERE Id IS NOT NULL
AND Id NOT IN (SELECT ParentId FROM answers WHERE Id IS NOT NULL AND ParentId IS NOT NULL)
"""

ORPHAN_ANSWERS_SQL = """
SELECT Id, ParentId, CreationDate FROM answers
WHERE ParentId IS NOT NULL AND ParentId NOT IN (SELECT Id FROM questions WHERE Id IS NOT NULL)
"""

DISTINCT_ANSWERS_PER_QUESTION_SQL = """
SELECT ParentId AS Id, count(DISTINCT Id) AS answers FROM answers
WHERE Id IS NOT NULL AND ParentId IN (SELECT Id FROM questions WHERE Id IS NOT NULL)
GROUP BY ParentId
"""

QUESTION_ANSWER_JOIN_SQL = """
SELECT q.Id AS Id, q.Title AS Title, a.Id AS answer_id, a.OwnerUserId AS answer_owner, a.CreationDate AS answer_created
FROM questions q JOIN answers a ON a.ParentId = q.Id WHERE q.Id IS NOT NULL AND a.Id IS NOT NULL
"""

DUPLICATE_QUESTION_IDS_SQL = """
SELECT Id, count(*) AS copies,
       count(DISTINCT (Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body)) AS versions
FROM questions WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2
"""

QUESTIONS_NORMALISE_SQL = f"""
SELECT Id, {sql_int('OwnerUserId')} AS OwnerUserId, {sql_date('CreationDate')} AS CreationDate,
       {sql_date('ClosedDate')} AS ClosedDate, Score, Title, Body
FROM questions
"""

ANSWERS_NORMALISE_SQL = f"""
SELECT Id, {sql_int('OwnerUserId')} AS OwnerUserId, {sql_date('CreationDate')} AS CreationDate, ParentId, Score, Body
FROM answers
"""

CAST_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS raw_null,
       count(*) FILTER (WHERE trim({column}, ' ' || chr(9) || chr(10) || chr(13)) = 'NA') AS na,
       count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}, ' ' || chr(9) || chr(10) || chr(13)) <> 'NA' AND {conv} IS NULL) AS failed
FROM {table}"""
    for table, column, conv in [
        ("questions", "OwnerUserId", sql_int("OwnerUserId")),
        ("questions", "CreationDate", sql_date("CreationDate")),
        ("questions", "ClosedDate", sql_date("ClosedDate")),
        ("answers", "OwnerUserId", sql_int("OwnerUserId")),
        ("answers", "CreationDate", sql_date("CreationDate")),
    ]
)

ANSWERS_PER_DAY_SQL = f"""
SELECT {sql_date('CreationDate')} AS day, count(*) AS answers FROM answers
WHERE {sql_date('CreationDate')} IS NOT NULL GROUP BY 1
"""

QUESTIONS_CLOSED_PER_DAY_SQL = f"""
SELECT {sql_date('ClosedDate')} AS day, count(*) AS closed FROM questions
WHERE {sql_date('ClosedDate')} IS NOT NULL GROUP BY 1
"""

QUESTIONS_PER_WEEKDAY_SQL = f"""
SELECT lower(dayname({sql_date('CreationDate')})) AS day, count(*) AS questions FROM questions
WHERE {sql_date('CreationDate')} IS NOT NULL GROUP BY 1
"""

QUESTIONS_PER_OWNER_SQL = f"""
SELECT {sql_int('OwnerUserId')} AS OwnerUserId, count(*) AS questions FROM questions
WHERE {sql_int('OwnerUserId')} IS NOT NULL GROUP BY 1
"""

ANSWERS_PER_OWNER_SQL = f"""
SELECT {sql_int('OwnerUserId')} AS OwnerUserId, count(*) AS answers, count(DISTINCT ParentId) AS questions
FROM answers WHERE {sql_int('OwnerUserId')} IS NOT NULL GROUP BY 1
"""

OWNER_ACTIVITY_SQL = f"""
WITH o AS (
  SELECT {sql_int('OwnerUserId')} AS owner, 1 AS q FROM questions
  UNION ALL SELECT {sql_int('OwnerUserId')} AS owner, 0 AS q FROM answers)
SELECT owner AS OwnerUserId, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(1 - q) AS BIGINT) AS answers
FROM o WHERE owner IS NOT NULL GROUP BY owner
"""

FIRST_ANSWER_DELAY_SQL = f"""
WITH q AS (SELECT Id, min({sql_date('CreationDate')}) AS asked FROM questions WHERE Id IS NOT NULL GROUP BY Id),
     a AS (SELECT ParentId, min({sql_date('CreationDate')}) AS first_answer FROM answers
           WHERE Id IS NOT NULL AND ParentId IS NOT NULL GROUP BY ParentId)
SELECT q.Id AS Id, asked, first_answer, CAST(datediff('day', asked, first_answer) AS INTEGER) AS days
FROM q JOIN a ON q.Id = a.ParentId WHERE asked IS NOT NULL AND first_answer IS NOT NULL
"""

ANSWERS_BEFORE_QUESTION_SQL = f"""
WITH q AS (SELECT Id, min({sql_date('CreationDate')}) AS asked FROM questions WHERE Id IS NOT NULL GROUP BY Id)
SELECT a.Id AS Id, a.ParentId AS ParentId, {sql_date('a.CreationDate')} AS answered, q.asked AS asked
FROM answers a JOIN q ON a.ParentId = q.Id
WHERE a.Id IS NOT NULL AND q.asked IS NOT NULL AND {sql_date('a.CreationDate')} < q.asked
"""

ANSWER_SCORES_PER_QUESTION_SQL = """
SELECT ParentId AS Id, count(*) AS answers, avg(Score) AS mean_score, max(Score) AS best_score
FROM answers WHERE Id IS NOT NULL AND ParentId IN (SELECT Id FROM questions WHERE Id IS NOT NULL)
GROUP BY ParentId
"""
