"""Decoding of user API bodies.

A landed body is JSON text of the form ``{"results": [user, ...], "info": ...}``.
Only the first element of ``results`` matters and only six of its paths are
kept.  Bodies can be null, truncated, an HTML error page, an error object or
an empty result list; none of those may fail a job, so decoding classifies
every body instead.

Decoding is JVM-side: one ``from_json`` with a narrow schema, so the parser
skips every field that is not needed.  A second, cheaper look at the text is
taken only for the rare bodies the narrow schema cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The flat user record, in the column order of the users table.
USER_COLUMNS = ("firstname", "lastname", "country", "username", "password", "email")

# Path of each flat column inside the first element of ``results``.
USER_PATHS = {
    "firstname": ("name", "first"),
    "lastname": ("name", "last"),
    "country": ("location", "country"),
    "username": ("login", "username"),
    "password": ("login", "password"),
    "email": ("email",),
}

_CORRUPT = "_corrupt_record"

# ``results`` is kept as a variant, so that only the paths taken from its first
# element matter: later elements and other fields may have any form.
BODY_SCHEMA = f"results variant, {_CORRUPT} string"

# Fallback for bodies whose results do not fit BODY_SCHEMA: only the length.
_RESULTS_ONLY_SCHEMA = "results array<string>"


def json_decode(col: Column | str, schema: str) -> Column:
    """Parse JSON text under ``schema``; malformed text never fails the job.

    Declare a ``_corrupt_record string`` field in ``schema`` to receive the
    text of records that do not parse.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})


def first_result(col: Column | str) -> Column:
    """First element of an array, null when the array is null or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(c, 0)


def text_leaf(leaf: Column) -> Column:
    """The text of a variant leaf that is a JSON string, else null."""
    return F.when(F.schema_of_variant(leaf) == F.lit("STRING"), F.variant_get(leaf, "$", "string"))


def flatten_paths(df: DataFrame, mapping: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` plus one column per nested path (output name -> dotted path).

    Every other field is dropped; a missing or null path gives null.
    """
    return df.select(*keep, *[F.col(path).alias(name) for name, path in mapping.items()])


def decode_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add the decoded view of a JSON body column to ``df``.

    Added columns:

    * ``decodes`` - the body is non-null text holding one JSON object.
    * ``n_results`` - length of ``results`` when it is an array, else null.
    * the six flat user columns, from the first element of ``results``
      (null when the path is missing, null or not a JSON string).
    * ``valid`` - decodes, has a result and all six values are non-null.
    * ``reason`` - null when valid, else ``'undecodable'``, ``'no_result'``
      or the comma-joined names of the null user columns.
    """
    staged = df.withColumn("_parsed", json_decode(body, BODY_SCHEMA))
    p = F.col("_parsed")
    corrupt = p.getField(_CORRUPT).isNotNull()
    # A body the narrow schema rejects may still be an object (for instance
    # ``{"results": "n/a"}``); only then is the text looked at again.
    decodes = (
        F.when(p.isNull(), F.lit(False))
        .when(~corrupt, F.lit(True))
        .otherwise(F.json_object_keys(F.col(body)).isNotNull())
    )
    results = p.getField("results")
    n_results = F.when(~corrupt, F.array_size(F.try_variant_get(results, "$", "array<variant>"))).otherwise(
        F.array_size(F.from_json(F.col(body), _RESULTS_ONLY_SCHEMA).getField("results"))
    )
    fields = {
        name: text_leaf(F.try_variant_get(results, "$[0]." + ".".join(path), "variant")) for name, path in USER_PATHS.items()
    }
    staged = staged.select(
        *df.columns,
        decodes.alias("decodes"),
        F.when(decodes, n_results).cast("int").alias("n_results"),
        *[F.when(decodes, v).alias(k) for k, v in fields.items()],
    )
    has_result = F.coalesce(F.col("n_results") > 0, F.lit(False))
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in USER_COLUMNS])
    all_present = F.lit(True)
    for c in USER_COLUMNS:
        all_present = all_present & F.col(c).isNotNull()
    valid = F.col("decodes") & has_result & all_present
    reason = (
        F.when(~F.col("decodes"), F.lit("undecodable"))
        .when(~has_result, F.lit("no_result"))
        .when(~all_present, missing)
    )
    return staged.withColumn("valid", valid).withColumn("reason", reason)


def body_status(decodes: Column | str = "decodes", n_results: Column | str = "n_results") -> Column:
    """``'undecodable'``, ``'no_result'`` or ``'ok'`` for a decoded body."""
    d = F.col(decodes) if isinstance(decodes, str) else decodes
    n = F.col(n_results) if isinstance(n_results, str) else n_results
    return F.when(~d, F.lit("undecodable")).when(F.coalesce(n > 0, F.lit(False)), F.lit("ok")).otherwise(F.lit("no_result"))
