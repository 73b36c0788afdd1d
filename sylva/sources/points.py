"""Labelled points and comma-separated numeric lines.

Three text encodings of labelled rows are read here, all as column
expressions so bad lines are counted or quarantined instead of failing a
job:

* labelled points in three forms: ``(y,[x1,...,xn])``, the sparse
  ``(y,(n,[i,...],[v,...]))`` with zero-based indices, and ``y,x1 x2 ... xn``;
* comma-separated numbers with the label first or last;
* id-first lines for scoring, whose 64-bit id is kept exactly.

Delimited lines are split on commas, one trailing empty field is dropped
and spaces around fields are allowed.  Statuses, first match wins:
``empty`` (only spaces), ``header`` (first field ``id``, keyed files
only), ``bad_number`` (a field is not a number, or the id not a 64-bit
integer), ``wrong_width`` (another field count), else ``valid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.numbers import NUMBER, NUMBER_RE, to_long

_INT = r"[0-9]+"
# Repetitions are possessive: they never backtrack, so long lines need no stack.
_LIST = f"(?:{NUMBER}(?:,{NUMBER})*+)?"
DENSE_RE = rf"^\(({NUMBER}),\[({_LIST})\]\)$"
SPARSE_RE = rf"^\(({NUMBER}),\(({_INT}),\[((?:{_INT}(?:,{_INT})*+)?)\],\[({_LIST})\]\)\)$"
SPACED_RE = rf"^({NUMBER}),({NUMBER}(?: +{NUMBER})*+)$"

#: The most numbers that a Spark array in a row can hold; larger sparse points are invalid.
MAX_SIZE = 264_000_000


def _numbers(text: Column, sep: str) -> Column:
    return F.when(text == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(text, sep), lambda t: t.try_cast("double"))
    )


def point_form(value: Column) -> Column:
    """``dense``, ``sparse``, ``spaced`` or ``invalid`` for a labelled-point line."""
    text = F.trim(value)
    sparse_ok = text.rlike(SPARSE_RE)
    n = F.regexp_extract(text, SPARSE_RE, 2).try_cast("int")
    idx = F.when(
        F.regexp_extract(text, SPARSE_RE, 3) == "", F.array().cast("array<int>")
    ).otherwise(F.transform(F.split(F.regexp_extract(text, SPARSE_RE, 3), ","), lambda t: t.try_cast("int")))
    vals = F.regexp_extract(text, SPARSE_RE, 4)
    n_vals = F.when(vals == "", 0).otherwise(F.size(F.split(vals, ",")))
    sparse_valid = (
        sparse_ok
        & (n <= MAX_SIZE)
        & (F.size(idx) == n_vals)
        & F.forall(idx, lambda i: i.isNotNull() & (i < n))
        & ~F.exists(
            F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
            lambda k: (F.size(idx) > 1) & (F.element_at(idx, k + 1) <= F.element_at(idx, k)),
        )
    )
    return (
        F.when(value.isNull(), "invalid")
        .when(text.rlike(DENSE_RE), "dense")
        .when(sparse_valid, "sparse")
        .when(text.rlike(SPACED_RE), "spaced")
        .otherwise("invalid")
    )


def parse_points(lines: DataFrame):
    """Parse labelled-point lines.

    Returns ``(rows, rejected)``: rows hold ``label, features`` (dense, in
    slot order) plus the trimmed text in ``_text`` and the number of features
    in ``_width``, which is known without filling out sparse points; rejected
    holds the original ``value`` of every line that matches none of the forms.
    """
    tagged = lines.withColumn("_form", point_form(F.col("value"))).withColumn(
        "_text", F.trim(F.col("value"))
    )
    rejected = tagged.filter(F.col("_form") == "invalid").select("value")
    t = F.col("_text")
    sparse_n = F.regexp_extract(t, SPARSE_RE, 2).try_cast("int")
    sparse_idx = F.when(
        F.regexp_extract(t, SPARSE_RE, 3) == "", F.array().cast("array<int>")
    ).otherwise(F.transform(F.split(F.regexp_extract(t, SPARSE_RE, 3), ","), lambda x: x.try_cast("int")))
    sparse_vals = _numbers(F.regexp_extract(t, SPARSE_RE, 4), ",")
    # Each value follows the zeros since the one before; the last zeros fill the point.
    before = F.concat(F.array(F.lit(-1)), sparse_idx)
    pairs = F.arrays_zip(sparse_idx.alias("i"), before.alias("before"), sparse_vals.alias("v"))

    def zeros(start: Column, end: Column) -> Column:
        # Bounded, as an expression may be evaluated before the filter on the form.
        return F.array_repeat(F.lit(0.0), F.least(end - start - 1, F.lit(MAX_SIZE)))

    sparse_features = F.flatten(F.transform(
        pairs,
        lambda p: F.when(p["i"].isNull(), zeros(p["before"], sparse_n)).otherwise(
            F.concat(zeros(p["before"], p["i"]), F.array(p["v"]))
        ),
    ))
    form = F.col("_form")
    label = (
        F.when(form == "dense", F.regexp_extract(t, DENSE_RE, 1))
        .when(form == "sparse", F.regexp_extract(t, SPARSE_RE, 1))
        .otherwise(F.regexp_extract(t, SPACED_RE, 1))
        .try_cast("double")
    )
    features = (
        F.when(form == "dense", _numbers(F.regexp_extract(t, DENSE_RE, 2), ","))
        .when(form == "sparse", sparse_features)
        .otherwise(_numbers(F.regexp_extract(t, SPACED_RE, 2), " +"))
    )
    width = F.when(form == "sparse", sparse_n).otherwise(F.size(features))
    rows = tagged.filter(form != "invalid").select(
        label.alias("label"), features.alias("features"), "_text", width.alias("_width")
    )
    return rows, rejected


def _fields(value: Column) -> Column:
    """Comma-separated fields, trimmed, with one trailing empty field dropped."""
    raw = F.transform(F.split(value, ","), lambda f: F.trim(f))
    n = F.size(raw)
    return F.when(
        (n > 1) & (F.element_at(raw, -1) == ""), F.slice(raw, 1, F.greatest(n - 1, F.lit(1)))
    ).otherwise(raw)


def delimited_status(value: Column, n_fields: int | None, keyed: bool = False) -> Column:
    """Status of a comma-separated numeric line (see module docstring)."""
    fields = _fields(value)
    if keyed:
        head = fields[0]
        rest = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(1)))
        bad = to_long(head).isNull() | (
            (F.size(fields) > 1) & ~F.forall(rest, lambda f: f.rlike(NUMBER_RE))
        )
    else:
        bad = ~F.forall(fields, lambda f: f.rlike(NUMBER_RE))
    status = F.when(F.trim(value) == "", "empty")
    if keyed:
        status = status.when(fields[0] == "id", "header")
    status = status.when(bad, "bad_number")
    if n_fields is not None:
        status = status.when(F.size(fields) != n_fields, "wrong_width")
    return status.otherwise("valid")


def parse_delimited(
    lines: DataFrame, n_fields: int | None, label: str = "first", keyed: bool = False
):
    """Parse comma-separated numeric lines.

    ``label`` is ``"first"`` or ``"last"`` for labelled lines; with
    ``keyed=True`` the first field is an exact 64-bit id and the rest are
    features.  Returns ``(rows, rejected)`` where rejected holds
    ``value, status`` of every line that is not valid (header lines of
    keyed files included).
    """
    tagged = lines.withColumn("status", delimited_status(F.col("value"), n_fields, keyed))
    rejected = tagged.filter(F.col("status") != "valid").select("value", "status")
    fields = _fields(F.col("value"))
    n = F.size(fields)
    valid = tagged.filter(F.col("status") == "valid")
    text = F.trim(F.col("value")).alias("_text")
    if keyed:
        rows = valid.select(
            fields[0].try_cast("bigint").alias("id"),
            F.transform(F.slice(fields, 2, n - 1), lambda f: f.try_cast("double")).alias("features"),
            text,
        )
    elif label == "first":
        rows = valid.select(
            fields[0].try_cast("double").alias("label"),
            F.transform(F.slice(fields, 2, F.greatest(n - 1, F.lit(0))), lambda f: f.try_cast("double")).alias(
                "features"
            ),
            text,
        )
    else:
        rows = valid.select(
            F.element_at(fields, -1).try_cast("double").alias("label"),
            F.transform(F.slice(fields, 1, F.greatest(n - 1, F.lit(0))), lambda f: f.try_cast("double")).alias(
                "features"
            ),
            text,
        )
    return rows, rejected
