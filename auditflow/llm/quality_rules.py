"""Quality rules for documents: fixed limits, then multivariate outliers.

All of it is DataFrame expressions. The statistics of a text are computed in
one pass; the robust estimates run on the small table of statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.session import materialize

_BLANKS = " \t\n\x0b\f\r"
_PART = 3  # words in a window that may repeat


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in
    three-word windows that the text holds twice or more)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    found = docs.withColumns({"_words": _words(text), "_lines": lines, "n_symbols": F.regexp_count(
        text, F.lit(r"[#*$%&|<>]")).cast("long")})
    windows = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    found = found.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(windows, F.lit(1), F.greatest(F.size("_words") - (_PART - 1), F.lit(0)))})
    # Equal windows are neighbours once sorted; their places tell the words.
    found = found.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda value, i: F.struct(value.alias("value"), i.alias("at"))))))
    twice = F.filter("_sorted", lambda one, i: (one["value"] == F.get("_sorted", i + 1)["value"])
                     | ((i > 0) & (one["value"] == F.get("_sorted", i - 1)["value"])))
    found = found.withColumn("_places", F.sort_array(F.transform(twice, lambda one: one["at"])))
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("n"), F.lit(-_PART).alias("last")), lambda sofar, at: F.struct(
        (sofar["n"] + F.least(F.lit(_PART), at - sofar["last"])).alias("n"), at.alias("last")))["n"]
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_sorted", "_places")


# The vector of a document, and the least standard deviation of each entry in
# any group: most good texts share the same value in some, such as no symbols.
_VECTOR = {
    # Symbols in a hundred words, by their order of magnitude.
    "x0": ("ln(1 + 100 * n_symbols / greatest(n_words, 1))", 0.5),
    # Word length; a hundred usual words more steady short texts.
    "x1": ("ln((word_chars + 500) / (n_words + 100))", 0.04),
    "x2": ("n_repeat_words / greatest(n_words, 1)", 0.07),
    "x3": ("ln(1 + n_dup_lines)", 0.6),
}
_SIZE = len(_VECTOR)


def chi_square(x: float, freedom: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return high


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x*`` from ``m*`` by ``inverse``, the
    covariance's inverse row by row."""
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(_SIZE)]
    return sum((off[i] * off[j] * F.get("inverse", F.lit(_SIZE * i + j))
                for i in range(_SIZE) for j in range(_SIZE)), F.lit(0.0))


# Gauss-Jordan elimination in place; "at" runs over the matrix row by row.
_INVERSE = f"""
aggregate(sequence(0, {_SIZE - 1}), covariance, (a, k) -> transform(a, (v, at) -> case
    when at = {_SIZE + 1} * k then 1 / v
    when int(at div {_SIZE}) = k then v / a[{_SIZE + 1} * k]
    when at % {_SIZE} = k then -v / a[{_SIZE + 1} * k]
    else v - a[int({_SIZE} * (at div {_SIZE}) + k)] * a[{_SIZE} * k + at % {_SIZE}] / a[{_SIZE + 1} * k]
end))"""


def robust_estimates(vectors: DataFrame, share: float = 0.5, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant centre and spread of each ``group``.

    Starts from the medians. Each step keeps the ``share`` of a group's rows
    that are nearest to its centre and estimates both again from them, which
    never raises the determinant. ``vectors`` must be a stored table.
    """
    inside = chi_square_quantile(share, _SIZE)
    scale = share / chi_square(inside, _SIZE + 2)
    start = vectors.groupBy("group").agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(_SIZE)])
    floors = [floor for _, floor in _VECTOR.values()]
    current = start.withColumn("inverse", F.array(*[
        F.lit(floors[i] ** -2 if i == j else 0.0) for i in range(_SIZE) for j in range(_SIZE)]))
    for _ in range(steps):
        current = materialize(current, "centres")
        placed = vectors.join(current, "group").select("group", *_VECTOR, _distance().alias("distance"))
        near = placed.groupBy("group").agg(F.percentile_approx("distance", share, F.lit(1000)).alias("limit"))
        moments = placed.join(near, "group").where("distance <= limit").groupBy("group").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(_SIZE)],
            *[F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i in range(_SIZE) for j in range(i + 1)])
        covariance = F.array(*[
            (F.col(f"p{max(i, j)}_{min(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}")) * scale
            + (floors[i] ** 2 if i == j else 0.0) for i in range(_SIZE) for j in range(_SIZE)])
        current = moments.withColumn("covariance", covariance).withColumn("inverse", F.expr(_INVERSE)).select(
            "group", *[f"m{i}" for i in range(_SIZE)], "inverse")
    return materialize(current, "centres")


def _with_vector(found: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """Adds ``base_failed``, ``group`` and the vector."""
    return found.withColumns({
        "base_failed": F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"),
        "group": F.to_json(F.array(F.col(lang_col).cast("string"), F.col(source_col).cast("string"))),
        **{name: F.expr(value) for name, (value, _) in _VECTOR.items()}})


def _judged(found: DataFrame, estimates: DataFrame, tail: float) -> DataFrame:
    """Adds ``kept``. Groups without any estimate have only failed rows."""
    limit = chi_square_quantile(1 - tail, _SIZE)
    return found.join(estimates, "group", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(_distance() <= limit, F.lit(True)))


def _measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    columns = [F.col(id_col), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
               F.col(source_col).alias("source")]
    return materialize(_with_vector(text_statistics(docs.select(*columns)), "lang", "source").drop("text"), "statistics")


def assess(docs: DataFrame, tail: float = 1e-6, id_col: str = "doc_id", text_col: str = "text",
           lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every document.

    A document fails the base rules with fewer than 50 words, or with more
    than half of its words in repeated three-word windows. The others are
    compared with the robust centre of their language and source; those so
    far out that a normal document would be with at most the chance ``tail``
    are rejected. Returns per row the id, the statistics, ``base_failed`` and
    ``kept``. A null text is empty and fails; null languages and sources form
    groups of their own; ids may be null or repeat; other columns are ignored.
    """
    found = _measured(docs, id_col, text_col, lang_col, source_col)
    return _judged(found, robust_estimates(found.where("not base_failed")), tail).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, tail: float = 1e-6, id_col: str = "doc_id", text_col: str = "text",
              lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rows of ``docs`` that ``assess`` keeps, with all their columns.

    The statistics are computed again beside each row, which costs less than
    moving the texts to meet them.
    """
    found = _measured(docs, id_col, text_col, lang_col, source_col)
    estimates = robust_estimates(found.where("not base_failed"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    # A generated column keeps the filter from being moved into the
    # statistics, where they would be evaluated once per word.
    measured = _with_vector(text_statistics(rows), "lang", "source").select("row", F.explode(F.array(F.struct(
        "group", "base_failed", *_VECTOR))).alias("found")).select("row", "found.*")
    return _judged(measured, estimates, tail).where("kept").select("row.*")
