"""Allow or block pages by their URL: listed rules first, then a classifier.

The classifier is a sum of small decision trees, each fitted to what the ones
before it got wrong. It sees only how a URL is written: length, path depth,
share of digits, character entropy, parameters, and how often hosts of the
same ending were blocked. All of it is DataFrame expressions. Rows that look
the same to the trees are counted together first, and each split is chosen
from sums by feature and interval.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.session import materialize

_ENDINGS = 4096  # groups of host endings, by hash
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = {
    "length": "length(url)",
    "depth": "size(filter(split(path, '/'), part -> part <> ''))",
    "digits": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": "ln(greatest(size(chars), 1)) - aggregate(runs, 0d, (sum, n) -> sum + n * ln(n)) / greatest(size(chars), 1)",
    "parameters": "if(contains(url, '?'), 1 + regexp_count(substring_index(url, '?', -1), '&'), 0)",
    "domain_blocked": "domain_blocked",
    "name_blocked": "name_blocked",
}
_SPREAD = 1.0  # added to the weight of every leaf


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    after = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    return (F.translate(F.regexp_extract(after, "^[^/?#]*", 0), _CAPITALS, _SMALL),
            F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` (host and path, like ``example.org/en/``) that
    fits: its host is that of the URL or above it, its path begins the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, rule).otherwise(found)
    return found


def _with_characters(urls: DataFrame) -> DataFrame:
    """Adds sorted ``chars`` and the lengths of the ``runs`` of equal ones."""
    return urls.withColumn("chars", F.expr("array_sort(filter(split(url, ''), c -> c <> ''))")).withColumn(
        "starts", F.expr("filter(transform(chars, (c, i) -> if(i > 0 and c = get(chars, i - 1), -1, i)), i -> i >= 0)")
    ).withColumn("runs", F.expr("transform(starts, (s, i) -> coalesce(get(starts, i + 1), size(chars)) - s)"))


def _ending(labels: int) -> Column:
    return F.pmod(F.xxhash64(F.substring_index("host", ".", -labels)), F.lit(_ENDINGS))


def _with_endings(urls: DataFrame, labelled: DataFrame, usual: float) -> DataFrame:
    """Adds the share of blocked URLs among the labelled ones whose host ends
    in the same one (``domain_blocked``) or two labels (``name_blocked``),
    ``usual`` where there are few or none."""
    for labels, name in ((1, "domain_blocked"), (2, "name_blocked")):
        shares = labelled.groupBy(_ending(labels).alias("ending")).agg(
            ((F.count_if("blocked") + 2 * usual) / (F.count("*") + 2)).alias(name))
        # At most one row for each of the hashed endings.
        urls = urls.withColumn("ending", _ending(labels)).join(F.broadcast(shares), "ending", "left").drop("ending").fillna(
            usual, [name])
    return urls


class BoostedTrees:
    """Trees over features cut into intervals; ``score`` is above 0 for rows
    that are more likely blocked than not."""

    def __init__(self, thresholds: dict[str, list[float]], start: float):
        self.thresholds, self.start = thresholds, start
        self.leaves: list[list[tuple[str, float]]] = []

    def intervals(self) -> dict[str, Column]:
        return {name: F.expr("0" + "".join(f" + int({name} > {value!r}d)" for value in values))
                for name, values in self.thresholds.items()}

    def score(self) -> Column:
        trees = ["case " + " ".join(f"when {rule} then {value!r}d" for rule, value in leaves) + " end" for leaves in self.leaves]
        return F.expr(" + ".join([f"{self.start!r}d", *trees]))

    def grow(self, cells: DataFrame, levels: int, rate: float) -> bool:
        """Add a tree; false if no split is worth it. ``cells`` holds intervals,
        number of rows ``n`` and of blocked ones among them."""
        chance = 1 / (1 + F.exp(-self.score()))
        wrong = cells.withColumn("off", F.col("blocked") - F.col("n") * chance).withColumn(
            "weight", F.col("n") * chance * (1 - chance))
        leaves, grown = [("true", 0.0)], False
        for _ in range(levels):
            at = F.expr("case " + " ".join(f"when {rule} then {i}" for i, (rule, _) in enumerate(leaves)) + " end")
            each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("upto")) for name in self.thresholds]))
            sums = wrong.select(at.alias("leaf"), "off", "weight", each.alias("one")).groupBy("leaf", "one.name", "one.upto").agg(
                F.sum("off").alias("off"), F.sum("weight").alias("weight")).collect()
            after = []
            for i, leaf in enumerate(leaves):
                split = best_split([row[1:] for row in sums if row["leaf"] == i])
                grown = grown or split is not None
                after += [leaf] if split is None else [
                    (f"{leaf[0]} and {split[0]}", rate * split[1]), (f"{leaf[0]} and not {split[0]}", rate * split[2])]
            leaves = after
        if grown:
            self.leaves.append(leaves)
        return grown


def best_split(sums: list[tuple[str, int, float, float]]) -> tuple[str, float, float] | None:
    """Condition and leaf values of the split that gains most, from ``(feature,
    interval, error, weight)``; ``None`` if none gains."""
    def worth(off: float, weight: float) -> float:
        return off * off / (weight + _SPREAD)

    best, found = 1e-6, None
    for name in sorted({row[0] for row in sums}):
        rows = sorted(row[1:] for row in sums if row[0] == name)
        off, weight = sum(row[1] for row in rows), sum(row[2] for row in rows)
        left_off = left_weight = 0.0
        for upto, some_off, some_weight in rows[:-1]:
            left_off, left_weight = left_off + some_off, left_weight + some_weight
            right_off, right_weight = off - left_off, weight - left_weight
            gain = round(worth(left_off, left_weight) + worth(right_off, right_weight) - worth(off, weight), 6)
            if gain > best:
                best = gain
                found = f"{name} <= {upto}", left_off / (left_weight + _SPREAD), right_off / (right_weight + _SPREAD)
    return found


def fit_trees(labelled: DataFrame, trees: int = 20, levels: int = 2, rate: float = 0.3, intervals: int = 16) -> BoostedTrees:
    """Fit to rows of features and ``blocked``; all rows count."""
    shares = [i / intervals for i in range(1, intervals)]
    facts = labelled.agg(F.count("*").alias("n"), F.count_if("blocked").alias("blocked"), *[
        F.percentile_approx(name, shares, F.lit(1000)).alias(name) for name in _FEATURES]).first()
    thresholds = {name: sorted({float(value) for value in facts[name] or ()}) for name in _FEATURES}
    model = BoostedTrees(thresholds, log((facts["blocked"] + 1) / (facts["n"] - facts["blocked"] + 1)))
    if 0 < facts["blocked"] < facts["n"]:
        cells = materialize(labelled.select("blocked", *[value.alias(name) for name, value in model.intervals().items()]).groupBy(
            *_FEATURES).agg(F.count("*").alias("n"), F.count_if("blocked").alias("blocked")), "url_cells")
        for _ in range(trees):
            if not model.grow(cells, levels, rate):
                break
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Give every URL a ``verdict``, ``allow`` or ``block``.

    ``rules`` is a short list of hosts with paths, each with its verdict; the
    longest one that fits a URL decides. The classifier decides about the
    others. It learns from ``labelled`` (``url``, ``blocked``), or where that is
    not given, from the URLs of ``pages`` that the rules decide. If those are
    all of one kind, it gives that verdict, and ``allow`` if there are none.

    Returns per row the id, ``host``, ``path``, the ``rule`` that fits (else
    null) and ``verdict``. A null URL, or one without ``://``, has an empty host
    and path and goes to the classifier; ids may be null or repeat; other
    columns are ignored; an empty table gives no rows.
    """
    def described(rows: DataFrame, *kept: Column) -> DataFrame:
        rows = rows.select(*kept, F.coalesce(F.col(url_col if rows is pages else "url"), F.lit("")).alias("url"))
        host, path = url_parts(F.col("url"))
        return rows.withColumns({"host": host, "path": path})

    found = described(pages, F.col(id_col).alias("id")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    measured = {name: F.expr(value) for name, value in _FEATURES.items() if name != value}
    found = materialize(_with_characters(found).withColumns(measured).select("id", "host", "path", "rule", *measured), "urls")
    if labelled is None:
        known = found.where("rule is not null").withColumn("blocked", F.col("rule").isin(blocking))
    else:
        known = described(labelled, F.col("blocked").cast("boolean").alias("blocked")).where("blocked is not null")
        known = materialize(_with_characters(known).withColumns(measured).select("host", "blocked", *measured), "labelled_urls")
    usual = known.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    model = fit_trees(_with_endings(known, known, usual))
    scored = _with_endings(found, known, usual).withColumns(model.intervals()).withColumn("score", model.score())
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", F.when(F.col("rule").isin(blocking), "block").when(
        F.col("rule").isNotNull(), "allow").when(F.col("score") > 0, "block").otherwise("allow").alias("verdict"))
