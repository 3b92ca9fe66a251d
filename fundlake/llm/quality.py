"""Quality rules for documents, with DataFrame functions only.

Fixed limits reject texts that are too short or repeat themselves.  All other
texts are judged against their like: for each language and source, the minimum
covariance determinant method estimates centre and spread of a few transformed
ratios from the three quarters of the documents that lie closest together, so
junk doesn't shape what counts as usual.  The fewer documents a group has, the
more its estimate leans on that of its language, and this one on that of the
whole corpus.  Documents too far away by Mahalanobis distance are rejected.

Each concentration step is one aggregation over numbers; texts are read once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import WORD_PATTERN

WHITE = " \t\n\v\f\r"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 50
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["x0", "x1", "x2", "x3"]
#: Standard deviations below these count as these, so that a rare sign in otherwise uniform texts rejects none.
LEAST_SPREAD = (0.05, 0.55, 0.5, 0.9)
#: The wider estimate counts as so many documents beside a group's own.
WIDER_WEIGHT = 15
#: Estimates up to this size in all go to every task, so that large groups stay spread.
BROADCAST_BYTES = 32 << 20
GROUP_BYTES = 1000
CORE = 0.75
#: How much the covariance of a normal distribution's core falls short, for four features.
CORE_FACTOR = 1.486


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all 0 for a missing text.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words the words in three-word runs found twice or more.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    read = docs.withColumns({"__words": words, "__lines": lines, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
    w, runs, order = F.col("__words"), F.col("__runs"), F.col("__order")
    hashed = F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)))
    read = read.select(
        *[c for c in docs.columns if c not in STATISTICS],
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(w) > 3, hashed).alias("__runs"),
    )
    sorted_runs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    read = read.withColumn("__order", F.when(F.size(F.array_distinct(runs)) < F.size(runs), sorted_runs))

    def equals_next(e: Column, k: Column) -> Column:
        return F.coalesce(e["h"] == F.get(order, k - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(order, k + 1)["h"], F.lit(False))

    places = F.sort_array(F.transform(F.filter(order, equals_next), lambda e: e["i"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(places, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])
    return read.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__runs", "__order")


def _features() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "x0": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "x1": F.log1p(100 * F.col("n_symbols") / words),
        "x2": F.log1p(100 * F.col("n_dup_lines") / words),
        "x3": F.log1p(100 * F.col("n_repeat_words") / words),
    }


def _spread(rows: DataFrame) -> DataFrame:
    """For each group and start: rows n, centre m0.., covariance c00.., its Cholesky factor l00.., and log determinant."""
    n = range(len(FEATURES))
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in n]
    sums += [(CORE_FACTOR * F.covar_pop(f"x{i}", f"x{j}") + (LEAST_SPREAD[i] ** 2 if i == j else 0)).alias(f"c{i}{j}") for i in n for j in range(i + 1)]
    return _factored(rows.groupBy("group", "start").agg(F.count(F.lit(1)).alias("n"), *sums))


def _factored(found: DataFrame) -> DataFrame:
    """``found`` with the Cholesky factor and log determinant of its covariance."""
    n = range(len(FEATURES))
    for j in n:
        for i in range(j, len(FEATURES)):
            rest = reduce(add, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
            value = F.col(f"c{i}{j}") - rest
            found = found.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    determinant = reduce(add, [F.log(f"l{i}{i}") for i in n])
    return found.withColumn("determinant", determinant)


def _distances(rows: DataFrame, spread: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with their squared Mahalanobis distance."""
    near = rows.join(spread, ["group", "start"], how)
    for i in range(len(FEATURES)):
        rest = reduce(add, [F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)], F.lit(0.0))
        near = near.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    distance = reduce(add, [F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))])
    return near.withColumn("distance", distance).select(*rows.columns, "determinant", "distance")


def _core(rows: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The share ``CORE`` of each group's rows with the smallest distances."""
    limits = rows.groupBy("group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
    return rows.join(small(limits), ["group", "start"]).where(F.col("distance") <= F.col("limit"))


def robust_spread(rows: DataFrame, small: Callable[[DataFrame], DataFrame], steps: int = 3) -> DataFrame:
    """Minimum covariance determinant estimate of the features for each ``group``.

    Concentration steps go from two starts, one by medians and one by means;
    the result with the smaller determinant stays.  ``small`` readies tables of
    one row a group for joins.
    """
    medians = rows.groupBy("group").agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"med_{f}") for f in FEATURES])
    far = reduce(add, [F.pow((F.col(f) - F.col(f"med_{f}")) / s, 2) for f, s in zip(FEATURES, LEAST_SPREAD)])
    by_median = rows.join(small(medians), "group").select("group", F.lit(0).alias("start"), *FEATURES, far.alias("distance"))
    starts = F.explode(F.array(F.lit(0), F.lit(1))).alias("start")
    both = rows.select("group", starts, *FEATURES)
    all_rows = rows.select("group", F.lit(1).alias("start"), *FEATURES)
    spread = _spread(_core(by_median, small).select(all_rows.columns).unionByName(all_rows)).checkpoint()
    for _ in range(steps):
        spread = _spread(_core(_distances(both, small(spread)), small)).checkpoint()
    best = spread.groupBy("group").agg(F.min_by("start", F.struct("determinant", "start")).alias("best"))
    return spread.join(best, "group").where(F.col("start") == F.col("best")).drop("best").withColumn("start", F.lit(0))


def _leaning(paths: DataFrame, spread: DataFrame, levels: int) -> DataFrame:
    """The estimate of the last group of each path, each leaning on the one before it by their numbers of documents."""
    n = range(len(FEATURES))
    values = [f"m{i}" for i in n] + [f"c{i}{j}" for i in n for j in range(i + 1)]
    for level in range(levels):
        own = spread.select(F.col("group").alias(f"g{level}"), F.struct("n", *values).alias(f"e{level}"))
        paths = paths.join(own, F.get("path", F.lit(level)) == F.col(f"g{level}"), "left")
    found = {v: F.col("e0")[v] for v in values}
    for level in range(1, levels):
        own = F.col(f"e{level}")
        weight = F.coalesce(own["n"], F.lit(0)) / (F.coalesce(own["n"], F.lit(0)) + WIDER_WEIGHT)
        found = {v: weight * F.coalesce(own[v], F.lit(0.0)) + (1 - weight) * wider for v, wider in found.items()}
    leaning = paths.select(F.get("path", F.lit(levels - 1)).alias("group"), F.lit(0).alias("start"), *[c.alias(v) for v, c in found.items()])
    return _factored(leaning.checkpoint())


def judge_quality(docs: DataFrame, most_distance: float = 36.0, id_column: str = "doc_id", text_column: str = "text",
                  group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(id, the five statistics, base_failed, distance, kept) of every row.

    base_failed: under 50 words, or more than half of them in repeated runs.
    Other documents are kept up to ``most_distance``, the squared distance from
    their group's centre on the scale of a chi-squared value.  A missing
    language or source is one like any other.  Each of ``group_columns`` narrows
    the groups of those before it.
    """
    parts = [F.col(c).cast("string").alias(f"g{i}") for i, c in enumerate(group_columns)]
    path = F.array(F.lit("0"), *[F.concat(F.lit(str(k)), F.to_json(F.struct(*parts[:k]))) for k in range(1, len(parts) + 1)])
    counted = text_statistics(docs.select(F.col(id_column).alias("id"), path.alias("path"), F.col(text_column).alias("text")), "text").drop("text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumns(_features()).checkpoint()
    paths = counted.select("path").distinct().checkpoint()
    small = F.broadcast if paths.count() * GROUP_BYTES <= BROADCAST_BYTES else lambda table: table
    spread = robust_spread(counted.where(~F.col("base_failed")).select(F.explode("path").alias("group"), *FEATURES), small)
    judged = counted.withColumns({"group": F.element_at("path", -1), "start": F.lit(0)})
    near = _distances(judged, small(_leaning(paths, spread, len(parts) + 1).checkpoint()), "left")
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)
    return near.select("id", *STATISTICS, "base_failed", "distance", kept.alias("kept"))
