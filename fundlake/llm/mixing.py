"""Mix the sources of a corpus to target weights, with DataFrame functions only.

Temperature mixing: a source's weight is its share of the tokens to the power
of an exponent between 0 (all sources alike) and 1 (as they are).  Bisection
finds the exponent that meets a target entropy, or the flattest mixture that
repeats no source more than a limit.

A source whose weight asks for 2.4 times its tokens is taken as two whole
epochs and a part of a third.  The part is a block permutation under a token
budget: hashed keys put documents in an order, its equal ranges are the
blocks, whole blocks fill the budget, and only the block where it ends is
sorted.  What remains of all this is one key for each source, so the texts
are read once more and, unless there are very many sources, never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.words import WORD_PATTERN

KEY_BITS = 48
BLOCK_BITS = 10
BISECTIONS = 50
#: The table of sources is broadcast up to this size; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def _bisected(too_flat: Callable[[Column], Column]) -> Column:
    """The smallest exponent in 0 to 1 that isn't too flat, or 1."""

    def halved(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        flat = too_flat(middle)
        return F.struct(F.when(flat, middle).otherwise(range_["low"]).alias("low"), F.when(flat, range_["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, halved, lambda r: r["high"])


def source_weights(tokens: DataFrame, entropy: float | None = None, max_repeats: float | None = None, budget: int | None = None) -> DataFrame:
    """(source, tokens, exponent, weight, repeats) from (source, tokens).

    Give either ``entropy`` (in nats) or ``max_repeats``.  ``budget`` is the
    tokens wanted in all; without it, as many as take every document at least
    once.  Sources without tokens get weight 0 and are taken once.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    shares = F.transform("all_tokens", lambda t: t / F.col("total"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def powers(e: Column) -> Column:
        return F.transform("shares", lambda s: F.pow(s, e))

    def entropy_of(e: Column) -> Column:
        z = total(powers(e))
        return F.log(z) - e * total(F.transform("shares", lambda s: F.pow(s, e) * F.log(s))) / z

    def repeats_of(e: Column) -> Column:
        least, most = F.array_min("shares"), F.array_max("shares")
        if budget is None:
            return F.pow(least / most, e - 1)
        return F.lit(float(budget)) * F.pow(least, e - 1) / total(powers(e)) / F.col("total")

    found = _bisected((lambda e: entropy_of(e) > entropy) if entropy is not None else (lambda e: repeats_of(e) > max_repeats))
    whole = (
        tokens.agg(F.collect_list(F.when(F.col("tokens") > 0, F.col("tokens").cast("double"))).alias("all_tokens"), F.sum("tokens").cast("double").alias("total"))
        .withColumn("shares", shares)
        .withColumn("exponent", found)
        .select("total", "exponent", total(powers(F.col("exponent"))).alias("z"), F.pow(F.array_max("shares"), F.col("exponent") - 1).alias("least_ratio"))
    )
    share = F.col("tokens") / F.col("total")
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.col("exponent")) / F.col("z")).otherwise(0.0)
    ratio = F.pow(share, F.col("exponent") - 1)
    wanted = ratio / F.col("least_ratio") if budget is None else F.lit(float(budget)) * ratio / F.col("z") / F.col("total")
    return tokens.join(F.broadcast(whole)).select(
        "source", "tokens", "exponent", weight.alias("weight"), F.when(F.col("tokens") > 0, wanted).otherwise(1.0).alias("repeats")
    )


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None, budget: int | None = None, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs``, a row for every time that a document is taken, with epoch (from 1) and mix_order.

    Sorting by epoch and mix_order gives the mixture's order.  The last,
    partial epoch of a source takes whole documents until its budget of tokens
    (words) is met.  Rows with equal ids are taken together; a missing source is
    a source of its own, and missing and empty texts have no tokens.  Columns
    named epoch and mix_order are replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 64 - KEY_BITS)
    tokens = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    counted = docs.select(F.col(source_column).alias("source"), key.alias("key"), tokens.alias("tokens")).checkpoint()
    block = F.shiftrightunsigned("key", KEY_BITS - BLOCK_BITS)
    blocks = counted.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")).checkpoint()
    weights = source_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), entropy, max_repeats, budget)
    plan = weights.select("source", F.floor(F.col("repeats") + 1e-9).alias("whole"), "repeats", F.col("tokens").alias("all"))
    plan = plan.withColumn("part", F.greatest(F.lit(0.0), F.col("repeats") - F.col("whole")) * F.col("all"))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    ends = (
        blocks.withColumn("before", before).withColumnRenamed("source", "of")
        .join(plan, F.col("of").eqNullSafe(F.col("source")))
        .where((F.col("before") < F.col("part")) & (F.col("before") + F.col("tokens") >= F.col("part")))
        .select("of", F.col("block").alias("end"), (F.col("part") - F.col("before")).alias("left"))
    )
    inside = counted.join(ends, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("end"))).groupBy("of", "end", "left", "key").agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy("of", "end").orderBy("key")) - F.col("tokens")
    cuts = inside.withColumn("running", running).where(F.col("running") < F.col("left")).groupBy("of").agg(F.max("key").alias("cut"))
    taken = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("__source"), F.col("whole").alias("__whole"), F.coalesce("cut", F.lit(-1)).alias("__cut")
    ).checkpoint()
    size = taken.agg(F.sum(F.coalesce(F.octet_length(F.col("__source").cast("string")), F.lit(0)) + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        taken = F.broadcast(taken)
    epochs = F.col("__whole") + F.when(key <= F.col("__cut"), 1).otherwise(0)
    mixed = docs.drop("epoch", "mix_order").join(taken, F.col(source_column).eqNullSafe(F.col("__source")))
    mixed = mixed.withColumn("__epochs", epochs.cast("int")).where(F.col("__epochs") > 0)
    mixed = mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("__epochs")))).drop("__source", "__whole", "__cut", "__epochs")
    return mixed.withColumn("mix_order", F.xxhash64(F.col(id_column), F.col("epoch"), F.lit(seed)))
