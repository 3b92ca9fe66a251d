"""Find the master symbol of holdings lines that lack one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import loose_key
from fundlake.schema import EQUITIES, GOVERNMENT_BOND


def _only_candidate(pairs: DataFrame, key: str) -> DataFrame:
    """(financial_type, key, code) of the keys that belong to exactly one code."""
    one = pairs.where(F.col(key).isNotNull()).groupBy("financial_type", key).agg(F.min("code").alias("least"), F.max("code").alias("code"))
    return one.where("least = code").drop("least")


def missing_symbol_resolution(holdings: DataFrame, equity_reference: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Master symbols for equity and bond lines whose own symbol is missing or unknown.

    Three steps look for a symbol: by the line's own symbol and by its name,
    both without regard to case and white space, and between them by the
    symbols that other lines give beside the same identifier.  The first step
    with exactly one candidate decides; one with several does not.  One row
    for each distinct line, with its number of repeats.
    """
    equities = equity_reference.select(F.lit(EQUITIES).alias("financial_type"), F.col("SYMBOL").alias("code"), F.col("SECURITY_NAME").alias("name"))
    bonds = bond_reference.select(F.lit(GOVERNMENT_BOND).alias("financial_type"), F.col("ISIN").alias("code"), F.col("SECURITY_NAME").alias("name"))
    masters = equities.unionByName(bonds).where(F.col("code").isNotNull())
    codes = masters.select("financial_type", "code").distinct()

    line = ["financial_type", "symbol", "sedol_isin", "security_name"]
    lines = holdings.where(F.col("financial_type").isin(EQUITIES, GOVERNMENT_BOND)).groupBy(*line).agg(F.count(F.lit(1)).alias("n_rows"))
    known = lines.join(codes.withColumnRenamed("code", "symbol").withColumn("known", F.lit(True)), ["financial_type", "symbol"], "left")

    beside = known.where("known").select("financial_type", F.col("sedol_isin").alias("identifier"), F.col("symbol").alias("code"))
    own = codes.where(F.col("financial_type") == GOVERNMENT_BOND).select("financial_type", F.col("code").alias("identifier"), "code")
    steps: list[tuple[str, DataFrame, Column]] = [
        ("symbol", codes.withColumn("key", loose_key(F.col("code"))), loose_key(F.col("symbol"))),
        ("identifier", beside.unionByName(own).withColumnRenamed("identifier", "key"), F.col("sedol_isin")),
        ("name", masters.withColumn("key", loose_key(F.col("name"))), loose_key(F.col("security_name"))),
    ]

    def with_step(rows: DataFrame, step: tuple[str, DataFrame, Column]) -> DataFrame:
        method, pairs, key = step
        found = _only_candidate(pairs, "key").select("financial_type", F.col("key").alias(f"{method}_key"), F.col("code").alias(f"{method}_code"))
        return rows.withColumn(f"{method}_key", key).join(found, ["financial_type", f"{method}_key"], "left").drop(f"{method}_key")

    tried = reduce(with_step, steps, known.where("known IS NULL"))
    found = F.coalesce(*(F.col(f"{method}_code") for method, _, _ in steps))
    method = F.coalesce(*(F.when(F.col(f"{method}_code").isNotNull(), method) for method, _, _ in steps))
    return tried.select(*line, "n_rows", found.alias("found_symbol"), method.alias("method"))
