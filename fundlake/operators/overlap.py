"""Funds that hold largely the same equities in a month (Jaccard similarity).

Pairs come from a self-join of (month, symbol, fund) memberships, so a
symbol every fund holds would put every pair of funds into one join group.
To keep each group bounded, funds of a month are hashed into blocks of
about ``block_size`` funds and each membership is sent to every block pair
it belongs to; a join key is then (month, symbol, block pair) and holds
about ``block_size`` funds per side, which the sort-merge join buffers for
one side only.  A membership is copied once per block of its month, so
larger blocks mean less copying and a larger (still fixed) group bound.
Common counts are summed per pair in an aggregate with map-side combine.
The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import month_label
from fundlake.schema import EQUITIES


def fund_overlap_similarity(holdings: DataFrame, min_jaccard: float = 0.1, block_size: int = 4096) -> DataFrame:
    members = (
        holdings.where((F.col("financial_type") == EQUITIES) & F.col("symbol").isNotNull())
        .select(month_label(F.col("file_dt")).alias("month"), "fund_nm", "symbol")
        .distinct()
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("month", "fund_nm")))
        # the memberships feed several branches below; a reliable checkpoint
        # reads the holdings once and cuts the lineage
        .checkpoint()
    )
    sizes = members.select("month", "fund_nm", "n").distinct()
    # one row per calendar month: a size bound that does not grow with the data
    blocks = sizes.groupBy("month").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(block_size)), F.lit(1)).cast("int").alias("nb")
    )
    placed = members.join(F.broadcast(blocks), "month").withColumn(
        "blk", F.pmod(F.xxhash64("fund_nm"), F.col("nb")).cast("int")
    )
    fanned = placed.select(
        "month", "symbol", "fund_nm", "blk",
        F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("other"),
    ).select(
        "month", "symbol", "fund_nm", "blk",
        F.least("blk", "other").alias("lo"), F.greatest("blk", "other").alias("hi"),
    )
    left = fanned.where(F.col("blk") == F.col("lo")).select(
        "month", "symbol", "lo", "hi", F.col("fund_nm").alias("fa")
    )
    right = fanned.where(F.col("blk") == F.col("hi")).select(
        "month", "symbol", "lo", "hi", F.col("fund_nm").alias("fb")
    )
    pairs = left.join(right, ["month", "symbol", "lo", "hi"]).where(
        (F.col("lo") < F.col("hi")) | (F.col("fa") < F.col("fb"))
    )
    common = pairs.groupBy(
        "month", F.least("fa", "fb").alias("fund_a"), F.greatest("fa", "fb").alias("fund_b")
    ).agg(F.count(F.lit(1)).alias("common"))
    sa = sizes.select("month", F.col("fund_nm").alias("fund_a"), F.col("n").alias("na"))
    sb = sizes.select("month", F.col("fund_nm").alias("fund_b"), F.col("n").alias("nb_"))
    scored = common.join(sa, ["month", "fund_a"]).join(sb, ["month", "fund_b"]).withColumn(
        "jaccard", F.col("common") / (F.col("na") + F.col("nb_") - F.col("common")).cast("double")
    )
    return scored.where(F.col("jaccard") >= min_jaccard).select(
        "month", "fund_a", "fund_b", F.col("common").cast("bigint").alias("common"), "jaccard"
    )
