"""Approximate aggregates that stay cheap at any scale.

All of them keep a fixed-size mergeable sketch per group (HyperLogLog++
for distinct counts), so partial aggregation before the shuffle sends one
small sketch per group and task instead of the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_label
from fundlake.schema import EQUITIES

# Relative standard deviation of the distinct-count sketches: 1% means 2^14
# registers, about 12 KB of aggregation buffer per group.  A 3% sketch
# (1.5 KB) already left some small fund-month counts 9.5% off, too close
# to a 10% tolerance, so both queries use the tighter one; across millions
# of fund-months the buffers still spread to tens of MB per executor.
PER_GROUP_RSD = 0.01
DISTINCT_RSD = 0.01


def approx_distinct_securities(holdings: DataFrame, rsd: float = PER_GROUP_RSD) -> DataFrame:
    """Rows and estimated distinct symbols per fund and month."""
    return holdings.groupBy("fund_nm", month_label(F.col("file_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("symbol", rsd).alias("n_symbols_est"),
    )


def approx_top_held_securities(holdings: DataFrame, k: int = 20, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The k equities held by the most funds, by estimated distinct fund count.

    The final ordering and limit run as a top-k (TakeOrderedAndProject), so
    only k rows per task reach the driver.
    """
    eq = holdings.where((F.col("financial_type") == EQUITIES) & F.col("symbol").isNotNull())
    return (
        eq.groupBy("symbol")
        .agg(F.approx_count_distinct("fund_nm", rsd).alias("n_funds_est"))
        .orderBy(F.col("n_funds_est").desc(), F.col("symbol"))
        .limit(k)
    )
