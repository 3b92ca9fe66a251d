"""Data-quality checks on the holdings table and its security masters."""

from __future__ import annotations

from datetime import date

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.dates import label_of_month_index, month_index
from fundlake.functions.text import casefold, loose_key, squash_spaces
from fundlake.schema import EQUITIES, GOVERNMENT_BOND, HOLDINGS_COLUMNS, WIDE_MONEY

# Asset-class spellings that are near misses of the two reported classes
# once trimmed and case-folded.
NEAR_MISS_CLASSES = ["equities", "equity", "government bond", "govt bond"]


def distinct_funds(holdings: DataFrame) -> DataFrame:
    return holdings.select("fund_nm").distinct()


def holdings_record_count(holdings: DataFrame) -> DataFrame:
    return holdings.agg(F.count(F.lit(1)).alias("record_count"))


def _row_copies(holdings: DataFrame) -> DataFrame:
    """Each distinct holdings row (NULL equal to NULL) with its number of copies ``m``.

    Identical copies collapse in the partial aggregate before the shuffle,
    so a file loaded many times costs no more network than once.
    """
    return holdings.groupBy(*HOLDINGS_COLUMNS).agg(F.count(F.lit(1)).alias("m"))


def _file_load_counts(copies: DataFrame) -> DataFrame:
    return copies.groupBy("file_nm").agg(
        F.sum("m").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("m").alias("times_loaded"),
        F.min("fund_nm").alias("fund_nm"),
        F.min("file_dt").alias("file_dt"),
    )


def duplicate_load_detection(holdings: DataFrame) -> DataFrame:
    """Files loaded more than once: every distinct row of the file repeats at least twice."""
    counts = _file_load_counts(_row_copies(holdings))
    return counts.where(F.col("times_loaded") >= 2).select(
        "file_nm", "fund_nm", "file_dt", "n_rows", "distinct_rows", "times_loaded"
    )


def holdings_dedup(holdings: DataFrame) -> DataFrame:
    """Holdings with repeated loads undone: a row seen m times in a file loaded k times stays ceil(m/k) times.

    Lots a statement lists twice survive, because their count stays above
    the file's load count.  Whole rows travel once: a file's rows meet in one
    task, as they did when the file was read, and are counted and compared there.
    """
    copies = _row_copies(holdings.repartition("file_nm"))
    least = F.min("m").over(Window.partitionBy("file_nm"))
    keep = copies.withColumn("k", least).withColumn("n", F.ceil(F.col("m") / F.col("k")).cast("int"))
    return keep.select(*HOLDINGS_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).select(
        *HOLDINGS_COLUMNS
    )


def fund_name_key(name):
    """Normal form of a fund name: one leading 'rpt-' dropped, spaces squashed, case folded."""
    stripped = F.regexp_replace(name, r"^(?i)rpt-", "")
    return casefold(squash_spaces(stripped))


def fund_name_variants(holdings: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct fund names, with the raw names and rows."""
    per_name = holdings.groupBy("fund_nm").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy(fund_name_key(F.col("fund_nm")).alias("fund_key")).agg(
        F.array_sort(F.collect_list("fund_nm")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def missing_statements(holdings: DataFrame) -> DataFrame:
    """Months strictly between a fund's first and last reported months with no statement.

    One aggregate per fund collects its reported month numbers (bounded by
    the calendar, not by rows); the gaps are the months of the span that
    are not in that set.
    """
    months = holdings.groupBy("fund_nm").agg(
        F.array_distinct(F.collect_set(month_index(F.col("file_dt")))).alias("ms")
    )
    span = F.sequence(F.array_min("ms"), F.array_max("ms"))
    gaps = months.select("fund_nm", F.explode(F.array_except(span, F.col("ms"))).alias("m"))
    return gaps.select("fund_nm", label_of_month_index(F.col("m")).alias("month"))


def _held_codes(holdings: DataFrame) -> DataFrame:
    return holdings.where(
        F.col("financial_type").isin(EQUITIES, GOVERNMENT_BOND) & F.col("symbol").isNotNull()
    )


def _master_codes(equity_reference: DataFrame, bond_reference: DataFrame) -> DataFrame:
    eq = equity_reference.select(
        F.lit(EQUITIES).alias("financial_type"), F.col("SYMBOL").alias("symbol"),
        F.col("SECURITY_NAME").alias("master_name"),
    )
    bd = bond_reference.select(
        F.lit(GOVERNMENT_BOND).alias("financial_type"), F.col("ISIN").alias("symbol"),
        F.col("SECURITY_NAME").alias("master_name"),
    )
    return eq.unionByName(bd)


def master_coverage_gaps(holdings: DataFrame, equity_reference: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Held tickers and ISINs missing from their master, aggregated before the anti join."""
    held = _held_codes(holdings).groupBy("financial_type", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fund_nm").alias("n_funds"),
        F.min("file_dt").alias("first_dt"),
        F.max("file_dt").alias("last_dt"),
    )
    known = _master_codes(equity_reference, bond_reference).select("financial_type", "symbol").distinct()
    return held.join(known, ["financial_type", "symbol"], "left_anti")


def name_mismatch_report(holdings: DataFrame, equity_reference: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Held security names that no master row of the same symbol carries exactly."""
    held = (
        _held_codes(holdings)
        .where(F.col("security_name").isNotNull())
        .groupBy("financial_type", "symbol", "security_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    masters = _master_codes(equity_reference, bond_reference).groupBy("financial_type", "symbol").agg(
        F.array_sort(F.collect_set("master_name")).alias("master_names")
    )
    j = held.join(masters, ["financial_type", "symbol"], "inner").where(
        ~F.array_contains(F.col("master_names"), F.col("security_name"))
    )
    held_key = loose_key(F.col("security_name"))
    return j.select(
        "financial_type",
        "symbol",
        "security_name",
        "master_names",
        "n_rows",
        F.exists("master_names", lambda n: loose_key(n) == held_key).alias("loose_match"),
    )


def _parts(amount):
    """Integer and fractional part of a decimal(25,10), both with its sign."""
    fraction = (amount % F.lit(1)).cast(T.DecimalType(10, 10))
    return (amount - fraction).cast(T.DecimalType(15, 0)), fraction


def market_value_check(holdings: DataFrame, abs_tol: float = 0.01, rel_tol: float = 0.0001) -> DataFrame:
    """Lines whose market value differs from price x quantity beyond the tolerances.

    The exact product has up to 50 digits, more than a decimal holds, so it is
    kept in two parts of the same sign: a multiple of 10^-10, and the product
    of the fractions.  ``expected`` is NULL from 10^26 on; such lines always
    differ, for no market value is that large.
    """
    rows = holdings.where(
        F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("market_value").isNotNull()
    )
    (p, p_rest), (q, q_rest) = _parts(F.col("price")), _parts(F.col("quantity"))
    main = (p * q).try_cast(T.DecimalType(36, 10)) + (p * q_rest + p_rest * q)
    rest = p_rest * q_rest
    limit = F.lit(abs_tol).cast(T.DecimalType(10, 4)) + F.lit(rel_tol).cast(T.DecimalType(10, 6)) * F.abs(
        F.col("market_value")
    )
    limit_rest = limit % F.lit(Decimal("0.0000000001"))
    limit_main = (limit - limit_rest).cast(T.DecimalType(25, 10))
    far = F.lit(Decimal(10**20)).cast(T.DecimalType(31, 10))
    gap = F.greatest(-far, F.least(far, main - F.col("market_value"))).cast(T.DecimalType(31, 10))

    def positive(whole, small):
        # small lies between -2 and 2, so a larger whole decides alone
        return F.greatest(F.lit(-9), F.least(F.lit(9), whole)).cast(T.DecimalType(22, 20)) + small > 0

    differs = positive(gap - limit_main, rest - limit_rest) | positive(-gap - limit_main, -rest - limit_rest)
    return rows.where(F.coalesce(differs, F.lit(True))).select(
        "fund_nm", "file_nm", "file_dt", "symbol", "price", "quantity", "market_value",
        (main + F.round(rest, 10)).cast(WIDE_MONEY).alias("expected"),
    )


def excluded_asset_class_rows(holdings: DataFrame) -> DataFrame:
    """Asset-class texts the reports leave out, with near misses of the reported ones flagged."""
    ft = F.col("financial_type")
    rows = holdings.where(ft.isNull() | ~ft.isin(EQUITIES, GOVERNMENT_BOND))
    grouped = rows.groupBy("financial_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("fund_nm").alias("n_funds")
    )
    folded = casefold(F.regexp_replace(ft, r"(?U)^\s+|\s+$", ""))
    return grouped.select(
        "financial_type", "n_rows", "n_funds",
        F.coalesce(folded.isin(*NEAR_MISS_CLASSES), F.lit(False)).alias("near_miss"),
    )


def latest_fund_holdings(holdings: DataFrame, as_of: date | None = None) -> DataFrame:
    """Each fund's most recent statement, up to ``as_of`` if given: all rows of that file_dt, repeats kept.

    One small aggregate finds each fund's latest date and a semi join keeps
    the matching rows, so no fund's history is gathered into one task.
    """
    if as_of is not None:
        holdings = holdings.where(F.col("file_dt") <= F.lit(as_of))
    latest = holdings.groupBy("fund_nm").agg(F.max("file_dt").alias("file_dt"))
    return holdings.join(latest, ["fund_nm", "file_dt"], "left_semi").select(*HOLDINGS_COLUMNS)
