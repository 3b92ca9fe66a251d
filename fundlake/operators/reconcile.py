"""Price reconciliation of fund holdings against month-end reference prices.

Equities pair with a quote dated exactly on the statement date, found by a
left join so unpriced holdings still count.  Government bonds pair with the
quote on the market's last priced date of the statement month, found by an
inner join so unpriced bonds drop out.  Text keys compare exactly and NULL
keys never match, which is what a plain equi-join does.

The holdings side is the large one.  The quote side is cut down to month
ends before the join, and adaptive execution picks a broadcast only when
the runtime size of that side is under the threshold; otherwise both sides
shuffle on the join keys and skewed keys are split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.dates import month_index, month_label
from fundlake.functions.numbers import rounded_diff
from fundlake.operators.quotes import bond_month_end_quotes, equity_month_end_quotes
from fundlake.schema import EQUITIES, GOVERNMENT_BOND, WIDE_MONEY
from fundlake.sources.tables import MarketData

_MATCH_COLUMNS = ["fund_nm", "file_dt", "symbol", "security_name", "price"]
# Row differences are rounded to 5 places, so their sum is exact in this
# decimal type and does not depend on the order rows are added in.
DIFF = T.DecimalType(38, 5)


def equity_holdings_price_match(holdings: DataFrame, quotes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each equity holding beside every month-end quote of its symbol, name and date.

    ``quotes`` is the output of :func:`equity_month_end_quotes`.  A holding
    with no quote appears once with NULL reference price.  ``keep`` adds
    further holdings columns to the output.
    """
    extra = keep or []
    h = holdings.where(F.col("financial_type") == EQUITIES).select(*_MATCH_COLUMNS, *extra)
    q = quotes.select(
        "symbol", "security_name", F.col("price_date").alias("file_dt"),
        F.col("reference_price").cast("double").alias("reference_price"),
    )
    return h.join(q, ["symbol", "security_name", "file_dt"], "left").select(
        *_MATCH_COLUMNS,
        *extra,
        "reference_price",
        rounded_diff(F.col("price"), F.col("reference_price")).alias("row_diff"),
    )


def bond_holdings_price_match(holdings: DataFrame, quotes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each government-bond holding paired with its month's last-date quotes.

    The holding's ``symbol`` is compared with the ISIN (never ``sedol_isin``)
    and the statement month with the quote month.  Unpaired bonds drop out.
    """
    extra = keep or []
    h = holdings.where(F.col("financial_type") == GOVERNMENT_BOND).select(
        *_MATCH_COLUMNS, *extra, month_label(F.col("file_dt")).alias("month")
    )
    q = quotes.select(
        F.col("isin").alias("symbol"),
        "security_name",
        "month",
        F.col("reference_price").cast("double").alias("reference_price"),
    )
    return h.join(q, ["symbol", "security_name", "month"], "inner").select(
        *_MATCH_COLUMNS,
        *extra,
        "reference_price",
        rounded_diff(F.col("price"), F.col("reference_price")).alias("row_diff"),
    )


def summarise_matches(matches: DataFrame, financial_type: str) -> DataFrame:
    """Sum reported price, reference price and rounded difference per fund and date."""
    return matches.groupBy("fund_nm", "file_dt").agg(
        F.sum("price").cast(WIDE_MONEY).alias("instrument_price"),
        F.sum("reference_price").alias("reference_price"),
        F.sum(F.col("row_diff").cast(DIFF)).cast("double").alias("price_diff"),
    ).select(
        F.lit(financial_type).alias("financial_type"),
        "fund_nm",
        "file_dt",
        "instrument_price",
        "reference_price",
        "price_diff",
    )


def equity_price_recon(holdings: DataFrame, market: MarketData) -> DataFrame:
    quotes = equity_month_end_quotes(market.equity_reference, market.equity_prices)
    return summarise_matches(equity_holdings_price_match(holdings, quotes), EQUITIES)


def bond_price_recon(holdings: DataFrame, market: MarketData) -> DataFrame:
    quotes = bond_month_end_quotes(market.bond_reference, market.bond_prices)
    return summarise_matches(bond_holdings_price_match(holdings, quotes), GOVERNMENT_BOND)


def _period_key(asset_class, d):
    """Join period: the day for equities, the calendar month for bonds (as integers)."""
    return F.when(asset_class == EQUITIES, F.datediff(d, F.lit("1970-01-01"))).otherwise(month_index(d))


def reference_quotes(market: MarketData) -> DataFrame:
    """Month-end quotes of both asset classes keyed by (financial_type, symbol, security_name, period)."""
    eq = equity_month_end_quotes(market.equity_reference, market.equity_prices).select(
        F.lit(EQUITIES).alias("financial_type"), "symbol", "security_name",
        F.datediff("price_date", F.lit("1970-01-01")).alias("period"),
        F.col("reference_price").cast("double").alias("reference_price"),
    )
    bd = bond_month_end_quotes(market.bond_reference, market.bond_prices).select(
        F.lit(GOVERNMENT_BOND).alias("financial_type"), F.col("isin").alias("symbol"), "security_name",
        month_index(F.col("price_date")).alias("period"),
        F.col("reference_price").cast("double").alias("reference_price"),
    )
    return eq.unionByName(bd).withColumn("_quoted", F.lit(True))


def all_price_matches(holdings: DataFrame, market: MarketData, keep: list[str] | None = None) -> DataFrame:
    """Row-level matches of equities and government bonds in one pass over holdings.

    Both asset classes go through a single left join against the union of
    their quotes, keyed by asset class, symbol, name and period (statement
    day for equities, statement month for bonds); unpaired bonds are then
    dropped while unpaired equities stay with a NULL reference price.  The
    holdings table is scanned once.
    """
    extra = keep or []
    ft = F.col("financial_type")
    h = holdings.where(ft.isin(EQUITIES, GOVERNMENT_BOND)).select(
        "financial_type", *_MATCH_COLUMNS, *extra, _period_key(ft, F.col("file_dt")).alias("period")
    )
    m = h.join(reference_quotes(market), ["financial_type", "symbol", "security_name", "period"], "left")
    return m.where((ft == EQUITIES) | F.col("_quoted")).select(
        "financial_type", *_MATCH_COLUMNS, *extra, "reference_price",
        rounded_diff(F.col("price"), F.col("reference_price")).alias("row_diff"),
    )


def summarise_by_class(matches: DataFrame) -> DataFrame:
    """Reconciliation sums per asset class, fund and statement date."""
    return matches.groupBy("financial_type", "fund_nm", "file_dt").agg(
        F.sum("price").cast(WIDE_MONEY).alias("instrument_price"),
        F.sum("reference_price").alias("reference_price"),
        F.sum(F.col("row_diff").cast(DIFF)).cast("double").alias("price_diff"),
    )


def price_reconciliation(holdings: DataFrame, market: MarketData) -> DataFrame:
    """Equity and bond reconciliation in one relation, from one scan of holdings."""
    return summarise_by_class(all_price_matches(holdings, market))


def price_breaks(holdings: DataFrame, market: MarketData, tol: float = 0.001) -> DataFrame:
    """Holdings whose price differs from the matched reference by more than ``tol``, relatively."""
    m = all_price_matches(holdings, market).where(
        F.col("price").isNotNull()
        & F.col("reference_price").isNotNull()
        & (F.col("reference_price") != 0)
    )
    rel = (F.col("price").cast("double") - F.col("reference_price")) / F.col("reference_price")
    return m.where(F.abs(rel) > tol).select(
        "financial_type", "fund_nm", "file_dt", "symbol", "security_name", "price",
        "reference_price", rel.alias("rel_diff"),
    )


def price_break_cause(holdings: DataFrame, market: MarketData, tol: float = 0.001) -> DataFrame:
    """Whether the fund or the reference quote is wrong where they differ, told by the other funds.

    A security's common price on a date is the one that most funds report, if
    at least two do and no other price has as many.  If it also breaks against
    the quote, the quote is the cause, else the fund.  Funds count once, so
    repeated holdings, master or quote rows change nothing.
    """
    security = ["financial_type", "symbol", "file_dt"]

    def breaks(price):
        return F.abs((price.cast("double") - F.col("reference_price")) / F.col("reference_price")) > tol

    pairs = all_price_matches(holdings, market).where(F.col("price").isNotNull() & (F.col("reference_price") != 0))
    reports = pairs.select(*security, "reference_price", "fund_nm", "price").distinct()
    votes = reports.groupBy(*security, "price").agg(F.countDistinct("fund_nm").alias("funds"))
    # how many prices share each number of funds
    leading = votes.groupBy(*security, "funds").agg(F.count(F.lit(1)).alias("prices"), F.first("price").alias("price"))
    common = leading.groupBy(*security).agg(F.max(F.struct("funds", "prices", "price")).alias("top")).select(
        *security, F.when((F.col("top.funds") > 1) & (F.col("top.prices") == 1), F.col("top.price")).alias("common_price")
    )
    counted = reports.groupBy(*security, "reference_price").agg(
        F.countDistinct("fund_nm").alias("n_funds"),
        F.countDistinct(F.when(breaks(F.col("price")), F.col("fund_nm"))).alias("n_breaking"),
    )
    cause = F.when(F.col("common_price").isNull(), "unclear").when(breaks(F.col("common_price")), "quote").otherwise("fund")
    return counted.where(F.col("n_breaking") > 0).join(common, security).select(
        *security, "reference_price", "n_funds", "n_breaking", "common_price", cause.alias("cause")
    )


def approx_price_diff_quantiles(holdings: DataFrame, market: MarketData, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of row differences per class and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate is partial before the shuffle and each estimate is one of the
    values with rank error about 1/accuracy.
    """
    m = all_price_matches(holdings, market).where(F.col("row_diff").isNotNull())
    pct = F.percentile_approx("row_diff", [0.5, 0.9, 0.99], accuracy)
    return (
        m.groupBy("financial_type", month_label(F.col("file_dt")).alias("month"))
        .agg(F.count("*").alias("n"), pct.alias("q"))
        .select(
            "financial_type", "month", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def fund_holdings_valuation(holdings: DataFrame, market: MarketData) -> DataFrame:
    """Matched holdings valued at reference prices against the reported market value."""
    m = all_price_matches(holdings, market, keep=["quantity", "market_value"]).where(
        F.col("quantity").isNotNull() & F.col("reference_price").isNotNull()
    )
    return (
        m.groupBy("financial_type", "fund_nm", "file_dt")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(F.col("quantity").cast("double") * F.col("reference_price")).alias("ref_value"),
            F.sum("market_value").cast(WIDE_MONEY).alias("reported_value"),
        )
        .withColumn("gap", F.col("reported_value").cast("double") - F.col("ref_value"))
    )


def unpriced_holdings(holdings: DataFrame, market: MarketData) -> DataFrame:
    """Equity and bond holdings that get no reference price, with the first reason.

    Reasons: no_symbol, not_in_master, name_mismatch, no_quote.  One anti
    join against the distinct quote keys finds the unpriced rows; one join
    against the masters' name lists per symbol (bounded by the master rows
    of a symbol) gives the reason.
    """
    cols = ["financial_type", "fund_nm", "file_dt", "symbol", "security_name"]
    ft = F.col("financial_type")
    h = holdings.where(ft.isin(EQUITIES, GOVERNMENT_BOND)).select(
        *cols, _period_key(ft, F.col("file_dt")).alias("period")
    )
    keys = reference_quotes(market).select("financial_type", "symbol", "security_name", "period").distinct()
    unpriced = h.join(keys, ["financial_type", "symbol", "security_name", "period"], "left_anti")
    masters = market.equity_reference.select(
        F.lit(EQUITIES).alias("financial_type"), F.col("SYMBOL").alias("symbol"), F.col("SECURITY_NAME").alias("name")
    ).unionByName(market.bond_reference.select(
        F.lit(GOVERNMENT_BOND).alias("financial_type"), F.col("ISIN").alias("symbol"), F.col("SECURITY_NAME").alias("name")
    )).groupBy("financial_type", "symbol").agg(F.collect_set("name").alias("names"))
    r = unpriced.join(masters, ["financial_type", "symbol"], "left")
    reason = (
        F.when(F.col("symbol").isNull() | F.col("security_name").isNull(), "no_symbol")
        .when(F.col("names").isNull(), "not_in_master")
        .when(~F.array_contains("names", F.col("security_name")), "name_mismatch")
        .otherwise("no_quote")
    )
    return r.select(*cols, reason.alias("reason"))
