"""Market-data operators over the security masters and the price series.

Price tables arrive with vendor column names (SYMBOL or ISIN, DATETIME,
PRICE); the operators rename to snake case on the way in.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import calendar_date, is_month_end, month_index, month_label
from fundlake.functions.partitions import tasks_for

#: Quotes that one task groups by day.
QUOTES_TOGETHER = 500_000


def equity_month_end_quotes(equity_reference: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Equity quotes dated on a calendar month end, beside their master row.

    No earlier day stands in for a weekend month end.  Repeated master or
    quote rows repeat the output, exactly as an inner join does.  The
    month-end filter runs right above the price scan, cutting the join
    input to about one day in twenty-one.
    """
    prices = equity_prices.select(
        F.col("SYMBOL").alias("symbol"),
        calendar_date(F.col("DATETIME")).alias("price_date"),
        F.col("PRICE").alias("reference_price"),
    ).where(is_month_end(F.col("price_date")))
    master = equity_reference.select(
        F.col("SYMBOL").alias("symbol"),
        F.col("COUNTRY").alias("country"),
        F.col("SECURITY_NAME").alias("security_name"),
        F.col("SECTOR").alias("sector"),
        F.col("INDUSTRY").alias("industry"),
        F.col("CURRENCY").alias("currency"),
    )
    return master.join(prices, "symbol", "inner").select(
        "symbol", "country", "security_name", "sector", "industry", "currency",
        "price_date", "reference_price",
    )


def bond_last_priced_dates(bond_prices: DataFrame) -> DataFrame:
    """The latest quote date of each month over the whole bond price table."""
    d = calendar_date(F.col("DATETIME"))
    return bond_prices.groupBy(month_label(d).alias("month")).agg(
        F.max(d).alias("max_date")
    )


def bond_month_end_quotes(bond_reference: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """Bond quotes on the market's last priced date of their month, with the master name.

    The last-date table has one row per calendar month, a size bound that
    does not grow with the data, so it is broadcast into a semi join.
    """
    last_dates = bond_last_priced_dates(bond_prices).select(F.col("max_date").alias("price_date"))
    prices = bond_prices.select(
        F.col("ISIN").alias("isin"),
        calendar_date(F.col("DATETIME")).alias("price_date"),
        F.col("PRICE").alias("reference_price"),
    ).join(F.broadcast(last_dates), "price_date", "left_semi")
    master = bond_reference.select(
        F.col("ISIN").alias("isin"), F.col("SECURITY_NAME").alias("security_name")
    )
    return master.join(prices, "isin", "inner").select(
        "isin",
        "security_name",
        "price_date",
        month_label(F.col("price_date")).alias("month"),
        "reference_price",
    )


def stale_bond_quotes(bond_prices: DataFrame) -> DataFrame:
    """Bonds quoted in a month but not on the market's last priced date of it."""
    d = calendar_date(F.col("DATETIME"))
    per_bond = bond_prices.groupBy(
        F.col("ISIN").alias("isin"), month_label(d).alias("month")
    ).agg(F.max(d).alias("last_quote_date"))
    last = bond_last_priced_dates(bond_prices)
    return (
        per_bond.join(F.broadcast(last), "month")
        .where(F.col("last_quote_date") != F.col("max_date"))
        .select("isin", "month", "last_quote_date", "max_date")
    )


def _tagged_quotes(equity_prices: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """Both price series in one shape: asset, code, quote_time, price."""
    eq = equity_prices.select(
        F.lit("equity").alias("asset"),
        F.col("SYMBOL").alias("code"),
        F.col("DATETIME").alias("quote_time"),
        F.col("PRICE").alias("price"),
    )
    bd = bond_prices.select(
        F.lit("bond").alias("asset"),
        F.col("ISIN").alias("code"),
        F.col("DATETIME").alias("quote_time"),
        F.col("PRICE").alias("price"),
    )
    return eq.unionByName(bd)


def last_quote_per_month(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Last non-NULL quote of each key and month: greatest time, then greatest price.

    A plain aggregate with ``max_by`` on a (time, price) struct: partial
    aggregation runs before the shuffle, so a security quoted many times a
    month sends one row per task.
    """
    q = quotes.where(F.col("price").isNotNull())
    agg = q.groupBy(*keys, month_label(F.col("quote_time")).alias("month")).agg(
        F.max(F.struct("quote_time", "price")).alias("last")
    )
    return agg.select(
        *keys,
        "month",
        F.col("last.quote_time").alias("last_time"),
        calendar_date(F.col("last.quote_time")).alias("last_date"),
        F.col("last.price").alias("last_price"),
    )


def security_month_last_quote(equity_prices: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """Last available price of every equity and bond in each calendar month."""
    return last_quote_per_month(_tagged_quotes(equity_prices, bond_prices), ["asset", "code"])


def security_monthly_returns(last_quotes: DataFrame) -> DataFrame:
    """Month-over-month return from each security's last quote of the month.

    Only months whose immediately preceding calendar month has a quote with
    a non-zero price get a row.
    """
    m = last_quotes.select(
        "asset",
        "code",
        "month",
        month_index(F.to_date(F.concat(F.col("month"), F.lit("-01")))).alias("mi"),
        "last_price",
    )
    w = Window.partitionBy("asset", "code").orderBy("mi")
    prev = m.select(
        "*",
        F.lag("mi").over(w).alias("prev_mi"),
        F.lag("month").over(w).alias("prev_month"),
        F.lag("last_price").over(w).alias("prev_price"),
    )
    return prev.where(
        (F.col("prev_mi") == F.col("mi") - 1) & (F.col("prev_price") != 0)
    ).select(
        "asset",
        "code",
        "month",
        "prev_month",
        (F.col("last_price").cast("double") / F.col("prev_price").cast("double") - 1).alias("ret"),
    )


def daily_closes(equity_prices: DataFrame) -> DataFrame:
    """Close per symbol and calendar date: the price at the latest time, greatest on ties."""
    q = equity_prices.where(F.col("PRICE").isNotNull())
    d = calendar_date(F.col("DATETIME"))
    agg = q.groupBy(F.col("SYMBOL").alias("symbol"), d.alias("price_date")).agg(
        F.max(F.struct(F.col("DATETIME"), F.col("PRICE"))).alias("last")
    )
    return agg.select("symbol", "price_date", F.col("last.PRICE").alias("close"))


def rolling_volatility(equity_prices: DataFrame, window: int = 21, periods_per_year: int = 252) -> DataFrame:
    """Annualised rolling volatility of daily returns over ``window`` returns.

    Each quoted date carries the running count of returns so far; a RANGE
    frame over that count holds exactly the last ``window`` returns, also on
    a date that has no return of its own (its previous close was 0).  One
    sorted window per symbol, bounded by its trading days.
    """
    closes = daily_closes(equity_prices)
    by_date = Window.partitionBy("symbol").orderBy("price_date")
    prev = F.lag("close").over(by_date)
    rets = closes.select(
        "symbol",
        "price_date",
        F.when(prev != 0, F.col("close").cast("double") / prev.cast("double") - 1).alias("ret"),
    ).withColumn("n_ret", F.count("ret").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    frame = Window.partitionBy("symbol").orderBy("n_ret").rangeBetween(-(window - 1), 0)
    return (
        rets.select(
            "symbol",
            "price_date",
            "n_ret",
            (F.stddev_samp("ret").over(frame) * math.sqrt(periods_per_year)).alias("vol_21"),
        )
        .where(F.col("n_ret") >= window)
        .drop("n_ret")
    )


def price_quote_duplicates(equity_prices: DataFrame, bond_prices: DataFrame) -> DataFrame:
    """Securities with two or more quotes on one calendar day.

    Nearly every quote is a group of its own, so a task's memory follows its
    quotes: they are dealt over as many tasks as their number needs.
    """
    quotes = _tagged_quotes(equity_prices, bond_prices)
    q = quotes.select("asset", "code", calendar_date(F.col("quote_time")).alias("price_date"), "price")
    return (
        q.repartition(tasks_for(quotes, QUOTES_TOGETHER), "asset", "code", "price_date")
        .groupBy("asset", "code", "price_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("price").alias("n_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("n_rows") >= 2)
    )


def month_end_quote_coverage(equity_prices: DataFrame) -> DataFrame:
    """Per month: symbols quoted at all and symbols quoted on the calendar month end."""
    d = calendar_date(F.col("DATETIME"))
    q = equity_prices.select(F.col("SYMBOL").alias("symbol"), d.alias("d"))
    return (
        q.groupBy(month_label(F.col("d")).alias("month"))
        .agg(
            F.max(F.last_day(F.col("d"))).alias("month_end"),
            F.count_distinct("symbol").alias("symbols_in_month"),
            F.count_distinct(F.when(is_month_end(F.col("d")), F.col("symbol"))).alias(
                "symbols_on_month_end"
            ),
        )
        .select(
            "month",
            "month_end",
            F.date_format("month_end", "EEEE").alias("weekday"),
            "symbols_in_month",
            "symbols_on_month_end",
        )
    )
