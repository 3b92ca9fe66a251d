"""Purchases and sales of each fund matched oldest first, from positions at statement dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.exposure import neighbour_statements
from fundlake.operators.performance import equity_rows
from fundlake.operators.quotes import daily_closes
from fundlake.schema import WIDE_MONEY


def equity_trades(holdings: DataFrame) -> DataFrame:
    """(fund_nm, symbol, file_dt, before, after): every change of a fund's position between its statements.

    A position that a statement doesn't list is 0, and so is every position
    before the fund's first statement.

    Lines travel once to their statement, for the sums and the join, and once
    to their fund and symbol, for the sums and the order of dates.
    """
    lines = equity_rows(holdings).where("symbol IS NOT NULL").select("fund_nm", "file_dt", "symbol", "quantity")
    positions = lines.repartition("fund_nm", "file_dt").groupBy("fund_nm", "file_dt", "symbol").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast(WIDE_MONEY).alias("held"))
    # a zero at the next statement stands for a position that is gone by then
    none = F.lit(0).cast(WIDE_MONEY)
    dated = F.explode(F.array(F.struct("file_dt", "held"), F.struct(F.col("next_dt").alias("file_dt"), none.alias("held"))))
    known = positions.join(neighbour_statements(holdings), ["fund_nm", "file_dt"]).select("fund_nm", "symbol", dated.alias("at")).where("at.file_dt IS NOT NULL")
    states = known.repartition("fund_nm", "symbol").groupBy("fund_nm", "symbol", "at.file_dt").agg(F.sum("at.held").cast(WIDE_MONEY).alias("after"))
    before = F.lag("after", 1, 0).over(Window.partitionBy("fund_nm", "symbol").orderBy("file_dt"))
    return states.withColumn("before", before).where("before != after")


def nearest_closes(requests: DataFrame, closes: DataFrame) -> DataFrame:
    """(symbol, file_dt, price): the latest close up to each requested date, or else the symbol's first one.

    A symbol has at most one close and one request a day, so its rows are as
    few as the calendar's days.
    """
    quoted = closes.select("symbol", F.col("price_date").alias("file_dt"), F.col("close").cast("double").alias("close"))
    asked = requests.select("symbol", "file_dt").distinct().withColumn("close", F.lit(None).cast("double"))
    by_symbol = Window.partitionBy("symbol")
    so_far = by_symbol.orderBy("file_dt", F.col("close").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    first = F.min(F.when(F.col("close").isNotNull(), F.struct("file_dt", "close"))).over(by_symbol)
    price = F.coalesce(F.last("close", ignorenulls=True).over(so_far), first["close"])
    return quoted.unionByName(asked).withColumn("price", price).where("close IS NULL").select("symbol", "file_dt", "price")


def tax_lot_matching(holdings: DataFrame, equity_prices: DataFrame) -> DataFrame:
    """Each purchase of a fund with the sales that close it, oldest first, and what of it is still open.

    Files loaded several times should have been undone before.  Short positions
    are lots too, opened by a sale and closed by a purchase; their quantity is
    negative.  Trades are priced at the close of their statement date.

    Count the units that a fund ever opened in a symbol, and those it closed:
    oldest first means that unit n closed is unit n opened.  So the ends of all
    openings and closings on this one scale cut it into pieces, each of one
    lot and at most one closing trade, and no two trades need to be paired.
    """
    trades = equity_trades(holdings)
    priced = trades.join(nearest_closes(trades, daily_closes(equity_prices)), ["symbol", "file_dt"], "left")
    before, after = F.col("before"), F.col("after")
    crosses = F.signum(before) * F.signum(after) < 0
    grown = F.abs(after) - F.abs(before)
    closed = F.when(crosses, F.abs(before)).otherwise(-grown).cast(WIDE_MONEY)
    opened = F.when(crosses, F.abs(after)).otherwise(grown).cast(WIDE_MONEY)
    parts = F.explode(F.array(
        F.struct(F.lit(True).alias("opens"), (after < 0).alias("short"), opened.alias("units")),
        F.struct(F.lit(False).alias("opens"), (before < 0).alias("short"), closed.alias("units")),
    ))
    sides = ["fund_nm", "symbol", "short"]
    each = priced.select("fund_nm", "symbol", F.struct("file_dt", "price").alias("trade"), parts.alias("part")).select("fund_nm", "symbol", "trade", "part.*").where("units > 0")
    end = F.sum("units").over(Window.partitionBy(*sides, "opens").orderBy("trade.file_dt").rowsBetween(Window.unboundedPreceding, 0))
    ends = each.withColumn("end", end.cast(WIDE_MONEY))

    down = Window.partitionBy(*sides).orderBy(F.col("end").desc())
    from_here = down.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "fund_nm", "symbol", "short",
        (F.col("end") - F.lead("end", 1, 0).over(down)).alias("units"),
        F.last(F.when(F.col("opens"), F.col("trade")), ignorenulls=True).over(from_here).alias("opening"),
        F.last(F.when(~F.col("opens"), F.col("trade")), ignorenulls=True).over(from_here).alias("closing"),
    ).where("units > 0")
    quantity = F.when(F.col("short"), -F.col("units")).otherwise(F.col("units")).cast(WIDE_MONEY)
    return pieces.select(
        "fund_nm", "symbol", F.col("opening.file_dt").alias("open_dt"), F.col("closing.file_dt").alias("close_dt"), quantity.alias("quantity"),
        (quantity.cast("double") * (F.col("closing.price") - F.col("opening.price"))).alias("gain"),
    )
