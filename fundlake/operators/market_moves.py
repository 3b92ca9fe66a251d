"""What market prices did to the funds' equity books: returns, and value at risk."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import calendar_date
from fundlake.functions.numbers import safe_ratio
from fundlake.operators.exposure import neighbour_statements
from fundlake.operators.performance import equity_rows
from fundlake.operators.quotes import daily_closes
from fundlake.schema import WIDE_MONEY

#: Days whose quotes of one symbol are merged in one sorted pass.
MERGED_DAYS = 64
#: Statements of about a year whose results are added up in one task, 2 KB each.
STATEMENTS_TOGETHER = 65536
REPLAYED = ["fund_nm", "file_dt", "results", "unpriced"]


def price_as_of(requests: DataFrame, closes: DataFrame, max_age: int = 7) -> DataFrame:
    """The latest close up to each requested date, if at most ``max_age`` days old.

    ``requests`` has symbol and price_date, ``closes`` also close.  Quotes and
    requests of a symbol are merged in one pass in order of date.  A symbol's
    time is cut into blocks, so that a much-traded one doesn't depend on one
    task; quotes that a block's first days may need go to that block as well.
    Requests without a close are left out.
    """
    day = F.unix_date("price_date")
    blocks = F.sequence(F.floor(day / MERGED_DAYS), F.floor((day + max_age) / MERGED_DAYS))
    quoted = closes.select("symbol", "price_date", F.explode(blocks).alias("block"), F.struct("price_date", "close").alias("quote"))
    asked = requests.distinct().select("symbol", "price_date", F.floor(day / MERGED_DAYS).alias("block"), F.lit(None).cast(quoted.schema["quote"].dataType).alias("quote"))
    # on the same date the quote comes first
    so_far = Window.partitionBy("symbol", "block").orderBy("price_date", F.col("quote").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = quoted.unionByName(asked).withColumn("latest", F.last("quote", ignorenulls=True).over(so_far))
    fresh = F.date_diff("price_date", "latest.price_date") <= max_age
    return merged.where(F.col("quote").isNull() & fresh).select("symbol", "price_date", F.col("latest.close").alias("close"))


def fund_buy_and_hold_return(holdings: DataFrame, equity_prices: DataFrame, max_age: int = 7) -> DataFrame:
    """Return of each fund's equity book from one statement to the next, had it been left as it was.

    Lines count with their market value and their symbol's price change
    between both dates; lines without a value, or without a price at either
    date, are left out of the return.  One row for every statement but a
    fund's first.
    """
    value = F.col("market_value").cast("double")
    books = equity_rows(holdings).groupBy("fund_nm", F.col("file_dt").alias("prev_dt"), "symbol").agg(
        F.count(F.lit(1)).alias("lines"), F.count("market_value").alias("valued"), F.sum(value).alias("value"), F.sum(F.abs(value)).alias("gross")
    )
    periods = neighbour_statements(holdings).where(F.col("prev_dt").isNotNull()).select("fund_nm", "file_dt", "prev_dt")
    held = periods.join(books, ["fund_nm", "prev_dt"], "left")
    requests = held.where("symbol IS NOT NULL").select("symbol", F.explode(F.array("prev_dt", "file_dt")).alias("price_date"))
    prices = price_as_of(requests, daily_closes(equity_prices), max_age)
    before = prices.select("symbol", F.col("price_date").alias("prev_dt"), F.col("close").cast("double").alias("before"))
    after = prices.select("symbol", F.col("price_date").alias("file_dt"), F.col("close").cast("double").alias("after"))
    priced = held.join(before, ["symbol", "prev_dt"], "left").join(after, ["symbol", "file_dt"], "left")
    move = F.when(F.col("before") != 0, F.col("after") / F.col("before") - 1)
    counted = move.isNotNull() & (F.col("valued") > 0)
    return priced.groupBy("fund_nm", "file_dt", "prev_dt").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines"),
        F.sum(F.when(counted, F.col("valued")).otherwise(0)).alias("n_priced"),
        safe_ratio(F.sum(F.when(counted, F.col("value") * move)), F.sum(F.when(counted, F.col("gross")))).alias("hold_return"),
    )


def daily_returns(equity_prices: DataFrame) -> DataFrame:
    """(symbol, price_date, ret) between consecutive closes; none after a close of 0."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("price_date")).cast("double")
    moved = daily_closes(equity_prices).withColumn("ret", F.when(before != 0, F.col("close").cast("double") / before - 1))
    return moved.where(F.col("ret").isNotNull()).select("symbol", "price_date", "ret")


def _scenarios_before(dates: DataFrame, days: DataFrame) -> DataFrame:
    """(file_dt, last): number of the last of the numbered ``days`` up to each date; both tables are as small as a calendar."""
    marked = days.select(F.col("price_date").alias("file_dt"), "n").unionByName(dates.withColumn("n", F.lit(None).cast("int")))
    so_far = Window.orderBy("file_dt", F.col("n").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("last", F.coalesce(F.max("n").over(so_far), F.lit(0))).where(F.col("n").isNull()).select("file_dt", "last")


def _replayed(scenarios: int):
    """Function that adds up what each statement's positions gain on each of its days.

    Rows come in order of part and symbol, a symbol's moves before its
    positions, so that only the sums of one part's statements are kept.
    """

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        part, priced, windows, counts = None, None, None, None

        def results() -> pa.RecordBatch:
            funds, dates = zip(*sums) if sums else ((), ())
            columns = [pa.array(funds, pa.string()), pa.array(dates, pa.date32()), pa.array(list(sums.values()), pa.list_(pa.float64())), pa.nulls(len(sums), pa.decimal128(38, 10))]
            return pa.RecordBatch.from_arrays(columns, REPLAYED)

        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            unpriced = []
            keys = zip(*(columns[name].to_pylist() for name in ("part", "block", "symbol", "last", "fund_nm", "file_dt", "value")))
            for i, (at, block, symbol, last, fund, day, value) in enumerate(keys):
                if at != part:
                    yield results()
                    sums, part = {}, at
                if last is None:
                    moves = np.zeros((2, 2 * scenarios))
                    places = columns["days"][i].values.to_numpy() - (block - 1) * scenarios - 1
                    moves[:, places] = columns["returns"][i].values.to_numpy(), np.ones(len(places))
                    windows = np.lib.stride_tricks.sliding_window_view(moves[0], scenarios)
                    counts, priced = np.lib.stride_tricks.sliding_window_view(moves[1], scenarios).sum(axis=1), (at, symbol)
                    continue
                total = sums.get((fund, day))
                if total is None:
                    total = sums[fund, day] = np.zeros(scenarios)
                if priced == (at, symbol) and counts[last - block * scenarios]:
                    total += value * windows[last - block * scenarios]
                else:
                    unpriced.append(i)
            left = batch.take(pa.array(unpriced, pa.int64()))
            yield pa.RecordBatch.from_arrays([left.column("fund_nm"), left.column("file_dt"), pa.nulls(len(unpriced), pa.list_(pa.float64())), left.column("position")], REPLAYED)
        yield results()

    return replay


def fund_value_at_risk(holdings: DataFrame, equity_prices: DataFrame, scenarios: int = 250, one_in: int = 20) -> DataFrame:
    """One-day value at risk of each fund's equity book, by replaying the market's latest daily moves.

    Every trading day among the last ``scenarios`` up to the statement date is
    one scenario: each position moves as its symbol did on that day.  The
    value at risk is the loss that one in ``one_in`` scenarios reaches.

    Positions times moves is a sparse matrix product.  Moves are kept in
    blocks of two times ``scenarios`` days of a symbol, which overlap, so that
    each position meets exactly one block that has all its days.  The moves
    travel to the statements, and each statement's results are added up where
    they meet: a row for each position and day would be ``scenarios`` times
    the positions.
    """
    weekday = ~F.dayofweek(calendar_date(F.col("DATETIME"))).isin(1, 7)
    returns = daily_returns(equity_prices.where(weekday))
    # one row for each trading day
    days = returns.select("price_date").distinct().withColumn("n", F.row_number().over(Window.orderBy("price_date")))
    rows = equity_rows(holdings)
    # a block's days are about a year; funds are dealt out so that the sums of a part fit in memory
    by_year = rows.select("fund_nm", "file_dt").distinct().groupBy(F.year("file_dt")).count()
    groups = math.ceil((by_year.agg(F.max("count")).first()[0] or 1) / STATEMENTS_TOGETHER)

    block = F.floor((F.col("n") - 1) / scenarios)
    moves = returns.join(F.broadcast(days), "price_date").select("symbol", F.explode(F.array(block, block + 1)).alias("block"), F.struct("n", "ret").alias("move"))
    blocks = moves.groupBy("symbol", "block").agg(F.collect_list("move").alias("moves")).select(
        "symbol", "block", F.col("moves.n").alias("days"), F.col("moves.ret").alias("returns"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("funds")
    )
    last = F.broadcast(_scenarios_before(rows.select("file_dt").distinct(), days))
    positions = rows.groupBy("fund_nm", "file_dt", "symbol").agg(F.coalesce(F.sum("market_value"), F.lit(0)).cast(WIDE_MONEY).alias("position"))
    placed = positions.join(last, "file_dt").select(
        "*", F.floor((F.col("last") - 1) / scenarios).alias("block"), F.pmod(F.hash("fund_nm"), F.lit(groups)).alias("funds"), F.col("position").cast("double").alias("value")
    )
    together = blocks.unionByName(placed, allowMissingColumns=True).withColumn("part", F.col("block") * groups + F.col("funds"))
    ordered = together.repartition("part").sortWithinPartitions("part", "symbol", F.col("last").asc_nulls_first())
    replayed = ordered.mapInArrow(_replayed(scenarios), "fund_nm string, file_dt date, results array<double>, unpriced decimal(38,10)")

    totals = rows.groupBy("fund_nm", "file_dt").agg(F.coalesce(F.sum("market_value"), F.lit(0)).cast(WIDE_MONEY).alias("book")).join(last, "file_dt")
    books = totals.unionByName(replayed, allowMissingColumns=True).groupBy("fund_nm", "file_dt").agg(
        F.max("last").alias("last"), F.max("book").alias("book_value"), F.coalesce(F.sum("unpriced"), F.lit(0)).cast(WIDE_MONEY).alias("unpriced_value"),
        F.first("results", ignorenulls=True).alias("results"),
    )
    n = F.least("last", F.lit(scenarios))
    # the days before the first scenario are at the front
    worst = F.try_element_at(F.sort_array(F.slice("results", scenarios + 1 - n, n)), F.ceil(n / one_in).cast("int"))
    return books.select("fund_nm", "file_dt", n.cast("int").alias("n_scenarios"), "book_value", "unpriced_value", F.when(n > 0, 0 - worst).alias("var_95"))
