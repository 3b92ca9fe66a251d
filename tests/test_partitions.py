"""Large tables are dealt over more tasks, and whole rows travel no more often than needed."""

import datetime as dt

from fundlake.operators import  quality, quotes, tax_lots
from fundlake.schema import HOLDINGS_DDL


def test_quotes_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(quotes, "QUOTES_TOGETHER", 2)
    at = dt.datetime(2024, 1, 1)
    equities = spark.createDataFrame([("A", at, 1.0), ("A", at.replace(hour=9), 2.0), ("B", at, 1.0), ("A", at, None)], "SYMBOL string, DATETIME timestamp, PRICE float")
    bonds = spark.createDataFrame([("A", at, 5.0)], "ISIN string, DATETIME timestamp, PRICE float")
    found = quotes.price_quote_duplicates(equities, bonds)
    assert [tuple(r) for r in found.collect()] == [("equity", "A", at.date(), 3, 2, 1.0, 2.0)]
    assert found.rdd.getNumPartitions() == 3


def _lines(spark, n):
    return spark.createDataFrame([("Equities", f"S{i}", None, None, None, None, None, None, "F", "f", dt.date(2024, 1, 1)) for i in range(n)], HOLDINGS_DDL)


def test_undoing_repeated_loads_moves_rows_once(spark):
    plan = quality.holdings_dedup(_lines(spark, 3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_trades_are_found_with_one_move_of_lines_and_one_of_positions(spark):
    plan = tax_lots.equity_trades(_lines(spark, 3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 5  # three of them move statement dates
