"""Lots matched oldest first, against a queue in plain Python."""

import datetime as dt
import math
from collections import defaultdict, deque
from decimal import Decimal

from fundlake.operators import quality, tax_lots
from fundlake.plans import reports as R
from fundlake.schema import HOLDINGS_DDL
from fundlake.sources import tables as t
from tests.conftest import sf_dir
from tests.test_market_moves import PRICES, close_of


def expected_lots(lines, quotes):
    closes, dates, held = close_of(quotes), defaultdict(set), defaultdict(Decimal)
    for r in lines:
        dates[r.fund_nm].add(r.file_dt)
        if r.financial_type == "Equities" and r.symbol is not None:
            held[r.fund_nm, r.symbol, r.file_dt] += r.quantity or 0

    def price(symbol, day):
        known = sorted(closes.get(symbol, {}))
        return closes[symbol][max((d for d in known if d <= day), default=known[0])] if known else None

    out = {}
    for fund, symbol in {k[:2] for k in held}:
        lots, position = deque(), Decimal(0)
        for day in sorted(dates[fund]):
            after = held.get((fund, symbol, day), Decimal(0))
            change, position = after - position, after
            while change and lots and (lots[0][1] > 0) != (change > 0):
                opened, left = lots[0]
                part = left if abs(left) <= abs(change) else -change
                a, b = price(symbol, opened), price(symbol, day)
                out[fund, symbol, opened, day] = part, None if a is None else float(part) * (b - a)
                change += part
                lots[0] = opened, left - part
                if not lots[0][1]:
                    lots.popleft()
            if change:
                lots.append((day, change))
        out |= {(fund, symbol, opened, None): (left, None) for opened, left in lots}
    return out


def check(got, want):
    found = {(r.fund_nm, r.symbol, r.open_dt, r.close_dt): (r.quantity, r.gain) for r in got}
    assert len(got) == len(found) and found.keys() == want.keys()
    for key, (quantity, gain) in want.items():
        assert found[key][0] == quantity
        assert found[key][1] is None if gain is None else math.isclose(found[key][1], gain, rel_tol=1e-9, abs_tol=1e-6)


def test_lots_close_oldest_first_through_gaps_and_changes_of_side(spark):
    # positions made up for the test; None stands for a statement without the symbol
    books = {
        "A": [10, 25, 5, -7, None, 3, 3, 0, -4, -9, -2], "B": [None, -5, 5, 5, None, None, 8, 2, 2, 2, 1], "C": [4] * 11,
    }
    months = [dt.date(2023, 1, 31) + dt.timedelta(30 * i) for i in range(11)]
    rows = [("CASH", None, None, None, None, None, None, None, "F", "f.csv", day) for day in months]
    for symbol, held in books.items():
        rows += [("Equities", symbol, None, None, None, Decimal(q), None, None, "F", "f.csv", day) for day, q in zip(months, held) if q is not None]
    rows.append(("Equities", "A", None, None, None, None, None, None, "F", "f.csv", months[0]))
    rows.append(("Equities", None, None, None, None, Decimal(9), None, None, "F", "f.csv", months[0]))
    quotes = [("A", dt.datetime.combine(day, dt.time()) + dt.timedelta(3), 10.0 + i * i) for i, day in enumerate(months)] + [("B", dt.datetime(2023, 6, 1), 7.0), ("B", dt.datetime(2023, 6, 2), None)]
    holdings = spark.createDataFrame(rows, HOLDINGS_DDL)
    got = tax_lots.tax_lot_matching(holdings, spark.createDataFrame(quotes, PRICES)).collect()
    check(got, expected_lots(holdings.collect(), quotes))
    assert tax_lots.tax_lot_matching(holdings.limit(0), spark.createDataFrame([], PRICES)).count() == 0


def test_lots_of_all_funds(spark):
    folder = sf_dir("0.001")
    lines = quality.holdings_dedup(t.holdings(spark, folder)).collect()
    quotes = [tuple(r) for r in t.read_table(spark, folder, t.EQUITY_PRICES).select("SYMBOL", "DATETIME", "PRICE").collect()]
    check(R.run_tax_lot_matching(spark, folder).collect(), expected_lots(lines, quotes))
