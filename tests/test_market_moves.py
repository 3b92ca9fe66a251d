"""Returns, value at risk and missing symbols against plain Python."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from fundlake.operators import market_moves
from fundlake.plans import reports as R
from fundlake.schema import HOLDINGS_DDL
from fundlake.sources import tables as t
from tests.conftest import sf_dir

PRICES = "SYMBOL string, DATETIME timestamp_ntz, PRICE float"


def close_of(rows, weekdays=False):
    """{symbol: {date: close}} of quotes as (symbol, time, price)."""
    best = {}
    for symbol, time, price in rows:
        if price is not None and symbol is not None and not (weekdays and time.weekday() > 4):
            key = symbol, time.date()
            best[key] = max(best.get(key, (time, price)), (time, price))
    closes = defaultdict(dict)
    for (symbol, day), (_, price) in best.items():
        closes[symbol][day] = price
    return closes


def expected_returns(lines, quotes):
    closes = close_of(quotes)

    def price(symbol, day):
        return next((closes[symbol][d] for d in (day - dt.timedelta(k) for k in range(8)) if d in closes.get(symbol, {})), None)

    dates = defaultdict(set)
    for r in lines:
        dates[r.fund_nm].add(r.file_dt)
    out = {}
    for fund, days in dates.items():
        for before, now in zip(sorted(days), sorted(days)[1:]):
            mine = [r for r in lines if (r.fund_nm, r.file_dt, r.financial_type) == (fund, before, "Equities")]
            moves = [(float(r.market_value), price(r.symbol, before), price(r.symbol, now)) for r in mine if r.market_value is not None]
            moves = [(v, b, a) for v, b, a in moves if b and a is not None]
            gross = sum(abs(v) for v, _, _ in moves)
            out[fund, now] = before, len(mine), len(moves), sum(v * (a / b - 1) for v, b, a in moves) / gross if gross else None
    return out


def expected_risk(lines, quotes, scenarios=250):
    returns, closes = defaultdict(dict), close_of(quotes, weekdays=True)
    for symbol, by_day in closes.items():
        days = sorted(by_day)
        for a, b in zip(days, days[1:]):
            if by_day[a]:
                returns[b][symbol] = by_day[b] / by_day[a] - 1
    books = defaultdict(lambda: defaultdict(Decimal))
    for r in lines:
        if r.financial_type == "Equities":
            books[r.fund_nm, r.file_dt][r.symbol] += r.market_value or 0
    out = {}
    for (fund, day), book in books.items():
        used = [d for d in sorted(returns) if d <= day][-scenarios:]
        results = sorted(sum(float(p) * returns[d].get(s, 0) for s, p in book.items()) for d in used)
        unpriced = sum(p for s, p in book.items() if not any(s in returns[d] for d in used))
        out[fund, day] = len(used), sum(book.values()), unpriced, -results[math.ceil(len(used) / 20) - 1] if used else None
    return out


def same(got, want):
    return got == want or None not in (got, want) and math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-4)


@pytest.fixture(params=["odd", "built"])
def funds(spark, request):
    """(holdings, equity prices): the table with odd rows, and one with gaps of 7 and 8 days and weekend quotes."""
    if request.param == "odd":
        folder = sf_dir("0.001").replace("sf0.001", "odd")
        few = [r.fund_nm for r in t.holdings(spark, folder).select("fund_nm").distinct().orderBy("fund_nm").limit(12).collect()]
        held = t.holdings(spark, folder)
        return held.where(held.fund_nm.isin(few)), t.read_table(spark, folder, t.EQUITY_PRICES)
    first = dt.datetime(2023, 1, 2)
    quotes = [("A", first + dt.timedelta(days=i), 10.0 + i % 7) for i in range(0, 400)]
    quotes += [("Z", dt.datetime(2024, 1, 20 + k), 0.0) for k in range(2)] + [("B", dt.datetime(2024, 1, 24), 5.0), ("B", dt.datetime(2024, 2, 21), 6.0), ("C", dt.datetime(2024, 1, 23), 5.0), ("C", dt.datetime(2024, 2, 29), 6.0), ("B", dt.datetime(2024, 1, 24, 16), None)]
    lines = []
    for day in (dt.date(2022, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 28)):
        for symbol, value in (("A", 100), ("A", 100), ("B", -50), ("C", 70), ("Z", 1), (None, 5), ("a", None)):
            lines.append(("Equities", symbol, "n", None, None, None, None, None if value is None else Decimal(value), "F", "f", day))
    lines.append(("CASH", None, None, None, None, None, None, None, "F", "f", dt.date(2024, 3, 15)))
    return spark.createDataFrame(lines, HOLDINGS_DDL), spark.createDataFrame(quotes, PRICES)


def test_buy_and_hold_return(funds):
    holdings, prices = funds
    want = expected_returns(holdings.collect(), [tuple(r) for r in prices.select("SYMBOL", "DATETIME", "PRICE").collect()])
    got = market_moves.fund_buy_and_hold_return(holdings, prices).collect()
    assert len(got) == len(want) > 0
    for r in got:
        before, lines, priced, value = want[r.fund_nm, r.file_dt]
        assert (r.prev_dt, r.n_lines, r.n_priced) == (before, lines, priced) and same(r.hold_return, value)


def test_value_at_risk(funds):
    holdings, prices = funds
    want = expected_risk(holdings.collect(), [tuple(r) for r in prices.select("SYMBOL", "DATETIME", "PRICE").collect()])
    got = market_moves.fund_value_at_risk(holdings, prices).collect()
    assert len(got) == len(want) > 0
    for r in got:
        n, book, unpriced, risk = want[r.fund_nm, r.file_dt]
        assert (r.n_scenarios, r.book_value, r.unpriced_value) == (n, book, unpriced) and same(r.var_95, risk)


def test_value_at_risk_with_funds_dealt_out(funds, monkeypatch):
    monkeypatch.setattr(market_moves, "STATEMENTS_TOGETHER", 1)
    test_value_at_risk(funds)


def test_missing_symbols_follow_the_first_step_with_one_candidate(spark):
    folder = sf_dir("0.001").replace("sf0.001", "odd")
    held = [(r.financial_type, r.symbol, r.sedol_isin, r.security_name) for r in t.holdings(spark, folder).collect()]
    masters = {"Equities": [(r.SYMBOL, r.SECURITY_NAME) for r in t.read_table(spark, folder, t.EQUITY_REFERENCE).collect()],
               "Government Bond": [(r.ISIN, r.SECURITY_NAME) for r in t.read_table(spark, folder, t.BOND_REFERENCE).collect()]}
    masters = {k: [(code, name) for code, name in rows if code] for k, rows in masters.items()}
    codes = {k: {code for code, _ in rows} for k, rows in masters.items()}

    def loose(text):
        return None if text is None else " ".join(text.split()).casefold()

    found = defaultdict(set)
    for kind, rows in masters.items():
        for code, name in rows:
            found[kind, "symbol", loose(code)].add(code)
            found[kind, "name", loose(name)].add(code)
            if kind == "Government Bond":
                found[kind, "identifier", code].add(code)
    for kind, symbol, identifier, _ in held:
        if kind in codes and symbol in codes[kind]:
            found[kind, "identifier", identifier].add(symbol)
    want = defaultdict(int)
    for line in held:
        kind, symbol, identifier, name = line
        if kind in codes and symbol not in codes[kind]:
            tried = (("symbol", loose(symbol)), ("identifier", identifier), ("name", loose(name)))
            hits = [(next(iter(found[kind, m, k])), m) for m, k in tried if k is not None and len(found[kind, m, k]) == 1]
            want[line, hits[0] if hits else (None, None)] += 1
    got = R.run_missing_symbol_resolution(spark, folder).collect()
    assert {((r.financial_type, r.symbol, r.sedol_isin, r.security_name), (r.found_symbol, r.method)): r.n_rows for r in got} == want
    assert {m for _, (_, m) in want} >= {"identifier", "name", None}
