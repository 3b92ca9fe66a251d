"""Market-data operators against plain-Python versions on small built series."""

import datetime as dt
import math
import statistics

import numpy as np

from fundlake.operators import quotes as q


def test_rolling_volatility_with_a_zero_close(spark):
    prices = [1.0 + 0.01 * ((i * 7) % 5) for i in range(30)]
    prices[24] = 0.0
    rows = [("Z", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    # a second quote later on one day replaces the first
    rows.append(("Z", dt.datetime(2024, 1, 3, 16, 30), 9.0))
    df = spark.createDataFrame(rows, "SYMBOL string, DATETIME timestamp_ntz, PRICE float")
    got = {r.price_date: r.vol_21 for r in q.rolling_volatility(df).collect()}
    closes = [float(np.float32(p)) for p in prices]
    closes[2] = 9.0
    rets = [None] + [closes[i] / closes[i - 1] - 1 if closes[i - 1] != 0 else None for i in range(1, 30)]
    expected = {}
    for i in range(30):
        past = [r for r in rets[: i + 1] if r is not None]
        if len(past) >= 21:
            expected[dt.date(2024, 1, 1) + dt.timedelta(days=i)] = statistics.stdev(past[-21:]) * math.sqrt(252)
    assert sorted(got) == sorted(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)


def test_month_last_quote_and_returns(spark):
    rows = [
        ("A", dt.datetime(2024, 1, 30), 10.0), ("A", dt.datetime(2024, 1, 31), 11.0),
        ("A", dt.datetime(2024, 1, 31), 12.0), ("A", dt.datetime(2024, 2, 15), None),
        ("A", dt.datetime(2024, 2, 14), 13.2), ("A", dt.datetime(2024, 4, 1), 5.0),
    ]
    eq = spark.createDataFrame(rows, "SYMBOL string, DATETIME timestamp_ntz, PRICE float")
    bd = spark.createDataFrame([], "ISIN string, DATETIME timestamp_ntz, PRICE float")
    last = q.security_month_last_quote(eq, bd)
    got = {r.month: (r.last_date.isoformat(), r.last_price) for r in last.collect()}
    assert got == {"2024-01": ("2024-01-31", 12.0), "2024-02": ("2024-02-14", float(np.float32(13.2))),
                   "2024-04": ("2024-04-01", 5.0)}
    rets = {r.month: (r.prev_month, round(r.ret, 6)) for r in q.security_monthly_returns(last).collect()}
    assert rets == {"2024-02": ("2024-01", round(float(np.float32(13.2)) / 12 - 1, 6))}
