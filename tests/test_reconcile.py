"""Price reconciliation on a small hand-built market."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from fundlake.operators import reconcile as rc
from fundlake.schema import HOLDINGS_SCHEMA
from fundlake.sources.tables import MarketData

TS = dt.datetime


def market(spark):
    eq_ref = spark.createDataFrame(
        [("AAA", "GB", "Alpha", "Tech", "Soft", "GBP"), ("BBB", "GB", "Beta", "Tech", "Soft", "GBP")],
        "SYMBOL string, COUNTRY string, SECURITY_NAME string, SECTOR string, INDUSTRY string, CURRENCY string",
    )
    price_schema = lambda code: T.StructType([
        T.StructField(code, T.StringType()), T.StructField("DATETIME", T.TimestampNTZType()),
        T.StructField("PRICE", T.FloatType()),
    ])
    eq_px = spark.createDataFrame(
        [("AAA", TS(2023, 3, 30), 9.0), ("AAA", TS(2023, 3, 31), 11.0), ("AAA", TS(2023, 4, 28), 12.0)],
        price_schema("SYMBOL"),
    )
    bd_ref = spark.createDataFrame([("XS1", "Gilt A"), ("XS2", "Gilt B")], "ISIN string, SECURITY_NAME string")
    bd_px = spark.createDataFrame(
        [("XS1", TS(2023, 4, 27), 98.0), ("XS1", TS(2023, 4, 28), 99.5), ("XS2", TS(2023, 4, 27), 90.0)],
        price_schema("ISIN"),
    )
    return MarketData(eq_ref, eq_px, bd_ref, bd_px)


def holdings(spark):
    def row(ft, sym, name, price, fund, day):
        return (ft, sym, name, None, None if price is None else Decimal(str(price)), Decimal("1"), Decimal("0"),
                None, fund, f"{fund}.csv", dt.date.fromisoformat(day))

    return spark.createDataFrame([
        row("Equities", "AAA", "Alpha", 10, "F1", "2023-03-31"),
        row("Equities", "BBB", "Beta", 20, "F1", "2023-03-31"),
        row("Equities", "AAA", "Alpha", 12, "F1", "2023-04-30"),
        row("Equities", None, "Alpha", 10, "F2", "2023-03-31"),
        row("Government Bond", "XS1", "Gilt A", 100, "F1", "2023-04-30"),
        row("Government Bond", "XS2", "Gilt B", 90, "F1", "2023-04-30"),
        row("CASH", None, "Cash", None, "F1", "2023-03-31"),
    ], HOLDINGS_SCHEMA)


def test_reconciliation_hand_computed(spark):
    got = {
        (r.financial_type, r.fund_nm, r.file_dt.isoformat()): (
            float(r.instrument_price), r.reference_price, r.price_diff)
        for r in rc.price_reconciliation(holdings(spark), market(spark)).collect()
    }
    assert got == {
        ("Equities", "F1", "2023-03-31"): (30.0, 11.0, -1.0),
        ("Equities", "F1", "2023-04-30"): (12.0, None, None),
        ("Equities", "F2", "2023-03-31"): (10.0, None, None),
        ("Government Bond", "F1", "2023-04-30"): (100.0, 99.5, 0.5),
    }


def test_repeated_quotes_multiply(spark):
    m = market(spark)
    doubled = MarketData(m.equity_reference, m.equity_prices.unionByName(m.equity_prices), m.bond_reference, m.bond_prices)
    got = {(r.fund_nm, r.file_dt.isoformat()): float(r.instrument_price)
           for r in rc.equity_price_recon(holdings(spark), doubled).collect()}
    # the priced AAA line counts twice, the unpriced BBB line once
    assert got[("F1", "2023-03-31")] == 40.0


def test_unpriced_reasons(spark):
    got = sorted((r.financial_type, r.symbol or "", r.reason) for r in rc.unpriced_holdings(holdings(spark), market(spark)).collect())
    assert got == sorted([
        ("Equities", "BBB", "no_quote"),
        ("Equities", "AAA", "no_quote"),
        ("Equities", "", "no_symbol"),
        ("Government Bond", "XS2", "no_quote"),
    ])


def test_price_breaks_relative_tolerance(spark):
    got = [(r.symbol, round(r.rel_diff, 6)) for r in rc.price_breaks(holdings(spark), market(spark)).collect()]
    assert sorted(got) == [("AAA", round(-1 / 11, 6)), ("XS1", round(0.5 / 99.5, 6))]
