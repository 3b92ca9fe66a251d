"""Amounts at the edge of what a decimal holds, odd quotes, and funds with many positions."""

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from fundlake.functions.csv_text import parse_csv_text
from fundlake.operators.landing import has_bad_number
from fundlake.operators.quality import market_value_check


def test_market_value_check_is_exact_at_every_size(spark):
    getcontext().prec = 60
    rng, rows = random.Random(3), []
    place = Decimal("1E-10")
    for i in range(400):
        price, quantity = (Decimal(rng.randrange(-(10**k), 10**k)) * place for k in (rng.randrange(8, 25), rng.randrange(8, 25)))
        value = price * quantity
        if abs(value) < 10**14:
            value += (Decimal("0.01") + Decimal("0.0001") * abs(value)) * rng.choice([0, 1, -1, 2])
        value = min(max(value, Decimal(-(10**14))), Decimal(10**14)).quantize(place)
        rows.append((str(i), price, quantity, value))
    frame = spark.createDataFrame(rows, "symbol string, price decimal(25,10), quantity decimal(25,10), market_value decimal(25,10)")
    for c in ("fund_nm", "file_nm", "file_dt"):
        frame = frame.withColumn(c, F.lit(None).cast("string"))
    got = {r.symbol: r.expected for r in market_value_check(frame).collect()}
    want = {}
    for i, price, quantity, value in rows:
        product = price * quantity
        if abs(product - value) > Decimal("0.01") + Decimal("0.0001") * abs(value):
            want[i] = product.quantize(place, ROUND_HALF_UP) if abs(product) < 10**26 else None
    assert {k for k in got} == {k for k in want}
    assert all(v is None or got[k] == v for k, v in want.items())


def test_quotes_inside_a_field_and_numbers_that_do_not_load(spark):
    # texts made up for the test
    texts = ['x"a,b"y,2', '"a,b",c', 'a"b,c', "1,2"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_csv_text(F.col("t")).alias("r"))
    assert [r.r for r in got.orderBy("i").collect()] == [[['x"a,b"y', "2"]], [["a,b", "c"]], [['a"b', "c"]], [["1", "2"]]]
    amounts = [("12", False), ("12\n", True), ("1" * 16, True), ("1" * 15, False), ("NA", False), ("1.", False), (".", True)]
    rows = [(a, [["h"] * 8, ["s", "s", "s", "s", a, "1", "1", "1"]]) for a, _ in amounts]
    checked = spark.createDataFrame(rows, "a string, r array<array<string>>").select("a", has_bad_number(F.col("r")).alias("bad"))
    assert {r.a: r.bad for r in checked.collect()} == dict(amounts)
