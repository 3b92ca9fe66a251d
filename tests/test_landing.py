"""Statement file names, CSV splitting, checks and the row load."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.operators import landing as L
from tests.brute_csv import parse

LANDING_SCHEMA = "file_path string, modified_at timestamp_ntz, content string"


def landing(spark, files):
    """files: list of (name, content, modified_at)."""
    rows = [(f"/landing/external-funds/{n}", m or dt.datetime(2024, 1, 5, 12), c) for n, c, m in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


@pytest.mark.parametrize("name,fund,raw,file_dt,rule", [
    ("Applebead.28-02-2023 breakdown.csv", "Applebead", "28-02-2023", "2023-02-28", 1),
    ("Report-of-Zentha.03-04-2023.csv", "Report-of-Zentha", "03-04-2023", "2023-03-04", 1),
    ("Oak.03-04-2023 Orvex.csv", "Oak", "03-04-2023", "2023-03-04", 1),
    ("Qirra.03-04-2023.csv", "Qirra", "03-04-2023", "2023-04-03", 1),
    ("Oak Fund.03_04_2023.csv", "Oak Fund", "03_04_2023", "2023-04-03", 2),
    ("Qirra Growth.03_04_2023.csv", "Qirra Growth", "03_04_2023", "2023-03-04", 2),
    ("A+B 5%.2023-03-31.csv", "A+B 5%", "2023-03-31", "2023-03-31", 3),
    ("Elm.v2.20240229.csv", "Elm.v2", "2024-02-29", "2024-02-29", 4),
    ("Oak.31-09-2023.csv", "Oak", "31-09-2023", None, 1),
    ("Oak.2023-03-31 final.csv", None, None, None, None),
    ("notes.csv", None, None, None, None),
    (".2023-03-31.csv", "", "2023-03-31", "2023-03-31", 3),
])
def test_file_manifest(spark, name, fund, raw, file_dt, rule):
    r = L.file_manifest(landing(spark, [(name, "", None)])).collect()[0]
    assert r.file_nm == name
    assert (r.fund_nm, r.raw_date, r.rule) == (fund, raw, rule)
    assert r.file_dt == (None if file_dt is None else dt.date.fromisoformat(file_dt))


def test_file_discovery_lists_only_csv_names(spark):
    files = [("a.2024-01-31.csv", "x", None), ("_b.2024-01-31.csv", "", None), ("c.xlsx", "x", None),
             ("d.CSV", "x", None), (".e.csv", "é", None)]
    got = {r.file_nm: r.size_bytes for r in L.file_discovery(landing(spark, files)).collect()}
    assert got == {"a.2024-01-31.csv": 1, "_b.2024-01-31.csv": 0, ".e.csv": 2}


# Odd CSV texts made up for the test: quoted commas and line breaks, doubled
# quotes, CRLF, a byte-order mark, a missing final newline and empty fields.
ODD_TEXTS = [
    "",
    "h1,h2\n",
    "h1,h2",
    "﻿a,b\r\n1,2\r\n",
    'a,"b,c",d\n"x\ny",2,""\n',
    'q,"say ""hi""",z\n,,\n',
    "a,b\n\nc,d\n",
    'a,"open quote\nto the end',
    "a\rb,c\n",
]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_csv_split_matches_brute_force(spark, text):
    df = landing(spark, [("f.2024-01-31.csv", text, None)])
    got = [list(r.fields) for r in L.parsed_files(df).selectExpr("explode(records) AS fields").collect()]
    assert got == parse(text)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab,"\n\r ', max_size=6), min_size=1, max_size=4), max_size=4))
def test_csv_split_round_trip(spark, table):
    def quote(f):
        return '"' + f.replace('"', '""') + '"' if any(c in f for c in ',"\r\n') else f

    text = "".join(",".join(quote(f) for f in rec) + "\n" for rec in table)
    df = landing(spark, [("f.2024-01-31.csv", text, None)])
    got = [list(r.fields) for r in L.parsed_files(df).selectExpr("explode(records) AS fields").collect()]
    assert got == [list(rec) for rec in table]


HEADER = "Financial Type,Symbol,Security Name,SEDOL/ISIN,Price,Quantity,Realised P/L,Market Value\n"


def test_checks_and_reasons(spark):
    files = [
        ("Good.31-01-2024.csv", HEADER + "Equities,AAA,Alpha,0001234,1.5,10,NA,15\n", None),
        ("Empty.31-01-2024.csv", "", None),
        ("nolayout.csv", HEADER, None),
        ("Bad.31-09-2024.csv", HEADER, None),
        ("Wide.31-01-2024.csv", HEADER + "Equities,AAA,Alpha,1,1,1,1,1,extra\n", None),
        ("Short.31-01-2024.csv", HEADER + "Equities,AAA,Alpha,1,1,1,1\n", None),
        ("Comma.31-01-2024.csv", HEADER + 'Equities,AAA,Alpha,1,"1,234.5",1,1,1\n', None),
        ("HeaderOnly.31-01-2024.csv", HEADER, None),
    ]
    checked = L.file_checks(L.parsed_files(landing(spark, files)))
    reasons = {r.file_nm: r.reason for r in checked.collect()}
    assert reasons == {
        "Good.31-01-2024.csv": None, "Empty.31-01-2024.csv": "empty", "nolayout.csv": "name",
        "Bad.31-09-2024.csv": "date", "Wide.31-01-2024.csv": "width", "Short.31-01-2024.csv": "width",
        "Comma.31-01-2024.csv": "number", "HeaderOnly.31-01-2024.csv": None,
    }
    audit = {r.file_nm: r.rows_loaded for r in L.rows_per_file_audit(checked).collect()}
    assert audit == {"Good.31-01-2024.csv": 1, "HeaderOnly.31-01-2024.csv": 0}


def test_statement_rows_null_tokens_and_rounding(spark):
    body = (
        "Equities,AAA, Alpha ,0001234,1.123456789051,10,NA,\n"
        "CASH,USD,Cash,N/A,NULL,-5,+0.5,None\n"
        "Equities,AAA, Alpha ,0001234,1.123456789051,10,NA,\n"
    )
    rows = L.statement_rows(L.file_checks(L.parsed_files(landing(spark, [("Fund X.2024-01-31.csv", HEADER + body, None)])))).collect()
    assert len(rows) == 3
    r = rows[0]
    assert (r.security_name, r.sedol_isin, r.price, r.realised_p_l, r.market_value) == (
        " Alpha ", "0001234", Decimal("1.1234567891"), None, None)
    c = rows[1]
    assert (c.sedol_isin, c.price, c.quantity, c.realised_p_l) == (None, None, Decimal("-5"), Decimal("0.5"))
    assert (r.fund_nm, r.file_nm, r.file_dt) == ("Fund X", "Fund X.2024-01-31.csv", dt.date(2024, 1, 31))


def test_staging_matches_brute_force_on_landing_table(spark):
    import os

    import duckdb

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from fundlake.sources.tables import statement_files

    got = {(r.file_path, r.record_no): tuple(r)[2:] for r in L.statement_raw_staging(L.parsed_files(statement_files(spark, folder))).collect()}
    exp = {}
    for path, content in duckdb.connect().execute(f"SELECT file_path, content FROM '{folder}/statement_files.parquet'").fetchall():
        if path.rsplit("/", 1)[-1].endswith(".csv"):
            for i, rec in enumerate(parse(content)):
                exp[(path, i + 1)] = (len(rec),) + tuple(rec[j] if j < len(rec) else None for j in range(8))
    assert got == exp


def test_late_files(spark):
    files = [
        ("Fund.31-01-2024.csv", HEADER, dt.datetime(2024, 3, 3, 0, 1)),
        ("Fund.29-02-2024.csv", HEADER, dt.datetime(2024, 3, 31, 0, 0)),
    ]
    late = L.late_statement_files(L.file_checks(L.parsed_files(landing(spark, files)))).collect()
    assert [(r.file_nm, r.lag_days) for r in late] == [("Fund.31-01-2024.csv", 32)]
