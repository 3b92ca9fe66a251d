"""Landing checks over the odd landing table against plain-Python versions."""

import datetime as dt
import os
import re

import duckdb

from fundlake.operators import landing as L
from fundlake.sources.tables import statement_files
from tests.brute_csv import parse

TOKENS = {"", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "n/a", "None"}
LAYOUTS = [r"(.*)\.(\d{2}-\d{2}-\d{4}) *.(.*)", r"(.*)\.(\d{2}_\d{2}_\d{4})\.(.*)",
           r"(.*)\.(\d{4}-\d{2}-\d{2})\.(.*)", r"(.*)\.(\d{8})\.(.*)"]


def odd_files():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return folder, duckdb.connect().execute(
        f"SELECT file_path, content FROM '{folder}/statement_files.parquet'").fetchall()


def manifest(name):
    for i, pat in enumerate(LAYOUTS, start=1):
        m = re.match(pat, name)
        if not m:
            continue
        raw = m.group(2)
        if i == 1:
            mm, dd = (raw[:2], raw[3:5]) if ("Zentha" in name or "Orvex" in name) else (raw[3:5], raw[:2])
            y = raw[6:]
        elif i == 2:
            mm, dd = (raw[:2], raw[3:5]) if "Qirra" in name else (raw[3:5], raw[:2])
            y = raw[6:]
        elif i == 3:
            y, mm, dd = raw[:4], raw[5:7], raw[8:]
        else:
            y, mm, dd = raw[:4], raw[4:6], raw[6:]
            raw = f"{y}-{mm}-{dd}"
        try:
            day = dt.date(int(y), int(mm), int(dd))
        except ValueError:
            day = None
        return m.group(1), raw, day, i
    return None, None, None, None


def reason(name, content):
    if not name.endswith(".csv"):
        return "skip"
    fund, raw, day, rule = manifest(name)
    recs = parse(content)
    if content == "":
        return "empty"
    if rule is None:
        return "name"
    if day is None:
        return "date"
    if not recs or len(recs[0]) != 8 or any(len(r) != 8 for r in recs[1:]):
        return "width"
    plain = re.compile(r"[+-]?[0-9]*(\.[0-9]*)?")
    for r in recs[1:]:
        for f in r[4:8]:
            if f not in TOKENS and not (plain.fullmatch(f) and re.search("[0-9]", f)):
                return "number"
    return None


def test_manifest_matches_python_regex(spark):
    folder, files = odd_files()
    got = {r.file_path: (r.fund_nm, r.raw_date, r.file_dt, r.rule) for r in L.file_manifest(statement_files(spark, folder)).collect()}
    assert got == {p: manifest(p.rsplit("/", 1)[-1]) for p, _ in files}


def test_width_check_and_quarantine_match_python(spark):
    folder, files = odd_files()
    parsed = L.parsed_files(statement_files(spark, folder))
    widths = {r.file_path: (r.header_fields, r.min_fields, r.max_fields, r.width_ok)
              for r in L.statement_width_check(parsed).collect()}
    expected_widths = {}
    for p, c in files:
        if not p.rsplit("/", 1)[-1].endswith(".csv"):
            continue
        recs = parse(c)
        later = [len(r) for r in recs[1:]]
        header = len(recs[0]) if recs else 0
        expected_widths[p] = (header, min(later) if later else None, max(later) if later else None,
                              header == 8 and all(w == 8 for w in later))
    assert widths == expected_widths
    got = {r.file_path: r.reason for r in L.bad_file_quarantine(L.file_checks(parsed)).collect()}
    expected = {p: reason(p.rsplit("/", 1)[-1], c) for p, c in files}
    assert got == {p: r for p, r in expected.items() if r not in (None, "skip")}


def test_loaded_rows_match_python(spark):
    from decimal import ROUND_HALF_UP, Decimal

    folder, files = odd_files()
    expected = []
    for path, content in files:
        name = path.rsplit("/", 1)[-1]
        if reason(name, content) is not None:
            continue
        fund, _, day, _ = manifest(name)
        for rec in parse(content)[1:]:
            vals = [None if f in TOKENS else f for f in rec]
            for i in range(4, 8):
                if vals[i] is not None:
                    vals[i] = Decimal(vals[i]).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
            expected.append(tuple(vals) + (fund, name, day))
    rows = L.statement_rows(L.file_checks(L.parsed_files(statement_files(spark, folder))))
    got = [tuple(r) for r in rows.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_audit_and_late_files_match_python(spark):
    folder, _ = odd_files()
    rows = duckdb.connect().execute(
        f"SELECT file_path, content, modified_at FROM '{folder}/statement_files.parquet'").fetchall()
    checked = L.file_checks(L.parsed_files(statement_files(spark, folder)))
    audit = {r.file_nm: (r.fund_nm, r.file_dt, r.rows_loaded) for r in L.rows_per_file_audit(checked).collect()}
    late = {r.file_nm: (r.lag_days, r.modified_at) for r in L.late_statement_files(checked).collect()}
    exp_audit, exp_late = {}, {}
    for path, content, modified in rows:
        name = path.rsplit("/", 1)[-1]
        if reason(name, content) is not None:
            continue
        fund, _, day, _ = manifest(name)
        exp_audit[name] = (fund, day, max(len(parse(content)) - 1, 0))
        lag = (modified.date() - day).days
        if lag > 31:
            exp_late[name] = (lag, modified)
    assert audit == exp_audit
    assert late == exp_late
