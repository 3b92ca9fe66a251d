"""The stored reconciliation, the check of loads and the cause of price breaks."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from fundlake.operators import landing as L
from fundlake.operators import reconcile as rc
from fundlake.plans import loading as LD
from fundlake.plans import stored_reconciliation as SR
from fundlake.plans.warehouse import warehouse_with_holdings
from fundlake.schema import HOLDINGS_COLUMNS, RECON_REPORT_COLUMNS
from fundlake.sources import tables as t
from tests.conftest import assert_rows_equal, sf_dir, spark_rows

HEADER = "TYPE,TICKER,NAME,ID,PX,QTY,RPL,MV\n"
LINE = "Equities,AAA,Alpha,1,1,1,1,1\n"


def odd_dir():
    return sf_dir("0.001").replace("sf0.001", "odd")


def landing(spark, files):
    return spark.createDataFrame([(f"/landing/{n}", m, c) for n, c, m in files], "file_path string, modified_at timestamp_ntz, content string")


def same_as_full_run(wh, report, market):
    full = rc.price_reconciliation(wh.holdings(), market).select(*RECON_REPORT_COLUMNS)
    assert_rows_equal(spark_rows(report.select(*RECON_REPORT_COLUMNS)), spark_rows(full))


def test_late_file_rewrites_its_own_groups(spark):
    folder = odd_dir()
    market = t.market_data(spark, folder)
    wh = warehouse_with_holdings(spark, "late", t.holdings(spark, folder))
    first = SR.incremental_reconciliation(t.statement_files(spark, folder), wh, market)
    same_as_full_run(wh, first, market)
    before = {tuple(r)[:3] for r in first.collect()}
    late = landing(spark, [("Late.31-01-2031.csv", HEADER + LINE, dt.datetime(2031, 3, 1))])
    second = SR.incremental_reconciliation(late, wh, market)
    same_as_full_run(wh, second, market)
    new = ("Equities", "Late", dt.date(2031, 1, 31))
    assert {tuple(r)[:3] for r in second.where("refreshed").collect()} == {new} and new not in before
    # a correction without lines takes the group, and with it the date, out of the report
    emptied = SR.incremental_reconciliation(landing(spark, [("Late.31-01-2031 corrected.csv", HEADER, dt.datetime(2031, 4, 1))]), wh, market)
    assert {tuple(r)[:3] for r in emptied.collect()} == before and emptied.where("refreshed").count() == 0


def test_a_stopped_refresh_is_made_up_for(spark, monkeypatch):
    market = t.market_data(spark, odd_dir())
    wh = warehouse_with_holdings(spark, "stopped", t.holdings(spark, odd_dir()).limit(50))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(SR, "_replace_groups", stop)
        SR.incremental_reconciliation(landing(spark, [("One.31-01-2031.csv", HEADER + LINE, dt.datetime(2031, 3, 1))]), wh, market)
    report = SR.incremental_reconciliation(landing(spark, [("Two.31-01-2031.csv", HEADER + LINE, dt.datetime(2031, 3, 1))]), wh, market)
    same_as_full_run(wh, report, market)
    assert {r.fund_nm for r in report.where("refreshed").collect()} == {"One", "Two"}


def test_load_verification_names_each_fault(spark):
    names = ["Good", "Lost", "Short", "Twice", "Other", "Empty"]
    body = {n: LINE + LINE + LINE.replace("AAA", "BBB") for n in names} | {"Empty": ""}
    files = landing(spark, [(f"{n}.31-01-2024.csv", HEADER + body[n], dt.datetime(2024, 2, 1)) for n in names])
    checked = L.file_checks(L.parsed_files(files))
    rows = [r for r in L.statement_rows(checked).collect()]
    held = []
    for r in rows:
        change = {"Lost": [], "Short": [r] if r.symbol == "AAA" else [], "Twice": [r, r]}
        held += change.get(r.fund_nm, [r])
    held.append(next(r for r in rows if r.fund_nm == "Other"))
    holdings = spark.createDataFrame(held, L.statement_rows(checked).schema)
    got = {r.file_nm.split(".")[0]: tuple(r)[1:] for r in L.load_verification(checked, holdings).collect()}
    assert got == {
        "Good": (3, 3, 0, 0, "exact"), "Lost": (3, 0, 3, 0, "absent"), "Short": (3, 2, 1, 0, "partial"),
        "Twice": (3, 6, 0, 3, "repeated"), "Other": (3, 4, 0, 1, "altered"), "Empty": (0, 0, 0, 0, "exact"),
    }


def test_load_verification_matches_counts_in_python(spark):
    folder = odd_dir()
    checked = L.file_checks(L.parsed_files(t.statement_files(spark, folder)))
    expected, held = defaultdict(Counter), defaultdict(Counter)
    for r in L.statement_rows(checked).select(*HOLDINGS_COLUMNS).collect():
        expected[r.file_nm][tuple(r)] += 1
    for r in t.holdings(spark, folder).select(*HOLDINGS_COLUMNS).collect():
        held[r.file_nm][tuple(r)] += 1
    got = LD.run_load_verification(spark, folder).collect()
    assert {r.file_nm for r in got} == {r.file_nm for r in L.loadable_files(checked).select("file_nm").collect()}
    for r in got:
        e, h = expected[r.file_nm], held[r.file_nm]
        assert (r.expected_rows, r.held_rows, r.missing_rows, r.extra_rows) == (e.total(), h.total(), (e - h).total(), (h - e).total())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_break_cause_matches_python(spark, folder):
    folder = sf_dir("0.001").replace("sf0.001", folder)
    h, market = t.holdings(spark, folder), t.market_data(spark, folder)
    pairs = [r for r in rc.all_price_matches(h, market).collect() if r.price is not None and r.reference_price]
    funds, groups = defaultdict(lambda: defaultdict(set)), defaultdict(list)
    for r in pairs:
        funds[r.financial_type, r.symbol, r.file_dt][r.price].add(r.fund_nm)
        groups[r.financial_type, r.symbol, r.file_dt, r.reference_price].append(r)

    def breaks(price, reference):
        return abs((float(price) - reference) / reference) > 0.001

    expected = []
    for key, rows in groups.items():
        breaking = {r.fund_nm for r in rows if breaks(r.price, key[3])}
        votes = sorted(((len(f), p) for p, f in funds[key[:3]].items()), reverse=True)
        common = votes[0][1] if votes[0][0] > 1 and (len(votes) == 1 or votes[1][0] < votes[0][0]) else None
        cause = "unclear" if common is None else "quote" if breaks(common, key[3]) else "fund"
        if breaking:
            expected.append((*key, len({r.fund_nm for r in rows}), len(breaking), common, cause))
    assert_rows_equal(spark_rows(rc.price_break_cause(h, market)), expected)
