"""Table management, the validated load, views, CSV export and JDBC."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundlake.operators import landing as L
from fundlake.operators.reconcile import price_reconciliation
from fundlake.plans import loading as LD
from fundlake.plans.warehouse import new_warehouse, warehouse_with_holdings
from fundlake.schema import HOLDINGS_COLUMNS, RECON_VIEW
from fundlake.sources import catalog, export
from fundlake.sources import tables as t
from tests.conftest import assert_rows_equal, sf_dir, spark_rows

HEADER = "TYPE,TICKER,NAME,ID,PX,QTY,RPL,MV\n"


def landing(spark, files):
    rows = [(f"/landing/external-funds/{n}", m, c) for n, c, m in files]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, content string")


def multiset(df):
    return sorted(map(repr, map(tuple, df.select(*df.columns).collect())))


def test_create_table_is_idempotent(spark):
    wh = new_warehouse(spark, "t")
    table = catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    assert table.columns == HOLDINGS_COLUMNS and table.count() == 0
    partitions = [c.name for c in spark.catalog.listColumns(wh.holdings_table) if c.isPartition]
    assert partitions == ["file_dt"]
    h = t.holdings(spark, sf_dir("0.001"))
    catalog.append_holdings(h, wh.holdings_table)
    again = catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    assert multiset(again) == multiset(h)


def test_load_validates_before_writing_and_appends(spark):
    wh = new_warehouse(spark, "load")
    catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    files = [
        ("Alpha.31-01-2024.csv", HEADER + "Equities,AAA,Alpha,1,2,3,4,5\nEquities,AAA,Alpha,1,2,3,4,5\n", dt.datetime(2024, 2, 1)),
        ("Alpha.29-02-2024.csv", HEADER + "Equities,AAA,Alpha,1,2,3,4\n", dt.datetime(2024, 3, 1)),
        ("zero.csv", "", dt.datetime(2024, 3, 1)),
    ]
    added = LD.load_statements(landing(spark, files), wh)
    assert added.count() == 2
    quarantine = {r.file_nm: r.reason for r in spark.read.parquet(wh.quarantine_path).collect()}
    assert quarantine == {"Alpha.29-02-2024.csv": "width", "zero.csv": "empty"}
    audit = {r.file_nm: r.rows_loaded for r in spark.read.parquet(wh.audit_path).collect()}
    assert audit == {"Alpha.31-01-2024.csv": 2}
    # a plain rerun appends again; the restartable load adds nothing
    LD.load_statements(landing(spark, files), wh)
    assert wh.holdings().count() == 4
    assert LD.load_statements(landing(spark, files), wh, skip_loaded=True).count() == 0
    assert wh.holdings().count() == 4


def test_resume_adds_each_new_file_once(spark):
    folder = sf_dir("0.001")
    wh = warehouse_with_holdings(spark, "resume", t.holdings(spark, folder))
    land = t.statement_files(spark, folder)
    first = LD.load_statements(land, wh, skip_loaded=True)
    n_first = first.count()
    expected = L.statement_rows(L.file_checks(L.parsed_files(land))).join(
        t.holdings(spark, folder).select("file_nm").distinct(), "file_nm", "left_anti")
    assert n_first == expected.count()
    before = wh.holdings().count()
    assert LD.load_statements(land, wh, skip_loaded=True).count() == 0
    assert wh.holdings().count() == before == t.holdings(spark, folder).count() + n_first


def test_stopped_load_is_completed(spark, monkeypatch):
    wh = new_warehouse(spark, "stopped")
    catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    lines = "".join(f"Equities,S{i % 7},Name,1,{i % 3},3,4,5\n" for i in range(30))
    files = [(f"Fund {k}.{day}-01-2024.csv", HEADER + lines, dt.datetime(2024, 2, 1)) for k in range(3) for day in (15, 31)]
    files.append(("zero.csv", "", dt.datetime(2024, 3, 1)))

    def some_files_moved(rows, table):
        append(rows.where("symbol IN ('S1', 'S2') AND file_nm LIKE 'Fund 1%' OR file_nm LIKE 'Fund 2%'"), table)
        raise KeyboardInterrupt

    append = catalog.append_holdings
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(catalog, "append_holdings", some_files_moved)
        LD.load_statements(landing(spark, files), wh, skip_loaded=True)
    assert 0 < wh.holdings().count() < 180
    LD.load_statements(landing(spark, [*files, ("Late.31-01-2024.csv", HEADER + lines, dt.datetime(2024, 4, 1))]), wh, skip_loaded=True)
    want = L.statement_rows(L.file_checks(L.parsed_files(landing(spark, [*files, ("Late.31-01-2024.csv", HEADER + lines, dt.datetime(2024, 4, 1))]))))
    assert multiset(wh.holdings()) == multiset(want)
    assert [r.file_nm for r in spark.read.parquet(wh.quarantine_path).distinct().collect() if r.file_nm] == ["zero.csv"] * 2
    assert {r.file_nm: r.rows_loaded for r in spark.read.parquet(wh.audit_path).collect()} == {n: 30 for n in [f[0] for f in files[:-1]] + ["Late.31-01-2024.csv"]}


def test_exports_replace_only_exports(spark, tmp_path):
    frame = spark.createDataFrame([("a",)], "t string")
    out = f"{tmp_path}/report"
    export.export_csv(frame, out)
    export.export_csv(frame.selectExpr("'b' AS t"), out)
    assert [r.t for r in export.read_exported_csv(spark, out, ["t"]).collect()] == ["b"]
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        export.export_csv(frame, f"{tmp_path}/foreign")
    assert os.listdir(tmp_path / "foreign") == ["notes.txt"]


def test_jdbc_round_trip_is_exact(spark):
    folder = sf_dir("0.001").replace("sf0.001", "odd")
    back = LD.run_holdings_jdbc_roundtrip(spark, folder)
    assert back.rdd.getNumPartitions() > 1
    h = t.holdings(spark, folder)
    assert back.exceptAll(h).count() == 0 and h.exceptAll(back).count() == 0


def test_redelivery_merge(spark):
    wh = new_warehouse(spark, "merge")
    catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    old = landing(spark, [
        ("Fund.31-01-2024.csv", HEADER + "Equities,AAA,Alpha,1,1,1,1,1\n", dt.datetime(2024, 2, 1)),
        ("Other.31-01-2024.csv", HEADER + "Equities,BBB,Beta,1,1,1,1,1\nEquities,BBB,Beta,1,1,1,1,1\n", dt.datetime(2024, 2, 1)),
    ])
    LD.load_statements(old, wh)
    new = landing(spark, [
        ("Fund.31-01-2024 corrected.csv", HEADER + "Equities,AAA,Alpha,2,2,2,2,2\n", dt.datetime(2024, 2, 9)),
        ("Fund.31-01-2024 (1).csv", HEADER + "Equities,AAA,Alpha,3,3,3,3,3\n", dt.datetime(2024, 2, 5)),
    ])
    merged = LD.merge_redeliveries(new, wh)
    got = sorted((r.file_nm, str(r.price)) for r in merged.collect())
    assert got == [
        ("Fund.31-01-2024 corrected.csv", "2.0000000000"),
        ("Other.31-01-2024.csv", "1.0000000000"),
        ("Other.31-01-2024.csv", "1.0000000000"),
    ]


def test_redelivery_without_rows_empties_its_date_only(spark):
    wh = new_warehouse(spark, "merge-empty")
    catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    line = "Equities,AAA,Alpha,1,1,1,1,1\n"
    names = ["Fund.31-01-2024.csv", "Pair.29-02-2024.csv", "Pair.29-02-2024 corrected.csv", "Other.29-02-2024.csv"]
    LD.load_statements(landing(spark, [(n, HEADER + line, dt.datetime(2024, 3, 1)) for n in names]), wh)
    # a correction without lines for the only file of January, and a new delivery in February
    new = landing(spark, [("Fund.31-01-2024 corrected.csv", HEADER, dt.datetime(2024, 3, 9)),
                          ("Other.29-02-2024.csv", HEADER + line + line, dt.datetime(2024, 3, 9))])
    merged = sorted(r.file_nm for r in LD.merge_redeliveries(new, wh).collect())
    assert merged == ["Other.29-02-2024.csv"] * 2 + ["Pair.29-02-2024 corrected.csv", "Pair.29-02-2024.csv"]


def test_a_merge_knows_its_list_of_files_as_small(spark):
    wh = new_warehouse(spark, "t")
    catalog.create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    lines = "".join(f"Equities,S{i},Name {i * 7919},{i},1.{i},{i},0,{i}\n" for i in range(5000))
    staged = LD.stage_checked_files(landing(spark, [("Heeler.20240131.csv", HEADER + lines, dt.datetime(2024, 2, 1))]), wh, "r")
    files = LD.mergeable_files(staged, wh, "r")

    def planned_size(df):
        return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    assert planned_size(files) * 10 < planned_size(staged)
    assert LD.mergeable_files(staged, wh, "r").count() == L.loadable_files(staged).count()


def test_dedup_keeps_lots_listed_twice(spark):
    from decimal import Decimal

    from fundlake.operators.quality import duplicate_load_detection, holdings_dedup
    from fundlake.schema import HOLDINGS_SCHEMA

    def row(sym, file_nm, qty=None):
        return ("Equities", sym, "N", None, Decimal("1"), qty, None, None, "F", file_nm, dt.date(2024, 1, 31))

    # file A was loaded twice and lists lot X twice; file B was loaded once
    a = [row("X", "A.csv"), row("X", "A.csv"), row("Y", "A.csv")] * 2
    b = [row("X", "B.csv"), row("Y", "B.csv", Decimal("2"))]
    h = spark.createDataFrame(a + b, HOLDINGS_SCHEMA)
    dup = {r.file_nm: (r.n_rows, r.distinct_rows, r.times_loaded) for r in duplicate_load_detection(h).collect()}
    assert dup == {"A.csv": (6, 2, 2)}
    got = sorted((r.file_nm, r.symbol) for r in holdings_dedup(h).collect())
    assert got == [("A.csv", "X"), ("A.csv", "X"), ("A.csv", "Y"), ("B.csv", "X"), ("B.csv", "Y")]
    again = holdings_dedup(holdings_dedup(h))
    assert sorted((r.file_nm, r.symbol) for r in again.collect()) == got


def test_recon_change_matches_two_full_reconciliations(spark):
    from fundlake.operators import reconcile as rc

    folder = sf_dir("0.001").replace("sf0.001", "odd")
    h, m = t.holdings(spark, folder), t.market_data(spark, folder)
    new = L.statement_rows(L.file_checks(L.parsed_files(t.statement_files(spark, folder))))
    got = {(r.financial_type, r.fund_nm, r.file_dt): (r.status, r.before_instrument_price, r.after_instrument_price)
           for r in LD.recon_change_after_load(h, new, m).collect()}
    before = {(r.financial_type, r.fund_nm, r.file_dt): r for r in rc.price_reconciliation(h, m).collect()}
    after = {(r.financial_type, r.fund_nm, r.file_dt): r for r in rc.price_reconciliation(h.unionByName(new), m).collect()}

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(abs(a), abs(b)))

    expected = {}
    for k, a in after.items():
        b = before.get(k)
        if b is None:
            expected[k] = ("new", None, a.instrument_price)
        elif not (a.instrument_price == b.instrument_price and close(a.reference_price, b.reference_price)
                  and close(a.price_diff, b.price_diff)):
            expected[k] = ("changed", b.instrument_price, a.instrument_price)
    assert got == expected


def test_csv_export_quoting_and_numbers(spark):
    from decimal import Decimal
    import glob
    import tempfile

    # made-up report text with a comma, quotes, a line break and padding
    df = spark.createDataFrame(
        [("a,b", Decimal(1)), ('say "hi"', Decimal("-2.5")), ("line\nbreak", Decimal(0)),
         (" lead ", None), (None, Decimal(6))],
        "t string, n decimal(38,10)",
    )
    out = tempfile.mkdtemp(prefix="export-") + "/report"
    export.export_csv(df, out, ordered=True)
    text = open(glob.glob(out + "/v*/*.csv")[0], encoding="utf-8").read()
    assert text == ('t,n\n"a,b",1.0000000000\n"say ""hi""",-2.5000000000\n'
                    '"line\nbreak",0.0000000000\n lead ,\n,6.0000000000\n')
    back = [tuple(r) for r in export.read_exported_csv(spark, out, ["t", "n"]).collect()]
    assert back == [("a,b", "1.0000000000"), ('say "hi"', "-2.5000000000"), ("line\nbreak", "0.0000000000"),
                    (" lead ", None), (None, "6.0000000000")]


def test_monthly_run_twice_appends_twice(spark):
    folder = sf_dir("0.001")
    h, m, land = t.holdings(spark, folder), t.market_data(spark, folder), t.statement_files(spark, folder)
    wh = warehouse_with_holdings(spark, "monthly-twice", h)
    new_rows = L.statement_rows(L.file_checks(L.parsed_files(land)))
    first = LD.monthly_reporting_run(land, folder, wh)
    assert_rows_equal(spark_rows(first), spark_rows(price_reconciliation(h.unionByName(new_rows), m)))
    LD.monthly_reporting_run(land, folder, wh)
    assert wh.holdings().count() == h.count() + 2 * new_rows.count()
    assert_rows_equal(spark_rows(spark.table(RECON_VIEW)),
                      spark_rows(price_reconciliation(h.unionByName(new_rows).unionByName(new_rows), m)))
    exports = os.listdir(wh.reports_path.removeprefix("file:"))
    assert sorted(exports) == ["best_fund_report", "recon_report"]


def test_redelivery_merge_matches_python_on_landing_table(spark):
    import datetime
    import re

    folder = sf_dir("0.001").replace("sf0.001", "odd")
    got = sorted(map(repr, map(tuple, LD.run_statement_redelivery_upsert(spark, folder).collect())))
    held = [tuple(r) for r in t.holdings(spark, folder).collect()]
    checked = L.file_checks(L.parsed_files(t.statement_files(spark, folder)))
    files = [(r.file_nm, r.modified_at) for r in L.loadable_files(checked).select("file_nm", "modified_at").collect()]
    landed = [tuple(r) for r in L.statement_rows(checked).collect()]

    def key(name):
        return re.sub(r"( corrected| \(1\))\.csv$", ".csv", name)

    candidates = {}
    for name in {r[9] for r in held}:
        candidates.setdefault(key(name), []).append((0, datetime.datetime.min, name))
    for name, modified in files:
        candidates.setdefault(key(name), []).append((1, modified, name))
    winners = [max(c) for c in candidates.values()]
    keep_held = {w[2] for w in winners if w[0] == 0}
    keep_landed = {w[2] for w in winners if w[0] == 1}
    expected = [r for r in held if r[9] in keep_held] + [r for r in landed if r[9] in keep_landed]
    assert got == sorted(map(repr, expected))
