"""Quality checks against plain-Python versions over the odd table."""

import os

import duckdb

from fundlake.operators import quality as Q
from fundlake.sources import tables as t


def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def rows(sql):
    return duckdb.connect().execute(sql.format(d=odd_dir())).fetchall()


def norm(s):
    return " ".join(s.split()).casefold()


def test_fund_name_variants_brute_force(spark):
    counts = dict(rows("SELECT fund_nm, count(*) FROM '{d}/holdings.parquet' GROUP BY 1"))
    groups = {}
    for name, n in counts.items():
        base = name[4:] if name[:4].lower() == "rpt-" else name
        groups.setdefault(norm(base), []).append((name, n))
    expected = {k: (sorted(x for x, _ in v), sum(n for _, n in v)) for k, v in groups.items() if len(v) > 1}
    got = {r.fund_key: (list(r.variants), r.n_rows) for r in Q.fund_name_variants(t.holdings(spark, odd_dir())).collect()}
    assert got == expected


def test_name_mismatch_brute_force(spark):
    held = rows("""SELECT financial_type, symbol, security_name, count(*) FROM '{d}/holdings.parquet'
                   WHERE financial_type IN ('Equities', 'Government Bond') AND symbol IS NOT NULL
                     AND security_name IS NOT NULL GROUP BY ALL""")
    masters = {}
    for sym, name in rows("SELECT SYMBOL, SECURITY_NAME FROM '{d}/equity_reference.parquet'"):
        masters.setdefault(("Equities", sym), set()).add(name)
    for sym, name in rows("SELECT ISIN, SECURITY_NAME FROM '{d}/bond_reference.parquet'"):
        masters.setdefault(("Government Bond", sym), set()).add(name)
    expected = {}
    for ft, sym, name, n in held:
        names = masters.get((ft, sym))
        if names is None or name in names:
            continue
        known = sorted(x for x in names if x is not None)
        expected[(ft, sym, name)] = (known, n, any(norm(name) == norm(x) for x in known))
    m = t.market_data(spark, odd_dir())
    got = {(r.financial_type, r.symbol, r.security_name): (list(r.master_names), r.n_rows, r.loose_match)
           for r in Q.name_mismatch_report(t.holdings(spark, odd_dir()), m.equity_reference, m.bond_reference).collect()}
    assert got == expected


def test_excluded_asset_classes_brute_force(spark):
    data = rows("SELECT financial_type, fund_nm FROM '{d}/holdings.parquet'")
    groups = {}
    for ft, fund in data:
        if ft in ("Equities", "Government Bond"):
            continue
        g = groups.setdefault(ft, [0, set()])
        g[0] += 1
        g[1].add(fund)
    expected = {ft: (n, len(f), ft is not None and ft.strip().casefold() in ("equities", "equity", "government bond", "govt bond"))
                for ft, (n, f) in groups.items()}
    got = {r.financial_type: (r.n_rows, r.n_funds, r.near_miss)
           for r in Q.excluded_asset_class_rows(t.holdings(spark, odd_dir())).collect()}
    assert got == expected
