"""Approximate aggregates against exact counts, and the model-based jobs."""

from pyspark.sql import functions as F

from fundlake.operators import approx as ax
from fundlake.operators.reconcile import all_price_matches, approx_price_diff_quantiles
from fundlake.sources import tables as t
from tests.conftest import sf_dir


def test_approx_distinct_within_tolerance(spark):
    h = t.holdings(spark, sf_dir("0.01"))
    est = ax.approx_distinct_securities(h)
    exact = h.groupBy("fund_nm", F.date_format("file_dt", "yyyy-MM").alias("month")).agg(
        F.count_distinct("symbol").alias("x"), F.count(F.lit(1)).alias("n"))
    j = est.join(exact, ["fund_nm", "month"]).collect()
    assert len(j) == exact.count()
    assert all(r.n_rows == r.n for r in j)
    err = [abs(r.n_symbols_est - r.x) / r.x if r.x else r.n_symbols_est for r in j]
    assert max(err) <= 0.25 and sum(e <= 0.10 for e in err) >= 0.95 * len(err)


def test_approx_top_held(spark):
    h = t.holdings(spark, sf_dir("0.01"))
    top = ax.approx_top_held_securities(h).collect()
    exact = {r.symbol: r.n for r in h.where((F.col("financial_type") == "Equities") & F.col("symbol").isNotNull())
             .groupBy("symbol").agg(F.count_distinct("fund_nm").alias("n")).collect()}
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r.n_funds_est - exact[r.symbol]) <= 0.05 * exact[r.symbol]
        assert exact[r.symbol] >= 0.9 * kth


def test_quantiles_are_values_with_small_rank_error(spark):
    folder = sf_dir("0.01")
    h, m = t.holdings(spark, folder), t.market_data(spark, folder)
    q = {(r.financial_type, r.month): r for r in approx_price_diff_quantiles(h, m).collect()}
    vals = {}
    for r in all_price_matches(h, m).where(F.col("row_diff").isNotNull()).select(
            "financial_type", F.date_format("file_dt", "yyyy-MM").alias("month"), "row_diff").collect():
        vals.setdefault((r.financial_type, r.month), []).append(r.row_diff)
    assert set(q) == set(vals)
    for key, xs in vals.items():
        xs.sort()
        n = len(xs)
        for p, est in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            assert est in xs
            rank = sum(x <= est for x in xs)
            assert (p - 0.01) * n - 1 <= rank <= (p + 0.01) * n + 1 or xs.count(est) > 1
