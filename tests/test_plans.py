"""Physical-plan checks: no Python UDFs or Cartesian products, filters reach the scan."""

import pytest

from fundlake.plans import loading as LD
from fundlake.plans import reports as R
from tests.conftest import sf_dir

JOBS = [
    R.run_best_fund_report, R.run_price_reconciliation, R.run_position_changes, R.run_fund_turnover,
    R.run_fund_overlap_similarity, R.run_unpriced_holdings, R.run_fund_sector_exposure,
    R.run_duplicate_load_detection, LD.run_statement_raw_staging, LD.run_bad_file_quarantine,
    LD.run_recon_change_after_load,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_cartesian(spark, job):
    plan = plan_of(job(spark, sf_dir("0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_asset_class_filter_reaches_parquet(spark):
    plan = plan_of(R.run_best_fund_report(spark, sf_dir("0.001")))
    assert "PushedFilters: [IsNotNull(financial_type), EqualTo(financial_type,Equities)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(R.run_best_fund_report(spark, sf_dir("0.001")))
    read = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read and all("sedol_isin" not in line and "market_value" not in line for line in read)


def test_landing_checks_need_no_shuffle(spark):
    plan = plan_of(LD.run_bad_file_quarantine(spark, sf_dir("0.001")))
    assert "Exchange" not in plan


SINGLE_SCAN = [
    R.run_best_fund_report, R.run_fund_drawdown, R.run_price_reconciliation, R.run_price_breaks,
    R.run_unpriced_holdings, R.run_fund_holdings_valuation, R.run_position_changes, R.run_fund_turnover,
    R.run_fund_sector_exposure, R.run_missing_statements, R.run_fund_concentration, LD.run_recon_change_after_load,
]


@pytest.mark.parametrize("job", SINGLE_SCAN, ids=[j.__name__ for j in SINGLE_SCAN])
def test_holdings_scanned_once(spark, job):
    plan = plan_of(job(spark, sf_dir("0.001")))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "holdings.parquet" in line]
    # the list of statement dates may be read apart from the lines
    of_lines = [line for line in scans if "ReadSchema: struct<fund_nm:string,file_dt:date>" not in line]
    assert len(scans) == 1 or len(of_lines) == 1
