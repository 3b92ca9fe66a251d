"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest

from fundlake.plans import loading as LD
from fundlake.plans import report_sql as S
from fundlake.plans import reports as R
from tests.conftest import assert_rows_equal, duck_rows, sf_dir, spark_rows

CASES = [
    (R.run_best_fund_report, S.BEST_FUND_REPORT_SQL),
    (R.run_fund_pnl_summary, S.FUND_PNL_SUMMARY_SQL),
    (R.run_fund_running_pnl, S.FUND_RUNNING_PNL_SQL),
    (R.run_fund_period_rank, S.FUND_PERIOD_RANK_SQL),
    (R.run_top_fund_per_date, S.TOP_FUND_PER_DATE_SQL),
    (R.run_fund_drawdown, S.FUND_DRAWDOWN_SQL),
    (R.run_winning_streaks, S.WINNING_STREAKS_SQL),
    (R.run_fund_month_over_month_pnl, S.FUND_MONTH_OVER_MONTH_PNL_SQL),
    (R.run_top_pnl_contributors, S.TOP_PNL_CONTRIBUTORS_SQL),
    (R.run_price_reconciliation, S.PRICE_RECONCILIATION_SQL),
    (R.run_equity_price_recon, S.EQUITY_PRICE_RECON_SQL),
    (R.run_bond_price_recon, S.BOND_PRICE_RECON_SQL),
    (R.run_equity_month_end_quotes, S.EQUITY_MONTH_END_QUOTES_SQL),
    (R.run_bond_last_priced_dates, S.BOND_LAST_PRICED_DATES_SQL),
    (R.run_bond_month_end_quotes, S.BOND_MONTH_END_QUOTES_SQL),
    (R.run_equity_holdings_price_match, S.EQUITY_HOLDINGS_PRICE_MATCH_SQL),
    (R.run_bond_holdings_price_match, S.BOND_HOLDINGS_PRICE_MATCH_SQL),
    (R.run_price_breaks, S.PRICE_BREAKS_SQL),
    (R.run_unpriced_holdings, S.UNPRICED_HOLDINGS_SQL),
    (R.run_fund_holdings_valuation, S.FUND_HOLDINGS_VALUATION_SQL),
    (R.run_stale_bond_quotes, S.STALE_BOND_QUOTES_SQL),
    (R.run_security_month_last_quote, S.SECURITY_MONTH_LAST_QUOTE_SQL),
    (R.run_security_monthly_returns, S.SECURITY_MONTHLY_RETURNS_SQL),
    (R.run_rolling_volatility, S.ROLLING_VOLATILITY_SQL),
    (R.run_price_quote_duplicates, S.PRICE_QUOTE_DUPLICATES_SQL),
    (R.run_month_end_quote_coverage, S.MONTH_END_QUOTE_COVERAGE_SQL),
    (R.run_distinct_funds, S.DISTINCT_FUNDS_SQL),
    (R.run_holdings_record_count, S.HOLDINGS_RECORD_COUNT_SQL),
    (R.run_duplicate_load_detection, S.DUPLICATE_LOAD_DETECTION_SQL),
    (R.run_missing_statements, S.MISSING_STATEMENTS_SQL),
    (R.run_master_coverage_gaps, S.MASTER_COVERAGE_GAPS_SQL),
    (R.run_market_value_check, S.MARKET_VALUE_CHECK_SQL),
    (R.run_excluded_asset_class_rows, S.EXCLUDED_ASSET_CLASS_ROWS_SQL),
    (R.run_asset_class_mix, S.ASSET_CLASS_MIX_SQL),
    (R.run_fund_sector_exposure, S.FUND_SECTOR_EXPOSURE_SQL),
    (R.run_fund_currency_exposure, S.FUND_CURRENCY_EXPOSURE_SQL),
    (R.run_position_changes, S.POSITION_CHANGES_SQL),
    (R.run_fund_turnover, S.FUND_TURNOVER_SQL),
    (R.run_fund_concentration, S.FUND_CONCENTRATION_SQL),
    (R.run_latest_fund_holdings, S.LATEST_FUND_HOLDINGS_SQL),
    (R.run_holdings_snapshot_asof, S.HOLDINGS_SNAPSHOT_ASOF_SQL),
    (R.run_house_positions, S.HOUSE_POSITIONS_SQL),
    (R.run_fund_overlap_similarity, S.FUND_OVERLAP_SIMILARITY_SQL),
    (LD.run_file_discovery, S.FILE_DISCOVERY_SQL),
    (LD.run_file_manifest, S.FILE_MANIFEST_SQL),
    (LD.run_holdings_dedup, S.HOLDINGS_DEDUP_SQL),
    (LD.run_create_holdings_table, S.HOLDINGS_ROWS_SQL),
    (LD.run_holdings_jdbc_roundtrip, S.HOLDINGS_ROWS_SQL),
    (LD.run_publish_report_views, S.BEST_FUND_REPORT_SQL),
    (LD.run_export_report_csv, S.BEST_FUND_EXPORT_TEXT_SQL),
]


@pytest.mark.parametrize("sf", ["0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    folder = sf_dir(sf) if sf != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(folder, sql))


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__.removeprefix("run_") for c in CASES[:12]])
def test_matches_reference_sql_sf001(spark, job, sql):
    folder = sf_dir("0.01")
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(folder, sql))


@pytest.mark.parametrize("block_size", [1, 3])
def test_overlap_exact_for_any_block_size(spark, block_size):
    from fundlake.operators.overlap import fund_overlap_similarity
    from fundlake.sources.tables import holdings

    folder = sf_dir("0.001")
    got = spark_rows(fund_overlap_similarity(holdings(spark, folder), block_size=block_size))
    assert_rows_equal(got, duck_rows(folder, S.FUND_OVERLAP_SIMILARITY_SQL))
