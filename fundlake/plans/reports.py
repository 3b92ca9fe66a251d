"""Report and analytics jobs over a folder of fund tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import approx as ax
from fundlake.operators import exposure as ex
from fundlake.operators import identity, models, overlap
from fundlake.operators import market_moves as moves
from fundlake.operators import performance as perf
from fundlake.operators import quality as ql
from fundlake.operators import quotes as q
from fundlake.operators import reconcile as rc
from fundlake.operators.symbols import missing_symbol_resolution
from fundlake.operators.tax_lots import tax_lot_matching
from fundlake.sources import tables as t


# --- profit and loss -------------------------------------------------------

def run_best_fund_report(spark: SparkSession, folder: str) -> DataFrame:
    """Winning equity fund of each statement date with its running P&L."""
    return perf.best_fund_report(t.holdings(spark, folder))


def run_fund_pnl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Realised profit, loss and net per equity fund and statement date."""
    return perf.fund_pnl_summary(t.holdings(spark, folder))


def run_fund_running_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals of profit, loss and net per equity fund over its statement dates."""
    return perf.fund_running_pnl(perf.fund_pnl_summary(t.holdings(spark, folder)))


def run_fund_period_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each equity fund within its statement date by net realised P&L (NULL first, ties
    shared).
    """
    return perf.fund_period_rank(perf.fund_pnl_summary(t.holdings(spark, folder)))


def run_top_fund_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """The winning equity fund or funds of each statement date, ties kept."""
    return perf.top_fund_per_date(perf.fund_pnl_summary(t.holdings(spark, folder)))


def run_fund_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Worst peak-to-trough fall of each fund's cumulative P&L."""
    summary = perf.fund_pnl_summary(t.holdings(spark, folder))
    return perf.fund_drawdown(perf.fund_running_pnl(summary))


def run_fund_month_over_month_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net P&L with the change from the previous reported month."""
    return perf.fund_month_over_month_pnl(t.holdings(spark, folder))


def run_winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive months won by the same fund."""
    summary = perf.fund_pnl_summary(t.holdings(spark, folder))
    return perf.winning_streaks(perf.top_fund_per_date(summary))


def run_top_pnl_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """The five symbols contributing most realised profit to each statement."""
    return perf.top_pnl_contributors(t.holdings(spark, folder))


# --- price reconciliation --------------------------------------------------

def run_price_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summed reported price, reference price and rounded difference per asset class, fund and
    statement date.
    """
    return rc.price_reconciliation(t.holdings(spark, folder), t.market_data(spark, folder))


def run_equity_price_recon(spark: SparkSession, folder: str) -> DataFrame:
    """Equity half of the reconciliation: sums per fund and statement date."""
    return rc.equity_price_recon(t.holdings(spark, folder), t.market_data(spark, folder))


def run_bond_price_recon(spark: SparkSession, folder: str) -> DataFrame:
    """Government-bond half of the reconciliation: sums per fund and statement date over matched
    bonds.
    """
    return rc.bond_price_recon(t.holdings(spark, folder), t.market_data(spark, folder))


def run_equity_month_end_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Equity quotes dated on a calendar month end, with their master row."""
    m = t.market_data(spark, folder)
    return q.equity_month_end_quotes(m.equity_reference, m.equity_prices)


def run_bond_last_priced_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The market's last bond quote date of every month."""
    return q.bond_last_priced_dates(t.read_table(spark, folder, t.BOND_PRICES))


def run_bond_month_end_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Bond quotes on that date, with the master name."""
    m = t.market_data(spark, folder)
    return q.bond_month_end_quotes(m.bond_reference, m.bond_prices)


def run_equity_holdings_price_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each equity holding beside its month-end quote, or alone with a NULL reference."""
    m = t.market_data(spark, folder)
    quotes = q.equity_month_end_quotes(m.equity_reference, m.equity_prices)
    return rc.equity_holdings_price_match(t.holdings(spark, folder), quotes)


def run_bond_holdings_price_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each government-bond holding paired with its month's last-date quotes; unpaired ones drop
    out.
    """
    m = t.market_data(spark, folder)
    quotes = q.bond_month_end_quotes(m.bond_reference, m.bond_prices)
    return rc.bond_holdings_price_match(t.holdings(spark, folder), quotes)


def run_price_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings whose price differs from the reference by more than 0.1%."""
    return rc.price_breaks(t.holdings(spark, folder), t.market_data(spark, folder))


def run_price_break_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the fund or the reference quote is wrong where they differ, told by the other funds."""
    return rc.price_break_cause(t.holdings(spark, folder), t.market_data(spark, folder))


def run_unpriced_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings that get no reference price, with the reason."""
    return rc.unpriced_holdings(t.holdings(spark, folder), t.market_data(spark, folder))


def run_fund_holdings_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Matched holdings valued at reference prices against the reported market value."""
    return rc.fund_holdings_valuation(t.holdings(spark, folder), t.market_data(spark, folder))


def run_approx_price_diff_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of the differences per class and month."""
    return rc.approx_price_diff_quantiles(t.holdings(spark, folder), t.market_data(spark, folder))


# --- market data -----------------------------------------------------------

def run_stale_bond_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Bonds quoted in a month but not on its last priced date."""
    return q.stale_bond_quotes(t.read_table(spark, folder, t.BOND_PRICES))


def run_security_month_last_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Last available price of every equity and bond in each calendar month."""
    m = t.market_data(spark, folder)
    return q.security_month_last_quote(m.equity_prices, m.bond_prices)


def run_security_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month return of every security from its last quote of each month."""
    m = t.market_data(spark, folder)
    return q.security_monthly_returns(q.security_month_last_quote(m.equity_prices, m.bond_prices))


def run_rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Annualised 21-return rolling volatility of each equity."""
    return q.rolling_volatility(t.read_table(spark, folder, t.EQUITY_PRICES))


def run_price_quote_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Securities with several quotes on one day."""
    m = t.market_data(spark, folder)
    return q.price_quote_duplicates(m.equity_prices, m.bond_prices)


def run_month_end_quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Equities quoted on each calendar month end, exposing weekend month ends."""
    return q.month_end_quote_coverage(t.read_table(spark, folder, t.EQUITY_PRICES))


# --- holdings quality ------------------------------------------------------

def run_distinct_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fund names exactly as written."""
    return ql.distinct_funds(t.holdings(spark, folder))


def run_holdings_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of holdings rows, repeats and NULLs included."""
    return ql.holdings_record_count(t.holdings(spark, folder))


def run_duplicate_load_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Files loaded more than once."""
    return ql.duplicate_load_detection(t.holdings(spark, folder))


def run_fund_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Fund names that differ only by a ``rpt-`` prefix, case or white space."""
    return ql.fund_name_variants(t.holdings(spark, folder))


def run_missing_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Months without a statement inside a fund's reporting span."""
    return ql.missing_statements(t.holdings(spark, folder))


def run_master_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Held tickers and ISINs that the security masters lack."""
    m = t.market_data(spark, folder)
    return ql.master_coverage_gaps(t.holdings(spark, folder), m.equity_reference, m.bond_reference)


def run_name_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held security names that no master row of the same symbol carries."""
    m = t.market_data(spark, folder)
    return ql.name_mismatch_report(t.holdings(spark, folder), m.equity_reference, m.bond_reference)


def run_market_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose market value disagrees with price times quantity."""
    return ql.market_value_check(t.holdings(spark, folder))


def run_excluded_asset_class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-class spellings the reports leave out, near misses flagged."""
    return ql.excluded_asset_class_rows(t.holdings(spark, folder))


# --- composition -----------------------------------------------------------

def run_asset_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Market value and weight of each asset class per fund and statement date."""
    return ex.asset_class_mix(t.holdings(spark, folder))


def run_fund_sector_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Equity market value and weight per fund, statement date and master sector."""
    return ex.fund_sector_exposure(t.holdings(spark, folder), t.read_table(spark, folder, t.EQUITY_REFERENCE))


def run_fund_currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Equity market value and weight per fund, statement date and master currency."""
    return ex.fund_currency_exposure(t.holdings(spark, folder), t.read_table(spark, folder, t.EQUITY_REFERENCE))


def run_position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each fund's quantity of each security between consecutive statements."""
    return ex.position_changes(t.holdings(spark, folder))


def run_fund_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Equity symbols added and dropped between each fund's consecutive statements."""
    return ex.fund_turnover(t.holdings(spark, folder))


def run_fund_buy_and_hold_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return of each fund's equity book until its next statement, had it been left as it was."""
    return moves.fund_buy_and_hold_return(t.holdings(spark, folder), t.read_table(spark, folder, t.EQUITY_PRICES))


def run_tax_lot_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each fund's equity purchases with the sales that close them, oldest first, and the lots still open."""
    return tax_lot_matching(ql.holdings_dedup(t.holdings(spark, folder)), t.read_table(spark, folder, t.EQUITY_PRICES))


def run_fund_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """One-day 95% value at risk of each fund's equity book at each statement date."""
    return moves.fund_value_at_risk(t.holdings(spark, folder), t.read_table(spark, folder, t.EQUITY_PRICES))


def run_missing_symbol_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Master symbols for equity and bond lines whose own symbol is missing or unknown."""
    return missing_symbol_resolution(t.holdings(spark, folder), t.read_table(spark, folder, t.EQUITY_REFERENCE), t.read_table(spark, folder, t.BOND_REFERENCE))


# --- approximate -----------------------------------------------------------

def run_approx_distinct_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sketch-estimated distinct symbols per fund and month."""
    return ax.approx_distinct_securities(t.holdings(spark, folder))


def run_approx_top_held_securities(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty equities held by the most funds, by sketch-estimated fund counts."""
    return ax.approx_top_held_securities(t.holdings(spark, folder))


# --- security identities ---------------------------------------------------

def run_security_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers and SEDOL/ISIN codes linked into securities (connected components)."""
    return identity.security_identity_resolution(t.holdings(spark, folder))


# --- models ----------------------------------------------------------------

def run_financial_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A learned asset class for lines with a missing or non-standard one."""
    return models.financial_type_classifier(t.holdings(spark, folder))


def run_price_anomaly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Reported prices scored against the security's history and other funds' prices, most suspect
    first.
    """
    m = t.market_data(spark, folder)
    return models.price_anomaly_scoring(t.holdings(spark, folder), m.equity_prices, m.bond_prices)


def run_fund_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Funds grouped into styles by k-means on their asset-class, sector and currency weights."""
    return models.fund_style_clusters(t.holdings(spark, folder), t.read_table(spark, folder, t.EQUITY_REFERENCE))


def run_fund_overlap_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of funds with Jaccard similarity of their equity holdings of at least 0.1."""
    return overlap.fund_overlap_similarity(t.holdings(spark, folder))


def run_fund_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Positions, top-five share and Herfindahl index of each equity book."""
    return ex.fund_concentration(t.holdings(spark, folder))


def run_holdings_snapshot_asof(spark: SparkSession, folder: str, as_of: date = date(2023, 6, 20)) -> DataFrame:
    """Every row of each fund's latest statement up to a date."""
    return ql.latest_fund_holdings(t.holdings(spark, folder), as_of)


def run_house_positions(spark: SparkSession, folder: str) -> DataFrame:
    """All funds' positions together in each security and month, repeated loads undone."""
    return ex.house_positions(ql.holdings_dedup(t.holdings(spark, folder)))


def run_latest_fund_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of each fund's most recent statement."""
    return ql.latest_fund_holdings(t.holdings(spark, folder))
