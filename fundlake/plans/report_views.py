"""The two reports as views that last: SQL definitions in Spark's catalog.

Any session reads them by name.  They refer to files by path, which Spark
lists anew for each query, so rows that anyone appends show up at the next
read.  A catalog table's file list would be kept by the session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fundlake.schema import BEST_FUND_VIEW, RECON_VIEW
from fundlake.sources import catalog
from fundlake.sources import tables as t

# Equities pair with a quote dated on the statement date, bonds with one on the
# market's last priced date of the month; only equities count without a quote.
RECON_SQL = """
WITH bond_dates AS (
  SELECT max(to_date(DATETIME)) AS price_date FROM {bond_prices} GROUP BY date_format(DATETIME, 'yyyy-MM')
), quotes AS (
  SELECT 'Equities' AS financial_type, r.SYMBOL AS symbol, r.SECURITY_NAME AS security_name,
         to_date(p.DATETIME) AS period, CAST(p.PRICE AS DOUBLE) AS reference_price, true AS quoted
  FROM {equity_reference} r JOIN {equity_prices} p ON r.SYMBOL = p.SYMBOL
  WHERE to_date(p.DATETIME) = last_day(to_date(p.DATETIME))
  UNION ALL
  SELECT 'Government Bond', r.ISIN, r.SECURITY_NAME, last_day(d.price_date), CAST(p.PRICE AS DOUBLE), true
  FROM {bond_reference} r JOIN {bond_prices} p ON r.ISIN = p.ISIN JOIN bond_dates d ON to_date(p.DATETIME) = d.price_date
), lines AS (
  SELECT financial_type, fund_nm, CAST(file_dt AS DATE) AS file_dt, symbol, security_name, price,
         CASE financial_type WHEN 'Equities' THEN CAST(file_dt AS DATE) ELSE last_day(file_dt) END AS period
  FROM {holdings} WHERE financial_type IN ('Equities', 'Government Bond')
)
SELECT h.financial_type, h.fund_nm, h.file_dt, CAST(sum(h.price) AS DECIMAL(38,10)) AS instrument_price,
       sum(q.reference_price) AS reference_price,
       CAST(sum(CAST(round(CAST(h.price AS DOUBLE) - q.reference_price, 5) AS DECIMAL(38,5))) AS DOUBLE) AS price_diff
FROM lines h LEFT JOIN quotes q
  ON h.financial_type = q.financial_type AND h.symbol = q.symbol AND h.security_name = q.security_name AND h.period = q.period
WHERE h.financial_type = 'Equities' OR q.quoted
GROUP BY h.financial_type, h.fund_nm, h.file_dt
"""

# A date's winners have the highest net result (a missing one ranks first); each
# win is shown at every statement date that the fund has in the same month.
BEST_FUND_SQL = """
WITH results AS (
  SELECT fund_nm, CAST(file_dt AS DATE) AS file_dt, sum(realised_p_l) AS net
  FROM {holdings} WHERE financial_type = 'Equities' GROUP BY fund_nm, file_dt
), ranked AS (
  SELECT fund_nm, file_dt, date_format(file_dt, 'yyyy-MM') AS month, net,
         sum(net) OVER (PARTITION BY fund_nm ORDER BY file_dt ROWS UNBOUNDED PRECEDING) AS running,
         rank() OVER (PARTITION BY file_dt ORDER BY net DESC NULLS FIRST) AS place
  FROM results
), months AS (
  SELECT fund_nm, month, file_dt AS running_dt, running,
         collect_list(CASE WHEN place = 1 THEN struct(file_dt, net) END) OVER (PARTITION BY fund_nm, month) AS wins
  FROM ranked
), shown AS (
  SELECT fund_nm, month, running_dt, running, explode(wins) AS win FROM months
)
SELECT 'Equities' AS financial_type, win.file_dt AS file_dt, fund_nm, CAST(win.net AS DECIMAL(38,10)) AS best_fund_of_month,
       CAST(running AS DECIMAL(38,10)) AS cumulative_p_l
FROM shown ORDER BY month, win.file_dt, fund_nm, running_dt
"""


@dataclass(frozen=True)
class ReportSources:
    """What the reports read, each as SQL names it: a catalog table or parquet.`path`."""

    holdings: str
    equity_reference: str
    equity_prices: str
    bond_reference: str
    bond_prices: str


def folder_sources(folder: str, holdings: str | None = None) -> ReportSources:
    """The tables of ``folder``, with other ``holdings`` if given."""
    files = {name: f"parquet.`{folder.rstrip('/')}/{name}.parquet`" for name in (t.HOLDINGS, t.EQUITY_REFERENCE, t.EQUITY_PRICES, t.BOND_REFERENCE, t.BOND_PRICES)}
    return ReportSources(**files | ({t.HOLDINGS: holdings} if holdings else {}))


def publish_reports(spark: SparkSession, sources: ReportSources) -> None:
    """Publish both reports as catalog views, replacing earlier ones."""
    catalog.publish_view(spark, RECON_VIEW, RECON_SQL.format(**vars(sources)))
    catalog.publish_view(spark, BEST_FUND_VIEW, BEST_FUND_SQL.format(**vars(sources)))
