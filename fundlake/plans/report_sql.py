"""Reference SQL for the reports, written independently of the DataFrame code.

Each constant states in plain SQL (DuckDB dialect, over views named after the
tables) what one job returns.  The tests run it beside the Spark job and
compare the rows.
"""

PNL_SUMMARY = """
SELECT fund_nm, file_dt, strftime(file_dt, '%Y-%m') AS month,
       CAST(sum(CASE WHEN realised_p_l > 0 THEN realised_p_l ELSE 0 END) AS DECIMAL(38,10)) AS total_profit,
       CAST(sum(CASE WHEN realised_p_l < 0 THEN realised_p_l ELSE 0 END) AS DECIMAL(38,10)) AS total_loss,
       CAST(sum(realised_p_l) AS DECIMAL(38,10)) AS profit_or_loss
FROM holdings WHERE financial_type = 'Equities'
GROUP BY fund_nm, file_dt
"""

FUND_PNL_SUMMARY_SQL = PNL_SUMMARY

FUND_RUNNING_PNL_SQL = f"""
SELECT fund_nm, file_dt,
  CAST(sum(total_profit) OVER w AS DECIMAL(38,10)) AS cumulative_profit,
  CAST(sum(total_loss) OVER w AS DECIMAL(38,10)) AS cumulative_loss,
  CAST(sum(profit_or_loss) OVER w AS DECIMAL(38,10)) AS cumulative_net
FROM ({PNL_SUMMARY}) s
WINDOW w AS (PARTITION BY fund_nm ORDER BY file_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FUND_PERIOD_RANK_SQL = f"""
SELECT fund_nm, file_dt, profit_or_loss AS pnl,
  CAST(rank() OVER (PARTITION BY file_dt ORDER BY profit_or_loss DESC NULLS FIRST) AS INTEGER) AS rnk
FROM ({PNL_SUMMARY}) s
"""

TOP_FUND_PER_DATE_SQL = f"""
SELECT file_dt, fund_nm, pnl FROM ({FUND_PERIOD_RANK_SQL}) r WHERE rnk = 1
"""

BEST_FUND_REPORT_SQL = f"""
WITH s AS ({PNL_SUMMARY}),
r AS (
  SELECT s.*,
    sum(profit_or_loss) OVER (PARTITION BY fund_nm ORDER BY file_dt
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    rank() OVER (PARTITION BY file_dt ORDER BY profit_or_loss DESC NULLS FIRST) AS rnk
  FROM s)
SELECT 'Equities' AS financial_type, w.file_dt, w.fund_nm,
       CAST(w.profit_or_loss AS DECIMAL(38,10)) AS best_fund_of_month,
       CAST(c.cum AS DECIMAL(38,10)) AS cumulative_p_l
FROM r w JOIN r c ON w.fund_nm = c.fund_nm AND w.month = c.month
WHERE w.rnk = 1
ORDER BY w.month
"""

EQUITY_MONTH_END_QUOTES_SQL = """
SELECT r.SYMBOL AS symbol, r.COUNTRY AS country, r.SECURITY_NAME AS security_name,
       r.SECTOR AS sector, r.INDUSTRY AS industry, r.CURRENCY AS currency,
       CAST(p.DATETIME AS DATE) AS price_date, p.PRICE AS reference_price
FROM equity_reference r JOIN equity_prices p ON r.SYMBOL = p.SYMBOL
WHERE CAST(p.DATETIME AS DATE) = last_day(CAST(p.DATETIME AS DATE))
"""

BOND_LAST_PRICED_DATES_SQL = """
SELECT strftime(CAST(DATETIME AS DATE), '%Y-%m') AS month, max(CAST(DATETIME AS DATE)) AS max_date
FROM bond_prices GROUP BY 1
"""

BOND_MONTH_END_QUOTES_SQL = f"""
SELECT r.ISIN AS isin, r.SECURITY_NAME AS security_name, CAST(p.DATETIME AS DATE) AS price_date,
       strftime(CAST(p.DATETIME AS DATE), '%Y-%m') AS month, p.PRICE AS reference_price
FROM bond_reference r JOIN bond_prices p ON r.ISIN = p.ISIN
WHERE CAST(p.DATETIME AS DATE) IN (SELECT max_date FROM ({BOND_LAST_PRICED_DATES_SQL}) d)
"""

EQUITY_HOLDINGS_PRICE_MATCH_SQL = f"""
SELECT h.fund_nm, h.file_dt, h.symbol, h.security_name, h.price,
       CAST(q.reference_price AS DOUBLE) AS reference_price,
       round(CAST(h.price AS DOUBLE) - CAST(q.reference_price AS DOUBLE), 5) AS row_diff
FROM (SELECT * FROM holdings WHERE financial_type = 'Equities') h
LEFT JOIN ({EQUITY_MONTH_END_QUOTES_SQL}) q
  ON h.symbol = q.symbol AND h.security_name = q.security_name AND h.file_dt = q.price_date
"""

BOND_HOLDINGS_PRICE_MATCH_SQL = f"""
SELECT h.fund_nm, h.file_dt, h.symbol, h.security_name, h.price,
       CAST(q.reference_price AS DOUBLE) AS reference_price,
       round(CAST(h.price AS DOUBLE) - CAST(q.reference_price AS DOUBLE), 5) AS row_diff
FROM (SELECT * FROM holdings WHERE financial_type = 'Government Bond') h
JOIN ({BOND_MONTH_END_QUOTES_SQL}) q
  ON h.symbol = q.isin AND h.security_name = q.security_name
 AND strftime(h.file_dt, '%Y-%m') = q.month
"""


def _recon_half(match_sql: str, label: str) -> str:
    return f"""
SELECT '{label}' AS financial_type, fund_nm, file_dt,
       CAST(sum(price) AS DECIMAL(38,10)) AS instrument_price,
       sum(reference_price) AS reference_price,
       CAST(sum(CAST(row_diff AS DECIMAL(38,5))) AS DOUBLE) AS price_diff
FROM ({match_sql}) m GROUP BY fund_nm, file_dt
"""


EQUITY_PRICE_RECON_SQL = _recon_half(EQUITY_HOLDINGS_PRICE_MATCH_SQL, "Equities")
BOND_PRICE_RECON_SQL = _recon_half(BOND_HOLDINGS_PRICE_MATCH_SQL, "Government Bond")
PRICE_RECONCILIATION_SQL = f"{EQUITY_PRICE_RECON_SQL} UNION ALL {BOND_PRICE_RECON_SQL}"

STALE_BOND_QUOTES_SQL = f"""
SELECT b.isin, b.month, b.last_quote_date, d.max_date
FROM (SELECT ISIN AS isin, strftime(CAST(DATETIME AS DATE), '%Y-%m') AS month,
             max(CAST(DATETIME AS DATE)) AS last_quote_date
      FROM bond_prices GROUP BY 1, 2) b
JOIN ({BOND_LAST_PRICED_DATES_SQL}) d ON b.month = d.month
WHERE b.last_quote_date <> d.max_date
"""

SECURITY_MONTH_LAST_QUOTE_SQL = """
WITH q AS (
  SELECT 'equity' AS asset, SYMBOL AS code, DATETIME AS t, PRICE AS p FROM equity_prices WHERE PRICE IS NOT NULL
  UNION ALL
  SELECT 'bond', ISIN, DATETIME, PRICE FROM bond_prices WHERE PRICE IS NOT NULL)
SELECT asset, code, strftime(t, '%Y-%m') AS month,
       max(t) AS last_time, CAST(max(t) AS DATE) AS last_date,
       arg_max(p, (t, p)) AS last_price
FROM q GROUP BY 1, 2, 3
"""

SECURITY_MONTHLY_RETURNS_SQL = f"""
WITH m AS ({SECURITY_MONTH_LAST_QUOTE_SQL})
SELECT c.asset, c.code, c.month, p.month AS prev_month,
       CAST(c.last_price AS DOUBLE) / CAST(p.last_price AS DOUBLE) - 1 AS ret
FROM m c JOIN m p ON c.asset = p.asset AND c.code = p.code
 AND strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.month
WHERE p.last_price <> 0
"""

PRICE_QUOTE_DUPLICATES_SQL = """
WITH q AS (
  SELECT 'equity' AS asset, SYMBOL AS code, DATETIME AS t, PRICE AS p FROM equity_prices
  UNION ALL
  SELECT 'bond', ISIN, DATETIME, PRICE FROM bond_prices)
SELECT asset, code, CAST(t AS DATE) AS price_date, count(*) AS n_rows,
       count(DISTINCT p) AS n_prices, min(p) AS min_price, max(p) AS max_price
FROM q GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

MONTH_END_QUOTE_COVERAGE_SQL = """
SELECT strftime(CAST(DATETIME AS DATE), '%Y-%m') AS month,
       max(last_day(CAST(DATETIME AS DATE))) AS month_end,
       dayname(max(last_day(CAST(DATETIME AS DATE)))) AS weekday,
       count(DISTINCT SYMBOL) AS symbols_in_month,
       count(DISTINCT CASE WHEN CAST(DATETIME AS DATE) = last_day(CAST(DATETIME AS DATE)) THEN SYMBOL END)
         AS symbols_on_month_end
FROM equity_prices GROUP BY 1
"""

FUND_MONTH_OVER_MONTH_PNL_SQL = """
WITH m AS (
  SELECT fund_nm, strftime(file_dt, '%Y-%m') AS month, CAST(sum(realised_p_l) AS DECIMAL(38,10)) AS pnl
  FROM holdings WHERE financial_type = 'Equities' GROUP BY 1, 2)
SELECT fund_nm, month, pnl,
       lag(month) OVER w AS prev_month, lag(pnl) OVER w AS prev_pnl,
       CAST(pnl - lag(pnl) OVER w AS DECIMAL(38,10)) AS change
FROM m WINDOW w AS (PARTITION BY fund_nm ORDER BY month)
"""

TOP_PNL_CONTRIBUTORS_SQL = """
WITH g AS (
  SELECT fund_nm, file_dt, symbol, sum(realised_p_l) AS realised FROM holdings GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY fund_nm, file_dt ORDER BY realised DESC NULLS LAST) AS INTEGER) AS rnk,
         sum(realised) OVER (PARTITION BY fund_nm, file_dt) AS total
  FROM g)
SELECT fund_nm, file_dt, symbol, CAST(realised AS DECIMAL(38,10)) AS realised, rnk,
       CASE WHEN total <> 0 THEN CAST(realised AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rnk <= 5
"""

DISTINCT_FUNDS_SQL = "SELECT DISTINCT fund_nm FROM holdings"

HOLDINGS_RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM holdings"

DUPLICATE_LOAD_DETECTION_SQL = """
WITH c AS (
  SELECT financial_type, symbol, security_name, sedol_isin, price, quantity, realised_p_l,
         market_value, fund_nm, file_nm, file_dt, count(*) AS m
  FROM holdings GROUP BY ALL)
SELECT file_nm, min(fund_nm) AS fund_nm, min(file_dt) AS file_dt, sum(m)::BIGINT AS n_rows,
       count(*) AS distinct_rows, min(m) AS times_loaded
FROM c GROUP BY file_nm HAVING min(m) >= 2
"""

HOLDINGS_DEDUP_SQL = """
WITH c AS (
  SELECT financial_type, symbol, security_name, sedol_isin, price, quantity, realised_p_l,
         market_value, fund_nm, file_nm, file_dt, count(*) AS m
  FROM holdings GROUP BY ALL),
k AS (SELECT file_nm, CASE WHEN min(m) >= 2 THEN min(m) ELSE 1 END AS k FROM c GROUP BY file_nm)
SELECT financial_type, symbol, security_name, sedol_isin, price, quantity, realised_p_l,
       market_value, fund_nm, c.file_nm, file_dt
FROM c JOIN k ON c.file_nm = k.file_nm, range(CAST(ceil(m / k) AS BIGINT)) r
"""

MISSING_STATEMENTS_SQL = """
WITH m AS (SELECT DISTINCT fund_nm, year(file_dt) * 12 + month(file_dt) - 1 AS mi FROM holdings),
s AS (SELECT fund_nm, min(mi) AS lo, max(mi) AS hi FROM m GROUP BY 1),
g AS (SELECT fund_nm, unnest(range(lo + 1, hi)) AS mi FROM s)
SELECT g.fund_nm, printf('%04d-%02d', g.mi // 12, g.mi % 12 + 1) AS month
FROM g ANTI JOIN m ON g.fund_nm = m.fund_nm AND g.mi = m.mi
"""

MASTER_COVERAGE_GAPS_SQL = """
WITH h AS (
  SELECT financial_type, symbol, count(*) AS n_rows, count(DISTINCT fund_nm) AS n_funds,
         min(file_dt) AS first_dt, max(file_dt) AS last_dt
  FROM holdings
  WHERE financial_type IN ('Equities', 'Government Bond') AND symbol IS NOT NULL
  GROUP BY 1, 2),
k AS (SELECT 'Equities' AS financial_type, SYMBOL AS symbol FROM equity_reference
      UNION SELECT 'Government Bond', ISIN FROM bond_reference)
SELECT h.* FROM h ANTI JOIN k ON h.financial_type = k.financial_type AND h.symbol = k.symbol
"""

MARKET_VALUE_CHECK_SQL = """
SELECT fund_nm, file_nm, file_dt, symbol, price, quantity, market_value,
       CAST(round(CAST(price AS DECIMAL(38,10)) * CAST(quantity AS DECIMAL(38,10)), 10) AS DECIMAL(38,10)) AS expected
FROM holdings
WHERE price IS NOT NULL AND quantity IS NOT NULL AND market_value IS NOT NULL
  AND abs(CAST(price AS DECIMAL(38,10)) * CAST(quantity AS DECIMAL(38,10)) - market_value)
      > 0.01 + 0.0001 * abs(market_value)
"""

EXCLUDED_ASSET_CLASS_ROWS_SQL = """
SELECT financial_type, count(*) AS n_rows, count(DISTINCT fund_nm) AS n_funds,
       coalesce(lower(trim(financial_type)) IN ('equities', 'equity', 'government bond', 'govt bond'), false)
         AS near_miss
FROM holdings
WHERE financial_type IS NULL OR financial_type NOT IN ('Equities', 'Government Bond')
GROUP BY financial_type
"""

ASSET_CLASS_MIX_SQL = """
WITH g AS (
  SELECT fund_nm, file_dt, financial_type, count(*) AS n_rows,
         CAST(sum(market_value) AS DECIMAL(38,10)) AS market_value
  FROM holdings GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(market_value) OVER (PARTITION BY fund_nm, file_dt) <> 0
          THEN CAST(market_value AS DOUBLE) / CAST(sum(market_value) OVER (PARTITION BY fund_nm, file_dt) AS DOUBLE)
          END AS weight
FROM g
"""


def _exposure_sql(attribute: str, name: str) -> str:
    return f"""
WITH e AS (SELECT * FROM holdings WHERE financial_type = 'Equities'),
t AS (SELECT fund_nm, file_dt, sum(market_value) AS total FROM e GROUP BY 1, 2),
r AS (SELECT DISTINCT * FROM equity_reference),
j AS (SELECT e.fund_nm, e.file_dt, r.{attribute} AS {name}, e.market_value
      FROM e LEFT JOIN r ON r.SYMBOL = e.symbol)
SELECT j.fund_nm, j.file_dt, j.{name}, CAST(sum(j.market_value) AS DECIMAL(38,10)) AS market_value,
       CASE WHEN any_value(t.total) <> 0
            THEN CAST(sum(j.market_value) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE) END AS weight
FROM j JOIN t ON j.fund_nm = t.fund_nm AND j.file_dt = t.file_dt
GROUP BY 1, 2, 3
"""


FUND_SECTOR_EXPOSURE_SQL = _exposure_sql("SECTOR", "sector")
FUND_CURRENCY_EXPOSURE_SQL = _exposure_sql("CURRENCY", "currency")

POSITION_CHANGES_SQL = """
WITH r AS (SELECT * FROM holdings WHERE symbol IS NOT NULL),
p AS (SELECT fund_nm, file_dt, symbol, sum(quantity) AS q FROM r GROUP BY 1, 2, 3),
d AS (SELECT DISTINCT fund_nm, file_dt FROM holdings),
s AS (SELECT fund_nm, file_dt, lag(file_dt) OVER (PARTITION BY fund_nm ORDER BY file_dt) AS prev_dt FROM d),
pairs AS (SELECT * FROM s WHERE prev_dt IS NOT NULL),
k AS (SELECT pairs.fund_nm, pairs.file_dt, pairs.prev_dt, p.symbol FROM pairs JOIN p
        ON p.fund_nm = pairs.fund_nm AND p.file_dt = pairs.file_dt
      UNION
      SELECT pairs.fund_nm, pairs.file_dt, pairs.prev_dt, p.symbol FROM pairs JOIN p
        ON p.fund_nm = pairs.fund_nm AND p.file_dt = pairs.prev_dt)
SELECT k.fund_nm, k.file_dt, k.symbol, k.prev_dt,
       CAST(CASE WHEN c.symbol IS NULL THEN 0 ELSE c.q END AS DECIMAL(38,10)) AS qty,
       CAST(CASE WHEN o.symbol IS NULL THEN 0 ELSE o.q END AS DECIMAL(38,10)) AS prev_qty,
       CAST((CASE WHEN c.symbol IS NULL THEN 0 ELSE c.q END) - (CASE WHEN o.symbol IS NULL THEN 0 ELSE o.q END)
            AS DECIMAL(38,10)) AS change
FROM k
LEFT JOIN p c ON c.fund_nm = k.fund_nm AND c.file_dt = k.file_dt AND c.symbol = k.symbol
LEFT JOIN p o ON o.fund_nm = k.fund_nm AND o.file_dt = k.prev_dt AND o.symbol = k.symbol
"""

FUND_TURNOVER_SQL = """
WITH d AS (SELECT DISTINCT fund_nm, file_dt FROM holdings),
s AS (SELECT fund_nm, file_dt, lag(file_dt) OVER (PARTITION BY fund_nm ORDER BY file_dt) AS prev_dt FROM d),
e AS (SELECT DISTINCT fund_nm, file_dt, symbol FROM holdings
      WHERE financial_type = 'Equities' AND symbol IS NOT NULL),
x AS (
  SELECT s.fund_nm, s.file_dt, s.prev_dt,
    (SELECT count(*) FROM e WHERE e.fund_nm = s.fund_nm AND e.file_dt = s.file_dt) AS held,
    (SELECT count(*) FROM e WHERE e.fund_nm = s.fund_nm AND e.file_dt = s.prev_dt) AS prev_size,
    (SELECT count(*) FROM e WHERE e.fund_nm = s.fund_nm AND e.file_dt = s.file_dt
       AND e.symbol NOT IN (SELECT symbol FROM e e2 WHERE e2.fund_nm = s.fund_nm AND e2.file_dt = s.prev_dt)) AS added,
    (SELECT count(*) FROM e WHERE e.fund_nm = s.fund_nm AND e.file_dt = s.prev_dt
       AND e.symbol NOT IN (SELECT symbol FROM e e2 WHERE e2.fund_nm = s.fund_nm AND e2.file_dt = s.file_dt)) AS dropped
  FROM s WHERE s.prev_dt IS NOT NULL)
SELECT fund_nm, file_dt, prev_dt, held, added, dropped,
       CASE WHEN greatest(held, prev_size) > 0
            THEN (added + dropped) / (2.0 * greatest(held, prev_size)) END AS turnover
FROM x
"""

FUND_OVERLAP_SIMILARITY_SQL = """
WITH m AS (SELECT DISTINCT strftime(file_dt, '%Y-%m') AS month, fund_nm, symbol FROM holdings
           WHERE financial_type = 'Equities' AND symbol IS NOT NULL),
s AS (SELECT month, fund_nm, count(*) AS n FROM m GROUP BY 1, 2),
c AS (SELECT a.month, a.fund_nm AS fund_a, b.fund_nm AS fund_b, count(*) AS common
      FROM m a JOIN m b ON a.month = b.month AND a.symbol = b.symbol AND a.fund_nm < b.fund_nm
      GROUP BY 1, 2, 3)
SELECT c.month, c.fund_a, c.fund_b, c.common,
       c.common / (sa.n + sb.n - c.common)::DOUBLE AS jaccard
FROM c JOIN s sa ON sa.month = c.month AND sa.fund_nm = c.fund_a
       JOIN s sb ON sb.month = c.month AND sb.fund_nm = c.fund_b
WHERE c.common / (sa.n + sb.n - c.common)::DOUBLE >= 0.1
"""

FUND_DRAWDOWN_SQL = f"""
WITH r AS (SELECT fund_nm, file_dt, cumulative_net FROM ({FUND_RUNNING_PNL_SQL}) x WHERE cumulative_net IS NOT NULL),
d AS (SELECT *, max(cumulative_net) OVER (PARTITION BY fund_nm ORDER BY file_dt
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM r),
dd AS (SELECT *, cumulative_net - peak AS drawdown FROM d),
t AS (SELECT fund_nm, min(drawdown) AS max_drawdown FROM dd GROUP BY 1),
tr AS (SELECT t.fund_nm, t.max_drawdown, min(dd.file_dt) AS trough_date
       FROM t JOIN dd ON dd.fund_nm = t.fund_nm AND dd.drawdown = t.max_drawdown GROUP BY 1, 2),
pk AS (SELECT tr.fund_nm, min(d2.file_dt) AS peak_date
       FROM tr JOIN dd d1 ON d1.fund_nm = tr.fund_nm AND d1.file_dt = tr.trough_date
               JOIN dd d2 ON d2.fund_nm = tr.fund_nm AND d2.file_dt <= tr.trough_date
                          AND d2.cumulative_net = d1.peak
       GROUP BY 1)
SELECT tr.fund_nm, CAST(tr.max_drawdown AS DECIMAL(38,10)) AS max_drawdown,
       CASE WHEN tr.max_drawdown < 0 THEN pk.peak_date END AS peak_date,
       CASE WHEN tr.max_drawdown < 0 THEN tr.trough_date END AS trough_date
FROM tr LEFT JOIN pk ON pk.fund_nm = tr.fund_nm
"""

WINNING_STREAKS_SQL = f"""
WITH w AS (SELECT DISTINCT fund_nm, year(file_dt) * 12 + month(file_dt) - 1 AS m FROM ({TOP_FUND_PER_DATE_SQL}) x),
g AS (SELECT fund_nm, m, m - row_number() OVER (PARTITION BY fund_nm ORDER BY m) AS grp FROM w)
SELECT fund_nm, printf('%04d-%02d', min(m) // 12, min(m) % 12 + 1) AS start_month,
       printf('%04d-%02d', max(m) // 12, max(m) % 12 + 1) AS end_month, CAST(count(*) AS INTEGER) AS months
FROM g GROUP BY fund_nm, grp
"""

ROLLING_VOLATILITY_SQL = """
WITH c AS (
  SELECT SYMBOL AS symbol, CAST(DATETIME AS DATE) AS d, arg_max(PRICE, (DATETIME, PRICE)) AS close
  FROM equity_prices WHERE PRICE IS NOT NULL GROUP BY 1, 2),
r AS (SELECT symbol, d,
        CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY d) <> 0
             THEN CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY symbol ORDER BY d) AS DOUBLE) - 1 END AS ret
      FROM c),
k AS (SELECT *, count(ret) OVER (PARTITION BY symbol ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM r)
SELECT a.symbol, a.d AS price_date, stddev_samp(b.ret) * sqrt(252) AS vol_21
FROM k a JOIN k b ON a.symbol = b.symbol AND b.n BETWEEN a.n - 20 AND a.n AND b.ret IS NOT NULL
WHERE a.n >= 21
GROUP BY a.symbol, a.d
"""

PRICE_BREAKS_SQL = f"""
WITH m AS (
  SELECT 'Equities' AS financial_type, * FROM ({EQUITY_HOLDINGS_PRICE_MATCH_SQL}) e
  UNION ALL
  SELECT 'Government Bond', * FROM ({BOND_HOLDINGS_PRICE_MATCH_SQL}) b)
SELECT financial_type, fund_nm, file_dt, symbol, security_name, price, reference_price,
       (CAST(price AS DOUBLE) - reference_price) / reference_price AS rel_diff
FROM m
WHERE price IS NOT NULL AND reference_price IS NOT NULL AND reference_price <> 0
  AND abs((CAST(price AS DOUBLE) - reference_price) / reference_price) > 0.001
"""

UNPRICED_HOLDINGS_SQL = f"""
WITH eq AS (SELECT * FROM holdings WHERE financial_type = 'Equities'),
bd AS (SELECT * FROM holdings WHERE financial_type = 'Government Bond'),
eq_q AS ({EQUITY_MONTH_END_QUOTES_SQL}),
bd_q AS ({BOND_MONTH_END_QUOTES_SQL}),
eq_u AS (SELECT * FROM eq WHERE NOT EXISTS (SELECT 1 FROM eq_q q WHERE q.symbol = eq.symbol
           AND q.security_name = eq.security_name AND q.price_date = eq.file_dt)),
bd_u AS (SELECT * FROM bd WHERE NOT EXISTS (SELECT 1 FROM bd_q q WHERE q.isin = bd.symbol
           AND q.security_name = bd.security_name AND q.month = strftime(bd.file_dt, '%Y-%m')))
SELECT financial_type, fund_nm, file_dt, symbol, security_name,
  CASE WHEN symbol IS NULL OR security_name IS NULL THEN 'no_symbol'
       WHEN NOT EXISTS (SELECT 1 FROM equity_reference r WHERE r.SYMBOL = eq_u.symbol) THEN 'not_in_master'
       WHEN NOT EXISTS (SELECT 1 FROM equity_reference r WHERE r.SYMBOL = eq_u.symbol
                          AND r.SECURITY_NAME = eq_u.security_name) THEN 'name_mismatch'
       ELSE 'no_quote' END AS reason
FROM eq_u
UNION ALL
SELECT financial_type, fund_nm, file_dt, symbol, security_name,
  CASE WHEN symbol IS NULL OR security_name IS NULL THEN 'no_symbol'
       WHEN NOT EXISTS (SELECT 1 FROM bond_reference r WHERE r.ISIN = bd_u.symbol) THEN 'not_in_master'
       WHEN NOT EXISTS (SELECT 1 FROM bond_reference r WHERE r.ISIN = bd_u.symbol
                          AND r.SECURITY_NAME = bd_u.security_name) THEN 'name_mismatch'
       ELSE 'no_quote' END AS reason
FROM bd_u
"""

FUND_HOLDINGS_VALUATION_SQL = f"""
WITH eq_q AS ({EQUITY_MONTH_END_QUOTES_SQL}),
bd_q AS ({BOND_MONTH_END_QUOTES_SQL}),
p AS (
  SELECT 'Equities' AS financial_type, h.fund_nm, h.file_dt, h.quantity, h.market_value,
         CAST(q.reference_price AS DOUBLE) AS reference_price
  FROM holdings h JOIN eq_q q ON h.financial_type = 'Equities' AND h.symbol = q.symbol
   AND h.security_name = q.security_name AND h.file_dt = q.price_date
  UNION ALL
  SELECT 'Government Bond', h.fund_nm, h.file_dt, h.quantity, h.market_value, CAST(q.reference_price AS DOUBLE)
  FROM holdings h JOIN bd_q q ON h.financial_type = 'Government Bond' AND h.symbol = q.isin
   AND h.security_name = q.security_name AND strftime(h.file_dt, '%Y-%m') = q.month)
SELECT financial_type, fund_nm, file_dt, count(*) AS n_pairs,
       sum(CAST(quantity AS DOUBLE) * reference_price) AS ref_value,
       CAST(sum(market_value) AS DECIMAL(38,10)) AS reported_value,
       CAST(sum(market_value) AS DOUBLE) - sum(CAST(quantity AS DOUBLE) * reference_price) AS gap
FROM p WHERE quantity IS NOT NULL AND reference_price IS NOT NULL
GROUP BY 1, 2, 3
"""

FILE_DISCOVERY_SQL = """
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_nm,
       CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes, modified_at
FROM statement_files
WHERE ends_with(regexp_extract(file_path, '([^/]*)$', 1), '.csv')
"""

FILE_MANIFEST_SQL = r"""
WITH n AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_nm FROM statement_files),
r AS (
  SELECT *,
    CASE WHEN regexp_matches(file_nm, '^(.*)\.(\d{2}-\d{2}-\d{4}) *.(.*)') THEN 1
         WHEN regexp_matches(file_nm, '^(.*)\.(\d{2}_\d{2}_\d{4})\.(.*)') THEN 2
         WHEN regexp_matches(file_nm, '^(.*)\.(\d{4}-\d{2}-\d{2})\.(.*)') THEN 3
         WHEN regexp_matches(file_nm, '^(.*)\.(\d{8})\.(.*)') THEN 4 END AS rule
  FROM n),
g AS (
  SELECT *,
    CASE rule WHEN 1 THEN regexp_extract(file_nm, '^(.*)\.(\d{2}-\d{2}-\d{4}) *.(.*)', 1)
              WHEN 2 THEN regexp_extract(file_nm, '^(.*)\.(\d{2}_\d{2}_\d{4})\.(.*)', 1)
              WHEN 3 THEN regexp_extract(file_nm, '^(.*)\.(\d{4}-\d{2}-\d{2})\.(.*)', 1)
              WHEN 4 THEN regexp_extract(file_nm, '^(.*)\.(\d{8})\.(.*)', 1) END AS fund_nm,
    CASE rule WHEN 1 THEN regexp_extract(file_nm, '^(.*)\.(\d{2}-\d{2}-\d{4}) *.(.*)', 2)
              WHEN 2 THEN regexp_extract(file_nm, '^(.*)\.(\d{2}_\d{2}_\d{4})\.(.*)', 2)
              WHEN 3 THEN regexp_extract(file_nm, '^(.*)\.(\d{4}-\d{2}-\d{2})\.(.*)', 2)
              WHEN 4 THEN regexp_extract(file_nm, '^(.*)\.(\d{8})\.(.*)', 2) END AS raw
  FROM r)
SELECT file_path, file_nm, fund_nm,
  CASE WHEN rule = 4 THEN substr(raw, 1, 4) || '-' || substr(raw, 5, 2) || '-' || substr(raw, 7, 2) ELSE raw END AS raw_date,
  CASE rule
    WHEN 1 THEN CASE WHEN contains(file_nm, 'Zentha') OR contains(file_nm, 'Orvex')
                     THEN try_strptime(raw, '%m-%d-%Y') ELSE try_strptime(raw, '%d-%m-%Y') END
    WHEN 2 THEN CASE WHEN contains(file_nm, 'Qirra')
                     THEN try_strptime(raw, '%m_%d_%Y') ELSE try_strptime(raw, '%d_%m_%Y') END
    WHEN 3 THEN try_strptime(raw, '%Y-%m-%d')
    WHEN 4 THEN try_strptime(raw, '%Y%m%d') END::DATE AS file_dt,
  CAST(rule AS INTEGER) AS rule
FROM g
"""

FUND_CONCENTRATION_SQL = """
WITH p AS (
  SELECT fund_nm, file_dt, symbol, sum(market_value) AS mv FROM holdings
  WHERE financial_type = 'Equities' GROUP BY 1, 2, 3 HAVING sum(market_value) IS NOT NULL),
r AS (
  SELECT *, sum(mv) OVER (PARTITION BY fund_nm, file_dt) AS total,
         row_number() OVER (PARTITION BY fund_nm, file_dt ORDER BY mv DESC, symbol ASC NULLS LAST) AS pos_rank
  FROM p),
w AS (SELECT *, CASE WHEN total <> 0 THEN CAST(mv AS DOUBLE) / CAST(total AS DOUBLE) END AS w FROM r)
SELECT fund_nm, file_dt, count(*) AS n_positions, CAST(max(total) AS DECIMAL(38,10)) AS equity_value,
       sum(CASE WHEN pos_rank <= 5 THEN w END) AS top_share, sum(w * w) AS hhi
FROM w GROUP BY 1, 2
"""

HOLDINGS_ROWS_SQL = """
SELECT financial_type, symbol, security_name, sedol_isin, price, quantity, realised_p_l,
       market_value, fund_nm, file_nm, file_dt
FROM holdings
"""

BEST_FUND_EXPORT_TEXT_SQL = f"""
SELECT financial_type, CAST(file_dt AS VARCHAR) AS file_dt, fund_nm,
       CAST(best_fund_of_month AS VARCHAR) AS best_fund_of_month,
       CAST(cumulative_p_l AS VARCHAR) AS cumulative_p_l
FROM ({BEST_FUND_REPORT_SQL}) r
"""

LATEST_FUND_HOLDINGS_SQL = """
SELECT h.financial_type, h.symbol, h.security_name, h.sedol_isin, h.price, h.quantity, h.realised_p_l,
       h.market_value, h.fund_nm, h.file_nm, h.file_dt
FROM holdings h
JOIN (SELECT fund_nm, max(file_dt) AS file_dt FROM holdings GROUP BY 1) l
  ON h.fund_nm = l.fund_nm AND h.file_dt = l.file_dt
"""

HOLDINGS_SNAPSHOT_ASOF_SQL = """
SELECT h.* FROM holdings h
WHERE file_dt = (SELECT max(file_dt) FROM holdings o WHERE o.fund_nm = h.fund_nm AND o.file_dt <= DATE '2023-06-20')
"""

HOUSE_POSITIONS_SQL = f"""
WITH d AS ({HOLDINGS_DEDUP_SQL}),
l AS (SELECT fund_nm, strftime(file_dt, '%Y-%m') AS month, max(file_dt) AS file_dt FROM d GROUP BY 1, 2),
p AS (SELECT l.month, financial_type, symbol, d.fund_nm, coalesce(sum(quantity), 0) AS q, sum(market_value) AS mv
      FROM d JOIN l USING (fund_nm, file_dt)
      WHERE financial_type IN ('Equities', 'Government Bond') AND symbol IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT month, financial_type, symbol, count(*) FILTER (q > 0) AS long_funds, count(*) FILTER (q < 0) AS short_funds,
       CAST(coalesce(sum(q) FILTER (q > 0), 0) AS DECIMAL(38,10)) AS long_qty,
       CAST(coalesce(sum(q) FILTER (q < 0), 0) AS DECIMAL(38,10)) AS short_qty, CAST(sum(mv) AS DECIMAL(38,10)) AS market_value
FROM p GROUP BY 1, 2, 3
"""
