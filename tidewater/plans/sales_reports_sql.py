"""Expected-result SQL (DuckDB dialect) for sales reports, history and guarded publishing."""

from tidewater.plans.currency_sql import LOAD_RATES_EXPECTED_SQL
from tidewater.plans.sales_sql import PARSED_LINES_SQL, UPSERT_FACT_SALES_EXPECTED_SQL

PRODUCT_MONTH_REPORT_EXPECTED_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', sale_ts) AS DATE) AS month, product_id, count(*) AS n_sales,
         CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd,
         count(*) FILTER (WHERE amount_usd IS NULL) AS n_without_usd
  FROM ({UPSERT_FACT_SALES_EXPECTED_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue_usd DESC NULLS LAST, product_id) AS INTEGER) AS rank
      FROM m)
SELECT r.*, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.product_id = r.product_id AND p.month = r.month - INTERVAL 1 MONTH
"""

SALES_HISTORY_EXPECTED_SQL = f"""
WITH a AS (
  SELECT sale_id, arrived_at, (product_id, sale_ts, qty, amount_src, currency_src) AS state,
         product_id, sale_ts, qty, amount_src, currency_src
  FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id, arrived_at ORDER BY line_no DESC, file_path DESC) = 1),
c AS (SELECT * FROM a QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sale_id ORDER BY arrived_at))
SELECT sale_id, CAST(row_number() OVER w AS INTEGER) AS version_no, arrived_at AS valid_from,
       lead(arrived_at) OVER w AS valid_to, product_id, sale_ts, qty, amount_src, currency_src
FROM c WINDOW w AS (PARTITION BY sale_id ORDER BY arrived_at)
"""

GUARDED_SALES_PUBLISH_EXPECTED_SQL = f"""
WITH f AS (SELECT CAST(sale_ts AS DATE) AS day, amount_usd FROM ({UPSERT_FACT_SALES_EXPECTED_SQL})),
p AS (SELECT CAST(sale_ts AS DATE) AS day, amount_usd FROM fact_sales_prior),
r AS (SELECT DISTINCT rate_date AS day FROM ({LOAD_RATES_EXPECTED_SQL}) WHERE src_currency = 'USD'),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2025-11-29', INTERVAL 1 DAY)) AS DATE) AS day),
e AS (SELECT day, amount_usd FROM f WHERE day IN (SELECT day FROM r)
      UNION ALL SELECT day, amount_usd FROM p WHERE day NOT IN (SELECT day FROM r)),
fd AS (SELECT day, count(*) AS n, count(*) FILTER (WHERE amount_usd IS NULL) AS n_null FROM f GROUP BY day),
ed AS (SELECT day, count(*) AS n, sum(amount_usd) AS usd FROM e GROUP BY day)
SELECT d.day AS sale_day, CASE WHEN r.day IS NULL THEN 'held' ELSE 'published' END AS status,
       coalesce(fd.n, 0) AS n_sales, coalesce(fd.n_null, 0) AS n_without_usd,
       coalesce(ed.n, 0) AS export_rows, CAST(ed.usd AS DECIMAL(38,2)) AS export_usd
FROM d LEFT JOIN r ON r.day = d.day LEFT JOIN fd ON fd.day = d.day LEFT JOIN ed ON ed.day = d.day
"""
