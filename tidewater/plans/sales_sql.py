"""Expected-result SQL (DuckDB dialect) for the sales flow."""

from tidewater.plans.currency_sql import CONVERT_TO_USD_USD_BASE_EXPECTED_SQL, LOAD_RATES_EXPECTED_SQL

_WS = r"E' \t\n\r\f\x0B'"
_FOLDER = r"regexp_extract(file_path, '([^/]+)/[^/]*$', 1)"

# Every line of a landed .csv file, typed, with its folder day and verdict.
PARSED_LINES_SQL = rf"""
WITH f AS (SELECT file_path, arrived_at FROM landing_files WHERE ends_with(file_path, '.csv')),
s AS (
  SELECT file_path, l.line_no, f.arrived_at,
    CASE WHEN regexp_full_match({_FOLDER}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_cast({_FOLDER} AS DATE) END AS proc_date,
    nullif(trim(l.sale_id, {_WS}), '') AS sale_id, nullif(trim(l.product_id, {_WS}), '') AS product_id,
    nullif(trim(l.sale_ts, {_WS}), '') AS sale_ts, nullif(trim(l.qty, {_WS}), '') AS qty,
    nullif(trim(l.amount_src, {_WS}), '') AS amount_src, nullif(trim(l.currency_src, {_WS}), '') AS currency_src
  FROM landing_sales l JOIN f USING (file_path)),
t AS (
  SELECT file_path, line_no, arrived_at, proc_date,
    CASE WHEN regexp_full_match(sale_id, '[+-]?[0-9]+') THEN try_cast(sale_id AS BIGINT) END AS sale_id,
    CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN try_cast(product_id AS INTEGER) END AS product_id,
    CASE WHEN regexp_full_match(sale_ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
         THEN try_cast(sale_ts AS TIMESTAMP) END AS sale_ts,
    CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+') THEN try_cast(qty AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(amount_src, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(amount_src AS DECIMAL(18,2)) END
      AS amount_src,
    upper(substr(currency_src, 1, 3)) AS currency_src
  FROM s)
SELECT *,
  CASE WHEN sale_id IS NULL OR product_id IS NULL OR sale_ts IS NULL OR qty IS NULL OR amount_src IS NULL
            OR currency_src IS NULL THEN 'bad_value'
       WHEN CAST(sale_ts AS DATE) <> proc_date THEN 'off_date' END AS reason
FROM t
"""

_COLS = "sale_id, product_id, sale_ts, qty, amount_src, currency_src"

STAGE_SALES_DAY_EXPECTED_SQL = f"""
SELECT {_COLS} FROM ({PARSED_LINES_SQL})
WHERE reason IS NULL AND proc_date = DATE '2025-10-15'
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY arrived_at DESC, line_no DESC, file_path DESC) = 1
"""

# Latest valid version of every sale over all folder days.
LATEST_VERSIONS_SQL = f"""
SELECT {_COLS} FROM ({PARSED_LINES_SQL})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY arrived_at DESC, line_no DESC, file_path DESC) = 1
"""

TRIAGE_LANDING_EXPECTED_SQL = rf"""
SELECT f.file_path,
  CASE WHEN regexp_full_match({_FOLDER}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({_FOLDER} AS DATE) END
    AS proc_date,
  f.arrived_at, f.n_bytes, coalesce(c.n, 0) AS n_rows, CASE WHEN coalesce(c.n, 0) > 0 THEN 'staging' ELSE 'errors' END
    AS route
FROM landing_files f LEFT JOIN (SELECT file_path, count(*) AS n FROM landing_sales GROUP BY 1) c USING (file_path)
WHERE ends_with(f.file_path, '.csv')
"""

LANDING_PROC_DATES_EXPECTED_SQL = rf"""
SELECT file_path, d AS proc_date, CAST(date_diff('day', d, CAST(arrived_at AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT *, CASE WHEN regexp_full_match({_FOLDER}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN try_cast({_FOLDER} AS DATE) END AS d FROM landing_files)
"""

STAGING_ERRORS_EXPECTED_SQL = f"""
SELECT file_path, line_no, proc_date, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, CAST(NULL AS INTEGER), proc_date, 'empty_file' FROM ({TRIAGE_LANDING_EXPECTED_SQL}) WHERE n_rows = 0
"""

SALES_KEY_VIOLATIONS_EXPECTED_SQL = f"""
SELECT sale_id, count(*) AS n_lines,
       count(DISTINCT (product_id, sale_ts, qty, amount_src, currency_src)) AS n_versions,
       count(DISTINCT proc_date) AS n_days
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL GROUP BY sale_id HAVING count(*) > 1
"""

MOVED_SALES_EXPECTED_SQL = f"""
SELECT sale_id,
  arg_min(CAST(sale_ts AS DATE), (arrived_at, line_no, file_path)) AS first_day,
  arg_max(CAST(sale_ts AS DATE), (arrived_at, line_no, file_path)) AS final_day,
  count(*) AS n_lines
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL GROUP BY sale_id
HAVING count(DISTINCT CAST(sale_ts AS DATE)) > 1
"""

REPUBLISH_LATE_DAYS_EXPECTED_SQL = rf"""
WITH f AS (SELECT file_path, try_cast({_FOLDER} AS DATE) AS d,
                  arrived_at >= CAST(try_cast({_FOLDER} AS DATE) + 1 AS TIMESTAMPTZ) + INTERVAL 6 HOUR AS late
           FROM landing_files WHERE ends_with(file_path, '.csv')),
late AS (SELECT d AS proc_date, count(*) AS n_late_files FROM f WHERE late GROUP BY d),
v AS (SELECT p.proc_date, p.sale_id, min(CAST(f.late AS INTEGER)) AS late_only
      FROM ({PARSED_LINES_SQL}) p JOIN f ON f.file_path = p.file_path
      WHERE p.reason IS NULL GROUP BY ALL)
SELECT l.proc_date, l.n_late_files,
  (SELECT count(*) FROM v WHERE v.proc_date = l.proc_date AND late_only = 0) AS rows_on_time,
  (SELECT count(*) FROM v WHERE v.proc_date = l.proc_date) AS rows_final
FROM late l
"""

QC_COUNTS_EXPECTED_SQL = f"""
SELECT 'stg_rows' AS metric, count(*) AS value FROM ({STAGE_SALES_DAY_EXPECTED_SQL})
UNION ALL
SELECT 'fact_rows', count(*) FROM fact_sales_prior WHERE CAST(sale_ts AS DATE) = DATE '2025-10-15'
"""

QC_COUNTS_WIDE_EXPECTED_SQL = f"""
SELECT (SELECT count(*) FROM ({STAGE_SALES_DAY_EXPECTED_SQL})) AS stg_rows,
       (SELECT count(*) FROM fact_sales_prior WHERE CAST(sale_ts AS DATE) = DATE '2025-10-15') AS fact_rows
"""

QC_MISSING_IN_FACT_EXPECTED_SQL = f"""
SELECT 'missing_in_fact' AS issue, s.* FROM ({STAGE_SALES_DAY_EXPECTED_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_prior f WHERE f.sale_id = s.sale_id)
"""

QC_NULL_AMOUNT_USD_EXPECTED_SQL = """
SELECT 'null_amount_usd' AS issue, * FROM fact_sales_prior
WHERE CAST(sale_ts AS DATE) = DATE '2025-10-15' AND amount_usd IS NULL
"""

_CENTS = "CAST(sign(amount_src) * ((micro + 5000) // 10000) / 100 AS DECIMAL(18,2))"

# Source rows (relation `src`) converted with USD-based quotes.
_USD_CONVERTED = f"""
r AS (SELECT * FROM ({LOAD_RATES_EXPECTED_SQL}) WHERE src_currency = 'USD'),
cv AS (SELECT s.*, CAST(CAST(abs(s.amount_src) AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a,
              CAST(CAST(r.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS d
       FROM src s LEFT JOIN r ON r.rate_date = CAST(s.sale_ts AS DATE) AND r.dst_currency = s.currency_src),
cq AS (SELECT *, (2 * a * CAST(1000000000000 AS HUGEINT) + d) // (2 * d) AS micro FROM cv),
conv AS (SELECT {_COLS},
   CASE WHEN currency_src = 'USD' THEN amount_src WHEN d IS NULL THEN NULL ELSE {_CENTS} END AS amount_usd FROM cq)
"""

# Source rows (relation `src`) converted with EUR-based quotes.
_EUR_CONVERTED = f"""
r AS (SELECT * FROM ({LOAD_RATES_EXPECTED_SQL}) WHERE src_currency = 'EUR'),
e AS (SELECT rate_date, rate FROM r WHERE dst_currency = 'USD'),
cv AS (SELECT s.*, CAST(CAST(abs(s.amount_src) AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a,
              CAST(CAST(x.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS xr,
              CAST(CAST(e.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS er
       FROM src s
       LEFT JOIN r x ON x.rate_date = CAST(s.sale_ts AS DATE) AND x.dst_currency = s.currency_src
       LEFT JOIN e ON e.rate_date = CAST(s.sale_ts AS DATE)),
cc AS (SELECT *, (2 * er * CAST('100000000000000000000' AS HUGEINT) + xr) // (2 * xr) AS cross20 FROM cv),
cq AS (SELECT *, CASE WHEN currency_src = 'EUR' THEN (2 * a * er + CAST(10000 AS HUGEINT)) // CAST(20000 AS HUGEINT)
                      ELSE (2 * a * cross20 + CAST('10000000000000000' AS HUGEINT))
                           // CAST('20000000000000000' AS HUGEINT) END AS micro FROM cc),
conv AS (SELECT {_COLS},
   CASE WHEN currency_src = 'USD' THEN amount_src
        WHEN er IS NULL OR (currency_src <> 'EUR' AND xr IS NULL) THEN NULL ELSE {_CENTS} END AS amount_usd FROM cq)
"""

_MERGED = f"""
SELECT * FROM fact_sales_prior WHERE sale_id NOT IN (SELECT sale_id FROM conv)
UNION ALL SELECT * FROM conv
"""

PUBLISH_SALES_DAY_EXPECTED_SQL = f"""
WITH src AS ({STAGE_SALES_DAY_EXPECTED_SQL}), {_USD_CONVERTED}
{_MERGED}
"""

PUBLISH_SALES_DAY_EUR_EXPECTED_SQL = f"""
WITH src AS ({STAGE_SALES_DAY_EXPECTED_SQL}), {_EUR_CONVERTED}
{_MERGED}
"""

UPSERT_FACT_SALES_EXPECTED_SQL = f"""
WITH src AS ({LATEST_VERSIONS_SQL}), {_USD_CONVERTED}
{_MERGED}
"""

_PARTS = """, CAST(year(sale_ts) AS INTEGER) AS year, CAST(month(sale_ts) AS INTEGER) AS month,
       CAST(day(sale_ts) AS INTEGER) AS day"""

EXPORT_SALES_BY_DAY_EXPECTED_SQL = f"""
SELECT *{_PARTS} FROM fact_sales_prior WHERE CAST(sale_ts AS DATE) = DATE '2025-10-15'
"""

RUN_SALES_DAY_EXPECTED_SQL = f"""
SELECT *{_PARTS} FROM ({PUBLISH_SALES_DAY_EXPECTED_SQL}) WHERE CAST(sale_ts AS DATE) = DATE '2025-10-15'
"""

SALES_BACKFILL_EXPECTED_SQL = f"""
SELECT *{_PARTS} FROM ({UPSERT_FACT_SALES_EXPECTED_SQL})
WHERE CAST(sale_ts AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-11-29'
"""

LANDING_LATENESS_EXPECTED_SQL = rf"""
WITH f AS (SELECT try_cast({_FOLDER} AS DATE) AS proc_date, arrived_at,
                  CAST(try_cast({_FOLDER} AS DATE) + 1 AS TIMESTAMPTZ) AS day_end
           FROM landing_files WHERE ends_with(file_path, '.csv'))
SELECT proc_date, count(*) AS n_files,
       count(*) FILTER (WHERE arrived_at >= day_end + INTERVAL 6 HOUR) AS n_late_files,
       max((epoch_us(arrived_at) - epoch_us(day_end)) / 3600000000) AS max_lag_hours
FROM f GROUP BY proc_date
"""

AUDIT_FACT_AGAINST_LANDING_EXPECTED_SQL = f"""
WITH l AS (
  SELECT {_COLS} FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY arrived_at DESC, line_no DESC, file_path DESC) = 1),
x AS (
  SELECT coalesce(l.sale_id, f.sale_id) AS sale_id,
    CASE WHEN f.sale_id IS NULL THEN 'missing_in_fact'
         WHEN l.sale_id IS NULL THEN CASE WHEN f.sale_ts >= DATE '2025-09-01' THEN 'not_landed' END
         WHEN CAST(l.sale_ts AS DATE) <> CAST(f.sale_ts AS DATE) THEN 'moved'
         WHEN l.sale_ts <> f.sale_ts OR l.product_id <> f.product_id OR l.qty <> f.qty
              OR l.amount_src <> f.amount_src OR l.currency_src <> f.currency_src THEN 'changed' END AS issue,
    l.sale_ts AS landed_ts, f.sale_ts AS fact_ts, l.amount_src AS landed_amount, f.amount_src AS fact_amount
  FROM l FULL JOIN fact_sales_prior f ON l.sale_id = f.sale_id)
SELECT * FROM x WHERE issue IS NOT NULL
"""

FACT_EXPORT_DRIFT_EXPECTED_SQL = f"""
WITH e AS (SELECT CAST(sale_ts AS DATE) AS sale_day, count(*) AS n FROM fact_sales_prior GROUP BY 1),
f AS (SELECT CAST(sale_ts AS DATE) AS sale_day, count(*) AS n FROM ({UPSERT_FACT_SALES_EXPECTED_SQL}) GROUP BY 1)
SELECT sale_day, coalesce(e.n, 0) AS export_rows, coalesce(f.n, 0) AS fact_rows
FROM e FULL JOIN f USING (sale_day) WHERE coalesce(e.n, 0) <> coalesce(f.n, 0)
"""

RESTATE_USD_AMOUNTS_EXPECTED_SQL = f"""
SELECT CAST(f.sale_ts AS DATE) AS sale_day, f.currency_src,
       count(*) FILTER (WHERE f.amount_usd IS NULL) AS n_filled, count(f.amount_usd) AS n_changed,
       CAST(coalesce(sum(f.amount_usd), 0) AS DECIMAL(38,2)) AS usd_before, CAST(sum(c.amount_usd) AS DECIMAL(38,2)) AS usd_after
FROM fact_sales_prior f JOIN ({CONVERT_TO_USD_USD_BASE_EXPECTED_SQL}) c ON c.sale_id = f.sale_id
WHERE c.amount_usd IS NOT NULL AND c.amount_usd IS DISTINCT FROM f.amount_usd
GROUP BY 1, 2
"""
