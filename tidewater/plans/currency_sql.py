"""Expected-result SQL (DuckDB dialect) for the rate load and USD conversion.

Money is checked with integer arithmetic on unscaled values (HUGEINT), so
the check never divides decimals through a double.
"""

VALIDATED_PAYLOADS_SQL = r"""
WITH p AS (
  SELECT row_number() OVER () AS pid, proc_date, fetched_at, payload, is_obj,
         CASE WHEN is_obj THEN payload ELSE '{}' END AS obj
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT'
                       ELSE false END AS is_obj FROM fx_payloads)),
m AS (
  SELECT p.pid, e.key,
         CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(e.value::VARCHAR AS DECIMAL(18,8))
              WHEN e.type = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(e.value, '$'),
                                         '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN try_cast(trim(json_extract_string(e.value, '$')) AS DECIMAL(18,8)) END AS rate
  FROM p, json_each(p.obj, '$.rates') e WHERE p.is_obj),
agg AS (
  SELECT pid, count(*) FILTER (WHERE rate IS NULL) AS n_bad,
         count(*) - count(DISTINCT upper(substr(key, 1, 3))) AS n_dup
  FROM m GROUP BY pid)
SELECT p.proc_date, p.fetched_at, p.payload,
  CASE WHEN NOT p.is_obj THEN 'invalid_json'
       WHEN json_extract_string(p.obj, '$.base') IS NULL THEN 'missing_base'
       WHEN json_type(p.obj, '$.rates') NOT IN ('OBJECT', 'NULL') THEN 'bad_rate'
       WHEN coalesce(a.n_bad, 0) > 0 THEN 'bad_rate'
       WHEN coalesce(a.n_dup, 0) > 0 THEN 'duplicate_currency' END AS reason,
  CASE WHEN p.is_obj THEN coalesce(
         CASE WHEN regexp_full_match(json_extract_string(p.obj, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(json_extract_string(p.obj, '$.date') AS DATE) END, p.proc_date) END AS rate_date,
  CASE WHEN p.is_obj THEN upper(substr(json_extract_string(p.obj, '$.base'), 1, 3)) END AS src_currency
FROM p LEFT JOIN agg a ON a.pid = p.pid
"""

REJECTED_RATE_PAYLOADS_EXPECTED_SQL = f"""
SELECT proc_date, fetched_at, payload, reason FROM ({VALIDATED_PAYLOADS_SQL}) WHERE reason IS NOT NULL
"""

LOAD_RATES_EXPECTED_SQL = f"""
WITH v AS ({VALIDATED_PAYLOADS_SQL}),
w AS (SELECT * FROM v WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY rate_date, src_currency ORDER BY fetched_at DESC, payload DESC) = 1)
SELECT w.rate_date, w.src_currency, upper(substr(e.key, 1, 3)) AS dst_currency,
       CASE WHEN e.type = 'VARCHAR' THEN try_cast(trim(json_extract_string(e.value, '$')) AS DECIMAL(18,8))
            ELSE try_cast(e.value::VARCHAR AS DECIMAL(18,8)) END AS rate
FROM w, json_each(w.payload, '$.rates') e
"""

FLATTEN_RATE_PAYLOADS_EXPECTED_SQL = """
WITH p AS (
  SELECT *, CASE WHEN is_obj THEN payload ELSE '{}' END AS obj
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT'
                       ELSE false END AS is_obj FROM fx_payloads))
SELECT proc_date, fetched_at, json_extract_string(obj, '$.date') AS date_text,
       json_extract_string(obj, '$.base') AS base_text, e.key AS currency_text, e.value::VARCHAR AS rate_text
FROM p, json_each(p.obj, '$.rates') e WHERE is_obj
"""

EUR_CROSS_RATES_EXPECTED_SQL = f"""
SELECT rate_date, max(CASE WHEN dst_currency = 'USD' THEN rate END) AS eur_to_usd
FROM ({LOAD_RATES_EXPECTED_SQL}) WHERE src_currency = 'EUR' GROUP BY rate_date
"""

RATES_FOR_DAY_EXPECTED_SQL = f"""
SELECT dst_currency, rate FROM ({LOAD_RATES_EXPECTED_SQL})
WHERE rate_date = DATE '2025-10-15' AND src_currency = 'EUR'
"""

QC_RATE_COUNT_EXPECTED_SQL = f"""
WITH r AS ({LOAD_RATES_EXPECTED_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-09-01', DATE '2025-11-29', INTERVAL 1 DAY)) AS DATE) AS rate_date
      UNION SELECT rate_date FROM r)
SELECT d.rate_date, (SELECT count(*) FROM r WHERE r.rate_date = d.rate_date) AS n_rates FROM d
"""

CURRENCY_RATE_GAPS_EXPECTED_SQL = f"""
WITH r AS ({LOAD_RATES_EXPECTED_SQL})
SELECT CAST(sale_ts AS DATE) AS day, currency_src, count(*) AS n_sales,
       CAST(sum(amount_src) AS DECIMAL(38,2)) AS amount_src_total
FROM fact_sales_prior f
WHERE currency_src <> 'USD' AND NOT EXISTS (
  SELECT 1 FROM r WHERE r.rate_date = CAST(f.sale_ts AS DATE) AND r.src_currency = 'USD'
                    AND r.dst_currency = f.currency_src)
GROUP BY ALL
"""

# Half-up division of non-negative integers, as SQL text over two expressions.
_CENTS_FROM_MICRO = "((micro + 5000) // 10000)"

CONVERT_TO_USD_USD_BASE_EXPECTED_SQL = f"""
WITH r AS (SELECT * FROM ({LOAD_RATES_EXPECTED_SQL}) WHERE src_currency = 'USD'),
s AS (SELECT f.sale_id, CAST(f.sale_ts AS DATE) AS rate_date, f.currency_src, f.amount_src,
             CAST(CAST(abs(f.amount_src) AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a, CAST(CAST(r.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS d
      FROM fact_sales_prior f LEFT JOIN r
        ON r.rate_date = CAST(f.sale_ts AS DATE) AND r.dst_currency = f.currency_src),
q AS (SELECT *, (2 * a * CAST(1000000000000 AS HUGEINT) + d) // (2 * d) AS micro FROM s)
SELECT sale_id, rate_date, currency_src, amount_src,
  CASE WHEN currency_src = 'USD' THEN amount_src
       WHEN d IS NULL THEN NULL
       ELSE CAST(sign(amount_src) * {_CENTS_FROM_MICRO} / 100 AS DECIMAL(18,2)) END AS amount_usd
FROM q
"""

CONVERT_TO_USD_EUR_BASE_EXPECTED_SQL = f"""
WITH r AS (SELECT * FROM ({LOAD_RATES_EXPECTED_SQL}) WHERE src_currency = 'EUR'),
e AS (SELECT rate_date, rate FROM r WHERE dst_currency = 'USD'),
s AS (SELECT f.sale_id, CAST(f.sale_ts AS DATE) AS rate_date, f.currency_src, f.amount_src,
             CAST(CAST(abs(f.amount_src) AS DECIMAL(38,2)) * 100 AS HUGEINT) AS a,
             CAST(CAST(x.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS xr,
             CAST(CAST(e.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS er
      FROM fact_sales_prior f
      LEFT JOIN r x ON x.rate_date = CAST(f.sale_ts AS DATE) AND x.dst_currency = f.currency_src
      LEFT JOIN e ON e.rate_date = CAST(f.sale_ts AS DATE)),
c AS (SELECT *, (2 * er * CAST('100000000000000000000' AS HUGEINT) + xr) // (2 * xr) AS cross20 FROM s),
q AS (SELECT *,
        CASE WHEN currency_src = 'EUR' THEN (2 * a * er + CAST(10000 AS HUGEINT)) // CAST(20000 AS HUGEINT)
             ELSE (2 * a * cross20 + CAST('10000000000000000' AS HUGEINT))
                  // CAST('20000000000000000' AS HUGEINT) END AS micro
      FROM c)
SELECT sale_id, rate_date, currency_src, amount_src,
  CASE WHEN currency_src = 'USD' THEN amount_src
       WHEN er IS NULL OR (currency_src <> 'EUR' AND xr IS NULL) THEN NULL
       ELSE CAST(sign(amount_src) * {_CENTS_FROM_MICRO} / 100 AS DECIMAL(18,2)) END AS amount_usd
FROM q
"""

DAILY_USD_REVENUE_EXPECTED_SQL = f"""
SELECT rate_date, count(*) AS n_sales, count(*) FILTER (WHERE amount_usd IS NULL) AS n_unconverted,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS revenue_usd
FROM ({CONVERT_TO_USD_USD_BASE_EXPECTED_SQL}) GROUP BY rate_date
"""

# Bounds a per-day median estimate must fall between (ranks 0.49 n and 0.51 n).
MEDIAN_BOUNDS_SQL = f"""
WITH c AS (SELECT rate_date, amount_usd,
                  row_number() OVER (PARTITION BY rate_date ORDER BY amount_usd) AS k,
                  count(*) OVER (PARTITION BY rate_date) AS n
           FROM ({CONVERT_TO_USD_USD_BASE_EXPECTED_SQL}) WHERE amount_usd IS NOT NULL)
SELECT rate_date, max(n) AS n_sales,
       CAST(min(amount_usd) FILTER (WHERE k >= greatest(floor(0.49 * n), 1)) AS DOUBLE) AS lo,
       CAST(max(amount_usd) FILTER (WHERE k <= ceil(0.51 * n)) AS DOUBLE) AS hi
FROM c GROUP BY rate_date
"""

REVENUE_BY_CURRENCY_DAY_EXPECTED_SQL = f"""
SELECT rate_date, currency_src, count(*) AS n_sales, CAST(sum(amount_src) AS DECIMAL(38,2)) AS amount_src_total,
       CAST(sum(amount_usd) AS DECIMAL(38,2)) AS amount_usd_total,
       count(*) FILTER (WHERE amount_usd IS NULL) AS n_unconverted
FROM ({CONVERT_TO_USD_USD_BASE_EXPECTED_SQL}) GROUP BY ALL
"""

RATE_MOVES_EXPECTED_SQL = f"""
SELECT rate_date, src_currency, dst_currency, rate,
       lag(rate_date) OVER w AS prev_rate_date, lag(rate) OVER w AS prev_rate,
       (CAST(rate AS DOUBLE) / CAST(lag(rate) OVER w AS DOUBLE) - 1) * 100 AS pct_change
FROM ({LOAD_RATES_EXPECTED_SQL})
WINDOW w AS (PARTITION BY src_currency, dst_currency ORDER BY rate_date)
"""

LATE_RATE_PAYLOADS_EXPECTED_SQL = """
WITH p AS (
  SELECT CAST(fetched_at AS DATE) AS fetched, proc_date,
         CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
  FROM fx_payloads),
t AS (SELECT fetched, proc_date, json_extract_string(body, '$.base') AS base, json_extract_string(body, '$.date') AS day FROM p),
d AS (
  SELECT upper(substr(base, 1, 3)) AS base,
         fetched - coalesce(CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(day AS DATE) END, proc_date) AS lag
  FROM t)
SELECT base, count(*) AS n_payloads, count(*) FILTER (WHERE lag > 1) AS n_late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM d GROUP BY base
"""
