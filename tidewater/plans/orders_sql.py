"""Expected-result SQL (DuckDB dialect) for the orders flow.

Each constant states what one orders query returns, over the raw tables
registered as views under their own names. The test suite runs them in
DuckDB and compares with the Spark results.
"""

# Cleaned raw tables: outer white space stripped, empty to NULL, strict shapes.
CURATED_CUSTOMERS_SQL = r"""
SELECT nullif(trim(CustomerID, E' \t\n\r\f\x0B'), '') AS CustomerID,
       nullif(trim(Name, E' \t\n\r\f\x0B'), '') AS Name,
       nullif(trim(Country, E' \t\n\r\f\x0B'), '') AS Country
FROM raw_customers
"""

CURATED_ORDERS_SQL = r"""
WITH s AS (
  SELECT nullif(trim(OrderID, E' \t\n\r\f\x0B'), '') AS OrderID,
         nullif(trim(CustomerID, E' \t\n\r\f\x0B'), '') AS CustomerID,
         nullif(trim(OrderDate, E' \t\n\r\f\x0B'), '') AS OrderDate,
         nullif(trim(Amount, E' \t\n\r\f\x0B'), '') AS Amount
  FROM raw_orders)
SELECT CASE WHEN regexp_full_match(OrderID, '[+-]?[0-9]+') THEN try_cast(OrderID AS BIGINT) END AS OrderID,
       CustomerID,
       CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(OrderDate AS DATE) END AS OrderDate,
       CASE WHEN regexp_full_match(Amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(Amount AS DECIMAL(10,2)) END AS Amount
FROM s
"""

SALES_PER_CUSTOMER_EXPECTED_SQL = f"""
WITH c AS ({CURATED_CUSTOMERS_SQL}), o AS ({CURATED_ORDERS_SQL})
SELECT c.CustomerID, c.Name, CAST(SUM(o.Amount) AS DECIMAL(38,2)) AS TotalSales
FROM c JOIN o ON c.CustomerID = o.CustomerID
GROUP BY c.CustomerID, c.Name
"""

SALES_PER_COUNTRY_EXPECTED_SQL = f"""
WITH c AS ({CURATED_CUSTOMERS_SQL}), o AS ({CURATED_ORDERS_SQL})
SELECT c.Country, CAST(SUM(o.Amount) AS DECIMAL(38,2)) AS TotalSales
FROM c JOIN o ON c.CustomerID = o.CustomerID
GROUP BY c.Country
"""

RECONCILE_TOTALS_EXPECTED_SQL = f"""
WITH a AS (SELECT CAST(SUM(Amount) AS DECIMAL(38,2)) AS t FROM ({CURATED_ORDERS_SQL})),
     b AS (SELECT CAST(SUM(TotalSales) AS DECIMAL(38,2)) AS t FROM ({SALES_PER_CUSTOMER_EXPECTED_SQL})),
     c AS (SELECT CAST(SUM(TotalSales) AS DECIMAL(38,2)) AS t FROM ({SALES_PER_COUNTRY_EXPECTED_SQL}))
SELECT a.t AS total_from_orders, b.t AS total_from_view_customers, c.t AS total_from_view_country,
       (a.t IS NOT DISTINCT FROM b.t) AND (a.t IS NOT DISTINCT FROM c.t) AS matches
FROM a, b, c
"""

TOP_COUNTRIES_BY_SALES_EXPECTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSales DESC NULLS LAST, Country ASC NULLS LAST) AS INTEGER) AS rank,
       Country, TotalSales
FROM ({SALES_PER_COUNTRY_EXPECTED_SQL})
QUALIFY rank <= 10
"""

TOP_CUSTOMERS_BY_SALES_EXPECTED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSales DESC NULLS LAST, CustomerID ASC NULLS LAST,
                               Name ASC NULLS LAST) AS INTEGER) AS rank,
       CustomerID, Name, TotalSales
FROM ({SALES_PER_CUSTOMER_EXPECTED_SQL})
QUALIFY rank <= 10
"""

ORDERS_GRAND_TOTAL_EXPECTED_SQL = f"""
SELECT COUNT(*) AS n_orders, COUNT(*) FILTER (WHERE Amount IS NULL) AS n_null_amount,
       CAST(SUM(Amount) AS DECIMAL(38,2)) AS total_amount
FROM ({CURATED_ORDERS_SQL})
"""

ORPHAN_ORDERS_EXPECTED_SQL = f"""
WITH c AS ({CURATED_CUSTOMERS_SQL}), o AS ({CURATED_ORDERS_SQL})
SELECT o.* FROM o
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.CustomerID = o.CustomerID)
"""

CUSTOMER_KEY_VIOLATIONS_EXPECTED_SQL = f"""
WITH c AS ({CURATED_CUSTOMERS_SQL})
SELECT CASE WHEN CustomerID IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue,
       CustomerID, COUNT(*) AS n_rows, COUNT(DISTINCT (Name, Country)) AS n_versions
FROM c GROUP BY CustomerID
HAVING CustomerID IS NULL OR COUNT(*) > 1
"""

EXPLAIN_TOTAL_GAPS_EXPECTED_SQL = f"""
WITH c AS ({CURATED_CUSTOMERS_SQL}), o AS ({CURATED_ORDERS_SQL}),
m AS (SELECT CustomerID, count(*) AS matches FROM c WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
x AS (
  SELECT coalesce(Amount, 0) * (coalesce(matches, 0) - 1) AS effect,
         CASE WHEN o.CustomerID IS NULL THEN 'no_customer_id' WHEN matches > 1 THEN 'repeated_customer'
              WHEN matches = 1 THEN 'none' WHEN lower(o.CustomerID) IN (SELECT lower(CustomerID) FROM m) THEN 'case_differs'
              ELSE 'unknown_customer' END AS cause
  FROM o LEFT JOIN m ON o.CustomerID = m.CustomerID)
SELECT v.cause, count(x.cause) AS n_orders, CAST(coalesce(sum(effect), 0) AS DECIMAL(38,2)) AS amount_effect
FROM (VALUES ('no_customer_id'), ('repeated_customer'), ('case_differs'), ('unknown_customer')) v(cause)
LEFT JOIN x ON x.cause = v.cause GROUP BY v.cause
"""
