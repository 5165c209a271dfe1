"""Expected-result SQL (DuckDB dialect) for merged customers and cohorts."""

from tidewater.plans.orders_sql import CURATED_CUSTOMERS_SQL, CURATED_ORDERS_SQL

MERGE_CUSTOMER_RECORDS_EXPECTED_SQL = f"""
WITH c AS (SELECT upper(CustomerID) AS id, Name, Country, upper(Country) AS folded FROM ({CURATED_CUSTOMERS_SQL})),
o AS (SELECT upper(CustomerID) AS id, Amount FROM ({CURATED_ORDERS_SQL})),
names AS (
  SELECT id, Name FROM (SELECT id, Name, count(*) AS n FROM c WHERE id IS NOT NULL AND Name IS NOT NULL GROUP BY id, Name)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, Name) = 1),
spellings AS (
  SELECT folded, Country FROM (SELECT folded, Country, count(*) AS n FROM c WHERE Country IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, Country) = 1),
countries AS (
  SELECT id, s.Country FROM (SELECT id, folded, count(*) AS n FROM c WHERE id IS NOT NULL GROUP BY ALL)
  JOIN spellings s USING (folded)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, s.Country) = 1),
records AS (SELECT id, count(*) AS n FROM c GROUP BY id),
totals AS (SELECT id, count(*) AS n, sum(Amount) AS total FROM o GROUP BY id)
SELECT ids.id AS CustomerID, names.Name, countries.Country, coalesce(records.n, 0) AS n_records,
       coalesce(totals.n, 0) AS n_orders, CAST(totals.total AS DECIMAL(38,2)) AS TotalSales
FROM (SELECT id FROM c UNION SELECT id FROM o) ids
LEFT JOIN names ON names.id = ids.id
LEFT JOIN countries ON countries.id = ids.id
LEFT JOIN records ON records.id IS NOT DISTINCT FROM ids.id
LEFT JOIN totals ON totals.id IS NOT DISTINCT FROM ids.id
"""

CUSTOMER_COHORTS_EXPECTED_SQL = f"""
WITH o AS (SELECT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month, Amount
           FROM ({CURATED_ORDERS_SQL}) WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS cohort_month FROM o GROUP BY CustomerID),
s AS (SELECT cohort_month, count(*) AS n FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT CustomerID) AS n_active, count(DISTINCT CustomerID) / any_value(s.n) AS share_active,
       CAST(sum(Amount) AS DECIMAL(38,2)) AS total_sales
FROM o JOIN f USING (CustomerID) JOIN s USING (cohort_month) GROUP BY 1, 2
"""
