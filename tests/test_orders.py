import pytest

from tests.oracle import assert_same_rows, tables_dir
from tidewater.plans import orders, orders_sql

CASES = [
    (orders.run_curate_customers, orders_sql.CURATED_CUSTOMERS_SQL),
    (orders.run_curate_orders, orders_sql.CURATED_ORDERS_SQL),
    (orders.run_sales_per_customer, orders_sql.SALES_PER_CUSTOMER_EXPECTED_SQL),
    (orders.run_sales_per_country, orders_sql.SALES_PER_COUNTRY_EXPECTED_SQL),
    (orders.run_orders_lake, orders_sql.RECONCILE_TOTALS_EXPECTED_SQL),
    (orders.run_reconcile_totals, orders_sql.RECONCILE_TOTALS_EXPECTED_SQL),
    (orders.run_top_countries_by_sales, orders_sql.TOP_COUNTRIES_BY_SALES_EXPECTED_SQL),
    (orders.run_top_customers_by_sales, orders_sql.TOP_CUSTOMERS_BY_SALES_EXPECTED_SQL),
    (orders.run_orders_grand_total, orders_sql.ORDERS_GRAND_TOTAL_EXPECTED_SQL),
    (orders.run_orphan_orders, orders_sql.ORPHAN_ORDERS_EXPECTED_SQL),
    (orders.run_customer_key_violations, orders_sql.CUSTOMER_KEY_VIOLATIONS_EXPECTED_SQL),
    (orders.run_explain_total_gaps, orders_sql.EXPLAIN_TOTAL_GAPS_EXPECTED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_orders_against_expected_sql(spark, data_root, sf, run, sql):
    folder = tables_dir(data_root, sf)
    assert_same_rows(run(spark, folder), sql, folder)


def test_totals_disagree_on_orphans(spark):
    # made-up rows: two matched orders and one orphan
    customers = spark.createDataFrame([("C1", "Ann", "Spain")], "CustomerID string, Name string, Country string")
    raw_orders = spark.createDataFrame(
        [("1", "C1", "2024-01-01", "10.00"), ("2", " C1 ", "2024-01-02", "20.00"), ("3", "C9", "2024-01-03", "5.00")],
        "OrderID string, CustomerID string, OrderDate string, Amount string",
    )
    o = orders.curate_orders(raw_orders)
    c = orders.curate_customers(customers)
    row = orders.reconcile_totals(o, orders.sales_per_customer(c, o), orders.sales_per_country(c, o)).first()
    assert (str(row.total_from_orders), str(row.total_from_view_customers), row.matches) == ("35.00", "30.00", False)


def test_curation_is_strict_and_idempotent(spark):
    raw = spark.createDataFrame(
        [(" 7 ", " c1", "2024-02-30", "1,000.00"), ("x7", "", "05/03/2024", "12.345"), (None, None, "2024-1-5", "-0.005")],
        "OrderID string, CustomerID string, OrderDate string, Amount string",
    )
    rows = orders.curate_orders(raw).collect()
    assert [tuple(r) for r in rows][0][:3] == (7, "c1", None)
    assert rows[0].Amount is None and str(rows[1].Amount) == "12.35" and str(rows[2].Amount) == "-0.01"
    assert rows[1].OrderID is None and rows[1].CustomerID is None and rows[2].OrderDate is None
    cust = spark.createDataFrame([(" C1\t", "  ", "Spain ")], "CustomerID string, Name string, Country string")
    once = orders.curate_customers(cust)
    assert once.collect() == orders.curate_customers(once).collect()
