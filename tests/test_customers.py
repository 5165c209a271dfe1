import pytest

from tests.oracle import assert_same_rows, tables_dir
from tidewater.plans import customers, customers_sql

CASES = [
    (customers.run_merge_customer_records, customers_sql.MERGE_CUSTOMER_RECORDS_EXPECTED_SQL),
    (customers.run_customer_cohorts, customers_sql.CUSTOMER_COHORTS_EXPECTED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_customers_against_expected_sql(spark, data_root, sf, run, sql):
    folder = tables_dir(data_root, sf)
    assert_same_rows(run(spark, folder), sql, folder)


def test_merged_record_takes_the_most_frequent_values(spark):
    # made-up customers: ids and countries in either case, ties, orders without a customer or an id
    records = spark.createDataFrame(
        [("c1", "Bo", "SPAIN"), ("C1", "Al", "Spain"), ("C1", None, "Peru"), ("C2", None, "Spain"), (None, "Cy", "Peru")],
        "CustomerID string, Name string, Country string",
    )
    orders = spark.createDataFrame(
        [("C1", "1.00"), ("c1", "2.00"), ("C9", None), (None, "4.00")], "CustomerID string, Amount string"
    ).selectExpr("CustomerID", "CAST(Amount AS DECIMAL(10,2)) AS Amount")
    merged = customers.merge_customer_records(records, orders)
    found = {r[0]: (*r[1:5], None if r[5] is None else str(r[5])) for r in merged.collect()}
    assert found == {
        "C1": ("Al", "Spain", 3, 2, "3.00"),
        "C2": (None, "Spain", 1, 0, None),
        "C9": (None, None, 0, 1, None),
        None: (None, None, 1, 1, "4.00"),
    }
