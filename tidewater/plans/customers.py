"""Customers: one record per real customer, and how long customers keep ordering.

The customer export lists some customers several times and orders spell ids
in either case, so totals joined by exact id miss orders or count them twice.
Merged records hold every order exactly once.

Scale: names, countries and orders are counted per customer before records
meet, so a customer with a large share of all orders is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.orders import TOTAL_TYPE, curate_customers, curate_orders, reconcile_totals
from tidewater.session import new_work_dir, use_utc
from tidewater.sources import read_source_table, write_table


def _most_frequent(value: str, count: str) -> Column:
    """The non-NULL value with the highest count, ties to the first by code points."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-F.col(count), F.col(value))))


def _country_spellings(customers: DataFrame) -> DataFrame:
    """``folded, Country``: countries that differ only in case, in their most frequent spelling."""
    counts = customers.where("Country IS NOT NULL").groupBy("Country").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.upper("Country").alias("folded")).agg(_most_frequent("Country", "n").alias("Country"))


def merge_customer_records(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer found in curated customers or orders, ids compared in upper case.

    Name and country are the most frequent of the customer's records. Rows
    without an id form one row with neither, so no order is lost.
    """
    key = F.upper("CustomerID").alias("CustomerID")
    records = customers.groupBy(key, "Name", F.upper("Country").alias("folded")).agg(F.count(F.lit(1)).alias("n"))
    names = records.groupBy("CustomerID", "Name").agg(F.sum("n").alias("n"))
    names = names.groupBy("CustomerID").agg(_most_frequent("Name", "n").alias("Name"), F.sum("n").alias("n_records"))
    countries = records.where("CustomerID IS NOT NULL").groupBy("CustomerID", "folded").agg(F.sum("n").alias("n"))
    countries = countries.join(_country_spellings(customers), "folded")
    countries = countries.groupBy("CustomerID").agg(_most_frequent("Country", "n").alias("Country"))
    totals = orders.groupBy(key).agg(F.count(F.lit(1)).alias("n_orders"), F.sum("Amount").alias("total"))
    # stacked and grouped, not joined, since a NULL id has to meet its like
    parts = names.unionByName(countries, True).unionByName(totals, True)
    has_id = F.col("CustomerID").isNotNull()
    return parts.groupBy("CustomerID").agg(
        F.max(F.when(has_id, F.col("Name"))).alias("Name"),
        F.max("Country").alias("Country"),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
        F.sum("total").cast(TOTAL_TYPE).alias("TotalSales"),
    )


def merged_customers_job(spark: SparkSession, customers: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Write merged customers and the totals per customer and country over them; returns the customers.

    Raises if either total differs from that of the orders.
    """
    merged_path = f"{root}/curated/merged_customers"
    write_table(merge_customer_records(customers, orders), merged_path)
    merged = spark.read.parquet(merged_path)
    totals = {}
    for name, columns in {"customer": ["CustomerID", "Name"], "country": ["Country"]}.items():
        path = f"{root}/gold/merged_sales_per_{name}"
        write_table(merged.groupBy(*columns).agg(F.sum("TotalSales").cast(TOTAL_TYPE).alias("TotalSales")), path)
        totals[name] = spark.read.parquet(path)
    check = reconcile_totals(orders, totals["customer"], totals["country"]).first()
    if not check.matches:
        raise ValueError(f"totals over merged customers differ from the order total: {check.asDict()}")
    return merged


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered, their share of the cohort and their total.

    Orders without an id or a date are left out. A customer reaches the
    window as one row per month, however many orders there are.
    """
    dated = orders.where("CustomerID IS NOT NULL AND OrderDate IS NOT NULL")
    monthly = dated.groupBy("CustomerID", F.trunc("OrderDate", "month").alias("month")).agg(F.sum("Amount").alias("total"))
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    active = first.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("total").cast(TOTAL_TYPE).alias("total_sales")
    )
    # everyone in a cohort is active in its first month
    size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", "n_active", (F.col("n_active") / size).alias("share_active"), "total_sales")


# --------------------------------------------------- runs over a table folder


def run_merge_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged customers, after their totals were checked against the orders."""
    use_utc(spark)
    customers = curate_customers(read_source_table(spark, tables_dir, "raw_customers"))
    orders = curate_orders(read_source_table(spark, tables_dir, "raw_orders"))
    return merged_customers_job(spark, customers, orders, new_work_dir(spark, "customers"))


def run_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return customer_cohorts(curate_orders(read_source_table(spark, tables_dir, "raw_orders")))
