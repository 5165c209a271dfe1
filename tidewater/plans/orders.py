"""Orders flow: customer and order exports to gold views and a totals check.

raw CSV text -> curated, typed Parquet tables (``curated.customers``,
``curated.orders``) -> gold views of sales per customer and per country ->
a reconciliation row that says whether the totals agree.

Cleaning (ours; the source flow only says "cast and clean"): every value
loses its outer white space and an empty value becomes NULL; typed columns
accept only their exact text shape, anything else is NULL. No row is
dropped, so the reconciliation can see every defect of the input.

Scale: order totals are aggregated per customer id before the join, so a
customer holding a large share of the orders is combined map-side and the
join sees one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import strip_to_null, to_decimal, to_integer, to_iso_date
from tidewater.operators import top_k
from tidewater.session import new_work_dir, use_utc
from tidewater.sources import publish_view, read_csv, read_source_table, register_table, write_table

TOTAL_TYPE = "decimal(38,2)"

CUSTOMERS_DDL = "CustomerID string, Name string, Country string"
ORDERS_DDL = "OrderID bigint, CustomerID string, OrderDate date, Amount decimal(10,2)"

GAP_CAUSES = ("no_customer_id", "repeated_customer", "case_differs", "unknown_customer")

CURATED_DATABASE, GOLD_DATABASE = "curated", "gold"

# Gold views as published in the catalog. Orders are summed per customer id
# first, so the join never meets a hot id in full.
SALES_PER_CUSTOMER_SQL = """
SELECT c.CustomerID, c.Name, CAST(SUM(o.total) AS DECIMAL(38,2)) AS TotalSales
FROM {customers} c
JOIN (SELECT CustomerID, SUM(Amount) AS total FROM {orders} GROUP BY CustomerID) o
  ON c.CustomerID = o.CustomerID
GROUP BY c.CustomerID, c.Name
"""

SALES_PER_COUNTRY_SQL = """
SELECT c.Country, CAST(SUM(o.total) AS DECIMAL(38,2)) AS TotalSales
FROM {customers} c
JOIN (SELECT CustomerID, SUM(Amount) AS total FROM {orders} GROUP BY CustomerID) o
  ON c.CustomerID = o.CustomerID
GROUP BY c.Country
"""


# ---------------------------------------------------------------- models


def curate_customers(raw: DataFrame) -> DataFrame:
    """Strip outer white space from every value; empty becomes NULL. Case is kept."""
    return raw.select(*[strip_to_null(c).alias(c) for c in ("CustomerID", "Name", "Country")])


def curate_orders(raw: DataFrame) -> DataFrame:
    """Typed orders: bigint id, stripped customer id, ISO date, decimal(10,2) amount."""
    return raw.select(
        to_integer(strip_to_null("OrderID"), "bigint").alias("OrderID"),
        strip_to_null("CustomerID").alias("CustomerID"),
        to_iso_date(strip_to_null("OrderDate")).alias("OrderDate"),
        to_decimal(strip_to_null("Amount"), 10, 2).alias("Amount"),
    )


def _order_totals(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(F.sum("Amount").alias("total"))


def sales_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``CustomerID, Name, TotalSales``; customers without orders are absent.

    A customer row listed twice counts its orders twice.
    """
    return (
        customers.join(_order_totals(orders), "CustomerID")
        .groupBy("CustomerID", "Name")
        .agg(F.sum("total").cast(TOTAL_TYPE).alias("TotalSales"))
    )


def sales_per_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``Country, TotalSales`` over exact customer-id matches."""
    return (
        customers.join(_order_totals(orders), "CustomerID")
        .groupBy("Country")
        .agg(F.sum("total").cast(TOTAL_TYPE).alias("TotalSales"))
    )


def reconcile_totals(orders: DataFrame, per_customer: DataFrame, per_country: DataFrame) -> DataFrame:
    """One row comparing the order total with the totals of both gold views.

    Orphan orders, NULL ids and customers listed twice make them differ;
    ``matches`` reports that, treating two NULLs as equal.
    """
    a = orders.agg(F.sum("Amount").cast(TOTAL_TYPE).alias("total_from_orders"))
    b = per_customer.agg(F.sum("TotalSales").cast(TOTAL_TYPE).alias("total_from_view_customers"))
    c = per_country.agg(F.sum("TotalSales").cast(TOTAL_TYPE).alias("total_from_view_country"))
    row = a.crossJoin(b).crossJoin(c)
    return row.withColumn(
        "matches",
        F.col("total_from_orders").eqNullSafe(F.col("total_from_view_customers"))
        & F.col("total_from_orders").eqNullSafe(F.col("total_from_view_country")),
    )


def top_countries_by_sales(per_country: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("TotalSales").desc_nulls_last(), F.col("Country").asc_nulls_last()]
    return top_k(per_country, order, k, "rank")


def top_customers_by_sales(per_customer: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("TotalSales").desc_nulls_last(),
        F.col("CustomerID").asc_nulls_last(),
        F.col("Name").asc_nulls_last(),
    ]
    return top_k(per_customer, order, k, "rank")


def orders_grand_total(orders: DataFrame) -> DataFrame:
    """Row count, NULL-amount count and exact total of curated orders."""
    return orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("Amount").isNull()).cast("bigint").alias("n_null_amount"),
        F.sum("Amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


def orphan_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose customer id matches no customer (NULL ids included)."""
    known = customers.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    # NULL ids match nothing, so they needn't meet in one task of the join
    named = orders.where(F.col("CustomerID").isNotNull()).join(known, "CustomerID", "left_anti").select(*orders.columns)
    return named.unionByName(orders.where(F.col("CustomerID").isNull()))


def customer_key_violations(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or listed more than once, with their versions."""
    counts = customers.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("Name", "Country")).alias("n_versions"),
    )
    return counts.where(F.col("CustomerID").isNull() | (F.col("n_rows") > 1)).select(
        F.when(F.col("CustomerID").isNull(), "null_key").otherwise("duplicate_key").alias("issue"),
        "CustomerID",
        "n_rows",
        "n_versions",
    )


def explain_total_gaps(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Why the customer view's total differs from the order total: one row per cause.

    An order counts once for every customer row with exactly its id, so
    ``amount_effect`` is its amount times the matches beyond one. The effects
    add up to the view's total less the order total.
    """
    listed = customers.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("matches"))
    any_case = listed.select(F.lower("CustomerID").alias("folded"), F.lit(True).alias("listed")).distinct()
    totals = orders.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("Amount").alias("total"))
    matched = totals.join(listed, "CustomerID", "left").withColumn("folded", F.lower("CustomerID")).join(any_case, "folded", "left")
    cause = (
        F.when(F.col("CustomerID").isNull(), "no_customer_id")
        .when(F.col("matches") > 1, "repeated_customer")
        .when(F.col("matches").isNull() & F.col("listed"), "case_differs")
        .when(F.col("matches").isNull(), "unknown_customer")
    )
    effect = F.col("total") * (F.coalesce("matches", F.lit(0)) - 1)
    found = matched.groupBy(cause.alias("cause")).agg(F.sum("n_orders").alias("n_orders"), F.sum(effect).alias("effect"))
    causes = orders.sparkSession.createDataFrame([(c,) for c in GAP_CAUSES], "cause string")
    return causes.join(found, "cause", "left").select(
        "cause",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("effect", F.lit(0)).cast(TOTAL_TYPE).alias("amount_effect"),
    )


# ------------------------------------------------------------------ job


def curate_csv(spark: SparkSession, src: str, dst: str, kind: str) -> DataFrame:
    """Clean a folder of raw CSV exports (``kind`` 'customers' or 'orders') into Parquet.

    Columns are selected by header name, since a CSV schema binds by
    position. Returns the curated table.
    """
    curate = {"customers": curate_customers, "orders": curate_orders}
    if kind not in curate:
        raise ValueError(f"kind must be one of {sorted(curate)}, got {kind!r}")
    write_table(curate[kind](read_csv(spark, src)), dst)
    return spark.read.parquet(dst)


def orders_lake_job(
    spark: SparkSession, raw_customers: DataFrame, raw_orders: DataFrame, root: str,
    curated: str = CURATED_DATABASE, gold: str = GOLD_DATABASE,
) -> DataFrame:
    """The whole orders job; returns the reconciliation row.

    Each lake needs catalog databases ``curated`` and ``gold`` of its own.

    Writes curated Parquet tables under ``root``, names them with declared
    columns, publishes both gold views and reconciles. Rerunning with the
    same input leaves the same tables and views.
    """
    use_utc(spark)
    customers_path, orders_path = f"{root}/curated/customers", f"{root}/curated/orders"
    write_table(curate_customers(raw_customers), customers_path)
    write_table(curate_orders(raw_orders), orders_path)
    names = {"customers": f"{curated}.customers", "orders": f"{curated}.orders"}
    register_table(spark, names["customers"], customers_path, columns_ddl=CUSTOMERS_DDL)
    register_table(spark, names["orders"], orders_path, columns_ddl=ORDERS_DDL)
    publish_view(spark, f"{gold}.sales_per_customer", SALES_PER_CUSTOMER_SQL.format(**names))
    publish_view(spark, f"{gold}.sales_per_country", SALES_PER_COUNTRY_SQL.format(**names))
    return reconcile_totals(
        spark.read.parquet(orders_path), spark.table(f"{gold}.sales_per_customer"), spark.table(f"{gold}.sales_per_country")
    )


# --------------------------------------------------- runs over a table folder


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_source_table(spark, tables_dir, "raw_customers"), read_source_table(spark, tables_dir, "raw_orders")


def _curated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    customers, orders = _raw(spark, tables_dir)
    return curate_customers(customers), curate_orders(orders)


def _lake_databases(root: str) -> tuple[str, str]:
    """Names that no other lake of the session uses."""
    run = root.rsplit("-", 1)[-1]
    return f"{CURATED_DATABASE}_{run}", f"{GOLD_DATABASE}_{run}"


def _lake(spark: SparkSession, tables_dir: str) -> str:
    """Run the orders job over a fresh lake; returns its gold database."""
    root = new_work_dir(spark, "orders")
    curated, gold = _lake_databases(root)
    orders_lake_job(spark, *_raw(spark, tables_dir), root, curated, gold)
    return gold


def _written(spark: SparkSession, curated: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    write_table(curated, path)
    return spark.read.parquet(path)


def run_curate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated customers as the orders job writes them."""
    return _written(spark, curate_customers(_raw(spark, tables_dir)[0]), "customers")


def run_curate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated orders as the orders job writes them."""
    return _written(spark, curate_orders(_raw(spark, tables_dir)[1]), "orders")


def run_sales_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published customer view after an orders job."""
    return spark.table(f"{_lake(spark, tables_dir)}.sales_per_customer")


def run_sales_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published country view after an orders job."""
    return spark.table(f"{_lake(spark, tables_dir)}.sales_per_country")


def run_orders_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole orders job over a fresh lake; the reconciliation row."""
    root = new_work_dir(spark, "orders")
    return orders_lake_job(spark, *_raw(spark, tables_dir), root, *_lake_databases(root))


def run_reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, orders = _curated(spark, tables_dir)
    return reconcile_totals(orders, sales_per_customer(customers, orders), sales_per_country(customers, orders))


def run_top_countries_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_by_sales(spark.table(f"{_lake(spark, tables_dir)}.sales_per_country"))


def run_top_customers_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_sales(spark.table(f"{_lake(spark, tables_dir)}.sales_per_customer"))


def run_orders_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_grand_total(_curated(spark, tables_dir)[1])


def run_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_orders(*_curated(spark, tables_dir))


def run_customer_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_key_violations(_curated(spark, tables_dir)[0])


def run_explain_total_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain_total_gaps(*_curated(spark, tables_dir))
