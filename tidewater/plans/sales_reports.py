"""What the published sales say, what was known when, and which days may go out.

* monthly product report over the fact table;
* history of every landed sale, to read sales as known at any moment;
* guarded publishing, which holds a day back while its rates are missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.currency import load_rates, normalize_base, read_rates
from tidewater.plans.sales import (
    FIRST_DAY,
    LAST_DAY,
    STAGING_COLUMNS,
    SalesLake,
    export_days,
    init_fact,
    parse_lines,
    read_export,
    read_fact,
    run_upsert_fact_sales,
    upsert_all_days,
    valid_lines,
)
from tidewater.session import new_work_dir, use_utc
from tidewater.sources import read_source_table

TOTAL_TYPE = "decimal(38,2)"
SALE_VALUES = tuple(c for c in STAGING_COLUMNS if c != "sale_id")


def product_month_report(fact: DataFrame) -> DataFrame:
    """Sales of each product per month in US dollars, with its rank now and in the month before.

    Sales are summed before they are ranked, so one task sorts at most one
    row per product of the catalog.
    """
    monthly = fact.groupBy(F.trunc(F.to_date("sale_ts"), "month").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("qty").alias("total_qty"),
        F.sum("amount_usd").cast(TOTAL_TYPE).alias("revenue_usd"),
        F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("n_without_usd"),
    )
    order = Window.partitionBy("month").orderBy(F.col("revenue_usd").desc_nulls_last(), "product_id")
    ranked = monthly.withColumn("rank", F.row_number().over(order))
    months = Window.partitionBy("product_id").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    return ranked.withColumn("previous_rank", F.when(follows, F.lag("rank").over(months)))


def sales_history(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version of every landed sale with the time it was in force.

    A valid line takes effect when its file arrives; of lines that arrive at
    once the last one counts. A line that repeats the version in force starts
    no new one. ``valid_to`` is NULL for the version still in force.
    """
    values = F.struct(*SALE_VALUES)
    arrivals = valid_lines(parse_lines(files, lines)).groupBy("sale_id", "arrived_at").agg(
        F.max_by(values, F.struct("line_no", "file_path")).alias("version")
    )
    by_arrival = Window.partitionBy("sale_id").orderBy("arrived_at")
    changed = arrivals.withColumn("before", F.lag("version").over(by_arrival)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changed.select(
        "sale_id",
        F.row_number().over(by_arrival).alias("version_no"),
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(by_arrival).alias("valid_to"),
        *[F.col(f"version.{c}").alias(c) for c in SALE_VALUES],
    )


def sales_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Staged values of all sales as known at ``instant``."""
    moment = F.lit(instant)
    in_force = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(in_force).select(*STAGING_COLUMNS)


def publish_guarded(spark: SparkSession, lake: SalesLake, days: Sequence[dt.date], rates_base: str = "USD") -> DataFrame:
    """Export those of ``days`` whose rates are loaded; hold the others and report on all.

    The check comes before any write, so a held day keeps its last good
    export. The next run after its rates were loaded publishes it.
    """
    rates = read_rates(spark, f"{lake.root}/dw/dim_currency_rate")
    quoted = rates.where((F.col("src_currency") == normalize_base(rates_base)) & F.col("rate_date").isin(list(days)))
    passed = {r.rate_date for r in quoted.select("rate_date").distinct().collect()}
    export_days(spark, lake, passed)

    status = [(day, "published" if day in passed else "held") for day in days]
    checked = spark.createDataFrame(status, "sale_day date, status string")
    sales = read_fact(spark, lake, days).groupBy(F.to_date("sale_ts").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("n_sales"), F.count_if(F.col("amount_usd").isNull()).alias("n_without_usd")
    )
    exported = read_export(spark, lake).groupBy(F.make_date("year", "month", "day").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("export_rows"), F.sum("amount_usd").cast(TOTAL_TYPE).alias("export_usd")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sales", "n_without_usd", "export_rows")]
    return checked.join(sales, "sale_day", "left").join(exported, "sale_day", "left").select("sale_day", "status", *counts, "export_usd")


# --------------------------------------------------- runs over a table folder


def run_product_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_month_report(run_upsert_fact_sales(spark, tables_dir))


def run_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    files, lines = (read_source_table(spark, tables_dir, name) for name in ("landing_files", "landing_sales"))
    return sales_history(files, lines)


def run_guarded_sales_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded publishing of all landed days over a lake whose published history is exported."""
    use_utc(spark)
    names = ("landing_files", "landing_sales", "fx_payloads", "fact_sales_prior")
    files, lines, payloads, history = (read_source_table(spark, tables_dir, name) for name in names)
    lake = SalesLake(new_work_dir(spark, "sales"))
    init_fact(spark, lake, history)
    export_days(spark, lake, [r.day for r in history.select(F.to_date("sale_ts").alias("day")).distinct().collect()])
    load_rates(spark, payloads, lake.root)
    upsert_all_days(spark, lake.root, files, lines)
    return publish_guarded(spark, lake, [FIRST_DAY + dt.timedelta(days=i) for i in range((LAST_DAY - FIRST_DAY).days + 1)])
