import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, normalized, tables_dir
from tidewater.plans import sales, sales_reports, sales_reports_sql
from tidewater.plans.currency import load_rates
from tidewater.session import new_work_dir
from tidewater.sources import read_source_table

CASES = [
    (sales_reports.run_sales_history, sales_reports_sql.SALES_HISTORY_EXPECTED_SQL),
    (sales_reports.run_product_month_report, sales_reports_sql.PRODUCT_MONTH_REPORT_EXPECTED_SQL),
    (sales_reports.run_guarded_sales_publish, sales_reports_sql.GUARDED_SALES_PUBLISH_EXPECTED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_against_expected_sql(spark, data_root, sf, run, sql):
    folder = tables_dir(data_root, sf)
    assert_same_rows(run(spark, folder), sql, folder)


@pytest.mark.parametrize("instant", [dt.datetime(2025, 9, 20, 3), dt.datetime(2025, 11, 1, 12), dt.datetime(2026, 6, 1)])
def test_history_gives_the_sales_known_at_an_instant(spark, data_root, instant):
    folder = tables_dir(data_root)
    files, lines = (read_source_table(spark, folder, name) for name in ("landing_files", "landing_sales"))
    instant = instant.replace(tzinfo=dt.timezone.utc)
    known = sales_reports.sales_as_of(sales_reports.sales_history(files, lines), instant)
    arrived = files.where(F.col("arrived_at") <= F.lit(instant))
    merged = sales.latest_versions(sales.valid_lines(sales.parse_lines(arrived, lines)), per_day=False)
    rows = normalized(known.collect())
    assert rows and rows == normalized(merged.select(*known.columns).collect())


def test_held_day_keeps_its_export_until_its_rates_are_loaded(spark):
    # made-up sales and rates: the second day has no quotes at first
    first, second = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    rows = [(1, 7, dt.datetime(2025, 9, 1, 8), 1, "5.00", "USD"), (2, 7, dt.datetime(2025, 9, 2, 8), 1, "6.00", "USD")]
    fact = spark.createDataFrame(rows, "sale_id bigint, product_id int, sale_ts timestamp_ntz, qty int, amount string, currency_src string")
    fact = fact.withColumn("amount_src", F.col("amount").cast("decimal(18,2)")).withColumn("amount_usd", F.col("amount_src"))
    lake = sales.SalesLake(new_work_dir(spark, "guarded"))
    sales.init_fact(spark, lake, fact)
    sales.export_days(spark, lake, [first, second])

    def load(day):
        payload = f'{{"date": "{day}", "base": "USD", "rates": {{"EUR": 0.9}}}}'
        row = [(day, payload, dt.datetime(2025, 9, 3))]
        load_rates(spark, spark.createDataFrame(row, "proc_date date, payload string, fetched_at timestamp"), lake.root)

    def publish():
        report = sales_reports.publish_guarded(spark, lake, [first, second]).orderBy("sale_day").collect()
        return [(r.status, r.n_sales, r.export_rows, str(r.export_usd)) for r in report]

    load(first)
    moved = fact.where("sale_id = 2").withColumn("sale_id", F.lit(3).cast("bigint"))
    sales.publish(spark, lake, moved, "USD")
    assert publish() == [("published", 1, 1, "5.00"), ("held", 2, 1, "6.00")]
    load(second)
    assert publish() == [("published", 1, 1, "5.00"), ("published", 2, 2, "12.00")]
