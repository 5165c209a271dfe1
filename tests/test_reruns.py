"""Repeated and reordered runs, and several lakes in one session."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_sales_cases import PAYLOAD, _files, _lines, _path
from tidewater.plans import currency, extras, orders, sales
from tidewater.session import scratch
from tidewater.sources import register_table

A, B = dt.date(2025, 10, 7), dt.date(2025, 10, 8)
PAYLOADS = "proc_date date, payload string, fetched_at timestamp"


def _moved_sale(spark):
    # made-up landing: sale 1 is corrected a day later and moves to that day, which leaves day A empty
    files = _files(spark, [(_path("a.csv", A), dt.datetime(2025, 10, 8, 1), 9), (_path("b.csv", B), dt.datetime(2025, 10, 9, 1), 9)])
    lines = _lines(
        spark,
        [
            (_path("a.csv", A), 1, "1", "7", "2025-10-07 10:00:00", "1", "5.00", "USD"),
            (_path("b.csv", B), 1, "1", "7", "2025-10-08 10:00:00", "1", "9.00", "USD"),
        ],
    )
    return files, lines, spark.createDataFrame([(A, PAYLOAD, dt.datetime(2025, 10, 8))], PAYLOADS)


@pytest.mark.parametrize("order", ["ABA", "backfill then A"])
def test_old_day_run_again_brings_nothing_back(spark, tmp_path, order):
    root, lake = str(tmp_path), sales.SalesLake(str(tmp_path))
    files, lines, payloads = _moved_sale(spark)
    history = spark.createDataFrame([(5, 1, dt.datetime(2025, 10, 1), 1, Decimal("1.00"), "USD", None)], sales.FACT_DDL)
    sales.init_fact(spark, lake, history)
    if order == "ABA":
        for day in (A, B):
            sales.sales_day_job(spark, root, files, lines, payloads, day)
    else:
        sales.backfill_job(spark, root, files, lines, payloads, A, B)
    sales.sales_day_job(spark, root, files, lines, payloads, A)
    for table in (sales.read_fact(spark, lake), sales.read_export(spark, lake)):
        rows = table.where("sale_id = 1").collect()
        assert [(r.sale_ts.date(), float(r.amount_src)) for r in rows] == [(B, 9.0)]


def test_thousands_of_days_and_folders_without_a_day(spark):
    files, lines, _ = _moved_sale(spark)
    days = [A + dt.timedelta(days=i - 1000) for i in range(3650)]
    assert sales.parse_lines(files, lines, days).where("reason IS NULL").count() == 2
    odd = lines.withColumn("file_path", F.lit("landing/sales/misc/a.csv"))
    odd_files = files.limit(1).withColumn("file_path", F.lit("landing/sales/misc/a.csv"))
    assert [r.reason for r in sales.parse_lines(odd_files, odd).collect()] == ["off_date"] * 2


def test_day_export_reads_one_partition(spark, tmp_path, capsys):
    lake = sales.SalesLake(str(tmp_path))
    row = (5, 1, dt.datetime(2025, 10, 1), 1, Decimal("1.00"), "USD", None)
    sales.init_fact(spark, lake, spark.createDataFrame([row], sales.FACT_DDL))
    sales.read_fact(spark, lake, [A]).explain("formatted")
    assert "sale_date" in capsys.readouterr().out.partition("PartitionFilters: [")[2].partition("]")[0]


def test_quarantine_keeps_its_size(spark, tmp_path):
    payloads = spark.createDataFrame([(A, None, dt.datetime(2025, 10, 8)), (A, "{", dt.datetime(2025, 10, 8))], PAYLOADS)
    for _ in range(3):
        currency.load_rates(spark, payloads, str(tmp_path))
    assert currency.read_rejected(spark, f"{tmp_path}/dw/rejected_rate_payloads").count() == 2


def test_rates_keep_their_digits(spark):
    text = '{"base": "USD", "rates": {"EUR": 0.9300, "GBP": 1e-1, "JPY": "x"}}'
    rows = currency.flatten_rate_payloads(spark.createDataFrame([(A, text, dt.datetime(2025, 10, 8))], PAYLOADS)).collect()
    assert {r.currency_text: r.rate_text for r in rows} == {"EUR": "0.9300", "GBP": "1e-1", "JPY": '"x"'}


def test_a_currency_named_twice_gives_two_rates(spark):
    text = '{"base": "USD", "date": "2025-10-07", "rates": {"EUR": 0.930, "GBP": "x", "EUR": 0.94, "GBP": null}}'
    payloads = spark.createDataFrame([(A, text, dt.datetime(2025, 10, 8)), (A, text[:-1], None), (A, "[1]", None)], PAYLOADS)
    rows = currency.flatten_rate_payloads(payloads).collect()
    assert [(r.currency_text, r.rate_text) for r in rows] == [("EUR", "0.930"), ("GBP", '"x"'), ("EUR", "0.94"), ("GBP", "null")]
    assert {(r.base_text, r.date_text) for r in rows} == {("USD", "2025-10-07")}


def test_evolving_table_refuses_another_type_and_keeps_its_schema(spark, tmp_path):
    path = f"{tmp_path}/t"
    extras.append_evolving(spark.createDataFrame([(1, "a")], "id int, name string"), path)
    with pytest.raises(ValueError, match="name is string, not int"):
        extras.append_evolving(spark.createDataFrame([(2, 5)], "id int, name int"), path)
    rows = extras.append_evolving(spark.createDataFrame([("x", 2)], "extra string, ID int"), path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "a", None), (2, None, "x")]
    spark.createDataFrame([(3,)], "id int").write.parquet(f"{tmp_path}/older")  # a table without a stored schema
    assert extras.append_evolving(spark.createDataFrame([("b",)], "name string"), f"{tmp_path}/older").columns == ["id", "name"]


def test_second_lake_leaves_names_of_the_first(spark, tmp_path):
    for name, rows in (("one", 1), ("two", 2)):
        spark.range(rows).write.parquet(f"{tmp_path}/{name}")
        register_table(spark, "kept_names.numbers", f"{tmp_path}/{name}")
    assert spark.table("kept_names.numbers").count() == 1
    customers = spark.createDataFrame([("C1", "Ann", "Spain")], "CustomerID string, Name string, Country string")
    for i, amount in enumerate(("10.00", "20.00")):
        bought = spark.createDataFrame([("1", "C1", "2024-01-01", amount)], "OrderID string, CustomerID string, OrderDate string, Amount string")
        orders.orders_lake_job(spark, customers, bought, f"{tmp_path}/lake{i}", f"curated_{i}", f"gold_{i}")
    totals = [str(spark.table(f"gold_{i}.sales_per_country").first()[1]) for i in range(2)]
    assert totals == ["10.00", "20.00"]


def test_failed_replacement_keeps_the_rows(spark, tmp_path):
    with pytest.raises(ValueError) as failure:
        with scratch(spark) as path:
            spark.range(3).write.parquet(path)
            raise ValueError("the second write failed")
    assert path in failure.value.__notes__[0] and spark.read.parquet(path).count() == 3


def test_restated_amounts_stay_and_reach_the_export(spark, tmp_path):
    # made-up sales: one was published without an amount, one has no rate today, one is right
    lake = sales.SalesLake(str(tmp_path))
    noon = dt.datetime(2025, 10, 7, 12)
    facts = [(1, 1, noon, 1, Decimal("9.30"), "EUR", None), (2, 1, noon, 1, Decimal("5.00"), "ARS", Decimal("4.00")), (3, 1, noon, 1, Decimal("2.00"), "USD", Decimal("2.00"))]
    sales.init_fact(spark, lake, spark.createDataFrame(facts, sales.FACT_DDL))
    currency.load_rates(spark, spark.createDataFrame([(A, '{"date": "2025-10-07", "base": "USD", "rates": {"EUR": 0.93}}', noon)], PAYLOADS), lake.root)
    report = sales.restate_usd_amounts(spark, lake).collect()
    assert [(r.currency_src, r.n_filled, r.n_changed, str(r.usd_after)) for r in report] == [("EUR", 1, 0, "10.00")]
    assert sales.restate_usd_amounts(spark, lake).count() == 0
    assert {r.sale_id: str(r.amount_usd) for r in sales.read_export(spark, lake).collect()} == {1: "10.00", 2: "4.00", 3: "2.00"}
    assert sales.fact_export_drift(spark, lake).count() == 0
