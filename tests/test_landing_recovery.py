"""Landed files are neither lost nor read twice: broken runs, streams, split files and blocks of sales."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.test_sales_cases import _files, _lines, _path
from tidewater.functions import folder_name
from tidewater.plans import sales

HEADER = "sale_id,product_id,sale_ts,qty,amount_src,currency_src\n"
A, B = dt.date(2025, 10, 7), dt.date(2025, 10, 8)


@pytest.fixture
def landing(spark, tmp_path):
    """A made-up landing folder, published history and no rates."""

    def drop(day, name, *rows):
        folder = tmp_path / "landing" / str(day)
        folder.mkdir(parents=True, exist_ok=True)
        text = "".join(f"{i},7,{day} 10:00:00,1,{amount},USD\n" for i, amount in rows)
        (folder / name).write_text(HEADER + text if rows else "")

    payloads = spark.createDataFrame([], "proc_date date, payload string, fetched_at timestamp")
    history = spark.createDataFrame([(5, 1, dt.datetime(2025, 10, 1), 1, Decimal("1.00"), "USD", None)], sales.FACT_DDL)
    return f"{tmp_path}/landing", f"{tmp_path}/lake", payloads, history, drop


def amounts(export):
    return {r.sale_id: str(r.amount_src) for r in export.collect()}


def test_first_export_is_made_up_for(spark, landing, monkeypatch):
    folder, root, payloads, history, drop = landing
    drop(A, "a.csv", (1, "5.00"))
    window = (dt.date(2025, 10, 1), B)
    run = lambda: sales.landing_folder_job(spark, root, folder, payloads, history=history, export_window=window)
    with monkeypatch.context() as broken:
        broken.setattr(sales, "export_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert amounts(run()) == {5: "1.00", 1: "5.00"}


def test_a_day_reads_only_the_blocks_of_its_sales(spark, tmp_path):
    # made-up landing: sale 25 is corrected a day later, in the block of sale 21
    lake = sales.SalesLake(str(tmp_path), sales_per_block=10)
    files = _files(spark, [(_path("a.csv", A), dt.datetime(2025, 10, 8, 1), 9), (_path("b.csv", B), dt.datetime(2025, 10, 9, 1), 9)])
    line = lambda name, day, n, sale_id: (_path(name, day), n, str(sale_id), "7", f"{day} 10:00:00", str(n), "5.00", "USD")
    lines = _lines(spark, [line("a.csv", A, n, i) for n, i in enumerate((3, 12, 21, 25), 1)] + [line("b.csv", B, 9, 25)])
    sales.stage_sales(spark, lake, files, lines, [A, B])
    latest = sales.latest_of_days(spark, lake, [B])
    assert [(r.sale_id, r.qty) for r in latest.collect()] == [(25, 9)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "id_block" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert {r.id_block for r in sales.read_landed(spark, lake).collect()} == {0, 1, 2}
    # a line that goes away leaves its block
    sales.stage_sales(spark, lake, files, lines.where("sale_id <> '12'"), [A])
    assert {r.id_block for r in sales.read_landed(spark, lake).collect()} == {0, 2}


def test_folder_of_a_landed_line_is_found_without_a_pattern(spark):
    # made-up paths; a pattern search over the path of every line took most of the time of staging
    paths = {"a/b/2025-10-07/x.csv": "2025-10-07", "d/x.csv": "d", "/x.csv": "", "x.csv": "", "a//x.csv": "", "a/d/": "d", "": "", None: None}
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    assert {r[0]: r[1] for r in df.select("file_path", folder_name("file_path")).collect()} == paths
    files = _files(spark, [(_path("a.csv", A), dt.datetime(2025, 10, 8, 1), 9)])
    lines = _lines(spark, [(_path("a.csv", A), 1, "1", "7", f"{A} 10:00:00", "1", "5.00", "USD")])
    parsed = sales.parse_lines(files, lines, [A, B])
    assert [(r.sale_id, r.proc_date, r.reason) for r in parsed.collect()] == [(1, A, None)]
    assert "regexp_extract" not in parsed._jdf.queryExecution().optimizedPlan().toString()
