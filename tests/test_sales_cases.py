"""Edge cases of the daily sales job on small made-up landings."""

import datetime as dt
import os
from decimal import Decimal

from tidewater.plans import currency, sales

D = dt.date(2025, 10, 7)
FILES = "file_path string, arrived_at timestamp, n_bytes bigint"
LINES = (
    "file_path string, line_no int, sale_id string, product_id string, sale_ts string, qty string, "
    "amount_src string, currency_src string"
)
PAYLOAD = '{"date": "2025-10-07", "base": "USD", "rates": {"EUR": 0.93, "GBP": 0.79}}'


def _path(name, day=D):
    return f"landing/sales/{day.isoformat()}/{name}"


def _files(spark, rows):
    return spark.createDataFrame(rows, FILES)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def _arrival(hour):
    return dt.datetime(2025, 10, 8, hour)


# made-up landing: one good file, a zero-byte file, a header-only file and a text file
BASE_FILES = [
    (_path("good.csv"), _arrival(1), 200),
    (_path("zero.csv"), _arrival(1), 0),
    (_path("header.csv"), _arrival(1), 50),
    (_path("notes.txt"), _arrival(1), 10),
]
BASE_LINES = [
    (_path("good.csv"), 1, "1", "7", "2025-10-07 23:59:59.999999", "1", "100.00", "usdt"),
    (_path("good.csv"), 2, "2", "7", "2025-10-08 00:00:00", "1", "10.00", "USD"),
    (_path("good.csv"), 3, "3", "7", "2025-10-07 10:00:00", "2.0", "10.00", "EUR"),
    (_path("good.csv"), 4, " 4 ", "8", "2025-10-07 11:00:00", "3", "100.00", " Eur "),
    (_path("good.csv"), 5, "x5", "8", "2025-10-07 11:00:00", "3", "12,50", "EUR"),
    (_path("notes.txt"), 1, "9", "9", "2025-10-07 11:00:00", "1", "1.00", "USD"),
]


def test_triage_routes_files(spark):
    manifest = sales.triage_landing(_files(spark, BASE_FILES), _lines(spark, BASE_LINES), [D])
    routes = {r.file_path.rsplit("/", 1)[1]: (r.n_rows, r.route) for r in manifest.collect()}
    assert routes == {"good.csv": (5, "staging"), "zero.csv": (0, "errors"), "header.csv": (0, "errors")}


def test_staging_values_and_errors(spark):
    files, lines = _files(spark, BASE_FILES), _lines(spark, BASE_LINES)
    staged = {r.sale_id: r for r in sales.staged_rows(files, lines, [D]).collect()}
    assert set(staged) == {1, 4}
    assert staged[1].currency_src == "USD" and staged[4].currency_src == "EUR"
    assert staged[1].sale_ts == dt.datetime(2025, 10, 7, 23, 59, 59, 999999)
    errors = {(r.file_path.rsplit("/", 1)[1], r.line_no): r.reason for r in sales.staging_errors(files, lines, [D]).collect()}
    assert errors == {
        ("good.csv", 2): "off_date",
        ("good.csv", 3): "bad_value",
        ("good.csv", 5): "bad_value",
        ("zero.csv", None): "empty_file",
        ("header.csv", None): "empty_file",
    }


def _fact_rows(spark, rows):
    return spark.createDataFrame(rows, sales.FACT_DDL)


def test_merge_updates_inserts_moves_and_reruns(spark, tmp_path):
    root = str(tmp_path)
    lake = sales.SalesLake(root)
    history = _fact_rows(
        spark,
        [
            (1, 7, dt.datetime(2025, 10, 6, 9), 1, Decimal("5.00"), "USD", Decimal("5.00")),
            (4, 8, dt.datetime(2025, 10, 5, 9), 3, Decimal("1.00"), "EUR", None),
        ],
    )
    sales.init_fact(spark, lake, history)
    payloads = spark.createDataFrame([(D, PAYLOAD, dt.datetime(2025, 10, 8))], "proc_date date, payload string, fetched_at timestamp")
    currency.load_rates(spark, payloads, root)
    files, lines = _files(spark, BASE_FILES), _lines(spark, BASE_LINES)
    staged = sales.stage_sales(spark, lake, files, lines, [D])
    sales.publish(spark, lake, staged, "USD")
    first = sorted(tuple(r) for r in sales.read_fact(spark, lake).collect())
    by_id = {r[0]: r for r in first}
    assert set(by_id) == {1, 4}
    assert by_id[1][2] == dt.datetime(2025, 10, 7, 23, 59, 59, 999999) and by_id[1][6] == Decimal("100.00")
    assert by_id[4][2].date() == D and by_id[4][6] == Decimal("107.53")
    days = {r[0] for r in spark.read.parquet(lake.fact).select(sales.PARTITION).distinct().collect()}
    assert days == {D}, "moved sales must leave their old day partitions"
    sales.publish(spark, lake, sales.stage_sales(spark, lake, files, lines, [D]), "USD")
    assert sorted(tuple(r) for r in sales.read_fact(spark, lake).collect()) == first


def test_late_file_joins_its_day_and_export_is_replaced(spark, tmp_path):
    root = str(tmp_path)
    lake = sales.SalesLake(root)
    payloads = spark.createDataFrame([(D, PAYLOAD, dt.datetime(2025, 10, 8))], "proc_date date, payload string, fetched_at timestamp")
    history = _fact_rows(spark, [(50, 1, dt.datetime(2025, 10, 7, 1), 1, Decimal("1.00"), "USD", Decimal("1.00"))])
    files = BASE_FILES
    out = sales.sales_day_job(spark, root, _files(spark, files), _lines(spark, BASE_LINES), payloads, D, history=history)
    assert sorted(r.sale_id for r in out.collect()) == [1, 4, 50]
    late_files = files + [(_path("late.csv"), dt.datetime(2025, 10, 12, 8), 100)]
    late_lines = BASE_LINES + [
        (_path("late.csv"), 1, "6", "9", "2025-10-07 12:00:00", "1", "3.00", "GBP"),
        (_path("late.csv"), 2, "1", "7", "2025-10-07 08:00:00", "1", "90.00", "USD"),
    ]
    out = sales.sales_day_job(spark, root, _files(spark, late_files), _lines(spark, late_lines), payloads, D)
    rows = {r.sale_id: r for r in out.collect()}
    assert sorted(rows) == [1, 4, 6, 50]
    assert rows[1].amount_src == Decimal("90.00") and rows[6].amount_usd == Decimal("3.80")
    assert (rows[1].year, rows[1].month, rows[1].day) == (2025, 10, 7)
    audit = spark.read.parquet(lake.audit)
    assert audit.count() == 10


def _files_by_day(path):
    out = {}
    for entry in sorted(os.listdir(path)):
        if entry.startswith(sales.PARTITION + "="):
            out[entry] = sorted(f for f in os.listdir(os.path.join(path, entry)) if f.endswith(".parquet"))
    return out


def test_rerun_leaves_other_days_untouched(spark, tmp_path):
    root = str(tmp_path)
    lake = sales.SalesLake(root)
    other_days = [
        (100 + i, 1, dt.datetime(2025, 10, 1 + i, 12), 1, Decimal("1.00"), "USD", Decimal("1.00")) for i in range(4)
    ]
    sales.init_fact(spark, lake, _fact_rows(spark, other_days))
    payloads = spark.createDataFrame([(D, PAYLOAD, dt.datetime(2025, 10, 8))], "proc_date date, payload string, fetched_at timestamp")
    files, lines = _files(spark, BASE_FILES), _lines(spark, BASE_LINES)
    sales.sales_day_job(spark, root, files, lines, payloads, D)
    before = _files_by_day(lake.fact)
    sales.sales_day_job(spark, root, files, lines, payloads, D)
    after = _files_by_day(lake.fact)
    day = f"{sales.PARTITION}={D.isoformat()}"
    assert {k: v for k, v in before.items() if k != day} == {k: v for k, v in after.items() if k != day}
    assert set(before) == set(after) and day in after
