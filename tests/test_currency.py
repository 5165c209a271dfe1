import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, tables_dir
from tidewater.plans import currency, currency_sql

CASES = [
    (currency.run_flatten_rate_payloads, currency_sql.FLATTEN_RATE_PAYLOADS_EXPECTED_SQL),
    (currency.run_load_rates, currency_sql.LOAD_RATES_EXPECTED_SQL),
    (currency.run_rejected_rate_payloads, currency_sql.REJECTED_RATE_PAYLOADS_EXPECTED_SQL),
    (currency.run_eur_cross_rates, currency_sql.EUR_CROSS_RATES_EXPECTED_SQL),
    (currency.run_rates_for_day, currency_sql.RATES_FOR_DAY_EXPECTED_SQL),
    (currency.run_qc_rate_count, currency_sql.QC_RATE_COUNT_EXPECTED_SQL),
    (currency.run_currency_rate_gaps, currency_sql.CURRENCY_RATE_GAPS_EXPECTED_SQL),
    (currency.run_convert_to_usd_usd_base, currency_sql.CONVERT_TO_USD_USD_BASE_EXPECTED_SQL),
    (currency.run_convert_to_usd_eur_base, currency_sql.CONVERT_TO_USD_EUR_BASE_EXPECTED_SQL),
    (currency.run_daily_usd_revenue, currency_sql.DAILY_USD_REVENUE_EXPECTED_SQL),
    (currency.run_revenue_by_currency_day, currency_sql.REVENUE_BY_CURRENCY_DAY_EXPECTED_SQL),
    (currency.run_rate_moves, currency_sql.RATE_MOVES_EXPECTED_SQL),
    (currency.run_late_rate_payloads, currency_sql.LATE_RATE_PAYLOADS_EXPECTED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_currency_against_expected_sql(spark, data_root, sf, run, sql):
    folder = tables_dir(data_root, sf)
    assert_same_rows(run(spark, folder), sql, folder)


def test_median_estimate_within_rank_bounds(spark, data_root):
    folder = tables_dir(data_root, "sf0.01")
    got = {r.rate_date: r for r in currency.run_approx_median_sale_usd_per_day(spark, folder).collect()}
    _, bounds = duckdb_rows(currency_sql.MEDIAN_BOUNDS_SQL, folder)
    assert len(got) == len(bounds)
    for day, n, lo, hi in bounds:
        assert got[day].n_sales == n and lo <= got[day].median_usd_est <= hi


# Made-up payloads for one day; the USD quotes are the example of the rate service docs.
PAYLOADS = [
    (dt.date(2025, 10, 7), '{"date": "2025-10-07", "base": "USD", "rates": {"EUR": 0.93, "GBP": 0.79}}', 1),
    (dt.date(2025, 10, 7), '{"date": "2025-10-07", "base": "EUR", "rates": {"USD": 1.10, "GBP": 0.87}}', 2),
]
EXPECTED = {  # amount, currency -> (base USD, base EUR)
    ("100.00", "USD"): ("100.00", "100.00"),
    ("100.00", "EUR"): ("107.53", "110.00"),
    ("100.00", "GBP"): ("126.58", "126.44"),
    ("100.00", "JPY"): (None, None),
    ("-0.15", "EUR"): ("-0.16", "-0.17"),
}


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(d, p, dt.datetime(2025, 10, 8, 0, 0, s)) for d, p, s in rows],
        "proc_date date, payload string, fetched_at timestamp",
    )


def test_conversion_cases_to_the_cent(spark, tmp_path):
    rates = currency.load_rates(spark, _payloads(spark, PAYLOADS), str(tmp_path))
    sales = spark.createDataFrame(
        [(i, dt.datetime(2025, 10, 7, 12), Decimal(a), c) for i, (a, c) in enumerate(EXPECTED)],
        "sale_id bigint, sale_ts timestamp_ntz, amount_src decimal(18,2), currency_src string",
    )
    for k, base in enumerate(("USD", "EUR")):
        got = {r.sale_id: r.amount_usd for r in currency.convert_to_usd(sales, rates, base).collect()}
        for i, key in enumerate(EXPECTED):
            want = EXPECTED[key][k]
            assert got[i] == (Decimal(want) if want else None), (base, key)
    assert all(r.amount_usd is None for r in currency.convert_to_usd(sales, rates, "GBP").collect())


def test_reload_replaces_slices_and_bad_payload_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    currency.load_rates(spark, _payloads(spark, PAYLOADS), root)
    reload = [(dt.date(2025, 10, 8), '{"date": "2025-02-30", "base": "usd", "rates": {"eur": 0.95}}', 10)]
    rates = currency.load_rates(spark, _payloads(spark, [(dt.date(2025, 10, 7), reload[0][1], 10)]), root)
    usd = {r.dst_currency: r.rate for r in rates.where("src_currency = 'USD'").collect()}
    assert usd == {"EUR": Decimal("0.95000000")}
    assert rates.where("src_currency = 'EUR'").count() == 2
    bad = [(dt.date(2025, 10, 7), '{"date": "2025-10-07", "base": "EUR", "rates": {"GBP": "x"}}', 20)]
    rates = currency.load_rates(spark, _payloads(spark, bad), root)
    assert rates.where("src_currency = 'EUR'").count() == 2
    empty = [(dt.date(2025, 10, 7), '{"date": "2025-10-07", "base": "EUR", "rates": {}}', 30)]
    rates = currency.load_rates(spark, _payloads(spark, empty), root)
    assert rates.where("src_currency = 'EUR'").count() == 0 and rates.count() == 1


def test_loading_in_two_calls_equals_one(spark, data_root, tmp_path):
    folder = tables_dir(data_root, "odd")
    payloads = spark.read.parquet(f"{folder}/fx_payloads.parquet")
    cut = payloads.selectExpr("percentile_approx(fetched_at, 0.5) AS t").first().t
    once = currency.load_rates(spark, payloads, str(tmp_path / "once"))
    currency.load_rates(spark, payloads.where(payloads.fetched_at < cut), str(tmp_path / "twice"))
    twice = currency.load_rates(spark, payloads.where(payloads.fetched_at >= cut), str(tmp_path / "twice"))
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    rejected_once = currency.read_rejected(spark, str(tmp_path / "once" / "dw" / "rejected_rate_payloads"))
    rejected_twice = currency.read_rejected(spark, str(tmp_path / "twice" / "dw" / "rejected_rate_payloads"))
    assert sorted(tuple(r) for r in rejected_once.collect()) == sorted(tuple(r) for r in rejected_twice.collect())


def test_currency_named_twice_is_reported_as_such(spark):
    texts = ['{"base": "usd", "rates": {"EUR": 0.93, "EUR": 0.94}}', '{"base": "USD", "rates": {"EUR": 0.93, "EUR"', None]
    rows = [(dt.date(2025, 10, 7), text, i) for i, text in enumerate(texts)]
    found = {r.fetched_at.second: (r.reason, r.src_currency) for r in currency.validate_rate_payloads(_payloads(spark, rows)).collect()}
    assert found == {0: ("duplicate_currency", "USD"), 1: ("invalid_json", None), 2: ("invalid_json", None)}
