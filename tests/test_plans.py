"""The physical plans have the shape the design relies on."""

import pytest

from tests.oracle import tables_dir
from tidewater.plans import currency, orders, ratings, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return tables_dir(data_root, "sf0.01")


def test_rates_are_broadcast_and_sales_not_shuffled(spark, folder, tmp_path):
    rates = currency.load_rates(spark, spark.read.parquet(f"{folder}/fx_payloads.parquet"), str(tmp_path))
    fact = spark.read.parquet(f"{folder}/fact_sales_prior.parquet")
    for base in ("USD", "EUR"):
        plan = _plan(currency.convert_to_usd(fact, rates, base))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        scan_side = plan.split("BroadcastExchange")[0]
        assert "Exchange hashpartitioning" not in scan_side.split("fact_sales_prior")[0]


def test_top_movies_limits_before_the_shuffle(spark, folder):
    plan = _plan(ratings.top_movies_per_decade(*ratings.silver_from_tables(spark, folder)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ratings_aggregate_per_movie_before_joining(spark, folder):
    plan = _plan(ratings.avg_rating_per_genre(*ratings.silver_from_tables(spark, folder)))
    join_at = plan.index("Join")
    assert "partial_count" in plan[join_at:], "per-movie partial aggregation must sit below the join"


def test_filters_reach_the_scan(spark, folder):
    plan = _plan(ratings.run_ratings_in_year_range(spark, folder))
    assert "timestamp#" in plan and ">= 946684800" in plan and "< 1136073600" in plan
    plan = _plan(sales.qc_null_amount_usd(spark.read.parquet(f"{folder}/fact_sales_prior.parquet"), sales.DEMO_DAY))
    assert "PushedFilters: [IsNotNull(sale_ts), GreaterThanOrEqual(sale_ts" in plan
    files, lines = sales._landing(spark, folder)
    plan = _plan(sales.staged_rows(files, lines, [sales.DEMO_DAY]))
    assert "StringContains(file_path,/2025-10-15/)" in plan


def test_no_python_udfs(spark, folder):
    files, lines = sales._landing(spark, folder)
    c, o = orders._curated(spark, folder)
    r, m = ratings.silver_from_tables(spark, folder)
    payloads = spark.read.parquet(f"{folder}/fx_payloads.parquet")
    frames = [
        orders.sales_per_customer(c, o),
        ratings.approx_distinct_raters_per_genre(r, m),
        currency.validate_rate_payloads(payloads),
        sales.staging_errors(files, lines),
        sales.moved_sales(files, lines),
    ]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
