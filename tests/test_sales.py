import pytest

from tests.oracle import assert_same_rows, tables_dir
from tidewater.plans import sales, sales_sql

CASES = [
    (sales.run_triage_landing, sales_sql.TRIAGE_LANDING_EXPECTED_SQL),
    (sales.run_landing_proc_dates, sales_sql.LANDING_PROC_DATES_EXPECTED_SQL),
    (sales.run_stage_sales_day, sales_sql.STAGE_SALES_DAY_EXPECTED_SQL),
    (sales.run_staging_errors, sales_sql.STAGING_ERRORS_EXPECTED_SQL),
    (sales.run_sales_key_violations, sales_sql.SALES_KEY_VIOLATIONS_EXPECTED_SQL),
    (sales.run_moved_sales, sales_sql.MOVED_SALES_EXPECTED_SQL),
    (sales.run_landing_lateness, sales_sql.LANDING_LATENESS_EXPECTED_SQL),
    (sales.run_republish_late_days, sales_sql.REPUBLISH_LATE_DAYS_EXPECTED_SQL),
    (sales.run_qc_counts, sales_sql.QC_COUNTS_EXPECTED_SQL),
    (sales.run_qc_counts_wide, sales_sql.QC_COUNTS_WIDE_EXPECTED_SQL),
    (sales.run_qc_missing_in_fact, sales_sql.QC_MISSING_IN_FACT_EXPECTED_SQL),
    (sales.run_qc_null_amount_usd, sales_sql.QC_NULL_AMOUNT_USD_EXPECTED_SQL),
    (sales.run_audit_fact_against_landing, sales_sql.AUDIT_FACT_AGAINST_LANDING_EXPECTED_SQL),
    (sales.run_fact_export_drift, sales_sql.FACT_EXPORT_DRIFT_EXPECTED_SQL),
    (sales.run_restate_usd_amounts, sales_sql.RESTATE_USD_AMOUNTS_EXPECTED_SQL),
    (sales.run_publish_sales_day, sales_sql.PUBLISH_SALES_DAY_EXPECTED_SQL),
    (sales.run_publish_sales_day_eur, sales_sql.PUBLISH_SALES_DAY_EUR_EXPECTED_SQL),
    (sales.run_upsert_fact_sales, sales_sql.UPSERT_FACT_SALES_EXPECTED_SQL),
    (sales.run_export_sales_by_day, sales_sql.EXPORT_SALES_BY_DAY_EXPECTED_SQL),
    (sales.run_sales_day, sales_sql.RUN_SALES_DAY_EXPECTED_SQL),
    (sales.run_sales_backfill, sales_sql.SALES_BACKFILL_EXPECTED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_against_expected_sql(spark, data_root, sf, run, sql):
    folder = tables_dir(data_root, sf)
    assert_same_rows(run(spark, folder), sql, folder)
