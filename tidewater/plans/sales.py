"""Daily sales: landed files -> staging -> USD fact table -> day export.

Landed files sit under ``landing/sales/<yyyy-MM-dd>/``; the folder names the
processing day. Here a landing is two tables: the file listing
(``file_path, arrived_at, n_bytes``) and the files' data lines
(``file_path, line_no`` and six text values).

Rules (ours where the source flow is silent):

* only ``.csv`` files are processed; one with no data line is an error;
* a line is valid when all six values convert and ``sale_ts`` falls on its
  folder's day; other lines are reported in ``staging_errors``;
* among valid lines of one sale id the line of the latest-arriving file
  wins, then the higher ``line_no`` (then the path, so reruns agree);
* the fact table is merged by ``sale_id``: matched rows are replaced in all
  columns, new ones inserted, none deleted; only touched day partitions are
  rewritten, and a sale whose day changed leaves its old partition;
* the export holds one folder per day, ``year=yyyy/month=MM/day=dd``,
  replaced whole on every rerun.

Every step is idempotent, so a day can be rerun at any time.

Scale: lines are filtered by folder before parsing (the path predicate
reaches the Parquet scan); winners are picked with one ``max_by``
aggregation per sale id (map-side combined, no sort); the fact table is
partitioned by sale day and a merge reads only the key and day columns of
the whole table plus the touched partitions.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import (
    currency_code,
    folder_name,
    on_day,
    strip_to_null,
    to_decimal,
    to_integer,
    to_iso_date,
    to_iso_timestamp_ntz,
)
from tidewater.functions.time import as_date, previous_utc_day
from tidewater.operators import assert_constraints, assert_no_nulls, null_counts, upsert_partitioned
from tidewater.plans.currency import convert_to_usd, load_rates, read_rates
from tidewater.session import list_names, new_work_dir, path_exists, use_utc
from tidewater.sources import read_landing_files, read_landing_lines, read_source_table, register_table, replace_partitions
from tidewater.sources.tables import rebalanced

STAGING_COLUMNS = ("sale_id", "product_id", "sale_ts", "qty", "amount_src", "currency_src")
FACT_COLUMNS = (*STAGING_COLUMNS, "amount_usd")
STAGING_DDL = (
    "sale_id bigint, product_id int, sale_ts timestamp_ntz, qty int, amount_src decimal(18,2), currency_src string"
)
FACT_DDL = f"{STAGING_DDL}, amount_usd decimal(18,2)"
PARTITION = "sale_date"
MANIFEST_DDL = "file_path string, arrived_at timestamp, n_bytes bigint, n_rows bigint, route string, proc_date date"
ERRORS_DDL = "file_path string, line_no int, reason string, proc_date date"
AUDIT_DDL = "step string, proc_date date, row_count bigint, started_at timestamp, duration_ms bigint"
EXPORT_PARTS = ("year", "month", "day")

LANDED_COLUMNS = (*STAGING_COLUMNS, "arrived_at", "line_no", "file_path", "reason", "id_block", "proc_date")
LANDED_DDL = f"{STAGING_DDL}, arrived_at timestamp, line_no int, file_path string, reason string, id_block bigint, proc_date date"
STAGING_TABLE = "dw.stg_sales"
FACT_TABLE = "dw.fact_sales"
ERRORS_TABLE = "dw.staging_errors"
MANIFEST_TABLE = "dw.landing_manifest"


class SalesLake:
    """Folder layout of one sales lake below ``root``.

    Landed lines are kept in blocks of ``sales_per_block`` consecutive sale ids,
    a number that stays the same for the life of a lake.
    """

    def __init__(self, root: str, sales_per_block: int = 1 << 24):
        self.root = root.rstrip("/")
        self.sales_per_block = sales_per_block
        self.manifest = f"{self.root}/landing/manifest"
        self.staging = f"{self.root}/dw/stg_sales"
        self.errors = f"{self.root}/dw/staging_errors"
        self.fact = f"{self.root}/dw/fact_sales"
        self.export = f"{self.root}/gold/sales"
        self.landed = f"{self.root}/dw/landed_lines"
        self.audit = f"{self.root}/audit/etl_audit"


# ------------------------------------------------------------- landing


def is_csv(path: Column) -> Column:
    return path.endswith(".csv")


def folder_day(path: Column) -> Column:
    """The processing day named by a landed file's folder."""
    return to_iso_date(folder_name(path))


def landing_proc_dates(files: DataFrame) -> DataFrame:
    """Processing day of every landed file and how many days late it arrived."""
    day = folder_day(F.col("file_path"))
    return files.select(
        "file_path",
        day.alias("proc_date"),
        F.date_diff(F.to_date("arrived_at"), day).cast("int").alias("lag_days"),
    )


def _for_days(df: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    """Rows of files in the folders of ``days`` (all when None).

    For a single day a substring test reaches the Parquet scan; the exact folder
    test is one set lookup, however many days there are.
    """
    if days is None:
        return df
    texts = [d.isoformat() for d in days]
    if len(texts) == 1:
        df = df.where(F.col("file_path").contains(f"/{texts[0]}/"))
    return df.where(folder_name(F.col("file_path")).isin(texts))


def triage_landing(files: DataFrame, lines: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Manifest of landed ``.csv`` files: data files go to staging, empty ones to errors."""
    csv = _for_days(files, days).where(is_csv(F.col("file_path")))
    counts = _for_days(lines, days).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return csv.join(counts, "file_path", "left").select(
        "file_path",
        folder_day(F.col("file_path")).alias("proc_date"),
        "arrived_at",
        "n_bytes",
        n_rows.alias("n_rows"),
        F.when(n_rows > 0, "staging").otherwise("errors").alias("route"),
    )


def parse_lines(files: DataFrame, lines: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Typed values of every line of landed ``.csv`` files, with its verdict.

    Adds ``proc_date`` (the folder's day), ``arrived_at`` of the file and
    ``reason``: 'bad_value', 'off_date' or NULL for a valid line. In a folder
    that names no day every line is off date.
    """
    csv = _for_days(files, days).where(is_csv(F.col("file_path")))
    csv = csv.select("file_path", "arrived_at", folder_day(F.col("file_path")).alias("proc_date"))
    raw = _for_days(lines, days).join(csv, "file_path")
    typed = raw.select(
        "file_path",
        "line_no",
        "arrived_at",
        "proc_date",
        to_integer(strip_to_null("sale_id"), "bigint").alias("sale_id"),
        to_integer(strip_to_null("product_id"), "int").alias("product_id"),
        to_iso_timestamp_ntz(strip_to_null("sale_ts")).alias("sale_ts"),
        to_integer(strip_to_null("qty"), "int").alias("qty"),
        to_decimal(strip_to_null("amount_src"), 18, 2).alias("amount_src"),
        currency_code(strip_to_null("currency_src")).alias("currency_src"),
    )
    any_null = F.lit(False)
    for c in STAGING_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(any_null, "bad_value").when(~F.to_date("sale_ts").eqNullSafe(F.col("proc_date")), "off_date")
    return typed.withColumn("reason", reason)


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def _arrival_order() -> Column:
    return F.struct("arrived_at", "line_no", "file_path")


def latest_versions(valid: DataFrame, per_day: bool, with_source: bool = False) -> DataFrame:
    """One row per sale id (per folder day when ``per_day``): the winning line.

    With ``with_source`` the winning line's file is kept as ``source_file``.
    """
    keys = ["proc_date", "sale_id"] if per_day else ["sale_id"]
    payload = F.struct(*[c for c in STAGING_COLUMNS if c != "sale_id"], F.col("file_path").alias("source_file"))
    win = valid.groupBy(*keys).agg(F.max_by(payload, _arrival_order()).alias("w"))
    extra = [F.col("w.source_file").alias("source_file")] if with_source else []
    return win.select("sale_id", *[F.col(f"w.{c}").alias(c) for c in STAGING_COLUMNS if c != "sale_id"], *extra)


def staged_rows(
    files: DataFrame, lines: DataFrame, days: Sequence[dt.date], with_source: bool = False
) -> DataFrame:
    """Staging rows of the given days, each day from its own folder's lines."""
    return latest_versions(valid_lines(parse_lines(files, lines, days)), per_day=True, with_source=with_source)


def staging_errors(
    files: DataFrame, lines: DataFrame, days: Sequence[dt.date] | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """Refused lines (bad_value, off_date) and empty ``.csv`` files (empty_file)."""
    parsed = parsed if parsed is not None else parse_lines(files, lines, days)
    bad = parsed.where(F.col("reason").isNotNull())
    bad = bad.select("file_path", "line_no", "proc_date", "reason")
    empty = triage_landing(files, lines, days).where(F.col("n_rows") == 0)
    empty = empty.select(
        "file_path", F.lit(None).cast("int").alias("line_no"), "proc_date", F.lit("empty_file").alias("reason")
    )
    return bad.unionByName(empty)


def sales_key_violations(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale ids carried by more than one valid line, over all days."""
    valid = valid_lines(parse_lines(files, lines))
    return (
        valid.groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.struct(*[c for c in STAGING_COLUMNS if c != "sale_id"])).alias("n_versions"),
            F.count_distinct("proc_date").alias("n_days"),
        )
        .where(F.col("n_lines") > 1)
    )


def moved_sales(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales whose valid lines carry two or more days: first and final day."""
    valid = valid_lines(parse_lines(files, lines)).withColumn("_day", F.to_date("sale_ts"))
    return (
        valid.groupBy("sale_id")
        .agg(
            F.min_by("_day", _arrival_order()).alias("first_day"),
            F.max_by("_day", _arrival_order()).alias("final_day"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("_day").alias("_n_days"),
        )
        .where(F.col("_n_days") > 1)
        .drop("_n_days")
    )


def republish_counts(files: DataFrame, lines: DataFrame, cutoff_hour: int = 6) -> DataFrame:
    """Days with late ``.csv`` files: staged rows from on-time files and from all files.

    A file is on time when it arrived before ``cutoff_hour`` UTC of the day
    after its folder's day.
    """
    day = folder_day(F.col("file_path"))
    deadline = F.to_timestamp(F.date_add(day, 1)) + F.make_interval(hours=F.lit(cutoff_hour))
    marked = files.where(is_csv(F.col("file_path"))).withColumn("_late", F.col("arrived_at") >= deadline)
    late_days = marked.where("_late").groupBy(day.alias("proc_date")).agg(F.count(F.lit(1)).alias("n_late_files"))
    valid = valid_lines(parse_lines(files, lines)).join(marked.select("file_path", "_late"), "file_path")
    valid = valid.join(late_days.select("proc_date"), "proc_date", "left_semi")
    per_sale = valid.groupBy("proc_date", "sale_id").agg(F.min(F.col("_late").cast("int")).alias("_late_only"))
    counts = per_sale.groupBy("proc_date").agg(
        F.count_if(F.col("_late_only") == 0).alias("rows_on_time"), F.count(F.lit(1)).alias("rows_final")
    )
    return late_days.join(counts, "proc_date", "left").select(
        "proc_date",
        "n_late_files",
        F.coalesce("rows_on_time", F.lit(0)).cast("bigint").alias("rows_on_time"),
        F.coalesce("rows_final", F.lit(0)).cast("bigint").alias("rows_final"),
    )


def landing_lateness(files: DataFrame, cutoff_hour: int = 6) -> DataFrame:
    """Per folder day: ``.csv`` files, how many came after the cutoff, and the worst lag.

    A file is late when it arrived at or after ``cutoff_hour`` UTC of the
    day after its folder's day; ``max_lag_hours`` is measured from the end
    of the folder's day.
    """
    day = folder_day(F.col("file_path"))
    day_end = F.to_timestamp(F.date_add(day, 1))
    deadline = day_end + F.make_interval(hours=F.lit(cutoff_hour))
    lag_hours = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(day_end)) / F.lit(3_600_000_000)
    return (
        files.where(is_csv(F.col("file_path")))
        .groupBy(day.alias("proc_date"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.col("arrived_at") >= deadline).cast("bigint").alias("n_late_files"),
            F.max(lag_hours).alias("max_lag_hours"),
        )
    )


# --------------------------------------------------------- quality checks


def qc_counts(staged_day: DataFrame, fact: DataFrame, day: dt.date) -> DataFrame:
    """Two rows, ``stg_rows`` and ``fact_rows``, even when a count is 0."""
    stg = staged_day.agg(F.count(F.lit(1)).alias("value")).select(F.lit("stg_rows").alias("metric"), "value")
    pub = fact.where(on_day("sale_ts", day)).agg(F.count(F.lit(1)).alias("value"))
    return stg.unionByName(pub.select(F.lit("fact_rows").alias("metric"), "value"))


def qc_counts_wide(staged_day: DataFrame, fact: DataFrame, day: dt.date) -> DataFrame:
    """One row: ``stg_rows, fact_rows`` side by side."""
    stg = staged_day.agg(F.count(F.lit(1)).alias("stg_rows"))
    pub = fact.where(on_day("sale_ts", day)).agg(F.count(F.lit(1)).alias("fact_rows"))
    return stg.crossJoin(pub)


def qc_missing_in_fact(staged_day: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged sales whose id is in no fact row of any date."""
    missing = staged_day.join(fact.select("sale_id"), "sale_id", "left_anti")
    return missing.select(F.lit("missing_in_fact").alias("issue"), *STAGING_COLUMNS)


def qc_null_amount_usd(fact: DataFrame, day: dt.date) -> DataFrame:
    """Published sales of the day without a USD amount."""
    rows = fact.where(on_day("sale_ts", day) & F.col("amount_usd").isNull())
    return rows.select(F.lit("null_amount_usd").alias("issue"), *FACT_COLUMNS)


def audit_fact_against_landing(files: DataFrame, lines: DataFrame, fact: DataFrame, first_day: dt.date) -> DataFrame:
    """Sales on which the fact table and the latest landed versions disagree, with the first issue that applies.

    'missing_in_fact', 'not_landed' (published on or after ``first_day``;
    earlier sales are history), 'moved' to another day or 'changed' in any
    landed value.
    """
    values = F.struct(*[c for c in STAGING_COLUMNS if c != "sale_id"])
    landed = latest_versions(valid_lines(parse_lines(files, lines)), per_day=False).select("sale_id", values.alias("landed"))
    both = landed.join(fact.select("sale_id", values.alias("fact")), "sale_id", "full")
    issue = (
        F.when(F.col("fact").isNull(), "missing_in_fact")
        .when(F.col("landed").isNull(), F.when(F.to_date("fact.sale_ts") >= F.lit(first_day), "not_landed"))
        .when(F.to_date("landed.sale_ts") != F.to_date("fact.sale_ts"), "moved")
        .when(F.col("landed") != F.col("fact"), "changed")
    )
    return both.select(
        "sale_id",
        issue.alias("issue"),
        F.col("landed.sale_ts").alias("landed_ts"),
        F.col("fact.sale_ts").alias("fact_ts"),
        F.col("landed.amount_src").alias("landed_amount"),
        F.col("fact.amount_src").alias("fact_amount"),
    ).where(F.col("issue").isNotNull())


# ------------------------------------------------------------ lake steps


def read_fact(spark: SparkSession, lake: SalesLake, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The fact table, or only the partitions of some days."""
    df = spark.read.schema(f"{FACT_DDL}, {PARTITION} date").parquet(lake.fact)
    if days is not None:
        df = df.where(F.col(PARTITION).isin(list(days)))
    return df.select(*FACT_COLUMNS)


def read_staging(spark: SparkSession, lake: SalesLake, days: Sequence[dt.date] | None = None) -> DataFrame:
    df = spark.read.schema(f"{STAGING_DDL}, {PARTITION} date").parquet(lake.staging)
    if days is not None:
        df = df.where(F.col(PARTITION).isin(list(days)))
    return df.select(*STAGING_COLUMNS)


def read_landed(spark: SparkSession, lake: SalesLake, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Typed lines of every staged day, or of some days. Refused lines have no ``id_block``."""
    df = spark.read.schema(LANDED_DDL).parquet(lake.landed)
    if days is not None:
        df = df.where(F.col("proc_date").isin(list(days)))
    return df.select(*LANDED_COLUMNS)


def read_export(spark: SparkSession, lake: SalesLake) -> DataFrame:
    schema = f"{FACT_DDL}, year int, month int, day int"
    return spark.read.schema(schema).parquet(lake.export)


def init_fact(spark: SparkSession, lake: SalesLake, history: DataFrame) -> bool:
    """Load published history into an absent fact table; returns True if loaded.

    A folder without the mark of a finished write is left from a broken first
    load, which is done again.
    """
    if "_SUCCESS" in list_names(spark, lake.fact):
        return False
    rows = history.select(*FACT_COLUMNS).withColumn(PARTITION, F.to_date("sale_ts"))
    assert_constraints(rows, ["sale_id"], [c for c in STAGING_COLUMNS], table=FACT_TABLE)
    rebalanced(rows, PARTITION).write.mode("overwrite").partitionBy(PARTITION).parquet(lake.fact)
    register_table(spark, FACT_TABLE, lake.fact, columns_ddl=f"{FACT_DDL}, {PARTITION} date", partition_by=[PARTITION])
    return True


def write_manifest(spark: SparkSession, lake: SalesLake, files: DataFrame, lines: DataFrame, days) -> int:
    """Triage the days' files: manifest rows, empty files routed to errors. Returns the number of files.

    Jobs write it last, so it lists only files whose sales have reached the export.
    """
    manifest = triage_landing(files, lines, days)
    rows = manifest.select("file_path", "arrived_at", "n_bytes", "n_rows", "route", "proc_date")
    written = replace_partitions(spark, rows, lake.manifest, "proc_date", days)
    register_table(spark, MANIFEST_TABLE, lake.manifest, columns_ddl=MANIFEST_DDL, partition_by=["proc_date"])
    return written["n_rows"]


def land_lines(spark: SparkSession, lake: SalesLake, files: DataFrame, lines: DataFrame, days) -> None:
    """Parse the days' lines and keep them typed, refused ones included, replacing those days.

    This is the only pass over the text. Valid lines lie in blocks of sale ids,
    so a later run finds other versions of its sales without reading all days.
    """
    block = F.when(F.col("reason").isNull(), F.expr(f"sale_id DIV {lake.sales_per_block}"))
    rows = parse_lines(files, lines, days).withColumn("id_block", block).select(*LANDED_COLUMNS)
    replace_partitions(spark, rows, lake.landed, ("id_block", "proc_date"), days)


def stage_days(spark: SparkSession, lake: SalesLake, files: DataFrame, lines: DataFrame, days) -> int:
    """Replace the days in the staging table (even when empty) and their errors; returns the rows staged.

    A sale id is unique in a day by the way rows are chosen. NULL values are
    counted while the rows are written, and any of them stops the run before
    the fact table is touched.
    """
    days = list(days)
    land_lines(spark, lake, files, lines, days)
    landed = read_landed(spark, lake, days)
    errors = staging_errors(files, landed, days, landed).select("file_path", "line_no", "reason", "proc_date")
    replace_partitions(spark, errors, lake.errors, "proc_date", days)
    register_table(spark, ERRORS_TABLE, lake.errors, columns_ddl=ERRORS_DDL, partition_by=["proc_date"])
    rows = latest_versions(landed.where("id_block IS NOT NULL"), per_day=True).withColumn(PARTITION, F.to_date("sale_ts"))
    staged = replace_partitions(spark, rows, lake.staging, PARTITION, days, null_counts(STAGING_COLUMNS))
    assert_no_nulls(staged, STAGING_COLUMNS, table=STAGING_TABLE)
    register_table(
        spark, STAGING_TABLE, lake.staging, columns_ddl=f"{STAGING_DDL}, {PARTITION} date", partition_by=[PARTITION]
    )
    return staged["n_rows"]


def stage_sales(spark: SparkSession, lake: SalesLake, files: DataFrame, lines: DataFrame, days) -> DataFrame:
    """:func:`stage_days`, returning the days' staged rows."""
    stage_days(spark, lake, files, lines, days)
    return read_staging(spark, lake, days)


def latest_of_days(spark: SparkSession, lake: SalesLake, days: Sequence[dt.date]) -> DataFrame:
    """Latest version, over all staged days, of every sale landed on ``days``.

    Publishing these makes the order of runs irrelevant: an old day that runs
    again can't bring back a version that a later day has replaced. Only the
    blocks that hold sales of these days are read.
    """
    sales = read_landed(spark, lake, days).where("id_block IS NOT NULL")
    blocks = [r.id_block for r in sales.select("id_block").distinct().collect()]
    versions = read_landed(spark, lake).where(F.col("id_block").isin(blocks))
    return latest_versions(versions.join(sales.select("sale_id").distinct(), "sale_id", "left_semi"), per_day=False)


def publish(spark: SparkSession, lake: SalesLake, source: DataFrame, rates_base: str) -> list:
    """Convert staged rows to USD and merge them into the fact table.

    Returns the touched fact partitions (days).
    """
    rates = read_rates(spark, f"{lake.root}/dw/dim_currency_rate")
    converted = convert_to_usd(source.select(*STAGING_COLUMNS), rates, rates_base)
    rows = converted.select(*FACT_COLUMNS).withColumn(PARTITION, F.to_date("sale_ts"))
    touched = upsert_partitioned(spark, rows, lake.fact, ["sale_id"], PARTITION)
    register_table(spark, FACT_TABLE, lake.fact, columns_ddl=f"{FACT_DDL}, {PARTITION} date", partition_by=[PARTITION])
    return touched


def _export_dir(lake: SalesLake, day: dt.date) -> str:
    return f"{lake.export}/year={day:%Y}/month={day:%m}/day={day:%d}"


def export_days(spark: SparkSession, lake: SalesLake, days) -> None:
    """Replace the export folders of ``days`` with the fact rows of those days.

    Folders are zero-padded; a day without rows ends with an empty folder.
    One dynamic-overwrite job writes all days with rows.
    """
    days = sorted(set(days))
    if not days:
        return
    rows = read_fact(spark, lake, days)
    filled = {r.day for r in rows.select(F.to_date("sale_ts").alias("day")).distinct().collect()}
    parts = rows.select(
        *FACT_COLUMNS,
        F.date_format("sale_ts", "yyyy").alias("year"),
        F.date_format("sale_ts", "MM").alias("month"),
        F.date_format("sale_ts", "dd").alias("day"),
    )
    (
        rebalanced(parts, *EXPORT_PARTS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*EXPORT_PARTS)
        .parquet(lake.export)
    )
    empty = spark.createDataFrame([], FACT_DDL)
    for day in days:
        if day not in filled and path_exists(spark, _export_dir(lake, day)):
            empty.write.mode("overwrite").parquet(_export_dir(lake, day))
    if not path_exists(spark, lake.export):
        empty.write.parquet(lake.export)


def export_day(spark: SparkSession, lake: SalesLake, day: dt.date) -> int:
    """Replace one day's export folder with that day's fact rows (empty if none); returns their number."""
    written = Observation()
    rows = read_fact(spark, lake, [day]).observe(written, F.count(F.lit(1)).alias("n_rows"))
    rows.write.mode("overwrite").parquet(_export_dir(lake, day))
    return written.get["n_rows"]


def export_missing(spark: SparkSession, lake: SalesLake, first: dt.date, last: dt.date) -> None:
    """Export the days of a period whose folders don't hold what the fact table does.

    After a finished run that is none, so calling this first makes up for a run that broke off.
    """
    if path_exists(spark, lake.export):
        drift = fact_export_drift(spark, lake).where(F.col("sale_day").between(first, last))
        export_days(spark, lake, [r.sale_day for r in drift.collect()])
    else:
        export_days(spark, lake, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])


def fact_export_drift(spark: SparkSession, lake: SalesLake) -> DataFrame:
    """Days whose export folder holds another number of rows than the fact table.

    Both sides are counted by their partition columns, so no value is read.
    """
    day = F.make_date("year", "month", "day")
    exported = read_export(spark, lake).groupBy(day.alias("sale_day")).agg(F.count(F.lit(1)).alias("exported"))
    fact = spark.read.schema(f"{FACT_DDL}, {PARTITION} date").parquet(lake.fact)
    published = fact.groupBy(F.col(PARTITION).alias("sale_day")).agg(F.count(F.lit(1)).alias("published"))
    return (
        exported.join(published, "sale_day", "full")
        .select(
            "sale_day",
            F.coalesce("exported", F.lit(0)).cast("bigint").alias("export_rows"),
            F.coalesce("published", F.lit(0)).cast("bigint").alias("fact_rows"),
        )
        .where("export_rows <> fact_rows")
    )


def restate_usd_amounts(spark: SparkSession, lake: SalesLake, rates_base: str = "USD") -> DataFrame:
    """Convert published sales anew with the loaded rates; returns the effect per day and currency.

    Only sales whose amount changes or was missing are merged into the fact
    table, and their days are exported again. A missing rate never erases a
    stored amount. A second run finds nothing to restate.
    """
    rates = read_rates(spark, f"{lake.root}/dw/dim_currency_rate")
    published = read_fact(spark, lake).withColumnRenamed("amount_usd", "stored")
    converted = convert_to_usd(published, rates, rates_base).withColumn(PARTITION, F.to_date("sale_ts"))
    path = new_work_dir(spark, "restated")  # the report outlives the rows that it compares
    converted.where(F.col("amount_usd").isNotNull() & ~F.col("amount_usd").eqNullSafe(F.col("stored"))).write.parquet(path)
    restated = spark.read.schema(f"{FACT_DDL}, stored decimal(18,2), {PARTITION} date").parquet(path)
    touched = upsert_partitioned(spark, restated.select(*FACT_COLUMNS, PARTITION), lake.fact, ["sale_id"], PARTITION)
    export_days(spark, lake, touched)
    return restated.groupBy(F.col(PARTITION).alias("sale_day"), "currency_src").agg(
        F.count_if(F.col("stored").isNull()).cast("bigint").alias("n_filled"),
        F.count("stored").alias("n_changed"),
        F.coalesce(F.sum("stored"), F.lit(0)).cast("decimal(38,2)").alias("usd_before"),
        F.sum("amount_usd").cast("decimal(38,2)").alias("usd_after"),
    )


# ------------------------------------------------------------------ jobs


class StepLog:
    """Row counts and durations of a job's steps, for the audit table."""

    def __init__(self, proc_date: dt.date):
        self.proc_date = proc_date
        self.rows: list[tuple] = []

    def run(self, step: str, fn) -> int:
        """Run a step that returns the number of its rows."""
        started = dt.datetime.now(dt.timezone.utc)
        t0 = time.monotonic()
        n = int(fn())
        self.rows.append((step, self.proc_date, n, started.replace(tzinfo=None), int((time.monotonic() - t0) * 1000)))
        return n


def sales_day_job(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    lines: DataFrame,
    payloads: DataFrame,
    proc_date: dt.date | str | None = None,
    rates_base: str = "USD",
    history: DataFrame | None = None,
) -> DataFrame:
    """The whole daily job for one processing day; safe to rerun.

    Load all rate payloads, stage the day, convert and merge the latest
    versions of its sales into the fact table, export the day and every other
    day that changed, and list the day's files in the manifest. Each step
    writes its own tables, and a failing step raises before later tables are
    touched. Appends one audit row per step, with counts that the steps gather
    while writing. Returns the day's export.
    """
    use_utc(spark)
    day = as_date(proc_date) if proc_date is not None else previous_utc_day()
    lake = SalesLake(root)
    if history is not None:
        init_fact(spark, lake, history)
    log = StepLog(day)
    touched = set()

    def publish_day() -> int:
        touched.update(publish(spark, lake, latest_of_days(spark, lake, [day]), rates_base))
        return n_staged

    def export() -> int:
        export_days(spark, lake, touched - {day})
        return export_day(spark, lake, day)

    log.run("load_rates", lambda: load_rates(spark, payloads, root).count())
    n_staged = log.run("stage", lambda: stage_days(spark, lake, files, lines, [day]))
    log.run("publish", publish_day)
    log.run("export", export)
    log.run("triage", lambda: write_manifest(spark, lake, files, read_landed(spark, lake, [day]), [day]))
    audit = spark.createDataFrame(log.rows, AUDIT_DDL)
    audit.write.mode("append").parquet(lake.audit)
    register_table(spark, "dw.etl_audit", lake.audit)
    return read_export(spark, lake).where(
        (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    )


def landed_days(files: DataFrame, first_day: dt.date | None, last_day: dt.date | None) -> list[dt.date]:
    """Distinct folder days of landed ``.csv`` files (metadata, bounded by the calendar)."""
    days = files.where(is_csv(F.col("file_path"))).select(folder_day(F.col("file_path")).alias("d")).distinct()
    found = [r.d for r in days.collect() if r.d is not None]
    return sorted(d for d in found if (first_day is None or d >= first_day) and (last_day is None or d <= last_day))


def upsert_all_days(
    spark: SparkSession, root: str, files: DataFrame, lines: DataFrame, rates_base: str = "USD"
) -> list:
    """Merge the latest version of every landed sale into the fact table in one pass."""
    lake = SalesLake(root)
    source = latest_versions(valid_lines(parse_lines(files, lines)), per_day=False)
    return publish(spark, lake, source, rates_base)


def backfill_job(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    lines: DataFrame,
    payloads: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    rates_base: str = "USD",
    history: DataFrame | None = None,
) -> DataFrame:
    """The daily job for every landed day in [first_day, last_day], as one pass.

    Equivalent to running the days in arrival order: each sale ends with its
    latest-arriving version. Staging, errors and the manifest are replaced
    for every day; the export holds one folder per day. Returns the export.
    """
    use_utc(spark)
    lake = SalesLake(root)
    if history is not None:
        init_fact(spark, lake, history)
    days = landed_days(files, first_day, last_day)
    load_rates(spark, payloads, root)
    stage_days(spark, lake, files, lines, days)
    versions = read_landed(spark, lake, days).where("id_block IS NOT NULL")
    publish(spark, lake, latest_versions(versions, per_day=False), rates_base)
    calendar = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    export_days(spark, lake, calendar)
    write_manifest(spark, lake, files, read_landed(spark, lake, days), days)
    return read_export(spark, lake)


def load_days(spark: SparkSession, lake: SalesLake, files: DataFrame, lines: DataFrame, days: Sequence[dt.date], rates_base: str) -> None:
    """Bring staging, fact table, export and manifest up to date with all files of some days."""
    stage_days(spark, lake, files, lines, days)
    touched = publish(spark, lake, latest_of_days(spark, lake, days), rates_base)
    export_days(spark, lake, {*touched, *days})
    write_manifest(spark, lake, files, read_landed(spark, lake, days), days)


def listed_files(spark: SparkSession, lake: SalesLake) -> DataFrame:
    """``file_path, arrived_at`` of the files whose sales have reached the export."""
    if not path_exists(spark, lake.manifest):
        return spark.createDataFrame([], "file_path string, arrived_at timestamp")
    return spark.read.schema(MANIFEST_DDL).parquet(lake.manifest).select("file_path", "arrived_at")


def landing_folder_job(
    spark: SparkSession,
    root: str,
    landing_root: str,
    payloads: DataFrame,
    rates_base: str = "USD",
    history: DataFrame | None = None,
    export_window: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Bring the lake up to date with the CSV files in a landing folder; returns the export.

    Files lie in ``<landing_root>/<yyyy-MM-dd>/`` and stay there. Every day
    with a ``.csv`` file that the manifest lacks, or holds with another
    arrival time, is run again from all its files. The manifest is written
    last, so a run that breaks off is made up for by the next one, and a run
    without new files changes nothing. Files in folders that name no day are
    left alone. Into an empty lake, ``history`` is loaded first, and days from
    the first to the last of ``export_window`` that lack their rows in the
    export are exported.
    """
    use_utc(spark)
    lake = SalesLake(root)
    if history is not None:
        init_fact(spark, lake, history)
    if export_window is not None:
        export_missing(spark, lake, *export_window)
    load_rates(spark, payloads, root)
    listing = new_work_dir(spark, "landing-files")
    read_landing_files(spark, landing_root).write.parquet(listing)
    files = spark.read.parquet(listing)
    days = landed_days(files.join(listed_files(spark, lake), ["file_path", "arrived_at"], "left_anti"), None, None)
    if days:
        load_days(spark, lake, files, read_landing_lines(spark, landing_root, days=days), days, rates_base)
    return read_export(spark, lake)


# --------------------------------------------------- runs over a table folder

DEMO_DAY = dt.date(2025, 10, 15)
FIRST_DAY, LAST_DAY = dt.date(2025, 9, 1), dt.date(2025, 11, 29)


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_source_table(spark, tables_dir, "landing_files"), read_source_table(spark, tables_dir, "landing_sales")


def _prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source_table(spark, tables_dir, "fact_sales_prior")


def _seeded_lake(spark: SparkSession, tables_dir: str, with_rates: bool = True) -> SalesLake:
    use_utc(spark)
    lake = SalesLake(new_work_dir(spark, "sales"))
    init_fact(spark, lake, _prior(spark, tables_dir))
    if with_rates:
        load_rates(spark, read_source_table(spark, tables_dir, "fx_payloads"), lake.root)
    return lake


def run_triage_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    lake = SalesLake(new_work_dir(spark, "sales"))
    days = landed_days(files, None, None)
    write_manifest(spark, lake, files, lines, days)
    manifest = spark.read.schema(MANIFEST_DDL).parquet(lake.manifest)
    return manifest.select("file_path", "proc_date", "arrived_at", "n_bytes", "n_rows", "route")


def run_landing_proc_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_proc_dates(_landing(spark, tables_dir)[0])


def run_stage_sales_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    lake = SalesLake(new_work_dir(spark, "sales"))
    return stage_sales(spark, lake, files, lines, [DEMO_DAY])


def run_staging_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    lake = SalesLake(new_work_dir(spark, "sales"))
    stage_sales(spark, lake, files, lines, landed_days(files, None, None))
    return spark.read.schema(ERRORS_DDL).parquet(lake.errors).select("file_path", "line_no", "proc_date", "reason")


def run_sales_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_key_violations(*_landing(spark, tables_dir))


def run_moved_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moved_sales(*_landing(spark, tables_dir))


def run_republish_late_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late days' counts; the days are then restaged from all their files."""
    files, lines = _landing(spark, tables_dir)
    counts = republish_counts(files, lines)
    lake = SalesLake(new_work_dir(spark, "sales"))
    days = sorted(r.proc_date for r in counts.select("proc_date").collect())
    staged = stage_sales(spark, lake, files, lines, days)
    n_final = staged.groupBy(F.to_date("sale_ts").alias("proc_date")).agg(F.count(F.lit(1)).alias("_n"))
    checked = counts.join(n_final, "proc_date", "left")
    return checked.select(
        "proc_date",
        "n_late_files",
        "rows_on_time",
        F.when(F.coalesce("_n", F.lit(0)) == F.col("rows_final"), F.col("rows_final"))
        .otherwise(F.raise_error(F.lit("republished day does not match its staged count")).cast("bigint"))
        .alias("rows_final"),
    )


def _publish_day_run(spark: SparkSession, tables_dir: str, rates_base: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    lake = _seeded_lake(spark, tables_dir)
    staged = stage_sales(spark, lake, files, lines, [DEMO_DAY])
    publish(spark, lake, staged, rates_base)
    return read_fact(spark, lake)


def run_publish_sales_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_day_run(spark, tables_dir, "USD")


def run_publish_sales_day_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_day_run(spark, tables_dir, "eur")


def run_upsert_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    lake = _seeded_lake(spark, tables_dir)
    upsert_all_days(spark, lake.root, files, lines, "USD")
    return read_fact(spark, lake)


def run_export_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _seeded_lake(spark, tables_dir, with_rates=False)
    export_day(spark, lake, DEMO_DAY)
    return read_export(spark, lake)


def run_sales_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    payloads = read_source_table(spark, tables_dir, "fx_payloads")
    root = new_work_dir(spark, "sales")
    return sales_day_job(spark, root, files, lines, payloads, DEMO_DAY, "USD", history=_prior(spark, tables_dir))


def run_sales_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    payloads = read_source_table(spark, tables_dir, "fx_payloads")
    root = new_work_dir(spark, "sales")
    return backfill_job(spark, root, files, lines, payloads, FIRST_DAY, LAST_DAY, history=_prior(spark, tables_dir))


def run_etl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    payloads = read_source_table(spark, tables_dir, "fx_payloads")
    root = new_work_dir(spark, "sales")
    sales_day_job(spark, root, files, lines, payloads, DEMO_DAY, "USD", history=_prior(spark, tables_dir))
    return spark.read.schema(AUDIT_DDL).parquet(SalesLake(root).audit)


def _staged_demo_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    return staged_rows(files, lines, [DEMO_DAY])


def run_qc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc_counts(_staged_demo_day(spark, tables_dir), _prior(spark, tables_dir), DEMO_DAY)


def run_qc_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc_counts_wide(_staged_demo_day(spark, tables_dir), _prior(spark, tables_dir), DEMO_DAY)


def run_qc_missing_in_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc_missing_in_fact(_staged_demo_day(spark, tables_dir), _prior(spark, tables_dir))


def run_qc_null_amount_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qc_null_amount_usd(_prior(spark, tables_dir), DEMO_DAY)


def run_landing_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_lateness(_landing(spark, tables_dir)[0])


def run_audit_fact_against_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_fact_against_landing(*_landing(spark, tables_dir), _prior(spark, tables_dir), FIRST_DAY)


def run_fact_export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days to export again after all landed sales were merged into a fully exported fact table."""
    files, lines = _landing(spark, tables_dir)
    lake = _seeded_lake(spark, tables_dir)
    days = _prior(spark, tables_dir).select(F.to_date("sale_ts").alias("day")).distinct().collect()
    export_days(spark, lake, [r.day for r in days])
    upsert_all_days(spark, lake.root, files, lines, "USD")
    return fact_export_drift(spark, lake)


def run_restate_usd_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restate_usd_amounts(spark, _seeded_lake(spark, tables_dir))
