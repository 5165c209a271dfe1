"""Lake housekeeping around the sales flow.

* schema evolution: appends may add columns; older rows read them as NULL;
* table bootstrap: namespaces and empty typed tables, created only if absent;
* the export view: a named view over the date-partitioned export folder.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.plans import sales
from tidewater.plans.currency import RATES_DDL
from tidewater.session import list_names, new_work_dir, use_utc
from tidewater.sources import ensure_table, publish_view, read_source_table

EXPORT_VIEW = "gold.sales_export"


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of an evolving table, kept beside its files; merged from them once where it is missing."""
    if "_schema" in list_names(spark, path):
        return StructType.fromJson(json.loads(spark.read.text(f"{path}/_schema").first().value))
    return spark.read.option("mergeSchema", True).parquet(path).schema if list_names(spark, path) else StructType()


def append_evolving(df: DataFrame, path: str) -> DataFrame:
    """Append rows whose schema may have gained columns; returns the whole table.

    The table's schema is stored in its folder. A column that the table holds
    with another type is refused before anything is written; new columns extend
    the schema. Existing files are never rewritten: older rows read NULL in new
    columns, and no read has to merge the schemas of all files.
    """
    spark = df.sparkSession
    schema = stored_schema(spark, path)
    known = {f.name.lower(): f for f in schema}
    clashes = [f"{f.name} is {known[f.name.lower()].dataType.simpleString()}, not {f.dataType.simpleString()}"
               for f in df.schema if f.name.lower() in known and known[f.name.lower()].dataType != f.dataType]
    if clashes:
        raise ValueError(f"{path}: {'; '.join(clashes)}")
    added = [f for f in df.schema if f.name.lower() not in known]
    if added:
        schema = StructType([*schema, *added])
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/_schema")
    # under the names that the schema gives them, as Parquet columns are told apart by case
    df.select(*[F.col(f.name).alias(known.get(f.name.lower(), f).name) for f in df.schema]).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def ensure_sales_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespaces and empty typed rate, staging and fact tables if absent.

    Existing tables are left untouched. Returns ``table_name, created, n_rows``.
    """
    use_utc(spark)
    lake = sales.SalesLake(root)
    specs = [
        ("dw.dim_currency_rate", RATES_DDL, f"{root}/dw/dim_currency_rate", []),
        ("dw.stg_sales", f"{sales.STAGING_DDL}, {sales.PARTITION} date", lake.staging, [sales.PARTITION]),
        ("dw.fact_sales", f"{sales.FACT_DDL}, {sales.PARTITION} date", lake.fact, [sales.PARTITION]),
    ]
    rows = []
    for name, ddl, path, parts in specs:
        created = ensure_table(spark, name, StructType.fromDDL(ddl), path, partition_by=parts)
        n = spark.read.schema(ddl).parquet(path).count()
        rows.append((name, created, n))
    return spark.createDataFrame(rows, "table_name string, created boolean, n_rows bigint")


def publish_export_view(spark: SparkSession, export_path: str, name: str = EXPORT_VIEW) -> DataFrame:
    """Create or replace a view over the whole export; partition columns come from folders.

    The view reads the folder at query time, so a re-exported day is seen
    with its new contents.
    """
    publish_view(spark, name, f"SELECT * FROM parquet.`{export_path}`")
    return spark.table(name)


# --------------------------------------------------- runs over a table folder


def run_append_evolving_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    files = read_source_table(spark, tables_dir, "landing_files")
    lines = read_source_table(spark, tables_dir, "landing_sales")
    path = f"{new_work_dir(spark, 'evolving')}/stg_sales_evolving"
    first = sales.staged_rows(files, lines, [dt.date(2025, 10, 14)])
    append_evolving(first, path)
    second = sales.staged_rows(files, lines, [dt.date(2025, 10, 15)], with_source=True)
    return append_evolving(second, path).select(*sales.STAGING_COLUMNS, "source_file")


def run_ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap a lake whose fact table already holds the published history."""
    lake = sales.SalesLake(new_work_dir(spark, "sales"))
    sales.init_fact(spark, lake, read_source_table(spark, tables_dir, "fact_sales_prior"))
    ensure_sales_tables(spark, lake.root)
    return ensure_sales_tables(spark, lake.root)


def run_gold_sales_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "sales")
    files = read_source_table(spark, tables_dir, "landing_files")
    lines = read_source_table(spark, tables_dir, "landing_sales")
    payloads = read_source_table(spark, tables_dir, "fx_payloads")
    prior = read_source_table(spark, tables_dir, "fact_sales_prior")
    sales.backfill_job(spark, root, files, lines, payloads, sales.FIRST_DAY, sales.LAST_DAY, history=prior)
    view = publish_export_view(spark, sales.SalesLake(root).export, f"{EXPORT_VIEW}_{root.rsplit('-', 1)[-1]}")
    return view.select(*sales.FACT_COLUMNS, *[F.col(c).cast("int") for c in sales.EXPORT_PARTS])
