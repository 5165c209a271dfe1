"""Erase users who stopped rating from a ratings lake.

Bronze is rewritten before silver, as silver says who is erased, and gold is
always rebuilt. A run that breaks off is therefore completed by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import ratings
from tidewater.session import scratch, use_utc
from tidewater.sources import read_table, register_table, write_table

REPORT_DDL = "table_name string, ratings_before bigint, ratings_after bigint"
RATING_TABLES = ("bronze_ratings", "silver_ratings")
GOLD_TABLES = (ratings.GENRE_TABLE, ratings.TOP_MOVIES_TABLE)


def inactive_users(silver: DataFrame, inactive_since: dt.date) -> DataFrame:
    """Ids of users whose latest rating lies before ``inactive_since``, 00:00 UTC.

    Users without any rating time are not known to be inactive.
    """
    latest = silver.where("userId IS NOT NULL").groupBy("userId").agg(F.max("rating_ts").alias("latest"))
    return latest.where(F.col("latest") < F.lit(inactive_since).cast("timestamp")).select("userId")


def _ratings_reflected(spark: SparkSession, root: str, fmt: str) -> dict[str, int]:
    """Per table, the ratings it holds or, for gold, has counted."""
    measures = {name: F.count(F.lit(1)) for name in RATING_TABLES} | {name: F.sum("n_ratings") for name in GOLD_TABLES}
    read = lambda name: read_table(spark, f"{root}/{ratings.LAKE_TABLES[name]}", fmt)
    return {name: read(name).agg(measure).first()[0] or 0 for name, measure in measures.items()}


def erase_inactive_users(
    spark: SparkSession, root: str, inactive_since: dt.date, fmt: str = "parquet", database: str | None = None
) -> DataFrame:
    """Erase inactive users from every table of a lake that ``medallion_job`` built; returns the effect per table.

    All other rows keep their values, ingest times included. New rows are
    complete in a scratch folder before a table is replaced, and no old file
    stays. Raw files that were loaded from elsewhere are not touched.
    """
    use_utc(spark)
    before = _ratings_reflected(spark, root, fmt)
    with scratch(spark, "inactive-users") as listed:
        # stored, as silver is replaced while the list is in use
        inactive_users(read_table(spark, f"{root}/{ratings.LAKE_TABLES['silver_ratings']}", fmt), inactive_since).write.parquet(listed)
        erased = spark.read.schema("userId int").parquet(listed)
        for name in RATING_TABLES:
            path = f"{root}/{ratings.LAKE_TABLES[name]}"
            rows = read_table(spark, path, fmt)
            with scratch(spark, name) as kept:
                write_table(rows.join(erased, "userId", "left_anti").select(rows.columns), kept, fmt=fmt)
                write_table(read_table(spark, kept, fmt), path, fmt=fmt)
            register_table(spark, f"{database}.{name}" if database else name, path, fmt)
    ratings.gold_models(spark, f"{root}/silver", f"{root}/gold", fmt, database).collect()
    after = _ratings_reflected(spark, root, fmt)
    return spark.createDataFrame([(name, before[name], after[name]) for name in before], REPORT_DDL)
