"""Bring a ratings lake up to date load by load, without rebuilding it.

``medallion_job`` rewrites silver and gold in full. Here the cost of a load
follows the load:

* the silver table is bucketed by a hash of each rating, so a new load is
  compared with all earlier ones bucket by bucket, and only the load's own rows
  are shuffled, once;
* counts and sums per movie and decade are kept for every load. The gold tables
  are computed from those, never from the ratings.

Both are partitioned by load, and running a load again replaces its part. After
any number of loads, silver and gold hold what a full rebuild would give that
counts re-sent ratings once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import decade
from tidewater.operators import deduplicate
from tidewater.plans import ratings
from tidewater.session import path_exists, use_utc
from tidewater.sources import ensure_database, read_table, register_table, replace_partitions, write_table

RATING = ("userId", "movieId", "rating", "rating_ts")
SILVER_DDL = (
    "userId int, movieId int, rating double, _ingest_ts timestamp, _ingest_date date, rating_ts timestamp, "
    "rating_key bigint, load_id string"
)
SUMS_DDL = "movieId int, decade int, n bigint, s double, c bigint, load_id string"


def rating_key() -> Column:
    """A hash of what makes two ratings the same one, equal for 0.0 and -0.0. Different ratings may share it."""
    return F.xxhash64("userId", "movieId", F.col("rating") + 0.0, "rating_ts")


def open_silver(spark: SparkSession, root: str, database: str, buckets: int) -> str:
    """Name the bucketed silver table below ``root``, creating it where it does not exist; returns the name."""
    ensure_database(spark, database)
    name, path = f"{database}.silver_ratings", f"{root}/silver/ratings"
    existed = path_exists(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({SILVER_DDL}) USING parquet PARTITIONED BY (load_id) "
        f"CLUSTERED BY (rating_key) SORTED BY (rating_key) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    if not location.rstrip("/").endswith(path.rpartition(":")[2].rstrip("/")):
        raise ValueError(f"{name} belongs to the lake at {location}; give each lake a database of its own")
    if existed:
        spark.catalog.recoverPartitions(name)
    return name


def unseen_ratings(load: DataFrame, silver: DataFrame, load_id: str, buckets: int | None = None) -> DataFrame:
    """Standardized ratings of a load that no other load holds, each once.

    With the number of ``buckets`` that silver has, they are dealt like those
    from the start, and no later step shuffles them again.
    """
    rows = ratings.standardize_ratings(load).withColumn("rating_key", rating_key())
    if buckets:
        rows = rows.repartition(buckets, "rating_key")
    once = deduplicate(rows, ignore=ratings.INGEST_COLUMNS, earliest_by="_ingest_ts").alias("new")
    earlier = silver.where(F.col("load_id") != load_id).select("rating_key", *RATING).hint("merge").alias("old")
    same = F.col("new.rating_key") == F.col("old.rating_key")  # the only join key, as the buckets have no other
    for c in RATING:
        new, old = F.col(f"new.{c}"), F.col(f"old.{c}")
        same = same & F.coalesce(new == old, new.isNull() & old.isNull())
    return once.join(earlier, same, "left_anti")


def rating_sums(rows: DataFrame) -> DataFrame:
    """Per movie and decade of rating time: ratings ``n``, their sum ``s`` and how many are not NULL ``c``."""
    return rows.groupBy("movieId", decade("rating_ts").alias("decade")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("c")
    )


def _totals(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "s", "c")])


def update_ratings_lake(
    spark: SparkSession, load: DataFrame, root: str, load_id: str, database: str, now: dt.datetime | None = None, buckets: int = 64
) -> DataFrame:
    """Add one load of raw ratings to a lake; returns the genre table.

    ``load`` has the columns of the raw rating files. It is appended to bronze
    as it is. Silver gains the ratings that no load had before, so each keeps
    the ingest time of its first load, and both gold tables follow. The silver
    movies must exist. A load that ran before under another ``load_id`` adds
    nothing to silver and gold. ``buckets`` is fixed by the first load.
    """
    use_utc(spark)
    loaded = ratings.add_ingest_metadata(load, now or dt.datetime.now(dt.timezone.utc))
    write_table(loaded, f"{root}/bronze/ratings", "incremental")
    register_table(spark, f"{database}.bronze_ratings", f"{root}/bronze/ratings")

    silver = open_silver(spark, root, database, buckets)
    new = unseen_ratings(loaded, spark.table(silver), load_id, buckets).withColumn("load_id", F.lit(load_id))
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")  # replace this load's partition alone
    try:
        new.select(*spark.table(silver).columns).write.insertInto(silver, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)

    added = spark.table(silver).where(F.col("load_id") == load_id)
    sums_path = f"{root}/silver/rating_sums"
    replace_partitions(spark, rating_sums(added).withColumn("load_id", F.lit(load_id)), sums_path, "load_id", [load_id])
    sums = spark.read.schema(SUMS_DDL).parquet(sums_path)
    movies = read_table(spark, f"{root}/silver/movies")

    per_movie = _totals(sums.where("movieId IS NOT NULL"), "movieId")
    stats = _totals(sums, "movieId", "decade").select(
        "movieId", "decade", F.col("n").alias("n_ratings"), F.try_divide("s", "c").alias("avg_rating")
    )
    for table, rows in (
        (ratings.TOP_MOVIES_TABLE, ratings.best_per_decade(stats, movies)),
        (ratings.GENRE_TABLE, ratings.genre_averages(per_movie, movies)),
    ):
        path = f"{root}/{ratings.LAKE_TABLES[table]}"
        write_table(rows, path)
        register_table(spark, f"{database}.{table}", path)
    return read_table(spark, path)
