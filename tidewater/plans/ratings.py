"""Ratings flow: movie and rating files through bronze, silver and gold.

* bronze - files landed as they are, stamped with the load instant
  (``_ingest_ts``) and its UTC date (``_ingest_date``);
* silver - typed, trimmed, genre lists split, whole-row duplicates removed;
* gold   - genre averages, top movies per decade and other rating models.

Every layer is a table folder, Parquet unless a job is given another format, with
a catalog name; layers hand over only through those tables. Files are read in one of two dialects: CSV with a
header line, or the headerless ``::`` format (Latin-1 for the legacy files).

Scale: ``movieId`` is heavily skewed (one movie can hold a tenth of all
ratings), so every model aggregates ratings per movie (or per movie and
decade) before joining the movie list. Partial aggregation combines a hot
movie map-side; joins and the per-decade ranking only ever see one row per
movie.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import decade, epoch_bounds, epoch_to_ts, strip_to_null, to_integer
from tidewater.operators import deduplicate, differing_rows, top_k, top_n_per_group
from tidewater.session import new_work_dir, read_size, use_utc
from tidewater.sources import (
    read_csv,
    read_delimited,
    read_legacy,
    read_source_table,
    read_table,
    rebind_table,
    register_table,
    save_mode,
    write_csv,
    write_table,
)

RATINGS_SCHEMA = "userId int, movieId int, rating double, timestamp bigint"
MOVIES_SCHEMA = "movieId string, title string, genres string"
INGEST_COLUMNS = ("_ingest_ts", "_ingest_date")
TABLES = ("ratings", "movies")
#: Ratings that one task deduplicates.
RATINGS_PER_TASK = 500_000
#: Bytes of stored ratings that one task reads to deal them out. It holds them all, some ten times as large.
RATINGS_READ_BYTES = 16 << 20

GENRE_TABLE = "gold_avg_rating_per_genre"
TOP_MOVIES_TABLE = "gold_top_movies_per_decade"
DISTRIBUTION_TABLE = "gold_rating_distribution_per_user"
#: Catalog name and folder of every table of a ratings lake.
LAKE_TABLES = {
    "bronze_ratings": "bronze/ratings",
    "bronze_movies": "bronze/movies",
    "silver_ratings": "silver/ratings",
    "silver_movies": "silver/movies",
    GENRE_TABLE: "gold/avg_rating_per_genre",
    TOP_MOVIES_TABLE: "gold/top_movies_per_decade",
}


def _in_database(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def _check_table(table_name: str) -> None:
    if table_name not in TABLES:
        raise ValueError(f"table_name must be one of {TABLES}, got {table_name!r}")


# ---------------------------------------------------------------- bronze


def read_raw(spark: SparkSession, path: str, table_name: str, delimiter: str = ",") -> DataFrame:
    """Raw rating or movie files.

    Comma files have a header: ratings bind to the declared schema, movies
    are read as text named from the header. ``::`` files have no header;
    they get the declared schema, Latin-1 text and no quoting.
    """
    _check_table(table_name)
    schema = RATINGS_SCHEMA if table_name == "ratings" else MOVIES_SCHEMA
    if delimiter == ",":
        return read_csv(spark, path, schema if table_name == "ratings" else None)
    if delimiter == "::":
        return read_legacy(spark, path, schema)
    return read_delimited(spark, path, schema, delimiter)


def add_ingest_metadata(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stamp rows with the load instant and its UTC date (same for the whole load)."""
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("_ingest_ts", ts).withColumn("_ingest_date", F.to_date("_ingest_ts"))


def bronze_ingest(
    spark: SparkSession,
    raw_base_path: str,
    bronze_base_path: str,
    table_name: str,
    run_mode: str = "full",
    delimiter: str = ",",
    now: dt.datetime | None = None,
    fmt: str = "parquet",
    database: str | None = None,
) -> str:
    """Land ``<raw_base_path>/<table_name>`` files in bronze; returns the table path.

    ``full`` replaces the bronze table, ``incremental`` appends without
    tracking what was loaded before; any other mode is refused before
    anything is read or written.
    """
    save_mode(run_mode)
    _check_table(table_name)
    use_utc(spark)
    df = add_ingest_metadata(read_raw(spark, f"{raw_base_path}/{table_name}", table_name, delimiter), now)
    path = f"{bronze_base_path}/{table_name}"
    write_table(df, path, run_mode, fmt)
    register_table(spark, _in_database(f"bronze_{table_name}", database), path, fmt)
    return path


# ---------------------------------------------------------------- silver


def standardize_ratings(bronze: DataFrame) -> DataFrame:
    """Typed ids and rating; epoch ``timestamp`` becomes the instant ``rating_ts``."""
    return bronze.select(
        F.col("userId").try_cast("int").alias("userId"),
        F.col("movieId").try_cast("int").alias("movieId"),
        F.col("rating").try_cast("double").alias("rating"),
        *INGEST_COLUMNS,
        epoch_to_ts(F.col("timestamp").try_cast("bigint")).alias("rating_ts"),
    )


def standardize_movies(bronze: DataFrame) -> DataFrame:
    """Integer id; title and genres trimmed of spaces (tabs stay); genres split at '|'.

    Split elements are kept as they are: untrimmed, case kept, empty kept.
    """
    genres = F.trim(F.col("genres"))
    return bronze.select(
        to_integer(strip_to_null("movieId"), "int").alias("movieId"),
        F.trim(F.col("title")).alias("title"),
        genres.alias("genres"),
        *INGEST_COLUMNS,
        F.split(genres, r"\|", -1).alias("genres_arr"),
    )


def silver_frame(bronze: DataFrame, table_name: str, ignore_ingest: bool = False) -> DataFrame:
    """Standardized and deduplicated rows of one bronze table.

    By default rows equal in every column, ingest columns included, collapse
    (duplicates within one load). With ``ignore_ingest`` rows equal apart from
    the ingest columns collapse too, keeping the earliest load.
    """
    _check_table(table_name)
    std = standardize_ratings(bronze) if table_name == "ratings" else standardize_movies(bronze)
    if ignore_ingest:
        return deduplicate(std, ignore=INGEST_COLUMNS, earliest_by="_ingest_ts")
    return deduplicate(std)


def unique_ratings(bronze: DataFrame, ignore_ingest: bool = False) -> DataFrame:
    """:func:`silver_frame` of a stored ratings table, in tasks of bounded size.

    Few ratings repeat, so combining them before the shuffle would only hold
    most of a table in memory. All ratings of a movie by a user go to one task.
    """
    tasks = -(-bronze.count() // RATINGS_PER_TASK) or 1
    rows = standardize_ratings(bronze).repartition(tasks, "userId", "movieId")
    return deduplicate(rows, INGEST_COLUMNS, "_ingest_ts") if ignore_ingest else deduplicate(rows)


def silver_transform(
    spark: SparkSession,
    bronze_base_path: str,
    silver_base_path: str,
    table_name: str,
    ignore_ingest: bool = False,
    fmt: str = "parquet",
    database: str | None = None,
) -> str:
    """Rewrite one silver table in full from bronze; returns the table path."""
    use_utc(spark)
    bronze = read_table(spark, f"{bronze_base_path}/{table_name}", fmt)
    path = f"{silver_base_path}/{table_name}"
    _check_table(table_name)
    rows = unique_ratings(bronze, ignore_ingest) if table_name == "ratings" else silver_frame(bronze, table_name, ignore_ingest)
    with read_size(spark, RATINGS_READ_BYTES):
        write_table(rows, path, fmt=fmt)
    register_table(spark, _in_database(f"silver_{table_name}", database), path, fmt)
    return path


# ------------------------------------------------------------------ gold


def _per_movie(ratings: DataFrame) -> DataFrame:
    """Count, rating sum and non-NULL rating count per known movie id."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("s"),
            F.count("rating").alias("c"),
        )
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre with its 0-based position; no genres -> one NULL row."""
    return movies.select("movieId", "title", F.posexplode_outer("genres_arr").alias("position", "genre"))


def avg_rating_per_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, n_ratings, avg_rating``; a rating counts once per genre of its movie.

    NULL genres form one group; ratings of unknown movies drop out; a movie
    listed twice counts twice. ``n_ratings`` includes NULL ratings,
    ``avg_rating`` skips them.
    """
    return genre_averages(_per_movie(ratings), movies)


def genre_averages(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`avg_rating_per_genre` from ``movieId, n, s, c``: ratings, their sum and how many are not NULL."""
    genres = movies.where(F.col("movieId").isNotNull()).select(
        "movieId", F.explode_outer("genres_arr").alias("genre")
    )
    return (
        genres.join(per_movie, "movieId")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.try_divide(F.sum("s"), F.sum("c")).alias("avg_rating"),
        )
    )


def approx_distinct_raters_per_genre(ratings: DataFrame, movies: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per genre from HyperLogLog sketches.

    One sketch per movie, unioned per genre: no (genre, user) pair is ever
    shuffled. ``lg_config_k=14`` gives about 0.8% standard error.
    """
    sketches = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.hll_sketch_agg("userId", lg_config_k).alias("sketch"))
    )
    genres = movies.where(F.col("movieId").isNotNull()).select(
        "movieId", F.explode_outer("genres_arr").alias("genre")
    )
    return (
        genres.join(sketches, "movieId")
        .groupBy("genre")
        .agg(F.hll_union_agg("sketch").alias("u"))
        .select("genre", F.hll_sketch_estimate("u").cast("double").alias("n_users_est"))
    )


def movie_decade_stats(ratings: DataFrame) -> DataFrame:
    """Rating count and average per movie and decade of rating time (NULLs are groups)."""
    return (
        ratings.withColumn("decade", decade("rating_ts"))
        .groupBy("movieId", "decade")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


def top_movies_per_decade(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, n: int = 10) -> DataFrame:
    """Best-rated movies per decade among those with ``min_ratings`` there.

    The decade is when the rating was made. Ties: higher average, then
    lower ``movieId``, then title (NULL first).
    """
    return best_per_decade(movie_decade_stats(ratings), movies, min_ratings, n)


def best_per_decade(stats: DataFrame, movies: DataFrame, min_ratings: int = 50, n: int = 10) -> DataFrame:
    """:func:`top_movies_per_decade` from the rows of :func:`movie_decade_stats`."""
    titled = stats.where(F.col("n_ratings") >= min_ratings).join(movies.select("movieId", "title"), "movieId", "left")
    order = [
        F.col("avg_rating").desc_nulls_last(),
        F.col("movieId").asc_nulls_last(),
        F.col("title").asc_nulls_first(),
    ]
    return top_n_per_group(titled, ["decade"], order, n).select(
        "decade", "rank", "movieId", "title", "avg_rating", "n_ratings"
    )


def rating_distribution_per_user(ratings: DataFrame) -> DataFrame:
    """Per user and rating value: count and share of the user's ratings."""
    counts = ratings.groupBy("userId", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    user_total = F.sum("n_ratings").over(Window.partitionBy("userId"))
    return counts.withColumn("share", F.col("n_ratings") / user_total)


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids (NULL included) missing from the movie list."""
    known = movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("rating_ts").alias("first_rating_ts"),
        F.max("rating_ts").alias("last_rating_ts"),
    )
    return per_movie.join(known, "movieId", "left_anti")


def genre_report(genres: DataFrame, k: int = 50) -> DataFrame:
    """Top genres by average rounded to 3 places, then count, then name."""
    rounded = genres.select("genre", "n_ratings", F.round("avg_rating", 3).alias("avg_rating"))
    order = [
        F.col("avg_rating").desc_nulls_last(),
        F.col("n_ratings").desc_nulls_last(),
        F.col("genre").asc_nulls_last(),
    ]
    return top_k(rounded, order, k, "position")


def decade_report(top: DataFrame) -> DataFrame:
    """The top-movies table in decade and rank order."""
    return top.orderBy(F.col("decade").asc_nulls_last(), F.col("rank").asc_nulls_last())


def filter_years(df: DataFrame, start_year: int | None, end_year: int | None, ts_col: str = "timestamp") -> DataFrame:
    """Rows whose epoch seconds fall in [start_year, end_year] UTC.

    Compared with epoch bounds, so the predicate reaches the Parquet scan.
    Both years are needed; with only one given, no row is dropped.
    """
    if start_year is None or end_year is None:
        return df
    lo, hi = epoch_bounds(start_year, end_year)
    return df.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


# ------------------------------------------------------------------ jobs


def _written(spark: SparkSession, df: DataFrame, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    write_table(df, path, fmt=fmt)
    register_table(spark, name, path, fmt)
    return read_table(spark, path, fmt)


def gold_models(
    spark: SparkSession, silver_base_path: str, gold_base_path: str, fmt: str = "parquet", database: str | None = None
) -> DataFrame:
    """Rebuild and name both gold tables from silver; ``table_name, row_count``."""
    use_utc(spark)
    ratings = read_table(spark, f"{silver_base_path}/ratings", fmt)
    movies = read_table(spark, f"{silver_base_path}/movies", fmt)
    written = lambda df, folder, name: _written(spark, df, f"{gold_base_path}/{folder}", _in_database(name, database), fmt)
    genres = written(avg_rating_per_genre(ratings, movies), "avg_rating_per_genre", GENRE_TABLE)
    top = written(top_movies_per_decade(ratings, movies), "top_movies_per_decade", TOP_MOVIES_TABLE)
    return genres.select(F.lit(GENRE_TABLE).alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        top.select(F.lit(TOP_MOVIES_TABLE).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )


def medallion_job(
    spark: SparkSession,
    raw_base_path: str,
    root: str,
    run_mode: str = "full",
    ratings_delimiter: str = ",",
    movies_delimiter: str = ",",
    fmt: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Raw files to bronze, silver and both gold tables, one step after another.

    All tables are stored as ``fmt`` and named in ``database``, which keeps the
    names of several lakes apart. A failing step raises and stops the run.
    Returns the top-movies table.
    """
    save_mode(run_mode)
    for table, delimiter in (("ratings", ratings_delimiter), ("movies", movies_delimiter)):
        bronze_ingest(spark, raw_base_path, f"{root}/bronze", table, run_mode, delimiter, fmt=fmt, database=database)
    for table in TABLES:
        silver_transform(spark, f"{root}/bronze", f"{root}/silver", table, fmt=fmt, database=database)
    gold_models(spark, f"{root}/silver", f"{root}/gold", fmt, database).collect()
    return read_table(spark, f"{root}/gold/top_movies_per_decade", fmt)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every ratings-layer table under ``root``."""
    counts = [
        spark.read.parquet(f"{root}/{path}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name, path in LAKE_TABLES.items()
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def move_lake_format(
    spark: SparkSession, root: str, new_root: str, fmt: str, old_fmt: str = "parquet", database: str | None = None
) -> DataFrame:
    """Move a ratings lake below ``root`` to another table format below ``new_root``.

    Bronze is copied with its ingest times, silver and gold are rebuilt from
    the copy. The catalog names move only when all new tables are complete,
    and the old tables stay. Returns ``table_name, table_format, row_count,
    n_differing``: the rows found in only one of the old and the new table,
    all 0 after a correct move.
    """
    use_utc(spark)
    for table in TABLES:
        write_table(read_table(spark, f"{root}/bronze/{table}", old_fmt), f"{new_root}/bronze/{table}", fmt=fmt)
    for table in TABLES:
        silver_transform(spark, f"{new_root}/bronze", f"{new_root}/silver", table, fmt=fmt, database=database)
    gold_models(spark, f"{new_root}/silver", f"{new_root}/gold", fmt, database).collect()
    reports = []
    for name, folder in LAKE_TABLES.items():
        old, new = read_table(spark, f"{root}/{folder}", old_fmt), read_table(spark, f"{new_root}/{folder}", fmt)
        inexact = [c for c in new.columns if c == "avg_rating"]
        rows = differing_rows(old, new, inexact)
        reports.append(rows.select(F.lit(name).alias("table_name"), F.lit(fmt.lower()).alias("table_format"), "row_count", "n_differing"))
    for name, folder in LAKE_TABLES.items():
        rebind_table(spark, _in_database(name, database), f"{root}/{folder}", f"{new_root}/{folder}", fmt)
    return reduce(DataFrame.unionByName, reports)


def convert_legacy(
    spark: SparkSession,
    ratings_path: str | None,
    movies_path: str | None,
    outdir: str,
    start_year: int | None = None,
    end_year: int | None = None,
) -> None:
    """Legacy ``::`` Latin-1 files to UTF-8 CSV folders with a header.

    Ratings may be cut to a UTC year range (both years needed). Values are
    written unquoted unless needed and untrimmed, so every title survives.
    """
    use_utc(spark)
    if ratings_path:
        ratings = filter_years(read_legacy(spark, ratings_path, RATINGS_SCHEMA), start_year, end_year)
        write_csv(ratings, f"{outdir}/ratings")
    if movies_path:
        write_csv(read_legacy(spark, movies_path, MOVIES_SCHEMA), f"{outdir}/movies")


# --------------------------------------------------- runs over a table folder


def silver_from_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Silver ratings and movies of one full load of the raw tables."""
    use_utc(spark)
    now = dt.datetime.now(dt.timezone.utc)
    ratings = silver_frame(add_ingest_metadata(read_source_table(spark, tables_dir, "raw_ratings"), now), "ratings")
    movies = silver_frame(add_ingest_metadata(read_source_table(spark, tables_dir, "raw_movies"), now), "movies")
    return ratings, movies


def run_avg_rating_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ratings")
    return _written(spark, avg_rating_per_genre(*silver_from_tables(spark, tables_dir)), f"{root}/gold/genre", GENRE_TABLE)


def run_top_movies_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ratings")
    top = top_movies_per_decade(*silver_from_tables(spark, tables_dir))
    return _written(spark, top, f"{root}/gold/top", TOP_MOVIES_TABLE)


def run_rating_distribution_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ratings")
    dist = rating_distribution_per_user(silver_from_tables(spark, tables_dir)[0])
    return _written(spark, dist, f"{root}/gold/distribution", DISTRIBUTION_TABLE)


def run_approx_distinct_raters_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters_per_genre(*silver_from_tables(spark, tables_dir))


def run_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genres(silver_from_tables(spark, tables_dir)[1])


def run_movie_decade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_decade_stats(silver_from_tables(spark, tables_dir)[0])


def run_unknown_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_movie_ratings(*silver_from_tables(spark, tables_dir))


def run_genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_report(run_avg_rating_per_genre(spark, tables_dir))


def run_decade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decade_report(run_top_movies_per_decade(spark, tables_dir))


def run_ratings_in_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return filter_years(read_source_table(spark, tables_dir, "raw_ratings"), 2000, 2005)
