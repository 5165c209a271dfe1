import datetime as dt

from tidewater.plans import ratings, ratings_erasure
from tidewater.session import new_work_dir

SINCE = dt.date(2009, 10, 1)


def seconds(*when):
    return int(dt.datetime(*when, tzinfo=dt.timezone.utc).timestamp())


def test_inactive_users_leave_every_file(spark):
    # made-up ratings: user 1 stopped a second too early, 2 rated on the day itself, 3 has no rating time
    rows = [
        (1, 5, 4.0, seconds(2009, 9, 30, 23, 59, 59)), (1, 5, 4.0, seconds(2001, 1, 1)), (1, 6, 2.0, None),
        (2, 5, 3.0, seconds(2009, 10, 1)), (2, 5, 1.0, seconds(2001, 1, 1)), (3, 5, 5.0, None), (None, 5, 2.0, seconds(2001, 1, 1)),
    ]
    root = new_work_dir(spark, "erasure")
    database = root.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database}")
    loaded = ratings.add_ingest_metadata(spark.createDataFrame(rows, ratings.RATINGS_SCHEMA), dt.datetime(2010, 1, 1))
    loaded.write.parquet(f"{root}/bronze/ratings")
    movies = spark.createDataFrame([("5", "Five", "Drama"), ("6", "Six", "War")], ratings.MOVIES_SCHEMA)
    ratings.add_ingest_metadata(movies, dt.datetime(2010, 1, 1)).write.parquet(f"{root}/bronze/movies")
    for table in ratings.TABLES:
        ratings.silver_transform(spark, f"{root}/bronze", f"{root}/silver", table, database=database)
    ratings.gold_models(spark, f"{root}/silver", f"{root}/gold", database=database).collect()

    erase = lambda: {r[0]: tuple(r[1:]) for r in ratings_erasure.erase_inactive_users(spark, root, SINCE, database=database).collect()}
    first = erase()
    assert first == {
        "bronze_ratings": (7, 4), "silver_ratings": (7, 4), ratings.GENRE_TABLE: (7, 4), ratings.TOP_MOVIES_TABLE: (0, 0),
    }
    for layer in ("bronze", "silver"):
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{root}/{layer}/ratings")
        assert sorted(str(r.userId) for r in files.collect()) == ["2", "2", "3", "None"]
        assert {r._ingest_ts for r in files.collect()} == {r._ingest_ts for r in loaded.collect()}
        assert spark.table(f"{database}.{layer}_ratings").count() == 4
    assert erase() == {name: (after, after) for name, (_, after) in first.items()}
