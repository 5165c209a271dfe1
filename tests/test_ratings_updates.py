"""A lake updated load by load equals one that is rebuilt, and a load moves only its own rows."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import normalized, tables_dir
from tidewater.plans import ratings, ratings_updates
from tidewater.session import new_work_dir

PARTS = ["timestamp < 1000000000", "timestamp >= 1000000000 OR userId % 3 = 0", "timestamp IS NULL OR rating IS NULL OR userId % 2 = 0"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_updates_equal_a_rebuild(spark, data_root, sf):
    folder = tables_dir(data_root, sf)
    raw = spark.read.parquet(os.path.join(folder, "raw_ratings.parquet"))
    root = new_work_dir(spark, "updates")
    database = root.rpartition("/")[2].replace("-", "_")
    _, movies = ratings.silver_from_tables(spark, folder)
    movies.write.parquet(f"{root}/silver/movies")
    rows = lambda df: normalized(map(tuple, df.collect()))
    update = lambda load, name: ratings_updates.update_ratings_lake(spark, load, root, name, database, buckets=4)
    for i, part in enumerate(PARTS):
        update(raw.where(part), f"part {i}")
    genres = update(raw, "all")
    top = spark.table(f"{database}.{ratings.TOP_MOVIES_TABLE}")
    silver = spark.table(f"{database}.silver_ratings")
    once, _ = ratings.silver_from_tables(spark, folder)
    want = rows(once.select(*ratings_updates.RATING)), rows(ratings.avg_rating_per_genre(once, movies)), rows(ratings.top_movies_per_decade(once, movies))
    assert (rows(silver.select(*ratings_updates.RATING)), rows(genres), rows(top)) == want
    first = silver.where("load_id = 'part 0'").count()
    for load, name in ((raw.where(PARTS[0]), "part 0"), (raw.where(PARTS[0]), "sent again")):  # a repeated load changes nothing
        update(load, name)
    assert spark.table(f"{database}.silver_ratings").where("load_id = 'part 0'").count() == first
    assert (rows(spark.table(f"{database}.silver_ratings").select(*ratings_updates.RATING)), rows(spark.table(f"{database}.{ratings.GENRE_TABLE}"))) == want[:2]


def test_only_the_load_is_shuffled(spark, data_root):
    raw = spark.read.parquet(os.path.join(tables_dir(data_root), "raw_ratings.parquet"))
    root = new_work_dir(spark, "updates")
    database = root.rpartition("/")[2].replace("-", "_")
    silver = spark.table(ratings_updates.open_silver(spark, root, database, 4))
    new = ratings_updates.unseen_ratings(ratings.add_ingest_metadata(raw), silver, "next")
    plan = new._jdf.queryExecution().executedPlan().toString()
    held = plan[plan.rindex("+- Sort [rating_key") :]  # the join's second side
    assert "SortMergeJoin" in plan and "Exchange" in plan and "Exchange" not in held and "Bucketed: true" in held
    dealt = ratings_updates.unseen_ratings(ratings.add_ingest_metadata(raw), silver, "next", 4)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    with pytest.raises(ValueError, match="database of its own"):
        ratings_updates.open_silver(spark, f"{root}-other", database, 4)


def test_ratings_that_share_a_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(ratings_updates, "rating_key", lambda: F.lit(1).cast("bigint"))
    rows = [(1, 2, 3.0, 10), (1, None, 3.0, 10), (None, None, None, None)]
    load = lambda part: ratings.add_ingest_metadata(spark.createDataFrame(part, ratings.RATINGS_SCHEMA))
    silver = ratings.standardize_ratings(load(rows[1:])).selectExpr("*", "1L AS rating_key", "'first' AS load_id")
    new = ratings_updates.unseen_ratings(load(rows + rows), silver, "second")
    assert [(r.userId, r.movieId) for r in new.collect()] == [(1, 2)]
