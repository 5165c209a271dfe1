"""Silver ratings in tasks of bounded size."""

import datetime as dt

from tidewater.plans import ratings
from tidewater.session import new_work_dir
from tidewater.sources import tables, write_table


def test_silver_ratings_are_deduplicated_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ratings, "RATINGS_PER_TASK", 100)
    rows = [(i % 50, i % 97 or None, 3.5, i) for i in range(1000)] + [(None, None, None, None)] * 30
    raw = spark.createDataFrame(rows, ratings.RATINGS_SCHEMA)
    root = new_work_dir(spark, "layers")
    for day in (2, 1):
        loaded = ratings.add_ingest_metadata(raw, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))
        loaded.write.mode("append").parquet(f"{root}/bronze/ratings")
    bronze = spark.read.parquet(f"{root}/bronze/ratings")

    both = ratings.unique_ratings(bronze)
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange") :]
    assert both.rdd.getNumPartitions() == 21 and both.count() == 2 * 1001

    once = ratings.unique_ratings(bronze, ignore_ingest=True)
    assert once.count() == 1001
    assert {(r._ingest_ts.day, r._ingest_date.day) for r in once.select("_ingest_ts", "_ingest_date").distinct().collect()} == {(1, 1)}
    assert "SortAggregate" not in once._jdf.queryExecution().executedPlan().toString()


def test_silver_ratings_read_large_files_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ratings, "RATINGS_READ_BYTES", 100_000)
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 100_000)
    monkeypatch.setattr(ratings, "register_table", lambda *_: None)
    root = new_work_dir(spark, "layers")
    rows = spark.range(0, 100_000, 1, 1).selectExpr("int(id)", "int(hash(id))", "3.5D", "hash(id, 1) * 1L").toDF("userId", "movieId", "rating", "timestamp")
    write_table(ratings.add_ingest_metadata(rows), f"{root}/bronze/ratings")
    parts = []

    def write(silver, path, fmt):
        parts.append(spark.read.parquet(f"{root}/bronze/ratings").rdd.glom().map(len).collect())
        write_table(silver, path, fmt=fmt)

    monkeypatch.setattr(ratings, "write_table", write)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    path = ratings.silver_transform(spark, f"{root}/bronze", f"{root}/silver", "ratings")
    assert sum(parts[0]) == 100_000 and max(parts[0]) < 30_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    assert spark.read.parquet(path).count() == 100_000
