"""Sources and sinks: round trips through fresh folders."""

import datetime as dt
from decimal import Decimal

from tidewater.operators import differing_rows
from tidewater.plans import orders, ratings, sales
from tidewater.sources import  read_legacy, write_csv

HEADER = "sale_id,product_id,sale_ts,qty,amount_src,currency_src\n"


def test_legacy_text_survives_csv(spark, tmp_path):
    # made-up Latin-1 movie lines, one title starting with a quote
    src = tmp_path / "movies.dat"
    src.write_bytes('1::Café: A, B (1999)::Drama\n2::"Q" x::Comedy| War\n3:: padded ::\n'.encode("latin-1"))
    movies = read_legacy(spark, str(src), "movieId string, title string, genres string")
    write_csv(movies, str(tmp_path / "out"))
    back = spark.read.option("header", True).option("escape", '"').csv(str(tmp_path / "out"))
    assert sorted(tuple(r) for r in back.collect()) == [
        ("1", "Café: A, B (1999)", "Drama"),
        ("2", '"Q" x', "Comedy| War"),
        ("3", " padded ", None),
    ]


def test_curate_csv_reads_by_header(spark, tmp_path):
    # made-up export whose columns are not in the declared order
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "o.csv").write_text("Amount,OrderID,CustomerID,OrderDate\n 10.005 ,7,C1,2024-01-31\n")
    out = orders.curate_csv(spark, str(tmp_path / "raw"), str(tmp_path / "cur"), "orders").collect()
    assert [(r.OrderID, r.CustomerID, str(r.Amount)) for r in out] == [(7, "C1", "10.01")]


def test_medallion_reads_legacy_double_colon_files(spark, tmp_path):
    # made-up legacy files: 60 ratings of movie 1 and one of movie 2, plus a movie list
    raw = tmp_path / "raw"
    (raw / "ratings").mkdir(parents=True)
    (raw / "movies").mkdir()
    lines = [f"{u}::1::4.0::1000000000" for u in range(60)] + ["7::2::3.5::1000000000"]
    (raw / "ratings" / "ratings.dat").write_text("\n".join(lines) + "\n", encoding="latin-1")
    (raw / "movies" / "movies.dat").write_bytes('1::"Café" (1999)::Drama|War\n2::Other::Comedy\n'.encode("latin-1"))
    top = ratings.medallion_job(
        spark, str(raw), str(tmp_path / "lake"), ratings_delimiter="::", movies_delimiter="::"
    ).collect()
    assert [(r.decade, r.rank, r.movieId, r.title, r.n_ratings) for r in top] == [(2000, 1, 1, '"Café" (1999)', 60)]
    genres = {r.genre: r.n_ratings for r in spark.read.parquet(str(tmp_path / "lake" / "gold" / "avg_rating_per_genre")).collect()}
    assert genres == {"Drama": 60, "War": 60, "Comedy": 1}


def test_lake_moves_to_another_format(spark, tmp_path):
    # made-up ratings and movies, with a repeated row and missing values
    rows = [(1, 10, 4.0, 978300760), (1, 10, 4.0, 978300760), (2, 10, None, 978300761), (2, 11, 3.5, 978300762)]
    write_csv(spark.createDataFrame(rows, ratings.RATINGS_SCHEMA), f"{tmp_path}/raw/ratings")
    films = [("10", "Boat (1999)", "Drama|Comedy"), ("11", None, None)]
    write_csv(spark.createDataFrame(films, ratings.MOVIES_SCHEMA), f"{tmp_path}/raw/movies")
    ratings.medallion_job(spark, f"{tmp_path}/raw", f"{tmp_path}/old", database="moving_lake")
    report = ratings.move_lake_format(spark, f"{tmp_path}/old", f"{tmp_path}/new", "orc", database="moving_lake").collect()
    assert {r.table_name for r in report} == set(ratings.LAKE_TABLES)
    assert {(r.table_format, r.n_differing) for r in report} == {("orc", 0)}
    assert {r.table_name: r.row_count for r in report}["silver_ratings"] == 3
    for name, folder in ratings.LAKE_TABLES.items():
        files = spark.table(f"moving_lake.{name}").inputFiles()
        assert files and all(f"/new/{folder}/" in f and f.endswith(".orc") for f in files)


def test_differing_rows_count_repeats_and_compare_averages(spark):
    ddl = "name string, avg_rating double"
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 3.0), (None, None)], ddl)
    new = spark.createDataFrame([("a", 1.0 + 1e-12), ("b", 3.1), (None, None), ("c", 2.0)], ddl)
    assert differing_rows(old, new, ["avg_rating"]).first() == (4, 4)  # one a, both b, c
    assert differing_rows(old, new).first() == (4, 6)
    assert differing_rows(old, old).first() == (4, 0)


def test_landing_folder_job_runs_new_files_once(spark, tmp_path):
    # made-up landing: sale 1 is corrected in a file that arrives later
    folder = tmp_path / "landing" / "2025-10-07"
    folder.mkdir(parents=True)
    payloads = spark.createDataFrame([], "proc_date date, payload string, fetched_at timestamp")
    history = spark.createDataFrame([(5, 1, dt.datetime(2025, 10, 1), 1, Decimal("1.00"), "USD", None)], sales.FACT_DDL)
    lake = sales.SalesLake(f"{tmp_path}/lake")
    run = lambda: sales.landing_folder_job(spark, lake.root, f"{tmp_path}/landing", payloads, history=history)
    exported = lambda: {r.sale_id: str(r.amount_src) for r in run().collect()}
    (folder / "a.csv").write_text(HEADER + "1,7,2025-10-07 10:00:00,1,5.00,USD\n2,7,2025-10-07 11:00:00,1,3.00,USD\n")
    (folder / "zero.csv").write_text("")
    assert exported() == {1: "5.00", 2: "3.00"}
    before = sorted(sales.read_export(spark, lake).inputFiles())
    assert exported() == {1: "5.00", 2: "3.00"} and sorted(sales.read_export(spark, lake).inputFiles()) == before
    (folder / "b.csv").write_text(HEADER + "1,7,2025-10-07 10:00:00,1,9.00,USD\n")
    assert exported() == {1: "9.00", 2: "3.00"}
    assert [r.reason for r in spark.read.parquet(lake.errors).collect()] == ["empty_file"]


def test_equal_tables_are_compared_without_a_shuffle_of_their_rows(spark):
    old = spark.range(50_000).selectExpr("CAST(id AS INT) AS a", "IF(id % 7 = 0, NULL, id / 3) AS b", "CAST(id % 5 AS STRING) AS c")
    new = old.orderBy("c")
    same = differing_rows(old, new)
    assert same.first() == (50_000, 0)
    assert "Range" not in same._jdf.queryExecution().optimizedPlan().toString()
    swapped = new.selectExpr("a", "IF(a = 8, NULL, b) AS b", "c").unionByName(old.where("a = 3"))
    assert differing_rows(old, swapped).first() == (50_001, 3)
