import pytest

from tests.oracle import assert_same_rows, duckdb_rows, tables_dir
from tidewater.plans import ratings, ratings_sql

CASES = [
    (ratings.run_movie_genres, ratings_sql.MOVIE_GENRES_EXPECTED_SQL, False),
    (ratings.run_avg_rating_per_genre, ratings_sql.AVG_RATING_PER_GENRE_EXPECTED_SQL, False),
    (ratings.run_movie_decade_stats, ratings_sql.MOVIE_DECADE_STATS_EXPECTED_SQL, False),
    (ratings.run_top_movies_per_decade, ratings_sql.TOP_MOVIES_PER_DECADE_EXPECTED_SQL, False),
    (ratings.run_decade_report, ratings_sql.DECADE_REPORT_EXPECTED_SQL, True),
    (ratings.run_genre_report, ratings_sql.GENRE_REPORT_EXPECTED_SQL, True),
    (ratings.run_rating_distribution_per_user, ratings_sql.RATING_DISTRIBUTION_PER_USER_EXPECTED_SQL, False),
    (ratings.run_unknown_movie_ratings, ratings_sql.UNKNOWN_MOVIE_RATINGS_EXPECTED_SQL, False),
    (ratings.run_ratings_in_year_range, ratings_sql.RATINGS_IN_YEAR_RANGE_EXPECTED_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_ratings_against_expected_sql(spark, data_root, sf, run, sql, ordered):
    folder = tables_dir(data_root, sf)
    assert_same_rows(run(spark, folder), sql, folder, ordered=ordered)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_raters_estimate_is_close(spark, data_root, sf):
    folder = tables_dir(data_root, sf)
    est = {r.genre: r.n_users_est for r in ratings.run_approx_distinct_raters_per_genre(spark, folder).collect()}
    _, exact = duckdb_rows(ratings_sql.DISTINCT_RATERS_PER_GENRE_SQL, folder)
    exact = dict(exact)
    assert set(est) == set(exact)
    close = [g for g in exact if (exact[g] == 0 and est[g] == 0) or abs(est[g] - exact[g]) <= 0.05 * exact[g]]
    assert len(close) >= 0.95 * len(exact)


def test_genres_edge_cases(spark):
    # made-up rows: a two-genre movie rated 4 and NULL, and an unlisted movie
    movies = ratings.standardize_movies(
        ratings.add_ingest_metadata(
            spark.createDataFrame([("1", " T ", "Drama | War|"), (" 2", "U", None)], ratings.MOVIES_SCHEMA)
        )
    )
    rated = spark.createDataFrame([(1, 1, 4.0, 0), (2, 1, None, 0), (3, 9, 5.0, 0)], ratings.RATINGS_SCHEMA)
    silver = ratings.standardize_ratings(ratings.add_ingest_metadata(rated))
    got = {r.genre: (r.n_ratings, r.avg_rating) for r in ratings.avg_rating_per_genre(silver, movies).collect()}
    assert got == {"Drama ": (2, 4.0), " War": (2, 4.0), "": (2, 4.0)}
    assert [r.movieId for r in ratings.unknown_movie_ratings(silver, movies).collect()] == [9]


def test_threshold_and_ties(spark):
    # made-up ratings: movies 3 and 2 with 50 equal ratings, movie 1 with 49
    rows = [(u, m, 4.0, 1_000_000_000) for m, n in ((1, 49), (2, 50), (3, 50)) for u in range(n)]
    silver = ratings.standardize_ratings(ratings.add_ingest_metadata(spark.createDataFrame(rows, ratings.RATINGS_SCHEMA)))
    movies = ratings.standardize_movies(
        ratings.add_ingest_metadata(spark.createDataFrame([("2", "B", "x"), ("3", "C", "y")], ratings.MOVIES_SCHEMA))
    )
    top = ratings.top_movies_per_decade(silver, movies).orderBy("rank").collect()
    assert [(r.decade, r.rank, r.movieId) for r in top] == [(2000, 1, 2), (2000, 2, 3)]


def test_year_filter_needs_both_bounds(spark):
    epochs = [946684799, 946684800, 1136073599, 1136073600]
    df = spark.createDataFrame([(1, 1, 1.0, e) for e in epochs], ratings.RATINGS_SCHEMA)
    assert sorted(r.timestamp for r in ratings.filter_years(df, 2000, 2005).collect()) == epochs[1:3]
    assert ratings.filter_years(df, 2000, None).count() == 4


def test_unknown_run_mode_writes_nothing(spark, tmp_path):
    with pytest.raises(ValueError):
        ratings.bronze_ingest(spark, str(tmp_path), str(tmp_path / "bronze"), "ratings", run_mode="delta")
    assert not (tmp_path / "bronze").exists()
