"""Expected-result SQL (DuckDB dialect) for the ratings models.

Silver tables of one load are the raw tables standardized and made
distinct (the ingest columns are constant within one load).
"""

SILVER_RATINGS_SQL = """
SELECT DISTINCT userId, movieId, rating, to_timestamp(timestamp) AS rating_ts FROM raw_ratings
"""

SILVER_MOVIES_SQL = r"""
SELECT DISTINCT
  CASE WHEN regexp_full_match(trim(movieId, E' \t\n\r\f\x0B'), '[+-]?[0-9]+')
       THEN try_cast(trim(movieId, E' \t\n\r\f\x0B') AS INTEGER) END AS movieId,
  trim(title, ' ') AS title,
  trim(genres, ' ') AS genres,
  string_split(trim(genres, ' '), '|') AS genres_arr
FROM raw_movies
"""

MOVIE_GENRES_EXPECTED_SQL = f"""
WITH m AS ({SILVER_MOVIES_SQL})
SELECT movieId, title, CAST(g.i - 1 AS INTEGER) AS position, genres_arr[g.i] AS genre
FROM m, LATERAL (SELECT unnest(generate_series(1, len(genres_arr))) AS i) g
WHERE genres_arr IS NOT NULL
UNION ALL
SELECT movieId, title, NULL, NULL FROM m WHERE genres_arr IS NULL
"""

AVG_RATING_PER_GENRE_EXPECTED_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), m AS ({SILVER_MOVIES_SQL}),
g AS (SELECT movieId, unnest(coalesce(genres_arr, [NULL])) AS genre FROM m)
SELECT g.genre, COUNT(*) AS n_ratings, AVG(r.rating) AS avg_rating
FROM r JOIN g ON r.movieId = g.movieId
GROUP BY g.genre
"""

MOVIE_DECADE_STATS_EXPECTED_SQL = f"""
SELECT movieId, CAST(floor(year(rating_ts) / 10) * 10 AS INTEGER) AS decade,
       COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM ({SILVER_RATINGS_SQL})
GROUP BY ALL
"""

TOP_MOVIES_PER_DECADE_EXPECTED_SQL = f"""
WITH s AS ({MOVIE_DECADE_STATS_EXPECTED_SQL}), m AS ({SILVER_MOVIES_SQL}),
t AS (SELECT s.decade, s.movieId, m.title, s.avg_rating, s.n_ratings
      FROM s LEFT JOIN m ON s.movieId = m.movieId WHERE s.n_ratings >= 50),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade
             ORDER BY avg_rating DESC NULLS LAST, movieId ASC NULLS LAST, title ASC NULLS FIRST) AS INTEGER) AS rank
           FROM t)
SELECT decade, rank, movieId, title, avg_rating, n_ratings FROM ranked WHERE rank <= 10
"""

DECADE_REPORT_EXPECTED_SQL = f"""
SELECT * FROM ({TOP_MOVIES_PER_DECADE_EXPECTED_SQL}) ORDER BY decade ASC NULLS LAST, rank ASC
"""

GENRE_REPORT_EXPECTED_SQL = f"""
WITH g AS (SELECT genre, n_ratings, round(avg_rating, 3) AS avg_rating FROM ({AVG_RATING_PER_GENRE_EXPECTED_SQL}))
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, n_ratings DESC, genre ASC NULLS LAST) AS INTEGER)
         AS position, genre, n_ratings, avg_rating
FROM g QUALIFY position <= 50
"""

RATING_DISTRIBUTION_PER_USER_EXPECTED_SQL = f"""
WITH c AS (SELECT userId, rating, COUNT(*) AS n_ratings FROM ({SILVER_RATINGS_SQL}) GROUP BY ALL)
SELECT userId, rating, n_ratings, n_ratings / SUM(n_ratings) OVER (PARTITION BY userId) AS share FROM c
"""

UNKNOWN_MOVIE_RATINGS_EXPECTED_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), m AS ({SILVER_MOVIES_SQL})
SELECT movieId, COUNT(*) AS n_ratings, MIN(rating_ts) AS first_rating_ts, MAX(rating_ts) AS last_rating_ts
FROM r WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.movieId = r.movieId)
GROUP BY movieId
"""

RATINGS_IN_YEAR_RANGE_EXPECTED_SQL = """
SELECT * FROM raw_ratings WHERE timestamp >= 946684800 AND timestamp < 1136073600
"""

# Exact distinct raters per genre, the figure the estimate approximates.
DISTINCT_RATERS_PER_GENRE_SQL = f"""
WITH r AS ({SILVER_RATINGS_SQL}), m AS ({SILVER_MOVIES_SQL}),
g AS (SELECT movieId, unnest(coalesce(genres_arr, [NULL])) AS genre FROM m)
SELECT g.genre, COUNT(DISTINCT r.userId) AS n_users
FROM r JOIN g ON r.movieId = g.movieId
GROUP BY g.genre
"""
