from __future__ import annotations

import pytest
from pyspark.sql import Row

from marquee.plans import movies as M
from tests.oracle import assert_same_rows, duck, rows_of

CASES = [
    (M.run_movie_viewers, M.MOVIE_VIEWERS_SQL, False),
    (M.run_rating_profiles, M.RATING_PROFILES_SQL, False),
    (M.run_best_rated_movies, M.BEST_RATED_MOVIES_SQL, True),
    (M.run_most_watched_movies, M.MOST_WATCHED_MOVIES_SQL, True),
    (M.run_top_movies_by_age, M.TOP_MOVIES_BY_AGE_SQL, False),
    (M.run_top_movies_by_gender, M.TOP_MOVIES_BY_GENDER_SQL, False),
    (M.run_top_movies_by_occupation, M.TOP_MOVIES_BY_OCCUPATION_SQL, False),
    (M.run_top_movies_by_gender_age, M.TOP_MOVIES_BY_GENDER_AGE_SQL, False),
    (M.run_movie_audience, M.MOVIE_AUDIENCE_SQL, False),
    (M.run_latest_ratings, M.LATEST_RATINGS_SQL, True),
    (M.run_ratings_by_recency, M.RATINGS_BY_RECENCY_SQL, True),
    (M.run_titled_ratings, M.TITLED_RATINGS_SQL, False),
    (M.run_cohort_ratings, M.COHORT_RATINGS_SQL, False),
    (M.run_movie_rating_summary, M.MOVIE_RATING_SUMMARY_SQL, False),
    (M.run_audience_cube, M.AUDIENCE_CUBE_SQL, False),
    (M.run_user_rating_activity, M.USER_RATING_ACTIVITY_SQL, False),
    (M.run_user_rating_lists, M.USER_RATING_LISTS_SQL, False),
    (M.run_rating_distribution_per_movie, M.RATING_DISTRIBUTION_PER_MOVIE_SQL, False),
    (M.run_latest_rating_per_user, M.LATEST_RATING_PER_USER_SQL, False),
    (M.run_normalized_users, M.NORMALIZED_USERS_SQL, False),
    (M.run_scaled_even_ratings, M.SCALED_EVEN_RATINGS_SQL, False),
    (M.run_genre_rating_summary, M.GENRE_RATING_SUMMARY_SQL, False),
    (M.run_genre_leaderboard, M.GENRE_LEADERBOARD_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql, ordered=ordered)


def test_user_listed_twice_counts_once(spark):
    ratings = spark.createDataFrame([(1, 10, 5, 100), (1, 10, 5, 100), (2, 10, 3, 101)],
                                    "user_id bigint, movie_id bigint, rating int, ts bigint")
    users = spark.createDataFrame([(1, "M", 18, 3, "z"), (1, "M", 18, 3, "z"),
                                   (2, "F", 35, 18, "y")],
                                  "user_id bigint, gender string, age int, occupation_id bigint, zip string")
    movies = spark.createDataFrame([(10, "b"), (10, "a")], "movie_id bigint, title string")
    out = M.top_movies_by_age(ratings, users, movies, ages=(18,), k=10).collect()
    assert out == [Row(age=18, rank=1, movie_id=10, title="b", n_ratings=2)]


def test_unknown_movie_keeps_null_title(spark):
    ratings = spark.createDataFrame([(1, 99, 5, 100)], "user_id bigint, movie_id bigint, rating int, ts bigint")
    movies = spark.createDataFrame([(10, "a")], "movie_id bigint, title string")
    assert M.titled_ratings(ratings, movies).collect()[0].title is None


def test_latest_ratings_order(spark):
    ratings = spark.createDataFrame([(1, 1, 3, 10), (1, 2, 5, 10), (1, 3, 1, 11)],
                                    "user_id bigint, movie_id bigint, rating int, ts bigint")
    got = [(r.ts, r.rating) for r in M.latest_ratings(ratings, 10).collect()]
    assert got == [(11, 1), (10, 5), (10, 3)]


def test_top_k_is_prefix_of_larger_k(spark, sf001):
    small = rows_of(M.run_top_movies_by_gender(spark, sf001, k=3))
    large = rows_of(M.run_top_movies_by_gender(spark, sf001, k=4))
    assert set(small) <= set(large)


def test_approx_audience_within_five_percent(spark, sf001):
    est = {r.movie_id: r.est_users for r in M.run_approx_movie_audience_size(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for movie, n in exact.items():
        assert abs(est[movie] - n) <= 0.05 * n
