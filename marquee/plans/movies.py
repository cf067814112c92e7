"""Movie-rating analytics: audience profiles, leaderboards, cohort favourites and
per-user or per-movie summaries over the ``ratings`` fact table and its ``users``,
``movies`` and ``occupations`` dimensions.

Plan shape shared by the jobs:

* the fact table is filtered and pruned before any join, so predicates such as
  ``movie_id = 1193`` reach the Parquet scan;
* cohorts are joined as de-duplicated ``(user_id, attribute)`` sets, so a user listed
  twice never doubles a rating, and all requested cohorts are handled in one pass;
* aggregates are built-in, so Spark combines map-side before the shuffle; the hot
  movie (about a tenth of all rows) shrinks to one partial row per task;
* titles and occupation names are attached after ranking, from fixed-size
  dimensions, which Spark broadcasts when their size in bytes allows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import strip_control
from marquee.functions.decode import split_fields
from marquee.operators.aggregates import sorted_values_list
from marquee.operators.joins import lookup_join, semi_join
from marquee.operators.ranking import sort_rows, top_k, top_k_per_group
from marquee.sources.tables import load

# The movie the profile and audience jobs look at unless told otherwise.
DEFAULT_MOVIE_ID = 1193

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _profiles(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Distinct (user_id, gender, age, occupation) for users with a known occupation."""
    versions = users.select("user_id", "gender", "age", "occupation_id").distinct()
    return (versions.join(occupations.select("occupation_id", "occupation"), "occupation_id")
                    .select("user_id", "gender", "age", "occupation"))


# Names of the age codes in user profiles.
AGE_BANDS = {1: "Under 18", 18: "18-24", 25: "25-34", 35: "35-44", 45: "45-49", 50: "50-55", 56: "56+"}
AUDIENCE = ["gender", "age_band", "occupation"]


def audience_cube(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Rating counts and means by gender, age band and occupation, with every subtotal.

    Null in one of the three columns means all its values; missing or unlisted ones read
    'unknown'. A user listed with several profiles counts once in each row that any of them
    matches. Ratings are added up per user first, so only one row per user is joined.
    """
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"), F.sum("rating").alias("total"))
    bands = F.create_map(*[F.lit(x) for pair in AGE_BANDS.items() for x in pair])
    profiles = users.join(occupations.select("occupation_id", "occupation"), "occupation_id", "left").select(
        "user_id", F.nullif(strip_control("gender"), F.lit("")).alias("gender"),
        F.try_element_at(bands, F.col("age")).alias("age_band"), "occupation")
    named = per_user.join(profiles, "user_id", "left").withColumns(
        {c: F.coalesce(c, F.lit("unknown")) for c in AUDIENCE})
    cells = F.array(*[F.struct(*[(F.col(c) if kept else F.lit(None).cast("string")).alias(c)
                                 for c, kept in zip(AUDIENCE, choice)])
                      for choice in product([True, False], repeat=len(AUDIENCE))])
    sums = ["n", "n_rated", "total"]
    once = named.select("user_id", *sums, F.inline(cells)).distinct()
    return once.groupBy(*AUDIENCE).agg(
        F.sum("n").alias("n_ratings"),
        F.try_divide(F.sum("total"), F.sum("n_rated")).alias("avg_rating"))


def movie_viewers(ratings: DataFrame, users: DataFrame, occupations: DataFrame,
                  movie_id: int) -> DataFrame:
    """Every rating of one movie, with the rater's gender, age band and occupation name.

    Unknown users and occupations drop out; a user listed with two different profiles
    gives one row per profile.
    """
    rated = ratings.where(F.col("movie_id") == movie_id).select("user_id", "movie_id")
    return (rated.join(_profiles(users, occupations), "user_id")
                 .select("user_id", "movie_id", "gender", "age", "occupation"))


def rating_profiles(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """All ratings joined to rater gender, age band and occupation name."""
    return (ratings.select(*RATING_COLUMNS)
                   .join(_profiles(users, occupations), "user_id")
                   .select(*RATING_COLUMNS, "gender", "age", "occupation"))


def best_rated_movies(ratings: DataFrame, k: int = 1) -> DataFrame:
    """Movies with the highest mean rating (no minimum vote count); ties by movie_id."""
    means = (ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
                    .where(F.col("avg_rating").isNotNull()))
    return top_k(means, [("avg_rating", "desc"), ("movie_id", "asc")], k)


def most_watched_movies(ratings: DataFrame, k: int = 1) -> DataFrame:
    """Movies with the most rating rows (not distinct users); ties by movie_id."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return top_k(counts, [("n_ratings", "desc"), ("movie_id", "asc")], k)


def top_movies_by_age(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                      ages: Sequence[int] = (18, 25), k: int = 10) -> DataFrame:
    """Each age band's most-rated movies, with titles (null for unknown movies).

    All bands are computed in one pass: a rating joins the de-duplicated
    (user_id, age) pairs of the requested bands.
    """
    cohorts = users.where(F.col("age").isin(list(ages))).select("user_id", "age").distinct()
    counts = (ratings.select("user_id", "movie_id").join(cohorts, "user_id")
                     .groupBy("age", "movie_id").agg(F.count(F.lit(1)).alias("n_ratings")))
    ranked = top_k_per_group(counts, ["age"], [("n_ratings", "desc"), ("movie_id", "asc")], k)
    return (lookup_join(ranked, movies, "movie_id", "title")
            .select("age", F.col("rank").cast("int").alias("rank"), "movie_id", "title",
                    "n_ratings"))


def top_movies_by_gender(ratings: DataFrame, users: DataFrame,
                         genders: Sequence[str] = ("M", "F"), k: int = 10) -> DataFrame:
    """Each gender's movies with the highest mean rating; gender matched exactly."""
    cohorts = (users.where(F.col("gender").isin(list(genders)))
                    .select("user_id", "gender").distinct())
    means = (ratings.select("user_id", "movie_id", "rating").join(cohorts, "user_id")
                    .groupBy("gender", "movie_id").agg(F.avg("rating").alias("avg_rating"))
                    .where(F.col("avg_rating").isNotNull()))
    ranked = top_k_per_group(means, ["gender"], [("avg_rating", "desc"), ("movie_id", "asc")], k)
    return ranked.select("gender", F.col("rank").cast("int").alias("rank"), "movie_id",
                         "avg_rating")


def top_movies_by_occupation(ratings: DataFrame, users: DataFrame, occupations: DataFrame,
                             k: int = 10) -> DataFrame:
    """Each known occupation's most-rated movies, with the occupation name."""
    names = occupations.select("occupation_id", "occupation")
    cohorts = (users.select("user_id", "occupation_id").distinct()
                    .join(names.select("occupation_id"), "occupation_id", "left_semi"))
    counts = (ratings.select("user_id", "movie_id").join(cohorts, "user_id")
                     .groupBy("occupation_id", "movie_id")
                     .agg(F.count(F.lit(1)).alias("n_ratings")))
    ranked = top_k_per_group(counts, ["occupation_id"],
                             [("n_ratings", "desc"), ("movie_id", "asc")], k)
    return (ranked.join(names, "occupation_id")
                  .select("occupation_id", "occupation", F.col("rank").cast("int").alias("rank"),
                          "movie_id", "n_ratings"))


def _clean_audiences(users: DataFrame) -> DataFrame:
    """Distinct (user_id, gender, age) with gender stripped of surrounding controls/spaces."""
    return (users.select("user_id", strip_control("gender").alias("gender"), "age")
                 .distinct())


def top_movies_by_gender_age(ratings: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Each (gender, age band) audience's most-rated movies."""
    audiences = (_clean_audiences(users)
                 .where(F.col("gender").isNotNull() & F.col("age").isNotNull()))
    counts = (ratings.select("user_id", "movie_id").join(audiences, "user_id")
                     .groupBy("gender", "age", "movie_id")
                     .agg(F.count(F.lit(1)).alias("n_ratings")))
    ranked = top_k_per_group(counts, ["gender", "age"],
                             [("n_ratings", "desc"), ("movie_id", "asc")], k)
    return ranked.select("gender", "age", F.col("rank").cast("int").alias("rank"), "movie_id",
                         "n_ratings")


def movie_audience(ratings: DataFrame, users: DataFrame, movie_id: int) -> DataFrame:
    """A movie's rating rows per (gender, age band) of its known raters."""
    rated = ratings.where(F.col("movie_id") == movie_id).select("user_id")
    return (rated.join(_clean_audiences(users), "user_id")
                 .groupBy("gender", "age").agg(F.count(F.lit(1)).alias("cnt")))


def latest_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The newest ratings, then the highest; ties by user_id, movie_id."""
    complete = ratings.where(F.col("ts").isNotNull() & F.col("rating").isNotNull())
    return top_k(complete.select(*RATING_COLUMNS),
                 [("ts", "desc"), ("rating", "desc"), ("user_id", "asc"), ("movie_id", "asc")], k)


def ratings_by_recency(ratings: DataFrame) -> DataFrame:
    """All ratings, newest first, then highest first (nulls last in both)."""
    return sort_rows(ratings.select(*RATING_COLUMNS),
                     [("ts", "desc"), ("rating", "desc"), ("user_id", "asc"), ("movie_id", "asc")])


def titled_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its movie title; a movie listed twice takes its greatest title."""
    return (lookup_join(ratings.select(*RATING_COLUMNS), movies, "movie_id", "title")
            .select(*RATING_COLUMNS, "title"))


def cohort_ratings(ratings: DataFrame, users: DataFrame, age: int = 18) -> DataFrame:
    """Ratings made by users of one age band, each rating kept once."""
    members = users.where(F.col("age") == age).select("user_id")
    return semi_join(ratings.select(*RATING_COLUMNS), members, ["user_id"])


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: rows, rated rows, distinct raters, mean rating and title."""
    summary = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))
    return (lookup_join(summary, movies, "movie_id", "title")
            .select("movie_id", "title", "n_rows", "n_rated", "n_users", "avg_rating"))


def user_rating_lists(ratings: DataFrame) -> DataFrame:
    """Per user, every non-null rating value they gave, sorted ascending."""
    lists = sorted_values_list(ratings, ["user_id"], "rating", "ratings")
    return lists.select("user_id", "ratings", F.size("ratings").alias("n"))


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def rating_distribution_per_movie(ratings: DataFrame) -> DataFrame:
    """Rows per (movie, star value); a null rating is its own value."""
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("cnt"))


def latest_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Each user's most recent complete rating (ties: higher rating, then lower movie_id).

    A ``max`` over a struct is an ordinary partial aggregate, so a very active user
    is reduced map-side instead of being sorted in one task.
    """
    complete = ratings.where(F.col("ts").isNotNull() & F.col("rating").isNotNull())
    best = F.max(F.struct("ts", "rating", (-F.col("movie_id")).alias("neg_movie")))
    return (complete.groupBy("user_id").agg(best.alias("b"))
                    .select("user_id", (-F.col("b.neg_movie")).alias("movie_id"),
                            F.col("b.rating").alias("rating"), F.col("b.ts").alias("ts")))


def normalized_users(users: DataFrame) -> DataFrame:
    """Users with gender and zip stripped of surrounding spaces; identical rows merged."""
    return (users.select("user_id", strip_control("gender").alias("gender"), "age",
                         "occupation_id", strip_control("zip").alias("zip"))
                 .distinct())


def scaled_even_ratings(ratings: DataFrame, factor: int = 5) -> DataFrame:
    """Ratings with an even star value, and that value times ``factor``."""
    return (ratings.where(F.col("rating") % 2 == 0)
                   .select("user_id", "movie_id", "rating",
                           (F.col("rating") * F.lit(factor).cast("int")).alias("scaled")))


def approx_movie_audience_size(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct raters per movie from HyperLogLog sketches.

    Each task keeps one fixed-size sketch per movie (2^``lg_config_k`` buckets, about
    0.8% relative standard error at the default, exact for small audiences) and only
    sketches are shuffled, so memory and shuffle volume do not grow with the number of
    raters. The sketches are mergeable, so daily sketches can be unioned later.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("est_users"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs from the '|'-separated genre lists of every
    listing of a movie; a movie without genres has no pair."""
    return (movies.where(F.col("genres").isNotNull())
            .select("movie_id", F.explode(split_fields("genres", "|")).alias("genre"))
            .distinct())


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rating rows, rated rows, distinct raters and mean rating of its movies.

    A rating counts once for each genre of its movie. The genre pairs come from the
    fixed-size catalog.
    """
    genres = movie_genres(movies)
    return (ratings.select("user_id", "movie_id", "rating").join(genres, "movie_id")
            .groupBy("genre").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count("rating").alias("n_rated"),
                F.count_distinct("user_id").alias("n_users"),
                F.avg("rating").alias("avg_rating")))


def genre_leaderboard(ratings: DataFrame, movies: DataFrame, k: int = 5,
                      min_ratings: int = 20) -> DataFrame:
    """Per genre, the k movies with the highest mean rating among movies with at least
    ``min_ratings`` non-null ratings; ties by movie_id.

    Means are computed once per movie (a partial aggregate, so the hot movie is
    combined map-side) and only then joined to the small catalog of genre pairs.
    """
    genres = movie_genres(movies)
    means = (ratings.groupBy("movie_id")
             .agg(F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating"))
             .where(F.col("n_rated") >= min_ratings))
    ranked = top_k_per_group(means.join(genres, "movie_id"), ["genre"],
                             [("avg_rating", "desc"), ("movie_id", "asc")], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id",
                         "avg_rating", "n_rated")


# ---------------------------------------------------------------------------------------
# Runners over a folder of input tables.


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load(spark, tables_dir, name)


def run_movie_viewers(spark: SparkSession, tables_dir: str,
                      movie_id: int = DEFAULT_MOVIE_ID) -> DataFrame:
    return movie_viewers(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"),
                         _t(spark, tables_dir, "occupations"), movie_id)


def run_audience_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience_cube(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"),
                         _t(spark, tables_dir, "occupations"))


def run_rating_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_profiles(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"),
                           _t(spark, tables_dir, "occupations"))


def run_best_rated_movies(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return best_rated_movies(_t(spark, tables_dir, "ratings"), k)


def run_most_watched_movies(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    return most_watched_movies(_t(spark, tables_dir, "ratings"), k)


def run_top_movies_by_age(spark: SparkSession, tables_dir: str,
                          ages: Sequence[int] = (18, 25), k: int = 10) -> DataFrame:
    return top_movies_by_age(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"),
                             _t(spark, tables_dir, "movies"), ages, k)


def run_top_movies_by_gender(spark: SparkSession, tables_dir: str,
                             genders: Sequence[str] = ("M", "F"), k: int = 10) -> DataFrame:
    return top_movies_by_gender(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"),
                                genders, k)


def run_top_movies_by_occupation(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_movies_by_occupation(_t(spark, tables_dir, "ratings"),
                                    _t(spark, tables_dir, "users"),
                                    _t(spark, tables_dir, "occupations"), k)


def run_top_movies_by_gender_age(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return top_movies_by_gender_age(_t(spark, tables_dir, "ratings"),
                                    _t(spark, tables_dir, "users"), k)


def run_movie_audience(spark: SparkSession, tables_dir: str,
                       movie_id: int = DEFAULT_MOVIE_ID) -> DataFrame:
    return movie_audience(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"),
                          movie_id)


def run_latest_ratings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return latest_ratings(_t(spark, tables_dir, "ratings"), k)


def run_ratings_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_by_recency(_t(spark, tables_dir, "ratings"))


def run_titled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titled_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_cohort_ratings(spark: SparkSession, tables_dir: str, age: int = 18) -> DataFrame:
    return cohort_ratings(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "users"), age)


def run_movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_summary(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_user_rating_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_lists(_t(spark, tables_dir, "ratings"))


def run_user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_activity(_t(spark, tables_dir, "ratings"))


def run_rating_distribution_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_distribution_per_movie(_t(spark, tables_dir, "ratings"))


def run_latest_rating_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_rating_per_user(_t(spark, tables_dir, "ratings"))


def run_normalized_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_users(_t(spark, tables_dir, "users"))


def run_scaled_even_ratings(spark: SparkSession, tables_dir: str, factor: int = 5) -> DataFrame:
    return scaled_even_ratings(_t(spark, tables_dir, "ratings"), factor)


def run_genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_summary(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_genre_leaderboard(spark: SparkSession, tables_dir: str, k: int = 5,
                          min_ratings: int = 20) -> DataFrame:
    return genre_leaderboard(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"),
                             k, min_ratings)


def run_approx_movie_audience_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_movie_audience_size(_t(spark, tables_dir, "ratings"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views named
# after the input tables, with the jobs' default parameters.

STRIP = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

MOVIE_VIEWERS_SQL = """
SELECT r.user_id, r.movie_id, u.gender, u.age, o.occupation
FROM ratings r
JOIN (SELECT DISTINCT user_id, gender, age, occupation_id FROM users) u ON r.user_id = u.user_id
JOIN occupations o ON u.occupation_id = o.occupation_id
WHERE r.movie_id = 1193
"""

RATING_PROFILES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, u.gender, u.age, o.occupation
FROM ratings r
JOIN (SELECT DISTINCT user_id, gender, age, occupation_id FROM users) u ON r.user_id = u.user_id
JOIN occupations o ON u.occupation_id = o.occupation_id
"""

BEST_RATED_MOVIES_SQL = """
SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
HAVING avg(rating) IS NOT NULL ORDER BY avg_rating DESC, movie_id LIMIT 1
"""

MOST_WATCHED_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id
ORDER BY n_ratings DESC, movie_id LIMIT 1
"""

TOP_MOVIES_BY_AGE_SQL = """
WITH c AS (SELECT DISTINCT user_id, age FROM users WHERE age IN (18, 25)),
n AS (SELECT c.age, r.movie_id, count(*) AS n_ratings FROM ratings r JOIN c USING (user_id)
      GROUP BY c.age, r.movie_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY age ORDER BY n_ratings DESC, movie_id)
      AS INT) AS rank FROM n)
SELECT k.age, k.rank, k.movie_id, t.title, k.n_ratings FROM k
LEFT JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t USING (movie_id)
WHERE k.rank <= 10
"""

TOP_MOVIES_BY_GENDER_SQL = """
WITH c AS (SELECT DISTINCT user_id, gender FROM users WHERE gender IN ('M', 'F')),
m AS (SELECT c.gender, r.movie_id, avg(r.rating) AS avg_rating FROM ratings r JOIN c USING (user_id)
      GROUP BY c.gender, r.movie_id HAVING avg(r.rating) IS NOT NULL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender ORDER BY avg_rating DESC, movie_id)
      AS INT) AS rank FROM m)
SELECT gender, rank, movie_id, avg_rating FROM k WHERE rank <= 10
"""

TOP_MOVIES_BY_OCCUPATION_SQL = """
WITH c AS (SELECT DISTINCT u.user_id, u.occupation_id FROM users u
           WHERE u.occupation_id IN (SELECT occupation_id FROM occupations)),
n AS (SELECT c.occupation_id, r.movie_id, count(*) AS n_ratings FROM ratings r JOIN c USING (user_id)
      GROUP BY c.occupation_id, r.movie_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY occupation_id
      ORDER BY n_ratings DESC, movie_id) AS INT) AS rank FROM n)
SELECT k.occupation_id, o.occupation, k.rank, k.movie_id, k.n_ratings
FROM k JOIN occupations o USING (occupation_id) WHERE k.rank <= 10
"""

TOP_MOVIES_BY_GENDER_AGE_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {STRIP.format(c='gender')} AS gender, age FROM users),
n AS (SELECT a.gender, a.age, r.movie_id, count(*) AS n_ratings FROM ratings r JOIN a USING (user_id)
      WHERE a.gender IS NOT NULL AND a.age IS NOT NULL GROUP BY a.gender, a.age, r.movie_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender, age
      ORDER BY n_ratings DESC, movie_id) AS INT) AS rank FROM n)
SELECT gender, age, rank, movie_id, n_ratings FROM k WHERE rank <= 5
"""

MOVIE_AUDIENCE_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {STRIP.format(c='gender')} AS gender, age FROM users)
SELECT a.gender, a.age, count(*) AS cnt FROM ratings r JOIN a USING (user_id)
WHERE r.movie_id = 1193 GROUP BY a.gender, a.age
"""

LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL
ORDER BY ts DESC, rating DESC, user_id, movie_id LIMIT 10
"""

RATINGS_BY_RECENCY_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
ORDER BY ts DESC NULLS LAST, rating DESC NULLS LAST, user_id, movie_id
"""

TITLED_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, t.title FROM ratings r
LEFT JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t USING (movie_id)
"""

COHORT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
WHERE user_id IN (SELECT user_id FROM users WHERE age = 18)
"""

MOVIE_RATING_SUMMARY_SQL = """
SELECT r.movie_id, t.title, count(*) AS n_rows, count(r.rating) AS n_rated,
       count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS avg_rating
FROM ratings r
LEFT JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t USING (movie_id)
GROUP BY r.movie_id, t.title
"""

USER_RATING_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

USER_RATING_LISTS_SQL = """
SELECT user_id,
       coalesce(list_sort(list(rating) FILTER (WHERE rating IS NOT NULL)), []::INT[]) AS ratings,
       CAST(count(rating) AS INT) AS n
FROM ratings GROUP BY user_id
"""

RATING_DISTRIBUTION_PER_MOVIE_SQL = """
SELECT movie_id, rating, count(*) AS cnt FROM ratings GROUP BY movie_id, rating
"""

LATEST_RATING_PER_USER_SQL = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, rating DESC, movie_id) AS k
  FROM ratings WHERE ts IS NOT NULL AND rating IS NOT NULL) WHERE k = 1
"""

NORMALIZED_USERS_SQL = f"""
SELECT DISTINCT user_id, {STRIP.format(c='gender')} AS gender, age, occupation_id,
       {STRIP.format(c='zip')} AS zip
FROM users
"""

SCALED_EVEN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, CAST(rating * 5 AS INT) AS scaled FROM ratings
WHERE rating % 2 = 0
"""

GENRE_RATING_SUMMARY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, count(*) AS n_rows, count(r.rating) AS n_rated,
       count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS avg_rating
FROM ratings r JOIN g USING (movie_id) GROUP BY g.genre
"""

GENRE_LEADERBOARD_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
           FROM movies WHERE genres IS NOT NULL),
m AS (SELECT movie_id, count(rating) AS n_rated, avg(rating) AS avg_rating FROM ratings
      GROUP BY movie_id HAVING count(rating) >= 20),
k AS (SELECT g.genre, m.*, CAST(row_number() OVER (PARTITION BY g.genre
      ORDER BY m.avg_rating DESC, m.movie_id) AS INT) AS rank FROM m JOIN g USING (movie_id))
SELECT genre, rank, movie_id, avg_rating, n_rated FROM k WHERE rank <= 5
"""

AUDIENCE_CUBE_SQL = f"""
WITH profiles AS (
  SELECT DISTINCT user_id, coalesce(nullif({STRIP.format(c="gender")}, ''), 'unknown') AS gender,
         CASE age WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
                  WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+' ELSE 'unknown' END AS age_band,
         coalesce(occupation, 'unknown') AS occupation
  FROM users LEFT JOIN occupations USING (occupation_id)),
raters AS (
  SELECT r.user_id, coalesce(gender, 'unknown') AS gender, coalesce(age_band, 'unknown') AS age_band,
         coalesce(occupation, 'unknown') AS occupation
  FROM (SELECT DISTINCT user_id FROM ratings) r LEFT JOIN profiles p ON r.user_id = p.user_id),
cells AS (SELECT user_id, gender, age_band, occupation FROM raters
          GROUP BY user_id, CUBE (gender, age_band, occupation))
SELECT gender, age_band, occupation, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM cells JOIN ratings USING (user_id) GROUP BY gender, age_band, occupation
"""
