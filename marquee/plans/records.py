"""Record-keeping jobs over small business tables: product leaderboards, student
exports, class totals and score rankings, the ratings text round trip, validated and
observed writes, and person-record parsing with blacklist reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.decode import fail_on_invalid, people_line_columns
from marquee.operators.aggregates import observe_totals
from marquee.operators.ranking import sort_rows, top_k_per_group
from marquee.session import unique_name, work_path
from marquee.sinks.files import (flagged_folder, write_delimited_text, write_flagged, write_json,
                                 write_parquet)
from marquee.sources.catalog import create_database, register_folder, save_table
from marquee.sources.tables import SCHEMAS, load
from marquee.sources.text import read_delimited, read_json

STUDENT_SCHEMA = "id INT, name STRING, age INT"


def top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """Top rows by revenue within each category (rows are not summed per product)."""
    ranked = top_k_per_group(sales, ["pcategory"], [("revenue", "desc"), ("pname", "asc")], k)
    return ranked.select("pcategory", F.col("rank").cast("int").alias("rank"), "pname", "revenue")


def adult_students(spark: SparkSession, json_path: str, table: str,
                   older_than: int = 18) -> DataFrame:
    """Read students from JSON lines (schema inferred), keep ``age > older_than`` with
    SQL over a registered view, and save the result as the new managed table ``table``."""
    view = unique_name("students")
    read_json(spark, json_path).createOrReplaceTempView(view)
    adults = spark.sql(f"SELECT id, name, age FROM {view} WHERE age > :limit",
                       args={"limit": older_than})
    save_table(adults, table)
    return spark.table(table)


def export_students(spark: SparkSession, students: DataFrame, json_path: str,
                    parquet_path: str) -> DataFrame:
    """Write students to a JSON-lines folder and a Parquet folder; return the Parquet
    folder read back with the declared schema."""
    rows = students.select("id", "name", "age")
    write_json(rows, json_path)
    write_parquet(rows, parquet_path)
    return spark.read.schema(STUDENT_SCHEMA).parquet(parquet_path)


def read_students_json(spark: SparkSession, json_path: str) -> DataFrame:
    return read_json(spark, json_path, STUDENT_SCHEMA)


def class_totals(scores: DataFrame) -> DataFrame:
    return scores.groupBy("class_name").agg(F.sum("score").cast("bigint").alias("total"))


def score_ranking(roster: DataFrame, scores: DataFrame) -> DataFrame:
    """Names with their scores by id, highest score first, then by name."""
    joined = roster.join(scores, "id").select("name", "score")
    return sort_rows(joined, [("score", "desc"), ("name", "asc")])


# ---------------------------------------------------------------------------------------
# Ratings: text round trip, validated write, observed write.

RATINGS_DDL = SCHEMAS["ratings"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def ratings_text_roundtrip(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Write ratings as ``user_id::movie_id::rating::ts`` lines (null as an empty field)
    and read the folder back with the declared schema."""
    write_delimited_text(ratings, path, "::", RATING_COLUMNS)
    return read_delimited(spark, path, "::", RATINGS_DDL)


def validate_ratings(spark: SparkSession, ratings: DataFrame, path: str, database: str) -> DataFrame:
    """Split ratings in one pass into two new tables and return the valid rows.

    ``<database>.ratings`` holds rows with a rating and a time, ``<database>.ratings_quarantine``
    the others with a ``reason``: 'null_rating' or 'null_ts'. Their files lie under ``path``.
    """
    reason = F.when(F.col("rating").isNull(), "null_rating").when(F.col("ts").isNull(), "null_ts")
    create_database(spark, database, f"{path}/database")
    write_flagged(ratings.select(*RATING_COLUMNS, reason.alias("reason"), reason.isNull().alias("valid")),
                  f"{path}/rows", "valid")
    for table, schema, valid in (("ratings", RATINGS_DDL, True),
                                 ("ratings_quarantine", f"{RATINGS_DDL}, reason STRING", False)):
        register_folder(spark, f"{database}.{table}", schema, flagged_folder(f"{path}/rows", "valid", valid))
    return spark.table(f"{database}.ratings")


def observed_rating_total(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Write ratings unchanged to ``path`` and report the rating total and row count
    observed during that same write, without a second read."""
    observed, metrics = observe_totals(ratings, "rating_totals",
                                       total=F.sum("rating").cast("bigint"),
                                       n=F.count(F.lit(1)))
    write_parquet(observed, path)
    values = metrics.get
    return spark.createDataFrame([(values["total"], values["n"])], "total bigint, n bigint")


# ---------------------------------------------------------------------------------------
# Person records and the blacklist.


def parse_people_lines(people_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Lenient ``name,sex,age`` parsing with a ``valid`` flag; ``strict`` fails instead."""
    parsed = people_lines.select("arrival_ts", *people_line_columns("line"))
    if strict:
        parsed = parsed.where(fail_on_invalid("valid", "malformed person line"))
    return parsed


def well_formed_people(people_lines: DataFrame) -> DataFrame:
    return parse_people_lines(people_lines).where("valid").drop("valid")


def blocked_names(blacklist: DataFrame) -> DataFrame:
    """Names with at least one listing flagged blocked."""
    return blacklist.where(F.col("blocked")).select("name").distinct()


def blocked_people_counts(people_lines: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per blocked name, how many well-formed records the blacklist removes."""
    names = blocked_names(blacklist)
    return (well_formed_people(people_lines).join(names, "name")
            .groupBy("name").agg(F.count(F.lit(1)).alias("n_dropped")))


# ---------------------------------------------------------------------------------------
# Runners over a folder of input tables.


def run_ratings_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_text_roundtrip(spark, load(spark, tables_dir, "ratings"),
                                  work_path(spark, "ratings_text"))


def run_validate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_ratings(spark, load(spark, tables_dir, "ratings"), work_path(spark, "rating_checks"),
                            unique_name("rating_checks"))


def run_observed_rating_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observed_rating_total(spark, load(spark, tables_dir, "ratings"),
                                 work_path(spark, "ratings_copy"))


def run_parse_people_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_people_lines(load(spark, tables_dir, "people_lines"))


def run_blocked_people_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocked_people_counts(load(spark, tables_dir, "people_lines"),
                                 load(spark, tables_dir, "blacklist"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), default parameters.

RATINGS_TEXT_ROUNDTRIP_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings"

VALIDATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
"""

OBSERVED_RATING_TOTAL_SQL = "SELECT CAST(sum(rating) AS BIGINT) AS total, count(*) AS n FROM ratings"

PEOPLE_SQL = r"""
SELECT arrival_ts, f[1] AS name, f[2] AS sex,
       CASE WHEN regexp_matches(f[3], '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(f[3], ' ') AS INT) END AS age,
       len(f) AS n_fields
FROM (SELECT *, string_split(line, ',') AS f FROM people_lines)
"""

PARSE_PEOPLE_LINES_SQL = f"""
SELECT CAST(arrival_ts AS TIMESTAMP) AS arrival_ts, name, sex, age,
       coalesce(n_fields >= 3 AND age IS NOT NULL, false) AS valid
FROM ({PEOPLE_SQL})
"""

BLOCKED_PEOPLE_COUNTS_SQL = f"""
SELECT name, count(*) AS n_dropped FROM ({PEOPLE_SQL})
WHERE n_fields >= 3 AND age IS NOT NULL
  AND name IN (SELECT name FROM blacklist WHERE blocked)
GROUP BY name
"""
