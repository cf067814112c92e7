"""Site access-log reports: the warehouse load with daily row counts, daily activity
per action, and how many visitors return. Dates and actions are grouped exactly as stored, so malformed,
empty and null values stay visible as their own groups; only the report on returning visitors needs real dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import unique_name, work_path
from marquee.sources.catalog import create_database, create_table, load_table, save_table
from marquee.sources.tables import SCHEMAS, load

DEFAULT_DATABASE = "access_warehouse"


def daily_access_counts(spark: SparkSession, access_log: DataFrame, database: str,
                        counts_table: str, database_location: str | None = None) -> DataFrame:
    """Load the log into ``<database>.access_log`` (replacing its contents), count rows
    per stored date, and save the counts as the new table ``<database>.<counts_table>``."""
    create_database(spark, database, database_location)
    log_table = f"{database}.access_log"
    create_table(spark, log_table, SCHEMAS["access_log"])
    load_table(access_log, log_table)
    counts = (spark.table(log_table).groupBy("log_date")
              .agg(F.count(F.lit(1)).alias("cnt")))
    save_table(counts, f"{database}.{counts_table}")
    return spark.table(f"{database}.{counts_table}")


def daily_action_counts(access_log: DataFrame) -> DataFrame:
    return access_log.groupBy("log_date", "action").agg(F.count(F.lit(1)).alias("cnt"))


def visitor_retention(access_log: DataFrame) -> DataFrame:
    """Per first-visit day, how many of its visitors were active again n days later.

    Day 0 holds the whole group. Rows without a user or a real date written YYYY-MM-DD are
    left out. Days are made distinct per user before users are followed over time.
    """
    day = F.when(F.col("log_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("log_date").try_cast("date"))
    days = (access_log.where(F.col("user_id") != "").select("user_id", day.alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    first = F.min("day").over(Window.partitionBy("user_id")).alias("first_date")
    active = (days.select("day", first)
              .groupBy("first_date", F.date_diff("day", "first_date").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("n_users")))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("n_users"))).over(Window.partitionBy("first_date"))
    return active.withColumn("share", F.col("n_users") / everyone)


def save_visitor_retention(spark: SparkSession, access_log: DataFrame, database: str, table: str,
                           database_location: str | None = None) -> DataFrame:
    """Save the report as the new table ``<database>.<table>`` and read it back by name.

    With a persistent catalog (see ``build_session``) later sessions find it there.
    """
    create_database(spark, database, database_location)
    save_table(visitor_retention(access_log), f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def run_visitor_retention(spark: SparkSession, tables_dir: str,
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    location = None if spark.catalog.databaseExists(database) else work_path(spark, database)
    return save_visitor_retention(spark, load(spark, tables_dir, "access_log"), database,
                                  unique_name("visitor_retention"), location)


def run_daily_access_counts(spark: SparkSession, tables_dir: str,
                            database: str = DEFAULT_DATABASE) -> DataFrame:
    location = None if spark.catalog.databaseExists(database) else work_path(spark, database)
    return daily_access_counts(spark, load(spark, tables_dir, "access_log"), database,
                               unique_name("daily_access_counts"), location)


def run_daily_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_action_counts(load(spark, tables_dir, "access_log"))


DAILY_ACCESS_COUNTS_SQL = "SELECT log_date, count(*) AS cnt FROM access_log GROUP BY log_date"

DAILY_ACTION_COUNTS_SQL = """
SELECT log_date, action, count(*) AS cnt FROM access_log GROUP BY log_date, action
"""

VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, TRY_CAST(log_date AS DATE) AS day FROM access_log
              WHERE user_id <> '' AND regexp_full_match(log_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND TRY_CAST(log_date AS DATE) IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_date FROM days GROUP BY user_id),
sizes AS (SELECT first_date, count(*) AS size FROM firsts GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INT) AS days_later, count(*) AS n_users,
       count(*) / any_value(size) AS share
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_date) GROUP BY ALL
"""
