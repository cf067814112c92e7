"""How long phones stay at each cell station, from daily summaries that serve any period.

Each (station, day) keeps its number of visits and a quantile sketch of their lengths, a few
kilobytes however many visits there are. Sketches of several days merge into one, so reports
on any range of days read the saved summaries and never the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.stations import VISITS_SQL, station_visits
from marquee.session import unique_name, work_path
from marquee.sources.catalog import create_database, save_table
from marquee.sources.tables import load

SHARES = (0.5, 0.75, 0.95)
# Larger sketches are more exact: at this size ranks are off by about 0.2 %.
SKETCH_SIZE = 1600


def _lengths(log: DataFrame) -> DataFrame:
    """Length in seconds of every visit, on the day (UTC) it began."""
    return station_visits(log).select("station", F.to_date(F.timestamp_seconds("entered")).alias("day"),
                                      (F.col("left") - F.col("entered")).alias("seconds"))


def daily_stay_summaries(log: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per station and day the number of visits and a mergeable sketch of their lengths."""
    return _lengths(log).groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("n_visits"), F.kll_sketch_agg_bigint("seconds", sketch_size).alias("lengths"))


def stay_percentiles(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Stay lengths that 50, 75 and 95 % of visits do not exceed, from saved summaries.

    One row per station and day between ``first_day`` and ``last_day`` (both included, open
    when missing), and one per station over all of these days, with a null day.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    overall = summaries.groupBy("station").agg(
        F.sum("n_visits").alias("n_visits"), F.kll_merge_agg_bigint("lengths").alias("lengths"))
    every = summaries.unionByName(overall.withColumn("day", F.lit(None).cast("date")))
    return every.select("station", "day", "n_visits", *(
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(share)).cast("double").alias(f"p{share * 100:.0f}") for share in SHARES))


def stay_percentile_errors(log: DataFrame, percentiles: DataFrame) -> DataFrame:
    """The largest error of each percentile column over all rows, as a share of the row's visits.

    ``percentiles`` must cover all days of the log. The error is how far the wanted share lies
    outside the shares of visits that are shorter than, and no longer than, the estimate.
    """
    lengths = _lengths(log)
    both = lengths.unionByName(lengths.withColumn("day", F.lit(None).cast("date")))
    row = [F.col("l.station") == F.col("p.station"), F.col("l.day").eqNullSafe(F.col("p.day"))]
    joined = both.alias("l").join(percentiles.alias("p"), row)
    counts, errors = [], []
    for share in SHARES:
        name = f"p{share * 100:.0f}"
        counts += [F.avg((F.col("seconds") < F.col(name)).cast("int")).alias(f"{name}_below"),
                   F.avg((F.col("seconds") <= F.col(name)).cast("int")).alias(f"{name}_within")]
        errors.append(F.max(F.greatest(F.col(f"{name}_below") - share, share - F.col(f"{name}_within"), F.lit(0.0))).alias(name))
    return joined.groupBy("p.station", "p.day").agg(*counts).agg(*errors)


def save_stay_reports(log: DataFrame, database: str, location: str) -> DataFrame:
    """Save the daily summaries as ``<database>.stay_summaries`` and the measured errors as
    ``<database>.stay_errors``; return the percentiles of all days.

    ``database`` must be new; its files lie under ``location``.
    """
    spark = log.sparkSession
    create_database(spark, database, location)
    save_table(daily_stay_summaries(log), f"{database}.stay_summaries")
    percentiles = stay_percentiles(spark.table(f"{database}.stay_summaries"))
    save_table(stay_percentile_errors(log, percentiles), f"{database}.stay_errors")
    return percentiles


def run_station_stay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return save_stay_reports(load(spark, tables_dir, "station_log"), unique_name("stays"), work_path(spark, "stays"))


# Reference SQL (DuckDB dialect): the visits and lengths that the estimates are measured against.
STAY_LENGTHS_SQL = f"""
WITH stays AS (SELECT station, CAST(to_timestamp(entered) AS DATE) AS day, gone - entered AS seconds FROM ({VISITS_SQL}))
SELECT station, day, count(*) AS n_visits, list_sort(list(seconds)) AS seconds FROM stays GROUP BY GROUPING SETS ((station, day), (station))
"""
