"""Streaming person records: screening against a blacklist, with every record's outcome
and processing time, and plain processing-time stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.columns import processing_time
from marquee.functions.decode import people_line_columns
from marquee.plans.records import blocked_names
from marquee.streaming.batches import per_batch, read_batches, run_available, run_live

SCREENED_SCHEMA = ("arrival_ts TIMESTAMP, line STRING, name STRING, sex STRING, age INT, "
                   "outcome STRING, proc_ms BIGINT")
STAMPED_SCHEMA = "arrival_ts TIMESTAMP, line STRING, proc_ms BIGINT"


def screen_people(people_lines: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Every line with its parsed fields, ``outcome`` and processing time.

    The outcome is 'malformed', 'blocked' (the exact name has a blacklist listing with
    ``blocked`` true) or 'passed'.
    """
    blocked = blocked_names(blacklist).withColumn("listed", F.lit(True))
    outcome = F.when(~F.col("valid"), "malformed").when(F.col("listed"), "blocked").otherwise("passed")
    return (people_lines.select("arrival_ts", "line", *people_line_columns("line"))
            .join(blocked, "name", "left")
            .select("arrival_ts", "line", "name", "sex", "age", outcome.alias("outcome"),
                    processing_time().alias("proc_ms")))


def _screening(people_stream: DataFrame, blacklist: DataFrame, out_path: str) -> DataStreamWriter:
    return people_stream.writeStream.foreachBatch(
        per_batch(out_path, lambda batch: screen_people(batch, blacklist)))


def run_people_screen(spark: SparkSession, people_stream: DataFrame, blacklist: DataFrame,
                      out_path: str, checkpoint: str) -> StreamingQuery:
    """Screen all available lines, then stop."""
    return run_available(_screening(people_stream, blacklist, out_path), checkpoint)


def start_people_screen(spark: SparkSession, people_stream: DataFrame, blacklist: DataFrame,
                        out_path: str, checkpoint: str, interval: str = "2 seconds") -> StreamingQuery:
    """Screen a live feed at a fixed interval until the returned query is stopped."""
    return run_live(_screening(people_stream, blacklist, out_path), checkpoint, interval)


def run_processing_stamp(spark: SparkSession, people_stream: DataFrame, out_path: str,
                         checkpoint: str) -> StreamingQuery:
    """Append each record with the wall-clock milliseconds of its micro-batch."""
    stamp = per_batch(out_path, lambda b: b.select("arrival_ts", "line",
                                                   processing_time().alias("proc_ms")))
    return run_available(people_stream.writeStream.foreachBatch(stamp), checkpoint)


def screened_people(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, SCREENED_SCHEMA)


def passing_people(spark: SparkSession, out_path: str) -> DataFrame:
    return (screened_people(spark, out_path).where(F.col("outcome") == "passed")
            .select("arrival_ts", "name", "sex", "age"))


def quarantined_lines(spark: SparkSession, out_path: str) -> DataFrame:
    return screened_people(spark, out_path).where(F.col("outcome") == "malformed").select("arrival_ts", "line")


def stamped_lines(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, STAMPED_SCHEMA)
