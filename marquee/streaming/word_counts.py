"""Streaming word counts: per arrival interval, per watched file, per topic, over
unions of subscriptions, and resumable across restarts.

Trending words compare each window with the one before it, so their counts are kept in the
stream's state until both windows are closed.

All other counts never carry over between intervals: each micro-batch is counted on its own
(``foreachBatch``) and grouped by the arrival interval its lines fall in, so no state
is kept across batches. A streaming ``groupBy().count()`` would instead accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.operators.ranking import top_k_per_group
from marquee.plans.words import tokens
from marquee.streaming.batches import per_batch, read_batches, run_available, run_live

INTERVAL_COUNTS_SCHEMA = "batch_start TIMESTAMP, word STRING, cnt BIGINT"
FILE_COUNTS_SCHEMA = "file_minute TIMESTAMP, word STRING, cnt BIGINT"
WORD_COUNTS_SCHEMA = "word STRING, cnt BIGINT"
TRENDS_SCHEMA = "window_start TIMESTAMP, rank INT, word STRING, cnt BIGINT, prev_cnt BIGINT"


def interval_word_counts(lines: DataFrame, interval_seconds: int,
                         time_col: str = "arrival_ts") -> DataFrame:
    """Token counts per (arrival interval, token); intervals start on multiples of
    ``interval_seconds`` since the epoch."""
    start = F.window(time_col, f"{interval_seconds} seconds").start.alias("batch_start")
    return (tokens(lines.select(start, "line"), keep=("batch_start",))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("cnt")))


def file_word_counts(files: DataFrame) -> DataFrame:
    """Token counts per landed file, keyed by the minute the file landed."""
    minute = F.date_trunc("minute", F.col("file_time")).alias("file_minute")
    return (tokens(files.select(minute, "line"), keep=("file_minute",))
            .groupBy("file_minute", "word").agg(F.count(F.lit(1)).alias("cnt")))


def plain_word_counts(lines: DataFrame) -> DataFrame:
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def union_streams(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two streams with the same columns, keeping duplicates."""
    return first.unionByName(second)


def count_interval_batches(spark: SparkSession, lines_stream: DataFrame, out_path: str,
                           checkpoint: str, interval_seconds: int) -> StreamingQuery:
    """Drain ``lines_stream``, writing each micro-batch's per-interval counts once."""
    writer = lines_stream.writeStream.foreachBatch(
        per_batch(out_path, lambda b: interval_word_counts(b, interval_seconds)))
    return run_available(writer, checkpoint)


def start_interval_word_count(spark: SparkSession, lines_stream: DataFrame, out_path: str,
                              checkpoint: str, interval_seconds: int = 2) -> StreamingQuery:
    """Start per-interval word counts on a live stream (for example ``socket_lines``),
    triggering one micro-batch every ``interval_seconds``."""
    writer = lines_stream.writeStream.foreachBatch(
        per_batch(out_path, lambda b: interval_word_counts(b, interval_seconds)))
    return run_live(writer, checkpoint, f"{interval_seconds} seconds")


def count_file_batches(spark: SparkSession, files_stream: DataFrame, out_path: str,
                       checkpoint: str) -> StreamingQuery:
    writer = files_stream.writeStream.foreachBatch(per_batch(out_path, file_word_counts))
    return run_available(writer, checkpoint)


def count_plain_batches(spark: SparkSession, lines_stream: DataFrame, out_path: str,
                        checkpoint: str) -> StreamingQuery:
    writer = lines_stream.writeStream.foreachBatch(per_batch(out_path, plain_word_counts))
    return run_available(writer, checkpoint)


def rising_words(lines_stream: DataFrame, minutes: int = 5, late: str = "1 minute") -> DataFrame:
    """Words used more often in a window of ``minutes`` than in the one before, once it is closed.

    Both windows are the halves of one window twice as long, which slides by ``minutes``. Lines
    that arrive up to ``late`` after a newer one are still counted.
    """
    timed = tokens(lines_stream.withWatermark("arrival_ts", late), keep=("arrival_ts",))
    in_window = timed.withColumn("window", F.window("arrival_ts", f"{2 * minutes} minutes", f"{minutes} minutes"))
    later = F.col("arrival_ts") >= F.col("window.end") - F.expr(f"INTERVAL {minutes} MINUTES")
    counts = in_window.withColumn("later", later).groupBy("window", "word").agg(
        F.count_if("later").alias("cnt"), F.count_if(~F.col("later")).alias("prev_cnt"))
    return counts.where("cnt > prev_cnt").select(
        (F.col("window.end") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_start"), "word", "cnt", "prev_cnt")


def _ranked_trends(rising: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(rising.withColumn("rise", F.col("cnt") - F.col("prev_cnt")), ["window_start"],
                             [("rise", "desc"), ("word", "asc")], k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "cnt", "prev_cnt")


def _trends_writer(lines_stream: DataFrame, out_path: str, k: int) -> DataStreamWriter:
    # Append mode hands over all words of a window in the batch that closes it.
    return rising_words(lines_stream).writeStream.outputMode("append").foreachBatch(
        per_batch(out_path, lambda rising: _ranked_trends(rising, k)))


def run_trending_words(lines_stream: DataFrame, out_path: str, checkpoint: str, k: int = 10) -> StreamingQuery:
    """Process all available lines; write the ``k`` fastest rising words of each closed window once."""
    return run_available(_trends_writer(lines_stream, out_path, k), checkpoint)


def start_trending_words(lines_stream: DataFrame, out_path: str, checkpoint: str, k: int = 10,
                         interval: str = "10 seconds") -> StreamingQuery:
    """Keep ``run_trending_words`` going on a live stream."""
    return run_live(_trends_writer(lines_stream, out_path, k), checkpoint, interval)


def trending_words(spark: SparkSession, out_path: str) -> DataFrame:
    """The lists written under ``out_path``."""
    return read_batches(spark, out_path, TRENDS_SCHEMA)


def _summed(batches: DataFrame, *key: str) -> DataFrame:
    """One row per key: an interval whose lines came in several micro-batches is added up."""
    return batches.groupBy(*key).agg(F.sum("cnt").cast("bigint").alias("cnt"))


def interval_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return _summed(read_batches(spark, out_path, INTERVAL_COUNTS_SCHEMA), "batch_start", "word")


def file_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return _summed(read_batches(spark, out_path, FILE_COUNTS_SCHEMA), "file_minute", "word")


def total_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Sum the per-batch counts written under ``out_path`` into one count per token."""
    return _summed(read_batches(spark, out_path, WORD_COUNTS_SCHEMA), "word")
