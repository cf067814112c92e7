"""Live report of the film that viewers start after another one.

Distinct event times of one (user, movie) less than ``PAUSE_MS`` apart form one viewing. The
stream keeps the first and last time per (user, movie, ten minutes), whose events always belong
to one viewing, so a very active user adds one row per film and ten minutes. The watermark closes these pieces in order of time.
Each micro-batch joins the newly closed pieces to the viewings still open after the batch
before it, and reports a viewing once neither its end nor its successor can change.

The open viewings are written to a folder per batch. A batch repeated after a failure starts
from the same ones and replaces its own output, so no viewing is lost or reported twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.decode import decode_play_messages
from marquee.sources.views import read_if_present
from marquee.streaming.batches import batch_folder, read_batches, run_available, run_live, write_batch

PAUSE_MS = 600_000
LATE_MS = 4 * 3600 * 1000
VIEWING = ["user_id", "movie_id", "start_ms", "end_ms"]
VIEWING_SCHEMA = "user_id BIGINT, movie_id BIGINT, start_ms BIGINT, end_ms BIGINT"
SWITCHES_SCHEMA = f"{VIEWING_SCHEMA}, next_movie_id BIGINT, next_start_ms BIGINT"


def _in_time() -> Column:
    """Whether an event happened at most ``LATE_MS`` before its arrival, and not after it."""
    earliest = F.ceil(F.unix_micros("arrival_ts") / 1000) - LATE_MS
    return F.col("valid") & F.col("ts_ms").between(earliest, F.unix_millis("arrival_ts"))


def viewing_pieces(messages: DataFrame) -> DataFrame:
    """First and last event time per (user, movie, ten minutes), each emitted once when complete.

    A message without a value is a heartbeat. It counts as an event of no user at its arrival,
    so that viewings are also reported while nobody watches.
    """
    heartbeat = F.col("value").isNull() & F.col("arrival_ts").isNotNull()
    ts_ms = F.when(heartbeat, F.unix_millis("arrival_ts")).when(_in_time(), F.col("ts_ms"))
    events = (decode_play_messages(messages, ["arrival_ts", "value"])
              .select("user_id", "movie_id", ts_ms.alias("ts_ms")).where("ts_ms IS NOT NULL")
              .withColumn("event_time", F.timestamp_millis("ts_ms"))
              .withWatermark("event_time", f"{LATE_MS} milliseconds"))
    return (events.groupBy(F.window("event_time", f"{PAUSE_MS} milliseconds"), "user_id", "movie_id")
            .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms")).select(*VIEWING))


def joined_viewings(pieces: DataFrame) -> DataFrame:
    """Join pieces of one (user, movie) that follow each other by less than ``PAUSE_MS``."""
    along = Window.partitionBy("user_id", "movie_id").orderBy("start_ms")
    apart = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(along) >= PAUSE_MS, F.lit(True))
    return (pieces.withColumn("apart", apart.cast("int")).withColumn("viewing", F.sum("apart").over(along))
            .groupBy("user_id", "movie_id", "viewing")
            .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")).select(*VIEWING))


def with_next_movie(viewings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the other film that the user starts first within ``PAUSE_MS`` after each viewing.

    Both sides meet in spans of ``PAUSE_MS``, so a user's viewings are only compared with those near them.
    """
    span = F.floor(F.col("end_ms") / PAUSE_MS)
    ended = viewings.withColumn("span", F.explode(F.array(span, span + 1))).alias("v")
    started = candidates.withColumn("span", F.floor(F.col("start_ms") / PAUSE_MS)).alias("c")
    follows = ((F.col("v.user_id") == F.col("c.user_id")) & (F.col("v.span") == F.col("c.span"))
               & (F.col("v.movie_id") != F.col("c.movie_id"))
               & (F.col("c.start_ms") - F.col("v.end_ms")).between(0, PAUSE_MS))
    successor = F.when(F.col("c.start_ms").isNotNull(), F.struct("c.start_ms", "c.movie_id"))
    return (ended.join(started, follows, "left").groupBy(*(F.col(f"v.{name}") for name in VIEWING))
            .agg(F.min(successor).alias("next"))
            .select(*VIEWING, F.col("next.movie_id").alias("next_movie_id"), F.col("next.start_ms").alias("next_start_ms")))


def _final(viewings: DataFrame) -> Column:
    """Whether a viewing and its successor are settled, given all viewings known after a batch.

    Pieces close in order of time, so everything before the end of the latest one is known.
    """
    last = viewings.agg(F.max("end_ms")).first()[0]
    if last is None:
        return F.lit(True)
    return F.col("end_ms") + PAUSE_MS < (last // PAUSE_MS + 1) * PAUSE_MS


def _report(pieces: DataFrame, batch_id: int, out_path: str) -> None:
    spark = pieces.sparkSession
    before = read_if_present(spark, batch_folder(f"{out_path}/known", batch_id - 1), VIEWING_SCHEMA)
    still_open = before.where(~_final(before))
    folder = write_batch(joined_viewings(still_open.unionByName(pieces)), f"{out_path}/known", batch_id)
    known = spark.read.schema(VIEWING_SCHEMA).parquet(folder)
    settled = known.where(_final(known) & F.col("user_id").isNotNull())
    write_batch(with_next_movie(settled, known), f"{out_path}/switches", batch_id)


def _switches_writer(messages_stream: DataFrame, out_path: str) -> DataStreamWriter:
    return viewing_pieces(messages_stream).writeStream.outputMode("append").foreachBatch(
        lambda pieces, batch_id: _report(pieces, batch_id, out_path))


def run_movie_switches(messages_stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Process all available messages; report each settled viewing once under ``out_path``."""
    return run_available(_switches_writer(messages_stream, out_path), checkpoint)


def start_movie_switches(messages_stream: DataFrame, out_path: str, checkpoint: str,
                         interval: str = "1 minute") -> StreamingQuery:
    """Keep ``run_movie_switches`` going on a live stream."""
    return run_live(_switches_writer(messages_stream, out_path), checkpoint, interval)


def movie_switches(spark: SparkSession, out_path: str) -> DataFrame:
    """The viewings reported under ``out_path``."""
    return read_batches(spark, f"{out_path}/switches", SWITCHES_SCHEMA)
