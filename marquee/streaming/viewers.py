"""Live viewer detection on a stream of player messages.

The stream is decoded as in the batch job, redelivered identical events are dropped
(state kept only until the watermark passes them), and events are aggregated per
(sliding event-time window, user) into least time, greatest time and count. In append
mode a window is emitted once, when the watermark (greatest event time seen minus
``late_ms``) passes its end, and is never revised; the filter on the mean gap is
applied to final values only. Update mode would emit a first event's gap of 0 and
could not retract it later.

A message timed more than ``LEAD_MS`` after its arrival (a wrong clock or unit) would push
the watermark past honest events, so it never enters the stream's state. A second query,
``run_early_events``, sets such events aside, unless they are delivered again in time. They are
added to their windows when these close.

Every emitted row is written to the batch's output folder and upserted into a
key-value store under ``<user_id>_<window_end_ms>``; both writes are idempotent, so a
replayed batch changes nothing. When a bounded input is fully drained, windows still
open in the state store are flushed once by ``flush_open_windows``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.functions.decode import decode_play_messages
from marquee.operators.windows import assign_sliding_windows
from marquee.plans.plays import EVENT_KEY, MAX_GAP_MS, SLIDE_MS, WINDOW_MS, viewer_store_entries
from marquee.sinks.kv import KeyValueClient, write_key_values
from marquee.streaming.batches import read_batches, run_available, run_live, write_batch

VIEWERS_SCHEMA = "window_start_ms BIGINT, window_end_ms BIGINT, user_id BIGINT, avg_gap_ms BIGINT"
QUARANTINE_SCHEMA = "queue_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP, value STRING"
EARLY_SCHEMA = "session STRING, movie_id BIGINT, user_id BIGINT, ts_ms BIGINT"
WINDOW_KEY = ["window_start_ms", "window_end_ms", "user_id"]
MEASURES_SCHEMA = "window_start_ms BIGINT, window_end_ms BIGINT, user_id BIGINT, first_ms BIGINT, last_ms BIGINT, n BIGINT"
DEFAULT_LATE_MS = 4 * 3600 * 1000
# How far an event may be timed after its arrival, and the earliest time (year 1) a timestamp holds.
LEAD_MS = 30 * 60 * 1000
EARLIEST_MS = -62_135_596_800_000


def decoded_messages(messages: DataFrame) -> DataFrame:
    return decode_play_messages(messages, ["queue_partition", "msg_offset", "arrival_ts", "value"])


def _timely() -> Column:
    """Whether an event's time can drive the watermark; false without an arrival time."""
    return F.coalesce(F.col("ts_ms").between(EARLIEST_MS, F.unix_millis("arrival_ts") + LEAD_MS), F.lit(False))


def movie_events(messages: DataFrame, movie_id: int, late_ms: int = DEFAULT_LATE_MS) -> DataFrame:
    """Well-formed, de-duplicated play events of one movie with a watermarked event time."""
    return (decoded_messages(messages).where("valid")
            .where((F.col("movie_id") == movie_id) & _timely())
            .select(*EVENT_KEY, F.timestamp_millis("ts_ms").alias("event_time"))
            .withWatermark("event_time", f"{late_ms} milliseconds")
            .dropDuplicates(EVENT_KEY + ["event_time"]))


def _sliding(window_ms: int, slide_ms: int):
    return F.window("event_time", f"{window_ms} milliseconds", f"{slide_ms} milliseconds")


def _window_bounds() -> list[Column]:
    return [F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms")]


def _measures() -> list[Column]:
    return [F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"), F.count(F.lit(1)).alias("n")]


def window_play_times(messages: DataFrame, movie_id: int, window_ms: int = WINDOW_MS,
                      slide_ms: int = SLIDE_MS, late_ms: int = DEFAULT_LATE_MS) -> DataFrame:
    """Streaming per (window, user) sorted play times; append mode emits each closed window."""
    events = movie_events(messages, movie_id, late_ms)
    return (events.groupBy(_sliding(window_ms, slide_ms).alias("window"), "user_id")
            .agg(F.sort_array(F.collect_list("ts_ms")).alias("times"))
            .select(*_window_bounds(), "user_id", "times"))


def window_measures(messages: DataFrame, movie_id: int, window_ms: int = WINDOW_MS,
                    slide_ms: int = SLIDE_MS, late_ms: int = DEFAULT_LATE_MS) -> DataFrame:
    """Streaming aggregate per (window, user): least and greatest ts_ms and event count."""
    events = movie_events(messages, movie_id, late_ms)
    return (events.groupBy(_sliding(window_ms, slide_ms).alias("window"), "user_id")
            .agg(*_measures()).select(*_window_bounds(), "user_id", "first_ms", "last_ms", "n"))


def final_viewers(measures: DataFrame, max_gap_ms: int = MAX_GAP_MS,
                  min_events: int = 1) -> DataFrame:
    """Closed windows' viewers whose truncated mean gap is below ``max_gap_ms`` and who
    have at least ``min_events`` events there."""
    gap = F.expr("(last_ms - first_ms) div n")
    return (measures.where(F.col("n") >= min_events)
            .select("window_start_ms", "window_end_ms", "user_id", gap.alias("avg_gap_ms"))
            .where(F.col("avg_gap_ms") < max_gap_ms))


def _early_measures(spark: SparkSession, early_path: str, window_ms: int, slide_ms: int) -> DataFrame:
    """Measures of the events set aside under ``early_path`` that never came in time."""
    early, timely = (read_batches(spark, f"{early_path}/{part}", EARLY_SCHEMA) for part in ("early", "timely"))
    alone = early.distinct().join(timely, EVENT_KEY, "left_anti")
    return assign_sliding_windows(alone, "ts_ms", window_ms, slide_ms).groupBy(*WINDOW_KEY).agg(*_measures())


def _added_up(measures: DataFrame) -> DataFrame:
    return measures.groupBy(*WINDOW_KEY).agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"))


def _emit_closed(measures: DataFrame, batch_id: int, out_path: str, store: Callable[[], KeyValueClient] | None,
                 max_gap_ms: int, early_path: str | None, window_ms: int, slide_ms: int) -> None:
    """Emit the viewers of closed windows, early events included, and note which of those are settled.

    The closed windows are kept while they are read twice; else the stream's state would be
    updated and saved again for each reading.
    """
    if early_path is None:
        _emit(final_viewers(measures, max_gap_ms), out_path, batch_id, store)
        return
    closed = measures.persist()
    try:
        early = _early_measures(closed.sparkSession, early_path, window_ms, slide_ms).join(
            closed.select(*WINDOW_KEY), WINDOW_KEY, "left_semi")
        folder = write_batch(early, f"{early_path}/settled", batch_id)
        settled = closed.sparkSession.read.schema(MEASURES_SCHEMA).parquet(folder)
        _emit(final_viewers(_added_up(closed.unionByName(settled)), max_gap_ms), out_path, batch_id, store)
    finally:
        closed.unpersist()


def _emit(rows: DataFrame, out_path: str, batch_id: int,
          store: Callable[[], KeyValueClient] | None) -> None:
    folder = write_batch(rows, out_path, batch_id)
    if store is not None:
        written = rows.sparkSession.read.schema(VIEWERS_SCHEMA).parquet(folder)
        write_key_values(viewer_store_entries(written), "store_key", "store_value", store)


def _viewers_writer(messages_stream: DataFrame, out_path: str, movie_id: int,
                    store: Callable[[], KeyValueClient] | None, max_gap_ms: int, late_ms: int,
                    window_ms: int, slide_ms: int, early_path: str | None):
    closed = window_measures(messages_stream, movie_id, window_ms, slide_ms, late_ms)
    return closed.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: _emit_closed(
        batch, batch_id, out_path, store, max_gap_ms, early_path, window_ms, slide_ms))


def run_active_viewers(spark: SparkSession, messages_stream: DataFrame, out_path: str,
                       checkpoint: str, movie_id: int,
                       store: Callable[[], KeyValueClient] | None = None,
                       max_gap_ms: int = MAX_GAP_MS, late_ms: int = DEFAULT_LATE_MS,
                       window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                       early_path: str | None = None) -> StreamingQuery:
    """Process all available messages, emitting closed windows' viewers in append mode.

    ``early_path`` is the folder of ``run_early_events``, which must have seen the same messages.
    """
    writer = _viewers_writer(messages_stream, out_path, movie_id, store, max_gap_ms, late_ms,
                             window_ms, slide_ms, early_path)
    return run_available(writer, checkpoint)


def start_active_viewers(spark: SparkSession, messages_stream: DataFrame, out_path: str,
                         checkpoint: str, movie_id: int,
                         store: Callable[[], KeyValueClient] | None = None,
                         interval: str = "10 seconds", max_gap_ms: int = MAX_GAP_MS,
                         late_ms: int = DEFAULT_LATE_MS, window_ms: int = WINDOW_MS,
                         slide_ms: int = SLIDE_MS, early_path: str | None = None) -> StreamingQuery:
    """Start the viewer job on a live stream with a fixed trigger interval."""
    writer = _viewers_writer(messages_stream, out_path, movie_id, store, max_gap_ms, late_ms,
                             window_ms, slide_ms, early_path)
    return run_live(writer, checkpoint, interval)


def run_window_play_times(spark: SparkSession, messages_stream: DataFrame, out_path: str,
                          checkpoint: str, movie_id: int, late_ms: int = DEFAULT_LATE_MS,
                          window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> StreamingQuery:
    """Process all available messages, appending closed windows' play-time lists."""
    times = window_play_times(messages_stream, movie_id, window_ms, slide_ms, late_ms)
    writer = times.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_path, batch_id))
    return run_available(writer, checkpoint)


def _quarantine_writer(messages_stream: DataFrame, out_path: str) -> DataStreamWriter:
    bad = decoded_messages(messages_stream).where(~F.col("valid")).select(
        "queue_partition", "msg_offset", "arrival_ts", "value")
    return bad.writeStream.format("parquet").option("path", out_path)


def run_play_quarantine(spark: SparkSession, messages_stream: DataFrame, out_path: str,
                        checkpoint: str) -> StreamingQuery:
    """Append malformed messages, with raw value and queue position, to a Parquet folder."""
    return run_available(_quarantine_writer(messages_stream, out_path), checkpoint)


def start_play_quarantine(spark: SparkSession, messages_stream: DataFrame, out_path: str,
                          checkpoint: str, interval: str = "10 seconds") -> StreamingQuery:
    """Keep ``run_play_quarantine`` going on a live stream, beside ``start_active_viewers``."""
    return run_live(_quarantine_writer(messages_stream, out_path), checkpoint, interval)


def run_early_events(spark: SparkSession, messages_stream: DataFrame, out_path: str,
                     checkpoint: str, movie_id: int) -> StreamingQuery:
    """Set aside the movie's events that the viewer job leaves out because their time cannot
    be trusted to drive the watermark, and note which of them come again in time."""
    def split(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("NOT timely").select(*EVENT_KEY), f"{out_path}/early", batch_id)
        early = read_batches(spark, f"{out_path}/early", EARLY_SCHEMA)
        write_batch(batch.where("timely").select(*EVENT_KEY).join(early, EVENT_KEY, "left_semi"),
                    f"{out_path}/timely", batch_id)

    events = (decoded_messages(messages_stream).where(F.col("valid") & (F.col("movie_id") == movie_id))
              .select(*EVENT_KEY, _timely().alias("timely")))
    return run_available(events.writeStream.foreachBatch(split), checkpoint)


def _aggregation_operator(spark: SparkSession, checkpoint: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    ids = [r.operatorId for r in meta if r.operatorName == "stateStoreSave"]
    if len(ids) != 1:
        raise RuntimeError(f"expected one aggregation operator in {checkpoint}, found {ids}")
    return ids[0]


def flush_open_windows(spark: SparkSession, checkpoint: str, out_path: str,
                       store: Callable[[], KeyValueClient] | None = None,
                       max_gap_ms: int = MAX_GAP_MS, early_path: str | None = None,
                       window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> None:
    """Emit, once, the windows still open in the aggregation state of a drained stream.

    Only for bounded inputs that have been fully processed: the watermark can no
    longer advance, so the state holds exactly the windows append mode has not yet
    emitted. They are read with the state data source and written like any batch.
    Events that ``run_early_events`` set aside under ``early_path`` join those windows or form
    their own, unless they were settled when their window closed.
    """
    state = (spark.read.format("statestore")
             .option("operatorId", _aggregation_operator(spark, checkpoint))
             .load(checkpoint))
    # Aggregation buffers are stored in the order of the aggregate expressions.
    measures = (state.select("key.window", "key.user_id", "value.*")
                .toDF("window", "user_id", "first_ms", "last_ms", "n")
                .select(*_window_bounds(), "user_id", "first_ms", "last_ms", "n"))
    if early_path is not None:
        settled = read_batches(spark, f"{early_path}/settled", MEASURES_SCHEMA)
        early = _early_measures(spark, early_path, window_ms, slide_ms).join(settled, WINDOW_KEY, "left_anti")
        measures = _added_up(measures.unionByName(early))
    _emit(final_viewers(measures, max_gap_ms), out_path, 10 ** 11, store)


def viewers_output(spark: SparkSession, out_path: str) -> DataFrame:
    return read_batches(spark, out_path, VIEWERS_SCHEMA)


def quarantined_messages(spark: SparkSession, path: str) -> DataFrame:
    """Malformed messages appended by ``run_play_quarantine``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
