"""Streaming jobs on small inputs built here, fed one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F
from marquee.session import work_path
from marquee.sinks.kv import folder_store, read_folder_store
from marquee.streaming import people, switches, viewers
from marquee.streaming import word_counts as W
from marquee.streaming.sources import message_lines, replay_files, socket_lines


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_batches(folder: str, frames: list[pd.DataFrame]) -> None:
    """One Parquet file per frame, with increasing modification times."""
    os.makedirs(_local(folder), exist_ok=True)
    for i, frame in enumerate(frames):
        path = os.path.join(_local(folder), f"part-{i:04d}.parquet")
        frame.to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def ts(seconds: float) -> pd.Timestamp:
    return pd.Timestamp(dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)) + pd.Timedelta(seconds=seconds)


def test_counts_do_not_carry_over(spark):
    src, out, ck = work_path(spark, "t4src"), work_path(spark, "t4out"), work_path(spark, "t4ck")
    write_batches(src, [pd.DataFrame({"line": ["a a b"], "arrival_ts": [ts(0.5)]}),
                        pd.DataFrame({"line": ["a"], "arrival_ts": [ts(2.5)]})])
    W.count_interval_batches(spark, replay_files(spark, src, "line STRING, arrival_ts TIMESTAMP"),
                             out, ck, 2)
    got = sorted((r.batch_start.second, r.word, r.cnt) for r in W.interval_counts(spark, out).collect())
    assert got == [(0, "a", 2), (0, "b", 1), (2, "a", 1)]


def test_restart_processes_only_new_files(spark):
    src, out, ck = work_path(spark, "t7src"), work_path(spark, "t7out"), work_path(spark, "t7ck")
    schema = "line STRING, arrival_ts TIMESTAMP"
    write_batches(src, [pd.DataFrame({"line": ["x y"], "arrival_ts": [ts(0)]})])
    W.count_interval_batches(spark, replay_files(spark, src, schema), out, ck, 5)
    pd.DataFrame({"line": ["x"], "arrival_ts": [ts(7)]}).to_parquet(
        os.path.join(_local(src), "part-0001.parquet"), coerce_timestamps="us")
    query = W.count_interval_batches(spark, replay_files(spark, src, schema), out, ck, 5)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1
    got = sorted((r.batch_start.second, r.word, r.cnt) for r in W.interval_counts(spark, out).collect())
    assert got == [(0, "x", 1), (0, "y", 1), (5, "x", 1)]


def test_union_doubles_counts(spark):
    src, out, ck = work_path(spark, "u1src"), work_path(spark, "u1out"), work_path(spark, "u1ck")
    write_batches(src, [pd.DataFrame({"line": ["a b", "a"], "arrival_ts": [ts(0), ts(1)]})])
    schema = "line STRING, arrival_ts TIMESTAMP"
    both = W.union_streams(replay_files(spark, src, schema), replay_files(spark, src, schema))
    W.count_plain_batches(spark, both, out, ck)
    assert {r.word: r.cnt for r in W.total_counts(spark, out).collect()} == {"a": 4, "b": 2}


def test_queue_values_decode_as_text(spark):
    msgs = spark.createDataFrame(
        [(None, "hé 😀".encode(), "chat_a", 0, 1, dt.datetime(2025, 3, 1), 0),
         (b"k", b"x", "chat_b", 0, 2, dt.datetime(2025, 3, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int")
    got = message_lines(msgs, ["chat_a"]).collect()
    assert [(r.topic, r.line) for r in got] == [("chat_a", "hé 😀")]


def test_blacklist_stream(spark):
    src, out, ck = (work_path(spark, n) for n in ("blsrc", "blout", "blck"))
    # Made-up names for the test.
    write_batches(f"{src}/a", [pd.DataFrame({"arrival_ts": [ts(0)] * 4,
                                      "line": ["a,M,1", "b,F,2", "c,M,x", "d,F, 4 ,extra"]})])
    flags = spark.createDataFrame([("a", True), ("b", False), ("b", False)], "name string, blocked boolean")
    stream = replay_files(spark, f"{src}/*", "arrival_ts TIMESTAMP, line STRING")
    people.run_people_screen(spark, stream, flags, out, ck)
    assert sorted((r.name, r.age) for r in people.passing_people(spark, out).collect()) == \
        [("b", 2), ("d", 4)]
    assert [r.line for r in people.quarantined_lines(spark, out).collect()] == ["c,M,x"]
    # A live run on the same checkpoint goes on after the records already screened.
    write_batches(f"{src}/b", [pd.DataFrame({"arrival_ts": [ts(9)], "line": ["a,F,7"]})])
    query = people.start_people_screen(spark, stream, flags, out, ck, "0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes = sorted((r.line, r.outcome) for r in people.screened_people(spark, out).collect())
    assert outcomes == [("a,F,7", "blocked"), ("a,M,1", "blocked"), ("b,F,2", "passed"),
                        ("c,M,x", "malformed"), ("d,F, 4 ,extra", "passed")]


def test_viewer_window_is_emitted_once_with_final_value(spark):
    """One user at 20000 ms, then 49000 ms in a later batch: the window [20 s, 50 s) has
    mean gap 14500 and must not appear; update mode would have left a stale 0."""
    src, out, ck, store_dir = (work_path(spark, n) for n in ("vsrc", "vout", "vck", "vstore"))
    rows = [("s::7::1::20000", 0), ("s::7::1::49000", 1), ("s::7::1::49000", 2)]
    write_batches(src, [pd.DataFrame({"arrival_ts": [ts(i)], "queue_partition": [0],
                                      "msg_offset": [i], "value": [v]}) for v, i in rows])
    stream = replay_files(spark, src, "arrival_ts TIMESTAMP, queue_partition INT, "
                                      "msg_offset BIGINT, value STRING")
    store = folder_store(store_dir)
    viewers.run_active_viewers(spark, stream, out, ck, 7, store, late_ms=1000)
    viewers.flush_open_windows(spark, ck, out, store)
    got = sorted(tuple(r) for r in viewers.viewers_output(spark, out).collect())
    assert got == [(0, 30000, 1, 0), (40000, 70000, 1, 0)]
    keys = sorted(r.store_key for r in read_folder_store(spark, store_dir).collect())
    assert keys == ["1_30000", "1_70000"]


def test_window_play_times_stream(spark):
    src, out, ck = (work_path(spark, n) for n in ("wsrc", "wout", "wck"))
    rows = [("s::7::1::20000", 0), ("s::7::1::35000", 1), ("t::7::2::200000", 2)]
    write_batches(src, [pd.DataFrame({"arrival_ts": [ts(i)], "queue_partition": [0],
                                      "msg_offset": [i], "value": [v]}) for v, i in rows])
    stream = replay_files(spark, src, "arrival_ts TIMESTAMP, queue_partition INT, "
                                      "msg_offset BIGINT, value STRING")
    viewers.run_window_play_times(spark, stream, out, ck, 7, late_ms=1000)
    got = sorted((r.window_start_ms, r.user_id, list(r.times))
                 for r in spark.read.parquet(f"{out}/batch-*").collect())
    assert got == [(0, 1, [20000]), (20000, 1, [20000, 35000])]


def test_socket_source_is_declared_lazily(spark):
    """Declaring the socket stream opens no connection; one is made only when a query starts."""
    lines = socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["line", "arrival_ts"]


def test_live_word_count_runs_until_stopped(spark):
    src, out, ck = work_path(spark, "livesrc"), work_path(spark, "liveout"), work_path(spark, "liveck")
    write_batches(src, [pd.DataFrame({"line": ["a a"], "arrival_ts": [ts(0)]})])
    query = W.start_interval_word_count(
        spark, replay_files(spark, src, "line STRING, arrival_ts TIMESTAMP"), out, ck, 2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [(r.word, r.cnt) for r in W.interval_counts(spark, out).collect()] == [("a", 2)]


def test_switches_wait_for_late_events_and_survive_a_restart(spark):
    """Made-up messages: user 1 goes from film 7 to 8 (seen late) and then 9; user 2 pauses for exactly
    ten minutes; one message is timed after its arrival, one five hours before it."""
    src, out, ck = (work_path(spark, n) for n in ("msrc", "mout", "mck"))
    base, minute = int(ts(0).timestamp() * 1000) // 600_000 * 600_000, 60_000
    sent = [(1, 1, 7, 0), (6, 1, 7, 5), (14, 1, 9, 14), (20, 1, 8, 10), (20, 1, 7, 5), (20, 2, 7, 10), (21, 2, 7, 20),
            (22, 3, 7, 23), (22, 3, 7, -300), (40, 1, 9, 19)]
    rows = [(at, f"s::{movie}::{user}::{base + time * minute}") for at, user, movie, time in sent] + [(60, None), (400, None)]
    schema = "arrival_ts TIMESTAMP, value STRING"
    offset = base // 1000 - int(ts(0).timestamp())
    frames = [pd.DataFrame({"arrival_ts": [ts(offset + 60 * at)], "value": pd.Series([value], dtype="string")})
              for at, value in rows]
    write_batches(src + "/a", frames[:5])
    switches.run_movie_switches(replay_files(spark, src + "/*", schema, 2), out, ck)
    write_batches(src + "/b", frames[5:])
    switches.run_movie_switches(replay_files(spark, src + "/*", schema, 2), out, ck)
    got = {tuple(r[:2]) + tuple(None if r[i] is None else (r[i] - base) // minute if i != 4 else r[i] for i in range(2, 6))
           for r in switches.movie_switches(spark, out).collect()}
    assert got == {(1, 7, 0, 5, 8, 10), (1, 8, 10, 10, 9, 14), (1, 9, 14, 19, None, None),
                   (2, 7, 10, 10, None, None), (2, 7, 20, 20, None, None)}
    assert switches.movie_switches(spark, out).count() == 5


def test_state_has_no_more_partitions_than_cores(spark):
    """Each partition of a stream's state is saved with every batch, so many small ones take most of the time."""
    src, out, ck = (work_path(spark, n) for n in ("psrc", "pout", "pck"))
    write_batches(src, [pd.DataFrame({"arrival_ts": [ts(0)], "queue_partition": [0], "msg_offset": [0], "value": ["s::7::1::20000"]})])
    stream = replay_files(spark, src, "arrival_ts TIMESTAMP, queue_partition INT, msg_offset BIGINT, value STRING")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        viewers.run_active_viewers(spark, stream, out, ck, 7, late_ms=1000)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = spark.read.format("state-metadata").load(ck).collect()
    assert state and all(row.numPartitions <= max(2, spark.sparkContext.defaultParallelism) for row in state)
