"""Odd inputs: very large times, stray line breaks, split intervals, written text."""

from __future__ import annotations

import pytest

from marquee.functions.columns import parse_integer
from marquee.operators.windows import assign_sliding_windows
from marquee.plans import  words
from marquee.sinks.kv import folder_store, read_folder_store, write_key_values
from marquee.streaming.batches import write_batch
from marquee.streaming.word_counts import interval_counts, interval_word_counts


def test_windows_beyond_the_number_range_are_left_out(spark):
    top, low = 2**63 - 1, -(2**63)
    rows = spark.createDataFrame([(45,), (top,), (low,), (None,)], "ts long")
    got = assign_sliding_windows(rows, "ts", 30, 20).collect()
    assert sorted((r["ts"], r["window_start_ms"], r["window_end_ms"]) for r in got if r["ts"] == 45) == [(45, 20, 50), (45, 40, 70)]
    assert all(low <= r["window_start_ms"] <= r["ts"] < r["window_end_ms"] <= top for r in got)


def test_an_integer_does_not_end_in_a_line_break(spark):
    rows = spark.createDataFrame([(" 12 ",), ("12\n",), ("12\n ",)], "t string")
    assert [r[0] for r in rows.select(parse_integer("t")).collect()] == [12, None, None]


def test_an_interval_over_two_micro_batches_is_added_up(spark, tmp_path):
    lines = spark.sql("SELECT timestamp'2025-03-01 12:00:00.5' AS arrival_ts, 'a b a' AS line")
    for batch in (0, 1, 1):  # the last one is a replay
        write_batch(interval_word_counts(lines, 2), str(tmp_path), batch)
    assert {(r["word"], r["cnt"]) for r in interval_counts(spark, str(tmp_path)).collect()} == {("a", 4), ("b", 2)}


def test_written_word_counts_read_back(spark, tmp_path):
    counts = words.word_count(spark.createDataFrame([("a\tb  a\tb c",), (" x",)], "line string"))
    words.write_word_counts(counts, f"{tmp_path}/out")
    assert sorted(words.read_word_counts(spark, f"{tmp_path}/out").collect()) == sorted(counts.collect())


def test_folder_store_keeps_one_row_per_key(spark, tmp_path):
    entries = spark.range(1000).selectExpr("CAST(id AS STRING) AS k", "CAST(id * 2 AS STRING) AS v").coalesce(2)
    for _ in range(2):
        write_key_values(entries, "k", "v", folder_store(str(tmp_path)))
    assert sorted(read_folder_store(spark, str(tmp_path)).collect()) == sorted(entries.collect())
    assert len(list(tmp_path.glob("entries-*"))) <= 8
    with pytest.raises(ValueError):
        folder_store("hdfs://store/x")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_word_groups_are_split_without_changing_counts(spark):
    lines = spark.createDataFrame([(i, "a a b") for i in range(50)], "line_id long, line string")
    assert sorted(words.sql_word_count_udaf(spark, lines, max_group_rows=7).collect()) == [("a", 100), ("b", 50)]


def test_word_groups_are_dealt_to_more_tasks_as_the_text_grows(spark):
    lines = spark.createDataFrame([(i, f"a b w{i}") for i in range(100)], "line_id long, line string")
    assert ", 30), REPARTITION_BY_NUM" in plan(words.sql_word_count_udaf(spark, lines, max_group_rows=5))
