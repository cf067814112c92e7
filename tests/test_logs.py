from __future__ import annotations

import pytest

from marquee.functions.columns import url_host
from marquee.operators.windows import distinct_with_next, running_totals
from marquee.plans import access as A
from marquee.plans import stations as S
from tests.oracle import duck, rows_of


def test_url_host_examples(spark):
    urls = ["http://A.b.cn:80/x?q#f", "http://a_b.cn/x", "http://a.cn/x y", "http://u:p@a.cn/x",
            "http://[::1]:80/x", "nope", "", None, "http:///x", "ftp://h.test?x@y"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.host for r in df.select(url_host("url").alias("host")).collect()]
    assert got == ["A.b.cn", "a_b.cn", "a.cn", "a.cn", "[::1]", None, None, None, None, "h.test"]


def test_dwell_examples(spark):
    log = spark.createDataFrame(
        [("p", 100, "A", 1), ("p", 160, "A", 0), ("p", 200, "A", 1), ("p", 230, "A", 0),
         ("p", 100, "B", 1), ("p", None, "B", 0), ("p", 50, "C", 1), ("p", 99, "C", 2)],
        "phone string, ts bigint, station string, status int")
    got = {r.station: (r.dwell, r.balanced) for r in S.station_dwell(log).collect()}
    assert got == {"A": (90, True), "B": (-100, False), "C": (49, True)}


def test_location_gap_is_not_filled(spark):
    log = spark.createDataFrame(
        [("p", 0, "A", 1), ("p", 90, "A", 0), ("p", 0, "B", 1), ("p", 50, "B", 0),
         ("p", 0, "C", 1), ("p", 10, "C", 0)],
        "phone string, ts bigint, station string, status int")
    loc = spark.createDataFrame([("B", "1", "2"), ("C", "3", "4")], "station string, x string, y string")
    got = [(r.rank, r.station) for r in S.top_station_locations(log, loc, 2).collect()]
    assert got == [(2, "B")]


def test_access_load_twice_gives_same_table(spark, sf0001):
    first = rows_of(A.run_daily_access_counts(spark, sf0001))
    second = rows_of(A.run_daily_access_counts(spark, sf0001))
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert spark.table(f"{A.DEFAULT_DATABASE}.access_log").count() == \
        duck(sf0001).execute("SELECT count(*) FROM access_log").fetchall()[0][0]


def test_station_codes_keep_repeats_and_skip_nulls(spark):
    log = spark.createDataFrame(
        [("p", 1, "b", 1), ("p", None, None, 0), ("p", 3, "a", 1), ("p", 4, "a", 0), ("q", 5, None, 1)],
        "phone string, ts bigint, station string, status int")
    got = {r.phone: (r.codes, r.n) for r in S.phone_station_codes(log).collect()}
    assert got == {"p": ("a-a-b", 3), "q": ("", 0)}


def test_moves_and_visits_across_days(spark):
    """Made-up records: a stay over midnight, one without exit, and two phones that just miss each other."""
    day = 86_400
    rows = [("p", day - 10, "a", 1), ("p", 3 * day, "a", 0), ("p", 3 * day, "b", 1), ("q", day, "a", 1),
            ("q", day + 5, "a", 0), ("r", day + 5, "a", 1), ("r", day + 9, "a", 0), ("q", 9 * day, "b", 1)]
    log = spark.createDataFrame(rows * 2, "phone string, ts bigint, station string, status int")
    moves = sorted(tuple(r) for r in S.station_moves(log).collect())
    assert moves == [("a", "b", 2, 2, (2 * day + 10 + 8 * day) / 2)]
    assert [tuple(r) for r in S.station_peak_load(log).collect()] == [("a", 2, day)]


def test_next_rows_skip_repeats_and_unknown_keys(spark):
    """Made-up records in spans of ten: repeats, an empty span, times below zero, and rows without key, time or value."""
    rows = [("p", -1, 1), ("p", 0, 1), ("p", 0, None), ("p", 9, 1), ("p", 35, 2), ("q", 3, 1), (None, 1, 1), (None, 2, 1), ("p", None, 1)]
    found = distinct_with_next(spark.createDataFrame(rows * 2, "phone string, ts bigint, status int"), ["phone"], ["ts", "status"], 10)
    got = {(r.phone, r.ts, r.status): r.next and tuple(r.next) for r in found.collect()}
    assert found.count() == len(got)
    assert got == {("p", -1, 1): (0, None), ("p", 0, None): (0, 1), ("p", 0, 1): (9, 1), ("p", 9, 1): (35, 2),
                   ("p", 35, 2): None, ("q", 3, 1): None}


def test_totals_run_on_over_spans(spark):
    """Made-up steps in spans of ten: several at one time, an empty span, and rows without key or time."""
    rows = [("a", -3, 2), ("a", 4, 1), ("a", 4, 1), ("a", 4, -1), ("a", 9, 5), ("a", 31, -4), ("b", 4, 7), (None, 4, 1), ("a", None, 1)]
    found = running_totals(spark.createDataFrame(rows, "station string, ts bigint, step int"), ["station"], "ts", "step", 10)
    assert sorted(map(tuple, found.collect())) == [("a", -3, 2, 2), ("a", 4, 1, 3), ("a", 9, 5, 8), ("a", 31, -4, 4), ("b", 4, 7, 7)]


def test_companions_meet_over_span_borders(spark):
    """Made-up phones: p and q meet at two stations for 20 + 5 seconds, r meets them at one only."""
    rows = [(phone, ts, station, status) for phone, station, entered, gone in
            [("p", "a", 3590, 3610), ("q", "a", 3500, 9000), ("r", "a", 0, 9000), ("p", "b", 10_000, 10_010), ("q", "b", 10_005, 20_000)]
            for ts, status in ((entered, 1), (gone, 0))]
    log = spark.createDataFrame(rows, "phone string, ts bigint, station string, status int")
    assert sorted(map(tuple, S.travel_companions(log).collect())) == [("p", 1, "q", 25, 2), ("q", 1, "p", 25, 2)]
