from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from marquee.plans import paths, stays
from marquee.session import unique_name, work_path
from tests.oracle import duck


def brute_force_paths(rows: list[tuple], min_share: float) -> dict[tuple, int]:
    """Follow each visitor's views one by one, for ever longer paths."""
    views = defaultdict(set)
    for user, page, ts in rows:
        if user != "" and ts.lstrip("+-").isdigit():
            views[user].add((int(ts), page))

    def follows(user: str, path: tuple) -> bool:
        at = None
        for page in path:
            at = min((ts for ts, seen in views[user] if seen == page and (at is None or ts > at)), default=None)
            if at is None:
                return False
        return True

    def frequent(candidates) -> dict[tuple, int]:
        counts = {path: sum(follows(user, path) for user in views) for path in candidates}
        return {path: n for path, n in counts.items() if n and n / len(views) >= min_share}

    pages = frequent({(page,) for seen in views.values() for _, page in seen})
    found, level = {}, pages
    while level:
        level = frequent({path + page for path in level for page in pages})
        found |= level
    return found


def test_paths_match_brute_force(spark):
    """Made-up visits with equal times, repeated rows, a very busy visitor and unusable rows."""
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(12)}", rng.choice("abcde"), str(rng.randrange(0, 400_000, 20_000))) for _ in range(70)]
    rows += rows[:10] + [("busy", rng.choice("abcde"), str(rng.randrange(-9, 9) * 50_000)) for _ in range(40)]
    rows += [("", "a", "1"), ("x", "a", "soon"), ("y", "a", str(-2 ** 63)), ("y", "b", str(2 ** 63 - 1))]
    log = spark.createDataFrame(rows, "user_id string, page_id string, log_ts string")
    got = [(tuple(r.path), r.n_users) for r in paths.frequent_page_paths(log, 0.3).collect()]
    expected = brute_force_paths(rows, 0.3)
    assert len(got) == len(expected) and dict(got) == expected
    assert max(map(len, expected)) >= 3
    assert paths.frequent_page_paths(log.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_site_paths_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duck(tables).execute("SELECT user_id, page_id, log_ts FROM access_log").fetchall()
    got = paths.run_frequent_page_paths(spark, tables, 0.06).collect()
    assert {tuple(r.path): r.n_users for r in got} == brute_force_paths(rows, 0.06)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stay_percentiles_lie_near_exact_ranks(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {(station, day): seconds for station, day, n, seconds in duck(tables).execute(stays.STAY_LENGTHS_SQL).fetchall()}
    rows = stays.run_station_stay_percentiles(spark, tables).collect()
    assert Counter((r.station, r.day) for r in rows) == Counter(exact.keys())
    for r in rows:
        seconds = exact[r.station, r.day]
        assert r.n_visits == len(seconds)
        for share, estimate in zip(stays.SHARES, (r.p50, r.p75, r.p95)):
            assert sum(s < estimate for s in seconds) <= (share + 0.01) * len(seconds)
            assert sum(s <= estimate for s in seconds) >= (share - 0.01) * len(seconds)


def test_stays_of_a_period_come_from_saved_summaries(spark):
    """Made-up visits: day n at station a lasts 10 * n seconds, a thousand times; one has no exit."""
    day = 86_400
    rows = [("p", n * day + 80 * i + edge, "a", status) for n in (1, 2, 3) for i in range(1000)
            for edge, status in ((0, 1), (10 * n, 0))] + [("q", 5 * day, "a", 1)]
    log = spark.createDataFrame(rows, "phone string, ts bigint, station string, status int")
    database = unique_name("stays")
    stays.save_stay_reports(log, database, work_path(spark, database))
    saved = spark.table(f"{database}.stay_summaries")
    got = {r.day: tuple(r)[2:] for r in stays.stay_percentiles(saved, dt.date(1970, 1, 3)).collect()}
    assert got[None][0] == 2000 and got[None][3] == 30.0
    assert got[dt.date(1970, 1, 3)] == (1000, 20.0, 20.0, 20.0) and len(got) == 3
    assert max(spark.table(f"{database}.stay_errors").first()) <= 0.01


def test_only_paths_with_frequent_parts_are_counted(spark):
    known = spark.createDataFrame([(0, ["a", "b"]), (1, ["b", "c"]), (2, ["b", "b"])], "path_id long, path array<string>")
    got = sorted((r.before_id, r.page_id, r.path) for r in paths._candidates(known).collect())
    assert got == [(0, "b", ["a", "b", "b"]), (0, "c", ["a", "b", "c"]), (2, "b", ["b", "b", "b"]), (2, "c", ["b", "b", "c"])]
