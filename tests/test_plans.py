"""Physical-plan checks: pushdown, pruning, grouped limits and no Python in batch jobs."""

from __future__ import annotations

import pytest

from marquee.plans import movies, stations, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_movie_filter_reaches_scan(spark, sf001):
    plan = plan_of(movies.run_movie_viewers(spark, sf001))
    assert "EqualTo(movie_id,1193)" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


@pytest.mark.parametrize("job", [movies.run_top_movies_by_gender,
                                 stations.run_top_stations])
def test_grouped_top_k_is_limited_before_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [movies.run_latest_ratings, movies.run_best_rated_movies])
def test_global_top_k_uses_take_ordered(spark, sf001, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, sf001))


def test_word_count_reads_only_the_line(spark, sf001):
    plan = plan_of(words.word_count(words._lines(spark, sf001)))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [
    movies.run_top_movies_by_age, movies.run_user_rating_lists, movies.run_rating_profiles,
    stations.run_phone_station_codes,
    words.run_word_stats, words.run_approx_top_words])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_meetings_are_dealt_out_once(spark, sf0001):
    plan = plan_of(stations.run_travel_companions(spark, sf0001))
    by_pair = [line for line in plan.splitlines() if "Exchange hashpartitioning(one#" in line]
    assert len(by_pair) == 1 and "place" not in by_pair[0]


def final_plan_of(df) -> str:
    df.collect()
    return plan_of(df).split("== Initial Plan ==")[0]


def test_visits_deal_out_the_log_once(spark, sf0001):
    plan = final_plan_of(stations.station_visits(stations._log(spark, sf0001)))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(phone#" in line and "span#" in line]
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_station_loads_deal_out_visits_once(spark, sf0001):
    plan = final_plan_of(stations.station_peak_load(stations._log(spark, sf0001)))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(station#" in line and "ReusedExchange" not in line]
    assert len([line for line in dealt if "REPARTITION_BY_COL" in line]) == 1
    assert not [line for line in dealt if ", ts#" in line]
