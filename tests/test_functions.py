from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.columns import default_if_missing, joined_sorted, strip_control
from marquee.functions.udfs import register_functions
from marquee.session import work_path
from marquee.sources.text import from_rows
from marquee.sources.views import sql_over_views


def test_joined_sorted_skips_nulls(spark):
    df = from_rows(spark, [("g", "b"), ("g", None), ("g", "a")], "k string, v string")
    assert df.groupBy("k").agg(joined_sorted("v").alias("j")).first().j == "a-b"


def test_strip_control_and_default(spark):
    df = from_rows(spark, [(" M",), ("F \t",), (None,)], "g string")
    got = [r.g for r in df.select(strip_control("g").alias("g")).collect()]
    assert got == ["M", "F", None]
    assert [r.d for r in df.select(default_if_missing("g", "?").alias("d")).collect()][2] == "?"


def test_registered_functions_match_builtins(spark):
    register_functions(spark)
    df = from_rows(spark, [("a\U0001F600",), ("",), (None,), ("x́",)], "w string", partitions=3)
    got = sql_over_views(spark, {"w": df},
                         "SELECT w, mylength(w) AS n, char_length(w) AS m FROM w").collect()
    assert all(r.n == r.m for r in got)
    counts = sql_over_views(spark, {"w": df}, "SELECT myudfcount(w) AS c FROM w").first()
    assert counts.c == 4


def test_sql_parameters_are_bound(spark):
    df = from_rows(spark, [(1,), (20,)], "age int")
    got = sql_over_views(spark, {"p": df}, "SELECT age FROM p WHERE age > :limit", {"limit": 18})
    assert [r.age for r in got.collect()] == [20]


def test_sized_conf_scales_with_input():
    from marquee.session import sized_conf
    small, large = sized_conf(10 * 2**20), sized_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // 2**30  # a gigabyte each
