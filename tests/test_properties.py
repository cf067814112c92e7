"""Property checks against plain-Python models and across partitionings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.columns import split_tokens
from marquee.plans import stations, words
from tests.oracle import rows_of


def jvm_split_on_space(s: str) -> list[str]:
    """Model of Java's String.split(" "): trailing empty strings are removed, and a
    string without any separator yields itself."""
    if " " not in s:
        return [s]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXT = st.text(alphabet=[" ", "a", "b", "\t", "é", "é", "\U0001F600", ","], max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_split_tokens_matches_jvm_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", split_tokens("line").alias("t")).collect()}
    assert all(got[i] == jvm_split_on_space(s) for i, s in enumerate(lines))


def test_counts_survive_repartitioning(spark, odd):
    lines = words._lines(spark, odd)
    a = sorted(rows_of(words.word_count(lines)), key=repr)
    b = sorted(rows_of(words.word_count(lines.repartition(7, "line_id"))), key=repr)
    assert a == b
    log = stations._log(spark, odd)
    assert sorted(rows_of(stations.top_stations(log)), key=repr) == \
        sorted(rows_of(stations.top_stations(log.repartition(5))), key=repr)
