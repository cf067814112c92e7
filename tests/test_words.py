from __future__ import annotations

import pytest

from marquee.plans import words as W
from tests.oracle import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    (W.run_word_count, W.WORD_COUNT_SQL),
    (W.run_word_lengths, W.WORD_LENGTHS_SQL),
    (W.run_word_stats, W.WORD_STATS_SQL),
    (W.run_line_tokens, W.LINE_TOKENS_SQL),
    (W.run_top_words, W.TOP_WORDS_SQL),
    (W.run_word_count_by_topic, W.WORD_COUNT_BY_TOPIC_SQL),
    (W.run_sql_word_length, W.SQL_WORD_LENGTH_SQL),
    (W.run_sql_word_count_udaf, W.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_token_edge_cases(spark):
    lines = spark.createDataFrame(
        [(1, "t", "a  b "), (2, "t", " a"), (3, "t", ""), (4, "t", "  "), (5, "t", "a\tb"),
         (6, "t", "x́ é a\U0001F600")],
        "line_id bigint, topic string, line string")
    got = {r.line_id: r.tokens for r in W.line_tokens(lines).collect()}
    assert got[1] == ["a", "", "b"]
    assert got[2] == ["", "a"]
    assert got[3] == [""]
    assert got[4] == []
    assert got[5] == ["a\tb"]
    lengths = {r.word: r.length for r in W.word_lengths(lines).collect()}
    assert lengths["a\U0001F600"] == 2
    assert lengths["x́"] == 2
    assert lengths[""] == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_words_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(duck(tables).execute(W.WORD_COUNT_SQL).fetchall())
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in W.run_approx_top_words(spark, tables).collect()}
    for word, cnt in exact.items():
        if cnt >= 0.005 * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.0025 * n
        assert abs(est - exact[word]) <= 0.0005 * n


def test_udaf_counts_with_split_hot_words(spark, sf001):
    """A tiny group limit forces every frequent token to be split over buckets."""
    got = W.sql_word_count_udaf(spark, W._lines(spark, sf001), max_group_rows=50)
    assert sorted(rows_of(got), key=repr) == sorted(sql_rows(sf001, W.WORD_COUNT_SQL), key=repr)
