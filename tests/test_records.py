from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from marquee.plans import records as R
from marquee.session import unique_name, work_path
from marquee.sources.tables import load
from marquee.sources.text import parse_delimited
from tests.oracle import assert_same_rows, duck

CASES = [
    (R.run_ratings_text_roundtrip, R.RATINGS_TEXT_ROUNDTRIP_SQL),
    (R.run_validate_ratings, R.VALIDATE_RATINGS_SQL),
    (R.run_observed_rating_total, R.OBSERVED_RATING_TOTAL_SQL),
    (R.run_parse_people_lines, R.PARSE_PEOPLE_LINES_SQL),
    (R.run_blocked_people_counts, R.BLOCKED_PEOPLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def test_validation_loses_nothing(spark, odd):
    db = unique_name("checks")
    valid = R.validate_ratings(spark, load(spark, odd, "ratings"), work_path(spark, db), db)
    bad = spark.table(f"{db}.ratings_quarantine")
    n = duck(odd).execute("SELECT count(*) FROM ratings").fetchall()[0][0]
    assert valid.count() + bad.count() == n
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons == {"null_rating", "null_ts"}


def test_delimited_edge_cases(spark):
    lines = spark.createDataFrame([("1,a,4,extra",), ('2,",5',), ("3,b",), ("4,c,4.5",)], "value string")
    lenient = parse_delimited(lines, ",", "id INT, name STRING, age INT").collect()
    assert lenient == [Row(id=1, name="a", age=4), Row(id=2, name='"', age=5),
                       Row(id=3, name="b", age=None), Row(id=4, name="c", age=None)]
    with pytest.raises(PySparkException):
        parse_delimited(lines, ",", "id INT, name STRING, age INT", strict=True).collect()


def test_people_strict_mode_fails(spark, sf001):
    with pytest.raises(PySparkException):
        R.parse_people_lines(load(spark, sf001, "people_lines"), strict=True).collect()


def test_blacklist_flags(spark):
    # Made-up names for the test.
    people = spark.createDataFrame([(None, "a,M,1"), (None, "b,F,2"), (None, "c,M,3"), (None, "a,M,4")],
                                   "arrival_ts timestamp, line string")
    flags = spark.createDataFrame([("a", True), ("b", False), ("a", False)], "name string, blocked boolean")
    got = {r.name: r.n_dropped for r in R.blocked_people_counts(people, flags).collect()}
    assert got == {"a": 2}
