"""Aggregation building blocks beyond a single built-in aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def sorted_values_list(df: DataFrame, group: Sequence[str], value: str,
                       list_col: str = "values") -> DataFrame:
    """One row per group with all non-null ``value``s, duplicates kept, sorted ascending.

    Values are first counted per (group, value) with partial aggregation, so the
    shuffle carries one row per distinct value of a group rather than one per input
    row; a hot group with a third of all rows is no heavier to move than its number
    of distinct values. The list is then rebuilt from (value, count) pairs.
    An all-null group gives an empty list.
    """
    counted = (df.groupBy(*group, value)
                 .agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.sort_array(F.collect_list(
        F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))))
    return (counted.groupBy(*group)
                   .agg(pairs.alias("_pairs"))
                   .select(*group, F.flatten(F.transform(
                       "_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
                       .alias(list_col)))


def observe_totals(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach metrics that Spark computes during whatever action next runs over ``df``.

    Returns the observed DataFrame and the ``Observation`` whose ``get`` holds the
    metric values once that action has finished; no second pass over the data.
    """
    observation = Observation(name)
    observed = df.observe(observation, *[c.alias(k) for k, c in metrics.items()])
    return observed, observation
