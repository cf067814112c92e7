"""Ordering operators: global top-k, grouped top-k as rows or as one list per group.

A grouped top-k is expressed as ``row_number() <= k`` over a window. Spark plans that
filter as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards
at most k rows per group: a group holding a third of all rows costs no more shuffle
than any other. Every order carries an explicit tie-break so that the rows at the cut
do not depend on shuffle order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Turn ``[(column, 'desc'|'asc'), ...]`` into sort expressions with nulls last."""
    out = []
    for name, direction in spec:
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def top_k(df: DataFrame, order: Sequence[tuple[str, str]], k: int) -> DataFrame:
    """The first k rows in a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order_columns(order)).limit(k)


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """A global sort: range-partitioned, so it scales with the data."""
    return df.orderBy(*order_columns(order))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, str]],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group by ``order`` (rank starts at 1) and keep rank <= k."""
    w = Window.partitionBy(*group).orderBy(*order_columns(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def top_k_list(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, str]], k: int,
               fields: Sequence[str], list_col: str = "top", rank_col: str = "rank") -> DataFrame:
    """Grouped top-k as one rank-ordered list of ``(rank, *fields)`` structs per group.

    The ranking runs first, so the list gathers at most k rows per group.
    """
    ranked = top_k_per_group(df, group, order, k, rank_col)
    items = F.struct(F.col(rank_col).cast("int").alias(rank_col), *[F.col(f) for f in fields])
    return (ranked.groupBy(*group)
                  .agg(F.sort_array(F.collect_list(items)).alias(list_col)))
