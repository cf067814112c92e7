"""Join building blocks: membership (semi) joins and label lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(facts: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Facts whose key occurs in ``members``; a key listed twice does not repeat facts."""
    return facts.join(members.select(*keys), list(keys), "left_semi")


def lookup_join(rows: DataFrame, labels: DataFrame, key: str, label: str) -> DataFrame:
    """Attach ``label`` by ``key``; a miss gives null and duplicate keys never multiply rows.

    The dimension is first reduced to its greatest label per key (one row per key). Spark
    picks the join strategy from the real size of both sides.
    """
    one_per_key = labels.groupBy(key).agg(F.max(label).alias(label))
    return rows.join(one_per_key, key, "left")
