"""Event-time sliding windows, and next-row and running-total windows over long series.

The series helpers cut each key's rows into spans of time, work within every span, and
carry one row per span across the borders, so a key with a large share of all rows is
never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sliding_windows(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int,
                           start_col: str = "window_start_ms",
                           end_col: str = "window_end_ms") -> DataFrame:
    """Emit one row per (row, window) for every window [s, s + size) containing ``ts_ms``.

    Window starts are multiples of ``slide_ms``; a row joins ceil(size / slide) candidate
    windows at most, and only those that actually contain it are kept. This is the
    arithmetic Spark's ``window()`` performs, kept on epoch milliseconds so that
    batch jobs avoid timestamp conversions. Windows whose bounds do not fit in a bigint
    are left out.
    """
    n_candidates = -(-size_ms // slide_ms)
    slide, size = (F.lit(x).cast("bigint") for x in (slide_ms, size_ms))
    last = F.try_subtract(F.col(ts_ms), F.pmod(F.col(ts_ms), slide))
    starts = F.array(*(F.try_subtract(last, F.lit(i * slide_ms).cast("bigint")) for i in range(n_candidates)))
    return (df.where(F.col(ts_ms).isNotNull())
              .withColumn(start_col, F.explode(starts))
              .withColumn(end_col, F.try_add(F.col(start_col), size))
              .where(F.col(ts_ms) < F.col(end_col)))


def with_span(df: DataFrame, key: Sequence[str], time: str, span: int) -> DataFrame:
    """Add ``span``, the number of the row's span; rows without a time or a part of their key are left out."""
    known = " AND ".join(f"{column} IS NOT NULL" for column in (*key, "span"))
    return df.withColumn("span", F.floor(F.col(time) / F.lit(span))).where(known)


def distinct_with_next(df: DataFrame, key: Sequence[str], order: Sequence[str], span: int) -> DataFrame:
    """The distinct (key, order) rows, each with ``next``: the ``order`` columns of the row
    that follows it within its key, or null after the last.

    ``order`` starts with an integer time; ``span`` is the length of a span in its unit. Rows
    without a time or a part of their key are left out. Only a span's last row has its next
    one elsewhere, so only the first and last rows of spans are dealt out again.
    """
    parts, row = [*key, "span"], F.struct(*order)
    cut = with_span(df.select(*key, *order), key, order[0], span).repartition(*parts).distinct()
    within = F.lead(row).over(Window.partitionBy(*parts).orderBy(*order))
    inside = cut.select(*key, *order, within.alias("next")).where("next IS NOT NULL")
    after = F.lead("head").over(Window.partitionBy(*key).orderBy("head"))
    last = (cut.groupBy(*parts).agg(F.min(row).alias("head"), F.max(row).alias("tail"))
            .select(*key, "tail.*", after.alias("next")))
    return inside.union(last)


def with_latest(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, span: int) -> DataFrame:
    """Add ``latest``: the last non-null ``value`` of the key's rows up to and including this one.

    ``order`` starts with an integer time and must tell all rows with a value apart; ``span``
    is the length of a span in its unit. Only each span's last value crosses its borders.
    """
    parts, at = [*key, "span"], F.struct(*order)
    cut = df.withColumn("span", F.floor(F.col(order[0]) / F.lit(span))).repartition(*parts)
    within = F.last(value, ignorenulls=True).over(
        Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = cut.groupBy(*parts).agg(F.max_by(value, F.when(F.col(value).isNotNull(), at)).alias("end"))
    before = ends.select(*parts, F.last("end", ignorenulls=True).over(earlier).alias("before"))
    return (cut.withColumn("within", within).join(before, parts)
            .select(*df.columns, F.coalesce("within", "before").alias("latest")))


def running_totals(df: DataFrame, key: Sequence[str], time: str, value: str, span: int) -> DataFrame:
    """For each ``key`` and ``time``, the sum of its ``value`` and the ``total`` up to and including it.

    Rows without a time or a part of their key are left out. All others are dealt out once, by key and span.
    """
    parts = [*key, "span"]
    cut = (with_span(df.select(*key, time, value), key, time, span).repartition(*parts)
           .groupBy(*parts, time).agg(F.sum(value).alias(value)))
    within = F.sum(value).over(Window.partitionBy(*parts).orderBy(time))
    earlier = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sums = (cut.groupBy(*parts).agg(F.sum(value).alias("whole"))
            .select(*parts, F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("before")))
    return (cut.withColumn("within", within).join(sums, parts)
            .select(*key, time, value, (F.col("before") + F.col("within")).alias("total")))
