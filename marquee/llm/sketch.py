"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Which hashes are kept does not depend on the document, so sketches of parts merge into
the sketch of the whole, and the sketch of a short text can be looked up in that of a much
longer one. A text whose hashes all lie above the fraction keeps its smallest one; when
sketches are merged, that one goes as soon as the other has any below the fraction.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The kept fraction is 1 in this many hashes.
SCALE = 4
SHINGLE_WORDS = 5


def sketch(text: Column, shingle: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The sorted distinct hashes kept for a text; none for a null or blank text.

    Shingles are ``shingle`` consecutive words, split at white space; a text with fewer
    words is one shingle.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    count = F.size(hashed)
    at = F.when(count > 0, F.sequence(F.lit(1), F.greatest(F.lit(1), count - shingle + 1))).otherwise(
        F.array().cast("array<int>"))
    # One-element arrays name a value, so that it is computed once.
    return _once(hashed, lambda h: _keep(F.transform(at, lambda i: F.xxhash64(F.slice(h, i, shingle))), scale))


def _once(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def _keep(hashes: Column, scale: int) -> Column:
    bound = F.lit(-(2**63) + 2**64 // scale)
    return _once(F.filter(hashes, lambda h: h < bound), lambda low: F.when(
        F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(
        F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())))


def merge_sketches(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts' shingles together."""
    return _keep(F.array_union(a, b), scale)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for equal sketches."""
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 for an empty one."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def fingerprint(kept: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(kept, lambda h: F.hex(h)), "")


def next_ids(ids: DataFrame, rows_per_block: int = 2000) -> DataFrame:
    """Each distinct ``id`` with the next smaller one, ``next_id``; the largest follows the smallest.

    Ids are dealt over small ranges, numbered upwards, whose width adapts to how densely
    ids lie there. The largest id of a range is also given to the range above it, as that
    range's last row, so every task finds its successors alone.
    """
    ids = ids.distinct()
    cuts = [i / 64 for i in range(1, 64)]
    low, high, count, middle = ids.agg(F.min("id"), F.max("id"), F.count("id"),
                                       F.percentile_approx("id", cuts, 10_000)).first()
    if not count:
        return ids.select("id", F.col("id").alias("next_id"))
    starts = sorted({low, *middle})
    per_cell = -(-count // (len(starts) * rows_per_block))
    bounds = F.array(*(F.lit(x).cast("long") for x in [*starts, high + 1]))
    cell = F.size(F.filter(bounds, lambda c: c <= F.col("id")))  # from 1
    ids = ids.withColumn("cell", cell)
    start, end = F.element_at(bounds, F.col("cell")), F.element_at(bounds, F.col("cell") + 1)
    step = F.floor((F.col("id") - start) / (end - start) * per_cell)
    ids = ids.withColumn("block", F.col("cell") * F.lit(2**32) + step)

    tops = ids.groupBy("cell", "block").agg(F.max("id").alias("id"))
    # At most 64 rows: the lowest block of each cell. The highest cell is followed by the lowest.
    first = [r[1] for r in tops.groupBy("cell").agg(F.min("block")).orderBy("cell").collect()]
    after = F.coalesce(F.array_min(F.filter(F.array(*map(F.lit, first)), lambda b: b > F.col("block"))),
                       F.lit(first[0]))
    above = F.coalesce(F.lead("block").over(Window.partitionBy("cell").orderBy("block")), after)
    rows = (ids.select("block", "id", F.lit(False).alias("guest"))
               .union(tops.select(above.alias("block"), "id", F.lit(True))))
    order = Window.partitionBy("block").orderBy("guest", F.desc("id"))
    return rows.select("id", "guest", F.lead("id").over(order).alias("next_id")).where("NOT guest").drop("guest")
