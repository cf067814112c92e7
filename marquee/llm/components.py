"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each ``node`` of the links (``a``, ``b``) its ``root``: the smallest node reachable.

    Two steps alternate until the links stop changing: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller neighbours are. Both keep the
    components; in the end each node is linked to its root alone. The number of rounds
    grows with the logarithm of a component's size. Links are written to the shared folder
    after each round.
    """
    spark = links.sparkSession

    def saved(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_path(spark, "links")
        frame.write.parquet(path)
        out = spark.read.parquet(path)
        return out, tuple(out.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # ``a`` is the larger end of each link throughout.
    current, state = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", F.col("m").alias("b"))).distinct())
        current, now = saved(small)
        if now == state:
            break
        state = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
