"""Page sequences that many visitors of the site follow.

A visitor follows a path if they open its pages in this order at strictly increasing times;
other pages may lie between them. Paths grow by one page at a time. For each visitor and
path only the earliest time at which the path can be complete is kept: whatever can follow
a later completion can follow that one too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import parse_integer
from marquee.operators.windows import with_latest
from marquee.session import work_path
from marquee.sources.tables import load

PATHS_SCHEMA = "path ARRAY<STRING>, n_users BIGINT, share DOUBLE"
DAY_SECONDS = 86_400


def page_views(access_log: DataFrame) -> DataFrame:
    """Distinct (user_id, page_id, ts) of rows with a user and an integer time."""
    return (access_log.where(F.col("user_id") != "").select("user_id", "page_id", parse_integer("log_ts").alias("ts"))
            .where(F.col("ts").isNotNull()).distinct())


def _completed(views: DataFrame, paths: DataFrame) -> DataFrame:
    """Replace ``end_ts`` by the visitor's first view of ``page_id`` after it.

    Times are inverted, so that the next view is the latest one before; a busy visitor's views
    are searched day by day.
    """
    rows = (views.select("user_id", "page_id", F.bitwise_not("ts").alias("countdown"), F.lit(True).alias("is_view"),
                         "ts", F.lit(None).cast("bigint").alias("path_id"))
            .unionByName(paths.select("user_id", "page_id", F.bitwise_not("end_ts").alias("countdown"), F.lit(False).alias("is_view"),
                                      F.lit(None).cast("bigint").alias("ts"), "path_id")))
    return (with_latest(rows, ["user_id", "page_id"], ["countdown", "is_view"], "ts", DAY_SECONDS)
            .where(~F.col("is_view")).select("user_id", "path_id", F.col("latest").alias("end_ts")))


def _candidates(paths: DataFrame) -> DataFrame:
    """The paths one page longer whose first and last pages both make a path in ``paths``:
    the path they continue, the page added, and a number of their own."""
    n = F.size("path") - 1
    heads = paths.select(F.slice("path", F.lit(1), n).alias("middle"), F.element_at("path", -1).alias("page_id"))
    tails = paths.select("path_id", "path", F.slice("path", F.lit(2), n).alias("middle"))
    return tails.join(heads, "middle").select(
        F.col("path_id").alias("before_id"), "page_id", F.array_append("path", F.col("page_id")).alias("path"),
        F.monotonically_increasing_id().alias("path_id"))


def frequent_page_paths(access_log: DataFrame, min_share: float = 0.02) -> DataFrame:
    """All paths of two or more pages that at least ``min_share`` of all visitors follow.

    A page can follow a path if the visitor's last view of it comes later, so visitors are
    counted from one row per visitor and page. Only paths whose parts are frequent are counted,
    and only for those that prove frequent are the views searched for the time of completion.
    """
    spark = access_log.sparkSession

    def saved(rows: DataFrame) -> DataFrame:
        path = work_path(spark, "page_paths")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def frequent(followers: DataFrame, what: str) -> DataFrame:
        counts = followers.groupBy(what).agg(F.count(F.lit(1)).alias("n_users"))
        return counts.withColumn("share", F.col("n_users") / F.lit(n_visitors)).where(F.col("share") >= min_share)

    views = saved(page_views(access_log))
    n_visitors = views.select("user_id").distinct().count()
    pages = views.groupBy("user_id", "page_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    common = saved(frequent(pages, "page_id").select(
        "page_id", F.array("page_id").alias("path"), F.monotonically_increasing_id().alias("path_id")))
    views = views.join(F.broadcast(common.select("page_id")), "page_id", "left_semi")
    pages = saved(pages.join(F.broadcast(common), "page_id"))

    found, paths = [spark.createDataFrame([], PATHS_SCHEMA)], common
    followed = pages.select("user_id", "path_id", F.col("first_ts").alias("end_ts"))
    while True:
        candidates = saved(_candidates(paths))
        longer = saved(followed.withColumnRenamed("path_id", "before_id").join(pages.drop("path", "path_id"), "user_id")
                       .where(F.col("last_ts") > F.col("end_ts"))
                       .join(F.broadcast(candidates.drop("path")), ["before_id", "page_id"])
                       .select("user_id", "path_id", "page_id", "end_ts"))
        paths = saved(frequent(longer, "path_id").join(candidates.select("path_id", "path"), "path_id"))
        if paths.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(paths.select("path", "n_users", "share"))
        followed = saved(_completed(views, longer.join(F.broadcast(paths.select("path_id")), "path_id", "left_semi")))


def run_frequent_page_paths(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    return frequent_page_paths(load(spark, tables_dir, "access_log"), min_share)
