"""Sharding of a corpus by vector bin packing.

Shards are balanced in bytes, words and rows at once. Documents with equal text form a
group. Small groups are bundled by hash into parcels, a large one is a parcel of its own, and
only a group that outweighs a whole shard is dealt over several. The number of parcels depends
on the number of shards only, so placing them is a small job for any corpus: the largest go
first, each to the shard whose residual capacity has the highest dot product with the parcel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_path

PARCELS_PER_SHARD = 256
#: Into how many pieces a group is cut for each shard that it fills.
PIECES_PER_SHARD = 16
MEASURES = ["size", "words", "rows"]
#: Weight of each measure in the dot product: equal bytes matter most.
WEIGHTS = np.array([8.0, 1.0, 1.0])


def place_parcels(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel, given its load in every measure."""
    shares = loads / np.maximum(loads.sum(0), 1) * shards
    residual, out = np.ones((shards, loads.shape[1])), np.zeros(len(loads), np.int64)
    for i in np.lexsort((np.arange(len(loads)), -shares.max(1))):
        out[i] = np.argmax(residual @ (WEIGHTS * shares[i]))
        residual[out[i]] -= shares[i]
    return out


def pack_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                row_overhead: int = 16) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``row_overhead``; a null text counts as empty.
    Slots number the rows of a shard from 0 without gaps. Equal texts share a shard unless
    they outweigh one. Repeated rows each get a slot of their own.
    """
    spark, parcels = docs.sparkSession, shards * PARCELS_PER_SHARD
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = work_path(spark, "shard-measures")
    (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + row_overhead).cast("long").alias("size"),
                 F.size(F.split(text, " ")).cast("long").alias("words"), F.lit(1).cast("long").alias("rows"),
                 F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
         .write.parquet(path))
    measured = spark.read.parquet(path)

    total = measured.agg(*(F.sum(m).alias(m) for m in MEASURES)).first()
    part = F.greatest(*(F.sum(m) / max(total[m] or 0, 1) for m in MEASURES))
    # Groups above one parcel's share: at most ``parcels`` for each measure.
    large = (measured.groupBy("group").agg(part.alias("share")).where(F.col("share") * parcels > 1)
                     .select("group", F.when(F.col("share") * shards <= 1, 1).otherwise(
                         F.ceil(F.col("share") * shards * PIECES_PER_SHARD)).alias("pieces"))
                     .orderBy("group").collect())
    first = parcels + np.concatenate([[0], np.cumsum([r["pieces"] for r in large])]).astype(np.int64)
    dealt = spark.createDataFrame([(r["group"], r["pieces"], int(at)) for r, at in zip(large, first)],
                                  "group long, pieces long, first long")
    parcelled = (measured.join(F.broadcast(dealt), "group", "left")
                 .withColumn("parcel", F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("group"), F.lit(parcels)))
                             .otherwise(F.col("first") + F.pmod(F.xxhash64("id", "size"), F.col("pieces")))))

    loads = (parcelled.groupBy("parcel").agg(*(F.sum(m).alias(m) for m in MEASURES))
                      .toPandas().sort_values("parcel", ignore_index=True))
    loads["shard"] = place_parcels(loads[MEASURES].to_numpy(np.float64), shards)
    loads["start"] = loads.groupby("shard")["rows"].cumsum() - loads["rows"]
    placed = spark.createDataFrame(
        list(loads[["parcel", "shard", "start"]].itertuples(index=False, name=None)),
        "parcel long, shard int, start long")
    within = F.row_number().over(Window.partitionBy("parcel").orderBy("id", "text_crc32"))
    return (parcelled.join(F.broadcast(placed), "parcel")
                     .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                             (F.col("start") + within - 1).alias("slot")))
