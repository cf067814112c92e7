"""SimHash near-duplicates, found by hashing balls around fingerprints.

Two fingerprints within ``2r`` bits of each other share at least one value within ``r``
bits of both. Every distinct fingerprint therefore emits all values within half the
distance bound; those that meet at a value are compared and linked. At most one ball's
worth of fingerprints can meet at a value, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_slices
from marquee.llm.components import smallest_reachable
from marquee.session import work_path

_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint: each bit is the majority among the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle, len(words))
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (id, ``fingerprint`` as a signed long) per row of ``docs``.

    Words are runs of non-white characters, A-Z as a-z. A text with fewer words than a
    shingle is one shingle; a null, empty or blank text has fingerprint zero.
    """
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = [simhash(text, shingle) for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("id"), pa.array(np.array(values, np.uint64).view(np.int64))],
                                  ["id", "fingerprint"])

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one column, ``fingerprint``, without repeats. Where more than two meet
    at a value, each pair within the bound is given.
    """
    masks = [sum(1 << bit for bit in bits) for k in range(-(-max_bits // 2) + 1)
             for bits in combinations(range(64), k)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    # Few bytes become many rows here, so the number of tasks must not follow from the bytes.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (distinct.repartition(tasks).withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
                   .groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
                   .agg(F.sort_array(F.collect_list("fingerprint")).alias("near"))
                   .where(F.size("near") > 1))
    pairs = (met.select("near", F.posexplode("near").alias("i", "a"))
                .select("a", F.explode(F.slice("near", F.col("i") + 2, F.size("near"))).alias("b")))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own included. Rows
    with equal fingerprints are linked. Ids must not be null.
    """
    spark = docs.sparkSession
    path = work_path(spark, "simhash")
    fingerprints(docs, shingle, id_col, text_col).withColumnRenamed(id_col, "id").write.parquet(path)
    rows = spark.read.parquet(path)
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = close_pairs(firsts.select("fingerprint"), max_bits)
    groups = smallest_reachable(links)
    # One row per distinct fingerprint, then one per component.
    labelled = firsts.join(groups, firsts.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    roots = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = labelled.join(roots, "root").select("fingerprint", "component_id")
    return (rows.join(classes, "fingerprint")
                .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
