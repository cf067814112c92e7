"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a branch are the leaves of a binary tree in key order, and the roots of the
branches are the leaves of a tree above them. Leaves are appended from left to right. Every
open subtree holds the partial witnesses of its leaves, and the completion of a sibling
extends them. Aligned blocks of leaves are grown in parallel; their roots are appended to
the next level like leaves, until one root is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_path

#: A block holds up to 2**BLOCK_BITS nodes.
BLOCK_BITS = 12


def digest(*values: Column) -> Column:
    """SHA-256 of the values: each as its UTF-8 length, a colon and its text, or '-' for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


class GrowingTree:
    """Nodes appended from left to right, each with a witness of one step a level.

    A step is '<' or '>' and the sibling on that side, or '=' for a node hashed alone.
    """

    def __init__(self, size: int, levels: int):
        self.levels, self.size, self.open = levels, 0, []
        self.witness = np.full((size, levels), "=", object)

    def append(self, node: str) -> None:
        self.size += 1
        self._place(0, self.size - 1, node)

    def _place(self, level: int, first: int, root: str) -> None:
        while self.open and self.open[-1][0] == level:
            _, start, left = self.open.pop()
            self.witness[start:first, level], self.witness[first:self.size, level] = f">{root}", f"<{left}"
            level, first, root = level + 1, start, sha256((left + root).encode()).hexdigest()
        self.open.append((level, first, root))

    def close(self) -> str:
        """The root at the top level; the last subtrees go up without a sibling."""
        while self.open[-1][0] < self.levels:
            level, first, root = self.open.pop()
            self._place(level + 1, first, sha256(root.encode()).hexdigest())
        return self.open[-1][2]


def _numbered(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its branch and the ``height`` of the branch's tree.

    Rows are sorted over many tasks, and only the number of rows of each task is summed up.
    """
    spark, path = nodes.sparkSession, work_path(nodes.sparkSession, "sorted-nodes")
    order = ["branch", "key", "node"]
    (nodes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy("branch").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("branch", "part").agg(F.count("*").alias("n")).select(
        "branch", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("branch")).alias("all"))
    within = F.row_number().over(Window.partitionBy("branch", "part").orderBy("key", "node")) - 1
    height = F.length(F.bin(F.col("all") - 1))  # a single node, with bin(0), is its own root
    return rows.withColumn("within", within).join(parts, ["branch", "part"]).select(
        *nodes.columns, (F.col("before") + F.col("within")).alias("position"),
        F.when(F.col("all") == 1, 0).otherwise(height).alias("height"))


def _grown(nodes: DataFrame, block_bits: int) -> DataFrame:
    """Add each node's ``witness`` inside its block and ``top``, the root of the block."""
    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        tree = GrowingTree(len(rows), min(block_bits, int(rows["height"].iloc[0])))
        for node in rows["node"]:
            tree.append(node)
        top = tree.close()
        return rows.drop(columns="block").assign(witness=tree.witness.tolist(), top=top)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    path = work_path(nodes.sparkSession, "tree-blocks")
    (nodes.withColumn("block", F.shiftright("position", block_bits)).groupBy("branch", "block")
          .applyInPandas(grow, f"{kinds}, witness array<string>, top string").write.parquet(path))
    return nodes.sparkSession.read.parquet(path)


def _levels(nodes: DataFrame, block_bits: int) -> list[DataFrame]:
    """Blocks of nodes, blocks of their roots, and so on, until each branch has one block."""
    levels = [_grown(_numbered(nodes), block_bits)]
    while (levels[-1].agg(F.max("height")).first()[0] or 0) > block_bits:
        roots = levels[-1].groupBy("branch", F.shiftright("position", block_bits).alias("position")).agg(
            F.first("top").alias("node"), F.greatest(F.first("height") - block_bits, F.lit(0)).alias("height"))
        levels.append(_grown(roots, block_bits))
    return levels


def _descended(levels: Sequence[DataFrame], above: DataFrame, block_bits: int) -> DataFrame:
    """Lengthen all witnesses by those of the blocks above: the lowest level, with ``root``.

    ``above`` has for each ``branch`` its ``subroot``, and the ``witness`` and ``root`` over it.
    """
    upper, on = above.withColumnRenamed("witness", "more"), ["branch"]
    for level in reversed(levels):
        upper = (level.withColumn("block", F.shiftright("position", block_bits)).join(upper, on)
                      .withColumn("witness", F.concat("witness", "more")).drop("more", "block", "top"))
        lowest, on = upper, ["branch", "block"]
        upper = upper.select("branch", F.col("position").alias("block"), F.col("witness").alias("more"), "subroot", "root")
    return lowest


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    def step(node: Column, sibling: Column) -> Column:
        side, other = F.substring(sibling, 1, 1), F.substring(sibling, 2, 64)
        return F.sha2(F.when(side == "<", F.concat(other, node)).when(side == ">", F.concat(node, other))
                       .otherwise(node), 256)

    return F.aggregate(witness, leaf, step)


def manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", branch: str = "lang",
             claims: dict[str, Column] | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per row of ``docs``: its key, ``leaf``, ``witness``, ``subroot``, ``root``, ``folded_root``.

    A leaf is the digest of ``columns``. Leaves of equal ``branch`` are ordered by ``key``,
    branches by their UTF-8 bytes, null first in both; rows with equal keys are ordered by
    leaf. ``claims`` gives other values for some columns, as a copy of the data might hold
    them. ``folded_root`` is computed from the claimed row and equals ``root`` only if that
    row is the original. Null values differ from empty ones, other columns play no role, and
    an empty table gives no rows.
    """
    held = [F.col(name) for name in columns]
    claimed = [(claims or {}).get(name, F.col(name)) for name in columns]
    altered = F.lit(False)
    for name, value in (claims or {}).items():
        altered = altered | ~value.eqNullSafe(F.col(name))
    leaf = digest(*held)
    path = work_path(docs.sparkSession, "leaves")
    # The mark before a branch's name tells an empty name from none.
    docs.select(F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit("")).alias("branch"),
                F.col(key).alias("key"), leaf.alias("node"),
                F.when(altered, digest(*claimed)).alias("claimed")).write.parquet(path)
    levels = _levels(docs.sparkSession.read.parquet(path), block_bits)

    subroots = levels[-1].where("position = 0").select(F.lit("").alias("branch"), F.col("branch").alias("key"),
                                                       F.col("top").alias("node"))
    trunk = _levels(subroots, block_bits)
    whole = trunk[-1].where("position = 0").select("branch", F.array().cast("array<string>").alias("witness"),
                                                   F.col("top").alias("subroot"), F.col("top").alias("root"))
    above = _descended(trunk, whole, block_bits).select(F.col("key").alias("branch"), F.col("node").alias("subroot"),
                                                        "witness", "root")
    return _descended(levels, above, block_bits).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "witness", "subroot", "root",
        folded(F.coalesce("claimed", "node"), F.col("witness")).alias("folded_root"))
