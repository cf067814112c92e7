"""Reversible removal of lines that many documents share.

A line index lives in a folder and keeps two things:

* ``references``: the exact table. A row says that a document holds a line key (+1) or no
  longer does (-1), so documents can be added and deleted at any time.
* ``filters``: per shard a cuckoo filter of the keys that are shared by enough documents.
  It changes only for keys whose count crosses that threshold, in either direction.

Cleaning asks the small filters first. Only the keys that they know are counted exactly,
which also rules out a filter's false positives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.batches import text_slices
from marquee.session import unique_name, work_path

WHITE = b" \t\n\v\f\r"
# Over how many tasks the documents that hold one very common line are spread.
SALTS = 16


class CuckooFilter:
    """16-bit fingerprints in buckets of four; a further table opens when one is full."""

    SLOTS = 4

    def __init__(self, data: bytes | None = None, buckets: int = 1 << 12):
        self.buckets = buckets
        self.tables = (np.frombuffer(data, np.uint16).reshape(-1, buckets, self.SLOTS).copy() if data
                       else np.zeros((1, buckets, self.SLOTS), np.uint16))

    def to_bytes(self) -> bytes:
        return self.tables.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (hashes % np.uint64(self.buckets)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (np.asarray(mark, np.int64) * 0x5BD1E995 & (self.buckets - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """True for every key that was added; seldom true for another."""
        marks, first, second = self._places(hashes)
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            found |= (table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        rng = np.random.default_rng(len(hashes))
        for mark, first, second in zip(*self._places(hashes)):
            table, bucket = self.tables[-1], first if (self.tables[-1][first] == 0).any() else second
            for _ in range(200):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = mark
                    break
                slot = rng.integers(self.SLOTS)
                mark, table[bucket, slot] = table[bucket, slot], mark
                bucket = int(self._other(bucket, mark))
            else:
                self.tables = np.concatenate([self.tables, np.zeros_like(self.tables[:1])])
                self.tables[-1][bucket, 0] = mark

    def remove(self, hashes: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, first, second in zip(*self._places(hashes)):
            for table in self.tables[::-1]:
                bucket = next((b for b in (first, second) if (table[b] == mark).any()), None)
                if bucket is not None:
                    table[bucket, np.flatnonzero(table[bucket] == mark)[0]] = 0
                    break


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A digest of the line without outer white space and with A-Z as a-z; None if too short."""
    bare = line.strip(WHITE).lower()
    if len(bare) < min_chars or len(bare.decode()) < min_chars:
        return None
    return hashlib.blake2b(bare, digest_size=16).digest()


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


class LineIndex:
    """Which documents hold which lines, for removing lines held by ``min_docs`` or more.

    Keys are split over at least ``shards`` tasks. When a shard would hold more than about
    ``shard_keys`` distinct keys, the shards are doubled until none does and the filters built anew.
    Lines of fewer than ``min_chars`` code points are never removed. Ids must not be null.
    """

    def __init__(self, spark: SparkSession, shards: int = 64, min_docs: int = 3, min_chars: int = 20,
                 shard_keys: int = 1 << 20):
        self.spark, self.shards, self.min_docs, self.min_chars = spark, shards, min_docs, min_chars
        self.shard_keys = shard_keys
        self.references: list[str] = []
        self.filters: str | None = None

    def _held(self, docs: DataFrame) -> DataFrame:
        """Distinct (key, doc_id) of the documents' lines."""
        min_chars = self.min_chars

        def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                keys = [{line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
                        for text in part.column("text").to_pylist()]
                at = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                yield pa.record_batch([pa.array([k for row in keys for k in sorted(row)], pa.binary()),
                                       part.column("doc_id").take(pa.array(at))], ["key", "doc_id"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(split, f"key binary, doc_id {kind}")

    def _shard(self) -> object:
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _grow(self) -> bool:
        """Double the shards while they hold too many keys; whether the filters must be built anew."""
        before, keys = self.shards, self.spark.read.parquet(*self.references).agg(F.approx_count_distinct("key")).first()[0]
        while keys > self.shards * self.shard_keys:
            self.shards *= 2
        return self.shards > before

    def _of_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """``rows`` joined to the distinct ``keys``, with the rows of one key spread over tasks."""
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
        salted = keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        return rows.withColumn("salt", salt).join(salted, ["key", "salt"]).drop("salt")

    def _live(self, rows: DataFrame) -> DataFrame:
        """Rows (key, doc_id) of the reference table that still hold."""
        return rows.groupBy("key", "doc_id").agg(F.sum("change").alias("change")).where("change > 0")

    def insert(self, docs: DataFrame) -> None:
        """Add documents; those already in the index with the same lines change nothing."""
        self._apply(self._held(docs).withColumn("change", F.lit(1)))

    def delete(self, docs: DataFrame) -> None:
        """Take out the documents whose ``doc_id`` is in ``docs``; unknown ids change nothing."""
        if self.references:
            known = self._live(self.spark.read.parquet(*self.references))
            self._apply(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
                             .select("key", "doc_id", F.lit(-1).alias("change")))

    def _apply(self, changes: DataFrame) -> None:
        path = work_path(self.spark, "line-references")
        if self.references:
            # A change that the table already reflects is dropped, so repeats are harmless.
            known = self._live(self.spark.read.parquet(*self.references)).select("key", "doc_id", F.lit(1).alias("known"))
            changes = (changes.distinct().join(known, ["key", "doc_id"], "left")
                              .where("(change = 1) = (known IS NULL)").drop("known"))
        else:
            changes = changes.distinct()
        changes.write.parquet(path)
        new = self.spark.read.parquet(path).withColumn("new", F.lit(1))
        rows, earlier = new, list(self.references)
        self.references.append(path)
        if self._grow():
            rows, self.filters = self.spark.read.parquet(*self.references).withColumn("new", F.lit(1)), None
        elif earlier:
            old = self.spark.read.parquet(*earlier).withColumn("new", F.lit(0))
            rows = new.unionByName(old.join(new.select("key").distinct(), "key", "left_semi"))
        # Keys whose number of documents crosses the threshold, up or down.
        counts = rows.groupBy("key").agg(F.sum(F.expr("IF(new = 0, change, 0)")).alias("before"),
                                         F.sum("change").alias("after"))
        crossed = counts.select(self._shard(), "key", (F.col("after") >= self.min_docs).alias("add")).where(
            (F.col("before") >= self.min_docs) != F.col("add"))
        filters = (self.spark.read.parquet(self.filters) if self.filters else
                   self.spark.createDataFrame([], "shard int, filter binary"))

        def update(key: tuple, old: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
            table = CuckooFilter(old["filter"].iloc[0] if len(old) else None)
            table.remove(_hashes(moved["key"][~moved["add"]]))
            table.add(_hashes(moved["key"][moved["add"]]))
            return pd.DataFrame({"shard": [key[0]], "filter": [table.to_bytes()]})

        self.filters = work_path(self.spark, "line-filters")
        (filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
                .applyInPandas(update, "shard int, filter binary").write.parquet(self.filters))

    def shared_lines(self, keys: DataFrame) -> DataFrame:
        """Of the distinct ``key`` rows those held by enough documents, with ``last_doc``."""
        def probe(key: tuple, asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(table):
                return pd.DataFrame({"key": []})
            return asked[["key"]][CuckooFilter(table["filter"].iloc[0]).contains(_hashes(asked["key"]))]

        known = (keys.select(self._shard(), "key").groupBy("shard")
                     .cogroup(self.spark.read.parquet(self.filters).groupBy("shard"))
                     .applyInPandas(probe, "key binary"))
        references = self._of_keys(self.spark.read.parquet(*self.references), known)
        live = self._live(references) if len(self.references) > 1 else references
        return (live.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
                    .where(F.col("n") >= self.min_docs).drop("n"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without their shared lines, plus the columns ``n_lines`` and ``n_dropped``.

        Other columns stay; input columns of those two names are replaced. A shared line stays in the indexed document with the largest id that holds it. A
        null text counts as one empty line. Repeated rows are cleaned alike.
        """
        counts, drop = ("n_lines", "n_dropped"), unique_name("drop")
        held = self._held(docs)
        shared = self.shared_lines(held.select("key").distinct())
        drops = (self._of_keys(held, shared).where("doc_id <> last_doc").distinct()
                     .groupBy("doc_id").agg(F.collect_list("key").alias(drop)))
        rows = docs.drop(*counts).join(drops, "doc_id", "left")
        out = StructType([f for f in rows.schema.fields if f.name != drop] + [StructField(c, LongType()) for c in counts])
        min_chars = self.min_chars

        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                texts, n_lines, n_dropped = [], [], []
                for text, keys in zip(part.column("text").to_pylist(), part.column(drop).to_pylist()):
                    lines, gone = (text or "").encode().split(b"\n"), set(keys or ())
                    kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                    texts.append(b"\n".join(kept).decode())
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                new = {"text": pa.array(texts, pa.string()), counts[0]: pa.array(n_lines, pa.int64()),
                       counts[1]: pa.array(n_dropped, pa.int64())}
                yield pa.record_batch([new[c] if c in new else part.column(c) for c in out.names], out.names)

        return rows.mapInArrow(keep, out)
