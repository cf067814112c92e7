"""Benchmark passages in documents, found by the q-gram lemma and verified by alignment.

A passage of n bytes that occurs with at most e edits shares at least n + 1 - q(e + 1) of
its q-grams with the text, all on diagonals close to each other. Documents are scanned
against an index of the benchmark's q-grams; matches are counted in overlapping diagonal
bands, and only bands that reach the bound are aligned, inside the band alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marquee.llm.batches import text_buffer, text_slices
from marquee.llm.shipping import share

MAX_Q = 8
PASSAGE_BYTES, MIN_BYTES = 512, 8
BLOCK_BYTES = 8_000_000


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` bytes from every position on, as one number each."""
    n = max(0, len(data) - q + 1)
    padded, out = np.append(data, np.zeros(2 * MAX_Q, np.uint8)), np.zeros(n, np.uint64)
    for shift in range(MAX_Q):
        whole = padded[shift:shift + (len(padded) - shift) // MAX_Q * MAX_Q].view("<u8")
        out[shift::MAX_Q] = whole[:len(out[shift::MAX_Q])]
    return out & np.uint64(2**(8 * q) - 1)


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)


def cut_passages(items: list[tuple[object, str]], max_error: float) -> dict[int, list[tuple[object, np.ndarray, int]]]:
    """Passages of bounded length with their edit limits, by the longest q-gram that finds them all.

    Of n + 1 - q q-grams e edits destroy at most q e, so one is left if (e + 1) q <= n.
    """
    found: dict[int, list[tuple[object, np.ndarray, int]]] = {}
    for item, text in items:
        data = _lower(np.frombuffer((text or "").encode(), np.uint8))
        for piece in np.array_split(data, max(1, -(-len(data) // PASSAGE_BYTES))):
            edits = int(max_error * len(piece))
            if len(piece) >= MIN_BYTES and edits < len(piece):
                found.setdefault(min(MAX_Q, len(piece) // (edits + 1)), []).append((item, np.ascontiguousarray(piece), edits))
    return found


class PassageIndex:
    """The q-grams of passages that allow the same ``q``."""

    def __init__(self, q: int, passages: list[tuple[object, np.ndarray, int]]):
        self.q, (self.items, self.passages, self.edits) = q, zip(*passages)
        lengths = np.array([len(p) for p in self.passages], np.int64)
        self.limits = np.array(self.edits, np.int64)
        self.needed = lengths + 1 - q * (self.limits + 1)
        grams = np.concatenate([_grams(p, q) for p in self.passages])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.owner = np.repeat(np.arange(len(lengths)), lengths - q + 1)[order]
        self.place = np.concatenate([np.arange(len(p) - q + 1) for p in self.passages])[order]
        first, copies = np.unique(self.grams, return_index=True, return_counts=True)[1:]
        self.copies = np.zeros(len(grams), np.int64)
        self.copies[first] = copies
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[_slot(grams)] = True

    def candidates(self, data: np.ndarray) -> np.ndarray:
        """Rows (passage, first diagonal of the band) that share enough q-grams with the data."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.maybe[_slot(grams)])
        low = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        real = self.grams[low] == grams[at]
        at, low = at[real], low[real]
        times = self.copies[low]
        hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        owner = self.owner[hit]
        # Bands are twice as wide as the drift that the edits allow and start at each drift.
        band = (np.repeat(at, times) - self.place[hit] + PASSAGE_BYTES) // (self.limits[owner] + 1)
        keys = np.concatenate([owner << 36 | band, owner << 36 | np.maximum(band - 1, 0)])
        # A count that several bands share by hash is never too low.
        slot = keys % 999_983
        likely = np.flatnonzero(np.bincount(slot)[slot] >= np.tile(self.needed[owner], 2)) if len(keys) else slot
        # Repeated q-grams of the document count once for each place in the passage.
        pairs = np.unique(keys[likely] << 9 | np.tile(self.place[hit], 2)[likely])
        found, counts = np.unique(pairs >> 9, return_counts=True)
        passage = found >> 36
        enough = counts >= self.needed[passage]
        passage, band = passage[enough], (found & ((1 << 36) - 1))[enough]
        return np.column_stack([passage, band * (self.limits[passage] + 1) - PASSAGE_BYTES])

    def align(self, data: np.ndarray, passage: int, first: int, begin: int, stop: int) -> tuple[int, int, int] | None:
        """The best (start, end, edits) of a passage within the band and the text from ``begin``
        to ``stop``, or None above its limit."""
        wanted, limit = self.passages[passage], self.edits[passage]
        width, n = 2 * (limit + 1) + 1, len(wanted)
        low, high = max(first, begin), min(first + n + width, stop)
        exact = data[low:high].tobytes().find(wanted.tobytes())
        if exact >= 0:
            return low + exact, low + exact + n, 0
        padded = np.full(n + width, 255, np.uint8)  # no UTF-8 text holds byte 255
        padded[low - first:high - first] = data[low:high]
        steps = np.arange(width)
        cost, start = np.zeros(width + 1, np.int64), np.append(first + steps, 0)
        cost[-1] = 2 * n  # beyond the band
        for i, symbol in enumerate(wanted):
            kept, dropped = cost[:-1] + (padded[i:i + width] != symbol), cost[1:] + 1
            use = dropped < kept
            begun = np.where(use, start[1:], start[:-1])
            # Bytes that only the document has: the cheapest earlier diagonal plus the distance.
            reach = np.minimum.accumulate((np.where(use, dropped, kept) - steps) * 4096 + steps)
            cost[:-1], start[:-1] = (reach >> 12) + steps, begun[reach & 4095]
            if cost.min() > limit:  # costs never fall from one byte to the next
                return None
        best = int(np.argmin(cost))
        return min(max(int(start[best]), begin), stop), max(min(first + best + n, stop), begin), int(cost[best])

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Rows (text, passage, start, end, edits); of overlapping finds of a passage the best stays.

        Each text ends one byte before the next of ``offsets``. A band that reaches over several
        texts is aligned in each of them alone.
        """
        found: list[tuple[int, int, int, int, int]] = []
        last: dict[tuple[int, int], int] = {}
        for passage, first in self.candidates(data).tolist():
            n, limit = len(self.passages[passage]), self.edits[passage]
            reach = np.searchsorted(offsets, [max(first, 0), first + n + 2 * limit + 3])
            for text in range(max(int(reach[0]) - 1, 0), min(int(reach[1]), len(offsets) - 1)):
                begin, stop = int(offsets[text]), int(offsets[text + 1]) - 1
                if min(first + n + 2 * limit + 3, stop) - max(first, begin) < n - limit:
                    continue  # too short for the passage
                hit = self.align(data, passage, first, begin, stop)
                if hit is None:
                    continue
                row, before = (text, passage, *hit), last.get((text, passage))
                if before is None or hit[0] >= found[before][3]:
                    last[text, passage] = len(found)
                    found.append(row)
                elif hit[2] < found[before][4]:
                    found[before] = row
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.1, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each benchmark passage in a text: id, item, ``start``, ``end`` and ``edits``.

    ``start`` and ``end`` are UTF-8 byte positions. Up to ``max_error`` edits per byte are
    allowed; A-Z equal a-z. Items of more than 512 bytes are searched in equal passages.
    Null texts and items under eight bytes match nothing; repeated items count once. The
    benchmark is read in blocks of about 8 MB, each of which is one scan of the documents.
    """
    spark = docs.sparkSession
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((rows, "id"), (items, "item"))]
    item_type = to_arrow_type(items.schema["item"].dataType)
    schema = f"id {kinds[0]}, item {kinds[1]}, start long, end long, edits long"
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    out = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        index = share(spark, [PassageIndex(q, passages) for q, passages in
                              cut_passages([(r["item"], r["text"]) for r in own], max_error).items()])

        def scan(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for part in text_slices(batches):
                # Byte 255, which no UTF-8 text holds, keeps neighbouring texts apart.
                data, offsets = text_buffer(part.column("text"))
                data = _lower(np.insert(data, offsets[1:], 255))
                offsets = offsets + np.arange(len(offsets))
                found = [(text, passages.items[passage], start - offsets[text], end - offsets[text], edits)
                         for passages in known for text, passage, start, end, edits in passages.matches(data, offsets)]
                at = pa.array([f[0] for f in found], pa.int64())
                yield pa.record_batch(
                    [part.column("id").take(at), pa.array([f[1] for f in found]).cast(item_type),
                     *(pa.array([f[k] for f in found], pa.int64()) for k in (2, 3, 4))],
                    ["id", "item", "start", "end", "edits"])

        out = out.union(rows.mapInArrow(scan, schema))
    return out.distinct().withColumnsRenamed({"id": id_col, "item": item_col})
