"""Long passages that occur more than once in a corpus, found in bounded tasks.

A window is ``length`` consecutive symbols (bytes or words) of one document. Its anchor is
the rarest-looking short gram inside: the one with the smallest hash. Equal windows have
equal anchors at equal offsets, so windows need only be compared under the same anchor.

1. Neighbouring windows with one anchor form a run. Runs are counted by their whole
   content; where a run repeats, all of its windows do.
2. What is left are runs whose anchor also occurs with other content, as at the ends of a
   shared passage. One copy of each is cut out of its document and dealt by anchor over
   shards, where an index compares them window by window.
3. Anchors with too much different content for one shard are compared by the hash of each
   window instead, which needs no group to be in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_buffer, text_slices
from marquee.llm.hashing import BYTE_VALUES, gram_hash, mix, prefix_sums, span_hash
from marquee.session import work_path

SEGMENT = 1 << 20
SHARD_BYTES = 4_000_000
WHITE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])

#: Symbols of one slice of texts, and where each text's symbols begin.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: (symbols of all strings, string starts, windows in each, document ranks, length) -> found windows
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than white space, within its text."""
    black = ~WHITE[data]
    before, after = np.append(False, black[:-1]), np.append(black[1:], False)
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(black & ~before), np.flatnonzero(black & ~after) + 1


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word.

    Every place in a word has a random factor of its own: in words of a thousand bytes the
    powers of one base can be made to cancel out.
    """
    starts, ends = word_spans(data, offsets) if len(data) else (offsets[:0], offsets[:0])
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    values = BYTE_VALUES[data[np.repeat(starts, sizes) + place]] * (mix((place + 1).astype(np.uint64)) | np.uint64(1))
    sums = np.add.reduceat(values, firsts) if len(starts) else values
    return mix(sums + sizes.astype(np.uint64)), np.searchsorted(starts, offsets)


def _values(symbols: np.ndarray) -> np.ndarray:
    return BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols


def window_runs(symbols: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Iterator[np.ndarray]:
    """Columns (text, start, windows, anchor, content hash) of the runs in a slice of texts."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for low in range(0, len(symbols) - length + 1, SEGMENT):
        sums = prefix_sums(_values(symbols[low:low + SEGMENT + length - 1]))
        grams = gram_hash(sums, gram)
        # The place in the low bits makes the leftmost of equal grams the smallest.
        least, wide, reach = grams & ~np.uint64(2**22 - 1) | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while 2 * wide <= reach:
            least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
        if reach > wide:
            least = np.minimum(least[:wide - reach], least[reach - wide:])
        place = (least & np.uint64(2**22 - 1)).astype(np.int64)
        at = np.flatnonzero(ends[low:low + len(place)] - low - np.arange(len(place)) >= length)
        if not len(at):
            continue
        first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(place[at]) != 0)))
        start, count = at[first], np.diff(np.append(first, len(at)))
        text = np.searchsorted(offsets, start + low, "right") - 1
        yield np.array([text, start + low - offsets[text], count, grams[place[start]].view(np.int64),
                        span_hash(sums, start, start + count - 1 + length).view(np.int64)])


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as disjoint spans that do not touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])[:len(start)]
    return start[new], reach[np.append(new[1:], True)[:len(start)]]


def repeated_spans(docs: DataFrame, length: int, gram: int, symbols: Symbols, match: Matcher,
                   earlier: bool, most_strings: int = 4000) -> DataFrame:
    """Where windows of ``docs`` repeat: per doc_id the lists ``starts`` and ``ends``.

    A window counts if it also starts anywhere else or, with ``earlier``, in a document with
    a smaller ``doc_id``. Spans are in symbols, may overlap, and cover whole windows.
    Documents without any have no row. Null texts are empty. ``most_strings`` bounds the
    different contents of an anchor that a shard compares.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def list_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for text, start, count, anchor, content in window_runs(*symbols(*text_buffer(part.column("text"))), length, gram):
                yield pa.record_batch([part.column("doc_id").take(pa.array(text)), *map(pa.array, (start, count, anchor, content))],
                                      ["doc_id", "start", "windows", "anchor", "content"])

    path = work_path(spark, "window-runs")
    texts.mapInArrow(list_runs, f"doc_id {kind}, start long, windows long, anchor long, content long").write.parquet(path)
    runs = spark.read.parquet(path)
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min("doc_id").alias("first_doc"))
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("strings"))
    telling = contents.join(anchors, "anchor").where("times > 1 OR strings > 1")
    covered = F.col("first_doc") < F.col("doc_id") if earlier else F.col("times") > 1
    path = work_path(spark, "telling-runs")
    (runs.join(telling, ["anchor", "content"])
         .select("doc_id", "start", "windows", "anchor", "strings", covered.alias("covered"),
                 ((F.col("strings") > 1) & F.col("doc_id").eqNullSafe(F.col("first_doc"))).alias("compare"))
         .where("covered OR compare").write.parquet(path))
    telling = spark.read.parquet(path)

    strings = _cut_out(texts, telling.where("compare"), length, symbols, kind)
    few = F.col("strings") <= most_strings
    volume = strings.where(few).agg(F.sum(F.octet_length("symbols"))).first()[0] or 0
    unit = np.uint8 if symbols is byte_symbols else np.uint64
    found = _compare_in_shards(strings.where(few), -(-volume // SHARD_BYTES), length, match, unit, kind).union(
        _compare_by_hash(strings.where(~few), length, earlier, unit, kind))
    spans = telling.where("covered").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))
    return (spans.union(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
                 .select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")))


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int, symbols: Symbols, kind: str) -> DataFrame:
    """The symbols of the wanted runs, read from their documents and written to the shared folder."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "strings")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values, offsets = symbols(*text_buffer(part.column("text")))
            runs = part.column("runs")
            owner, flat = np.repeat(np.arange(len(part)), np.diff(runs.offsets)), runs.flatten()
            start, windows = (flat.field(i).to_numpy() for i in (0, 1))
            low = offsets[owner] + start
            held = [values[a:b].tobytes() for a, b in zip(low, low + windows - 1 + length)]
            yield pa.record_batch([part.column("doc_id").take(pa.array(owner)), *(flat.field(i) for i in range(4)),
                                   pa.array(held, pa.binary())],
                                  ["doc_id", "start", "windows", "anchor", "strings", "symbols"])

    path = work_path(texts.sparkSession, "run-strings")
    (texts.join(lists, "doc_id").mapInArrow(cut, f"doc_id {kind}, start long, windows long, anchor long, strings long, symbols binary")
          .write.parquet(path))
    return texts.sparkSession.read.parquet(path)


def _flagged_spans(doc_ids: pd.Series, start: np.ndarray, windows: np.ndarray, flags: np.ndarray, length: int) -> pd.DataFrame:
    """Spans over consecutive flagged windows of each run."""
    run = np.repeat(np.arange(len(windows)), windows)[flags]
    at = np.flatnonzero(flags) - (np.cumsum(windows) - windows)[run]
    new = np.append(True, (np.diff(run) != 0) | (np.diff(at) != 1))[:len(at)]
    last = np.append(new[1:], True)[:len(at)]
    return pd.DataFrame({"doc_id": doc_ids.iloc[run[new]].to_numpy(), "start": start[run[new]] + at[new],
                         "end": start[run[last]] + at[last] + length})


def _compare_in_shards(strings: DataFrame, shards: int, length: int, match: Matcher, unit: type,
                       kind: str) -> DataFrame:
    """Index the strings of a shard and look up each of their windows in it."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        windows, start = rows["windows"].to_numpy(), rows["start"].to_numpy()
        symbols = np.frombuffer(b"".join(rows["symbols"]), unit)
        sizes = windows - 1 + length
        flags = match(symbols, np.cumsum(sizes) - sizes, windows, np.unique(rows["doc_id"], return_inverse=True)[1], length)
        return _flagged_spans(rows["doc_id"], start, windows, flags, length)

    return (strings.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(max(shards, 1))))
                   .groupBy("shard").applyInPandas(compare, f"doc_id {kind}, start long, end long"))


def _compare_by_hash(strings: DataFrame, length: int, earlier: bool, unit: type, kind: str) -> DataFrame:
    """The same for anchors with very many strings: count every window by anchor and hash."""
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                windows = part.column("windows").to_numpy()
                values = np.frombuffer(b"".join(part.column("symbols").to_pylist()), unit)
                sizes = windows - 1 + length
                run = np.repeat(np.arange(len(part)), windows)
                at = np.arange(len(run)) - (np.cumsum(windows) - windows)[run]
                place = (np.cumsum(sizes) - sizes)[run] + at
                hashes = span_hash(prefix_sums(_values(values)), place, place + length)
                yield pa.record_batch([part.column("doc_id").take(pa.array(run)), part.column("anchor").take(pa.array(run)),
                                       pa.array(part.column("start").to_numpy()[run] + at), pa.array(hashes.view(np.int64))],
                                      ["doc_id", "anchor", "start", "window"])

    rows = strings.select("doc_id", "start", "windows", "anchor", "symbols").mapInArrow(
        explode, f"doc_id {kind}, anchor long, start long, window long")
    shared = (rows.groupBy("anchor", "window").agg(F.count("*").alias("times"), F.min("doc_id").alias("first_doc"))
                  .where("times > 1"))
    found = rows.join(shared, ["anchor", "window"])
    return (found.where("first_doc < doc_id") if earlier else found).select(
        "doc_id", "start", (F.col("start") + length).alias("end"))
