"""Removal of repeated byte strings with prefix-free parsing.

A text is cut into phrases wherever a rolling hash triggers, so repeats are cut alike.
Only the dictionary of distinct phrases and the parse, a short sequence of phrase ranks,
are suffix-sorted. Together they give the order of all suffixes of the text: first by the
rest of the phrase, then by the parse that follows. Repeats are neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marquee.llm.batches import text_buffer, text_slices
from marquee.llm.hashing import BYTE_VALUES, gram_hash, prefix_sums, span_hash
from marquee.llm.repeats import byte_symbols, merged, repeated_spans
from marquee.session import unique_name

TRIGGER_BYTES, MEAN_PHRASE = 8, 32


def sort_suffixes(first: np.ndarray, ends: np.ndarray, known: int, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` symbols or more, equal ones equal.

    ``first`` orders the suffixes by ``known`` symbols; a suffix stops at its place in
    ``ends``. Each pass doubles the number of symbols compared and sorts only suffixes
    that still share their rank.
    """
    ranks, open_ = np.empty(len(first), np.int64), np.argsort(first, kind="stable")
    group, follows, over = np.zeros(len(first), np.int64), first[open_], np.zeros(len(first), bool)
    while True:
        # Suffixes of a group take its rank plus the number of smaller ones in it.
        place = np.arange(len(open_))
        new_group = np.append(True, group[1:] != group[:-1])[:len(open_)]
        new = new_group | np.append(True, follows[1:] != follows[:-1])[:len(open_)]
        start = np.maximum.accumulate(np.where(new, place, 0))
        ranks[open_] = group + start - np.maximum.accumulate(np.where(new_group, place, 0))
        open_ = open_[~(over | new & np.append(new[1:], True)[:len(open_)])]
        if known >= depth or not len(open_):
            return ranks
        over = open_ + known >= ends[open_]
        group, follows = ranks[open_], np.where(over, 0, ranks[np.minimum(open_ + known, len(ranks) - 1)] + 1)
        order = np.lexsort((follows, group))
        open_, group, follows, over, known = open_[order], group[order], follows[order], over[order], 2 * known


def corpus_order(text: np.ndarray, strings: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Order the positions ``at`` by the text that follows them, ``depth`` bytes or more.

    Each string ends with byte 255, which UTF-8 text does not hold.
    """
    triggers = np.flatnonzero(gram_hash(prefix_sums(BYTE_VALUES[text]), TRIGGER_BYTES) % np.uint64(MEAN_PHRASE) == 0)
    last = np.append(strings[1:], len(text))
    inside = last[np.searchsorted(strings, triggers, "right") - 1] - triggers > TRIGGER_BYTES
    starts = np.union1d(strings, triggers[inside])
    # A phrase includes the trigger that ends it, or the end of its string.
    limit = last[np.searchsorted(strings, starts, "right") - 1]
    ends = np.minimum(np.append(starts[1:], len(text)) + TRIGGER_BYTES, limit)
    _, kept, phrase = np.unique(span_hash(prefix_sums(BYTE_VALUES[text]), starts, ends),
                                return_index=True, return_inverse=True)

    sizes = (ends - starts)[kept]
    base = np.cumsum(sizes) - sizes
    stops = np.repeat(base + sizes, sizes)
    where = np.arange(sizes.sum())
    dictionary = text[np.repeat(starts[kept] - base, sizes) + where].astype(np.int64) + 1
    packed = np.zeros(len(dictionary), np.int64)
    for i in range(6):  # six symbols of nine bits
        packed = packed << 9 | np.where(where + i < stops, dictionary[np.minimum(where + i, len(dictionary) - 1)], 0)
    suffix = sort_suffixes(packed, stops, 6, min(int(sizes.max()), depth))
    parse = suffix[base][phrase]
    follows = sort_suffixes(parse, np.full(len(parse), len(parse)), 1, depth)

    own = np.searchsorted(starts, at, "right") - 1
    rest = suffix[base[phrase[own]] + at - starts[own]]
    return np.lexsort((np.append(follows, -1)[own + 1], rest))


def repeated_bytes(symbols: np.ndarray, starts: np.ndarray, windows: np.ndarray, docs: np.ndarray,
                   length: int) -> np.ndarray:
    """Which windows of the strings also start at another place of them."""
    text = np.insert(symbols, np.append(starts[1:], len(symbols)), 255)
    strings = starts + np.arange(len(starts))
    at = np.repeat(strings - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    order = corpus_order(text, strings, at, length)
    hashes = span_hash(prefix_sums(BYTE_VALUES[text]), at, at + length)[order]
    same = np.append(hashes[1:] == hashes[:-1], False)
    flags = np.zeros(len(at), bool)
    flags[order] = same | np.append(False, same[:-1])
    return flags


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``docs`` with the column ``kept`` (binary) and the counts ``n_bytes``, ``n_removed``, ``n_spans``.

    Every byte covered by a string of ``min_bytes`` that also starts anywhere else in the
    corpus goes. Strings lie within one document and are judged on the input. Input columns
    of those names are replaced. Repeated rows are repeats of each other; null texts are empty.
    """
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    starts, ends = unique_name("starts"), unique_name("ends")
    spans = repeated_spans(docs, min_bytes, 48, byte_symbols, repeated_bytes, earlier=False)
    rows = docs.drop(*new).join(spans.withColumnsRenamed({"starts": starts, "ends": ends}), "doc_id", "left")
    out = StructType([f for f in rows.schema.fields if f.name not in (starts, ends)]
                     + [StructField("kept", BinaryType()), *(StructField(c, LongType()) for c in new[1:])])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_buffer(part.column("text"))
            texts, removed, n_spans = [], [], []
            for i, (low, high) in enumerate(zip(part.column(starts).to_pylist(), part.column(ends).to_pylist())):
                low, high = merged(np.array(low or [], np.int64), np.array(high or [], np.int64))
                own = data[offsets[i]:offsets[i + 1]].tobytes()
                texts.append(b"".join(own[a:b] for a, b in zip(np.append(0, high), np.append(low, len(own)))))
                removed.append(int((high - low).sum()))
                n_spans.append(len(low))
            made = dict(zip(new, (pa.array(texts, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                                  pa.array(n_spans, pa.int64()))))
            yield pa.record_batch([made[c] if c in made else part.column(c) for c in out.names], out.names)

    return rows.mapInArrow(remove, out)
