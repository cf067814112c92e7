"""Removal of word passages that an earlier document holds, with an FM-index per shard.

The index of a shard is the Burrows-Wheeler transform of its strings, kept in a wavelet
matrix of packed bits. The suffixes that start with a passage's last words are looked up;
backward search then narrows them one word at a time, for all windows of the shard at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.batches import text_slices
from marquee.llm.hashing import gram_hash, mix, prefix_sums
from marquee.llm.repeats import merged, repeated_spans, word_symbols
from marquee.llm.suffixes import sort_suffixes
from marquee.session import unique_name

LOOKED_UP = 16


class WaveletMatrix:
    """Rank queries on a sequence of small numbers, one packed bit vector for each bit."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (sequence >> shift & 1).astype(bool)
            padded = np.append(ones, np.zeros(64 - len(ones) % 64, bool))
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((shift, words, counts, int((~ones).sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def place(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where occurrences of each symbol ahead of ``before`` end, in the order of the last bit."""
        for shift, words, counts, zeros in self.levels:
            ones = counts[before >> 6] + np.bitwise_count(
                words[before >> 6] & ((np.uint64(1) << (before & 63).astype(np.uint64)) - np.uint64(1)))
            before = np.where(symbols >> shift & 1 == 1, zeros + ones, before - ones)
        return before


class FMIndex:
    """Backward search over a text of symbols; ``depth`` bounds the length of patterns."""

    def __init__(self, text: np.ndarray, depth: int):
        ranks = sort_suffixes(text, np.full(len(text), len(text)), 1, depth)
        self.suffixes = np.argsort(ranks, kind="stable")
        symbols = int(text.max()) + 1
        self.matrix = WaveletMatrix(text[self.suffixes - 1], symbols.bit_length())
        every = np.arange(symbols)
        # From a place in the matrix to the number of the suffix that begins with the symbol.
        self.shift = (np.cumsum(np.bincount(text, minlength=symbols)) - np.bincount(text, minlength=symbols)
                      - self.matrix.place(every, np.zeros(symbols, np.int64)))

    def look_up(self, text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with the ``length`` symbols found at each place of the text."""
        grams = gram_hash(prefix_sums(mix(text.astype(np.uint64) + np.uint64(1))), length)
        # Suffixes shorter than that differ from all others.
        named = np.append(grams, np.arange(len(text) - len(grams), dtype=np.uint64))[self.suffixes]
        first = np.flatnonzero(np.append(True, named[1:] != named[:-1]))
        group = np.empty(len(text), np.int64)
        group[self.suffixes] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(text))))
        return first[group[at]], np.append(first[1:], len(text))[group[at]]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one symbol in front of each pattern; ``low`` to ``high`` are its suffixes."""
        both = self.matrix.place(np.tile(symbols, 2), np.concatenate([low, high])) + np.tile(self.shift[symbols], 2)
        return both[:len(low)], both[len(low):]


def earlier_words(symbols: np.ndarray, starts: np.ndarray, windows: np.ndarray, docs: np.ndarray,
                  length: int) -> np.ndarray:
    """Which windows of the strings also start in a string of a document with a smaller rank."""
    codes = np.unique(symbols, return_inverse=True)[1] + 1
    text = np.insert(codes, np.append(starts[1:], len(codes)), 0)  # zero ends a string
    strings = starts + np.arange(len(starts))
    index = FMIndex(text, length)
    owner = docs[np.searchsorted(strings, index.suffixes, "right") - 1]
    at = np.repeat(strings - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    known, open_ = min(LOOKED_UP, length), np.arange(len(at))
    low, high = index.look_up(text, at + length - known, known)
    for back in reversed(range(-1, length - known)):
        # What is left of a window that occurs once, in its own string, occurs nowhere else.
        more = high - low > 1
        low, high, open_ = low[more], high[more], open_[more]
        if back >= 0:
            low, high = index.extend(text[at[open_] + back], low, high)
    flags = np.zeros(len(at), bool)
    if len(open_):
        first = np.minimum.reduceat(np.append(owner, owner.max()), np.column_stack([low, high]).ravel())[::2]
        flags[open_] = first < np.repeat(docs, windows)[open_]
    return flags


def remove_repeated_words(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with ``kept`` (its words joined by single spaces), ``n_words`` and ``n_removed``.

    Every word covered by a window of ``min_words`` whose words also start in a document
    with a smaller ``doc_id`` goes. Windows are judged on the input. Words are runs of
    characters other than ASCII white space. Input columns of those names are replaced.
    Repeated rows are the same document; null texts have no words.
    """
    new = ("kept", "n_words", "n_removed")
    starts, ends = unique_name("starts"), unique_name("ends")
    spans = repeated_spans(docs, min_words, 8, word_symbols, earlier_words, earlier=True)
    rows = docs.drop(*new).join(spans.withColumnsRenamed({"starts": starts, "ends": ends}), "doc_id", "left")
    out = StructType([f for f in rows.schema.fields if f.name not in (starts, ends)]
                     + [StructField("kept", StringType()), *(StructField(c, LongType()) for c in new[1:])])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, counts, removed = [], [], []
            for text, low, high in zip(part.column("text").to_pylist(), part.column(starts).to_pylist(),
                                       part.column(ends).to_pylist()):
                words = (text or "").encode().split()
                low, high = merged(np.array(low or [], np.int64), np.array(high or [], np.int64))
                kept = [w for a, b in zip(np.append(0, high), np.append(low, len(words))) for w in words[a:b]]
                texts.append(b" ".join(kept).decode())
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            made = dict(zip(new, (pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()))))
            yield pa.record_batch([made[c] if c in made else part.column(c) for c in out.names], out.names)

    return rows.mapInArrow(remove, out)
