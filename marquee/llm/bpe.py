"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Each text is cut by a split pattern and every piece is encoded on its own. For a piece,
the encoder stores per byte prefix the last token of that prefix's encoding. Exactly one
vocabulary token that ends a prefix is compatible with the stored token before it, so a
piece is encoded left to right without a merge queue, bytes can be appended without
touching earlier entries, and an edit only recomputes entries after it.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_slices
from marquee.llm.shipping import share

# The split pattern of the public byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_PIECES = 800_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """The two tokens whose merge completes ``token``; None if merging never completes it."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best == len(ranks):
            return None
        i = joined.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class Vocabulary:
    """Ranks plus, for each token, the pair whose merge forms it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves = {rank: (rank, rank) if len(token) == 1 else _last_merge(token, ranks)
                       for token, rank in ranks.items()}
        self.usable = {token: rank for token, rank in ranks.items() if self.halves[rank]}
        self.known: dict[int, bool] = {}
        self.pieces = PieceCache(self)

    def fits(self, pair: int) -> bool:
        """Whether no merge ever crosses the border between two tokens, packed as one number.

        The merges that formed both tokens are undone from the latest to the earliest.
        If the two tokens that then touch could have merged before the step just undone,
        the border would not have survived.
        """
        if len(self.known) > 2_000_000:
            self.known.clear()
        self.known[pair] = survives = self._border_survives(pair >> 32, pair & 0xFFFFFFFF)
        return survives

    def _border_survives(self, a: int, b: int) -> bool:
        before = len(self.ranks) + 1
        while True:
            if self.ranks.get(self.tokens[a] + self.tokens[b], before) < before:
                return False
            a_whole, b_whole = len(self.tokens[a]) == 1, len(self.tokens[b]) == 1
            if a_whole and b_whole:
                return True
            # Of two equal merges the left one runs first, hence the +1 on the right.
            if b_whole or (not a_whole and a > b):
                before, a = a, self.halves[a][1]
            else:
                before, b = b + 1, self.halves[b][0]


class PrefixEncoder:
    """The encoding of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; entries of earlier prefixes stay as they are."""
        v, last, start = self.vocabulary, self.last, len(self.data)
        self.data = data = self.data + more
        usable, known = v.usable.get, v.known
        for end in range(start + 1, len(data) + 1):
            for begin in range(end - 1, max(-1, end - v.longest - 1), -1):
                token = usable(data[begin:end])
                if token is None:
                    continue
                if begin:
                    pair = last[begin] << 32 | token
                    fits = known.get(pair)
                    if not (v.fits(pair) if fits is None else fits):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start`` to ``stop``, keeping what precedes them."""
        rest = self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        """Token ids, read from the last prefix backwards."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


class PieceCache(dict):
    """Encoded pieces as packed 32-bit ids; emptied when it holds too many."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __reduce__(self):
        return PieceCache, (self.vocabulary,)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoder(self.vocabulary, data).tokens()
        if len(self) >= CACHED_PIECES:
            self.clear()
        packed = self[piece] = array("i", ids).tobytes()
        return packed


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row (id, ``ids`` array<int>) per row of ``docs``, in any number of repeats.

    A null or empty text has no tokens. Other columns are not read. Texts are encoded
    whole; text that looks like a special token is ordinary text.
    """
    # A worker process keeps the broadcast object, and so its encoded pieces, between tasks.
    # Its size is that of the vocabulary.
    shared = share(docs.sparkSession, Vocabulary(ranks))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, cache = regex.compile(pattern).findall, shared.value.pieces
        for part in text_slices(batches):
            packed = [b"".join(map(cache.__getitem__, split(text or "")))
                      for text in part.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.record_batch([part.column("id"), ids], ["id", "ids"])

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return (rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")
                .withColumnRenamed("id", id_col))


def decoder(ranks: dict[bytes, int]) -> Callable[..., Column]:
    """A column function that turns a list of token ids into the bytes they stand for.

    A null list gives no bytes.
    """
    tokens = {rank: token for token, rank in ranks.items()}

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: b"" if x is None else b"".join(map(tokens.__getitem__, x.tolist())))

    return decode
