"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at one place, a group of tokens
ends; tokens of one group are linked. The ends of both sides are merged in order: binary
searches on the diagonals of the merge path cut it into pieces of equal work, which are
merged independently. A piece tells which tokens overlap and where a group ends; pieces are
then stitched, because a group can reach over their borders.

Links are counted in blocks of texts. A block lists its distinct token pairs once, so joining
it with the counts of the whole corpus moves one row per pair and block, not per document.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marquee.llm.batches import text_slices
from marquee.llm.shipping import share
from marquee.session import work_path

PIECE_WORK, BLOCK_BYTES, ENCODE_BYTES = 1 << 14, 4_000_000, 500_000
CACHED_CHUNKS = 400_000

# Neither kind of vocabulary joins text across the start of " word" after another word, so
# texts are cut there and each chunk is encoded once. Other white space stays inside a chunk.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" [{SPACE}]*[^{SPACE}]*(?:(?! [^{SPACE}])[{SPACE}]+[^{SPACE}]*)*")


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others for U+0100 onwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a piece tokenizer (B), with the bytes of their tokens."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        self.a = Tokenizer.from_str(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_level_alphabet()
        ids = self.a.get_vocab(with_added_tokens=True)
        names = {i: name for name, i in ids.items()}
        self.a_bytes = [bytes(alphabet.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for name in [self.b.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        # Every id as text with what follows it inside its side of a group, and at the side's end.
        self.a_names, self.b_names = (np.array([[f"{i}{end}" for i in range(n)] for end in ends], object)
                                      for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")))

        if any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(len(self.b_bytes))):
            raise ValueError("pieces that reach over two words are not supported")
        #: The ids of known chunks on both sides, as 32-bit numbers, and chunks that they do not spell.
        self.a_ids: dict[str, bytes] = {}
        self.b_ids: dict[str, bytes] = {}
        self.lossy: set[str] = set()

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text on both sides; none where the tokens do not spell the text."""
        chunks = [CHUNK.findall(" " + text) if text else [] for text in texts]
        new = list(set().union(*chunks).difference(self.a_ids))
        for chunk, a, b in zip(new, self.a.encode_batch_fast(new, add_special_tokens=False),
                               self.b.encode([chunk[1:] for chunk in new], num_threads=1)):
            a, wanted = a.ids, chunk.encode()
            self.a_ids[chunk], self.b_ids[chunk] = array("i", a).tobytes(), array("i", b).tobytes()
            if b"".join([self.a_bytes[i] for i in a]) != wanted or b"".join([self.b_bytes[i] for i in b]) != wanted:
                self.lossy.add(chunk)
        for own in chunks:
            if self.lossy and not self.lossy.isdisjoint(own):
                own = []
            yield tuple(np.frombuffer(b"".join(map(side.__getitem__, own)), np.int32) for side in (self.a_ids, self.b_ids))
        if len(self.a_ids) > CACHED_CHUNKS:  # frequent chunks came first and stay
            for chunk in new:
                del self.a_ids[chunk], self.b_ids[chunk]
            self.lossy.difference_update(new)


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``work`` merged ends begin in two sorted arrays; of equal ends, a's come first."""
    diagonal = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        more = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_], high[open_] = np.where(more, middle + 1, low[open_]), np.where(more, high[open_], middle)
    return low, diagonal - low


def merge_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The overlaps of a piece, one for each distinct end: the end, the tokens of both sides
    that reach up to it, and whether both end there."""
    ends = np.concatenate([a, b])
    ends.sort(kind="stable")
    ends = ends[np.diff(ends, prepend=-1) != 0]
    i, j = np.searchsorted(a, ends), np.searchsorted(b, ends)
    return ends, i, j, (np.append(a, -1)[i] == ends) & (np.append(b, -1)[j] == ends)


def groups_of(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from the ends of the tokens of two sides that cut the same bytes."""
    at_a, at_b = merge_pieces(a, b, work)
    group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    pieces = [(ends, i + i0, j + j0, both) for i0, i1, j0, j1 in zip(at_a, at_a[1:], at_b, at_b[1:])
              for ends, i, j, both in [merge_piece(a[i0:i1], b[j0:j1])]]
    if pieces:
        ends, i, j, both = map(np.concatenate, zip(*pieces))
        # Equal ends that a border parted close one group; groups number on across borders.
        parted = np.flatnonzero(np.diff(ends) == 0)
        both[parted] = True
        i, j, both = (np.delete(column, parted + 1) for column in (i, j, both))
        group_a[i] = group_b[j] = np.cumsum(both) - both
    return group_a, group_b


def linked_pairs(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Columns (group, A id, B id, links): each distinct id pair of a group with its occurrences."""
    sides = []
    for group, ids in ((group_a, ids_a), (group_b, ids_b)):
        held, times = np.unique(group << 32 | ids, return_counts=True)
        sides.append((held >> 32, held & (2**32 - 1), times))
    (ga, a, ta), (gb, b, tb) = sides
    first, width = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right") - np.searchsorted(gb, ga)
    left = np.repeat(np.arange(len(ga)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + first[left]
    return ga[left], a[left], b[right], ta[left] * tb[right]


def align_block(pair: TokenizerPair, texts: pa.Array) -> tuple[dict[str, pa.Array], dict[str, pa.Array]]:
    """Figures and links of each text of a block, and the block's distinct pairs in order."""
    sizes, ids = ([], []), ([], [])
    for part in text_slices([pa.record_batch([texts], ["text"])], max_bytes=ENCODE_BYTES):
        for both in pair.encode(part.column("text").to_pylist()):
            for side in (0, 1):
                sizes[side].append(len(both[side]))
                ids[side].append(both[side])
    (n_a, n_b), (a, b) = (np.array(s, np.int64) for s in sizes), (np.concatenate(i).astype(np.int64) for i in ids)
    group_a, group_b = groups_of(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
    owner = np.zeros(group_a[-1] + 1 if len(a) else 0, np.int64)
    owner[group_a] = np.repeat(np.arange(len(texts)), n_a)

    # All ids by group, A's before B's, as text with the separator that follows them.
    names = np.concatenate([named[(np.diff(group, append=-1) != 0).astype(np.int8), ids] for named, group, ids in
                            ((pair.a_names, group_a, a), (pair.b_names, group_b, b))])
    names = names[np.argsort(np.concatenate([group_a, group_b]), kind="stable")]
    stops = np.cumsum(n_a + n_b).tolist()
    digests = [sha256("".join(names[start:stop])[:-1].encode()).hexdigest() if stop > start else ""
               for start, stop in zip([0, *stops], stops)]

    group, a, b, links = linked_pairs(group_a, a, group_b, b)
    # Per text and id pair the number of links, then the pairs of the whole block.
    scale = len(pair.b_sizes)
    held, back = np.unique((owner[group] * len(pair.a_sizes) + a) * scale + b, return_inverse=True)
    times = np.bincount(back, links, len(held)).astype(np.int64)
    doc, code = np.divmod(held, len(pair.a_sizes) * scale)
    codes, slots, holders = np.unique(code, return_inverse=True, return_counts=True)
    lists = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
    figures = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, minlength=len(texts)),
               "n_links": np.bincount(doc, times, len(texts)).astype(np.int64)}
    return ({name: pa.array(values) for name, values in figures.items()}
            | {"groups_sha256": pa.array(digests), "slots": pa.ListArray.from_arrays(lists, pa.array(slots.astype(np.int32))),
               "times": pa.ListArray.from_arrays(lists, pa.array(times))},
            {"a": pa.array(codes // scale), "b": pa.array(codes % scale), "holders": pa.array(holders)})


FIGURES = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}


def align_tokens(docs: DataFrame, pair: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens and count how widely its links occur; ``pair`` is from ``load_pair``.

    One row per row of ``docs``: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``groups_sha256`` (a digest of the ids, as in ``a1,a2|b1;a3|b2``), ``n_best`` (links that no
    other link of the same A token exceeds in documents) and ``count_sum`` (for all links
    together, how many documents hold the link's pair). Null and empty texts, and texts that a
    tokenizer does not spell out in full, have no tokens. Repeated rows count as documents of
    their own; other columns play no role.
    """
    spark = docs.sparkSession
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    columns = {"block": "string", "id": kind, **FIGURES, "slots": "array<int>", "times": "array<long>",
               "a": "long", "b": "long", "holders": "long"}
    schema = StructType.fromDDL(", ".join(f"{name} {type_}" for name, type_ in columns.items()))
    types = [(field.name, to_arrow_type(field.dataType)) for field in schema.fields]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=BLOCK_BYTES):
            texts, pairs = align_block(pair.value.tokenizers, part.column("text"))
            block = uuid.uuid4().hex
            for made in (texts | {"id": part.column("id")}, pairs):
                n = len(next(iter(made.values())))
                made["block"] = pa.array([block] * n, pa.string())
                yield pa.record_batch([made[name].cast(type_) if name in made else pa.nulls(n, type_)
                                       for name, type_ in types], [name for name, _ in types])

    path = work_path(spark, "aligned-blocks")
    rows.mapInArrow(align, schema).write.parquet(path)
    blocks = spark.read.parquet(path)

    pairs = blocks.where("holders IS NOT NULL").select("block", "a", "b", "holders")
    totals = pairs.groupBy("a", "b").agg(F.sum("holders").alias("docs"))
    # A token of A has at most as many partners as B has tokens.
    best = F.col("docs") == F.max("docs").over(Window.partitionBy("a"))
    known = pairs.join(totals.withColumn("best", best), ["a", "b"]).select(
        F.col("block").alias("of_block"), "a", "b", "docs", "best")
    texts = blocks.where("holders IS NULL").select("block", "id", *FIGURES, "slots", "times")

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by([("a", "ascending"), ("b", "ascending")])
        slots, times = (texts[name].combine_chunks() for name in ("slots", "times"))
        owner = np.repeat(np.arange(len(texts)), np.diff(slots.offsets))
        slots, times = slots.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.bincount(owner, times * known[name].to_numpy()[slots], len(texts)).astype(np.int64)
                for name in ("best", "docs")]
        return texts.select(["id", *FIGURES]).append_column("n_best", pa.array(sums[0])).append_column(
            "count_sum", pa.array(sums[1]))

    out = ", ".join(f"{name} {type_}" for name, type_ in {"id": kind, **FIGURES, "n_best": "long", "count_sum": "long"}.items())
    return (texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add_up, out)
                 .withColumnRenamed("id", id_col))


@dataclass
class PairFiles:
    """The two vocabularies as files; each worker process loads them once."""

    byte_level_json: str
    piece_model: bytes

    @cached_property
    def tokenizers(self) -> TokenizerPair:
        return TokenizerPair(self.byte_level_json, self.piece_model)


def load_pair(spark: SparkSession, byte_level_path: str, piece_path: str) -> Broadcast:
    """Share a byte-level BPE file (A) and a piece model (B), a few megabytes, with all workers."""
    with open(byte_level_path, encoding="utf-8") as json_file, open(piece_path, "rb") as model_file:
        return share(spark, PairFiles(json_file.read(), model_file.read()))
