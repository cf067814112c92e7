"""Document quality from random-indexing word vectors and a small calibrated network.

Every word has a fixed random index vector. A word's vector is the sum of the index
vectors of its neighbours over the whole corpus, so words used alike get similar vectors.
A document's features pool the vectors of its words; a two-layer network scores them and
a temperature fitted on held-back labels calibrates its probabilities.

Words share ``2**WORD_BITS`` rows by hash, so the model has one size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_buffer, text_slices
from marquee.llm.hashing import BYTE_VALUES, prefix_sums, span_hash

WORD_BITS, DIMENSIONS, NEIGHBOURS, MARKS = 13, 16, 2, 2


def _byte_classes() -> np.ndarray:
    """0 for white space, 1 for letters, digits and non-ASCII bytes, 2 for other symbols."""
    kinds = np.full(256, 2, np.uint8)
    kinds[[*b"\t\n\v\f\r "]] = 0
    kinds[128:] = 1
    for i in range(128):
        if chr(i).isalnum():
            kinds[i] = 1
    return kinds


def _lower_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


CLASSES, LOWER = _byte_classes(), _lower_bytes()


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each word row's random index vector: the places of its few marks, and their signs."""
    rng = np.random.default_rng(7)
    return (rng.integers(0, DIMENSIONS, (MARKS, 1 << WORD_BITS)),
            rng.choice([-1.0, 1.0], (MARKS, 1 << WORD_BITS)))


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word in reading order, and where each document's words begin.

    A word is a run of letters and digits, or a run of other symbols; A-Z count as a-z.
    """
    kinds = CLASSES[data]
    border = np.ones(len(data) + 1, bool)
    border[1:-1] = kinds[1:] != kinds[:-1]
    border[offsets] = True
    edges = np.flatnonzero(border)
    starts, ends = edges[:-1], edges[1:]
    words = kinds[starts] != 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[words], ends[words]
    hashes = span_hash(prefix_sums(BYTE_VALUES[LOWER[data]]), starts, ends)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), np.searchsorted(starts, offsets)


def count_neighbours(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per word row its occurrences ``n`` and the sum ``v0``.. of its neighbours' index vectors."""
    names = ["n", *(f"v{i}" for i in range(DIMENSIONS))]

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (places, signs), rows = index_vectors(), 1 << WORD_BITS
        n, sums = np.zeros(rows), np.zeros(rows * DIMENSIONS)
        for part in text_slices(batches):
            words, first = word_rows(*text_buffer(part.column("text")))
            document = np.repeat(np.arange(len(first) - 1), np.diff(first))
            n += np.bincount(words, minlength=rows)
            for step in range(1, NEIGHBOURS + 1):
                same = document[step:] == document[:-step]
                left, right = words[:-step][same], words[step:][same]
                for word, near in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        sums += np.bincount(word * DIMENSIONS + place[near], sign[near], len(sums))
        sums = np.hstack([n[:, None], sums.reshape(rows, DIMENSIONS)])
        used = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([pa.array(used), *(pa.array(sums[used, i].astype(np.int64))
                                                 for i in range(DIMENSIONS + 1))], ["row", *names])

    counted = (docs.selectExpr(f"`{text_col}` AS text")
                   .mapInArrow(gather, "row long, " + ", ".join(f"{x} long" for x in names)))
    return counted.groupBy("row").agg(*(F.sum(x).alias(x) for x in names))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A unit vector per word row, shrunk for frequent words; fixed size for any corpus."""
    counts = np.zeros((1 << WORD_BITS, DIMENSIONS + 1))
    table = count_neighbours(docs, text_col).toPandas().to_numpy()
    counts[table[:, 0].astype(int)] = table[:, 1:]
    share = counts[:, :1] / max(counts[:, 0].sum(), 1)
    vectors = counts[:, 1:] - share * counts[:, 1:].sum(0)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(length, 1e-9) * (1e-3 / (1e-3 + share))).astype(np.float32)


def pool(words: np.ndarray, first: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Per document the mean, the spread and the mean step between neighbours of its vectors."""
    out = np.zeros((len(first) - 1, 3 * DIMENSIONS), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        taken = vectors[words]
        step = np.abs(np.diff(taken, axis=0, append=taken[-1:]))
        step[first[full + 1] - 1] = 0
        n = np.diff(first)[full, None]
        mean = np.add.reduceat(taken, first[full]) / n
        square = np.add.reduceat(taken * taken, first[full]) / n
        out[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                               np.add.reduceat(step, first[full]) / n])
    return out


@dataclass
class QualityModel:
    """Word vectors and the network on top of them."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray,
                hidden: int = 32, epochs: int = 60) -> QualityModel:
    """Train on four fifths of the rows and fit the temperature on the others."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(labels))
    kept, train = order[:len(order) // 5], order[len(order) // 5:]
    width = features.shape[1]
    model = QualityModel(vectors, features.mean(0) if len(labels) else np.zeros(width),
                         features.std(0) + 1e-3 if len(labels) else np.ones(width),
                         [rng.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden),
                          np.zeros(hidden), np.zeros(1)])
    w, moments = model.weights, [[np.zeros_like(x), np.zeros_like(x)] for x in model.weights]
    x_all, step = (features - model.centre) / model.scale, 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 128)):
            if not len(batch):
                continue
            x, y = x_all[batch], labels[batch]
            h = np.tanh(x @ w[0] + w[1])
            error = (1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30))) - y) / len(y)
            back = np.outer(error, w[2]) * (1 - h * h)
            step += 1
            slopes = [x.T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2],
                      error.sum(keepdims=True)]
            for value, slope, (m, v) in zip(w, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= 3e-3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        z, y = model.logits(features[kept]), labels[kept]
        model.temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: np.mean(
            np.logaddexp(0, z / t) - y * z / t))
    return model


def document_features(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row (id, features) per row of ``docs``."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = pool(*word_rows(*text_buffer(part.column("text"))), vectors)
            yield pa.record_batch([part.column("id"), pa.FixedSizeListArray.from_arrays(
                pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float32()))],
                ["id", "features"])

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, features array<float>").withColumnRenamed("id", id_col)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                max_labelled: int = 20_000) -> QualityModel:
    """Word vectors from all ``docs``; the network from at most ``max_labelled`` labels.

    Beyond that bound the labels with the smallest hash of their ``doc_id`` are used.
    Rows without a label are skipped. With no labels at all every score is one half.
    """
    chosen = (labels.where(F.col(label_col).isNotNull())
                    .select("doc_id", F.col(label_col).cast("double").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled))
    vectors = word_vectors(docs)
    # The labels are bounded by max_labelled, which bounds the broadcast and the result.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    rows = (document_features(texts, vectors).join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "label").select("features", "label").toPandas())
    features = (np.stack(rows["features"]) if len(rows)
                else np.zeros((0, 3 * DIMENSIONS))).astype(np.float64)
    return fit_network(vectors, features, rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row (id, ``score``) per row of ``docs``: the probability of label 1.

    A null or empty text has all features zero and gets the score of that point.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = pool(*word_rows(*text_buffer(part.column("text"))), model.vectors)
            yield pa.record_batch([part.column("id"), pa.array(model.probabilities(values))],
                                  ["id", "score"])

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` scores at least ``min_score``."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            features = pool(*word_rows(*text_buffer(part.column("text"))), model.vectors)
            yield part.filter(pa.array(model.probabilities(features) >= min_score))

    return docs.mapInArrow(keep, docs.schema)
