"""Toxicity from character n-grams weighted by naive Bayes log-count ratios.

Every n-gram of a text (A-Z as a-z) is a feature that is present or not. Its weight in the
naive Bayes sense is the log ratio of how often toxic and other labelled texts hold it. Every
n-gram whose ratio cannot be chance, scaled by that ratio, feeds a logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import text_slices
from marquee.llm.hashing import gram_hash, mix, prefix_sums
from marquee.session import work_path

GRAM_SIZES, GRAM_BITS = (4, 6, 8), 20
SAMPLE_TASKS = 16


def held_grams(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's number and an n-gram's hashed row, in order; only ``known`` rows if given."""
    words = [text or "" for text in texts.to_pylist()]
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(word) for word in words])
    lower = np.where((points >= 65) & (points <= 90), points + np.uint64(32), points)
    sums, owner = prefix_sums(mix(lower + np.uint64(1))), np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    found = []
    for n in GRAM_SIZES:
        rows = (gram_hash(sums, n) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
        use = owner[:len(rows)] == owner[n - 1:]  # an n-gram must not run into the next text
        if known is not None:
            use &= known[rows]
        found.append(owner[:len(rows)][use] << GRAM_BITS | rows[use])
    held = np.sort(np.concatenate(found))
    held = held[np.diff(held, prepend=-1) != 0]
    return held >> GRAM_BITS, held & ((1 << GRAM_BITS) - 1)


def count_grams(labelled: DataFrame) -> DataFrame:
    """Per n-gram row the number of texts holding it: ``toxic`` ones and ``other`` ones."""
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << GRAM_BITS), np.int64)
        for part in text_slices(batches):
            text, rows = held_grams(part.column("text"))
            other = part.column("label").to_numpy(zero_copy_only=False)[text] <= 0.5
            for side in (0, 1):
                counts[side] += np.bincount(rows[other == side], minlength=1 << GRAM_BITS)
        used = np.flatnonzero(counts.any(0))
        yield pa.record_batch([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                              ["row", "toxic", "other"])

    return (labelled.select("text", "label").mapInArrow(gather, "row long, toxic long, other long")
                    .groupBy("row").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


@dataclass
class ToxicityModel:
    """What each n-gram row adds to the log odds; rows without evidence add nothing."""

    weights: np.ndarray
    bias: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text, rows = held_grams(texts, self.weights != 0)
        z = np.bincount(text, self.weights[rows], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_weights(ratios: np.ndarray, features: list[np.ndarray], labels: np.ndarray, epochs: int = 30) -> ToxicityModel:
    """Logistic regression on the features that each text holds, scaled by ``ratios``, in shuffled mini-batches."""
    rng, size = np.random.default_rng(5), len(ratios)
    weights, bias, moments, step = np.zeros(size, np.float32), 0.0, np.zeros((2, size + 1), np.float32), 0
    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 256)):
            held = np.concatenate([features[i] for i in batch])
            text = np.repeat(np.arange(len(batch)), [len(features[i]) for i in batch])
            z = np.bincount(text, (weights * ratios)[held], len(batch)) + bias
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]
            slope = np.append(np.bincount(held, error[text], size) * ratios / len(batch) + 1e-4 * weights, error.mean())
            step += 1
            moments += np.array([[0.1], [0.001]], np.float32) * (np.array([slope, slope * slope], np.float32) - moments)
            move = 0.01 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(weights * ratios, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_labelled: int = 10_000,
                 evidence: float = 4.0) -> ToxicityModel:
    """Learn log-count ratios and weights from at most ``max_labelled`` labelled texts.

    Beyond that bound the texts with the smallest hash of their ``doc_id`` are used. An
    n-gram counts if its log ratio is more than ``evidence`` standard errors away from zero,
    which one in 16,000 n-grams would exceed by chance. Rows without a label are skipped. With
    no labels at all every score is one half.
    """
    marked = labels.where(F.col(label_col).isNotNull()).select(
        "doc_id", F.col(label_col).cast("double").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    path = work_path(docs.sparkSession, "labelled-texts")
    # The bound on labelled rows bounds the broadcast, the number of tasks and the results.
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(SAMPLE_TASKS, "doc_id")
         .write.parquet(path))
    sample = docs.sparkSession.read.parquet(path)
    totals = sample.agg(F.count_if(F.col("label") > 0.5).alias("toxic"), F.count_if(F.col("label") <= 0.5).alias("other")).first()
    p, q = F.col("toxic") + 1, F.col("other") + 1
    ratio = F.log(p / (totals["toxic"] + 2)) - F.log(q / (totals["other"] + 2))
    telling = (count_grams(sample).select("row", ratio.alias("ratio"), F.sqrt(1 / p + 1 / q).alias("error"))
                                  .where(F.abs("ratio") > evidence * F.col("error")).orderBy("row").toPandas())
    slots = np.full(1 << GRAM_BITS, -1, np.int32)
    slots[telling["row"]] = np.arange(len(telling))

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, rows = held_grams(part.column("text"), slots >= 0)
            own = np.split(slots[rows], np.searchsorted(text, np.arange(1, len(part))))
            yield pa.record_batch([part.column("doc_id"), part.column("label"), pa.array([x.tobytes() for x in own], pa.binary())],
                                  ["doc_id", "label", "held"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = (sample.select("doc_id", "label", "text").mapInArrow(featurize, f"doc_id {kind}, label double, held binary")
                  .orderBy("doc_id", "label", "held").toPandas())
    fitted = fit_weights(telling["ratio"].to_numpy(np.float32), [np.frombuffer(held, np.int32) for held in rows["held"]],
                         rows["label"].to_numpy(np.float64))
    weights = np.zeros(1 << GRAM_BITS, np.float32)
    weights[telling["row"]] = fitted.weights
    return ToxicityModel(weights, fitted.bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row (id, ``score``) per row of ``docs``: the probability of being toxic.

    A null or empty text holds no n-gram and gets the score of that point.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.record_batch([part.column("id"), pa.array(model.probabilities(part.column("text")))], ["id", "score"])

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
