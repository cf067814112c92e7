"""The operators applied to the tables ``documents``, ``labels`` and ``benchmark``.

Each function takes (spark, tables_dir), works on every row and whole texts, and returns
one row per document with digests of what its operator made of the text, unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (align, bpe, decontaminate, lines, merkle, private, quality, sharding, simhash,
                         sketch, substrings, suffixes, toxicity)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents").select("doc_id", "text")


def fold(parts: int) -> Column:
    """A fixed fold of a document, from 0, that depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines of 20 or more characters found in three or more documents, but for one copy."""
    docs = _documents(spark, tables_dir)
    index = lines.LineIndex(spark)
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each text and an edited one whose second half comes from the next document.

    ``near_edited`` and ``near_next`` estimate the resemblance to the edited text and to the
    next document; the ``held_by`` columns estimate how much of the text they contain.
    """
    docs = _documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"))
    order = sketch.next_ids(docs.select(F.col("doc_id").alias("id")))
    wanted = sizes.join(order, F.col("doc_id") == F.col("id")).select(
        F.col("doc_id").alias("before"), "n_chars", F.col("next_id"))
    following = docs.join(wanted, F.col("doc_id") == F.col("next_id")).select(
        F.col("before").alias("doc_id"), "n_chars",
        F.expr("substring(text, 1, CAST(n_chars DIV 2 AS INT))").alias("tail"),
        sketch.sketch(F.col("text")).alias("next_kept"))
    edited = docs.join(following, "doc_id").select(
        "doc_id", "n_chars", "next_kept", sketch.sketch(F.col("text")).alias("kept"),
        F.concat(F.expr("substring(text, 1, CAST(n_chars - n_chars DIV 2 AS INT))"), "tail").alias("edited"))
    both = edited.select("doc_id", "n_chars", "next_kept", "kept", F.sha2("edited", 256).alias("edited_sha256"),
                         sketch.sketch(F.col("edited")).alias("edited_kept"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", sketch.fingerprint(F.col("kept")).alias("fingerprint"),
        sketch.fingerprint(F.col("edited_kept")).alias("edited_fingerprint"),
        sketch.resemblance(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        sketch.resemblance(F.col("kept"), F.col("next_kept")).alias("near_next"),
        sketch.containment(F.col("kept"), F.col("edited_kept")).alias("held_by_edited"),
        sketch.containment(F.col("kept"), F.col("next_kept")).alias("held_by_next"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE token ids and decode them again."""
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_texts(_documents(spark, tables_dir), ranks)
    return encoded.withColumn("decoded", bpe.decoder(ranks)("ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each text's quality with a model fitted on three of four folds of the labels."""
    docs = _documents(spark, tables_dir)
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels").where(fold(4) != 2))
    return _scored(quality.score_quality(docs, model), fold(4) == 2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each text's toxicity with a model fitted on two of three folds of the labels."""
    docs = _documents(spark, tables_dir)
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(fold(3) != 1))
    return _scored(toxicity.score_toxicity(docs, model), fold(3) == 1)


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents over 40 shards of near-equal bytes, equal texts together."""
    packed = sharding.pack_shards(_documents(spark, tables_dir), 40)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: one row per place, with its edits."""
    return decontaminate.find_leaks(_documents(spark, tables_dir), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of each text and the smallest document id among its near-duplicates."""
    groups = simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte covered by a 400-byte string that occurs more than once."""
    kept = suffixes.remove_repeated_bytes(_documents(spark, tables_dir), 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def earlier_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every word covered by a 50-word passage of a document with a smaller id."""
    kept = substrings.remove_repeated_words(_documents(spark, tables_dir), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove that each row belongs to the dataset, and check a copy in which every seventh id's row was altered."""
    docs = _table(spark, tables_dir, "documents")
    altered = F.when(fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proofs = merkle.manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], claims={"n_chars": altered})
    siblings = F.array_join(F.transform("witness", lambda step: F.substring(step, 2, 64)), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the tokens that a byte-level BPE and a piece tokenizer cut from the same bytes of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    pair = align.load_pair(spark, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return align.align_tokens(_documents(spark, tables_dir), pair).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in each text, and the words that reveal it."""
    found = private.sanitise(_documents(spark, tables_dir))
    counts = [F.expr(f"CAST(size(filter(private, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in private.PATTERNS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *counts, F.sha2(listed(F.col("private")), 256).alias("base_sha256"),
                        listed(F.concat("private", "revealing")).alias("spans"), F.sha2("sanitised", 256).alias("sanitised_sha256"))
