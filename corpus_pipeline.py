"""A training corpus from raw documents: filter, de-duplicate, decontaminate, tokenize.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontaminate, lines, quality, simhash
from marquee.llm.queries import fold
from marquee.session import work_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at least one half."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(fold(4) != 2)
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share, but for one copy."""
    index = lines.LineIndex(spark)
    index.insert(docs)
    cleaned = index.clean(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.join(decontaminate.find_leaks(docs, benchmark).select("doc_id"), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_texts(docs, ranks)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("byte-level bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the token ids of what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
