"""The corpus pipeline on the small sample tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf0001).collect(), docs.schema)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.5 * counts[0]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.count() == counts[-1]


def test_the_whole_run_gives_token_ids(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "ids"]
