from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from marquee.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, branch string, witness int"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and every node's siblings, level by level."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, place in zip(siblings, places):
            own += [nodes[p] for p in (place ^ 1,) if p < len(nodes)]
        nodes = [hashed(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    """Recompute everything in one place."""
    def leaf(row: tuple) -> str:
        doc_id, text, lang, source, n_chars = row[:5]
        return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    order = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0], leaf(r)))
    trees = [(list(own), *proofs([leaf(r) for r in own])) for _, group in groupby(order, key=lambda r: r[2])
             for own in [list(group)]]
    root, above = proofs([subroot for _, subroot, _ in trees])
    return {(row[0], leaf(row)): (subroot, root, hashed(*own, *more))
            for (members, subroot, siblings), more in zip(trees, above) for row, own in zip(members, siblings)}


@pytest.mark.parametrize("bits", [2, 12])
def test_manifest_matches_recomputation(spark, bits):
    langs = ["en"] * 6 + ["de", "", None, "zü"]
    rows = [(i * 7 % 101, "é\n" * (i % 5) if i % 9 else None, langs[i % 10] if i < 99 else "alone", f"s{i % 3}", i % 4 or None,
             "x", 1) for i in range(101)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = merkle.manifest(docs, COLUMNS, claims={"n_chars": F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1)
                                                 .otherwise(F.col("n_chars"))}, block_bits=bits)
    siblings = F.array_join(F.transform("witness", lambda s: F.substring(s, 2, 64)), "")
    found = got.withColumn("proof", F.sha2(siblings, 256)).collect()
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in found} == expected(rows)
    changed = {r[0] for r in rows if r[0] % 5 == 0 and r[4] is not None}
    assert {r.doc_id for r in found if r.folded_root != r.root} == changed


def test_repeated_and_missing_rows(spark):
    same = [(1, "a", "en", None, 1, None, None)] * 5
    found = merkle.manifest(spark.createDataFrame(same, SCHEMA), COLUMNS, block_bits=1).collect()
    assert len(found) == 5 and {r.folded_root for r in found} == {found[0].root}
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
    single = merkle.manifest(spark.createDataFrame(same[:1], SCHEMA), COLUMNS).first()
    assert single.leaf == single.subroot == single.root == single.folded_root and single.witness == []
