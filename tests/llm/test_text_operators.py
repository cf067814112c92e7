"""Operators on lines, tokens and fingerprints against brute-force versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from marquee.llm import bpe, sketch
from marquee.llm.components import smallest_reachable
from marquee.llm.lines import WHITE, CuckooFilter, LineIndex
from marquee.llm.simhash import near_duplicates
from tests.llm.rows import documents, prose

SCHEMA = "doc_id long, text string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


def without_shared_lines(rows, min_docs=3, min_chars=20):
    held, out = defaultdict(set), {}
    key = lambda line: line.encode().strip(WHITE).lower().decode()
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs
                or max(held[key(x)]) == doc]
        out[doc] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


def cleaned(index, docs):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in index.clean(docs).collect()}


def test_shared_lines_go_and_return_after_deletion(spark, docs):
    index, rows = LineIndex(spark, shards=3), documents()
    index.insert(docs)
    assert cleaned(index, docs) == without_shared_lines(rows)
    index.insert(docs)  # a repeat changes nothing
    assert cleaned(index, docs) == without_shared_lines(rows)
    gone = {9, *range(22, 60), *range(60, 80)}
    index.delete(docs.where(docs.doc_id.isin(*gone)))
    left = [r for r in rows if r[0] not in gone]
    rest = docs.where(~docs.doc_id.isin(*gone))
    assert cleaned(index, rest) == without_shared_lines(left)
    index.insert(docs.where("doc_id = 9"))
    again = [r for r in rows if r[0] not in gone or r[0] == 9]
    assert cleaned(index, docs.where(~docs.doc_id.isin(*(gone - {9})))) == without_shared_lines(again)


def test_line_index_grows_with_its_keys_and_keeps_other_columns(spark, docs):
    """Repeated rows and made-up columns named like those the index works with."""
    index, rows = LineIndex(spark, shards=1, shard_keys=8), documents()
    index.insert(docs.where("doc_id % 2 = 0"))
    few = index.shards
    index.insert(docs)
    assert 1 < few < index.shards
    named = docs.union(docs).selectExpr("*", "'k' AS key", "doc_id AS salt", "-1 AS n_lines", "0 AS shard", "text AS change")
    assert cleaned(index, named) == without_shared_lines(rows)
    kept = index.clean(named)
    assert kept.count() == 2 * len(rows) and kept.where("key <> 'k' OR salt <> doc_id").count() == 0


def test_line_index_of_no_documents(spark):
    index, none = LineIndex(spark, shards=3), spark.createDataFrame([], SCHEMA)
    index.insert(none)
    assert index.clean(none).count() == 0


def test_cuckoo_filter_holds_what_was_added_until_removed():
    keys = np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64)
    table = CuckooFilter(buckets=1 << 10)
    table.add(keys[:20_000])
    table = CuckooFilter(table.to_bytes(), 1 << 10)
    assert table.contains(keys[:20_000]).all() and len(table.tables) > 1
    assert table.contains(keys[20_000:]).mean() < 0.01
    table.remove(keys[:10_000])
    assert table.contains(keys[10_000:20_000]).all()
    assert table.contains(keys[:10_000]).mean() < 0.01


def test_bpe_matches_the_tokenizer_library_and_decodes(spark, docs):
    ranks = bpe.load_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {d: t or "" for d, t in documents()}
    extra = docs.selectExpr("doc_id", "text", "1 AS ids", "2 AS id")
    encoded = bpe.encode_texts(extra, ranks)
    rows = encoded.select("*", bpe.decoder(ranks)("ids").alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["ids"] == library.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["back"]) == texts[r["doc_id"]].encode()


def test_bpe_appends_and_edits_keep_the_encoding_exact():
    ranks = bpe.load_ranks(RANKS)
    library = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    whole = bpe.Vocabulary(ranks)
    rng = random.Random(3)
    for _ in range(300):
        data = "".join(rng.choice("aeinrst é日") for _ in range(rng.randint(2, 60)))
        encoder = bpe.PrefixEncoder(whole, data[:5].encode())
        encoder.append(data[5:].encode())
        start, new = rng.randrange(len(data.encode())), rng.choice(["", "the", "日"]).encode()
        for expected in (data.encode(), data.encode()[:start] + new + data.encode()[start + 1:]):
            if expected != encoder.data:
                encoder.replace(start, start + 1, new)
            assert encoder.data == expected
            if expected and expected not in ranks:
                assert encoder.tokens() == library._encode_single_piece(expected)


def simple_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_within_reach(spark, docs):
    prints = {d: simple_simhash(t) for d, t in documents()}
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {d: (prints[d], root[d]) for d in prints}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(400, 480)] + [(7000, 6999), (6999, 7000)]
    rows = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {i: 400 for i in [*range(400, 480), 500]} | {6999: 6999, 7000: 6999}
    assert {r["node"]: r["root"] for r in rows} == want and len(rows) == len(want)


def test_next_ids_follow_in_descending_order_and_wrap(spark):
    rng = random.Random(4)
    for ids in ([], [5], [3, 9], [*range(50), *(10**15 + i * i for i in range(300)), *(rng.randrange(-10**6, 0) for _ in range(40))]):
        frame = spark.createDataFrame([(i,) for i in ids + ids[:3]], "id long")
        order = sorted(set(ids), reverse=True)
        want = dict(zip(order, order[1:] + order[:1]))
        got = sketch.next_ids(frame, rows_per_block=7).collect()
        assert {r["id"]: r["next_id"] for r in got} == want and len(got) == len(want)


def test_sketches_merge_and_estimate(spark):
    a, b = prose(20, 3000), prose(21, 1000)
    frame = spark.createDataFrame([(a, a + " " + b, b, "few words", None)], "a string, ab string, b string, s string, n string")
    kept = frame.select(*(sketch.sketch(frame[c]).alias(c) for c in frame.columns))
    r = kept.select("*", sketch.merge_sketches(kept.a, kept.b).alias("merged"),
                    sketch.containment(kept.b, kept.ab).alias("held"), sketch.resemblance(kept.a, kept.ab).alias("like"),
                    sketch.resemblance(kept.n, kept.n).alias("same"), sketch.resemblance(kept.a, kept.n).alias("none")).first()
    assert set(r["merged"]) <= set(r["ab"]) and len(set(r["ab"]) - set(r["merged"])) <= 4
    assert r["held"] == 1 and abs(r["like"] - 0.75) < 0.05 and r["same"] == 1 and r["none"] == 0
    assert len(r["s"]) == 1 and not r["n"]
