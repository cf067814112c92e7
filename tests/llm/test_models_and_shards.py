"""Classifiers on held-out rows, shard balance and benchmark search against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from marquee.llm.decontaminate import find_leaks
from marquee.llm.quality import fit_quality, score_quality
from marquee.llm.sharding import pack_shards
from marquee.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import documents, prose

SCHEMA = "doc_id long, text string"


def labelled(spark, spoil, odd=True):
    """Rows of prose, a third of them spoilt and labelled 1; some rows lack text or label."""
    rows = [(i, prose(i, 120), 0) if i % 3 else (i, spoil(prose(i, 120), random.Random(i)), 1) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, "x"), (9001, "", "x")] * 2,
                                 SCHEMA + ", score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(9000, None), (9001, 0), (77777, 1)],
                                   "doc_id long, label int")
    return docs, labels, {i: y for i, _, y in rows if i % 4 == 0}


def accuracy(scores, held_out):
    got = {r["doc_id"]: r["score"] for r in scores.collect()}
    assert all(0 <= s <= 1 for s in got.values()) and {9000, 9001} <= set(got)
    return sum((got[i] >= 0.5) == bool(y) for i, y in held_out.items()) / len(held_out)


def test_quality_of_unseen_texts(spark):
    def symbols(text, rng):
        return " ".join(w + rng.choice(["%%%", "&&&", ""]) for w in text.split())

    docs, labels, held_out = labelled(spark, symbols)
    model = fit_quality(docs, labels, "label")
    assert accuracy(score_quality(docs, model), held_out) > 0.95
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0), "label")).count() == 0


def test_toxicity_of_unseen_texts(spark):
    def insults(text, rng):
        # Harmless stand-ins for insults, made up for this test.
        return text.replace("river", rng.choice(["zorkhead", "blimpface", "grumbleskull"]))

    docs, labels, held_out = labelled(spark, insults)
    model = fit_toxicity(docs, labels, "label")
    assert accuracy(score_toxicity(docs, model), held_out) > 0.95
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels.limit(0), "label")).count() == 0


def test_shards_are_balanced_and_slots_gapless(spark):
    rows = documents() + [(100_000 + i, prose(i, 60)) for i in range(3000)] + [(200_000 + i, "copy " * 80) for i in range(1500)]
    rows += [(300_000 + i, prose(i % 100, 60)) for i in range(400)]  # groups of five
    packed = pack_shards(spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(4), 8).collect()
    assert len(packed) == len(rows) + 5
    shards = defaultdict(list)
    for r in packed:
        shards[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(shards) == 8 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    text = dict(rows)
    assert all(r["size"] == len((text[r["doc_id"]] or "").encode()) + 16 for r in packed)
    groups = defaultdict(list)
    for r in packed:
        groups[text[r["doc_id"]]].append(r)
    fitting = [g for g in groups.values() if sum(r["size"] for r in g) < 0.95 * min(sizes) and len(g) < 0.9 * len(rows) / 8]
    assert len(fitting) > 2900 and all(len({r["shard"] for r in g}) == 1 for g in fitting)
    assert pack_shards(spark.createDataFrame([], SCHEMA), 8).count() == 0


@pytest.fixture(scope="module")
def items():
    return [(1, prose(700, 30)), (2, prose(701, 12)), (3, prose(702, 200)), (4, "tiny"), (5, None), (5, ""), (1, prose(700, 30))]


def test_benchmark_passages_are_found_with_their_edits(spark, items):
    rng = random.Random(9)
    rows, planted = list(documents()), set()
    for doc in range(1000, 1100):
        item, text = items[doc % 2]
        letters = list(text.upper() if doc % 3 else text)
        for _ in range(doc % 5):  # up to four edits
            at = rng.randrange(len(letters))
            letters[at:at + rng.choice([0, 1])] = rng.choice(["", "q", "é"])
        rows.append((doc, f"{prose(doc, rng.randint(0, 90))} {''.join(letters)} {prose(-doc, 20)}"))
        planted.add((doc, item))
    rows.append((1100, items[2][1]))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS item", "2 AS start")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    text = {d: (t or "").encode() for d, t in rows}
    assert {(r["doc_id"], r["item_id"]) for r in found} == planted | {(1100, 3)}
    for r in found:
        assert r["edits"] <= 10
        if r["edits"] == 0 and r["item_id"] != 3:
            assert text[r["doc_id"]][r["start"]:r["end"]].decode().lower() == dict(items[:2])[r["item_id"]].lower()
    assert find_leaks(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def fewest_edits(passage: bytes, text: bytes) -> int:
    """The least edits with which a passage occurs anywhere in a text."""
    row = [0] * (len(text) + 1)
    for i, symbol in enumerate(passage, 1):
        before, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            before, row[j] = row[j], min(before + (symbol != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


@pytest.mark.parametrize("max_error", [0.1, 0.3])
def test_leaks_match_brute_force(spark, max_error):
    """Made-up passages, whole, edited, and split over the end of one document and the start of the next."""
    rng = random.Random(11)
    items = [(i, "".join(rng.choices("abcdefgh ", k=size))) for i, size in enumerate([8, 12, 20, 30, 45, 60])]
    rows = [(0, None), (1, ""), (2, "ab")]
    for doc in range(3, 120):
        letters = list(items[doc % 6][1])
        for _ in range(rng.randrange(5)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "z", "yy"])
        text, half = "".join(letters), len(letters) // 2
        rows += [(doc, text[half:] + "".join(rng.choices("ijklmn ", k=rng.randrange(40))) + text[:half])] if doc % 3 else [(doc, f"mno {text} kl")]
    rows += rows[-3:]
    limit = {i: int(max_error * len(text)) for i, text in items}
    want = {(doc, i) for doc, text in rows for i, passage in items
            if fewest_edits(passage.encode(), (text or "").encode()) <= limit[i]}
    for parts in (1, 7):
        docs = spark.createDataFrame(rows, SCHEMA).coalesce(1).repartition(parts)
        found = find_leaks(docs, spark.createDataFrame(items, "item_id int, text string"), max_error).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want
        assert all(r["edits"] <= limit[r["item_id"]] for r in found)
