"""Removal of repeated passages against brute force, with and without crowded anchors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import repeats
from marquee.llm.substrings import earlier_words, remove_repeated_words
from marquee.llm.suffixes import remove_repeated_bytes, repeated_bytes, sort_suffixes
from tests.llm.rows import documents, prose

SCHEMA = "doc_id long, text string"


def covered(rows, length, earlier):
    """Per document which symbols are covered by a window that repeats."""
    places, out = defaultdict(list), {}
    for doc, symbols in rows.items():
        for i in range(len(symbols) - length + 1):
            places[tuple(symbols[i:i + length])].append(doc)
    for doc, symbols in rows.items():
        out[doc] = np.zeros(len(symbols), bool)
        for i in range(len(symbols) - length + 1):
            held = places[tuple(symbols[i:i + length])]
            if min(held) < doc if earlier else len(held) > 1:
                out[doc][i:i + length] = True
    return out


@pytest.fixture(scope="module")
def rows():
    # Copies of long texts would make the brute-force version slow, so a few stand for all.
    return [r for r in documents() if not 30 <= r[0] < 60 and r[0] != 2**40]


def test_repeated_bytes(spark, rows):
    texts = {d: (t or "").encode() for d, t in rows}
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS kept", "2 AS starts", "3 AS anchor").repartition(4)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs, 90).collect()}
    for doc, gone in covered(texts, 90, earlier=False).items():
        r = got[doc]
        assert bytes(r["kept"]) == bytes(b for b, g in zip(texts[doc], gone) if not g), doc
        assert (r["n_bytes"], r["n_removed"]) == (len(gone), gone.sum())
        assert r["n_spans"] == (np.diff(np.append(0, gone.astype(int))) == 1).sum()
    assert len(got) == len(rows) and remove_repeated_bytes(docs.limit(0), 90).count() == 0


def test_words_of_earlier_documents(spark, rows):
    texts = {d: (t or "").encode().split() for d, t in rows}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in remove_repeated_words(docs, 20).collect()}
    for doc, gone in covered(texts, 20, earlier=True).items():
        assert got[doc]["kept"].encode() == b" ".join(w for w, g in zip(texts[doc], gone) if not g), doc
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(gone), gone.sum())
    assert len(got) == len(rows) and remove_repeated_words(docs.limit(0), 20).count() == 0


@pytest.mark.parametrize("earlier", [False, True])
def test_crowded_anchors_give_the_same_spans(spark, rows, earlier):
    docs = spark.createDataFrame(rows, SCHEMA)
    setup = ((90, 16, repeats.byte_symbols, repeated_bytes), (20, 4, repeats.word_symbols, earlier_words))[earlier]

    def union(most):
        out = {}
        for r in repeats.repeated_spans(docs, *setup, earlier, most_strings=most).collect():
            out[r["doc_id"]] = [x.tolist() for x in repeats.merged(np.array(r["starts"]), np.array(r["ends"]))]
        return out

    assert union(1) == union(10**9) != {}


def test_long_texts_are_cut_into_segments(monkeypatch):
    data = np.frombuffer((prose(1, 900) * 2).encode(), np.uint8)
    offsets = np.array([0, 3000, len(data)])

    def starts():
        return {(int(t), int(s) + i, int(a)) for run in repeats.window_runs(data, offsets, 90, 16)
                for t, s, n, a, _ in run.T for i in range(int(n))}

    whole = starts()
    monkeypatch.setattr(repeats, "SEGMENT", 700)
    assert starts() == whole and len(whole) == len(data) - 2 * 89


def test_suffix_ranks_are_ordered_and_equal_for_equal_suffixes():
    rng = np.random.default_rng(2)
    text, cuts = rng.integers(0, 3, 400), np.sort(rng.choice(np.arange(1, 400), 20, replace=False))
    ends = np.append(cuts, 400)[np.searchsorted(cuts, np.arange(400), "right")]
    ranks = sort_suffixes(text, ends, 1, 400)
    suffixes = [tuple(text[i:e]) for i, e in enumerate(ends)]
    for i in range(400):
        assert ranks[i] == sum(s < suffixes[i] for s in suffixes)


def test_long_words_that_cancel_out_stay_apart(spark):
    """Two made-up words of 1,024 letters whose letters alternate in opposite Thue-Morse patterns."""
    words = ["".join("ab"[(i.bit_count() + swap) % 2] for i in range(1024)) for swap in (0, 1)]
    docs = [(i, " ".join([*(f"w{j}" for j in range(30)), word, *(f"v{j}" for j in range(30))])) for i, word in enumerate(words)]
    kept = remove_repeated_words(spark.createDataFrame(docs + [(5, docs[1][1])], "doc_id long, text string"), 50).collect()
    assert {r.doc_id: r.n_removed for r in kept} == {0: 0, 1: 0, 5: 61}
