from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import align
from tests.llm.rows import documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """Every link of every text, one by one."""
    a_side, b_side = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    links, texts, holders = {}, {}, Counter()
    for doc, text in rows:
        groups: list[tuple[list[int], list[int]]] = []
        if text:
            a, b = a_side.encode(" " + text, add_special_tokens=False), b_side.encode(text)
            size = [len(token) for token in a.tokens]  # one character a byte
            pieces = [1 if b_side.is_byte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b]
            spelled = b"".join(bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                               for i in b for p in [b_side.id_to_piece(i)])
            if spelled == (" " + text).encode():
                ends = [np.cumsum(s).tolist() for s in (size, pieces)]
                common = sorted(set(ends[0]) & set(ends[1]))
                for low, high in zip([0, *common], common):
                    groups.append(tuple([i for i, e in zip(ids, side) if low < e <= high]
                                        for ids, side in zip((a.ids, b), ends)))
        links[doc] = [(x, y) for g in groups for x in g[0] for y in g[1]]
        texts[doc] = groups
        holders.update(set(links[doc]))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    out = {}
    for doc, groups in texts.items():
        shape = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[doc] = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links[doc]),
                    sum(holders[p] == best[p[0]] for p in links[doc]), sum(holders[p] for p in links[doc]),
                    sha256(shape.encode()).hexdigest() if shape else "")
    return out


@pytest.mark.parametrize("bytes_a_block", [3000, align.BLOCK_BYTES])
def test_alignment_matches_brute_force(spark, monkeypatch, bytes_a_block):
    monkeypatch.setattr(align, "BLOCK_BYTES", bytes_a_block)
    rows = documents() + [(200, "<|endoftext|> <s> ▁odd\x00   end"), (201, "ａ full width"), (202, "0123456789" * 300)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, block string, a int").repartition(5)
    got = align.align_tokens(docs, align.load_pair(spark, *FILES)).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got} == brute(rows)
    assert len(got) == len(rows)


def test_repeated_and_missing_rows(spark):
    pair = align.load_pair(spark, *FILES)
    got = align.align_tokens(spark.createDataFrame([(None, "a b")] * 3, "doc_id long, text string"), pair).collect()
    assert [(r.n_links, r.count_sum) for r in got] == [(2, 6)] * 3
    assert align.align_tokens(spark.createDataFrame([], "doc_id long, text string"), pair).count() == 0


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_are_stitched(work):
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 200):
        total = np.array([300] if size else [], np.int64)
        a, b = (np.union1d(rng.choice(np.arange(1, 300), size, replace=False), total) for _ in range(2))
        common = np.intersect1d(a, b)
        got = align.groups_of(a.astype(np.int64), b.astype(np.int64), work)
        assert all((g == np.searchsorted(common, side)).all() for g, side in zip(got, (a, b)))


def test_chunks_encode_like_whole_texts():
    """White space of every kind, made up to sit between, before and after words and marks."""
    pair = align.PairFiles(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()).tokenizers
    rng = np.random.default_rng(4)
    parts = ["a", "word", "!", "'s", "7", "é", "日本", " ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "🙂"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(3000)]
    whole = [(a.ids, b) for a, b in zip(pair.a.encode_batch([" " + text for text in texts], add_special_tokens=False),
                                        pair.b.encode(texts))]
    got = [(a.tolist(), b.tolist()) for a, b in pair.encode(texts)]
    assert sum(bool(a) for a, _ in got) > 1000
    assert all(own == want for own, want in zip(got, whole) if own[0])
