from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marquee.llm import private
from tests.llm.rows import documents, prose

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and check % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def test_spans_match_plain_patterns(spark):
    """Numbers and addresses made up from a few characters, so that matches fail, touch and overlap."""
    rng = random.Random(5)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for alphabet in
             ("a@.b-_", "12.09 ", "+1 (2)-3.", "4 1-", "a@b.c1+2 é🙂") for _ in range(300)]
    texts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "x" * 200_000, "1" * 100_000, "a.b" * 50_000 + "@c" + ".d" * 50_000,
              "001.2.3.0255", "a@b.com_x@y.org", "+12 345 678 90 and 1.2.3.4.5.6.7.8", "", None] + [t for _, t in documents()]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = docs.select("doc_id", private.find_private(F.col("text")).alias("found")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        if len(text) < 100_000:  # the plain patterns take quadratic time
            want = [(kind, m.start(), m.end(), m[0]) for kind, pattern in PLAIN.items()
                    for m in re.finditer(pattern, text) if holds(kind, m[0])]
            assert [tuple(s) for s in row.found] == want, text
    assert [len(r.found) for r in got if len(texts[r.doc_id] or "") >= 100_000] == [0, 0, 1]


def test_revealing_words(spark):
    """A made-up person whose name stands beside their made-up address in several texts."""
    rows = [(i, f"{prose(i, 30)} ask Zelda Quill at zq@mail.test, {prose(i + 99, 40)}", "x", 1) for i in range(5)]
    rows += [(i, prose(i, 60) + (" quill" if i == 10 else ""), "x", 1) for i in range(10, 80)] + [(90, None, "x", 1), (91, "", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string, private int").repartition(4)
    got = {r.doc_id: r for r in private.sanitise(docs).collect()}
    assert len(got) == len(rows)
    for i, row in got.items():
        text = dict((r[0], r[1]) for r in rows)[i] or ""
        if i < 5:
            assert {s.value for s in row.revealing} == {"ask", "Zelda", "Quill", "at"}
            assert all(text[s.start:s.end] == s.value for s in row.revealing)
            assert row.sanitised == text.replace("ask Zelda Quill at zq@mail.test", "  [term]  [email]")
        else:
            assert row.sanitised == text and not row.revealing


def test_repeated_and_missing_rows(spark):
    same = spark.createDataFrame([(1, "to a@b.test"), (1, "to a@b.test"), (None, "a@b.test")], "doc_id long, text string")
    assert sorted(r.sanitised for r in private.sanitise(same).collect()) == ["[email]", "to [email]", "to [email]"]
    assert private.sanitise(same.limit(0)).count() == 0
