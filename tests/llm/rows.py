"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

WORDS = "the of and dawn river stone quiet lantern drift amber willow copper signal harvest north".split()


def prose(seed: int, words: int) -> str:
    """Invented prose."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "ed", "é", "."]) for _ in range(words))


def documents() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages and lines, and texts that are null, empty or blank."""
    passage, line = prose(1, 130), "  All rights of this made-up text are reserved.\t"
    rows: list[tuple[int, str | None]] = [
        (0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "one two"), (5, "日本語 🙂 é"), (6, "a" * 3000),
        (7, "\n".join([line, prose(2, 60), line.upper(), "short"])), (8, f"{line}\n{prose(3, 90)}"),
        (9, f"{prose(4, 30)}\n{line}"), (10, f"{prose(5, 80)} {passage} {prose(6, 70)}"),
        (11, f"{prose(7, 20)} {passage}"), (12, f"{passage} {prose(8, 400)}"), (13, passage),
        (14, f"{prose(9, 200)} {prose(9, 200)}"), (15, "spam " * 500), (16, "x\r\ny\n\n"),
    ]
    copied = prose(10, 150)
    rows += [(i, copied) for i in range(20, 60)]
    rows += [(i, copied + f" changed{i % 4}") for i in range(60, 80)]
    rows += [(i, f"{prose(i, 25)} {passage} {prose(i + 500, 25)}") for i in range(80, 100)]
    rows += [(-7, prose(11, 300)), (2**40, prose(12, 5000))]
    return rows
