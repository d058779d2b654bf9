"""Small invented corpora with copies, near-copies, repeated passages and odd rows."""

from __future__ import annotations

import random

SYLLABLES = "ba ke li mo nu ra ti so é ñu".split()


def corpus(n: int, seed: int, longest: int = 80) -> list[tuple[int, str | None]]:
    """(doc_id, text) rows: fresh texts, exact copies, edited copies and shared passages, then null, empty, blank and very long ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 3)))
    passage = [word() for _ in range(30)]
    texts: list[str] = []
    for _ in range(n):
        kind = draw.random()
        words = [word() for _ in range(draw.randint(1, longest))]
        if texts and kind < 0.35:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.choice([0, 1, 1, 3])):
                words[draw.randrange(len(words))] = word()
        elif kind < 0.5:
            words[draw.randrange(len(words)) :] = passage
        texts.append(draw.choice([" ", " ", "\n"]).join(words))
    odd = [None, "", " \t\n", "\x1c \x85", "Ba KE ba ke", "ba " * 3000, "one two three"]
    return list(enumerate([*texts, *odd]))


def table(spark, rows):
    """The rows with further columns, some of whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, n int")


def empty(spark):
    return table(spark, [])
