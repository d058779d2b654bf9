"""Periodic runs against a search over all starts and periods."""

import random

from claimsmith.llm.periodic_runs import collapse_runs, runs_of
from tests.llm.made_up import corpus, empty, table


def every_run(words):
    """(start, length, period) by definition: each period's stretches of equal words, the smallest period of each kept."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def invented(draw):
    """Words with repeated and nested stretches, over few or many different ones."""
    words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randint(1, 12))]
    for _ in range(draw.randint(0, 4)):
        a, b = sorted((draw.randrange(len(words) + 1), draw.randrange(len(words) + 1)))
        words[a:b] = words[a:b] * draw.choice([1, 2, 4, 5, 9])
        if draw.random() < 0.3:
            words.insert(draw.randrange(len(words) + 1), draw.randrange(4))
        words = words[:600]
    return words


def test_sequences():
    draw = random.Random(3)
    for _ in range(6000):
        words = invented(draw)
        assert runs_of(words) == every_run(words), words
    assert runs_of([0] * 100_000) == [(0, 100_000, 1)]


def test_tables(spark):
    draw = random.Random(4)
    rows = corpus(60, seed=2)
    rows += [(1000 + i, draw.choice([" ", "\n", " \t "]).join(f"é{w}" for w in invented(draw))) for i in range(300)]
    found = {r["doc_id"]: r for r in collapse_runs(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = (text or "").encode().split()
        runs = every_run(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["n_words"] == len(words)
        assert found[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_runs(empty(spark)).count() == 0
