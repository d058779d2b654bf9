"""Removed passages against a walk through all windows in corpus order."""

import zlib

import numpy as np
import pytest

from claimsmith.llm.packed import pack, unpack
from claimsmith.llm.repeats import PLACE, place, remove_repeats, word_number
from tests.llm.made_up import corpus, empty, table


def without_repeats(rows, window):
    seen, out = set(), {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("window", [20, 7, 2])
def test_same_as_walking_all_windows(spark, window):
    rows = corpus(120, seed=window)
    found = remove_repeats(table(spark, rows).repartition(5), window).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == without_repeats(rows, window)


def test_word_numbers_pack_well():
    words = np.tile(np.arange(700), 500)[np.sort(np.random.default_rng(1).choice(350_000, 20_000, False))]
    packed = pack(np.zeros(len(words), int), place(np.zeros(len(words), int), words))
    assert len(zlib.compress(packed["high"][0].as_py(), 1)) < len(words) / 5
    assert (word_number(unpack(iter([packed]), PLACE)) == words).all()


def test_missing_ids_keep_their_text(spark):
    text = " ".join(map(str, range(25)))
    found = remove_repeats(table(spark, [(None, text), (3, text), (4, text)])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {None: 0, 3: 0, 4: 25}
    assert remove_repeats(empty(spark)).count() == 0
