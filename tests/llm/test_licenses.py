"""Licence notices against a word-by-word search, and licence expressions."""

import re

import pytest

from claimsmith.llm.licenses import BASE_NOTICES, parse_expression, scan_licenses
from tests.llm.made_up import corpus, empty, table


@pytest.mark.parametrize("text, names, limit", [
    ("MIT", ["mit"], 0.1), ("(MIT OR GPL-2.0-only) AND Apache-2.0", ["mit", "gpl-2.0-only", "apache-2.0"], 0.1),
    ("MIT OR GPL-3.0 AND Proprietary", ["mit", "gpl-3.0", "proprietary"], 0.1), ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0"], 0.4),
    ("GPL-2.0 AND", ["gpl-2.0"], None), ("(MIT", ["mit"], None), ("", [], None), ("MIT */ int x", ["mit"], 0.1),
])
def test_expressions(text, names, limit):
    assert parse_expression(text) == (names, limit)


def test_notices_at_the_right_words(spark):
    # Invented notices between invented words.
    notices = ["CC-BY 4.0", "GNU General Public\nLicense", "All rights reserved, all rights reserved", "succ by", "cc bye", "SPDX-License-Identifier: MIT"]
    rows = [(i, f"{t or ''} {notices[i % len(notices)]} {t or ''}" if i % 7 else t) for i, t in corpus(60, seed=2)]
    found = {r["doc_id"]: r for r in scan_licenses(table(spark, rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((k, label) for phrase, label in BASE_NOTICES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert found[i]["n_words"] == len(words)
        assert sorted((x["word"], x["label"]) for x in found[i]["notices"] if x["base"]) == places
    assert "mit" in {x["label"] for x in found[5]["notices"]}
    assert scan_licenses(empty(spark)).count() == 0
