"""Finding licence notices and identifier tags in texts, and what they allow together.

One Aho-Corasick automaton finds all phrases in a single pass over the words of
a text. After an identifier tag, the licence expression (and, or, with,
brackets) is parsed by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.words import text_slices

#: Notices that every scan reports, and their labels.
BASE_NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, and their labels.
NOTICES = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "isc license": "isc", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "eclipse public license": "epl",
    "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "creative commons zero": "cc0", "cc0": "cc0",
    "creative commons attribution": "cc-by", "public domain": "public-domain", "proprietary and confidential": "proprietary",
}
TAG = "spdx license identifier"
#: How far a licence restricts reuse, from 0 (free) to 1 (not allowed); the longest matching beginning of a label counts.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "apache": 0.1, "bsd": 0.1, "isc": 0.1, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4,
    "lgpl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.8, "reserved": 1.0, "proprietary": 1.0,
}
UNKNOWN_RESTRICTION = 0.5
#: An exception (with ...) relaxes a licence to this at most.
WITH_EXCEPTION = 0.4

_OPERATORS = {"or": 1, "and": 2, "with": 3}
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+\-]*")
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n\r]*)", re.IGNORECASE)
#: Keeps digits, letters and all bytes above ASCII; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def restriction(label: str) -> float:
    """How far one licence restricts reuse; labels that no known one begins count as middling."""
    found = max((k for k in RESTRICTION if label.lower().startswith(k)), key=len, default=None)
    return UNKNOWN_RESTRICTION if found is None else RESTRICTION[found]


def parse_expression(text: str) -> tuple[list[str], float | None]:
    """(licence ids, restriction) of a licence expression at the start of `text`.

    `with` binds closest, then `and` (both licences hold: the stricter counts),
    then `or` (the reader may choose: the freer counts). Reading stops where the
    expression ends; a malformed one gives the ids read and no restriction.
    """
    names, values, waiting, expects_name = [], [], [], True

    def apply() -> None:
        operator, b, a = waiting.pop(), values.pop(), values.pop()
        values.append({"or": min, "and": max}[operator](a, b) if operator != "with" else min(a, WITH_EXCEPTION))

    for symbol in _SYMBOL.findall(text):
        word = symbol.lower()
        if symbol == "(" and expects_name:
            waiting.append(symbol)
        elif symbol == ")" and not expects_name and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _OPERATORS and not expects_name:
            while waiting and _OPERATORS.get(waiting[-1], 0) >= _OPERATORS[word]:
                apply()
            waiting.append(word)
            expects_name = True
        elif word not in _OPERATORS and symbol not in "()" and expects_name:
            if not waiting or waiting[-1] != "with":
                names.append(word)
            values.append(restriction(word))
            expects_name = False
        else:
            break
    if expects_name or "(" in waiting:
        return names, None
    while waiting:
        apply()
    return names, values[0]


def notice_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE_NOTICES, TAG: ""}.items():
        finder.add_word(f" {phrase} ", (label, phrase in BASE_NOTICES, len(phrase) + 2))
    finder.make_automaton()
    return finder


def scan_text(text: str, finder: ahocorasick.Automaton) -> tuple[int, list[dict], float]:
    """(number of words, notices found, restriction) of one text; all notices of a text hold together."""
    words = text.encode().translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    found, limits, tagged = [], [0.0], False
    for end, (label, base, length) in finder.iter(line):
        if label:
            found.append({"label": label, "word": line.count(" ", 0, end - length + 2) - 1, "base": base})
            limits.append(restriction(label))
        tagged |= not label
    for expression in _EXPRESSION.findall(text) if tagged else ():
        names, limit = parse_expression(expression)
        found += [{"label": name, "word": None, "base": False} for name in names]
        limits.append(UNKNOWN_RESTRICTION if limit is None else limit)
    return len(words), found, max(limits)


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, notices, restriction) of every row; null texts count as empty.

    A notice has its label, the word it starts at (null for ids from an
    identifier tag) and whether it is one of the base notices. Other columns are left out.
    """
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, n_words bigint, notices array<struct<label:string,word:bigint,base:boolean>>, restriction double"
    notice = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = notice_finder()
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts, found, limits = zip(*(scan_text(t, finder) for t in texts.to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(found, notice), pa.array(limits, pa.float64())],
                    names=[key, "n_words", "notices", "restriction"])

    return df.select(key, text).mapInArrow(run, schema)


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: places, labels and how far they restrict reuse."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("base", F.filter("notices", lambda x: x["base"]))
    places = F.transform("base", lambda x: x["word"])
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        _labels(F.col("base")).alias("base_labels"), _labels(F.col("notices")).alias("labels"), F.col("restriction").alias("score"))
