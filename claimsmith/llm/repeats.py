"""Removal of long passages that appeared earlier in the corpus, found by fixed-block anchors.

Every text is cut into non-overlapping blocks of half the window's length, so
any repeated window holds at least one whole block of the earlier text. The
blocks are indexed by hash and probed with the run of words at every position.
A hit is extended over the runs around it that recur too: two runs half a window
apart fix all words of a window, so windows with equal pairs are equal. Of equal
windows the first in the corpus stays; removed ones join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.llm.id_filter import maybe_listed
from claimsmith.llm.packed import Columns, exchange, pack, packed_schema, part_count, unpack
from claimsmith.llm.stored import cut_lineage
from claimsmith.llm.words import mixed, text_bytes, text_slices, window_hashes, word_bounds, word_hashes

WINDOW = 20
BATCH_BYTES = 6 << 20

#: An open question to the other texts, an answered one on its way to its document, a stand-in for answered ones.
OPEN, DONE, STAND_IN = 0, 1, 2

#: An entry's place: document and word. The word number is sent as two columns, since its high part repeats and so packs well.
#: It is unsigned, since steps up and down would fill all its bytes.
PLACE = {"doc": np.int64, "high": np.uint32, "low": np.uint8}
PROBES = {"bits": np.uint32, "origin": np.uint32, "kind": np.uint8, **PLACE}
RECURRING = {"bits": np.uint32, "origin": np.uint32, "hit": np.uint8, **PLACE}
WINDOWS = {"hash": np.uint64, "kind": np.uint8, **PLACE}


def place(doc: np.ndarray, word: np.ndarray) -> Columns:
    return {"doc": doc, "high": (word >> 8).astype(np.uint32), "low": (word & 255).astype(np.uint8)}


def word_number(entries: Columns) -> np.ndarray:
    return (entries["high"].astype(np.int64) << 8) | entries["low"]


def part_of(values: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(values.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    return first, np.diff(np.append(first, len(ordered)))


def matched(keys: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, and for each ordered entry whether its key occurs several times, and whether once at least as an indexed block."""
    order = np.argsort(keys, kind="stable")
    first, size = runs(keys[order])
    if not len(first):
        return order, np.zeros(0, bool), np.zeros(0, bool)
    return order, np.repeat(size > 1, size), np.repeat(np.add.reduceat(block[order].astype(np.int64), first) > 0, size)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, starts, ends): the maximal runs of words of each text that lie in windows which started earlier in the corpus.

    Earlier means in a document of smaller doc_id, or further up in the same one.
    """
    block = (window + 1) // 2
    apart = window - block
    parts = part_count(docs.sparkSession)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1), BATCH_BYTES):
                ids = np.asarray(batch.column(0).slice(at, len(texts)))
                data, offsets = text_bytes(texts)
                starts, ends, firsts = word_bounds(data, offsets)
                keys, cuts = window_hashes(word_hashes(data, starts, ends), firsts, block)
                sizes = np.diff(cuts)
                word = np.arange(len(keys)) - np.repeat(cuts[:-1], sizes)
                doc = np.repeat(ids, sizes)
                origin = (keys % np.uint64(parts)).astype(np.uint32)
                bits = (keys >> np.uint64(32)).astype(np.uint32)
                keys = (origin.astype(np.uint64) << np.uint64(32)) | bits
                # What the batch itself answers goes straight to its documents, and one stand-in tells the other tasks: frequent passages don't pile up.
                order, several, hit = matched(keys, word % block == 0)
                done = several & hit
                kind, part = np.zeros(len(keys), np.uint8), origin.astype(np.int64)
                kind[order[done]] = DONE
                part[order[done]] = part_of(doc[order[done]], parts)
                leader = order[done & (np.diff(keys[order], prepend=keys[order][:1] + np.uint64(1)) != 0)] if len(keys) else order
                lead = {"bits": bits[leader], "origin": origin[leader], "kind": np.full(len(leader), STAND_IN, np.uint8), **place(doc[leader], word[leader] * 0)}
                own = {"bits": bits, "origin": origin, "kind": kind, **place(doc, word)}
                yield pack(np.concatenate([part, origin[leader].astype(np.int64)]), {c: np.concatenate([own[c], lead[c]]) for c in PROBES})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = unpack(batches, PROBES)
        asked = np.flatnonzero(entries["kind"] != DONE)
        keys = (entries["origin"][asked].astype(np.uint64) << np.uint64(32)) | entries["bits"][asked]
        order, several, hit = matched(keys, (entries["kind"][asked] == STAND_IN) | (word_number(entries)[asked] % block == 0))
        entries["hit"] = (entries["kind"] == DONE).astype(np.uint8)
        entries["hit"][asked[order[hit]]] = 1
        open_ones = asked[order[several]]
        found = np.sort(np.concatenate([open_ones[entries["kind"][open_ones] == OPEN], np.flatnonzero(entries["kind"] == DONE)]))
        yield pack(part_of(entries["doc"][found], parts), {c: entries[c][found] for c in RECURRING})

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = unpack(batches, RECURRING)
        keys = (entries["origin"].astype(np.uint64) << np.uint64(32)) | entries["bits"]
        ids, doc = np.unique(entries["doc"], return_inverse=True)
        places = (doc.astype(np.int64) << 32) | word_number(entries)
        places, first = np.unique(places, return_index=True)
        keys, hits = keys[first], np.concatenate([[0], np.cumsum(entries["hit"][first])])
        later = np.minimum(np.searchsorted(places, places + apart), max(len(places) - 1, 0))
        whole = np.flatnonzero((places[later] == places + apart) & (hits[later + 1] > hits[:-1]))
        hashes = mixed(mixed(keys[whole]) + keys[later[whole]] * np.uint64(0x9E3779B97F4A7C15))
        doc, word = ids[places[whole] >> 32], places[whole] & 0xFFFFFFFF
        # Places are in corpus order, and the sort is stable: the first of equal windows stays open, the others are answered.
        order = np.argsort(hashes, kind="stable")
        kind = np.full(len(hashes), DONE, np.uint8)
        kind[order[runs(hashes[order])[0]]] = OPEN
        yield pack(np.where(kind == OPEN, part_of(hashes, parts), part_of(doc, parts)), {"hash": hashes, "kind": kind, **place(doc, word)})

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = unpack(batches, WINDOWS)
        asked = np.flatnonzero(entries["kind"] == OPEN)
        order = asked[np.lexsort((word_number(entries)[asked], entries["doc"][asked], entries["hash"][asked]))]
        stays = np.zeros(len(entries["kind"]), bool)
        stays[order[runs(entries["hash"][order])[0]]] = True
        gone = np.flatnonzero(~stays)
        yield pack(part_of(entries["doc"][gone], parts), {c: entries[c][gone] for c in PLACE})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = unpack(batches, PLACE)
        ids, doc = np.unique(entries["doc"], return_inverse=True)
        places = np.unique((doc.astype(np.int64) << 32) | word_number(entries))
        new = np.diff(places, prepend=-(1 << 40)) > window
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(places))[: len(first)] - 1
        owner = places[first] >> 32
        cuts = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(cuts, pa.array((values & 0xFFFFFFFF).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists(places[first]), lists(places[last] + window)], names=["doc_id", "starts", "ends"])

    probes = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(probe, packed_schema(list(PROBES)))
    hits = exchange(probes, match, packed_schema(list(RECURRING)))
    windows = exchange(hits, extend, packed_schema(list(WINDOWS)))
    gone = exchange(windows, decide, packed_schema(list(PLACE)))
    return exchange(gone, join, "doc_id bigint, starts array<int>, ends array<int>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text) of every row of `docs` (doc_id, text): the text without its repeated passages.

    The words that stay are joined by one space. Null texts count as empty. Rows
    without a doc_id keep their whole text and are no earlier text for others;
    doc_id should be unique.
    """
    spans = cut_lineage(repeated_spans(docs, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts, removed, kept = [], [], []
                for text, starts, ends in zip(texts.to_pylist(), *(batch.column(c).slice(at, len(texts)).to_pylist() for c in (2, 3)), strict=True):
                    words = text.encode().split()
                    counts.append(len(words))
                    for start, end in zip(reversed(starts or ()), reversed(ends or ()), strict=True):
                        del words[start:end]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"])

    # Most texts lose nothing and need not be moved to the spans.
    marked, may_lose = maybe_listed(docs.select(F.col("doc_id").cast("long"), "text"), spans)
    whole = marked.where(~may_lose).select("doc_id", "text", *[F.lit(None).cast("array<int>").alias(c) for c in ("starts", "ends")])
    joined = marked.where(may_lose).join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends")
    return joined.union(whole).mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words of every document, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
