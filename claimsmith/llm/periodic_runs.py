"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats itself with some period: "no no no no no no".
Stretches that cannot hold a run are set aside first. Re-Pair then compresses each
remaining stretch: the most frequent pair of neighbours becomes a new symbol, again
and again. A run of the stretch crosses the boundary between the two parts of some
symbol, so runs are sought once per symbol around that boundary, copied to every
place where the symbol stands, and merged into maximal ones.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsmith.llm.words import mixed, text_bytes, text_slices, window_hashes, word_bounds, word_hashes

LEAST_LENGTH = 6
LEAST_REPEATS = 4
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

Run = tuple[int, int, int]


def stretches(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may lie in a run, stretch by stretch, and the n + 1 offsets of the stretches.

    In a run, each three consecutive words stand at least three times. Counts are
    taken by hash slots, so they can only be too high and nothing is missed. Stretches
    get shorter, and counts within them lower, until nothing changes.
    """
    at = np.arange(len(words))
    while True:
        hashes, outs = window_hashes(words[at], offsets, 3)
        sizes = np.diff(outs)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        slots = (mixed(hashes + mixed(owner.astype(np.uint64))) % np.uint64(4 * len(hashes) + 1)).astype(np.int64)
        often = np.bincount(slots)[slots] >= 3 if len(slots) else np.zeros(0, bool)
        same = np.zeros(len(often) + 1, bool)
        same[1:-1] = owner[1:] == owner[:-1]
        joined = np.zeros(len(often) + 1, bool)
        joined[1:-1] = often[1:] & often[:-1] & same[1:-1]
        first, last = np.flatnonzero(often & ~joined[:-1]), np.flatnonzero(often & ~joined[1:])
        long = last - first + 3 >= LEAST_LENGTH
        first, last = first[long], last[long]
        begin = offsets[:-1][owner[first]] + first - outs[:-1][owner[first]]
        lengths = last - first + 3
        ends = np.concatenate([[0], np.cumsum(lengths)])
        kept = at[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])]
        if len(kept) == len(at) or not len(kept):
            return kept, ends
        at, offsets = kept, ends


class Grammar:
    """Symbols that derive a sequence: each beyond the words has a left and a right part.

    `place` is one position where a symbol stands, `size` the number of words it covers.
    The last symbol derives the whole sequence.
    """

    def __init__(self, words: list[int]):
        self.first = max(words) + 1
        self.parts: list[tuple[int, int]] = []
        self.place: list[int] = []
        self.sizes = [1] * self.first
        self._join_within(self._replace_pairs(words))

    def _add(self, left: int, right: int, place: int) -> int:
        self.parts.append((left, right))
        self.place.append(place)
        self.sizes.append(self.sizes[left] + self.sizes[right])
        return len(self.sizes) - 1

    def _replace_pairs(self, words: list[int]) -> list[tuple[int, int]]:
        """Re-Pair: (place, symbol) of what is left when no pair stands twice.

        The agenda may hold counts that are too high; they are put right when a pair's turn comes.
        """
        n = len(words)
        symbols = [*words, -1]
        before, after = list(range(-1, n)), list(range(1, n + 2))
        places = defaultdict(list)
        for i, pair in enumerate(zip(words, words[1:])):
            places[pair].append(i)
        agenda = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
        heapq.heapify(agenda)
        while agenda:
            count, pair = heapq.heappop(agenda)
            left, right = pair
            found, free = [], -1
            for i in places.pop(pair, ()):
                if i >= free and symbols[i] == left and symbols[after[i]] == right:
                    found.append(i)
                    free = after[i] + 1 if left == right else i
            if len(found) < 2:
                continue
            if agenda and len(found) < -agenda[0][0]:
                places[pair] = found
                heapq.heappush(agenda, (-len(found), pair))
                continue
            made, changed = self._add(left, right, found[0]), set()
            for i in found:
                gone = after[i]
                symbols[i], symbols[gone] = made, -1
                after[i] = following = after[gone]
                if following < n:
                    before[following] = i
                    places[made, symbols[following]].append(i)
                    changed.add((made, symbols[following]))
                if (previous := before[i]) >= 0:
                    places[symbols[previous], made].append(previous)
                    changed.add((symbols[previous], made))
            for new in changed:
                if len(places[new]) > 1:
                    heapq.heappush(agenda, (-len(places[new]), new))
        return [(i, symbol) for i, symbol in enumerate(symbols) if symbol >= 0]

    def _join_within(self, left: list[tuple[int, int]]) -> None:
        """A balanced tree over what Re-Pair left, so that every boundary lies within a symbol."""
        while len(left) > 1:
            joined = [(i, self._add(a, b, i)) for (i, a), (_, b) in zip(left[::2], left[1::2])]
            left = joined + left[len(joined) * 2 :]


def _agreeing(words: list[int], i: int, j: int, most: int) -> int:
    """How many words from i on equal those from j on, `most` at most."""
    n, step = 0, 1
    while n < most and words[i + n : i + min(n + step, most)] == words[j + n : j + min(n + step, most)]:
        n, step = min(n + step, most), step * 2
    while step > 1 and n < most:
        step //= 2
        if n + step <= most and words[i + n : i + n + step] == words[j + n : j + n + step]:
            n += step
    return n


class _Side:
    """A sequence, read in one direction, with the places of each of its words."""

    def __init__(self, words: list[int]):
        self.words, self.places = words, defaultdict(list)
        for i, word in enumerate(words):
            self.places[word].append(i)

    def crossing(self, back: list[int], begin: int, middle: int, end: int) -> Iterator[Run]:
        """(start, end, period) of the runs in begin..end that cross `middle` and have two periods or more behind it.

        `back` is the sequence in the other direction. A period is the distance to
        another place of the word at `middle`. Once one is found to hold for a
        while, shorter ones than that while are multiples of it.
        """
        words, n = self.words, len(self.words)
        places = self.places[words[middle]]
        k = bisect_right(places, middle)
        while k < len(places) and 2 * (period := places[k] - middle) <= end - middle:
            k += 1
            behind = _agreeing(words, middle, middle + period, end - middle - period)
            if behind >= period:
                ahead = _agreeing(back, n - middle, n - middle - period, middle - begin)
                if ahead and ahead + behind + period >= max(LEAST_LENGTH, LEAST_REPEATS * period):
                    yield middle - ahead, middle + period + behind, period
                k = bisect_right(places, middle + behind)


def runs_of(words: list[int]) -> list[Run]:
    """(start, length, period) of every run, by start and then period.

    Runs have their smallest period, LEAST_REPEATS periods and LEAST_LENGTH words at
    least, and cannot be extended. Words are small numbers from 0 on.
    """
    if len(words) < LEAST_LENGTH:
        return []
    grammar, n = Grammar(words), len(words)
    there, back = _Side(words), _Side(words[::-1])
    first, sizes = grammar.first, grammar.sizes
    found: list[list[Run]] = []
    holds = [False] * first
    for (left, right), at in zip(grammar.parts, grammar.place, strict=True):
        size, middle, own = sizes[left] + sizes[right], at + sizes[left], []
        if size >= LEAST_LENGTH:
            end = at + size
            own += [(s - at, e - at, p) for s, e, p in there.crossing(back.words, at, middle, end)]
            own += [(n - e - at, n - s - at, p) for s, e, p in back.crossing(words, n - end, n - middle, n - at)]
        found.append(own)
        holds.append(bool(own) or holds[left] or holds[right])

    stands: dict[int, list[int]] = {len(sizes) - 1: [0]}
    everywhere: set[Run] = set()
    for symbol in range(len(sizes) - 1, first - 1, -1):
        spots = stands.pop(symbol, None)
        if not spots or not holds[symbol]:
            continue
        everywhere.update((p, s + at, e + at) for s, e, p in found[symbol - first] for at in spots)
        left, right = grammar.parts[symbol - first]
        if holds[left]:
            stands.setdefault(left, []).extend(spots)
        if holds[right]:
            stands.setdefault(right, []).extend([at + sizes[left] for at in spots])

    whole: dict[tuple[int, int], int] = {}
    period, reached = 0, 0
    for p, start, end in sorted(everywhere, key=lambda run: (run[0], run[1], -run[2])):
        if p != period or end > reached:
            whole.setdefault((start, end), p)
            period, reached = p, end
    return sorted((start, end - start, p) for (start, end), p in whole.items())


def _runs_in(texts: pa.Array) -> dict[int, list[Run]]:
    """The runs of each text that has any, by its row."""
    data, offsets = text_bytes(texts)
    starts, ends, offsets = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    at, cuts = stretches(words, offsets)
    found: dict[int, list[Run]] = {}
    for a, b in zip(cuts, cuts[1:]):
        row = int(np.searchsorted(offsets, at[a], "right")) - 1
        shift = int(at[a] - offsets[row])
        numbers = np.unique(words[at[a:b]], return_inverse=True)[1].tolist()
        if runs := runs_of(numbers):
            found.setdefault(row, []).extend((start + shift, length, period) for start, length, period in runs)
    return found


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, runs, collapsed) of every row.

    Words are what white space separates. `runs` lists (start, length, period) in
    words, by start and then period. `collapsed` has the text's words joined by one
    space, without those that lie in a run behind its first period. A null text is an
    empty one: no words, no runs. Rows keep their number and repeats; other columns are left out.
    """
    schema = (f"`{key}` {df.schema[key].dataType.simpleString()}, n_words long, "
              "runs array<struct<start: long, length: long, period: long>>, collapsed string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                found = _runs_in(texts)
                counts, collapsed = [], []
                for row, text in enumerate(texts):
                    words = text.as_buffer().to_pybytes().split()
                    counts.append(len(words))
                    if row in found:
                        kept = np.ones(len(words), bool)
                        for start, length, period in found[row]:
                            kept[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    collapsed.append(b" ".join(words))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in sorted(found.get(row, ()))] for row in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN_TYPE)),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=[key, "n_words", "runs", "collapsed"])

    return df.select(key, text).mapInArrow(run, schema)
