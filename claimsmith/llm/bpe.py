"""Byte-pair encoding and decoding by guessing a split and verifying it.

A word's greedy longest-match split is its true encoding exactly when no merge
would have crossed any boundary between two neighbouring tokens. That is checked
for all boundaries of a batch at once; only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsmith.llm.words import text_slices

TOKENIZER_NAME = "word_bpe_49k.json"
CACHED_WORDS = 400_000
SHORT_WORD = 40
_NEVER = 1 << 40


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordCodec:
    """Encoder and decoder of a BPE vocabulary whose words carry an end mark.

    Reads the tokenizer's own JSON: vocabulary, merges, split pattern, special
    tokens. Text is put in normal form and split as that file says.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.mark = model["end_of_word_suffix"]
        self.tokens = [""] * (1 + max([*model["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])]))
        for text, token in model["vocab"].items():
            self.tokens[token] = text
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        for text, token in self.special.items():
            self.tokens[token] = text
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.normalizer = Tokenizer.from_str(spec).normalizer
        self.pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(_byte_letters())})

        self.ids = model["vocab"]
        n = len(self.tokens)
        self.rank, self.left, self.right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, made = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merges[pair] = rank, made
            if self.rank[made] < 0:
                self.rank[made], (self.left[made], self.right[made]) = rank, pair
        keys = np.array([a * n + b for a, b in self.merges])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()])[order]
        self._index_reachable()
        self.cache: dict[bytes, tuple[tuple[int, ...], str]] = {}
        self.words: dict[str, list[int]] = {}

    def _index_reachable(self) -> None:
        """Greedy matching may only propose tokens that merging can produce."""
        made = np.flatnonzero(self.rank >= 0)
        good = self.rank < 0
        good[made] = self.uncrossed(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])]:
            good[token] &= good[self.left[token]] and good[self.right[token]]
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        self.longest: dict[str, int] = {}
        for text, token in self.ids.items():
            if good[token]:
                ends = text.endswith(self.mark) and len(text) > len(self.mark)
                text = text.removesuffix(self.mark) if ends else text
                (self.final if ends else self.inner)[text] = token
                self.longest[text[:3]] = max(self.longest.get(text[:3], 1), len(text))

    def uncrossed(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether no merge of a rank below `limit` joins across their boundary.

        The merges that built both tokens are undone, latest first; before each
        of them, the two symbols then at the boundary must not have had an earlier merge.
        """
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            keys = a * len(self.tokens) + b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < limit)
            good[live[crossed]] = False
            on = ~crossed & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            a, b, live = a[on], b[on], live[on]
            first = self.rank[a] > self.rank[b]
            limit = np.where(first, self.rank[a], self.rank[b] + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def merged(self, word: str) -> list[int]:
        """Exact encoding: the merge of lowest rank first, leftmost among equals."""
        ids = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.mark]]
        if len(ids) > SHORT_WORD:
            return self._merged_long(ids)
        known, none = self.merges.get, (_NEVER, 0)
        found = [known(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = known((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = known((ids[i], ids[i + 1]), none)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a heap and links, for words so long that scanning them for each merge is slow."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        known = lambda i: self.merges.get((ids[i], ids[after[i]])) if after[i] >= 0 else None
        waiting = [(found[0], i, found[1]) for i in range(len(ids)) if (found := known(i))]
        heapq.heapify(waiting)
        while waiting:
            rank, i, made = heapq.heappop(waiting)
            if ids[i] < 0 or known(i) != (rank, made):
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = made, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (found := known(k)):
                    heapq.heappush(waiting, (found[0], k, found[1]))
        return [i for i in ids if i >= 0]

    def guessed(self, word: str) -> list[int]:
        """Longest known token first, left to right; the last one takes the end mark."""
        out, at, n = [], 0, len(word)
        inner, final, longest = self.inner, self.final, self.longest
        while at < n:
            stop = at + longest.get(word[at : at + 3], 2)
            if stop >= n:
                if (token := final.get(word[at:])) is not None:
                    out.append(token)
                    break
                stop = n - 1
            token = None
            while token is None:
                token = inner.get(word[at:stop])
                stop -= 1
            out.append(token)
            at = stop + 1
        return out

    def encoded_words(self, words: list[str]) -> list[list[int]]:
        guesses = [self.guessed(w) for w in words]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(guesses)), [len(g) for g in guesses])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        good = self.uncrossed(flat[inner], flat[inner + 1], np.full(len(inner), _NEVER))
        for failed in np.unique(owner[inner[~good]]):
            guesses[failed] = self.merged(words[failed])
        return guesses

    def split_words(self, chunk: str) -> list[str | int]:
        """The words of a run of text without spaces, in byte letters; special tokens as their ids."""
        if self.special_split and "<" in chunk and len(parts := self.special_split.split(chunk)) > 1:
            return [w for p in parts if p for w in ([self.special[p]] if p in self.special else self.split_words(p))]
        if chunk.isascii():
            chunk = chunk.lower()
        elif chunk.isalpha() and "İ" not in chunk:
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        else:
            chunk = self.normalizer.normalize_str(chunk)
        words = [chunk] if chunk.isalpha() else [p for p in self.pieces(chunk)]
        return [w.encode().decode("latin-1").translate(self.letters) for w in words if w]

    def learn(self, chunks: Iterable[bytes]) -> None:
        """Adds the encodings of `chunks` to the cache, all their words checked together."""
        chunks = list(chunks)
        split = [self.split_words(c.decode()) for c in chunks]
        known = self.words
        words = list({w for s in split for w in s if isinstance(w, str)} - known.keys())
        known.update(zip(words, self.encoded_words(words), strict=True))
        for chunk, parts in zip(chunks, split, strict=True):
            ids = tuple(chain.from_iterable(known[p] if isinstance(p, str) else (p,) for p in parts))
            self.cache[chunk] = ids, self.decode(ids)

    def encode(self, texts: Iterable[str]) -> list[array]:
        """Token ids of each text."""
        return [ids for ids, _ in self.encode_and_decode(texts)]

    def encode_and_decode(self, texts: Iterable[str]) -> list[tuple[array, str]]:
        """(ids, text decoded from them) of each text. Runs without white space are encoded and decoded once and remembered."""
        split = [t.encode().split() for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
            self.words.clear()
        if missing := set(chain.from_iterable(split)) - self.cache.keys():
            self.learn(missing)
        out = []
        for runs in split:
            found = list(map(self.cache.__getitem__, runs))
            out.append((array("i", chain.from_iterable([ids for ids, _ in found])), " ".join([text for _, text in found if text])))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts, end marks included, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids))


_codecs: dict[int, WordCodec] = {}


def encode_and_decode(df: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) of every row: the text's token ids, and the text that those ids give back.

    `spec` is the content of a tokenizer's JSON file. A null text is an empty
    one: no ids, an empty decoded text. Rows keep their number and repeats; other columns are left out.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(hash(shared.value))
        if codec is None:
            _codecs.clear()
            codec = _codecs[hash(shared.value)] = WordCodec(shared.value)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                coded = codec.encode_and_decode(texts.to_pylist())
                ids = [x for x, _ in coded]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = np.concatenate([np.frombuffer(x, np.int32) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(offsets, flat), pa.array([t for _, t in coded], pa.string())],
                    names=[key, "ids", "decoded"])

    return df.select(key, text).mapInArrow(run, schema)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_NAME) -> str:
    """Content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document."""
    coded = encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
