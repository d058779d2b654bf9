"""SentencePiece encoding and decoding for vocabularies made by merging.

A text is first cut where no piece of the vocabulary reaches across: before spaces
and punctuation, and around line ends. In each part, an agenda holds the adjacent
pairs that form a piece; the best-scored one, leftmost among equals, is merged until
none is left. Parts are encoded once and remembered. All new parts of an Arrow batch
are checked against the sentencepiece library together.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from claimsmith.llm.words import text_slices

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_CHARACTERS = 8_000_000
SHORT_PART = 30
_MERGING, _PLAIN = 2, 1
_NEVER = float("inf")


class PieceCodec:
    """Encoder and decoder of one model, given as the content of its file.

    Takes models whose pieces come from merging, which keep texts as they are,
    put a space in front and spell unknown characters in bytes. Others raise ValueError.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = spec.normalizer_spec, spec.trainer_spec
        if (trained.model_type != _MERGING or not trained.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces):
            raise ValueError("only merge-type models with byte fallback and without text normalization are supported")
        self.library = SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece.replace(SPACE, " "): i for i, p in enumerate(spec.pieces) if p.type == _PLAIN}
        self.scores = {p.piece.replace(SPACE, " "): -p.score for p in spec.pieces if p.type == _PLAIN}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        for b, token in enumerate(self.bytes):
            self.spelled[token] = bytes([b])

        self.parts = re.compile(self._part_pattern()).findall
        self.cache: dict[str, tuple[tuple[int, ...], str]] = {}
        self.cached = self.corrected = 0

    def _part_pattern(self) -> str:
        """Matches the parts of a text that are encoded on their own: spaces, then marks, then what follows up to the next of either.

        Marks are the ASCII characters that no piece holds right after a letter. After
        the few other characters that a piece does hold before a mark, the part goes on.
        """
        neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any("\n" in pair or pair[0] != " " == pair[1] for pair in neighbours):
            raise ValueError("pieces that reach across words or lines are not supported")
        after_letters = {y for x, y in neighbours if x.isalpha()}
        marks = {c for c in map(chr, range(33, 127)) if not c.isalnum()} - after_letters
        joining = {x for x, y in neighbours if y in marks} - marks - {" "}
        mark, joining = (re.escape("".join(sorted(x))) or "\n" for x in (marks, joining))
        run = f"[{mark}]*[^ {mark}\n]*"
        return f"\n+|(?=[^\n]) *{run}(?:(?<=[{joining}])(?=[{mark}]){run})*"

    def merged(self, part: str) -> list[str]:
        """The pieces of a part of a text, single characters where nothing merges."""
        if len(part) > SHORT_PART:
            return self._merged_long(part)
        pieces, score = list(part), self.scores.get
        agenda = [score(part[i : i + 2], _NEVER) for i in range(len(part) - 1)]
        while agenda and (best := min(agenda)) is not _NEVER:
            i = agenda.index(best)
            pieces[i] = both = pieces[i] + pieces.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = score(pieces[i - 1] + both, _NEVER)
            if i < len(agenda):
                agenda[i] = score(both + pieces[i + 1], _NEVER)
        return pieces

    def _merged_long(self, part: str) -> list[str]:
        """The same with a heap and links, for parts so long that scanning them for each merge is slow."""
        pieces, n, scores = list(part), len(part), self.scores
        agenda = [(scores[pair], i, i + 1, pair) for i in range(n - 1) if (pair := part[i : i + 2]) in scores]
        if not agenda:
            return pieces
        heapq.heapify(agenda)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while agenda:
            _, left, right, both = heapq.heappop(agenda)
            if after[left] != right or pieces[left] + pieces[right] != both:
                continue  # one of the two has been merged meanwhile
            pieces[left], pieces[right] = both, ""
            after[left] = following = after[right]
            after[right] = -1
            if following < n:
                before[following] = left
                if (pair := both + pieces[following]) in scores:
                    heapq.heappush(agenda, (scores[pair], left, following, pair))
            if (previous := before[left]) >= 0 and (pair := pieces[previous] + both) in scores:
                heapq.heappush(agenda, (scores[pair], previous, left, pair))
        return [p for p in pieces if p]

    def tokens(self, part: str) -> list[int]:
        """Ids of a part's pieces; a character without one becomes the ids of its bytes."""
        known, out = self.ids, []
        for piece in self.merged(part):
            if (token := known.get(piece)) is not None:
                out.append(token)
            else:
                out += [self.bytes[b] for b in piece.encode()]
        return out

    def learn(self, parts: Iterable[str]) -> None:
        """Remembers the encodings of `parts`, each checked against the library.

        The library sees a part behind a line end, which keeps it apart from the
        space put in front. Where it differs, its ids count; `corrected` says how often.
        """
        parts = list(parts)
        checked = self.library.encode(["\n" + p for p in parts], num_threads=1)
        for part, expected in zip(parts, checked, strict=True):
            ids = self.tokens(part)
            if ids != expected[2:]:
                ids = expected[2:]
                self.corrected += 1
            self.cache[part] = tuple(ids), self.text_of(ids)
            self.cached += len(part)

    def text_of(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that `encode` took, but for space marks, which become spaces."""
        return self.text_of(ids)[1:]

    def encode(self, texts: Iterable[str]) -> list[tuple[array, str]]:
        """(ids, text decoded from them) of each text."""
        split = [self.parts(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if self.cached > CACHED_CHARACTERS:
            self.cache.clear()
            self.cached = 0
        if missing := set(chain.from_iterable(split)) - self.cache.keys():
            self.learn(missing)
        out = []
        for parts in split:
            found = list(map(self.cache.__getitem__, parts))
            out.append((array("i", chain.from_iterable([ids for ids, _ in found])), "".join([text for _, text in found])[1:]))
        return out


_codecs: dict[int, PieceCodec] = {}


def encode_and_decode(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) of every row: the text's piece ids, and the text that those ids give back.

    `model` is the content of a model file. A null text is an empty one: no ids, an
    empty decoded text. Rows keep their number and repeats; other columns are left out.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(hash(shared.value))
        if codec is None:
            _codecs.clear()
            codec = _codecs[hash(shared.value)] = PieceCodec(shared.value)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                coded = codec.encode(texts.to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(ids) for ids, _ in coded])]).astype(np.int32)
                flat = np.concatenate([np.frombuffer(ids, np.int32) for ids, _ in coded])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(offsets, flat), pa.array([t for _, t in coded], pa.string())],
                    names=[key, "ids", "decoded"])

    return df.select(key, text).mapInArrow(run, schema)


def read_model(folder: str | None = None, name: str = MODEL_NAME) -> bytes:
    """Content of a model file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pieces and digests of the ids and the decoded text of every document."""
    coded = encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
