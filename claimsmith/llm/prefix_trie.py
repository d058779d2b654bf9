"""The trie of conversation beginnings, with totals for every node.

Conversations that start with the same turns share the nodes of these turns. The
work follows van Emde Boas: a block of levels is cut at half its depth into an upper
trie and the forests below it, and each half is cut again. Each cut names the prefix
that ends there, from the name at the block's top and the turns between. So every
prefix gets one name, equal in all conversations that start with it.

Totals then go up in two steps, for the cuts of all sizes at once: the nodes of each
forest are summed at the cut they hang from, and each cut's sum is grafted onto the
nodes of the upper trie above it. A node sends a number of rows that grows with the
logarithm of the depth, not with the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsmith.llm.stored import cut_lineage

NAME_BYTES = 16


@lru_cache(maxsize=4096)
def cuts(length: int) -> tuple[tuple[int, int, int], ...]:
    """(top, middle, bottom) of every cut through a path of `length` nodes, upper parts before lower ones.

    A cut parts the nodes top + 1 to bottom after `middle`. Cuts lie at the same
    places in all paths, however long they are.
    """
    def within(top: int, height: int) -> Iterator[tuple[int, int, int]]:
        half = height // 2
        if half and top < length:
            if top + half <= length:
                yield top, top + half, min(top + height, length)
            yield from within(top, half)
            yield from within(top + half, half)

    return tuple(within(0, 2 << length.bit_length()))


def name_prefixes(steps: list[bytes]) -> list[bytes]:
    """The name of each prefix of `steps`, from the name at the top of its cut and the steps since."""
    names = [b""] * (len(steps) + 1)
    for top, middle, _ in cuts(len(steps)):
        names[middle] = blake2b(names[top] + b"".join(steps[top:middle]), digest_size=NAME_BYTES).digest()
    return names[1:]


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of the root and of each turn's node, for every conversation."""
    for batch in batches:
        names, sizes = [], []
        for turns in batch.column(1).to_pylist():
            pairs = [((t or {}).get("role") or "", (t or {}).get("text") or "") for t in turns or ()]
            names.append(name_prefixes([b"root", *(blake2b(repr(p).encode("utf-8", "replace"), digest_size=NAME_BYTES).digest() for p in pairs)]))
            sizes.append([0, *(len(text) for _, text in pairs)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))], names=["conv_id", "names", "sizes"])


def _on_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each node on each conversation's path.

    `hangs_from` names the cuts whose forests hold the node; `tops` names the nodes of
    the upper trie that the cut at this node ends.
    """
    for batch in batches:
        rows = []
        for conv_id, names, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            n = len(names)
            hangs_from, tops = [[] for _ in names], [[] for _ in names]
            for top, middle, bottom in cuts(n):
                tops[middle - 1] = names[top:middle]
                for i in range(middle, bottom):
                    hangs_from[i].append(names[middle - 1])
            parents = [None, *names[:-1]]
            rows += zip(names, parents, range(n), sizes, hangs_from, tops, [conv_id] * n, [0] * (n - 1) + [1])
        columns = list(zip(*rows, strict=True)) or [[]] * len(_PATH)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PATH.types, strict=True)], schema=_PATH)


_PATH = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("hangs_from", pa.list_(pa.binary())),
                   ("tops", pa.list_(pa.binary())), ("conv_id", pa.int64()), ("ends", pa.int64())])
_PATH_TYPES = ("node binary, parent binary, depth long, size long, hangs_from array<binary>, tops array<binary>, conv_id long, ends long")
_TOTALS = ["n_children", "n_leaves", "saved"]


def _sums(df: DataFrame, node: str | Column, **totals: str | Column) -> DataFrame:
    columns = [F.lit(0).cast("long").alias(t) if t not in totals else F.col(totals[t]).alias(t) if isinstance(totals[t], str) else totals[t].alias(t) for t in _TOTALS]
    return df.select(node, *columns)


class PrefixTrie:
    """The trie of `conversations`: rows of conv_id (long) and turns, an array of (role, text) in order.

    A null role or text is an empty one; null or no turns make a conversation that
    ends at the root. A conv_id that stands on several rows counts each time; a null one
    counts too, but is never the smallest. Further columns are ignored. One conversation has to fit into a task's memory, any number of equal ones need not.
    """

    def __init__(self, conversations: DataFrame):
        self.named = cut_lineage(conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
            _named, "conv_id long, names array<binary>, sizes array<long>"))

    def ends(self) -> DataFrame:
        """(conv_id, node) of every conversation: the node of its last turn."""
        return self.named.select("conv_id", F.element_at("names", -1).alias("node"))

    def nodes(self) -> DataFrame:
        """One row for each node.

        node (its name), conv_id (the smallest one that passes through), depth (the
        root has 0), parent_conv_id (the parent's conv_id), n_convs (conversations
        through it), n_children, n_leaves (nodes without children in its subtree) and
        saved: the characters of last turns in its subtree that need no second copy.
        """
        path = self.named.mapInArrow(_on_path, _PATH_TYPES)
        nodes = cut_lineage(path.groupBy("node", "parent", "depth", "size", "hangs_from", "tops").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("ends").alias("ends")).select(
            "*", (F.col("ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))

        below = nodes.select(F.explode("hangs_from").alias("node"), "n_leaves", "saved").groupBy("node").agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
        grafted = nodes.select("node", "tops").join(below, "node").select(F.explode("tops").alias("node"), "n_leaves", "saved")
        totals = (_sums(grafted, "node", n_leaves="n_leaves", saved="saved")
                  .union(_sums(nodes, "node", n_leaves="n_leaves", saved="saved"))
                  .union(_sums(nodes.where("parent is not null"), F.col("parent").alias("node"), n_children=F.lit(1).cast("long")))
                  .groupBy("node").agg(*(F.sum(t).alias(t) for t in _TOTALS)))
        parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        return (nodes.drop("n_leaves", "saved").join(totals, "node").join(parents, "parent", "left")
                .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS))
