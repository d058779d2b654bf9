"""Nearest neighbours through randomly rotated one-bit codes.

Every vector is centred, rotated at random and kept as the signs of its
components, packed to bits, with two correction scalars. These estimate the
inner product with a query, within an error bound that holds with high
probability. Only vectors whose distance could be among the nearest by that
bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEIGHBOURS = 10
#: Rows per block: of the queries that meet a block of vectors in one task, and of the vectors.
QUERY_BLOCK = 2_000
VECTOR_BLOCK = 20_000
#: Standard deviations that the error bound allows; a true neighbour is missed about once in 10,000 times.
ERROR_DEVIATIONS = 4.0
SEED = 20240229


def rotation(dimensions: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.RandomState(seed).normal(size=(dimensions, dimensions)))[0]


class Codes:
    """One-bit codes of a block of vectors, around the block's mean."""

    def __init__(self, vectors: np.ndarray):
        self.turn, self.centre = rotation(vectors.shape[1]), vectors.mean(axis=0)
        turned = (vectors - self.centre) @ self.turn
        self.length = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        root = np.sqrt(vectors.shape[1])
        # Inner product of each unit vector with its own code, a unit vector of equal components with these signs.
        self.fit = np.where(self.length > 0, np.abs(turned).sum(axis=1) / root / np.where(self.length > 0, self.length, 1), 1.0)
        self.spread = np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(max(vectors.shape[1] - 1, 1))

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bound of each vector's squared distance to the query."""
        turned = (query - self.centre) @ self.turn
        size, n = np.linalg.norm(turned), len(turned)
        # Sum of the query's components that a code has set, byte by byte from tables of all 256 patterns.
        padded = np.zeros(self.bits.shape[1] * 8)
        padded[:n] = turned
        tables = padded.reshape(-1, 8) @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).T
        chosen = np.zeros(len(self.bits))
        for k, table in enumerate(tables):
            chosen += table[self.bits[:, k]]
        inner = (2 * chosen - turned.sum()) / np.sqrt(n) / self.fit * self.length
        error = ERROR_DEVIATIONS * self.spread * size * self.length
        middle = self.length**2 + size**2 - 2 * inner
        return middle - 2 * error, middle + 2 * error


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, distances) of each query's k nearest vectors of a block, nearest first, equal ones by id; never the query itself."""
    codes = Codes(vectors)
    for query, query_id in zip(queries, query_ids, strict=True):
        low, high = codes.bounds(query)
        others = ids != query_id
        reach = np.partition(high[others], k - 1)[k - 1] if others.sum() > k else np.inf
        chosen = np.flatnonzero(others & (low <= reach + 1e-9 * (1 + abs(reach))))
        exact = np.sqrt(((vectors[chosen] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[chosen], exact))[:k]
        yield query_id, ids[chosen[order]], exact[order]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers, and not all zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors by Euclidean distance, equal distances by vec_id.

    Both tables have (vec_id, embedding) with vectors of one length. A query is
    not its own neighbour. Null and zero vectors and those with null or
    non-finite components take no part. Every block of queries meets every block of vectors in a
    task of bounded size, and the blocks' nearest are merged.
    """
    clean = lambda df: df.where("vec_id is not null").where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors, queries = clean(vectors), clean(queries)
    n_vectors, n_queries = vectors.count() // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", block(n_queries)).withColumn("v", spread(n_vectors))
    right = vectors.withColumn("v", block(n_vectors)).withColumn("q", spread(n_queries))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            matrix = lambda t: np.asarray(t["embedding"].combine_chunks().flatten()).reshape(len(t), -1)
            found = list(nearest_in_block(matrix(asked), np.asarray(asked["vec_id"]), matrix(held), np.asarray(held["vec_id"]), k))
        join = lambda i, kind: np.concatenate([x[i] for x in found]) if found else np.zeros(0, kind)
        return pa.table({"query_id": np.repeat(np.array([x[0] for x in found], np.int64), [len(x[1]) for x in found]), "vec_id": join(1, np.int64), "score": join(2, float)})

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
