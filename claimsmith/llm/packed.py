"""Moving many small entries between tasks as packed arrays.

A shuffled row costs far more than the few bytes of a hash and its place. Here a
task sends one row per part of the key space, with its entries side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Columns = dict[str, np.ndarray]


def part_count(spark: SparkSession) -> int:
    """Several parts per shuffle partition, so that partitions get about equally many."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed_schema(names: list[str]) -> str:
    return ", ".join(["part int", *(f"{n} binary" for n in names)])


def _by_byte(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the many equal high bytes then compress to almost nothing."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_bytes(blob: memoryview, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(part: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """One row for each part that has entries. Signed numbers are kept as steps from one entry to the next."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    cuts = np.append(first, len(part))
    blobs = []
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        if values.dtype.kind == "i" and len(values):
            steps = np.diff(values, prepend=values[:1])
            steps[first] = values[first]
            values = steps
        blobs.append(pa.array([_by_byte(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), *blobs], names=["part", *columns])


def unpack(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Columns:
    """All entries of a partition."""
    found = {name: [np.zeros(0, kind)] for name, kind in types.items()}
    for batch in batches:
        for name, kind in types.items():
            blobs = [_from_bytes(x.as_buffer(), kind) for x in batch.column(name)]
            found[name] += [np.cumsum(b, dtype=kind) for b in blobs] if np.dtype(kind).kind == "i" else blobs
    return {name: np.concatenate(blobs) for name, blobs in found.items()}


def exchange(packed: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Brings each part's rows together and runs `step` on every partition."""
    n = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(n, "part").mapInArrow(step, schema)
