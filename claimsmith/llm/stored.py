"""Cutting lineage at intermediate tables, so that a lost executor repeats one step only."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Files of the intermediate tables made since the innermost `intermediates_removed` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, which all executors share: the one the session names in spark.checkpoint.dir.

    Only a session that runs on this machine alone may go without: it then gets a new temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` computed once and read back from the shared folder."""
    shared_folder(df.sparkSession)
    kept = df.checkpoint()
    if (made := _made.get()) is not None:
        made.append(kept._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
    return kept


def _remove(spark: SparkSession, path: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def free_shuffled(spark: SparkSession) -> None:
    """Lets Spark delete shuffled data that no table in use is made from, such as what led to a table of `cut_lineage`."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Frees the disk of a step when it ends: tables that `cut_lineage` made in it, and shuffled data.

    What is used afterwards must have been stored. Spark drops shuffled data only when the
    driver happens to collect its garbage, so several steps' data would otherwise add up.
    """
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in made:
            _remove(spark, path)
        free_shuffled(spark)


class StoredTable:
    """A table written as Parquet to a new place in the shared folder."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.path = f"{shared_folder(self.spark)}/table-{uuid.uuid4()}"
        df.write.parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def remove(self) -> None:
        _remove(self.spark, self.path)
