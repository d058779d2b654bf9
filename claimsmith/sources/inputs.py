"""Reading the raw inputs.

Inputs are read with their declared schema, never inferred, so Parquet column
pruning and filter pushdown reach the scan and a drifted file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimsmith.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def scan_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named input table from a folder holding ``<name>.parquet`` (a
    file or a folder of files) or, failing that, a header CSV ``<name>.csv``;
    either way with the declared schema."""
    if name not in INPUT_SCHEMAS:
        raise ValueError(f"unknown input {name!r}; expected one of {sorted(INPUT_SCHEMAS)}")
    parquet = input_path(data_dir, name)
    csv = os.path.join(data_dir, f"{name}.csv")
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        return load_csv(spark, csv, INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(parquet)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV with typed columns; an empty field is NULL and a value
    that does not fit its declared type fails the read."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("emptyValue", None)
            .csv(path))


class Inputs:
    """The raw tables of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return scan_source(self.spark, self.data_dir, name)
        raise AttributeError(name)
