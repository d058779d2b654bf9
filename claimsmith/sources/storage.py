"""Where jobs store their tables, and how.

A stored table has a lasting place: a folder under the session's checkpoint
folder (``spark.checkpoint.dir``, which a cluster must point at shared storage; a
session on one machine may leave it unset and then uses the SQL warehouse folder).
Each time a table is replaced, Spark writes a new version beside the old one. The
marker that Spark puts into a folder once all its files are there makes that version
the current one, so readers find the old table or the new one, never a part of either.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_FOLDER = "claimsmith"
# Stored tables are mostly keys and repeated text, which this packs well.
COMPRESSION = "zstd"


# Optional session setting that gives a run its own sub-folder of stored
# tables, so nothing stored by another run is reused.
NAMESPACE_CONF = "spark.claimsmith.namespace"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    root = root.rstrip("/")
    return f"{root}/{namespace}" if namespace else root


def _code_fingerprint() -> str:
    """Hash of this library's source, so stored tables of another version of
    the code are never taken for current ones."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()


CODE_FINGERPRINT = _code_fingerprint()


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the paths, sizes and modification times of the files under
    ``data_dir``.  Spark lists them and reduces the list to one row; no file is
    opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    return ":".join(map(str, files.agg(F.count("*"), F.sum("file")).first()))


def made_from(spark: SparkSession, data_dir: str, *params: object) -> str:
    """What a stored table depends on: the input files, the parameters and the
    code.  Lists the inputs, so a build asks once and passes the answer on."""
    return "\x1f".join([CODE_FINGERPRINT, input_fingerprint(spark, data_dir), *map(str, params)])


def data_set(data_dir: str) -> str:
    """A name for the tables made from one input folder."""
    data_dir = data_dir.rstrip("/")
    return f"{os.path.basename(data_dir)}-{hashlib.sha1(data_dir.encode()).hexdigest()[:8]}"


def table_path(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """The lasting place of a job's table for one input folder."""
    return f"{work_root(spark)}/{STORE_FOLDER}/{data_set(data_dir)}/{job}/{table}"


def job_folder(spark: SparkSession, job: str, data_dir: str, *params: object,
               track_inputs: bool = True) -> str:
    """Folder of one run of a job whose earlier runs are kept, such as
    snapshots: the same input files, parameters and code map to the same folder,
    anything else to a new one.

    Incremental jobs pass ``track_inputs=False``: their folder holds progress
    (stream checkpoints, applied batches) that must carry over when new
    files arrive in the input folder or the library changes, so only the
    folder's path identifies it."""
    inputs = [CODE_FINGERPRINT, input_fingerprint(spark, data_dir)] if track_inputs else []
    identity = [data_dir, *inputs, *map(str, params)]
    digest = hashlib.sha1("\x1f".join(identity).encode()).hexdigest()[:20]
    return os.path.join(work_root(spark), STORE_FOLDER, job, digest)


# ---------------------------------------------------------------- tables under a lasting name

# Versions of a table that stay when newer ones are written: the current one and
# those that a reader may still be busy with.
KEPT_VERSIONS = 3
# Versions written by this process, by table.  No others are ever removed.
_WRITTEN: dict[str, list[str]] = {}


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and ``path`` as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _versions(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(folder name, whether it is complete) of a table's versions, oldest first."""
    fs, place = _folder(spark, path)
    if not fs.exists(place):
        return []
    names = sorted(f.getPath().getName() for f in fs.listStatus(place) if f.isDirectory())
    marker = spark._jvm.org.apache.hadoop.fs.Path
    return [(n, bool(fs.exists(marker(f"{path}/{n}/_SUCCESS")))) for n in names if n.startswith("version-")]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the table's newest complete version, or None."""
    complete = [name for name, whole in _versions(spark, path) if whole]
    return f"{path}/{complete[-1]}" if complete else None


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table that its readers no longer use: older versions, and
    what stopped runs left behind.  A run removes only versions that it wrote
    itself, so the others are yours to delete when no reader needs them."""
    current = current_version(spark, path)
    return [f"{path}/{name}" for name, _ in _versions(spark, path) if f"{path}/{name}" != current]


def publish_table(df: DataFrame, path: str, identity: str = "",
                  partition_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Replace the table at ``path`` in full and return it as stored, which
    also cuts the lineage.

    ``identity`` tells what the table is made from (:func:`made_from`).  When the
    current version was made from the same, it is kept, so a rerun after a stop
    resumes where it stopped.  An empty ``identity`` always writes."""
    spark = df.sparkSession
    # Read back with the written schema: an empty result has no files to infer one from.
    read = spark.read.schema(df.schema)
    digest = hashlib.sha1(identity.encode()).hexdigest()[:12] if identity else "new"
    current = current_version(spark, path)
    if identity and current and current.split("-")[-2] == digest:
        return read.parquet(current)
    versions = _versions(spark, path)
    number = 1 + (int(versions[-1][0].split("-")[1]) if versions else 0)
    target = f"{path}/version-{number:08d}-{digest}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).option("compression", COMPRESSION).parquet(target)
    _remove_superseded(spark, path, target)
    return read.parquet(target)


def _remove_superseded(spark: SparkSession, path: str, written: str) -> None:
    own = _WRITTEN.setdefault(path, [])
    own.append(written)
    while len(own) > KEPT_VERSIONS:
        fs, place = _folder(spark, own.pop(0))
        fs.delete(place, True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``; plain Parquet files are read as they are."""
    return spark.read.parquet(current_version(spark, path) or path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table."""
    fs, place = _folder(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(place)) or current_version(spark, path) is not None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
