"""Incremental loading of the claim-line feed.

Three jobs keep results current as claim lines arrive:

* ``stream_claims_ingest`` reads the feed with Structured Streaming and
  upserts every micro-batch into a stored current-lines table, one row per
  claim line id, the latest received version winning.
* ``claims_upsert_daily`` merges the feed one arrival day at a time into the
  same kind of table, as a scheduled batch job would.
* ``stream_monthly_paid`` keeps running line counts, distinct claims and paid
  totals per service month.

Every batch is written by Spark as new partitions of a Parquet table, by feed file
and modification time, which appear once they are complete. The partitions
so tell what has been applied: a stop at any point loses nothing, and a replayed batch
adds nothing. A feed file that is replaced by a newer one is read again, and only
its newest state counts, so lines it no longer holds are gone from all results.
Current rows are resolved on reading; nothing stored is ever rewritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.operators.relational import latest_per_key, newest_first
from claimsmith.plans import staging as ST
from claimsmith.schemas import RAW_CLAIMS
from claimsmith.sources.inputs import input_path, path_exists
from claimsmith.sources.storage import COMPRESSION, job_folder

RAW_CLAIM_COLUMNS = [f.name for f in RAW_CLAIMS.fields]
# Columns that break ties between versions received at the same instant.
CLAIM_TIE_COLUMNS = [c for c in RAW_CLAIM_COLUMNS if c != "received_at"]
FILE = ["file", "modified"]
FILE_SCHEMA = "file string, modified long"
VERSION_SCHEMA = "claim_line_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_CLAIMS.fields)
MONTHLY_SCHEMA = "year_month string, claim_id string, claim_lines long, paid_cents long"


# ---------------------------------------------------------------- batches as partitions

def file_names(path: Column, modified: Column) -> list[Column]:
    """A feed file and its state as partition values."""
    return [F.concat(F.lit("f"), F.md5(path)).alias("file"), F.unix_micros(modified).alias("modified")]


def with_file(df: DataFrame) -> DataFrame:
    """``df``, read from files, with the file of each row and when that was modified."""
    return df.select("*", *file_names(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")))


def stored_rows(spark: SparkSession, place: str, schema: str, partitions: Sequence[str] = FILE) -> DataFrame:
    """Everything that batches have added at ``place``."""
    kinds = {"file": "string", "modified": "long", "first_day": "date", "last_day": "date"}
    schema = ", ".join([schema, *(f"{c} {kinds[c]}" for c in partitions)])
    return spark.read.schema(schema).parquet(place) if path_exists(spark, place) else spark.createDataFrame([], schema)


def add_partitions(rows: DataFrame, place: str, partitions: Sequence[str] = FILE) -> None:
    """Adds ``rows`` as new partitions, each visible once it is complete.
    Spark first brings each partition's rows together, large ones in several tasks."""
    rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).option("compression", COMPRESSION).parquet(place)


def newest_files(rows: DataFrame) -> DataFrame:
    """The rows of each feed file's newest state.  The list of files goes to the rows, which so stay where they are."""
    newest = rows.groupBy("file").agg(F.max("modified").alias("modified"))
    return rows.join(F.broadcast(newest), FILE)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, file, modified) of the feed's files, listed without opening them."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(input_path(data_dir, "raw_claims"))
    return listed.select("path", *file_names(F.col("path"), F.col("modificationTime")))


def rows_of_new_files(spark: SparkSession, data_dir: str, applied: DataFrame) -> DataFrame | None:
    """The feed's rows in files, or states of them, that are not in ``applied``; None if there are none."""
    # One path per new file: bounded by what arrived since the last run.
    paths = [r["path"] for r in feed_files(spark, data_dir).join(applied.select(FILE).distinct(), FILE, "left_anti").collect()]
    return with_file(spark.read.schema(RAW_CLAIMS).parquet(*paths)) if paths else None


def follow_feed(spark: SparkSession, data_dir: str, place: str, schema: str, reduce: Callable[[DataFrame], DataFrame],
                checkpoint: str, max_files_per_trigger: int) -> DataFrame:
    """Reduce and store every feed file that ``place`` does not hold yet, and return all it then holds of the newest files.

    The stream finds new files. It knows files by path only, so files that were
    replaced since are read afterwards. ``reduce`` keeps a row for every file."""
    def apply(rows: DataFrame, batch_id: int | None = None) -> None:
        new = rows.join(F.broadcast(stored_rows(spark, place, schema).select(FILE).distinct()), FILE, "left_anti")
        if not new.isEmpty():
            add_partitions(reduce(new), place)

    query = (with_file(claim_feed(spark, data_dir, max_files_per_trigger)).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    replaced = rows_of_new_files(spark, data_dir, stored_rows(spark, place, schema))
    if replaced is not None:
        apply(replaced)
    return newest_files(stored_rows(spark, place, schema))


def claim_feed(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The claim-line feed as a stream with its declared schema.  The feed is
    either a folder of Parquet files (``raw_claims.parquet/``) or a single
    file of that name among other inputs."""
    path = input_path(data_dir, "raw_claims")
    reader = (spark.readStream.schema(RAW_CLAIMS)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "raw_claims.parquet").parquet(data_dir)


# ---------------------------------------------------------------- current claim lines

def raw_claim_versions(raw: DataFrame) -> DataFrame:
    """Raw claim rows that can be keyed (claim id and line number present),
    with their line id."""
    return (raw.where(F.col("claim_id").isNotNull() & F.col("line_number").isNotNull())
            .select(C.join_text("-", "claim_id", "line_number").alias("claim_line_id"),
                    *RAW_CLAIM_COLUMNS))


def latest_version_order() -> list[Column | str]:
    """Newest arrival first; ties go to the row sorting first on the other raw
    columns (NULL first)."""
    return [*newest_first("received_at"), *CLAIM_TIE_COLUMNS]


def staged_current_lines(table: DataFrame) -> DataFrame:
    """The stored raw versions, staged as claim lines, with arrival time."""
    return table.select(*ST.claim_line_columns(table), "received_at")


def current_lines_from_batch(raw: DataFrame) -> DataFrame:
    """The latest version of every claim line in one set of raw rows: the
    result a full upsert of those rows gives."""
    return staged_current_lines(latest_per_key(raw_claim_versions(raw), ["claim_line_id"],
                                               latest_version_order()))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of every claim line.  Most lines have one version, so rows
    are dealt by line first: reducing them before would sort them once more and hardly make them fewer."""
    dealt = versions.where("claim_line_id is not null").select("claim_line_id", *RAW_CLAIM_COLUMNS).repartition("claim_line_id")
    return latest_per_key(dealt, ["claim_line_id"], latest_version_order(), RAW_CLAIM_COLUMNS)


def versions_per_file(rows: DataFrame) -> DataFrame:
    """The newest version of every claim line in each feed file. Rows that
    cannot be keyed leave one row without an id, so that their file counts as applied."""
    keyed = rows.withColumn("claim_line_id", C.join_text("-", "claim_id", "line_number"))
    return latest_per_key(keyed, ["claim_line_id", *FILE], latest_version_order(), RAW_CLAIM_COLUMNS)


def run_stream_claims_ingest(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int = 64) -> DataFrame:
    """Stream the claim-line feed into a stored current-lines table and return
    it, staged.  The stream reads the feed's files with their declared schema
    and stops when it has caught up; a rerun continues with the files not yet
    applied."""
    folder = job_folder(spark, "stream_claims_ingest", data_dir, track_inputs=False)
    lines = follow_feed(spark, data_dir, f"{folder}/claim_lines", VERSION_SCHEMA, versions_per_file,
                        f"{folder}/checkpoint", max_files_per_trigger)
    return staged_current_lines(latest_versions(lines))


def run_claims_upsert_daily(spark: SparkSession, data_dir: str, days_per_merge: int = 256) -> DataFrame:
    """Merge the feed into a stored current-lines table one arrival day at a
    time, oldest first.  Only files not yet applied are read, whatever
    their arrival days.  Consecutive days may share one merge
    (``days_per_merge``); since the newest version always wins the result does
    not depend on that grouping.  The partitions name the days merged, so a restart
    resumes at the first day that is not."""
    folder = job_folder(spark, "claims_upsert_daily", data_dir, track_inputs=False)
    place, done = f"{folder}/claim_lines", f"{folder}/applied_files"
    by_days = ["first_day", "last_day", *FILE]
    new = rows_of_new_files(spark, data_dir, stored_rows(spark, done, "rows long"))
    if new is not None:
        merged = stored_rows(spark, place, VERSION_SCHEMA, by_days).select(by_days).distinct().alias("merged")
        day = F.to_date("received_at")
        rows = new.alias("new").join(F.broadcast(merged), (F.col("new.file") == F.col("merged.file")) & (F.col("new.modified") == F.col("merged.modified"))
                                      & day.between(F.col("first_day"), F.col("last_day")), "left_anti")
        # One row per arrival day: bounded by the calendar, not by the data.
        days = sorted(r[0] for r in rows.select(day).distinct().collect())
        for i in range(0, len(days), days_per_merge):
            first, last = days[i], days[i:i + days_per_merge][-1]
            # A range on the arrival stamp itself, so the filter reaches the scan.
            start = C.as_timestamp(_dt.datetime.combine(first, _dt.time()))
            end = C.as_timestamp(_dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time()))
            batch = versions_per_file(rows.where((F.col("received_at") >= start) & (F.col("received_at") < end)))
            add_partitions(batch.withColumns({"first_day": F.lit(first), "last_day": F.lit(last)}), place, by_days)
        add_partitions(new.groupBy(FILE).agg(F.count("*").alias("rows")), done)
    return staged_current_lines(latest_versions(newest_files(stored_rows(spark, place, VERSION_SCHEMA, by_days))))


# ---------------------------------------------------------------- monthly paid

def claim_months(rows: DataFrame) -> DataFrame:
    """Lines and paid cents per feed file, service month and claim."""
    return (rows.withColumn("year_month", F.date_format("service_date", "yyyy-MM")).withColumn("paid_cents", C.to_cents("paid_amount"))
            .groupBy(*FILE, "year_month", "claim_id")
            .agg(F.count(F.lit(1)).alias("claim_lines"), F.sum("paid_cents").alias("paid_cents")))


def run_stream_monthly_paid(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int = 64) -> DataFrame:
    """Running claim-line counts, distinct claims and paid cents per service
    month, kept up to date as the feed streams in.

    Each micro-batch stores its lines and paid cents per feed file, month and
    claim, so its work is proportional to the batch.  The months are summed on
    reading.  No watermark is set: lines arriving years late still update their month.
    """
    folder = job_folder(spark, "stream_monthly_paid", data_dir, track_inputs=False)
    stored = follow_feed(spark, data_dir, f"{folder}/claim_months", MONTHLY_SCHEMA, claim_months,
                         f"{folder}/checkpoint", max_files_per_trigger)
    per_claim = (stored.where("claim_id is not null").groupBy("year_month", "claim_id")
                 .agg(F.sum("claim_lines").alias("claim_lines"), F.sum("paid_cents").alias("paid_cents")))
    return per_claim.groupBy("year_month").agg(
        F.sum("claim_lines").cast("bigint").alias("claim_lines"),
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.sum("paid_cents").cast("bigint").alias("paid_cents"))
