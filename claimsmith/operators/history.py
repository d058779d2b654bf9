"""Type-2 history (slowly changing dimensions).

A history table holds one row per version of an entity with a half-open
validity ``[valid_from, valid_to)``; a NULL ``valid_to`` marks the open
(current) version.  The operators here compute the next history as a
DataFrame; callers store it to a new location, since Parquet tables cannot
be merged in place.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.functions import columns as C

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


class HistoryError(ValueError):
    """A snapshot run was refused because its input breaks an invariant."""


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def empty_history(source: DataFrame) -> DataFrame:
    """A history with no versions, shaped for ``source``."""
    return source.limit(0).select(
        *source.columns,
        F.lit(None).cast("string").alias("scd_id"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def validate_snapshot_input(history: DataFrame, source: DataFrame, key: str,
                            run_ts: _dt.datetime | str | None) -> None:
    """Refuse NULL or repeated source keys, and a run time before an open version's start."""
    src = source.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
                     (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats")).first()
    if src["nulls"]:
        raise HistoryError(f"{src['nulls']} source rows have a NULL {key}")
    if src["repeats"]:
        raise HistoryError(f"{src['repeats']} source rows repeat a {key}")
    if run_ts is not None:
        latest = history.where(F.col("valid_to").isNull()).agg(F.max("valid_from").alias("m")).first()["m"]
        ts = run_ts if isinstance(run_ts, _dt.datetime) else _dt.datetime.fromisoformat(str(run_ts))
        if latest is not None and ts < latest:
            raise HistoryError(f"run time {ts} is before the start of an open version, {latest}")


def refuse_changes_at(history: DataFrame, following: DataFrame, run_ts: _dt.datetime | str) -> None:
    """Refuse a run that changes a history in which versions already start at its own time.

    A repeated run finds the same source and changes nothing. Other changes would
    give an entity two versions with the same start, and so the same id. Every change
    adds a version or closes one, which shows in the counts."""
    ts = C.as_timestamp(run_ts)
    counts = [F.count("*"), F.count("valid_to")]
    if history.where(F.col("valid_to").isNull() & (F.col("valid_from") == ts)).isEmpty():
        return
    if history.agg(*counts).first() != following.agg(*counts).first():
        raise HistoryError(f"versions that start at {run_ts} exist already, and this run at the same time would change them")


def scd2_check(history: DataFrame, source: DataFrame, key: str, tracked: Sequence[str],
               run_ts: _dt.datetime | str, close_deleted: bool = True) -> DataFrame:
    """Next history after comparing ``source`` (one row per key) with the open
    versions on the ``tracked`` columns (NULL equals NULL).

    New key: a version ``[run_ts, NULL)`` is inserted.  Tracked values equal:
    nothing changes, so untracked columns keep their old values.  Tracked
    values differ: the open version closes at ``run_ts`` and a new one opens
    with all new values.  Key missing from the source: its open version
    closes at ``run_ts`` when ``close_deleted``.
    """
    ts = C.as_timestamp(run_ts)
    cols = source.columns
    closed = history.where(F.col("valid_to").isNotNull())
    opened = history.where(F.col("valid_to").isNull())
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s_present"))
    o = opened.select(*[F.col(c).alias(f"_o_{c}") for c in opened.columns], F.lit(True).alias("_o_present"))
    j = s.join(o, F.col(f"_s_{key}") == F.col(f"_o_{key}"), "full_outer")
    src_here, open_here = F.col("_s_present").isNotNull(), F.col("_o_present").isNotNull()
    changed = ~_same([F.col(f"_s_{c}") for c in tracked], [F.col(f"_o_{c}") for c in tracked])

    # Open versions after the run: kept, or closed at the run time.
    close_now = open_here & ((src_here & changed) | (~src_here if close_deleted else F.lit(False)))
    kept_or_closed = j.where(open_here).select(
        *[F.col(f"_o_{c}").alias(c) for c in cols],
        F.col("_o_scd_id").alias("scd_id"), F.col("_o_updated_at").alias("updated_at"),
        F.col("_o_valid_from").alias("valid_from"),
        F.when(close_now, ts).otherwise(F.col("_o_valid_to")).alias("valid_to"))
    inserted = j.where(src_here & (~open_here | changed)).select(
        *[F.col(f"_s_{c}").alias(c) for c in cols],
        C.version_id(F.col(f"_s_{key}"), ts).alias("scd_id"),
        ts.alias("updated_at"), ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.select(*cols, *HISTORY_COLUMNS).unionByName(kept_or_closed).unionByName(inserted)


def scd2_timestamp(history: DataFrame, source: DataFrame, key: str, updated_at: str,
                   run_ts: _dt.datetime | str, close_deleted: bool = True) -> DataFrame:
    """Next history under the timestamp strategy: a version changes only when
    the source's ``updated_at`` is later than the open version's start, and
    the new version starts at that time.  Source rows without an update time
    are skipped; keys missing from the source close at ``run_ts``."""
    ts = C.as_timestamp(run_ts)
    cols = source.columns
    closed = history.where(F.col("valid_to").isNotNull())
    opened = history.where(F.col("valid_to").isNull())
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s_present"))
    o = opened.select(*[F.col(c).alias(f"_o_{c}") for c in opened.columns], F.lit(True).alias("_o_present"))
    j = s.join(o, F.col(f"_s_{key}") == F.col(f"_o_{key}"), "full_outer")
    src_here, open_here = F.col("_s_present").isNotNull(), F.col("_o_present").isNotNull()
    src_ts = F.col(f"_s_{updated_at}")
    has_ts = src_here & src_ts.isNotNull()
    newer = has_ts & open_here & (src_ts > F.col("_o_valid_from"))
    deleted = open_here & ~src_here if close_deleted else F.lit(False)
    kept_or_closed = j.where(open_here).select(
        *[F.col(f"_o_{c}").alias(c) for c in cols],
        F.col("_o_scd_id").alias("scd_id"), F.col("_o_updated_at").alias("updated_at"),
        F.col("_o_valid_from").alias("valid_from"),
        F.when(newer, src_ts).when(deleted, ts).otherwise(F.col("_o_valid_to")).alias("valid_to"))
    inserted = j.where(has_ts & (~open_here | newer)).select(
        *[F.col(f"_s_{c}").alias(c) for c in cols],
        C.version_id(F.col(f"_s_{key}"), src_ts).alias("scd_id"),
        src_ts.alias("updated_at"), src_ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.select(*cols, *HISTORY_COLUMNS).unionByName(kept_or_closed).unionByName(inserted)


def scd2_from_changes(changes: DataFrame, key: str, tracked: Sequence[str], changed_at: str,
                      columns: Sequence[str]) -> DataFrame:
    """History built from dated change rows (one row per key and date): a row
    starts a version when a tracked column differs from the preceding row of
    its key (NULL equals NULL), the first row always.  Other rows are dropped,
    so a version keeps its first row's values.  A version is valid from its
    row's time up to the next version of the key.

    The windows are per key and ordered by date.  Callers first reduce the
    change rows to one per key and date with a partial aggregate, so a key
    holds at most one row per calendar day of the extract span: the window
    size is bounded by the calendar, however many raw rows a key has.
    """
    w = Window.partitionBy(key).orderBy(changed_at)
    prev = [F.lag(c).over(w) for c in tracked]
    first = F.lag(F.lit(1)).over(w).isNull()
    starts = changes.withColumn("_starts", first | ~_same([F.col(c) for c in tracked], prev))
    versions = starts.where("_starts").select(*columns, F.col(changed_at).alias("valid_from"))
    return (versions
            .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumn("scd_id", C.version_id(key, "valid_from")))


def rows_as_of(history: DataFrame, ts: _dt.datetime | str) -> DataFrame:
    """The versions valid at ``ts``: started at or before it and not yet
    ended (a version ending exactly at ``ts`` is excluded)."""
    t = C.as_timestamp(ts)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def entity_history(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Every version numbered from 1 in time order per key and labelled
    'Current' (open) or 'Historical'."""
    w = Window.partitionBy(key).orderBy("valid_from")
    return history.select(
        key, F.row_number().over(w).alias("version_number"), *columns, "valid_from", "valid_to",
        F.when(F.col("valid_to").isNull(), F.lit("Current")).otherwise(F.lit("Historical"))
        .alias("record_status"))


def join_point_in_time(events: DataFrame, history: DataFrame, event_key: str, history_key: str,
                       event_time: Column, keep: Sequence[str]) -> DataFrame:
    """Attach to each event the version of its entity valid at ``event_time``
    (``valid_from <= t < valid_to``, open versions unbounded), NULLs if there is none.

    An entity's versions travel as one row, ordered by start, and each event finds
    its version by halving them.  So an event meets one row, not every version of its
    entity.  An entity has at most one version per snapshot or extract date, which bounds that row.
    """
    versions = (history.where(F.col(history_key).isNotNull()).groupBy(F.col(history_key).alias("_pit_key"))
                .agg(F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", F.struct(*keep).alias("kept")))).alias("_pit_versions")))
    joined = events.withColumn("_pit_time", event_time).join(versions, F.col(event_key) == F.col("_pit_key"), "left")
    started = _started_versions(F.col("_pit_versions"), F.col("_pit_time"))
    joined = joined.withColumn("_pit_last", F.get("_pit_versions", started - 1))
    ended = F.col("_pit_last.valid_to") <= F.col("_pit_time")
    found = F.when(F.coalesce(ended, F.lit(False)), F.lit(None)).otherwise(F.col("_pit_last.kept"))
    return joined.withColumn("_pit_found", found).select(*events.columns, *[F.col(f"_pit_found.{c}").alias(c) for c in keep])


def _started_versions(versions: Column, at: Column) -> Column:
    """How many of the versions, ordered by start, have started by ``at``."""
    steps = F.sequence(F.floor(F.log2(F.size(versions))).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(
        F.get(versions, n + F.pow(F.lit(2), step).cast("int") - 1)["valid_from"] <= at, F.pow(F.lit(2), step).cast("int")).otherwise(0))
