"""Snapshot, replay and point-in-time rules on small hand-made histories."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from claimsmith.operators import history as H
from claimsmith.plans import history_jobs as HJ

SRC = "id string, city string, phone string"


def _run(spark, folder, history, rows, ts, close_deleted=True):
    src = spark.createDataFrame(rows, SRC)
    H.validate_snapshot_input(history if history is not None else H.empty_history(src), src, "id", ts)
    nxt = H.scd2_check(history if history is not None else H.empty_history(src), src, "id", ["city"],
                       ts, close_deleted)
    path = os.path.join(folder, ts.strftime("%Y%m%d"))
    nxt.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _versions(df):
    return sorted(((r["id"], r["city"], r["phone"], r["valid_from"], r["valid_to"]) for r in df.collect()),
                  key=str)


def test_insert_change_untracked_delete_and_return(spark, scratch_dir):
    t1, t2, t3, t4 = (dt.datetime(2024, m, 1) for m in (1, 2, 3, 4))
    h = _run(spark, scratch_dir, None, [("a", "X", "1"), ("b", "Y", "1"), ("c", None, "1")], t1)
    # a moves, b changes only its phone, c goes from NULL to a value, d is new.
    h = _run(spark, scratch_dir, h, [("a", "Z", "1"), ("b", "Y", "2"), ("c", "W", "1"), ("d", "V", "1")], t2)
    # d disappears.
    h = _run(spark, scratch_dir, h, [("a", "Z", "1"), ("b", "Y", "2"), ("c", "W", "1")], t3)
    # d returns.
    h = _run(spark, scratch_dir, h, [("a", "Z", "1"), ("b", "Y", "2"), ("c", "W", "1"), ("d", "V", "1")], t4)
    assert _versions(h) == sorted([
        ("a", "X", "1", t1, t2), ("a", "Z", "1", t2, None),
        ("b", "Y", "1", t1, None),
        ("c", None, "1", t1, t2), ("c", "W", "1", t2, None),
        ("d", "V", "1", t2, t3), ("d", "V", "1", t4, None),
    ], key=str)
    opened = [r for r in h.collect() if r["valid_to"] is None]
    assert len({r["id"] for r in opened}) == len(opened)


def test_rerun_of_same_history_is_identical(spark, scratch_dir):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    h1 = _run(spark, scratch_dir, None, [("a", "X", "1")], t1)
    first = _versions(_run(spark, os.path.join(scratch_dir, "x"), h1, [("a", "Y", "1")], t2))
    again = _versions(_run(spark, os.path.join(scratch_dir, "y"), h1, [("a", "Y", "1")], t2))
    assert first == again


def test_repeated_run_changes_nothing(spark, scratch_dir):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

    def run(history, rows, ts, name):
        return HJ.snapshot_run(history, spark.createDataFrame(rows, SRC), "id", ["city"], ts, os.path.join(scratch_dir, name))

    h1 = run(None, [("a", "X", "1"), ("b", "Y", "1")], t1, "first")
    after = [("a", "Z", "1"), ("c", "V", "1")]
    h2 = run(h1, after, t2, "second")
    assert sorted(map(str, run(h2, after, t2, "again").collect())) == sorted(map(str, h2.collect()))
    # A changed, a deleted and a new row at the time of the last run.
    for i, changed in enumerate(([("a", "W", "1"), ("c", "V", "1")], [("a", "Z", "1")], [*after, ("d", "U", "1")])):
        with pytest.raises(H.HistoryError):
            run(h2, changed, t2, f"changed{i}")


def test_rejects_bad_runs(spark, scratch_dir):
    t1 = dt.datetime(2024, 1, 1)
    h1 = _run(spark, scratch_dir, None, [("a", "X", "1")], t1)
    src = spark.createDataFrame([("a", "X", "1")], SRC)
    with pytest.raises(H.HistoryError):
        H.validate_snapshot_input(h1, src, "id", t1 - dt.timedelta(days=1))
    with pytest.raises(H.HistoryError):
        H.validate_snapshot_input(h1, spark.createDataFrame([(None, "X", "1")], SRC), "id",
                                  dt.datetime(2024, 2, 1))
    with pytest.raises(H.HistoryError):
        H.validate_snapshot_input(h1, spark.createDataFrame([("a", "X", "1"), ("a", "Y", "1")], SRC),
                                  "id", dt.datetime(2024, 2, 1))


# Made-up patient change rows for the test: a move, a move back, a name-only
# change, two rows on one date and a row without a date.
PATIENT_ROWS = [
    ("P1", "Ann", "Lee", dt.date(1970, 1, 1), "F", "1 Elm", "Oslo", "ny", "01234", "HMO", "Gold", "M1", None, None, dt.date(2023, 1, 1)),
    ("P1", "Ann", "Lee", dt.date(1970, 1, 1), "F", "2 Oak", "Rome", "NY", "01234", "HMO", "Gold", "M1", None, None, dt.date(2023, 6, 1)),
    ("P1", "Anne", "Lee", dt.date(1970, 1, 1), "F", "2 Oak", "Rome", "NY", "01234", "HMO", "Gold", "M1", None, None, dt.date(2023, 9, 1)),
    ("P1", "Ann", "Lee", dt.date(1970, 1, 1), "F", "1 Elm", "Oslo", "NY", "01234", "HMO", "Gold", "M1", None, None, dt.date(2024, 2, 1)),
    ("P2", "Bo", "Kim", None, "m", "9 Ash", "Bern", "CA", "9021", "PPO", "Silver", "M2", None, None, dt.date(2023, 6, 1)),
    ("P2", "Bo", "Kim", None, "m", "9 Ash", "Baden", "CA", "9021", "PPO", "Silver", "M2", None, None, dt.date(2023, 6, 1)),
    ("P3", "Cy", "Ro", None, None, None, None, None, None, None, None, None, None, None, None),
]


def _raw_patients(spark):
    from claimsmith.schemas import RAW_PATIENTS
    return spark.createDataFrame(PATIENT_ROWS, RAW_PATIENTS)


def test_history_from_changes(spark):
    h = HJ.patient_history_from_changes(_raw_patients(spark)).collect()
    got = sorted((r["patient_id"], r["city"], r["first_name"], r["valid_from"].date(),
                  r["valid_to"].date() if r["valid_to"] else None) for r in h)
    assert got == [
        ("P1", "Oslo", "Ann", dt.date(2023, 1, 1), dt.date(2023, 6, 1)),
        ("P1", "Oslo", "Ann", dt.date(2024, 2, 1), None),
        ("P1", "Rome", "Ann", dt.date(2023, 6, 1), dt.date(2024, 2, 1)),
        # Same date, different city: the row sorting first on the raw columns wins.
        ("P2", "Baden", "Bo", dt.date(2023, 6, 1), None),
    ]


def test_replay_does_not_depend_on_grouping(spark, scratch_dir):
    changes = HJ.patient_change_rows(_raw_patients(spark))
    cols = HJ.PATIENT_SNAPSHOT_COLUMNS
    one = HJ.replay(spark, changes, "patient_id", HJ.PATIENT_TRACKED, cols,
                    os.path.join(scratch_dir, "one"), dates_per_batch=1)
    all_ = HJ.replay(spark, changes, "patient_id", HJ.PATIENT_TRACKED, cols,
                     os.path.join(scratch_dir, "all"), dates_per_batch=100)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, all_.collect()), key=str)
    # A restart finds every stored batch and returns the same history.
    again = HJ.replay(spark, changes, "patient_id", HJ.PATIENT_TRACKED, cols,
                      os.path.join(scratch_dir, "one"), dates_per_batch=1)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
    assert len({(r["patient_id"], r["valid_from"]) for r in one.collect()}) == one.count()


def test_point_in_time_boundaries(spark):
    history = spark.createDataFrame(
        [("P1", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1), "v1"),
         ("P1", dt.datetime(2024, 3, 1), None, "v2")],
        "pid string, valid_from timestamp_ntz, valid_to timestamp_ntz, tag string")
    events = spark.createDataFrame(
        [("P1", dt.date(2023, 12, 31)), ("P1", dt.date(2024, 2, 29)), ("P1", dt.date(2024, 3, 1)),
         ("P9", dt.date(2024, 3, 1)), (None, dt.date(2024, 3, 1))], "pid string, d date")
    from pyspark.sql import functions as F
    got = sorted((r["pid"] or "", r["d"], r["tag"]) for r in
                 H.join_point_in_time(events, history, "pid", "pid", F.col("d").cast("timestamp_ntz"),
                                      ["tag"]).collect())
    assert got == [("", dt.date(2024, 3, 1), None), ("P1", dt.date(2023, 12, 31), None),
                   ("P1", dt.date(2024, 2, 29), "v1"), ("P1", dt.date(2024, 3, 1), "v2"),
                   ("P9", dt.date(2024, 3, 1), None)]
