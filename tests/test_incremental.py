"""Merges of the claim feed: grouping, re-application and restarts give the
same current lines."""

from __future__ import annotations

import contextlib
import datetime as dt
import os
from decimal import Decimal

from pyspark.errors import StreamingQueryException

from claimsmith.schemas import RAW_CLAIMS
from claimsmith.sources.storage import job_folder
from claimsmith.streaming import ingest as IN


def _line(cid, ln, received, paid="10.00", status="PAID", dx="E11"):
    return (cid, ln, "P1", "1234567890", dx, "99213", dt.date(2024, 1, 5), dt.date(2024, 2, 1), 11,
            Decimal("20.00"), Decimal("15.00"), Decimal(paid), Decimal("5.00"), 1, status, received)


# Made-up claim lines for the test: a correction, an exact repeat, a tie on
# arrival time broken by the raw columns, and unkeyable rows.
ROWS = [
    _line("CLM1", 1, dt.datetime(2024, 1, 10, 9)),
    _line("CLM1", 1, dt.datetime(2024, 3, 1, 9), paid="12.00", status="Adjusted "),
    _line("CLM1", 2, dt.datetime(2024, 1, 10, 9)),
    _line("CLM1", 2, dt.datetime(2024, 1, 10, 9)),
    _line("CLM2", 1, dt.datetime(2024, 2, 2, 8), dx=" e11"),
    _line("CLM2", 1, dt.datetime(2024, 2, 2, 8), dx="E11"),
    _line(None, 1, dt.datetime(2024, 2, 2, 8)),
    _line("CLM3", None, dt.datetime(2024, 2, 3, 8)),
]


def _write_feed(spark, folder):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(ROWS, RAW_CLAIMS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "raw_claims.parquet"))
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_merge_grouping_and_restart(spark, scratch_dir):
    feed = _write_feed(spark, os.path.join(scratch_dir, "feed"))
    by_day = _rows(IN.run_claims_upsert_daily(spark, feed, days_per_merge=1))
    by_all = _rows(IN.run_claims_upsert_daily(spark, feed, days_per_merge=100))
    assert by_day == by_all
    # Running again resumes after the last applied day: nothing changes.
    assert _rows(IN.run_claims_upsert_daily(spark, feed, days_per_merge=1)) == by_day
    got = {r[0]: r for r in by_day}
    assert set(got) == {"CLM1-1", "CLM1-2", "CLM2-1"}
    assert got["CLM1-1"][12] == 1200 and got["CLM1-1"][15] == "ADJUSTED "
    # Tie on arrival: ' e11' sorts before 'E11' and wins; staged it is 'E11'.
    assert got["CLM2-1"][5] == "E11"


def test_stream_matches_batch_and_restarts_cleanly(spark, scratch_dir):
    feed = _write_feed(spark, os.path.join(scratch_dir, "feed"))
    streamed = _rows(IN.run_stream_claims_ingest(spark, feed))
    expected = _rows(IN.current_lines_from_batch(spark.read.parquet(os.path.join(feed, "raw_claims.parquet"))))
    assert streamed == expected
    assert _rows(IN.run_stream_claims_ingest(spark, feed)) == streamed


def _append(spark, rows, path):
    spark.createDataFrame(rows, RAW_CLAIMS).coalesce(1).write.mode("append").parquet(path)


def test_line_arriving_later_on_an_applied_day(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "late")
    path = os.path.join(feed, "raw_claims.parquet")
    _append(spark, [_line("CLM1", 1, dt.datetime(2024, 1, 10, 9))], path)
    assert len(_rows(IN.run_claims_upsert_daily(spark, feed))) == 1
    _append(spark, [_line("CLM9", 1, dt.datetime(2024, 1, 10, 15))], path)
    assert {r[0] for r in _rows(IN.run_claims_upsert_daily(spark, feed))} == {"CLM1-1", "CLM9-1"}


def test_single_feed_file_replaced_by_a_longer_one(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "single")
    os.makedirs(feed)
    for n, day in ((3, 1), (len(ROWS), 2)):
        part = os.path.join(scratch_dir, f"part{n}")
        _append(spark, ROWS[:n], part)
        file = next(f for f in os.listdir(part) if f.startswith("part-"))
        target = os.path.join(feed, "raw_claims.parquet")
        os.replace(os.path.join(part, file), target)
        os.utime(target, (day * 86400, day * 86400))
        expected = _rows(IN.current_lines_from_batch(spark.createDataFrame(ROWS[:n], RAW_CLAIMS)))
        assert _rows(IN.run_stream_claims_ingest(spark, feed)) == expected
        assert _rows(IN.run_claims_upsert_daily(spark, feed)) == expected
        keyed = [r for r in ROWS[:n] if r[0]]
        assert _rows(IN.run_stream_monthly_paid(spark, feed)) == [
            ("2024-01", len(keyed), len({r[0] for r in keyed}), int(sum(r[11] for r in keyed) * 100))]


def test_stop_during_any_step_of_a_merge(spark, scratch_dir, monkeypatch):
    feed = _write_feed(spark, os.path.join(scratch_dir, "stopped"))
    expected = _rows(IN.current_lines_from_batch(spark.createDataFrame(ROWS, RAW_CLAIMS)))
    add = IN.add_partitions
    for run in (IN.run_claims_upsert_daily, IN.run_stream_claims_ingest):
        for step in range(4):
            left = [step]

            def stopping(*args):
                left[0] -= 1
                if left[0] < 0:
                    raise InterruptedError
                add(*args)
                if left[0] == 0:
                    raise InterruptedError

            monkeypatch.setattr(IN, "add_partitions", stopping)
            with contextlib.suppress(InterruptedError, StreamingQueryException):
                run(spark, feed)
        monkeypatch.undo()
        assert _rows(run(spark, feed)) == expected


def test_stored_batches_are_never_rewritten(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "kept")
    path = os.path.join(feed, "raw_claims.parquet")
    seen = {}
    for month in (1, 2, 3):
        _append(spark, [_line(f"CLM{month}", 1, dt.datetime(2024, month, 10)), _line("CLM0", 1, dt.datetime(2024, month, 11), paid=f"{month}.00")], path)
        assert len(_rows(IN.run_claims_upsert_daily(spark, feed))) == month + 1
        folder = os.path.join(job_folder(spark, "claims_upsert_daily", feed, track_inputs=False), "claim_lines").removeprefix("file:")
        now = {f: os.stat(f).st_mtime_ns for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet") for f in [os.path.join(d, n)]}
        assert len(now) == month and seen.items() <= now.items()
        seen = now


def test_lines_gone_from_a_replaced_file(spark, scratch_dir):
    """All three jobs count a replaced file in its newest state only."""
    feed = os.path.join(scratch_dir, "shorter")
    os.makedirs(feed)
    jobs = (IN.run_stream_claims_ingest, IN.run_claims_upsert_daily, IN.run_stream_monthly_paid)
    for kept, day in ((["CLM1", "CLM2"], 1), (["CLM2"], 2)):
        part = os.path.join(scratch_dir, f"state{day}")
        _append(spark, [_line(c, 1, dt.datetime(2024, 1, 10)) for c in kept], part)
        file = next(f for f in os.listdir(part) if f.startswith("part-"))
        os.replace(os.path.join(part, file), os.path.join(feed, "raw_claims.parquet"))
        os.utime(os.path.join(feed, "raw_claims.parquet"), (day * 86400, day * 86400))
        ingested, merged, months = (_rows(job(spark, feed)) for job in jobs)
        assert [r[0] for r in ingested] == [f"{c}-1" for c in kept] and merged == ingested
        assert months[0][1] == len(kept)


def test_stream_monthly_paid_counts_every_line(spark, scratch_dir):
    feed = _write_feed(spark, os.path.join(scratch_dir, "feed"))
    got = _rows(IN.run_stream_monthly_paid(spark, feed))
    # All keyed-by-claim rows count, repeats and corrections included.
    assert got == [("2024-01", 7, 3, 7 * 1000 + 200)]
    assert _rows(IN.run_stream_monthly_paid(spark, feed)) == got


def test_new_feed_files_are_picked_up_incrementally(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "growing")
    lines_dir = os.path.join(feed, "raw_claims.parquet")
    # Arrivals up to February first, then a later file with the March correction.
    early = [r for r in ROWS if r[-1] < dt.datetime(2024, 3, 1)]
    late = [r for r in ROWS if r[-1] >= dt.datetime(2024, 3, 1)]
    spark.createDataFrame(early, RAW_CLAIMS).coalesce(1).write.mode("append").parquet(lines_dir)
    first = _rows(IN.run_stream_claims_ingest(spark, feed))
    assert {r[0] for r in first} == {"CLM1-1", "CLM1-2", "CLM2-1"}
    daily_first = _rows(IN.run_claims_upsert_daily(spark, feed, days_per_merge=1))
    assert daily_first == first
    # New arrivals land as a new file; the stream continues from its checkpoint.
    spark.createDataFrame(late, RAW_CLAIMS).coalesce(1).write.mode("append").parquet(lines_dir)
    second = _rows(IN.run_stream_claims_ingest(spark, feed))
    assert second == _rows(IN.current_lines_from_batch(spark.read.parquet(lines_dir)))
    assert {r[0] for r in second} == {"CLM1-1", "CLM1-2", "CLM2-1"}
    assert _rows(IN.run_claims_upsert_daily(spark, feed, days_per_merge=1)) == second
    monthly = _rows(IN.run_stream_monthly_paid(spark, feed))
    assert monthly == [("2024-01", 7, 3, 7 * 1000 + 200)]


def test_lines_are_not_moved_to_find_the_newest_files(spark, scratch_dir):
    feed = _write_feed(spark, os.path.join(scratch_dir, "feed"))
    plan = IN.run_claims_upsert_daily(spark, feed)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # One exchange for the lines, one for the list of files.
    assert plan.count("Exchange hashpartitioning") == 2
