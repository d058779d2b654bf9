"""Command line for the claims build.

    python -m claimsmith seed --data-dir DIR
    python -m claimsmith run --data-dir DIR [--as-of DATE] [--run-ts TIME]
    python -m claimsmith test --data-dir DIR
    python -m claimsmith snapshot --data-dir DIR --entity patients --run-ts TIME --out DIR
                                  [--history DIR] [--strategy check|timestamp]
    python -m claimsmith job NAME --data-dir DIR [--out DIR] [--show N]

``seed`` stores the raw inputs, ``run`` is the nightly build (dimensions, fact,
feature tables and the test report), ``test`` reports every declared data
test, ``snapshot`` takes one history snapshot at a run time against a stored
history, and ``job`` runs any single job.  The session comes from
``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from claimsmith.operators.history import HistoryError
from claimsmith.plans import approx_jobs, build, forecasts, history_jobs, operations, quality_jobs, trends
from claimsmith.plans import staging as ST
from claimsmith.sources.inputs import scan_source
from claimsmith.sources.storage import publish_table, read_table, table_exists
from claimsmith.streaming import ingest

JOB_MODULES = [build, history_jobs, quality_jobs, operations, forecasts, trends, ingest, approx_jobs]


def jobs() -> dict:
    """Every job of the library by name."""
    found = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m claimsmith", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("seed", "test"):
        sub.add_parser(name).add_argument("--data-dir", required=True)
    run = sub.add_parser("run")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=build.DEFAULT_AS_OF)
    run.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=build.DEFAULT_RUN_TS)
    snap = sub.add_parser("snapshot")
    snap.add_argument("--data-dir", required=True)
    snap.add_argument("--entity", choices=["patients", "providers"], default="patients")
    snap.add_argument("--run-ts", type=dt.datetime.fromisoformat, required=True)
    snap.add_argument("--history")
    snap.add_argument("--out", required=True)
    snap.add_argument("--strategy", choices=["check", "timestamp"], default="check")
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("--data-dir", required=True)
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    return p


def _snapshot(spark: SparkSession, args) -> None:
    if args.entity == "patients":
        raw = scan_source(spark, args.data_dir, "raw_patients")
        source = ST.stg_patients(raw, keep_dates=args.strategy == "timestamp")
        key, tracked = "patient_id", history_jobs.PATIENT_TRACKED
    else:
        source = history_jobs.provider_snapshot_source(scan_source(spark, args.data_dir, "raw_providers"))
        key, tracked = "npi", history_jobs.PROVIDER_TRACKED
    if table_exists(spark, args.out):
        raise HistoryError(f"{args.out} already holds a table; name a new folder")
    history = read_table(spark, args.history) if args.history else None
    result = history_jobs.snapshot_run(history, source, key, tracked, args.run_ts, args.out, args.strategy)
    print(f"{result.count()} versions stored at {args.out}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    try:
        if args.command == "seed":
            operations.run_seed_raw_inputs(spark, args.data_dir).show(truncate=False)
        elif args.command == "run":
            stored, report = operations.nightly_build(spark, args.data_dir, args.as_of, args.run_ts)
            operations.run_nightly_build(spark, args.data_dir, args.as_of, args.run_ts).show(truncate=False)
            report.where("status = 'warn'").show(100, truncate=False)
        elif args.command == "test":
            quality_jobs.run_quality_report(spark, args.data_dir).show(100, truncate=False)
        elif args.command == "snapshot":
            _snapshot(spark, args)
        else:
            registry = jobs()
            if args.name not in registry:
                print(f"unknown job {args.name!r}; known: {', '.join(sorted(registry))}", file=sys.stderr)
                return 2
            df = registry[args.name](spark, args.data_dir)
            if args.out:
                df = publish_table(df, args.out)
                print(f"stored at {args.out}")
            df.show(args.show, truncate=False)
    except HistoryError as err:
        print(f"snapshot refused: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
