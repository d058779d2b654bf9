"""Operational jobs: loading the raw inputs, restricted extracts and the
nightly build that stores every dimension, the fact and the feature tables
and then runs the data tests.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsmith.operators.privacy import filter_authorized_rows, mask_column
from claimsmith.plans import features as FT
from claimsmith.plans import history_jobs as HJ
from claimsmith.plans import quality_jobs as QJ
from claimsmith.plans import star as SR
from claimsmith.plans.build import DEFAULT_AS_OF, DEFAULT_RUN_TS, ClaimsBuild
from claimsmith.schemas import INPUT_SCHEMAS
from claimsmith.sources.inputs import scan_source
from claimsmith.sources.storage import current_version, made_from, publish_table, table_path

PRIVILEGED_ROLES = ("TRANSFORM_ROLE", "ADMIN_ROLE")


def _counts(spark: SparkSession, stored: dict[str, DataFrame]) -> DataFrame:
    """Stored row counts, one row per table, as a DataFrame built by Spark
    from the stored tables themselves."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_seed_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six raw inputs with their declared types, store each as a
    table of the same name (replaced in full) and report rows stored."""
    identity = made_from(spark, data_dir)
    stored = {name: publish_table(scan_source(spark, data_dir, name),
                                  table_path(spark, "seed_raw_inputs", data_dir, name), identity)
              for name in INPUT_SCHEMAS}
    return _counts(spark, stored)


def run_mask_member_ids(spark: SparkSession, data_dir: str, role: str = "ANALYST",
                        masked_roles: Sequence[str] = ("ANALYST",)) -> DataFrame:
    """Staged patients as ``role`` sees them: member ids masked for masked roles."""
    return mask_column(ClaimsBuild(spark, data_dir).stg_patients, "member_id", role, masked_roles)


def run_authorized_claims(spark: SparkSession, data_dir: str, user: str = "u00001",
                          role: str = "ANALYST_ROLE",
                          privileged_roles: Sequence[str] = PRIVILEGED_ROLES) -> DataFrame:
    """Claim lines ``user`` may see under ``role``."""
    b = ClaimsBuild(spark, data_dir)
    lines = b.stg_claims.select("claim_line_id", "claim_id", "patient_id", "service_date",
                                "paid_amount_cents")
    return filter_authorized_rows(lines, b.inputs.authorized_patients, user, role, privileged_roles)


NIGHTLY_TABLES = ["dim_date", "dim_patient", "dim_provider", "dim_diagnosis", "dim_procedure",
                  "fact_claims", "patient_risk_profile", "provider_quality_metrics",
                  "utilization_summary"]


def _in_parallel(tasks: dict, threads: int) -> dict:
    """Run independent store steps concurrently; Spark schedules the jobs of
    all threads on the same executors."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def nightly_build(spark: SparkSession, data_dir: str, as_of: _dt.date | str = DEFAULT_AS_OF,
                  run_ts: _dt.datetime | str = DEFAULT_RUN_TS, threads: int = 4,
                  patient_history: str | None = None, provider_history: str | None = None,
                  job: str = "nightly_build") -> tuple[dict[str, DataFrame], DataFrame]:
    """Stage the inputs; store the five dimensions, then the fact built from
    the stored dimensions, then the three feature tables from the stored
    fact; then run every declared data test over the stored tables and store
    the report.  Tables that do not depend on each other are stored
    concurrently by ``threads`` threads.  Every table is replaced in full
    under its lasting name, so a rerun after a stop at any point leaves the
    same tables.  Returns the stored tables and the report; failed tests only warn.

    ``patient_history`` and ``provider_history`` name places of captured
    histories.  Where one is stored, the dimension holds its versions and claim
    lines link to the current ones; otherwise it holds the latest staged rows."""
    b = ClaimsBuild(spark, data_dir, as_of=as_of, run_ts=run_ts)
    bounds = b.row_bounds  # counted once, before the threads start
    captured = {name: version for name, place in (("dim_patient", patient_history), ("dim_provider", provider_history))
                if place and (version := current_version(spark, place))}
    from_history = {"dim_patient": SR.dim_patient_from_history, "dim_provider": SR.dim_provider_from_history}

    def store(df: DataFrame, table: str) -> DataFrame:
        return b.store(df, job, table, *captured.values())

    def dimension(name: str) -> DataFrame:
        if name in captured:
            return store(from_history[name](spark.read.parquet(captured[name])), name)
        return store(getattr(b, name), name)

    dimensions = ["dim_date", "dim_patient", "dim_provider", "dim_diagnosis", "dim_procedure"]
    stored: dict[str, DataFrame] = _in_parallel({name: partial(dimension, name) for name in dimensions}, threads)
    fact = SR.fact_claims(b.stg_claims, stored["dim_patient"], stored["dim_provider"],
                          stored["dim_procedure"], stored["dim_diagnosis"], run_ts,
                          b.calendar_start, b.calendar_end, bounds)
    fact = stored["fact_claims"] = store(fact, "fact_claims")

    def providers() -> DataFrame:
        measures = store(FT.provider_measures(fact), "provider_measures")
        return store(FT.provider_quality_metrics(FT.rank_providers(measures), stored["dim_provider"],
                                                 as_of, run_ts), "provider_quality_metrics")

    def utilization() -> DataFrame:
        totals = FT.monthly_specialty_totals(fact, stored["dim_provider"], b.calendar_start,
                                             b.calendar_end)
        return store(FT.utilization_summary(totals, run_ts), "utilization_summary")

    stored.update(_in_parallel({
        "patient_risk_profile": lambda: store(
            FT.patient_risk_profile(fact, stored["dim_patient"], stored["dim_diagnosis"], as_of, run_ts),
            "patient_risk_profile"),
        "provider_quality_metrics": providers,
        "utilization_summary": utilization,
    }, threads))
    report = store(QJ.quality_report(QJ.build_tables(b, stored)), "quality_report")
    return stored, report


def run_nightly_build(spark: SparkSession, data_dir: str, as_of: _dt.date | str = DEFAULT_AS_OF,
                      run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The whole build; returns rows stored per table."""
    stored, _ = nightly_build(spark, data_dir, as_of, run_ts)
    return _counts(spark, {name: stored[name] for name in NIGHTLY_TABLES})


# Where each table with claim dollars has the amount paid.
PAID_COLUMNS = {"fact_claims": "paid_amount", "patient_risk_profile": "total_paid_all_time",
                "provider_quality_metrics": "total_paid", "utilization_summary": "total_paid"}


def run_nightly_build_on_history(spark: SparkSession, data_dir: str, as_of: _dt.date | str = DEFAULT_AS_OF,
                                 run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """The whole build on the histories that the patient and provider snapshots
    have stored; snapshots that were never taken are taken first.  Returns rows
    stored and dollars paid per table."""
    stored, _ = nightly_build(
        spark, data_dir, as_of, run_ts, job="nightly_build_on_history",
        patient_history=HJ.captured_history(spark, data_dir, "patient_snapshot"),
        provider_history=HJ.captured_history(spark, data_dir, "provider_snapshot"))
    paid = {name: F.sum(PAID_COLUMNS[name]) if name in PAID_COLUMNS else F.lit(None) for name in NIGHTLY_TABLES}
    return reduce(DataFrame.unionByName, [
        stored[name].agg(F.count("*").alias("row_count"), paid[name].cast("decimal(28,2)").alias("total_paid"))
        .select(F.lit(name).alias("table_name"), "row_count", "total_paid") for name in NIGHTLY_TABLES])
