"""History jobs: type-2 patient and provider history, snapshots across runs,
replays of the change extracts, versioned dimensions and point-in-time
attribution of claim lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.operators import history as H
from claimsmith.operators.relational import latest_per_key
from claimsmith.plans import staging as ST
from claimsmith.plans import star as SR
from claimsmith.plans.build import DEFAULT_RUN_TS, ClaimsBuild
from claimsmith.sources.inputs import Inputs
from claimsmith.plans.features import payment_lag_by_plan_month
from claimsmith.sources.storage import job_folder, publish_table, read_table, table_exists

# Tracked columns: a change in any of them starts a new version.
PATIENT_TRACKED = ["address_line_1", "city", "state", "zip_code", "plan_type", "plan_name"]
PROVIDER_TRACKED = ["practice_name", "address_line_1", "city", "state", "zip_code",
                    "is_accepting_new_patients"]

SNAPSHOT_RUN_1 = _dt.datetime(2024, 1, 1)
SNAPSHOT_RUN_1_CUTOFF = _dt.date(2023, 12, 31)
SNAPSHOT_RUN_2 = _dt.datetime(2025, 1, 1)
AS_OF_INSTANT = _dt.datetime(2024, 1, 1)

PATIENT_HISTORY_COLUMNS = ["patient_id", "first_name", "last_name", "member_id",
                           "address_line_1", "city", "state", "zip_code", "plan_type", "plan_name"]
PROVIDER_HISTORY_COLUMNS = ["npi", "provider_full_name", "specialty", "specialty_category",
                            "practice_name", "address_line_1", "city", "state", "zip_code",
                            "is_accepting_new_patients"]
PROVIDER_SNAPSHOT_COLUMNS = ["npi", "provider_first_name", "provider_last_name",
                             "provider_full_name", "credential", "specialty", "specialty_category",
                             "practice_name", "address_line_1", "city", "state", "zip_code",
                             "phone", "is_accepting_new_patients", "source_updated_at"]


# ---------------------------------------------------------------- staged change rows

def patient_change_rows(raw_patients: DataFrame) -> DataFrame:
    """Dated patient rows, cleaned as in staging, one per patient and date
    (the staging tie rule), with the date as ``changed_at`` at midnight.
    Rows without a date are left out."""
    dated = raw_patients.where(F.col("updated_at").isNotNull())
    best = latest_per_key(dated, ["patient_id", "updated_at"], ST.PATIENT_TIE_COLUMNS)
    return best.select(*ST.clean_patient_columns(), C.midnight("updated_at").alias("changed_at"))


def provider_change_rows(raw_providers: DataFrame) -> DataFrame:
    dated = raw_providers.where(F.col("updated_at").isNotNull())
    best = latest_per_key(dated, ["npi", "updated_at"], ST.PROVIDER_TIE_COLUMNS)
    cleaned = best.select(*ST.clean_provider_columns(), C.midnight("updated_at").alias("changed_at"))
    return ST.with_specialty_category(cleaned)


def patient_history_from_changes(raw_patients: DataFrame) -> DataFrame:
    """One version per change of address or plan, from the dated rows."""
    h = H.scd2_from_changes(patient_change_rows(raw_patients), "patient_id", PATIENT_TRACKED,
                            "changed_at", PATIENT_HISTORY_COLUMNS)
    return h.select(*PATIENT_HISTORY_COLUMNS, "valid_from", "valid_to", "is_current", "scd_id")


def provider_history_from_changes(raw_providers: DataFrame) -> DataFrame:
    """One version per change of practice, address or accepting flag."""
    h = H.scd2_from_changes(provider_change_rows(raw_providers), "npi", PROVIDER_TRACKED,
                            "changed_at", PROVIDER_HISTORY_COLUMNS)
    return h.select(*PROVIDER_HISTORY_COLUMNS, "valid_from", "valid_to", "is_current", "scd_id")


def dim_patient_versions(history: DataFrame) -> DataFrame:
    """Patient dimension with one row per version and a version key."""
    return history.select(
        C.version_key("patient_id", "valid_from").alias("patient_key"),
        "patient_id", "first_name", "last_name",
        C.join_text(" ", "first_name", "last_name").alias("patient_full_name"),
        "member_id", "address_line_1", "city", "state", "zip_code", "plan_type", "plan_name",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def dim_provider_versions(history: DataFrame) -> DataFrame:
    """Provider dimension with one row per version and a version key."""
    return history.select(
        C.version_key("npi", "valid_from").alias("provider_key"),
        *PROVIDER_HISTORY_COLUMNS, "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


# ---------------------------------------------------------------- snapshots across runs

def _stamp(ts: _dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S")


def snapshot_run(history: DataFrame | None, source: DataFrame, key: str, tracked: Sequence[str],
                 run_ts: _dt.datetime, target: str, strategy: str = "check",
                 updated_at: str = "source_updated_at") -> DataFrame:
    """One snapshot run: compare ``source`` with ``history`` (none on the
    first run), store the next history at ``target`` and return it as
    stored.  A target that is complete already is kept.  Repeating a run on the
    history it stored changes nothing."""
    previous = history if history is not None else H.empty_history(source)
    if strategy == "check":
        H.validate_snapshot_input(previous, source, key, run_ts)
        nxt = H.scd2_check(previous, source, key, tracked, run_ts)
        H.refuse_changes_at(previous, nxt, run_ts)
    elif strategy == "timestamp":
        H.validate_snapshot_input(previous, source, key, None)
        nxt = H.scd2_timestamp(previous, source, key, updated_at, run_ts)
    else:
        raise ValueError(f"unknown snapshot strategy {strategy!r}")
    return publish_table(nxt, target, target)


def _two_runs(spark: SparkSession, folder: str, source_at, key: str, tracked: Sequence[str],
              strategy: str = "check") -> DataFrame:
    run1 = snapshot_run(None, source_at(SNAPSHOT_RUN_1_CUTOFF), key, tracked, SNAPSHOT_RUN_1,
                        f"{folder}/run={_stamp(SNAPSHOT_RUN_1)}", strategy)
    return snapshot_run(run1, source_at(None), key, tracked, SNAPSHOT_RUN_2,
                        f"{folder}/run={_stamp(SNAPSHOT_RUN_2)}", strategy)


def _up_to(raw: DataFrame, cutoff: _dt.date | None) -> DataFrame:
    return raw if cutoff is None else raw.where(F.col("updated_at") <= F.lit(cutoff))


def run_patient_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient history after two snapshot runs (tracked address and plan
    columns, deleted patients closed); each run's history is stored."""
    raw = Inputs(spark, data_dir).raw_patients
    folder = job_folder(spark, "patient_snapshot", data_dir)
    return _two_runs(spark, folder, lambda cut: ST.stg_patients(_up_to(raw, cut)),
                     "patient_id", PATIENT_TRACKED)


def provider_snapshot_source(raw_providers: DataFrame) -> DataFrame:
    return ST.provider_details(ST.stg_providers(raw_providers)).select(*PROVIDER_SNAPSHOT_COLUMNS)


def run_provider_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider history after two snapshot runs over tracked practice columns."""
    raw = Inputs(spark, data_dir).raw_providers
    folder = job_folder(spark, "provider_snapshot", data_dir)
    return _two_runs(spark, folder, lambda cut: provider_snapshot_source(_up_to(raw, cut)),
                     "npi", PROVIDER_TRACKED)


SNAPSHOT_JOBS = {"patient_snapshot": run_patient_snapshot, "provider_snapshot": run_provider_snapshot}


def captured_history(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where the latest run of a snapshot job stored its history; takes the snapshots if there are none."""
    place = f"{job_folder(spark, job, data_dir)}/run={_stamp(SNAPSHOT_RUN_2)}"
    if not table_exists(spark, place):
        SNAPSHOT_JOBS[job](spark, data_dir)
    return place


def run_patient_snapshot_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient history over two runs where a version changes when the source
    update date advances, whatever the values."""
    raw = Inputs(spark, data_dir).raw_patients
    folder = job_folder(spark, "patient_snapshot_timestamp", data_dir)

    def source(cut):
        # Staged as usual, except that the update date is kept (at midnight).
        latest = ST.latest_patient_rows(_up_to(raw, cut))
        return latest.select(*ST.clean_patient_columns()[:-1],
                             C.midnight("updated_at").alias("source_updated_at"))
    return _two_runs(spark, folder, source, "patient_id", PATIENT_TRACKED, strategy="timestamp")


# ---------------------------------------------------------------- replay of extracts

REPLAY_DATES_PER_BATCH = 256


def replay_batch(history: DataFrame | None, changes: DataFrame, key: str, tracked: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Apply one snapshot run per change date in ``changes`` (one row per key
    and date, ``changed_at`` the run time), oldest first, to ``history``.

    Between a key's own dates its source row does not change, so each run
    can only version keys that have a row on that date; comparing each row
    with the preceding one of its key (the open version for the first) gives
    exactly the versions the runs would insert.  Keys never leave the source
    of a replay, so nothing is deleted.
    """
    seed_cols = [F.col(c) for c in columns]
    rows = changes.select(*seed_cols, "changed_at", F.lit(False).alias("_seed"))
    if history is not None:
        opened = history.where(F.col("valid_to").isNull()).select(
            *seed_cols, F.col("valid_from").alias("changed_at"), F.lit(True).alias("_seed"))
        rows = opened.unionByName(rows)
    w = Window.partitionBy(key).orderBy("changed_at")
    prev = [F.lag(c).over(w) for c in tracked]
    first = F.lag(F.lit(1)).over(w).isNull()
    same = F.lit(True)
    for c, p in zip(tracked, prev):
        same = same & F.col(c).eqNullSafe(p)
    starts = rows.withColumn("_starts", ~F.col("_seed") & (first | ~same)).where("_starts")
    new = (starts.select(*seed_cols, F.col("changed_at").alias("valid_from"))
           .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))
           .select(*columns, C.version_id(key, "valid_from").alias("scd_id"),
                   F.col("valid_from").alias("updated_at"), "valid_from", "valid_to"))
    if history is None:
        return new
    first_new = new.groupBy(F.col(key).alias("_k")).agg(F.min("valid_from").alias("_close_at"))
    old = (history.join(first_new, F.col(key) == F.col("_k"), "left")
           .select(*columns, "scd_id", "updated_at", "valid_from",
                   F.when(F.col("valid_to").isNull(), F.col("_close_at"))
                   .otherwise(F.col("valid_to")).alias("valid_to")))
    return old.unionByName(new)


def replay(spark: SparkSession, changes: DataFrame, key: str, tracked: Sequence[str],
           columns: Sequence[str], folder: str,
           dates_per_batch: int = REPLAY_DATES_PER_BATCH) -> DataFrame:
    """Run the tracked-column snapshot once per distinct change date, oldest
    first, storing the history after every batch of ``dates_per_batch``
    dates.  A restart skips the batches already stored; the result does not
    depend on the batch size."""
    # One row per distinct date: bounded by the calendar, not by the data.
    dates = sorted(r[0] for r in changes.select("changed_at").distinct().collect())
    history = None
    for i in range(0, len(dates), dates_per_batch):
        batch = dates[i:i + dates_per_batch]
        target = f"{folder}/through={_stamp(batch[-1])}"
        if not table_exists(spark, target):
            lo, hi = C.as_timestamp(batch[0]), C.as_timestamp(batch[-1])
            part = changes.where((F.col("changed_at") >= lo) & (F.col("changed_at") <= hi))
            publish_table(replay_batch(history, part, key, tracked, columns), target, target)
        history = read_table(spark, target)
    if history is None:
        return H.empty_history(changes.select(*columns))
    return history


PATIENT_SNAPSHOT_COLUMNS = ["patient_id", "first_name", "last_name", "date_of_birth", "gender",
                            "address_line_1", "city", "state", "zip_code", "plan_type",
                            "plan_name", "member_id", "coverage_effective_date",
                            "coverage_term_date", "source_updated_at"]


def run_patient_history_replay(spark: SparkSession, data_dir: str,
                               dates_per_batch: int = REPLAY_DATES_PER_BATCH) -> DataFrame:
    """Patient history rebuilt by one snapshot run per extract date."""
    changes = patient_change_rows(Inputs(spark, data_dir).raw_patients)
    folder = job_folder(spark, "patient_history_replay", data_dir, dates_per_batch)
    return replay(spark, changes, "patient_id", PATIENT_TRACKED, PATIENT_SNAPSHOT_COLUMNS,
                  folder, dates_per_batch)


def run_provider_history_replay(spark: SparkSession, data_dir: str,
                                dates_per_batch: int = REPLAY_DATES_PER_BATCH) -> DataFrame:
    """Provider history rebuilt by one snapshot run per extract date."""
    changes = provider_change_rows(Inputs(spark, data_dir).raw_providers)
    folder = job_folder(spark, "provider_history_replay", data_dir, dates_per_batch)
    return replay(spark, changes, "npi", PROVIDER_TRACKED, PROVIDER_SNAPSHOT_COLUMNS,
                  folder, dates_per_batch)


# ---------------------------------------------------------------- jobs over history

def run_patient_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_history_from_changes(Inputs(spark, data_dir).raw_patients)


def run_provider_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_history_from_changes(Inputs(spark, data_dir).raw_providers)


def run_dim_patient_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_patient_versions(run_patient_history_from_changes(spark, data_dir))


def run_dim_provider_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_provider_versions(run_provider_history_from_changes(spark, data_dir))


def run_patients_as_of(spark: SparkSession, data_dir: str,
                       ts: _dt.datetime | str = AS_OF_INSTANT) -> DataFrame:
    """Patients as they stood at ``ts``."""
    h = H.rows_as_of(run_patient_history_from_changes(spark, data_dir), ts)
    return h.select("patient_id", "address_line_1", "city", "state", "zip_code", "plan_type",
                    "plan_name", "valid_from", "valid_to")


def run_providers_as_of(spark: SparkSession, data_dir: str,
                        ts: _dt.datetime | str = AS_OF_INSTANT) -> DataFrame:
    """Providers as they stood at ``ts``."""
    h = H.rows_as_of(run_provider_history_from_changes(spark, data_dir), ts)
    return h.select("npi", "provider_full_name", "specialty_category", "practice_name", "city",
                    "state", "is_accepting_new_patients", "valid_from", "valid_to")


def run_patient_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's versions numbered in time order, current or historical."""
    return H.entity_history(run_patient_history_from_changes(spark, data_dir), "patient_id",
                            ["address_line_1", "city", "state", "plan_type"])


def run_claims_patient_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim line with the patient version valid on its service date."""
    lines = ClaimsBuild(spark, data_dir).stg_claims.select(
        "claim_line_id", "claim_id", "patient_id", "service_date", "paid_amount_cents")
    history = run_patient_history_from_changes(spark, data_dir)
    return H.join_point_in_time(lines, history, "patient_id", "patient_id",
                                C.midnight("service_date"),
                                ["scd_id", "city", "state", "zip_code", "plan_type"])


def run_payment_lag_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lag per service month and the plan type held at service: paid
    lines, mean, median and 90th percentile days from service to payment."""
    return payment_lag_by_plan_month(ClaimsBuild(spark, data_dir).stg_claims,
                                     run_patient_history_from_changes(spark, data_dir))


def run_claims_provider_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim line with the provider practice valid on its service date."""
    lines = ClaimsBuild(spark, data_dir).stg_claims.select(
        "claim_line_id", "provider_npi", "service_date", "paid_amount_cents")
    history = run_provider_history_from_changes(spark, data_dir)
    return H.join_point_in_time(lines, history, "provider_npi", "npi", C.midnight("service_date"),
                                ["scd_id", "practice_name", "city", "state", "specialty_category"])


def run_claims_current_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with their patient's current attributes (inner join)."""
    lines = ClaimsBuild(spark, data_dir).stg_claims.select(
        "claim_line_id", "claim_id", "patient_id", "service_date", "paid_amount_cents")
    history = run_patient_history_from_changes(spark, data_dir).select(
        "patient_id", "city", "state", "zip_code", "plan_type", "valid_from", "is_current")
    return SR.join_current(lines, history, "patient_id").select(
        "claim_line_id", "claim_id", "patient_id", "service_date", "paid_amount_cents",
        "city", "state", "zip_code", "plan_type", "valid_from")


def run_fact_claims_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-line keys pointing at the patient and provider versions valid on
    each service date, so later changes never re-key past lines."""
    b = ClaimsBuild(spark, data_dir)
    lines = b.claims_enriched.select(
        C.surrogate_key("claim_line_id").alias("claim_key"), "claim_line_id", "service_date",
        "patient_id", "provider_npi", C.cents_to_dollars("paid_amount_cents").alias("paid_amount"))
    at = C.midnight("service_date")
    pv = dim_patient_versions(run_patient_history_from_changes(spark, data_dir))
    vv = dim_provider_versions(run_provider_history_from_changes(spark, data_dir))
    lines = H.join_point_in_time(lines, pv, "patient_id", "patient_id", at, ["patient_key"])
    lines = H.join_point_in_time(lines, vv, "provider_npi", "npi", at, ["provider_key"])
    unknown = C.unknown_member_key()
    return lines.select("claim_key", "claim_line_id", "service_date",
                        F.coalesce("patient_key", unknown).alias("patient_key"),
                        F.coalesce("provider_key", unknown).alias("provider_key"),
                        "paid_amount")


def run_fact_after_snapshot(spark: SparkSession, data_dir: str,
                            run_ts: _dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Capture patient and provider history, store dimensions built from the
    snapshots, then rebuild and store the fact against their open versions."""
    b = ClaimsBuild(spark, data_dir, run_ts=run_ts)
    patients = run_patient_snapshot(spark, data_dir)
    providers = run_provider_snapshot(spark, data_dir)
    dim_p = b.store(SR.dim_patient_from_history(patients), "fact_after_snapshot", "dim_patient")
    dim_v = b.store(SR.dim_provider_from_history(providers), "fact_after_snapshot", "dim_provider")
    fact = b.store(b.fact_claims(dim_patient=dim_p, dim_provider=dim_v), "fact_after_snapshot",
                   "fact_claims")
    return fact.select("claim_key", "claim_line_id", "patient_key", "provider_key")
