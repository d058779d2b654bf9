"""Reports that follow events over time: hospital readmissions and the results of nightly data tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.plans.build import ClaimsBuild

INPATIENT = 21
READMISSION_DAYS = 30
# Last day of a stay that the claims still follow for READMISSION_DAYS.
LAST_FOLLOWED_END = _dt.date(2024, 12, 1)


def inpatient_stays(lines: DataFrame) -> DataFrame:
    """Stays of each patient: unbroken runs of inpatient service dates, at any
    provider, with the start of the next stay.  One row per date of a stay.

    Lines are reduced to distinct dates first, so a patient's window holds at
    most one row per calendar day."""
    w = Window.partitionBy("patient_id").orderBy("service_date")
    new = F.coalesce(F.date_diff("service_date", F.lag("service_date").over(w)) > 1, F.lit(True))
    dates = (lines.select("patient_id", "service_date").distinct().withColumn("_new", new.cast("int"))
             .withColumn("stay", F.sum("_new").over(w)).drop("_new"))
    stays = dates.groupBy("patient_id", "stay").agg(F.min("service_date").alias("stay_start"), F.max("service_date").alias("stay_end"))
    stays = stays.withColumn("next_start", F.lead("stay_start").over(Window.partitionBy("patient_id").orderBy("stay_start")))
    return dates.join(stays, ["patient_id", "stay"])


def provider_readmissions(claims: DataFrame, providers: DataFrame,
                          last_end: _dt.date = LAST_FOLLOWED_END) -> DataFrame:
    """Stays per provider and the share followed by another stay of the same
    patient, anywhere, within READMISSION_DAYS.  A stay counts for every
    provider with a line in it; stays that end after ``last_end`` lack
    follow-up and only serve as next stays."""
    lines = claims.where((F.col("place_of_service") == INPATIENT) & F.col("patient_id").isNotNull())
    followed = inpatient_stays(lines).where(F.col("stay_end") <= F.lit(last_end))
    readmitted = F.coalesce(F.date_diff("next_start", "stay_end") <= READMISSION_DAYS, F.lit(False))
    visits = (lines.select("provider_npi", "patient_id", "service_date").distinct()
              .join(followed.withColumn("_readmitted", readmitted.cast("int")), ["patient_id", "service_date"])
              .select("provider_npi", "patient_id", "stay", "_readmitted").distinct())
    counts = visits.groupBy("provider_npi").agg(F.count(F.lit(1)).alias("stays"), F.sum("_readmitted").alias("readmissions"))
    return counts.join(providers, F.col("provider_npi") == F.col("npi")).select(
        "npi", "provider_full_name", "specialty_category", "stays", "readmissions",
        C.round_ratio(F.col("readmissions") * F.lit(100), F.col("stays"), 2).alias("readmission_rate_pct"))


def quality_trend(results: DataFrame) -> DataFrame:
    """Result of every data test per site and nightly build, and since when a
    failing test has been failing.

    A test is listed from its first result at a site on; a night without a
    result is 'not run' and neither starts nor ends a series of failures.  Of
    repeated results of one night the one finished last counts."""
    nightly = (results.groupBy("site", "build_date", "test_name")
               .agg(F.max(F.struct("finished_at", "failures")).alias("_last"))
               .select("site", "build_date", "test_name", F.col("_last.failures").alias("failures")))
    nights = results.select("site", "build_date").distinct()
    tests = results.groupBy("site", "test_name").agg(F.min("build_date").alias("_first"))
    listed = nights.join(tests, "site").where(F.col("build_date") >= F.col("_first")).drop("_first")
    status = F.when(F.col("failures") > 0, "warn").when(F.col("failures").isNull(), "not run").otherwise("pass")
    rows = listed.join(nightly, ["site", "build_date", "test_name"], "left").withColumn("status", status)
    order = Window.partitionBy("site", "test_name").orderBy("build_date")
    passes = F.count(F.when(F.col("status") == "pass", 1)).over(order)
    series = Window.partitionBy("site", "test_name", "_passes").orderBy("build_date")
    first = F.min(F.when(F.col("status") == "warn", F.col("build_date"))).over(series)
    return rows.withColumn("_passes", passes).select(
        "site", "build_date", "test_name", "failures", "status",
        F.when(F.col("status") == "warn", first).alias("failing_since"))


def run_provider_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per provider."""
    b = ClaimsBuild(spark, data_dir)
    return provider_readmissions(b.stg_claims, b.dim_provider)


def run_quality_report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test results per site and night."""
    return quality_trend(spark.read.parquet(f"{data_dir}/test_results.parquet"))
