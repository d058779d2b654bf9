"""Estimates of what is still to come: payments for past service months, and
patients who will be high-cost.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsmith.functions import columns as C
from claimsmith.operators.relational import attach_features, latest_per_key, with_percent_ranks
from claimsmith.plans.build import ClaimsBuild
from claimsmith.plans.star import current_rows
from claimsmith.sources.inputs import Inputs
from claimsmith.sources.storage import job_folder
from claimsmith.streaming.ingest import latest_version_order, raw_claim_versions

FIRST_MONTH = _dt.date(2023, 1, 1)
VALUED_MONTH = _dt.date(2024, 12, 1)


# ---------------------------------------------------------------- payments still to come

def month_number(d: Column) -> Column:
    """Months since year 0, so that differences count months."""
    return F.year(d) * 12 + F.month(d)


def changes_by_month_known(raw_claims: DataFrame, valued: _dt.date) -> DataFrame:
    """(served, known, cents): by how much the paid total of a service month
    changed through what arrived in a month, up to the month ``valued``.

    A claim line counts in its newest version.  A correction takes the old amount
    from the old version's service month and adds the new one to its own.  Lines are
    first reduced to one version per arrival month, so the ordered versions of one
    line are bounded by the calendar.  Rows are dealt by line once, for all steps;
    a task so sorts its share of the lines, not a whole piece of an input file.
    """
    end = C.as_date(valued) + F.expr("interval 1 month")
    rows = raw_claim_versions(raw_claims.where(F.col("received_at") < end.cast("timestamp_ntz"))).repartition("claim_line_id")
    monthly = latest_per_key(rows.withColumn("known", month_number(F.col("received_at"))),
                             ["claim_line_id", "known"], latest_version_order(), ["service_date", "paid_amount"])
    versions = monthly.select("claim_line_id", "known", month_number(F.col("service_date")).alias("served"),
                              F.coalesce(C.to_cents("paid_amount"), F.lit(0)).alias("cents"))
    replaced = F.lead("known").over(Window.partitionBy("claim_line_id").orderBy("known"))
    entries = F.array(F.struct("served", "known", "cents"),
                      F.struct("served", F.col("replaced").alias("known"), (-F.col("cents")).alias("cents")))
    return (versions.withColumn("replaced", replaced).select(F.inline(entries)).where("known is not null")
            .groupBy("served", "known").agg(F.sum("cents").alias("cents")))


def paid_triangle(changes: DataFrame, first: _dt.date, valued: _dt.date) -> DataFrame:
    """(served, age, cents): what was known ``age`` months after each service
    month from ``first`` on, for every age reached by ``valued``.  One row per
    pair of months, so the table is bounded by the calendar."""
    start, end = first.year * 12 + first.month, valued.year * 12 + valued.month
    cells = (changes.sparkSession.range(start, end + 1).select(F.col("id").cast("int").alias("served"))
             .select("served", F.explode(F.sequence(F.lit(0), end - F.col("served"))).alias("age")))
    known = changes.select(F.col("served").alias("_served"), "known", "cents")
    return (cells.join(known, (F.col("served") == F.col("_served")) & (F.col("known") <= F.col("served") + F.col("age")), "left")
            .groupBy("served", "age").agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")))


def completion_estimate(triangle: DataFrame) -> DataFrame:
    """Per service month: paid to date, the growth still to come, and their product.

    Growth from one age to the next is taken over all months that have reached
    both; the factors from a month's age on are multiplied.
    """
    older = triangle.select("served", (F.col("age") - 1).alias("age"), F.col("cents").alias("next"))
    factors = (triangle.join(older, ["served", "age"]).groupBy("age").agg(F.sum("cents").alias("cents"), F.sum("next").alias("next"))
               .select("age", F.when(F.col("cents") > 0, F.col("next").cast("double") / F.col("cents")).otherwise(1.0).alias("growth")))
    # A row per month of age, so the window is small.
    onward = Window.orderBy("age").rowsBetween(0, Window.unboundedFollowing)
    to_come = factors.select("age", F.aggregate(F.collect_list("growth").over(onward), F.lit(1.0), lambda product, g: product * g).alias("growth"))
    latest = triangle.groupBy("served").agg(F.max_by("cents", "age").alias("cents"), F.max("age").alias("age"))
    dollars = C.cents_to_dollars("cents").cast("decimal(28,2)")
    month = F.col("served") - 1
    return latest.join(to_come, "age", "left").select(
        F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1).alias("year_month"),
        dollars.alias("paid_to_date"), F.coalesce("growth", F.lit(1.0)).alias("growth_to_come")).withColumn(
        "estimated_total", F.col("paid_to_date").cast("double") * F.col("growth_to_come"))


def run_paid_completion_estimate(spark: SparkSession, data_dir: str, first: _dt.date = FIRST_MONTH,
                                 valued: _dt.date = VALUED_MONTH) -> DataFrame:
    """What will finally be paid for each service month, from how payments for
    earlier months grew as late lines and corrections arrived."""
    changes = changes_by_month_known(Inputs(spark, data_dir).raw_claims, valued)
    return completion_estimate(paid_triangle(changes, first, valued))


# ---------------------------------------------------------------- patients who will be high-cost

TRAIN_AS_OF = _dt.date(2024, 1, 1)
SCORE_AS_OF = _dt.date(2024, 7, 1)
FORECAST_MONTHS = 6


def _add_months(d: _dt.date, months: int) -> _dt.date:
    year, month = divmod(d.year * 12 + d.month - 1 + months, 12)
    return d.replace(year=year, month=month + 1)


def high_cost_at(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """(patient_key, total_paid_12m, is_high_cost) from the lines of the twelve months before ``as_of``."""
    paid = (lines.where((F.col("service_date") >= F.lit(_add_months(as_of, -12))) & (F.col("service_date") < F.lit(as_of)))
            .groupBy("patient_key").agg(F.sum("paid_amount").cast("decimal(28,2)").alias("total_paid_12m")))
    return paid.withColumn("is_high_cost", C.risk_flags(F.lit(0), F.lit(0), "total_paid_12m")["is_high_cost"])


def cost_features(lines: DataFrame, as_of: _dt.date) -> DataFrame:
    """What a patient's lines of the twelve months before ``as_of`` say about
    later cost, amounts on a log scale.  Lines of the last six months stay in the
    window that is forecast; older ones only tell the patient's usual cost."""
    served = F.col("service_date")
    since = lambda months: served >= F.lit(_add_months(as_of, -months))
    paid = lambda kept: F.log1p(F.greatest(F.coalesce(F.sum(F.when(kept, F.col("paid_amount").cast("double"))), F.lit(0.0)), F.lit(0.0)))
    return lines.where(since(12) & (served < F.lit(as_of))).groupBy("patient_key").agg(
        paid(since(3)).alias("paid_3m"), paid(since(6)).alias("paid_6m"), paid(~since(6)).alias("paid_before"), paid(F.lit(True)).alias("paid_12m"),
        (F.sum(F.when(since(6), F.col("paid_amount").cast("double")).otherwise(0.0)) / 1000).alias("thousands_6m"),
        (F.sum(F.coalesce(F.col("paid_amount").cast("double"), F.lit(0.0))) / 1000).alias("thousands_12m"),
        F.log1p(F.count("*").cast("double")).alias("lines_12m"), F.log1p(F.count_if(since(3)).cast("double")).alias("lines_3m"),
        F.log1p(F.count_if(F.col("is_chronic_condition")).cast("double")).alias("chronic_12m"),
        F.log1p(F.greatest(F.max("paid_amount").cast("double"), F.lit(0.0))).alias("largest_12m"))


FEATURES = ["paid_3m", "paid_6m", "paid_before", "paid_12m", "thousands_6m", "thousands_12m", "lines_12m", "lines_3m", "chronic_12m", "largest_12m"]


def ranking_quality(scored: DataFrame, score: str, flag: str) -> float | None:
    """How often a row with the flag ranks above one without, ties counting
    half; None unless both kinds exist.  Exact, from the ranks of all rows."""
    both = scored.select(F.col(score).alias("up"), (-F.col(score)).alias("down"), F.col(flag).cast("boolean").alias("flag"))
    ranked = with_percent_ranks(both, {"up": ("below", "n"), "down": ("above", "_n2")})
    # A row's rank among equals is the mean of their ranks.
    row = ranked.agg(F.count_if("flag").alias("flagged"), F.count("*").alias("rows"),
                     F.sum(F.when(F.col("flag"), F.col("n") + F.col("below") - F.col("above") + 1)).alias("ranks")).first()
    flagged, others = row["flagged"], row["rows"] - row["flagged"]
    return (row["ranks"] / 2 - flagged * (flagged + 1) / 2) / (flagged * others) if flagged and others else None


def run_high_cost_forecast(spark: SparkSession, data_dir: str, train_as_of: _dt.date = TRAIN_AS_OF,
                           score_as_of: _dt.date = SCORE_AS_OF) -> DataFrame:
    """Probability that each patient is high-cost six months after
    ``score_as_of``, and whether they were.

    The model learns from lines before ``train_as_of`` who was high-cost six months
    later, is stored, read back and applied to lines before ``score_as_of``.  The
    stored table ``quality`` compares the ranking with one by past cost, and the mean
    score with the share of high-cost patients.  Without patients there is nothing to learn or forecast.
    """
    b = ClaimsBuild(spark, data_dir)
    key = C.packed_text("patient_key").alias("patient_key")
    lines = b.stored_fact.select(key, "service_date", "paid_amount", "is_chronic_condition")
    patients = current_rows(b.dim_patient).select("patient_id", key)

    def known_at(as_of: _dt.date) -> DataFrame:
        known = attach_features(patients, cost_features(lines, as_of), "patient_key", FEATURES)
        later = high_cost_at(lines, _add_months(as_of, FORECAST_MONTHS)).select("patient_key", "is_high_cost")
        return known.join(later, "patient_key", "left").withColumn("is_high_cost", F.coalesce("is_high_cost", F.lit(False)))

    if patients.isEmpty():
        return patients.select("patient_id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_high_cost"))
    training = known_at(train_as_of).withColumn("label", F.col("is_high_cost").cast("double"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=200)]
    place = f"{job_folder(spark, 'high_cost_forecast', data_dir, train_as_of)}/model-{uuid.uuid4().hex[:8]}"
    Pipeline(stages=stages).fit(training).write().save(place)

    scored = PipelineModel.load(place).transform(known_at(score_as_of))
    past = high_cost_at(lines, score_as_of).select("patient_key", "total_paid_12m")
    forecast = scored.join(past, "patient_key", "left").select(
        "patient_id", vector_to_array("probability")[1].alias("score"), "is_high_cost",
        F.coalesce("total_paid_12m", F.lit(0).cast("decimal(28,2)")).alias("total_paid_12m"))
    forecast = b.store(forecast, "high_cost_forecast", "forecast", train_as_of, score_as_of)
    means = forecast.agg(F.avg("score"), F.avg(F.col("is_high_cost").cast("double"))).first()
    quality = [(ranking_quality(forecast, "score", "is_high_cost"), ranking_quality(forecast, "total_paid_12m", "is_high_cost"), *means)]
    b.store(spark.createDataFrame(quality, "ranking double, ranking_by_past_cost double, mean_score double, high_cost_share double"),
            "high_cost_forecast", "quality", train_as_of, score_as_of)
    return forecast.drop("total_paid_12m")
