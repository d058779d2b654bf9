"""Payments still to come and the high-cost forecast."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from claimsmith.plans import build
from claimsmith.plans import forecasts as FC
from claimsmith.plans import reference_sql as R
from claimsmith.schemas import RAW_CLAIMS
from claimsmith.sources.inputs import Inputs
from claimsmith.sources.storage import read_table, table_path
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_completion_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = FC.run_paid_completion_estimate(spark, data_dir)
    rounded = "SELECT year_month, paid_to_date, round(growth_to_come, 9) AS growth_to_come, round(estimated_total, 2) AS estimated_total FROM "
    assert_same_rows(found.withColumns({"growth_to_come": F.round("growth_to_come", 9), "estimated_total": F.round("estimated_total", 2)}),
                     data_dir, f"{rounded} ({R.PAID_COMPLETION_ESTIMATE_SQL})")


def test_corrections_move_between_months(spark):
    """Made-up lines over three months: one is corrected twice, the second time into another service month."""
    names = [f.name for f in RAW_CLAIMS.fields]

    def line(claim, served, received, paid):
        row = dict.fromkeys(names) | {"claim_id": claim, "line_number": 1, "service_date": dt.date(2024, served, 5),
                                      "received_at": dt.datetime(2024, received, 20), "paid_amount": paid}
        return tuple(row[n] for n in names)

    rows = [line("a", 1, 1, D(100)), line("a", 1, 2, D(150)), line("a", 2, 3, D(150)), line("b", 1, 1, D(100)), line("b", 1, 1, D(100)),
            line("c", 2, 2, None), line("d", 2, 2, D(40)), line("e", 3, 3, D(10)), line("f", 1, 4, D(999))]
    changes = FC.changes_by_month_known(spark.createDataFrame(rows, RAW_CLAIMS), dt.date(2024, 3, 1))
    triangle = FC.paid_triangle(changes, dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    start = 2024 * 12 + 1
    assert {(r["served"] - start, r["age"]): r["cents"] for r in triangle.collect()} == {
        (0, 0): 20000, (0, 1): 25000, (0, 2): 10000, (1, 0): 4000, (1, 1): 19000, (2, 0): 1000}
    found = {r["year_month"]: r for r in FC.completion_estimate(triangle).collect()}
    first, second = 44000 / 24000, 10000 / 25000  # growth from age 0 to 1, and from 1 to 2
    assert found["2024-01"]["growth_to_come"] == 1
    assert math.isclose(found["2024-02"]["growth_to_come"], second)
    assert math.isclose(found["2024-03"]["estimated_total"], 10 * first * second)


def test_ranking_quality(spark):
    draw = random.Random(1)
    rows = [(float(draw.randint(0, 9)), draw.random() < 0.3) for _ in range(300)]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    assert math.isclose(FC.ranking_quality(spark.createDataFrame(rows, "s double, f boolean"), "s", "f"), sum(pairs) / len(pairs))
    assert FC.ranking_quality(spark.createDataFrame([(1.0, True)], "s double, f boolean"), "s", "f") is None


def test_high_cost_forecast(spark, sf001):
    """Actual flags equal those of the back-test; scores rank better than past cost and meet the share."""
    found = FC.run_high_cost_forecast(spark, sf001)
    flags = build.run_risk_profile_backtest(spark, sf001).where("as_of = date'2025-01-01'").select("patient_id", "is_high_cost")
    assert found.select("patient_id", "is_high_cost").exceptAll(flags).isEmpty() and found.count() == flags.count()
    assert found.where("score is null or score < 0 or score > 1").isEmpty()
    quality = read_table(spark, table_path(spark, "high_cost_forecast", sf001, "quality")).first()
    assert quality["ranking"] > quality["ranking_by_past_cost"] > 0.5
    assert abs(quality["mean_score"] / quality["high_cost_share"] - 1) < 0.25


def test_later_lines_do_not_count(spark):
    rows = [("p", dt.date(2024, m, 1), 100.0, False) for m in (3, 6, 7, 9)]
    lines = spark.createDataFrame(rows, "patient_key string, service_date date, paid_amount double, is_chronic_condition boolean")
    known = lines.where("service_date < date'2024-07-01'")
    assert FC.cost_features(lines, FC.SCORE_AS_OF).collect() == FC.cost_features(known, FC.SCORE_AS_OF).collect()


def test_versions_of_a_line_are_dealt_once(spark, sf001):
    changes = FC.changes_by_month_known(Inputs(spark, sf001).raw_claims, FC.VALUED_MONTH)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    # One exchange by line for reducing and ordering its versions, one by month for the sums.
    assert plan.count("Exchange hashpartitioning") == 2
