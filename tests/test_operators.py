"""Relational operators on small hand-made rows: exact percentile ranks
against a brute-force count, latest row per key, quarantine counts and CSV
loading."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from claimsmith.operators import relational as RL
from claimsmith.plans import quality_jobs as QJ
from claimsmith.schemas import REF_CPT_CODES
from claimsmith.sources.inputs import load_csv


def test_percent_ranks_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([None, 1, 2, 2, 3, 5, 8, 8, 8, 13]) for _ in range(300)] + [None, 21]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    for buckets in (1, 4, 64):
        ranked = RL.with_percent_ranks(df, {"v": ("less", "n")}, buckets=buckets)
        got = {r["id"]: (r["less"], r["n"]) for r in ranked.collect()}
        for i, v in enumerate(values):
            # NULL sorts last: every non-NULL value is smaller.
            less = sum(1 for w in values if w is not None and (v is None or w < v))
            assert got[i] == (less, len(values))


def test_single_row_percentile_is_zero(spark):
    df = spark.createDataFrame([(1, 5)], "id int, v long")
    ranked = RL.with_percent_ranks(df, {"v": ("less", "n")})
    assert ranked.select(RL.percentile_value("less", "n")).first()[0] == 0.0


def test_latest_per_key_tie_rule(spark):
    rows = [("k", None, "a"), ("k", "2024-01-01", "z"), ("k", "2024-01-01", None), ("k", "2023-01-01", "b"),
            ("j", None, "x"), ("j", None, "w")]
    df = spark.createDataFrame(rows, "k string, d string, c string").withColumn("d", F.to_date("d"))
    got = {r["k"]: (r["d"], r["c"]) for r in
           RL.latest_per_key(df, ["k"], RL.newest_first("d") + [F.col("c")]).collect()}
    assert str(got["k"][0]) == "2024-01-01" and got["k"][1] is None
    assert got["j"] == (None, "w")


def test_quarantine_plus_accepted_is_input(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_claims.parquet"))
    split = QJ.split_claims(raw)
    assert split.count() == raw.count()
    assert split.where(F.col("reasons").isNull()).count() + split.where(F.col("reasons").isNotNull()).count() \
        == raw.count()


def test_load_csv_keeps_codes_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "codes.csv")
    with open(path, "w") as fh:
        fh.write("cpt_code,description,category,is_surgical,rvu_work,rvu_facility,rvu_malpractice\n")
        fh.write("00123,Made-up code,Lab,false,0.0000,1.2500,\n")
    row = load_csv(spark, path, REF_CPT_CODES).first()
    assert row["cpt_code"] == "00123" and row["rvu_malpractice"] is None
    assert str(row["rvu_facility"]) == "1.2500"


def test_calendar_join_matches_range_test(spark):
    import datetime as dt
    from claimsmith.functions.calendar import date_key_in_calendar, dim_date
    from claimsmith.plans.star import lookup_date_keys
    rows = [(dt.date(2020, 1, 1),), (dt.date(2030, 12, 30),), (dt.date(2030, 12, 31),),
            (dt.date(2019, 12, 31),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    joined = lookup_date_keys(df, dim_date(spark), {"k": "d"})
    got = sorted((r["d"] is None, str(r["d"]), r["k"]) for r in joined.collect())
    want = sorted((r["d"] is None, str(r["d"]), r["k"]) for r in
                  df.select("d", date_key_in_calendar(F.col("d")).alias("k")).collect())
    assert got == want
    assert ("2030-12-31", "19000101") in [(s, k) for _, s, k in got]


def test_published_view_and_fact_columns(spark, sf0001):
    from claimsmith.plans.build import ClaimsBuild
    from claimsmith.plans.star import FACT_COLUMNS
    from claimsmith.sources.storage import publish_view
    fact = ClaimsBuild(spark, sf0001).fact_claims()
    assert fact.columns == FACT_COLUMNS
    publish_view(fact, "fact_claims_view_test")
    assert spark.sql("SELECT count(*) FROM fact_claims_view_test").first()[0] == fact.count()


def test_inputs_load_from_csv_seeds(spark, scratch_dir):
    from claimsmith.plans import build as B
    # Made-up seed files for the test: two claim lines and one code.
    with open(os.path.join(scratch_dir, "raw_claims.csv"), "w") as fh:
        fh.write("claim_id,line_number,patient_id,provider_npi,diagnosis_code,procedure_code,service_date,"
                 "paid_date,place_of_service,billed_amount,allowed_amount,paid_amount,"
                 "patient_responsibility,units,claim_status,received_at\n")
        fh.write("CLM1,1,P001,0123456789, e11.9 ,99213,2023-01-05,2023-02-01,11,150.00,120.00,96.00,"
                 "24.00,1,Paid ,2023-01-06 10:00:00\n")
        fh.write("CLM1,2,P001,0123456789,E11.9,80053,2023-01-05,,81,0.29,,0.29,,,PENDING,"
                 "2023-01-06 10:00:00\n")
    rows = B.run_stg_claims(spark, scratch_dir).orderBy("line_number").collect()
    assert [r["claim_line_id"] for r in rows] == ["CLM1-1", "CLM1-2"]
    assert rows[0]["provider_npi"] == "0123456789" and rows[0]["diagnosis_code"] == "E11.9"
    assert rows[0]["claim_status"] == "PAID " and rows[1]["paid_amount_cents"] == 29
    assert rows[1]["paid_date"] is None and rows[1]["allowed_amount_cents"] is None


def test_latest_per_key_carries_each_column_once(spark):
    df = spark.createDataFrame([("k", 2, "b", 1), ("k", 1, "z", 2), ("k", 1, "c", 3)], "k string, n int, c string, d int")
    latest = RL.latest_per_key(df, ["k"], ["n", "c"])
    assert [tuple(r) for r in latest.collect()] == [("k", 1, "c", 3)]
    packed = latest._jdf.queryExecution().optimizedPlan().toString().split("min(struct(")[1].split("))")[0]
    assert packed.count("c#") == 1
