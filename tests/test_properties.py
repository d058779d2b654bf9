"""Invariants over whole tables: history versions never overlap and at most
one is open per key, the fact keeps every staged line, and reruns of stored
jobs return the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimsmith.plans import build as B
from claimsmith.plans import history_jobs as HJ

HISTORIES = [
    (HJ.run_patient_history_from_changes, "patient_id"),
    (HJ.run_provider_history_from_changes, "npi"),
    (HJ.run_patient_snapshot, "patient_id"),
    (HJ.run_provider_snapshot, "npi"),
    (HJ.run_patient_snapshot_timestamp, "patient_id"),
    (HJ.run_patient_history_replay, "patient_id"),
    (HJ.run_provider_history_replay, "npi"),
]


@pytest.mark.parametrize("job,key", HISTORIES)
def test_versions_do_not_overlap(spark, sf001, job, key):
    h = job(spark, sf001)
    open_per_key = h.where(F.col("valid_to").isNull()).groupBy(key).count().where("count > 1")
    assert open_per_key.count() == 0
    w = Window.partitionBy(key).orderBy("valid_from")
    bad = (h.withColumn("next_from", F.lead("valid_from").over(w))
           .where((F.col("valid_to").isNull() & F.col("next_from").isNotNull())
                  | (F.col("valid_to") > F.col("next_from"))
                  | (F.col("valid_to") <= F.col("valid_from"))))
    assert bad.count() == 0


def test_fact_keeps_every_staged_line(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert B.run_fact_claims(spark, d).count() == B.run_stg_claims(spark, d).count()


@pytest.mark.parametrize("job", [HJ.run_patient_snapshot, HJ.run_provider_snapshot, B.run_fact_claims])
def test_rerun_returns_same_rows(spark, sf001, job):
    first = Counter(tuple(r) for r in job(spark, sf001).collect())
    assert Counter(tuple(r) for r in job(spark, sf001).collect()) == first
