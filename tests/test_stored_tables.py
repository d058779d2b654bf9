"""Stored tables: replaced in one step under a lasting place, old versions removed."""

from __future__ import annotations

import os

import pytest

from claimsmith.sources import storage as ST


def _rows(df):
    return sorted(r[0] for r in df.collect())


def test_replaced_in_one_step(spark, scratch_dir):
    place = os.path.join(scratch_dir, "t")
    assert not ST.table_exists(spark, place)
    old = ST.publish_table(spark.range(3), place, "a")
    assert _rows(ST.read_table(spark, place)) == [0, 1, 2]

    # A write that fails halfway leaves readers with the old table.
    failing = spark.range(10).selectExpr("if(id = 9, raise_error('stop'), id) as id").repartition(5)
    with pytest.raises(Exception, match="stop"):
        ST.publish_table(failing, place, "b")
    assert _rows(ST.read_table(spark, place)) == [0, 1, 2]

    ST.publish_table(spark.range(5), place, "b")
    assert _rows(ST.read_table(spark, place)) == [0, 1, 2, 3, 4]
    assert _rows(old) == [0, 1, 2]  # a reader that began earlier can finish


def test_same_origin_is_kept(spark, scratch_dir):
    place = os.path.join(scratch_dir, "t")
    ST.publish_table(spark.range(3), place, "a")
    first = ST.current_version(spark, place)
    ST.publish_table(spark.range(3), place, "a")
    assert ST.current_version(spark, place) == first
    ST.publish_table(spark.range(4), place, "b")
    # What was current before the last change is written again, not taken from an old version.
    ST.publish_table(spark.range(3), place, "a")
    assert _rows(ST.read_table(spark, place)) == [0, 1, 2]
    assert ST.current_version(spark, place) != first


def test_old_versions_are_removed(spark, scratch_dir, monkeypatch):
    place = os.path.join(scratch_dir, "t")
    monkeypatch.setattr(ST, "_WRITTEN", {})
    ST.publish_table(spark.range(1), place)  # stands for a version that another run wrote
    monkeypatch.setattr(ST, "_WRITTEN", {})
    for n in range(2, 8):
        ST.publish_table(spark.range(n), place)
    kept = [name for name in os.listdir(place) if name.startswith("version-")]
    assert len(kept) == 1 + ST.KEPT_VERSIONS
    assert len(ST.superseded_versions(spark, place)) == ST.KEPT_VERSIONS
    assert ST.read_table(spark, place).count() == 7


def test_empty_table_keeps_its_columns(spark, scratch_dir):
    place = os.path.join(scratch_dir, "t")
    assert ST.publish_table(spark.range(0), place).columns == ["id"]


def test_stored_files_are_packed_well(spark, scratch_dir):
    place = os.path.join(scratch_dir, "t")
    files = ST.publish_table(spark.range(3), place).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
