"""Intermediate tables: a finished step leaves only what it stored."""

import os

from claimsmith.llm.stored import StoredTable, cut_lineage, intermediates_removed, shared_folder


def test_intermediates_of_a_step_are_removed(spark):
    folder = shared_folder(spark).removeprefix("file:")
    earlier = cut_lineage(spark.range(5))
    before = set(os.listdir(folder))
    with intermediates_removed(spark):
        step = cut_lineage(spark.range(100).repartition(3))
        assert set(os.listdir(folder)) - before
        stored = StoredTable(step.where("id < 40"))
    assert set(os.listdir(folder)) - before == {os.path.basename(stored.path)}
    assert (stored.read().count(), earlier.count()) == (40, 5)
    stored.remove()
