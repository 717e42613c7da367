"""Tables that consist of what one manifest lists."""

import threading

import pytest

from landfall.session import run_folder
from landfall.sources import batches


@pytest.fixture
def root(spark):
    return run_folder(spark, "tables")


def add(spark, root, batch, step, *names):
    batches.write_batch(spark.createDataFrame([(n,) for n in names], "name string").coalesce(1), root, "events", batch, step)
    batches.write_batch(spark.range(len(names)), root, step, batch)
    batches.commit(spark, root, batch, [step, "events"])


def names(spark, root, table="events"):
    return sorted((r.batch, r.name) for r in batches.read_committed(spark, root, table, "name string").collect())


def test_outputs_are_seen_from_commit_to_withdrawal(spark, root):
    assert names(spark, root) == []
    batches.write_batch(spark.createDataFrame([("early",)], "name string"), root, "events", 0, "intake")
    assert names(spark, root) == []
    add(spark, root, 0, "intake", "a", "b")
    add(spark, root, 0, "relay", "c")
    add(spark, root, 1, "intake", "d")
    assert names(spark, root) == [(0, "a"), (0, "b"), (0, "c"), (1, "d")]
    batches.withdraw(spark, root, 0, "intake")
    assert names(spark, root) == [(0, "c"), (1, "d")] and batches.read_committed(spark, root, "intake").count() == 1
    add(spark, root, 0, "intake", "a2")
    add(spark, root, 0, "intake", "a3")
    assert names(spark, root) == [(0, "a3"), (0, "c"), (1, "d")]
