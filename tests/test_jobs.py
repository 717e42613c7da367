import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from landfall.plans import jobs, lifecycle
from landfall.session import AS_OF
from landfall.sources import batches, tables


def test_handoff_log_makes_runs_disjoint(spark, small_dir):
    root = tempfile.mkdtemp(prefix="landfall-handoff-")
    first = jobs.run_handoff(spark, small_dir, root, 0, limit=4).collect()
    second = jobs.run_handoff(spark, small_dir, root, 1, limit=4).collect()
    assert [r.rank for r in first] == [1, 2, 3, 4]
    assert {r.form_id for r in first}.isdisjoint({r.form_id for r in second})
    events = batches.read_committed(spark, root, "events")
    assert events.filter(F.col("event_type") == "DELIVERED_TO_BOT").count() == len(first) + len(second)


def test_retry_job_selects_as_the_report(spark, small_dir):
    root = tempfile.mkdtemp(prefix="landfall-retry-")
    got = jobs.run_retry_requests(spark, tables.held_forms(spark, small_dir), tables.form_attempts(spark, small_dir),
                                  tables.retry_requests(spark, small_dir), tables.geocode_replies(spark, small_dir),
                                  root, 0)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, lifecycle.retry_request_apply(spark, small_dir).collect()))
    assert batches.read_committed(spark, root, "events").filter("event_type = 'RETRY_REQUESTED'").count() == got.count()


def test_end_to_end_rerun_adds_no_target_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="landfall-e2e-")
    args = (tables.deliveries(spark, small_dir), tables.held_forms(spark, small_dir),
            tables.geocode_replies(spark, small_dir), root)
    first = jobs.run_end_to_end(spark, *args, batch_id=0)
    created = first.filter(F.col("outcome") == "CREATED").count()
    second = jobs.run_end_to_end(spark, *args, batch_id=1)
    assert second.filter(F.col("outcome") == "CREATED").count() == 0
    target = batches.read_committed(spark, root, "target")
    assert target.filter(F.col("batch") == 1).count() == 0
    assert target.count() == first.filter(F.col("status") == "READY").count() <= created
    assert batches.read_committed(spark, root, "outbox").count() == target.count()


def test_landing_a_batch_again_replaces_it(spark, small_dir):
    root = tempfile.mkdtemp(prefix="landfall-land-")
    deliveries = tables.deliveries(spark, small_dir)
    jobs.land_raw(deliveries, root, 3)
    again = jobs.land_raw(deliveries, root, 3)
    assert again.count() == deliveries.count()


def test_outputs_of_a_step_appear_together(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="landfall-atomic-")
    args = (tables.deliveries(spark, small_dir), tables.held_forms(spark, small_dir),
            tables.geocode_replies(spark, small_dir), root)
    write = batches.write_batch

    def stop_at_outbox(df, root, table, *rest, **more):
        if table == "outbox":
            raise RuntimeError("stopped")
        write(df, root, table, *rest, **more)

    monkeypatch.setattr(batches, "write_batch", stop_at_outbox)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_end_to_end(spark, *args)
    assert batches.read_committed(spark, root, "target").count() == 0
    assert batches.read_committed(spark, root, "outcomes").count() > 0
    monkeypatch.setattr(batches, "write_batch", write)
    jobs.run_end_to_end(spark, *args)
    target = batches.read_committed(spark, root, "target").count()
    assert target == batches.read_committed(spark, root, "outbox").count() > 0


def test_a_rejected_body_is_kept_whole(spark):
    body = "not json " * 400
    deliveries = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), body)], "delivery_id long, received_at timestamp, body string")
    root = tempfile.mkdtemp(prefix="landfall-quarantine-")
    jobs.run_intake(spark, deliveries, spark.createDataFrame([], jobs.HELD_SCHEMA), root)
    assert [r.body for r in batches.read_committed(spark, root, "quarantine").collect()] == [body]


def test_event_ids_of_later_runs_differ(spark):
    form = F.lit("f")
    ids = spark.range(1).select(*(jobs._held_event_base(form, b, t).alias(f"x{k}") for k, (b, t) in enumerate(
        [(0, AS_OF), (0, AS_OF), (1, AS_OF), (0, AS_OF + dt.timedelta(days=1))]))).first()
    assert ids[0] == ids[1] and len(set(ids)) == 3
