"""The whole service, and bringing parked work back, on a small source folder."""

import pytest
from pyspark.sql import functions as F
from landfall.plans import jobs, service
from landfall.session import run_folder
from landfall.sources import batches, tables
from tests import made_tables

SHARED = ("attempts", "events", "target", "outbox", "sends", "handoffs", "held")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return made_tables.write(spark, tmp_path_factory.mktemp("made") / "tables")


def test_no_form_is_handled_twice_whatever_runs_on_the_tables(spark, folder):
    root = run_folder(spark, "service")
    first = sorted(map(tuple, service.run_service(spark, folder, root).collect()))
    assert first == sorted([
        ("ready", "READY", 0, None, "SENT", False), ("told", "READY", 0, None, "SENT", True),
        ("invalid", "FAILED_VALIDATION", 1, "SCHEMA_VALIDATION_FAILED", None, False), ("dead", "DEAD_LETTER", 5, "GEOCODE_UNAVAILABLE", None, False),
        ("new", "READY", 0, None, "PENDING", True), ("stuck", "READY", 1, None, "PENDING", True),
        ("mail", "READY", 0, None, "DEAD_LETTER", True), ("worn", "READY", 0, None, "DEAD_LETTER", True),
        ("3", "READY", 0, None, "PENDING", True), ("7", "FAILED_VALIDATION", 1, "SCHEMA_VALIDATION_FAILED", None, False),
        ("8", "PENDING", 1, "GEOCODE_UNAVAILABLE", None, False), ("9", "READY", 0, None, "PENDING", True)])

    again = service.run_service(spark, folder, root, 1)
    assert sorted(tuple(r)[1:5] for r in again.collect()) == sorted(r[1:5] for r in first) and again.filter("handed_over").count() == 0
    for table in SHARED:
        assert batches.read_committed(spark, root, table).filter(F.col("batch") == 1).count() == 0, table

    now = lambda table: service.as_it_stands(spark, folder, root, table)
    jobs.run_replay(spark, now("held"), now("attempts"), tables.geocode_replies(spark, folder), root, 2)
    jobs.run_retry_requests(spark, now("held"), now("attempts"), tables.retry_requests(spark, folder), tables.geocode_replies(spark, folder), root, 3)
    for table in ("target", "outbox"):
        made = [r.form_id for r in batches.read_committed(spark, root, table).collect()]
        assert len(made) == len(set(made)) and {"new", "stuck", "dead"} <= set(made) and len(made) == 6, table
    events = now("events").dropDuplicates(["event_id"])
    assert events.count() == now("events").count() - 1  # the source repeats one row
    mail = events.filter(F.col("event_type").isin("EMAIL_SENT", "EMAIL_FAILED") | F.col("error_code").startswith("EMAIL_"))
    assert sorted((r.event_type, r.error_code) for r in mail.collect()) == [
        ("DEAD_LETTERED", "EMAIL_WORKER_CRASHED"), *[("EMAIL_FAILED", "EMAIL_SEND_FAILED")] * 4, ("EMAIL_SENT", None)]


def test_reclaims_are_logged_and_found_once(spark, folder):
    held, attempts = tables.held_forms(spark, folder), tables.form_attempts(spark, folder)
    root = run_folder(spark, "reclaim")
    assert service.run_reclaim(held, attempts, root).count() == 1
    assert [(r.form_id, r.event_type) for r in batches.read_committed(spark, root, "events").collect()] == [("stuck", "RECLAIMED_STALE")]
    assert service.run_reclaim(held, batches.with_committed(attempts, root, "attempts"), root, 1).count() == 0


def test_valid_and_invalid_forms_are_kept_apart(spark, folder, monkeypatch, tmp_path):
    monkeypatch.setattr(service, "run_folder", lambda spark, name: f"{tmp_path}/{name}")
    checked = service.validate_contract(spark, folder)
    assert sorted(r.delivery_id for r in checked.filter("not is_valid").collect()) == [5, 7] and checked.count() == 17
    invalid = spark.read.parquet(f"{tmp_path}/validation/checked/batch=0/valid=no").orderBy("delivery_id").collect()
    assert [(r.delivery_id, r.error_code, [i.field for i in r.issues]) for r in invalid] == [
        (5, "SCHEMA_VALIDATION_FAILED", ["email"]), (7, "SCHEMA_VALIDATION_FAILED", ["date_of_birth"])]
    service.event_type_remap(spark, folder)
    history = batches.read_committed(spark, f"{tmp_path}/event-history", "history")
    assert history.count() == 6 and history.filter("event_type = 'DATA_QUALITY_WARNING' and error_code = 'MONONYM'").count() == 1
