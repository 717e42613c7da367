import datetime as dt
import json

from pyspark.sql import functions as F

from landfall.plans import jobs, worker
from landfall.operators import lifecycle
from landfall.session import AS_OF, run_folder
from landfall.sources import batches, tables

LOG = "attempt_id long, form_id string, ts timestamp, kind string, error_code string, claimed_at timestamp"
REPLIES = "reply_id long, postcode string, status_code int, longitude double, latitude double, replied_at timestamp"


def before(minutes):
    return AS_OF - dt.timedelta(minutes=minutes)


def held_forms(spark, forms):
    # People and addresses made up for the test.
    def body(form_id, postcode):
        return json.dumps({"session_id": form_id, "application_reference": "R", "name": "Ann Bee", "email": "ann@example.com",
                           "gender": "female", "date_of_birth": "1990-01-02", "mobile_number": "07700900123",
                           "address": {"address_line_1": "1 Road", "address_line_2": "Town", "postcode": postcode, "country": "UK"}})
    return spark.createDataFrame([(f, f, "R", body(f, p) if p else "{}", before(600)) for f, p in forms.items()],
                                 "form_id string, session_id string, application_reference string, raw_payload string, received_at timestamp")


def test_pass_processes_due_and_stranded_forms(spark):
    held = held_forms(spark, {"new": "AA1 1AA", "bad": None, "waits": "ZZ9 9ZZ", "stranded": "AA1 1AA", "crashed": "AA1 1AA",
                              "busy": "AA1 1AA", "last": "ZZ9 9ZZ"})
    rows = [("stranded", before(9), "CLAIM", None, None), ("busy", AS_OF, "CLAIM", None, None)]
    for form, failures in (("crashed", 4), ("last", 4)):
        for k in range(failures):
            at = before(500 - 60 * k)
            rows += [(form, at, "CLAIM", None, None), (form, at, "FAILURE", "GEOCODE_UNAVAILABLE", at)]
    rows.append(("crashed", before(9), "CLAIM", None, None))
    log = spark.createDataFrame([(n, *r) for n, r in enumerate(rows, 1)], LOG)
    replies = spark.createDataFrame([(1, "AA1 1AA", 200, 0.1, 51.5, before(60))], REPLIES)
    root = run_folder(spark, "worker")
    found = {r.form_id: tuple(r)[1:] for r in worker.run_worker_pass(spark, held, log, replies, root).collect()}
    assert found == {
        "new": (False, "READY", 0, None), "bad": (False, "FAILED_VALIDATION", 1, "SCHEMA_VALIDATION_FAILED"),
        "waits": (False, "PENDING", 1, "GEOCODE_UNAVAILABLE"), "stranded": (True, "READY", 1, None),
        "crashed": (True, "DEAD_LETTER", 5, "WORKER_CRASHED"), "last": (False, "DEAD_LETTER", 5, "GEOCODE_UNAVAILABLE")}
    assert sorted(r.form_id for r in batches.read_committed(spark, root, "target").collect()) == ["new", "stranded"]
    assert batches.read_committed(spark, root, "outbox").count() == 2
    events = batches.read_committed(spark, root, "events")
    assert events.select("event_id").distinct().count() == events.count()
    assert {(r.form_id, r.event_type) for r in events.filter(F.col("event_type").isin("RECLAIMED_STALE", "DEAD_LETTERED")).collect()} == {
        ("stranded", "RECLAIMED_STALE"), ("crashed", "RECLAIMED_STALE"), ("crashed", "DEAD_LETTERED"), ("last", "DEAD_LETTERED")}

    # The log now shows the same states, and a second pass finds nothing to do.
    later = log.unionByName(batches.read_committed(spark, root, "attempts").drop("batch"))
    states = {r.form_id: (r.status, r.attempts, r.last_error_code) for r in lifecycle.fold(held, later, AS_OF).collect()}
    assert {f: states[f] for f in found} == {f: row[1:] for f, row in found.items()}
    assert worker.run_worker_pass(spark, held, later, replies, root, 1).count() == 0

    # Once the postcode has a reply, the waiting form becomes READY.
    more = replies.union(spark.createDataFrame([(2, "ZZ9 9ZZ", 200, 0.2, 52.5, AS_OF)], REPLIES))
    next_pass = worker.run_worker_pass(spark, held, later, more, root, 2, AS_OF + dt.timedelta(seconds=30)).collect()
    assert [(r.form_id, r.status, r.attempts) for r in next_pass] == [("waits", "READY", 1)]


def test_replay_makes_parked_forms_ready(spark, small_dir):
    root = run_folder(spark, "replay")
    held, log = tables.held_forms(spark, small_dir), tables.form_attempts(spark, small_dir)
    report = jobs.run_replay(spark, held, log, tables.geocode_replies(spark, small_dir), root)
    ready = {r.form_id for r in report.filter("replay_status = 'READY'").collect()}
    assert ready == {r.form_id for r in batches.read_committed(spark, root, "target").collect()}
    assert batches.read_committed(spark, root, "outbox").count() == len(ready)
    later = log.unionByName(batches.read_committed(spark, root, "attempts").drop("batch"))
    assert ready <= {r.form_id for r in lifecycle.fold(held, later).filter("status = 'READY'").collect()}
