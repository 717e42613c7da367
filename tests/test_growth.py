"""Work that must not grow faster than the tables."""

import datetime as dt

from pyspark.sql import functions as F

from landfall.functions import jsonbody as jb
from landfall.operators import forms as fo
from landfall.operators import intake as op
from landfall.operators import lifecycle as lc
from landfall.plans import lifecycle as lp
from landfall.plans import worker
from landfall.session import AS_OF, configure

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LOG = "attempt_id long, form_id string, ts timestamp, kind string, error_code string, claimed_at timestamp"


def test_a_request_without_ids_meets_few_forms(spark):
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    forms, limit = 400, 3
    held = spark.createDataFrame([(f"f{i:03}", f"s{i}", at(i % 50)) for i in range(forms)], "form_id string, session_id string, received_at timestamp")
    log = []
    for i in range(forms):  # claimed for a while, then some fail for good and some are ready
        claim = at(1000 + 37 * i)
        log += [(2 * i, f"f{i:03}", claim, "CLAIM", None, None),
                (2 * i + 1, f"f{i:03}", claim + dt.timedelta(seconds=i % 7 * 400, microseconds=i), "SUCCESS" if i % 3 else "FAILURE",
                 None if i % 3 else "SCHEMA_VALIDATION_FAILED", claim)]
    attempts = spark.createDataFrame(log, LOG)
    asked = [(n, at(250 * n), [None, ["PROCESSING"], ["FAILED_VALIDATION", "PENDING"], []][n % 4]) for n in range(80)]
    asked += [(100, log[40][2], ["PENDING"]), (101, log[41][2], ["PROCESSING"])]  # at the very time of a log row
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, statuses array<string>").withColumns(
        {c: F.lit(None).cast("array<string>") for c in ("form_ids", "session_ids")})
    intervals = lc.status_intervals(held, attempts)
    met = lp._broad_selection(requests, intervals, held, limit).count()
    assert met < len(asked) * forms / 4

    received = {r.form_id: r.received_at for r in held.collect()}
    rows = intervals.collect()
    when = {r.request_id: r.requested_at for r in requests.collect()}
    want = set()
    for n, _, statuses in asked:
        now = [r for r in rows if (r.start is None or r.start < when[n]) and (r.end is None or when[n] <= r.end)]
        now = [r for r in now if r.status != "READY" and (statuses is None or r.status in statuses)]
        want |= {(n, r.form_id, r.status) for r in sorted(now, key=lambda r: (received[r.form_id], r.form_id))[:limit]}
    got = lp.retry_selection(held, attempts, requests, limit).select("request_id", "form_id", "status").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_longer_log_is_replayed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lc, "ROWS_PER_TASK", 20)
    attempts = spark.range(1000).select(F.col("id").alias("attempt_id"), F.col("id").cast("string").alias("form_id"), F.lit(START).alias("ts"),
                                        F.lit("CLAIM").alias("kind"), F.lit(None).cast("string").alias("error_code"),
                                        F.lit(None).cast("timestamp").alias("claimed_at"))
    assert lc.replay(attempts).rdd.getNumPartitions() > 50


def test_names_and_dates_are_taken_apart_once(spark):
    configure(spark)
    forms = spark.range(1).select(F.col("id").alias("delivery_id"), F.lit(START).alias("received_at"),
                                  jb.parse_exactly_one(F.concat(F.lit("{}"), F.repeat(F.lit(" "), F.col("id").cast("int")))).alias("parsed"))
    replies = spark.createDataFrame([], "reply_id long, postcode string, status_code int, longitude double, latitude double, replied_at timestamp")
    plan = fo.process(forms, replies, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_a_body_is_parsed_and_rendered_once(spark):
    configure(spark)
    deliveries = spark.range(1).select(F.col("id").alias("delivery_id"), F.lit(START).alias("received_at"), F.col("id").cast("string").alias("body"))
    plan = op.with_content_hash(op.door_check(deliveries))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1 and plan.count("StructsToJsonEvaluator") == 1


def test_a_worker_pass_replays_the_log_once(spark):
    configure(spark)
    attempts = spark.range(4).select(F.col("id").alias("attempt_id"), F.col("id").cast("string").alias("form_id"), F.lit(START).alias("ts"),
                                     F.lit("CLAIM").alias("kind"), F.lit(None).cast("string").alias("error_code"),
                                     F.lit(None).cast("timestamp").alias("claimed_at"))
    held = spark.range(6).select(F.col("id").cast("string").alias("form_id"), F.lit("s").alias("session_id"), F.lit(START).alias("received_at"),
                                 F.lit(None).cast("string").alias("application_reference"))
    plan = worker.plan_pass(lc.fold(held, attempts, AS_OF), AS_OF)
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    assert {tuple(r) for r in plan.select("form_id", "reclaimed", "start", "used").collect()} == {
        *((str(i), True, "PENDING", 1) for i in range(4)), *((str(i), False, "PENDING", 0) for i in (4, 5))}
