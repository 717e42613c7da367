"""Intake and processing jobs that write their outputs.

Layout under an output root (one folder per table, one sub-folder per batch,
see ``landfall.sources.batches``):

* ``landed``      raw bodies exactly as delivered, partitioned by landing date
* ``door``        narrow parse facts of every delivery (the only full parse)
* ``quarantine``  rejected deliveries with reason
* ``outcomes``    intake outcome of every delivery
* ``held``        forms added by the batch (first body per new key)
* ``processed``   processing outcome of every new form
* ``target``      target records of READY forms
* ``outbox``      one notification per target row
* ``events``      audit events of the batch

A batch is visible only once the manifest lists it, so target, outbox
and events always agree; replaying a batch rewrites the same files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import jsonbody as jb
from landfall.functions.contract import failure_message
from landfall.functions.text import utc_date
from landfall.operators import forms as fo
from landfall.operators import intake as op
from landfall.session import AS_OF, configure, run_folder
from landfall.sources import batches, tables

HELD_SCHEMA = ("form_id string, session_id string, application_reference string, raw_payload string, "
               "received_at timestamp")
EVENT_SCHEMA = ("event_id long, form_id string, event_type string, error_code string, detail string, "
                "created_at timestamp")
ATTEMPT_SCHEMA = "attempt_id long, form_id string, ts timestamp, kind string, error_code string, claimed_at timestamp"
EVENT_ARRAY = ("array<struct<event_id:bigint,form_id:string,event_type:string,error_code:string,"
               "detail:string,created_at:timestamp>>")

# Event ids are derived, not drawn: delivery_id * 16 + slot, so a replayed
# batch writes the same ids and no two events of a run collide.
SLOT_RECEIVED, SLOT_DUPLICATE, SLOT_CONFLICT = 0, 1, 2
SLOT_DRIFT, SLOT_FAILURE, SLOT_WARNING, SLOT_TRANSFORMED = 3, 4, 5, 10
SLOT_RECLAIMED, SLOT_MAIL, SLOT_DEAD, SLOT_RETRY = 9, 13, 14, 15


def _text(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("string")


def _event(delivery_id: Column, slot: Column | int, form_id: Column, event_type, error_code,
           detail: Column, created_at: Column) -> Column:
    slot_col = slot if isinstance(slot, Column) else F.lit(slot)
    return F.struct((delivery_id * F.lit(16) + slot_col).cast("long").alias("event_id"),
                    form_id.alias("form_id"), _text(event_type).alias("event_type"),
                    _text(error_code).alias("error_code"), detail.alias("detail"),
                    created_at.alias("created_at"))


def events_of(df: DataFrame, events: Column) -> DataFrame:
    """Explode an array of event structs (nulls dropped) into event rows."""
    return (df.select(F.explode(F.array_compact(events)).alias("e"))
            .select("e.*"))


def land_raw(deliveries: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write every delivery unchanged before any parsing; return the landed batch."""
    spark = deliveries.sparkSession
    landed = deliveries.select("delivery_id", "received_at", "body",
                               utc_date(F.col("received_at")).alias("landing_date"))
    batches.write_batch(landed, root, "landed", batch_id, partition_by=["landing_date"])
    path = batches.batch_path(root, "landed", batch_id)
    return spark.read.schema(batches.schema_of(landed)).option("basePath", path).parquet(path)


def door_facts(landed: DataFrame) -> DataFrame:
    """The single full parse: verdict, keys and hash of each delivery (narrow)."""
    door = op.door_check(landed)
    keyed = op.with_keys(door)
    rejected = F.col("verdict") != jb.ACCEPTED
    return keyed.select(
        "delivery_id", "received_at", "verdict", "received_kind", "session_key", "synthesised",
        "payload_hash", "application_reference",
        F.when(rejected, F.octet_length("body").cast("long")).alias("body_bytes"),
        F.when(rejected, F.col("body")).alias("body"))


def held_as_of(spark: SparkSession, base_held: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Held forms: the base table plus forms committed by earlier batches of this root."""
    added = (batches.read_committed(spark, root, "held", HELD_SCHEMA)
             .filter(F.col("batch") < int(batch_id)).drop("batch"))
    return base_held.select("form_id", "session_id", "application_reference", "raw_payload",
                            "received_at").unionByName(added)


# What is known of a delivery once it has met its key.
DECIDED = ["delivery_id", "received_at", "verdict", "session_key", "synthesised", "payload_hash", "application_reference",
           "outcome", "first_delivery_id", "stored_hash", "held_form_id"]


def decide(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """The outcome of each delivery, from its ``facts`` and what is ``stored`` for its key; both are written tables."""
    accepted = F.col("verdict") == jb.ACCEPTED
    classified = (op.with_outcome(op.meet_stored(facts.filter(accepted), stored))
                  .withColumn("stored_hash", F.coalesce("held_hash", "first_hash")).select(*DECIDED))
    refused = (facts.filter(~accepted).withColumn("outcome", F.col("verdict"))
               .withColumns({"first_delivery_id": F.lit(None).cast("long"), "stored_hash": F.lit(None).cast("string"),
                             "held_form_id": F.lit(None).cast("string")}).select(*DECIDED))
    return classified.unionByName(refused)


def record_intake(spark: SparkSession, decided: DataFrame, bodies: DataFrame, root: str, batch_id: int, step: str) -> DataFrame:
    """Write outcomes, new held forms and events of decided deliveries; the caller commits them as ``step``.

    ``decided`` has the columns ``DECIDED`` and is computed once; ``bodies``
    (delivery_id, body) needs to cover the deliveries that create a form.
    """
    form_id = F.coalesce(F.col("held_form_id"), fo.form_id_for(F.col("session_key")))
    batches.write_batch(decided.select(*DECIDED, form_id.alias("form_id")), root, "_decided", batch_id)
    decided = spark.read.parquet(batches.batch_path(root, "_decided", batch_id))
    accepted = F.col("verdict") == jb.ACCEPTED
    batches.write_batch(decided.select(
        "delivery_id", "outcome", F.when(accepted, F.col("synthesised")).alias("synthesised"),
        F.when(accepted & ~F.col("synthesised"), F.col("session_key")).alias("session_key")), root, "outcomes", batch_id)

    created = decided.filter(F.col("outcome") == op.CREATED)
    batches.write_batch(created.join(bodies, "delivery_id").select(
        "form_id", F.col("session_key").alias("session_id"), "application_reference",
        F.col("body").alias("raw_payload"), "received_at"), root, "held", batch_id)

    did, o = F.col("delivery_id"), F.col("outcome")
    received = _event(did, SLOT_RECEIVED, F.col("form_id"), "RECEIVED", None,
                      F.to_json(F.struct(F.col("session_key").alias("sessionId"),
                                         F.col("synthesised").alias("synthesisedKey"))), F.col("received_at"))
    duplicate = _event(did, SLOT_DUPLICATE, F.col("form_id"), "DUPLICATE_IGNORED", None,
                       F.to_json(F.struct(did.alias("deliveryId"))), F.col("received_at"))
    conflict = _event(did, SLOT_CONFLICT, F.col("form_id"), "PAYLOAD_CONFLICT", "SESSION_ID_REUSED",
                      F.to_json(F.struct(did.alias("deliveryId"), F.col("payload_hash").alias("incomingHash"),
                                         F.col("stored_hash").alias("storedHash"))), F.col("received_at"))
    events = events_of(decided, F.array(F.when(o == op.CREATED, received),
                                         F.when(o == op.DUPLICATE, duplicate),
                                         F.when(o == op.CONFLICT, conflict)))
    batches.write_batch(events, root, "events", batch_id, step)
    return spark.read.parquet(batches.batch_path(root, "outcomes", batch_id))


def run_intake(spark: SparkSession, deliveries: DataFrame, base_held: DataFrame, root: str,
               batch_id: int = 0, order=op.ARRIVAL_ORDER) -> DataFrame:
    """Land, door-check, dedupe and classify one batch of deliveries.

    Writes landed, door, quarantine, outcomes, held and events, then commits.
    Returns the batch's outcomes (delivery_id, outcome, synthesised,
    session_key) read back from what was written.
    """
    configure(spark)
    batches.withdraw(spark, root, batch_id, "landed")
    landed = land_raw(deliveries, root, batch_id)
    batches.write_batch(door_facts(landed), root, "door", batch_id)
    facts = spark.read.parquet(batches.batch_path(root, "door", batch_id))
    rejected = facts.filter(F.col("verdict") != jb.ACCEPTED)
    batches.write_batch(rejected.select("delivery_id", "received_at", "verdict", "body_bytes", "body"), root, "quarantine", batch_id)

    narrow = facts.drop("body", "body_bytes", "received_kind")
    keyed = narrow.filter(F.col("verdict") == jb.ACCEPTED)
    held_keys = op.held_keys(held_as_of(spark, base_held, root, batch_id))
    batches.write_batch(op.stored_bodies(keyed, held_keys, order), root, "_stored", batch_id)
    stored = spark.read.parquet(batches.batch_path(root, "_stored", batch_id))
    outcomes = record_intake(spark, decide(narrow, stored), landed.select("delivery_id", "body"), root, batch_id, "landed")
    batches.commit(spark, root, batch_id, ["landed", "door", "quarantine", "outcomes", "held", "events"])
    return outcomes


def processing_events(processed: DataFrame, created_at: Column) -> DataFrame:
    did, fid = F.col("delivery_id"), F.col("form_id")
    status, code = F.col("status"), F.col("error_code")
    drift = _event(did, SLOT_DRIFT, fid, "UNKNOWN_FIELDS", "SCHEMA_DRIFT",
                   F.to_json(F.struct(F.col("unknown_fields").alias("unknownFields"))), created_at)
    failure_type = (F.when(code.isin("SCHEMA_VALIDATION_FAILED", "INVALID_DATE_OF_BIRTH"), F.lit("VALIDATION_FAILED"))
                    .when(code.startswith("GEOCODE"), F.lit("GEOCODE_FAILED"))
                    .otherwise(F.lit("PROCESSING_FAILED")))
    failure_detail = (F.when(code == "SCHEMA_VALIDATION_FAILED", F.to_json(F.struct(
        failure_message(F.col("issues")).alias("message"), F.col("issues").alias("issues"))))
        .when(code == "INVALID_DATE_OF_BIRTH", F.to_json(F.struct(
            F.lit("date_of_birth").alias("field"), F.col("date_of_birth").alias("value"))))
        .otherwise(F.to_json(F.struct(F.lower(F.regexp_replace(code, "_", " ")).alias("message")))))
    failure = _event(did, SLOT_FAILURE, fid, failure_type, code, failure_detail, created_at)
    warnings = F.transform(F.col("warnings"), lambda w, i: _event(
        did, F.lit(SLOT_WARNING) + i, fid, "DATA_QUALITY_WARNING", w["code"],
        F.to_json(F.struct(w["field"].alias("field"))), created_at))
    transformed = _event(did, SLOT_TRANSFORMED, fid, "TRANSFORMED", None,
                         F.to_json(F.struct(fid.alias("formId"))), created_at)
    return events_of(processed, F.concat(
        F.array(F.when(F.size("unknown_fields") > 0, drift), F.when(status != fo.READY, failure)),
        F.when(status == fo.READY, warnings).otherwise(F.array().cast(EVENT_ARRAY)),
        F.array(F.when(status == fo.READY, transformed))))


PROCESSED_COLUMNS = [
    "delivery_id", "received_at", "session_key", "form_id", "status", "error_code", "issues",
    "unknown_fields", "warnings", "warning_count", "has_unknown_fields", "parts", "dob",
    "session_id", "application_reference", "email", "gender", "date_of_birth", "phone_number",
    "mobile_number", "address_line_1", "address_line_2", "address_line_3", "postcode", "country",
    "longitude", "latitude"]


def run_processing(spark: SparkSession, new_forms: DataFrame, replies: DataFrame, root: str,
                   batch_id: int = 0, as_of: _dt.datetime = AS_OF, attempts: DataFrame | None = None) -> DataFrame:
    """Process new forms once and commit target, outbox, events and attempt-log rows together.

    ``new_forms``: delivery_id, received_at, session_key, form_id, parsed.
    Processing is computed once and written (``processed``); everything else is
    read from that copy, so it agrees. The new log rows follow those of
    ``attempts``, if given, and of earlier steps, so a worker pass finds the
    forms processed.
    """
    configure(spark)
    batches.withdraw(spark, root, batch_id, "processed")
    latest = fo.latest_geocode_reply(replies)
    processed = fo.process(new_forms, latest, as_of)
    batches.write_batch(processed.select(*PROCESSED_COLUMNS), root, "processed", batch_id)
    done = spark.read.parquet(batches.batch_path(root, "processed", batch_id))

    target = fo.target_rows(done, extra=("received_at",))
    batches.write_batch(target.drop("received_at"), root, "target", batch_id, "processed")
    batches.write_batch(fo.outbox_rows(target), root, "outbox", batch_id, "processed")
    batches.write_batch(processing_events(done, F.lit(as_of)), root, "events", batch_id, "processed")
    earlier = spark.createDataFrame([], ATTEMPT_SCHEMA) if attempts is None else attempts
    log_attempts(done, outcome_entries(F.col("status"), F.col("error_code"), as_of),
                 batches.with_committed(earlier, root, "attempts"), root, "processed", batch_id, as_of)
    batches.commit(spark, root, batch_id, ["processed", "target", "outbox", "events", "attempts"])
    return done.select("delivery_id", "status", "error_code", "warning_count", "has_unknown_fields")


def new_forms_of(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Forms a committed intake batch added, parsed again (only these bodies)."""
    held = spark.read.parquet(batches.batch_path(root, "held", batch_id))
    outcomes = spark.read.parquet(batches.batch_path(root, "_decided", batch_id)).filter(
        F.col("outcome") == op.CREATED).select("delivery_id", "form_id", "session_key")
    return (outcomes.join(held.select("form_id", "received_at", "raw_payload"), "form_id")
            .select("delivery_id", "received_at", "session_key", "form_id",
                    jb.parse_exactly_one(F.col("raw_payload")).alias("parsed")))


def run_end_to_end(spark: SparkSession, deliveries: DataFrame, base_held: DataFrame, replies: DataFrame,
                   root: str, batch_id: int = 0, as_of: _dt.datetime = AS_OF, attempts: DataFrame | None = None) -> DataFrame:
    """Intake then processing of one batch; rerunning it adds no target rows."""
    outcomes = run_intake(spark, deliveries, base_held, root, batch_id)
    processed = run_processing(spark, new_forms_of(spark, root, batch_id), replies, root, batch_id, as_of, attempts)
    return (outcomes.join(processed, "delivery_id", "left")
            .select("delivery_id", "outcome", "status", "error_code"))


# Registered runs over a source folder; outputs go to a new folder under the
# session's checkpoint root.

def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every delivery unchanged, partitioned by landing date, and read it back."""
    root = run_folder(spark, "landing")
    return land_raw(tables.deliveries(spark, source_dir), root, 0)


def form_intake_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run intake over all deliveries; outcome of every delivery."""
    root = run_folder(spark, "intake")
    return run_intake(spark, tables.deliveries(spark, source_dir), tables.held_forms(spark, source_dir), root)


def form_processing_batch(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Run intake, then process every newly created form once."""
    root = run_folder(spark, "processing")
    run_intake(spark, tables.deliveries(spark, source_dir), tables.held_forms(spark, source_dir), root)
    return run_processing(spark, new_forms_of(spark, root, 0), tables.geocode_replies(spark, source_dir),
                          root, 0, as_of)


def end_to_end_intake(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Whole run from landed deliveries to target rows, outbox and events."""
    root = run_folder(spark, "end-to-end")
    return run_end_to_end(spark, tables.deliveries(spark, source_dir), tables.held_forms(spark, source_dir),
                          tables.geocode_replies(spark, source_dir), root, 0, as_of)


# Replay of parked forms under a revised contract -----------------------------

def parked_forms(held: DataFrame, attempts: DataFrame) -> DataFrame:
    """Held forms whose last FAILURE failed validation and that never succeeded after it."""
    kind = F.col("kind")
    last_failure = (attempts.filter(kind == "FAILURE").groupBy("form_id")
                    .agg(F.max_by(F.struct("attempt_id", "error_code"), "attempt_id").alias("f")))
    last_success = (attempts.filter(kind == "SUCCESS").groupBy("form_id")
                    .agg(F.max("attempt_id").alias("success_id")))
    parked = (last_failure.filter(F.col("f.error_code") == "SCHEMA_VALIDATION_FAILED")
              .join(last_success, "form_id", "left")
              .filter(F.col("success_id").isNull() | (F.col("success_id") < F.col("f.attempt_id"))))
    return held.join(parked.select("form_id"), "form_id", "left_semi")


def _held_event_base(form_id: Column, batch_id: int, as_of: _dt.datetime) -> Column:
    """A number per form and run for deriving event ids: running a batch again
    gives the same ids, a later run gives others."""
    return F.pmod(F.xxhash64(F.lit("held-form"), form_id, F.lit(int(batch_id)), F.lit(as_of)), F.lit(1 << 58))


def judge_held(chosen: DataFrame, replies: DataFrame, batch_id: int, as_of: _dt.datetime, fallbacks: dict | None = None) -> DataFrame:
    """What processing the stored bodies of held forms gives now; nothing is written."""
    inputs = chosen.select(
        "form_id", "received_at", F.col("session_id").alias("session_key"), "raw_payload",
        _held_event_base(F.col("form_id"), batch_id, as_of).alias("delivery_id"),
        jb.parse_exactly_one(F.col("raw_payload")).alias("parsed"))
    return fo.process(inputs, fo.latest_geocode_reply(replies), as_of, fallbacks=fallbacks)


def process_held(chosen: DataFrame, attempts: DataFrame, replies: DataFrame, root: str, step: str, batch_id: int,
                 as_of: _dt.datetime, fallbacks: dict | None = None) -> DataFrame:
    """Process held forms once from their stored bodies; the caller commits.

    Writes the outcomes as ``step``, and one target row and one notification
    per form that becomes READY. A form that the log shows as transformed
    already gets neither again.
    """
    processed = judge_held(chosen, replies, batch_id, as_of, fallbacks)
    batches.write_batch(processed.select(*PROCESSED_COLUMNS, "raw_payload"), root, step, batch_id)
    done = chosen.sparkSession.read.parquet(batches.batch_path(root, step, batch_id))
    transformed = attempts.filter(F.col("kind") == "SUCCESS").select("form_id")
    target = (fo.target_rows(done, extra=("received_at",), form_id=F.col("form_id"))
              .join(transformed, "form_id", "left_anti"))
    batches.write_batch(target.drop("received_at"), root, "target", batch_id, step)
    batches.write_batch(fo.outbox_rows(target), root, "outbox", batch_id, step)
    return done


def attempt_entry(kind: str, error_code=None, claimed_at=None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), _text(error_code).alias("error_code"),
                    F.lit(claimed_at).cast("timestamp").alias("claimed_at"))


def outcome_entries(status: Column, error_code: Column, as_of: _dt.datetime) -> list[Column]:
    """Log entries of a form claimed and processed at ``as_of``; none where it has no status."""
    return [F.when(status.isNotNull(), attempt_entry("CLAIM")),
            F.when(status == fo.READY, attempt_entry("SUCCESS", None, as_of))
            .when(status.isNotNull(), attempt_entry("FAILURE", error_code, as_of))]


def log_attempts(forms: DataFrame, entries: list[Column], attempts: DataFrame, root: str, step: str, batch_id: int,
                 as_of: _dt.datetime) -> None:
    """Write each form's entries (nulls left out) as attempt-log rows that follow all in ``attempts``."""
    last = attempts.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    rows = (forms.withColumn("_place", F.monotonically_increasing_id())
            .select("form_id", "_place", F.posexplode(F.array_compact(F.array(*entries))).alias("_nth", "e")))
    batches.write_batch(rows.select(
        (F.lit(last + 1) + F.col("_place") * len(entries) + F.col("_nth")).alias("attempt_id"), "form_id",
        F.lit(as_of).alias("ts"), "e.*"), root, "attempts", batch_id, step)


def lease_events(states: DataFrame, batch_id: int, as_of: _dt.datetime) -> DataFrame:
    """Events of claims taken back (``reclaimed``, ``stale_claim``) and of forms that are dead letters now."""
    base, fid, code = _held_event_base(F.col("form_id"), batch_id, as_of), F.col("form_id"), F.col("error_code")
    stale = _event(base, SLOT_RECLAIMED, fid, "RECLAIMED_STALE", "WORKER_CRASHED",
                   F.to_json(F.struct(F.col("stale_claim").alias("claimedAt"))), F.lit(as_of))
    dead = _event(base, SLOT_DEAD, fid, "DEAD_LETTERED", code, F.to_json(F.struct("attempts")), F.lit(as_of))
    return events_of(states, F.array(F.when(F.col("reclaimed"), stale), F.when(F.col("status") == "DEAD_LETTER", dead)))


def worker_events(states: DataFrame, done: DataFrame, batch_id: int, as_of: _dt.datetime) -> DataFrame:
    """Events of a worker pass: claims taken back, dead letters and what processing recorded."""
    return lease_events(states, batch_id, as_of).unionByName(processing_events(done, F.lit(as_of)))


def requeue_event(batch_id: int, as_of: _dt.datetime) -> Column:
    """The event of a parked form (``previous_status``, ``previous_attempts``, ``previous_error_code``) that is queued again."""
    before = F.to_json(F.struct(F.col("previous_status").alias("previousStatus"), F.col("previous_attempts").alias("previousAttempts")))
    return _event(_held_event_base(F.col("form_id"), batch_id, as_of), SLOT_RETRY, F.col("form_id"), "RETRY_REQUESTED",
                  F.col("previous_error_code"), before, F.lit(as_of))


def run_replay(spark: SparkSession, held: DataFrame, attempts: DataFrame, replies: DataFrame, root: str,
               batch_id: int = 0, as_of: _dt.datetime = AS_OF, fallbacks: dict | None = None) -> DataFrame:
    """Re-check parked forms with a revised contract and process those that now pass.

    The held bodies are only read, never rewritten. Writes the outcomes, the
    target rows and notifications of forms that now pass, the attempt-log rows
    and the RETRY_REQUESTED and outcome events, then commits.
    """
    from landfall.functions.contract import RENAMED_FIELDS
    configure(spark)
    batches.withdraw(spark, root, batch_id, "replay")
    done = process_held(parked_forms(held, attempts), attempts, replies, root, "replay", batch_id, as_of,
                        RENAMED_FIELDS if fallbacks is None else fallbacks)
    log_attempts(done, [attempt_entry("RETRY"), *outcome_entries(F.col("status"), F.col("error_code"), as_of)],
                 attempts, root, "replay", batch_id, as_of)
    retry = events_of(done, F.array(_event(F.col("delivery_id"), SLOT_RETRY, F.col("form_id"), "RETRY_REQUESTED",
                                            "SCHEMA_VALIDATION_FAILED",
                                            F.to_json(F.struct(F.lit("FAILED_VALIDATION").alias("previousStatus"))),
                                            F.lit(as_of))))
    events = retry.unionByName(processing_events(done, F.lit(as_of)))
    batches.write_batch(events, root, "events", batch_id, "replay")
    batches.commit(spark, root, batch_id, ["replay", "target", "outbox", "attempts", "events"])
    unchanged = held.select("form_id", F.col("raw_payload").alias("_stored"))
    return (done.join(unchanged, "form_id")
            .select("form_id", F.col("status").alias("replay_status"), "error_code",
                    (F.col("raw_payload") == F.col("_stored")).alias("raw_unchanged")))


def form_replay_after_fix(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Parked forms re-run against a contract that accepts the renamed fields."""
    root = run_folder(spark, "replay")
    return run_replay(spark, tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                      tables.geocode_replies(spark, source_dir), root, 0, as_of)


# Notification relay -------------------------------------------------------------

RELAY_PARK, RELAY_CLAIM, RELAY_WAIT = "PARK", "CLAIM", "WAIT"


def relay_plan(sends: DataFrame, events: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """What one relay pass does to each unsent message.

    Exhausted messages past their lease are parked (dead-lettered), unless an
    earlier pass already parked them after their last claim; due messages are
    claimed (attempt counted at claim, lease opened); messages inside their
    lease or whose retry backoff has not run out wait. ``next_attempt_at`` is
    the lease end after a claim, or the last failure plus the backoff for the
    attempts used.
    """
    from landfall.functions import failures as fl
    from landfall.operators import email as em
    from landfall.operators import audit as au
    states = em.email_states(sends, as_of)
    last_failed = (sends.filter((F.col("ts") <= F.lit(as_of)) & (F.col("kind") == "FAILED"))
                   .groupBy("form_id").agg(F.max("ts").alias("last_failed_at")))
    parked_before = (au.distinct_events(events)
                     .filter((F.col("event_type") == "DEAD_LETTERED") & (F.col("error_code") == em.EMAIL_WORKER_CRASHED))
                     .groupBy("form_id").agg(F.max("created_at").alias("parked_at")))
    s = states.join(last_failed, "form_id", "left").join(parked_before, "form_id", "left")
    lease = F.expr(f"INTERVAL {fl.LEASE_SECONDS} SECONDS")
    backoff_until = F.when(F.col("last_failed_at") >= F.coalesce(F.col("last_claim_at"), F.col("last_failed_at")),
                           fl.plus_ms(F.col("last_failed_at"),
                                      fl.backoff_delay_ms(fl.backoff_base_ms(F.col("attempts")), F.col("form_id"),
                                                          F.col("attempts"))))
    lease_until = F.col("last_claim_at") + lease
    next_at = F.greatest(F.coalesce(lease_until, F.lit(None).cast("timestamp")),
                         F.coalesce(backoff_until, F.lit(None).cast("timestamp")))
    exhausted = F.col("attempts") >= fl.MAX_ATTEMPTS
    due = next_at.isNull() | (next_at <= F.lit(as_of))
    already_parked = F.col("parked_at").isNotNull() & (F.col("parked_at") >= F.col("last_claim_at"))
    action = (F.when(exhausted & due & F.col("last_claim_at").isNotNull() & ~F.coalesce(already_parked, F.lit(False)),
                     F.lit(RELAY_PARK))
              .when(~exhausted & due, F.lit(RELAY_CLAIM))
              .otherwise(F.lit(RELAY_WAIT)))
    pending = s.filter(F.col("status") == em.PENDING)
    return pending.select(
        "form_id", action.alias("action"), "attempts",
        F.when(action == RELAY_CLAIM, F.col("attempts") + 1).otherwise(F.col("attempts")).cast("int").alias("attempts_after"),
        F.when(action == RELAY_CLAIM, F.lit(as_of) + lease).otherwise(next_at).alias("next_attempt_at"))


NO_ANSWER = "no answer"


def mail_answers(replies: DataFrame) -> DataFrame:
    """``form_id, answered, status_code``: what the provider says to each message; of several answers the latest."""
    return (replies.groupBy("form_id").agg(F.max_by(F.struct("status_code"), F.struct("replied_at", "reply_id")).alias("r"))
            .select("form_id", F.lit(True).alias("answered"), "r.status_code"))


def with_mail_outcomes(claimed: DataFrame, replies: DataFrame) -> DataFrame:
    """Adds ``mail_status`` and ``error`` to claimed messages with their ``attempts_after``.

    Only an answer of 200 means sent. Any other, a broken connection or none at
    all is a failure: it is tried again until the attempts are used up.
    """
    from landfall.functions import failures as fl
    from landfall.operators import email as em
    code = F.col("status_code")
    sent = F.coalesce(code == 200, F.lit(False))
    return (claimed.join(mail_answers(replies), "form_id", "left")
            .withColumn("mail_status", F.when(sent, em.SENT).when(F.col("attempts_after") >= fl.MAX_ATTEMPTS, em.DEAD_LETTER).otherwise(em.PENDING))
            .withColumn("error", F.when(~sent, F.when(code.isNotNull(), F.concat(F.lit("provider returned "), code.cast("string")))
                                        .when(F.col("answered"), "connection failed").otherwise(NO_ANSWER)))
            .drop("answered", "status_code"))


def send_entry(kind: str, error=None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), _text(error).alias("error"))


def mail_entries() -> list[Column]:
    """Send-log entries of a message that was claimed and answered; none where it has no ``mail_status``."""
    status = F.col("mail_status")
    return [F.when(status.isNotNull(), send_entry("CLAIM")),
            F.when(status == "SENT", send_entry("SENT")).when(status.isNotNull(), send_entry("FAILED", F.col("error")))]


def log_sends(messages: DataFrame, entries: list[Column], sends: DataFrame, root: str, step: str, batch_id: int,
              as_of: _dt.datetime) -> None:
    """Write each message's entries (nulls left out) as send-log rows that follow all in ``sends``."""
    last = sends.agg(F.coalesce(F.max("send_id"), F.lit(0))).first()[0]
    rows = (messages.withColumn("_place", F.monotonically_increasing_id())
            .select("form_id", "_place", F.posexplode(F.array_compact(F.array(*entries))).alias("_nth", "e")))
    batches.write_batch(rows.select((F.lit(last + 1) + F.col("_place") * len(entries) + F.col("_nth")).alias("send_id"), "form_id",
                                    "e.kind", F.lit(as_of).alias("ts"), "e.error"), root, "sends", batch_id, step)


def mail_event(batch_id: int, as_of: _dt.datetime) -> Column:
    """The event of a message that was sent, failed, or was parked; null for others."""
    base, fid, status = _held_event_base(F.col("form_id"), batch_id, as_of), F.col("form_id"), F.col("mail_status")
    event = lambda kind, code, detail: _event(base, SLOT_MAIL, fid, kind, code, detail, F.lit(as_of))
    failed = F.to_json(F.struct(F.col("attempts_after").alias("attempts"), "error"))
    parked = F.to_json(F.struct("attempts"))
    return (F.when(F.col("action") == RELAY_PARK, event("DEAD_LETTERED", "EMAIL_WORKER_CRASHED", parked))
            .when(status == "SENT", event("EMAIL_SENT", None, F.lit(None).cast("string")))
            .when(status == "DEAD_LETTER", event("DEAD_LETTERED", "EMAIL_SEND_FAILED", failed))
            .when(status == "PENDING", event("EMAIL_FAILED", "EMAIL_SEND_FAILED", failed)))


def run_email_relay(spark: SparkSession, sends: DataFrame, events: DataFrame, replies: DataFrame, root: str, batch_id: int = 0,
                    as_of: _dt.datetime = AS_OF, queued: DataFrame | None = None) -> DataFrame:
    """One relay pass: park exhausted messages, claim and send due ones, log what became of them.

    ``replies`` holds the provider's answers. Messages ``queued`` without any
    log row are sent for the first time. Log rows and events are committed
    together with the report: one row per unsent message with its ``action``,
    and for claimed ones ``mail_status`` and ``error``.
    """
    from landfall.functions import failures as fl
    configure(spark)
    batches.withdraw(spark, root, batch_id, "relay")
    plan = relay_plan(sends, events, as_of)
    if queued is not None:
        fresh = queued.select("form_id").distinct().join(sends.select("form_id"), "form_id", "left_anti")
        lease_end = F.lit(as_of) + F.expr(f"INTERVAL {fl.LEASE_SECONDS} SECONDS")
        plan = plan.unionByName(fresh.select("form_id", F.lit(RELAY_CLAIM).alias("action"), F.lit(0).alias("attempts"),
                                             F.lit(1).alias("attempts_after"), lease_end.alias("next_attempt_at")))
    answered = with_mail_outcomes(plan, replies)
    claimed, retried = F.col("action") == RELAY_CLAIM, F.col("mail_status") == "PENDING"
    backoff = fl.backoff_delay_ms(fl.backoff_base_ms(F.col("attempts_after")), F.col("form_id"), F.col("attempts_after"))
    batches.write_batch(answered.withColumns({"mail_status": F.when(claimed, F.col("mail_status")), "error": F.when(claimed, F.col("error"))})
                        .withColumn("next_attempt_at", F.when(retried, fl.plus_ms(F.lit(as_of), backoff))
                                    .when(F.col("mail_status").isNull(), F.col("next_attempt_at"))), root, "relay", batch_id)
    done = spark.read.parquet(batches.batch_path(root, "relay", batch_id))
    park = F.when(F.col("action") == RELAY_PARK, send_entry("FAILED", "EMAIL_WORKER_CRASHED"))
    log_sends(done, [park, *mail_entries()], sends, root, "relay", batch_id, as_of)
    batches.write_batch(events_of(done, F.array(mail_event(batch_id, as_of))), root, "events", batch_id, "relay")
    batches.commit(spark, root, batch_id, ["relay", "sends", "events"])
    return done


def email_relay(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """One notification relay pass over the outbox send log."""
    return run_email_relay(spark, tables.email_attempts(spark, source_dir), tables.form_events(spark, source_dir),
                           tables.email_replies(spark, source_dir), run_folder(spark, "email-relay"), 0, as_of)


# Consumer handoff ---------------------------------------------------------------

HANDOFF_LOG_SCHEMA = "form_id string, delivered_at timestamp, consumer string, created_at timestamp"


def handoff_event(batch_id: int, as_of: _dt.datetime) -> Column:
    return _event(_held_event_base(F.col("form_id"), batch_id, as_of), 12, F.col("form_id"), "DELIVERED_TO_BOT", None,
                  F.to_json(F.struct("consumer")), F.col("delivered_at"))


def run_handoff(spark: SparkSession, source_dir: str, root: str, batch_id: int = 0, limit: int = 10,
                consumer: str = "consumer", as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Hand the ``limit`` oldest READY forms over, each form at most once ever.

    Forms in the source handoff table or in earlier committed batches of this
    log are never selected again. The selection is appended to the handoff log
    with DELIVERED_TO_BOT events and committed before it is returned.
    """
    from landfall.plans import lifecycle as lp
    lp.check_handoff_limit(limit)
    configure(spark)
    batches.withdraw(spark, root, batch_id, "handoff_log")
    logged = (batches.read_committed(spark, root, "handoff_log", HANDOFF_LOG_SCHEMA)
              .filter(F.col("batch") < int(batch_id)).select("form_id"))
    picked = lp.bot_handoff(spark, source_dir, limit, as_of, handoff_log=logged)
    log = picked.select("form_id", F.lit(as_of).alias("delivered_at"), F.lit(consumer).alias("consumer"),
                        "created_at", "rank")
    batches.write_batch(log, root, "handoff_log", batch_id)
    written = spark.read.parquet(batches.batch_path(root, "handoff_log", batch_id))
    events = events_of(written, F.array(handoff_event(batch_id, as_of)))
    batches.write_batch(events, root, "events", batch_id, "handoff_log")
    batches.commit(spark, root, batch_id, ["handoff_log", "events"])
    return written.select("form_id", "created_at", F.col("rank").cast("int").alias("rank"))


def bot_handoff(spark: SparkSession, source_dir: str, limit: int = 10, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Hand the oldest READY forms to the consumer, logging them first."""
    return run_handoff(spark, source_dir, run_folder(spark, "handoff"), 0, limit, as_of=as_of)


# Operator retries -----------------------------------------------------------------

def run_retry_requests(spark: SparkSession, held: DataFrame, attempts: DataFrame, requests: DataFrame,
                       replies: DataFrame, root: str, batch_id: int = 0, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Apply retry requests: record the before image, and process at once when asked.

    Selected forms are reset to PENDING with zero attempts (their error code
    kept) by a RETRY row in the attempt log; one RETRY_REQUESTED event per
    (request, form) carries the before image. Forms selected by a request with
    ``process_now`` and not READY since are processed again from their held
    body; their log rows, events, target rows and notifications are written too.
    """
    from landfall.plans import lifecycle as lp
    configure(spark)
    for step in ("retry_selection", "retry_processed"):
        batches.withdraw(spark, root, batch_id, step)
    selected = lp.retry_selection(held, attempts, requests.select(
        "request_id", "requested_at", "form_ids", "session_ids", "statuses")).select(
        "request_id", "form_id", F.col("status").alias("previous_status"),
        F.col("attempts").cast("int").alias("previous_attempts"), F.col("last_error_code").alias("kept_error_code"))
    batches.write_batch(selected, root, "retry_selection", batch_id)
    chosen = spark.read.parquet(batches.batch_path(root, "retry_selection", batch_id)).join(
        requests.select("request_id", "requested_at", "process_now"), "request_id")
    before = F.to_json(F.struct(F.col("request_id").alias("requestId"),
                                F.col("previous_status").alias("previousStatus"),
                                F.col("previous_attempts").alias("previousAttempts")))
    base = F.pmod(F.xxhash64(F.lit("retry"), F.col("request_id"), F.col("form_id")), F.lit(1 << 58))
    events = events_of(chosen, F.array(_event(base, 11, F.col("form_id"), "RETRY_REQUESTED",
                                               F.col("kept_error_code"), before, F.col("requested_at"))))
    batches.write_batch(events, root, "events", batch_id, "retry_selection")
    transformed = attempts.filter(F.col("kind") == "SUCCESS").select("form_id")
    now = chosen.filter(F.col("process_now")).select("form_id").join(transformed, "form_id", "left_anti")
    # A form may be in several requests: it is reset by each and then processed once.
    log_attempts(chosen, [attempt_entry("RETRY")], attempts, root, "retry_selection", batch_id, as_of)
    batches.commit(spark, root, batch_id, ["retry_selection", "events", "attempts"])
    done = process_held(held.join(now, "form_id", "left_semi"), attempts, replies, root, "retry_processed", batch_id,
                        as_of)
    log_attempts(done, outcome_entries(F.col("status"), F.col("error_code"), as_of),
                 batches.with_committed(attempts, root, "attempts"), root, "retry_processed", batch_id, as_of)
    batches.write_batch(processing_events(done, F.lit(as_of)), root, "events", batch_id, "retry_processed")
    batches.commit(spark, root, batch_id, ["retry_processed", "target", "outbox", "attempts", "events"])
    return spark.read.parquet(batches.batch_path(root, "retry_selection", batch_id))


def retry_request_apply(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Apply every operator retry request; the forms each one resets, with their before image."""
    return run_retry_requests(spark, tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                              tables.retry_requests(spark, source_dir), tables.geocode_replies(spark, source_dir),
                              run_folder(spark, "retries"), 0, as_of)
