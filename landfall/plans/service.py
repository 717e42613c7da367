"""The service as a whole on one set of tables, and what brings parked work back.

Every step reads a source table together with all that committed steps have
added to it, so no form is processed, notified or handed over twice, in
whatever order the steps run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import failures as fl
from landfall.operators import audit as au
from landfall.operators import email as em
from landfall.operators import forms as fo
from landfall.operators import intake as op
from landfall.operators import lifecycle as lc
from landfall.plans import jobs, lifecycle, worker
from landfall.session import AS_OF, configure, run_folder
from landfall.sources import batches, tables

SOURCES = {"held": tables.held_forms, "attempts": tables.form_attempts, "events": tables.form_events,
           "sends": tables.email_attempts, "handoffs": tables.bot_handoffs}
FORM_KINDS = {lc.DEAD_LETTER: "FORM_DEAD_LETTER", lc.FAILED_VALIDATION: "FORM_FAILED_VALIDATION"}
EMAIL_KIND = "EMAIL_DEAD_LETTER"


def as_it_stands(spark: SparkSession, source_dir: str, root: str, table: str) -> DataFrame:
    """A source table with what committed steps under ``root`` have added."""
    return batches.with_committed(SOURCES[table](spark, source_dir), root, table)


def run_handover(held: DataFrame, attempts: DataFrame, handoffs: DataFrame, root: str, batch_id: int = 0,
                 as_of: _dt.datetime = AS_OF, consumer: str = "consumer") -> DataFrame:
    """Hand every READY form over that never was; the log rows and events are committed together."""
    spark = held.sparkSession
    batches.withdraw(spark, root, batch_id, "handoffs")
    ready = lc.fold(held, attempts, as_of).filter(F.col("status") == lc.READY).select("form_id")
    last = handoffs.agg(F.coalesce(F.max("handoff_id"), F.lit(0))).first()[0]
    batches.write_batch(ready.join(handoffs.select("form_id"), "form_id", "left_anti").select(
        (F.lit(last + 1) + F.monotonically_increasing_id()).alias("handoff_id"), "form_id", F.lit(as_of).alias("delivered_at"),
        F.lit(consumer).alias("consumer")), root, "handoffs", batch_id)
    handed = spark.read.parquet(batches.batch_path(root, "handoffs", batch_id))
    batches.write_batch(jobs.events_of(handed, F.array(jobs.handoff_event(batch_id, as_of))), root, "events", batch_id, "handoffs")
    batches.commit(spark, root, batch_id, ["handoffs", "events"])
    return handed


def run_service(spark: SparkSession, source_dir: str, root: str, batch_id: int = 0, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Take new deliveries in, process new and waiting forms, hand READY ones over and send the notifications.

    One row per form: ``form`` (a held form's id, or the delivery that created
    it in this run), its state at the end, ``email_status`` and whether it was
    ``handed_over`` now. Deliveries taken in by an earlier run of this root are
    left out, so a second run at the same time changes nothing. Tables that earlier
    runs left in many small folders are merged first.
    """
    configure(spark)
    batches.merge_small(spark, root, batch_id)
    now = lambda table: as_it_stands(spark, source_dir, root, table)
    replies = tables.geocode_replies(spark, source_dir)
    taken = batches.read_committed(spark, root, "outcomes", "delivery_id long").filter(F.col("batch") < batch_id)
    deliveries = tables.deliveries(spark, source_dir).join(taken.select("delivery_id"), "delivery_id", "left_anti")
    jobs.run_end_to_end(spark, deliveries, tables.held_forms(spark, source_dir), replies, root, batch_id, as_of,
                        tables.form_attempts(spark, source_dir))
    worker.run_worker_pass(spark, now("held"), now("attempts"), replies, root, batch_id, as_of)
    handed = run_handover(now("held"), now("attempts"), now("handoffs"), root, batch_id, as_of)
    jobs.run_email_relay(spark, now("sends"), now("events"), tables.email_replies(spark, source_dir), root, batch_id, as_of,
                         batches.read_committed(spark, root, "outbox", "form_id string"))

    created = (spark.read.parquet(batches.batch_path(root, "_decided", batch_id)).filter(F.col("outcome") == op.CREATED)
               .select("form_id", F.col("delivery_id").cast("string").alias("delivery")))
    mails = em.email_states(now("sends"), as_of).select("form_id", F.col("status").alias("email_status"))
    return (lc.fold(now("held"), now("attempts"), as_of).select("form_id", "status", "attempts", "last_error_code")
            .join(created, "form_id", "left").join(mails, "form_id", "left")
            .join(handed.select("form_id", F.lit(True).alias("handed")), "form_id", "left")
            .select(F.coalesce("delivery", "form_id").alias("form"), "status", "attempts", F.col("last_error_code").alias("error_code"),
                    "email_status", F.coalesce("handed", F.lit(False)).alias("handed_over")))


def service_run(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The whole service once over all tables."""
    return run_service(spark, source_dir, run_folder(spark, "service"), 0, as_of)


# Parked work ------------------------------------------------------------------

def parked_work(held: DataFrame, attempts: DataFrame, sends: DataFrame, as_of: _dt.datetime, most: int | None = None,
                failed_validation: bool = True) -> DataFrame:
    """``kind, form_id`` of parked forms and dead messages, with their state as ``previous_*``.

    ``most`` bounds the forms of each kind, earliest received first.
    """
    forms = lc.fold(held, attempts, as_of).select(
        "form_id", F.col("status").alias("previous_status"), F.col("attempts").alias("previous_attempts"),
        F.col("last_error_code").alias("previous_error_code"), "received_at")
    messages = em.email_states(sends, as_of).filter(F.col("status") == em.DEAD_LETTER).select(
        F.lit(EMAIL_KIND).alias("kind"), "form_id", F.col("status").alias("previous_status"),
        F.col("attempts").cast("int").alias("previous_attempts"), F.lit(None).cast("string").alias("previous_error_code"))
    for status, kind in FORM_KINDS.items():
        if status == lc.FAILED_VALIDATION and not failed_validation:
            continue
        chosen = forms.filter(F.col("previous_status") == status)
        if most is not None:
            chosen = chosen.orderBy("received_at", "form_id").limit(most)
        messages = messages.unionByName(chosen.select(F.lit(kind).alias("kind"), *messages.columns[1:]))
    return messages


def run_requeue(parked: DataFrame, attempts: DataFrame, sends: DataFrame, root: str, batch_id: int = 0,
                as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Give parked work a fresh start: PENDING with no attempts, by RETRY and REVIVE log rows and events."""
    spark = parked.sparkSession
    configure(spark)
    batches.withdraw(spark, root, batch_id, "requeued")
    batches.write_batch(parked, root, "requeued", batch_id)
    requeued = spark.read.parquet(batches.batch_path(root, "requeued", batch_id))
    message = F.col("kind") == EMAIL_KIND
    jobs.log_attempts(requeued.filter(~message), [jobs.attempt_entry(lc.RETRY)], attempts, root, "requeued", batch_id, as_of)
    jobs.log_sends(requeued.filter(message), [jobs.send_entry("REVIVE")], sends, root, "requeued", batch_id, as_of)
    batches.write_batch(jobs.events_of(requeued.filter(~message), F.array(jobs.requeue_event(batch_id, as_of))), root, "events", batch_id, "requeued")
    batches.commit(spark, root, batch_id, ["requeued", "attempts", "sends", "events"])
    return requeued


def sweep_parked(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF, failed_validation: bool = True,
                 most: int = lifecycle.SWEEP_LIMIT) -> DataFrame:
    """The daily sweep: requeue parked forms, at most ``most`` of each kind, and all dead messages."""
    held, attempts, sends = (SOURCES[t](spark, source_dir) for t in ("held", "attempts", "sends"))
    parked = parked_work(held, attempts, sends, as_of, most, failed_validation)
    return run_requeue(parked, attempts, sends, run_folder(spark, "sweep"), 0, as_of).select("kind", "form_id")


def sweep_report(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """How much of each kind the daily sweep requeues."""
    return sweep_parked(spark, source_dir, as_of).groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


def run_recovery(spark: SparkSession, held: DataFrame, attempts: DataFrame, sends: DataFrame, geocodes: DataFrame, answers: DataFrame,
                 root: str, batch_id: int = 0, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Requeue everything parked and handle it at once: forms from their stored bodies, messages by sending them.

    One row per item with its state afterwards. Notifications of forms that
    become READY wait for the next relay pass.
    """
    requeued = run_requeue(parked_work(held, attempts, sends, as_of), attempts, sends, root, batch_id, as_of)
    batches.withdraw(spark, root, batch_id, "recovered")
    message = F.col("kind") == EMAIL_KIND
    forms = requeued.filter(~message)
    done = jobs.process_held(held.join(forms, "form_id", "left_semi"), attempts, geocodes, root, "recovered", batch_id, as_of)
    jobs.log_attempts(done, jobs.outcome_entries(F.col("status"), F.col("error_code"), as_of),
                      batches.with_committed(attempts, root, "attempts"), root, "recovered", batch_id, as_of)
    claimed = requeued.filter(message).withColumns({"action": F.lit(jobs.RELAY_CLAIM), "attempts": F.lit(0), "attempts_after": F.lit(1)})
    batches.write_batch(jobs.with_mail_outcomes(claimed, answers), root, "resent", batch_id)
    resent = spark.read.parquet(batches.batch_path(root, "resent", batch_id))
    jobs.log_sends(resent, jobs.mail_entries(), batches.with_committed(sends, root, "sends"), root, "recovered", batch_id, as_of)
    events = jobs.processing_events(done, F.lit(as_of)).unionByName(jobs.events_of(resent, F.array(jobs.mail_event(batch_id, as_of))))
    batches.write_batch(events, root, "events", batch_id, "recovered")
    batches.commit(spark, root, batch_id, ["recovered", "resent", "target", "outbox", "attempts", "sends", "events"])
    used = F.when(F.col("status") == fo.READY, 0).otherwise(1)
    return (forms.join(done.select("form_id", "status", "error_code"), "form_id")
            .select("kind", "form_id", "previous_error_code", "status", used.alias("attempts"), "error_code")
            .unionByName(resent.select("kind", "form_id", "previous_error_code", F.col("mail_status").alias("status"), F.lit(1).alias("attempts"),
                                       F.when(F.col("mail_status") != em.SENT, "EMAIL_SEND_FAILED").alias("error_code"))))


def recover_parked_work(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """After an outage or a fix: what became of everything that was parked."""
    return run_recovery(spark, *(SOURCES[t](spark, source_dir) for t in ("held", "attempts", "sends")), tables.geocode_replies(spark, source_dir),
                        tables.email_replies(spark, source_dir), run_folder(spark, "recovery"), 0, as_of)


def run_reclaim(held: DataFrame, attempts: DataFrame, root: str, batch_id: int = 0, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Take back claims held past their lease, with RECLAIM log rows and events."""
    spark = held.sparkSession
    configure(spark)
    batches.withdraw(spark, root, batch_id, "reclaimed")
    batches.write_batch(lc.stale_lease_reclaim(lc.fold(held, attempts, as_of), as_of), root, "reclaimed", batch_id)
    taken = spark.read.parquet(batches.batch_path(root, "reclaimed", batch_id))
    jobs.log_attempts(taken, [jobs.attempt_entry(lc.RECLAIM, fl.WORKER_CRASHED, F.col("claimed_at"))], attempts, root, "reclaimed", batch_id, as_of)
    states = taken.select("form_id", F.lit(True).alias("reclaimed"), F.col("claimed_at").alias("stale_claim"), F.col("new_status").alias("status"),
                          F.col("attempts_after").alias("attempts"), "error_code")
    batches.write_batch(jobs.lease_events(states, batch_id, as_of), root, "events", batch_id, "reclaimed")
    batches.commit(spark, root, batch_id, ["reclaimed", "attempts", "events"])
    return taken


def stale_lease_reclaim(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Forms taken back from workers that held them past the lease."""
    return run_reclaim(tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir), run_folder(spark, "reclaim"), 0, as_of)


# Rewritten and split tables -----------------------------------------------------

def event_type_remap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the audit history with the retired event type replaced as a new snapshot, and read it back."""
    root = run_folder(spark, "event-history")
    batches.replace(au.remap_retired(tables.form_events(spark, source_dir)).select(*tables.COLUMNS["form_events"]), root, "history", 0)
    return batches.read_committed(spark, root, "history").select(*tables.COLUMNS["form_events"])


def validate_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every accepted body; valid and invalid forms go to folders of their own, the latter with all issues."""
    configure(spark)
    root = run_folder(spark, "validation")
    checked = fo.checked_forms(op.accepted(tables.deliveries(spark, source_dir)))
    batches.write_batch(checked, root, "checked", 0, partition_by=["valid"])
    batches.commit(spark, root, 0, ["checked"])
    return batches.read_committed(spark, root, "checked", batches.schema_of(checked)).select("delivery_id", "is_valid", "issue_count", "failed_fields")
