"""The worker's pass over held forms that wait for processing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import failures as fl
from landfall.operators import lifecycle as lc
from landfall.plans import jobs
from landfall.session import AS_OF, configure, run_folder
from landfall.sources import batches, tables


def plan_pass(folded: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Forms to take back or to claim, from one replay of the log.

    ``start`` is the status and ``used`` the attempts that a form goes into the
    pass with; ``stale_claim`` is the claim taken back, if any.
    """
    stale, after = lc.is_stale(as_of), lc.after_reclaim()
    due = (F.col("status") == lc.PENDING) & (F.col("next_attempt_at") <= F.lit(as_of))
    return folded.filter(stale | due).select(
        "form_id", (F.col("status") == lc.PROCESSING).alias("reclaimed"),
        F.when(stale, after["new_status"]).otherwise(F.col("status")).alias("start"),
        F.when(stale, after["attempts"]).otherwise(F.col("attempts")).alias("used"),
        F.when(stale, F.col("current_claim")).alias("stale_claim"))


def run_worker_pass(spark: SparkSession, held: DataFrame, attempts: DataFrame, replies: DataFrame, root: str,
                    batch_id: int = 0, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Take back stale claims, claim every due form and process it once.

    Writes the forms' new states, attempt-log rows, events, target rows and
    notifications, then commits them together. One row per form taken back or
    claimed: form_id, reclaimed, status, attempts, error_code. With its log
    rows added to ``attempts``, a second pass at the same time finds nothing.
    """
    configure(spark)
    batches.withdraw(spark, root, batch_id, "worker_pass")
    batches.write_batch(plan_pass(lc.fold(held, attempts, as_of), as_of), root, "worker_plan", batch_id)
    plan = spark.read.parquet(batches.batch_path(root, "worker_plan", batch_id))

    claimed = plan.filter(F.col("start") == lc.PENDING)
    done = jobs.process_held(held.join(claimed, "form_id", "left_semi"), attempts, replies, root, "worker_pass",
                             batch_id, as_of)
    outcome, code = F.col("outcome"), F.col("error_code")
    used = F.col("used") + F.coalesce(outcome != lc.READY, F.lit(False)).cast("int")
    states = (plan.join(done.select("form_id", F.col("status").alias("outcome"), "error_code"), "form_id", "left")
              .withColumn("attempts", used.cast("int"))
              .withColumn("error_code", F.when(outcome.isNull(), fl.WORKER_CRASHED).otherwise(code))
              .withColumn("status", F.when(outcome.isNull() | ((outcome == lc.PENDING)
                                                               & (F.col("attempts") >= fl.MAX_ATTEMPTS)), lc.DEAD_LETTER)
                          .otherwise(outcome)))
    batches.write_batch(states, root, "worker_states", batch_id)
    states = spark.read.parquet(batches.batch_path(root, "worker_states", batch_id))

    reclaim = F.when(F.col("reclaimed"), jobs.attempt_entry(lc.RECLAIM, fl.WORKER_CRASHED, F.col("stale_claim")))
    jobs.log_attempts(states, [reclaim, *jobs.outcome_entries(outcome, code, as_of)], attempts, root,
                      "worker_pass", batch_id, as_of)
    batches.write_batch(jobs.worker_events(states, done, batch_id, as_of), root, "events", batch_id, "worker_pass")
    batches.commit(spark, root, batch_id, ["worker_pass", "target", "outbox", "attempts", "events"])
    return states.select("form_id", "reclaimed", "status", "attempts", "error_code")


def worker_pass(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """One worker pass over all held forms."""
    return run_worker_pass(spark, tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                           tables.geocode_replies(spark, source_dir), run_folder(spark, "worker-pass"), 0, as_of)
