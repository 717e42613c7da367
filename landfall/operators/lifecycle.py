"""Form lifecycle derived from the append-only attempt log.

The log is replayed per form in ``attempt_id`` order with window functions
(one shuffle on ``form_id``; later windows reuse that partitioning). The fold
rules:

* CLAIM: PROCESSING, current claim = ts.
* SUCCESS: READY, error cleared, attempts kept; accepted even when stale.
  Once READY, later rows change nothing.
* FAILURE / RECLAIM count only while PROCESSING with ``claimed_at`` equal to
  the current claim. A counted one adds 1 to attempts and sets the error
  (RECLAIM: WORKER_CRASHED); then a permanent code gives FAILED_VALIDATION,
  attempts at the budget DEAD_LETTER, anything else PENDING.
* RETRY: PENDING with attempts 0, error kept.

Expressed as running windows: inside a claim segment (rows from one CLAIM to
the next) the first RETRY or matching failure ends PROCESSING, so a failure
counts exactly when it is that first break.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import failures as fl

PENDING = "PENDING"
PROCESSING = "PROCESSING"
READY = "READY"
FAILED_VALIDATION = "FAILED_VALIDATION"
DEAD_LETTER = "DEAD_LETTER"

CLAIM, SUCCESS, FAILURE, RECLAIM, RETRY = "CLAIM", "SUCCESS", "FAILURE", "RECLAIM", "RETRY"


def _no_error() -> Column:
    return F.struct(F.lit(None).cast("string").alias("code"))


def _running(*partition: str) -> Window:
    return (Window.partitionBy(*partition).orderBy("attempt_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


# Several windows of a task sort their rows at the same time, each in memory of its own.
ROWS_PER_TASK = 250_000


def spread(attempts: DataFrame) -> DataFrame:
    """The log dealt out by form, to more tasks the longer it is.

    Left alone, Spark merges partitions by their compressed size, which says
    little about the memory that the windows need.
    """
    least = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return attempts.repartition(max(least, attempts.count() // ROWS_PER_TASK + 1), "form_id")


def replay(attempts: DataFrame, max_attempts: int = fl.MAX_ATTEMPTS) -> DataFrame:
    """Each attempt row with the form's state after it and before it.

    Adds: counted (outcome rows), live (before or at the first SUCCESS),
    status_after/before, attempts_after/before, error_after/before,
    claim_after (current claim), next_due_after (next attempt time set by a
    counted transient failure or a RETRY; null when none yet) and
    failures_since_retry (counted failures since the last RETRY row).
    """
    kind = F.col("kind")
    aid = F.col("attempt_id")
    form = Window.partitionBy("form_id")
    run = _running("form_id")

    a = (spread(attempts)
         .withColumn("_first_success", F.min(F.when(kind == SUCCESS, aid)).over(form))
         .withColumn("live", F.col("_first_success").isNull() | (aid <= F.col("_first_success")))
         .withColumn("_seg", F.sum((kind == CLAIM).cast("int")).over(run))
         .withColumn("_seg_claim", F.last(F.when(kind == CLAIM, F.col("ts")), ignorenulls=True).over(run))
         .withColumn("_retry_seg", F.sum((kind == RETRY).cast("int")).over(run)))
    breaks = (kind == RETRY) | (kind.isin(FAILURE, RECLAIM) & (F.col("_seg") > 0)
                                & (F.col("claimed_at") == F.col("_seg_claim")))
    a = a.withColumn("_first_break", F.min(F.when(breaks, aid)).over(Window.partitionBy("form_id", "_seg")))
    counted_fail = (kind.isin(FAILURE, RECLAIM) & F.col("live") & (F.col("_seg") > 0)
                    & (aid == F.col("_first_break")))
    a = (a.withColumn("counted", F.when(kind == SUCCESS, F.lit(True))
                      .when(kind.isin(FAILURE, RECLAIM), F.coalesce(counted_fail, F.lit(False))))
         .withColumn("_cf", F.coalesce(counted_fail, F.lit(False)).cast("int"))
         .withColumn("_live_retry_seg", F.sum((F.col("live") & (kind == RETRY)).cast("int")).over(run)))
    a = (a.withColumn("attempts_after", F.sum("_cf").over(_running("form_id", "_live_retry_seg")).cast("int"))
         .withColumn("failures_since_retry", F.sum("_cf").over(_running("form_id", "_retry_seg")).cast("int")))
    code = F.when(kind == RECLAIM, F.lit(fl.WORKER_CRASHED)).otherwise(F.col("error_code"))
    is_first_success = aid == F.col("_first_success")
    outcome_status = (F.when(~fl.retryable(code), F.lit(FAILED_VALIDATION))
                      .when(F.col("attempts_after") >= max_attempts, F.lit(DEAD_LETTER))
                      .otherwise(F.lit(PENDING)))
    status_set = (F.when(is_first_success, F.lit(READY))
                  .when(F.col("live") & (kind == CLAIM), F.lit(PROCESSING))
                  .when(F.col("_cf") == 1, outcome_status)
                  .when(F.col("live") & (kind == RETRY), F.lit(PENDING)))
    err_set = (F.when(is_first_success, _no_error())
               .when(F.col("_cf") == 1, F.struct(code.alias("code"))))
    delay = fl.backoff_delay_ms(fl.backoff_base_ms(F.col("attempts_after")), F.col("attempt_id"))
    due_set = (F.when((F.col("_cf") == 1) & (kind == FAILURE) & fl.retryable(code), fl.plus_ms(F.col("ts"), delay))
               .when(F.col("live") & (kind == RETRY), F.col("ts")))
    by_form = Window.partitionBy("form_id").orderBy("attempt_id")
    a = (a.withColumn("status_after", F.coalesce(F.last(status_set, ignorenulls=True).over(run), F.lit(PENDING)))
         .withColumn("error_after", F.last(err_set, ignorenulls=True).over(run)["code"])
         .withColumn("claim_after", F.last(F.when(F.col("live") & (kind == CLAIM), F.col("ts")),
                                           ignorenulls=True).over(run))
         .withColumn("next_due_after", F.last(due_set, ignorenulls=True).over(run)))
    a = (a.withColumn("status_before", F.coalesce(F.lag("status_after").over(by_form), F.lit(PENDING)))
         .withColumn("attempts_before", F.coalesce(F.lag("attempts_after").over(by_form), F.lit(0)).cast("int"))
         .withColumn("error_before", F.lag("error_after").over(by_form)))
    return a.drop("_first_success", "_seg", "_seg_claim", "_retry_seg", "_first_break", "_cf", "_live_retry_seg")


def up_to(attempts: DataFrame, as_of: _dt.datetime | None) -> DataFrame:
    return attempts if as_of is None else attempts.filter(F.col("ts") <= F.lit(as_of))


def final_states(replayed: DataFrame) -> DataFrame:
    """Last state per form with attempts (partial aggregation, no window)."""
    last = F.max_by(F.struct("status_after", "attempts_after", "error_after", "claim_after",
                             "next_due_after"), F.col("attempt_id"))
    return (replayed.groupBy("form_id").agg(last.alias("s"))
            .select("form_id", F.col("s.status_after").alias("status"),
                    F.col("s.attempts_after").alias("attempts"),
                    F.col("s.error_after").alias("last_error_code"),
                    F.col("s.claim_after").alias("current_claim"),
                    F.col("s.next_due_after").alias("next_due")))


def fold(held: DataFrame, attempts: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """State of every held form (also those without attempts) as of a time."""
    states = final_states(replay(up_to(attempts, as_of)))
    return (held.select("form_id", "session_id", "received_at", "application_reference")
            .join(states, "form_id", "left")
            .withColumn("status", F.coalesce(F.col("status"), F.lit(PENDING)))
            .withColumn("attempts", F.coalesce(F.col("attempts"), F.lit(0)).cast("int"))
            .withColumn("next_attempt_at", F.coalesce(F.col("next_due"), F.col("received_at"))))


def stale_outcome_fence(attempts: DataFrame) -> DataFrame:
    return (replay(attempts).filter(F.col("kind").isin(SUCCESS, FAILURE, RECLAIM))
            .select("attempt_id", "form_id", "kind", "counted"))


def transitions(attempts: DataFrame) -> DataFrame:
    return replay(attempts).select("attempt_id", "form_id", "status_before", "attempts_before",
                                   "status_after", "attempts_after")


def is_stale(as_of: _dt.datetime, lease_seconds: int = fl.LEASE_SECONDS) -> Column:
    """Whether a form's claim has been held past the lease."""
    return (F.col("status") == PROCESSING) & (F.col("current_claim") <= F.lit(as_of - _dt.timedelta(seconds=lease_seconds)))


def after_reclaim(max_attempts: int = fl.MAX_ATTEMPTS) -> dict[str, Column]:
    """``attempts`` and ``new_status`` of a form whose claim is taken back."""
    after = F.col("attempts") + 1
    return {"attempts": after.cast("int"),
            "new_status": F.when(after >= max_attempts, F.lit(DEAD_LETTER)).otherwise(F.lit(PENDING))}


def stale_lease_reclaim(folded: DataFrame, as_of: _dt.datetime,
                        lease_seconds: int = fl.LEASE_SECONDS,
                        max_attempts: int = fl.MAX_ATTEMPTS) -> DataFrame:
    after = after_reclaim(max_attempts)
    return (folded.filter(is_stale(as_of, lease_seconds))
            .select("form_id", F.col("current_claim").alias("claimed_at"), after["attempts"].alias("attempts_after"),
                    after["new_status"].alias("new_status"), F.lit(fl.WORKER_CRASHED).alias("error_code")))


def backoff_rows(attempts: DataFrame) -> DataFrame:
    """Retry delay of every FAILURE row with a retryable code."""
    r = replay(attempts).filter((F.col("kind") == FAILURE) & fl.retryable(F.col("error_code")))
    base = fl.backoff_base_ms(F.col("failures_since_retry"))
    delay = fl.backoff_delay_ms(base, F.col("attempt_id"))
    return r.select("attempt_id", base.alias("base_ms"), delay.alias("delay_ms"),
                    fl.plus_ms(F.col("ts"), delay).alias("next_attempt_at"))


def first_success_times(attempts: DataFrame) -> DataFrame:
    return (attempts.filter(F.col("kind") == SUCCESS).groupBy("form_id")
            .agg(F.min("ts").alias("created_at")))


def retry_outcomes(attempts: DataFrame) -> DataFrame:
    """Each RETRY row with the code it kept and what followed before the next RETRY."""
    r = replay(attempts)
    after = Window.partitionBy("form_id").orderBy("attempt_id").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.first(F.when((F.col("kind") == RETRY)
                         | (F.col("kind").isin(SUCCESS, FAILURE) & F.coalesce(F.col("counted"), F.lit(False))),
                         F.col("kind")), ignorenulls=True).over(after)
    return (r.withColumn("_next", nxt).filter(F.col("kind") == RETRY)
            .select("attempt_id", "form_id", F.col("error_before").alias("error_code"),
                    (F.col("_next") == SUCCESS).alias("then_ready"),
                    (F.col("_next") == FAILURE).alias("then_failed")))


def status_intervals(held: DataFrame, attempts: DataFrame) -> DataFrame:
    """Piecewise-constant state of each form over time.

    One row per interval ``(start, end]`` (``start`` exclusive, ``end``
    inclusive, null = open): the state after folding every attempt with
    ``ts`` strictly before a time inside it. The first interval starts at
    null (PENDING, 0 attempts).
    """
    r = replay(attempts)
    by_form = Window.partitionBy("form_id").orderBy("attempt_id")
    steps = r.select("form_id", "attempt_id", F.col("ts").alias("start"),
                     F.lead("ts").over(by_form).alias("end"),
                     F.col("status_after").alias("status"), F.col("attempts_after").alias("attempts"),
                     F.col("error_after").alias("last_error_code"))
    firsts = r.groupBy("form_id").agg(F.min_by("ts", "attempt_id").alias("end"))
    initial = (held.select("form_id").join(firsts, "form_id", "left")
               .select("form_id", F.lit(None).cast("long").alias("attempt_id"),
                       F.lit(None).cast("timestamp").alias("start"), "end",
                       F.lit(PENDING).alias("status"), F.lit(0).alias("attempts"),
                       F.lit(None).cast("string").alias("last_error_code")))
    return initial.unionByName(steps)


def in_interval(t: Column) -> Column:
    return ((F.col("start").isNull() | (F.col("start") < t))
            & (F.col("end").isNull() | (t <= F.col("end"))))
