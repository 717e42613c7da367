"""Lifecycle reports: fold of the attempt log, fences, reclaims, due work,
operator retries, the daily sweep, handoff selection and the email relay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators import email as em
from landfall.operators import forms as fo
from landfall.operators import lifecycle as lc
from landfall.operators.ranking import global_rank, top_k_per_group
from landfall.session import AS_OF, configure
from landfall.sources import tables

RETRY_SELECTION_LIMIT = 1000
SWEEP_LIMIT = 1000
HANDOFF_DEFAULT, HANDOFF_MAX = 10, 100
FORM_LIST_DEFAULT, FORM_LIST_MAX = 50, 200


def _fold(spark, source_dir, as_of=AS_OF) -> DataFrame:
    configure(spark)
    return lc.fold(tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir), as_of)


def lifecycle_fold(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Current state of every held form from its attempt log."""
    return _fold(spark, source_dir, as_of).select("form_id", "status", "attempts", "last_error_code")


def stale_outcome_fence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which logged outcomes count: failures only on the current claim, successes always."""
    return lc.stale_outcome_fence(tables.form_attempts(spark, source_dir))


def lifecycle_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and attempts before and after every attempt-log row."""
    return lc.transitions(tables.form_attempts(spark, source_dir))


def backoff_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retry delay of each transient failure, with repeatable jitter."""
    return lc.backoff_rows(tables.form_attempts(spark, source_dir))


def due_forms(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """PENDING forms due by ``as_of``, ranked earliest due first."""
    due = (_fold(spark, source_dir, as_of)
           .filter((F.col("status") == lc.PENDING) & (F.col("next_attempt_at") <= F.lit(as_of)))
           .select("form_id", "attempts", "next_attempt_at"))
    return global_rank(due, [F.col("next_attempt_at"), F.col("form_id")], F.unix_micros("next_attempt_at"))


def form_list(spark: SparkSession, source_dir: str, status: str | None = lc.DEAD_LETTER,
              limit: int = FORM_LIST_DEFAULT, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Forms of one status (or all), newest first, at most ``limit`` (1..200)."""
    if not 1 <= limit <= FORM_LIST_MAX:
        raise ValueError(f"limit must be between 1 and {FORM_LIST_MAX}")
    f = _fold(spark, source_dir, as_of)
    if status is not None:
        f = f.filter(F.col("status") == status)
    return (f.orderBy(F.col("received_at").desc(), F.col("form_id").desc()).limit(limit)
            .select("form_id", "session_id", "received_at", "attempts", "last_error_code"))


def notification_render(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notification subject and body of held forms that reached READY."""
    held = tables.held_forms(spark, source_dir)
    ready = tables.form_attempts(spark, source_dir).filter(F.col("kind") == lc.SUCCESS).select("form_id")
    subject, body = fo.notification(F.col("application_reference"), F.col("session_id"),
                                    F.col("form_id"), F.col("received_at"))
    return held.join(ready, "form_id", "left_semi").select("form_id", subject.alias("subject"), body.alias("body"))


def _requested(spark, source_dir) -> DataFrame:
    return tables.retry_requests(spark, source_dir).select("request_id", "requested_at", "form_ids",
                                                           "session_ids", "statuses")


def retry_selection(held: DataFrame, attempts: DataFrame, requests: DataFrame,
                    limit: int = RETRY_SELECTION_LIMIT) -> DataFrame:
    """Forms each retry request selects, with the state they had at the request.

    A request matches the forms in all of its non-null lists (an empty list
    matches nothing); READY forms are never selected; at most ``limit`` per
    request, earliest (received_at, form_id) first. The state at a request is
    the fold of attempts strictly before it, read from each form's
    piecewise-constant state intervals.
    """
    intervals = lc.status_intervals(held, attempts)
    forms = held.select("form_id", "session_id", "received_at")
    listed_by_id = (requests.filter(F.col("form_ids").isNotNull())
                    .select("request_id", "requested_at", "statuses", "session_ids",
                            F.explode("form_ids").alias("form_id"))
                    .join(forms, "form_id")
                    .filter(F.col("session_ids").isNull() | F.array_contains("session_ids", F.col("session_id"))))
    listed_by_session = (requests.filter(F.col("form_ids").isNull() & F.col("session_ids").isNotNull())
                         .select("request_id", "requested_at", "statuses", F.lit(None).cast("array<string>").alias("session_ids"),
                                 F.explode("session_ids").alias("session_id"))
                         .join(forms, "session_id"))
    listed = (listed_by_id.unionByName(listed_by_session)
              .dropDuplicates(["request_id", "form_id"])
              .join(intervals, "form_id")
              .filter(lc.in_interval(F.col("requested_at"))))
    broad = _broad_selection(requests.filter(F.col("form_ids").isNull() & F.col("session_ids").isNull()),
                             intervals, forms, limit)
    cols = ["request_id", "form_id", "received_at", "statuses", "status", "attempts", "last_error_code"]
    picked = (listed.select(*cols).unionByName(broad.select(*cols))
              .filter((F.col("status") != lc.READY)
                      & (F.col("statuses").isNull() | F.array_contains("statuses", F.col("status")))))
    return top_k_per_group(picked, ["request_id"], [F.col("received_at"), F.col("form_id")], limit,
                           salt_key=F.col("form_id"))


# Time is cut into spans of 4 ** level leaves of 2 ** 20 microseconds each (about a second), the longest about 194 days.
LEAF_BITS, SPAN_LEVELS = 20, 13
_PARTLY = 63  # in place of a level: the state changes somewhere inside this leaf


def _spans_within(first: Column, last: Column) -> Column:
    """The fewest spans that make up the leaves ``first`` to ``last``, as numbers ``place * 64 + level``."""
    inside = lambda level: (F.shiftright(first + F.lit((1 << 2 * level) - 1), 2 * level), F.shiftright(last + 1, 2 * level) - 1)
    none = F.array().cast("array<bigint>")
    listed = lambda level, a, b: F.when(a <= b, F.sequence(a * 64 + level, b * 64 + level, F.lit(64).cast("long"))).otherwise(none)
    spans = []
    for level in range(SPAN_LEVELS):
        a, b = inside(level)
        if level == SPAN_LEVELS - 1:
            spans.append(listed(level, a, b))
            continue
        longer_a, longer_b = inside(level + 1)
        covered = longer_a <= longer_b
        spans += [listed(level, a, F.when(covered, longer_a * 4 - 1).otherwise(b)),
                  F.when(covered, listed(level, (longer_b + 1) * 4, b)).otherwise(none)]
    return F.flatten(F.array(*spans))


def _broad_selection(broad: DataFrame, intervals: DataFrame, forms: DataFrame, limit: int) -> DataFrame:
    """Forms that are not READY at each request that names no ids: at least the ``limit`` earliest of every status.

    The time for which a form keeps its state is made up of spans. All forms of
    a span have their state throughout it, so only the ``limit`` earliest of a
    status can be selected by any request in it, and a request meets no more
    than those of the few spans around it, however many forms there are.
    """
    leaf = lambda t: F.shiftright(F.unix_micros(t), LEAF_BITS)
    at = leaf(F.col("requested_at"))
    places = F.array(*[F.shiftright(at, 2 * level) * 64 + level for level in range(SPAN_LEVELS)], at * 64 + _PARTLY)
    reqs = broad.select("request_id", "requested_at", "statuses", F.explode(places).alias("span"))
    bounds = broad.agg(F.min(at).alias("lo"), F.max(at).alias("hi")).first()
    lo, hi = (F.lit(bounds[k] or 0).cast("long") for k in ("lo", "hi"))
    start, end = leaf(F.col("start")), leaf(F.col("end"))
    partly = lambda place: F.when(place.isNotNull(), place * 64 + _PARTLY)
    spans = F.concat(_spans_within(F.col("_first"), F.col("_last")),
                     F.array_distinct(F.array_compact(F.array(partly(start), partly(end)))))
    states = (intervals.filter(F.col("status") != lc.READY)
              .withColumns({"_first": F.greatest(F.coalesce(start + 1, lo), lo), "_last": F.least(F.coalesce(end - 1, hi), hi)})
              .withColumn("span", F.explode(spans)).drop("_first", "_last")
              .join(F.broadcast(reqs.select("span").distinct()), "span", "left_semi").join(forms, "form_id")
              # What holds for a part of a leaf only is no rival to anything.
              .withColumn("_alone", F.when(F.col("span") % 64 == _PARTLY, F.struct("form_id", "attempt_id"))))
    earliest = top_k_per_group(states, ["span", "status", "_alone"], [F.col("received_at"), F.col("form_id")], limit,
                               salt_key=F.col("form_id"))
    return earliest.join(reqs, "span").filter(lc.in_interval(F.col("requested_at")))


def retry_request_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms each operator retry request resets, with their before image."""
    configure(spark)
    sel = retry_selection(tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                          _requested(spark, source_dir))
    return sel.select("request_id", "form_id", F.col("status").alias("previous_status"),
                      F.col("attempts").cast("int").alias("previous_attempts"),
                      F.col("last_error_code").alias("kept_error_code"))


def handoff_candidates(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF,
                       handoff_log: DataFrame | None = None) -> DataFrame:
    """READY forms never handed over, with the time they became READY."""
    f = _fold(spark, source_dir, as_of).filter(F.col("status") == lc.READY)
    attempts = lc.up_to(tables.form_attempts(spark, source_dir), as_of)
    handed = tables.bot_handoffs(spark, source_dir).select("form_id")
    if handoff_log is not None:
        handed = handed.unionByName(handoff_log.select("form_id"))
    return (f.select("form_id").join(lc.first_success_times(attempts), "form_id")
            .join(handed, "form_id", "left_anti"))


def check_handoff_limit(limit: int) -> int:
    if not isinstance(limit, int) or not 1 <= limit <= HANDOFF_MAX:
        raise ValueError(f"handoff limit must be an integer from 1 to {HANDOFF_MAX}")
    return limit


def bot_handoff(spark: SparkSession, source_dir: str, limit: int = HANDOFF_DEFAULT,
                as_of: _dt.datetime = AS_OF, handoff_log: DataFrame | None = None) -> DataFrame:
    """The ``limit`` oldest READY forms not yet handed over, ranked."""
    check_handoff_limit(limit)
    top = (handoff_candidates(spark, source_dir, as_of, handoff_log)
           .orderBy("created_at", "form_id").limit(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy("created_at", "form_id")).cast("int"))


def _email_states(spark, source_dir, as_of=AS_OF) -> DataFrame:
    configure(spark)
    return em.email_states(tables.email_attempts(spark, source_dir), as_of)


def email_lifecycle(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Status, attempts, last error and send time of each outbox message."""
    return _email_states(spark, source_dir, as_of).select("form_id", "status", "attempts", "last_error", "sent_at")


def due_emails(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Messages due for a send attempt."""
    return em.due_emails(_email_states(spark, source_dir, as_of), as_of)


def park_exhausted_emails(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Messages whose claims used up the budget with no outcome, past the lease."""
    return em.park_exhausted(_email_states(spark, source_dir, as_of), as_of)


def revive_dead_emails(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every dead-lettered message, requeued with a fresh budget."""
    return em.revive_dead(_email_states(spark, source_dir, as_of))


def email_send_report(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per UTC day of first claim: sent, ever failed, dead-lettered and pending messages."""
    return em.send_report(_email_states(spark, source_dir, as_of))


def lifecycle_funnel(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """How many held forms reached each stage."""
    f = _fold(spark, source_dir, as_of).select("form_id", "status")
    claimed = (lc.up_to(tables.form_attempts(spark, source_dir), as_of).filter(F.col("kind") == lc.CLAIM)
               .select("form_id").distinct().withColumn("_claimed", F.lit(True)))
    notified = (_email_states(spark, source_dir, as_of).filter(F.col("status") == em.SENT)
                .select("form_id").withColumn("_notified", F.lit(True)))
    handed = (tables.bot_handoffs(spark, source_dir).select("form_id").distinct()
              .withColumn("_handed", F.lit(True)))
    j = f.join(claimed, "form_id", "left").join(notified, "form_id", "left").join(handed, "form_id", "left")
    s = F.col("status")
    row = j.agg(F.count(F.lit(1)).alias("held"),
                F.count_if(F.col("_claimed").isNotNull()).alias("claimed"),
                F.count_if(s == lc.READY).alias("ready"),
                F.count_if(F.col("_notified").isNotNull()).alias("notified"),
                F.count_if(F.col("_handed").isNotNull()).alias("handed_over"),
                F.count_if(s == lc.DEAD_LETTER).alias("dead_letter"),
                F.count_if(s == lc.FAILED_VALIDATION).alias("failed_validation"))
    stages = ["held", "claimed", "ready", "notified", "handed_over", "dead_letter", "failed_validation"]
    stack = "stack({n}, {pairs}) as (stage, forms)".format(
        n=len(stages), pairs=", ".join(f"'{s_}', {s_}" for s_ in stages))
    return row.selectExpr(stack).withColumn("forms", F.col("forms").cast("long"))


def retry_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per error code kept at an operator retry: how the retries turned out."""
    r = lc.retry_outcomes(tables.form_attempts(spark, source_dir))
    return (r.groupBy("error_code")
            .agg(F.count(F.lit(1)).alias("retries"),
                 F.count_if(F.col("then_ready")).alias("then_ready"),
                 F.count_if(F.col("then_failed")).alias("then_failed"),
                 F.count_if(F.col("then_ready").isNull() | (~F.col("then_ready") & ~F.col("then_failed")))
                 .alias("open")))


# Reference SQL (DuckDB, tables as views under their own names).

NOTIFICATION_RENDER_SQL = """
SELECT h.form_id,
       'Form ingested: ' || coalesce(h.application_reference, '') AS subject,
       concat_ws(chr(10),
                 'Application ' || coalesce(h.application_reference, '') || ' is ready for review.',
                 'It arrived on ' || strftime(timezone('UTC', h.received_at), '%Y-%m-%dT%H:%M:%S.%gZ')
                     || ' in session ' || h.session_id || '.',
                 'Look it up as form ' || h.form_id || '.') AS body
FROM held_forms h
WHERE h.form_id IN (SELECT form_id FROM form_attempts WHERE kind = 'SUCCESS')
"""
