"""Reports over whole logs: status counts per day, and whether the audit trail agrees with the logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import utc_date
from landfall.operators import lifecycle as lc
from landfall.session import AS_OF, configure
from landfall.sources import tables

STATUSES = (lc.PENDING, lc.PROCESSING, lc.READY, lc.FAILED_VALIDATION, lc.DEAD_LETTER)


def day_end_states(attempts: DataFrame) -> DataFrame:
    """``form_id, day, status`` at the end of each UTC day on which a form has attempts.

    A log whose days follow its ids is replayed once and read off at each
    day's last row. Where a row was logged after rows of a later day, the log
    is replayed for each of its days from the rows up to then.
    """
    form = Window.partitionBy("form_id")
    latest = F.max("day").over(form.orderBy("attempt_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dated = (attempts.withColumn("day", utc_date(F.col("ts"))).withColumn("_late", latest > F.col("day"))
             .withColumn("_late", F.max("_late").over(form)))
    days = dated.filter("_late").select("form_id", F.col("day").alias("cut")).distinct()
    again = dated.filter("_late").join(days, "form_id").filter("day <= cut")
    logs = (dated.filter("not _late").withColumn("cut", F.lit(None).cast("date")).unionByName(again)
            .withColumn("form_id", F.struct("form_id", "cut")))
    return (lc.replay(logs).groupBy("form_id.form_id", F.coalesce("form_id.cut", "day").alias("day"))
            .agg(F.max_by("status_after", "attempt_id").alias("status")))


def status_history(held: DataFrame, attempts: DataFrame, last_day: _dt.date) -> DataFrame:
    """Held forms in each status at the end of every day through ``last_day``, and the change since the day before."""
    received = held.select("form_id", utc_date(F.col("received_at")).alias("received"))
    start = received.select("form_id", F.col("received").alias("day"), F.lit(None).cast("date").alias("logged"),
                            F.lit(lc.PENDING).alias("status"))
    steps = (day_end_states(attempts).join(received, "form_id")
             .select("form_id", F.greatest("day", "received").alias("day"), F.col("day").alias("logged"), "status"))
    daily = (start.unionByName(steps).filter(F.col("day") <= F.lit(last_day))
             .groupBy("form_id", "day").agg(F.max(F.struct("logged", "status")).alias("s"))
             .select("form_id", "day", "s.status"))
    before = F.lag("status").over(Window.partitionBy("form_id").orderBy("day"))
    moves = (daily.withColumn("before", before)
             .select("day", F.inline(F.array(F.struct(F.col("status"), F.lit(1).alias("n")),
                                             F.struct(F.col("before").alias("status"), F.lit(-1).alias("n")))))
             .groupBy("day", "status").agg(F.sum("n").alias("change")))
    first = received.agg(F.min("received").alias("first")).filter(F.col("first") <= F.lit(last_day))
    calendar = (first.select(F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
                .select("day", F.explode(F.array(*map(F.lit, STATUSES))).alias("status")))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(moves, ["day", "status"], "left")
            .withColumn("change", F.coalesce("change", F.lit(0).cast("long")))
            .select("day", "status", F.sum("change").over(so_far).alias("forms"), "change"))


def daily_status_history(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Held forms per lifecycle status at the end of every day before ``as_of``."""
    configure(spark)
    return status_history(tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                          as_of.date() - _dt.timedelta(days=1))


def audit_trail_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms whose logged outcomes and audit events of a type differ in number."""
    configure(spark)

    def of(rows: DataFrame, event_type, records: int = 1) -> DataFrame:
        return rows.select("form_id", event_type.alias("event_type"), F.lit(records).alias("record"))

    kind = F.col("kind")
    logged = (F.when(kind == lc.SUCCESS, "TRANSFORMED").when(kind == lc.RECLAIM, "RECLAIMED_STALE")
              .when(kind == lc.RETRY, "RETRY_REQUESTED"))
    sent = tables.email_attempts(spark, source_dir).filter(kind == "SENT")
    handed = tables.bot_handoffs(spark, source_dir).dropDuplicates(["handoff_id"])
    events = (tables.form_events(spark, source_dir)
              .filter(F.col("event_type").isin("RECEIVED", "TRANSFORMED", "RECLAIMED_STALE", "RETRY_REQUESTED",
                                               "EMAIL_SENT", "DELIVERED_TO_BOT"))
              .select("event_id", "form_id", "event_type").distinct())
    rows = (of(tables.held_forms(spark, source_dir), F.lit("RECEIVED"))
            .unionByName(of(tables.form_attempts(spark, source_dir).filter(logged.isNotNull()), logged))
            .unionByName(of(sent, F.lit("EMAIL_SENT"))).unionByName(of(handed, F.lit("DELIVERED_TO_BOT")))
            .unionByName(of(events, F.col("event_type"), 0)))
    return (rows.groupBy("form_id", "event_type")
            .agg(F.sum("record").alias("records"), F.sum(1 - F.col("record")).alias("events"))
            .filter(F.col("records") != F.col("events")))


# Reference SQL (DuckDB, tables as views under their own names).

AUDIT_TRAIL_CHECK_SQL = """
WITH records AS (
  SELECT form_id, 'RECEIVED' AS event_type FROM held_forms
  UNION ALL SELECT form_id, CASE kind WHEN 'SUCCESS' THEN 'TRANSFORMED' WHEN 'RECLAIM' THEN 'RECLAIMED_STALE'
                                      ELSE 'RETRY_REQUESTED' END
            FROM form_attempts WHERE kind IN ('SUCCESS', 'RECLAIM', 'RETRY')
  UNION ALL SELECT form_id, 'EMAIL_SENT' FROM email_attempts WHERE kind = 'SENT'
  UNION ALL SELECT form_id, 'DELIVERED_TO_BOT' FROM (SELECT DISTINCT handoff_id, form_id FROM bot_handoffs)
), r AS (SELECT form_id, event_type, count(*) AS n FROM records GROUP BY ALL),
e AS (SELECT form_id, event_type, count(DISTINCT event_id) AS n FROM form_events
      WHERE event_type IN ('RECEIVED', 'TRANSFORMED', 'RECLAIMED_STALE', 'RETRY_REQUESTED', 'EMAIL_SENT',
                           'DELIVERED_TO_BOT') GROUP BY ALL)
SELECT form_id, event_type, coalesce(r.n, 0) AS records, coalesce(e.n, 0) AS events
FROM r FULL JOIN e USING (form_id, event_type)
WHERE coalesce(r.n, 0) <> coalesce(e.n, 0)
"""
