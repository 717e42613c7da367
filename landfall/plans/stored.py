"""What the stored bodies say today: judged by the current rules, compared with later ones, or shared without patient data.

Stored bodies are only read here, never changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import jsonbody as jb
from landfall.functions import masking
from landfall.functions.contract import CONTRACT, contract_field_names
from landfall.operators import forms as fo
from landfall.operators import intake as op
from landfall.operators import lifecycle as lc
from landfall.plans import jobs
from landfall.session import AS_OF, configure, run_folder
from landfall.sources import batches, tables

# Top-level keys of a body that identify a patient. The other agreed ones may be shared.
PATIENT_KEYS = ("name", "email", "date_of_birth", "phone_number", "mobile_number", "address")


# A new target table ---------------------------------------------------------------

def run_rebuild(held: DataFrame, attempts: DataFrame, replies: DataFrame, root: str, batch_id: int = 0,
                as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Judge all READY forms anew and replace the target table by those that still pass, in one step.

    One row per READY form: the judgement as ``new_status`` and ``error_code``,
    and its target record, null unless it passes. No form changes its status and
    nothing is sent or handed over. ``batch_id`` has to be that of the last batch
    or a later one; batches that follow add to the new table.
    """
    spark = held.sparkSession
    configure(spark)
    batches.withdraw(spark, root, batch_id, "rebuilt")
    ready = lc.fold(held, attempts, as_of).filter(F.col("status") == lc.READY).select("form_id")
    judged = jobs.judge_held(held.join(ready, "form_id", "left_semi"), replies, batch_id, as_of)
    batches.write_batch(judged.select(*jobs.PROCESSED_COLUMNS), root, "rebuilt", batch_id)
    done = spark.read.parquet(batches.batch_path(root, "rebuilt", batch_id))
    batches.replace(fo.target_rows(done, form_id=F.col("form_id")), root, "target", batch_id)
    batches.commit(spark, root, batch_id, ["rebuilt"])
    passes = F.col("status") == fo.READY
    record = [F.when(passes, column).alias(name) for name, column in zip(fo.TARGET_COLUMNS, fo.target_record())]
    return done.select("form_id", F.col("status").alias("new_status"), "error_code", *record)


def rebuild_target(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The target table rebuilt from all stored bodies, with the READY forms that no longer pass."""
    return run_rebuild(tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                       tables.geocode_replies(spark, source_dir), run_folder(spark, "rebuild"), 0, as_of)


# Causes of parked forms --------------------------------------------------------------

def parked_causes(held: DataFrame, attempts: DataFrame, replies: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Parked forms grouped by what is wrong with them now; no error means that a retry is enough."""
    parked = (lc.fold(held, attempts, as_of).filter(F.col("status").isin(lc.FAILED_VALIDATION, lc.DEAD_LETTER))
              .select("form_id", F.col("status").alias("parked_as")))
    judged = jobs.judge_held(held.join(parked, "form_id", "left_semi"), replies, 0, as_of)
    listed = lambda values: F.when(F.size(values) > 0, F.array_join(values, "; "))
    causes = judged.select("form_id", "received_at", "error_code",
                           listed(F.transform("issues", lambda i: i["field"])).alias("failed_fields"),
                           listed(F.array_sort(F.array_distinct("unknown_fields"))).alias("unknown_fields"))
    return (causes.join(parked, "form_id").groupBy("error_code", "failed_fields", "unknown_fields")
            .agg(F.count(F.lit(1)).alias("forms"), F.count_if(F.col("parked_as") == lc.DEAD_LETTER).alias("dead_letter"),
                 F.min("received_at").alias("oldest_received_at"), F.max("received_at").alias("newest_received_at"),
                 F.min_by("form_id", F.struct("received_at", "form_id")).alias("example_form_id")))


def triage_parked(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Which fix would free the most parked forms, and which forms only need a retry."""
    configure(spark)
    return parked_causes(tables.held_forms(spark, source_dir), tables.form_attempts(spark, source_dir),
                         tables.geocode_replies(spark, source_dir), as_of)


# Copies to share -----------------------------------------------------------------------

def redact_stored_bodies(spark: SparkSession, source_dir: str, paths: tuple = PATIENT_KEYS, unknown: bool = True) -> DataFrame:
    """All stored bodies with the values at ``paths`` masked and, unless told otherwise, those of unknown keys.

    An unknown key may be a renamed one that holds patient data.
    """
    configure(spark)
    known = [rule.name for rule in CONTRACT] if unknown else None
    parsed = tables.held_forms(spark, source_dir).select("form_id", jb.parse_exactly_one(F.col("raw_payload")).alias("parsed"))
    return parsed.select("form_id", F.to_json(masking.masked(F.col("parsed"), paths, known)).alias("body"),
                         masking.masked_count(F.col("parsed"), paths, known).cast("int").alias("masked"))


# Outdated copies at the consumer ----------------------------------------------------------

def changed_since_handoff(deliveries: DataFrame, held: DataFrame, handoffs: DataFrame) -> DataFrame:
    """Fields of handed-over forms whose value differs in the newest valid body sent for the session.

    A valid body always has a session id, which is its key, so no body is
    hashed. Of each session only the newest body per task is shuffled.
    """
    fields = [name for name in contract_field_names() if name != "session_id"]
    values = F.struct(*[(F.upper(name) if name == "postcode" else F.col(name)).alias(name) for name in fields])
    handed = handoffs.groupBy("form_id").agg(F.min("delivered_at").alias("delivered_at"))
    stored = (fo.contract_projection(held.join(handed, "form_id").select(
        F.col("form_id").alias("delivery_id"), F.col("session_id").alias("key"), "delivered_at",
        jb.parse_exactly_one(F.col("raw_payload")).alias("parsed")), keep=("key", "delivered_at"))
        .select(F.col("delivery_id").alias("form_id"), "key", "delivered_at", values.alias("held")))
    newest = (fo.contract_projection(op.accepted(deliveries), keep=("received_at",))
              .groupBy(F.col("session_id").alias("key"))
              .agg(F.max_by(F.struct("delivery_id", values.alias("sent")), F.struct("received_at", "delivery_id")).alias("n")))
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"held.{name}").alias("held_value"),
                               F.col(f"n.sent.{name}").alias("newest_value")) for name in fields])
    differing = F.filter(pairs, lambda p: ~p["held_value"].eqNullSafe(p["newest_value"]))
    return (stored.join(newest, "key").select("form_id", F.inline(differing), F.col("n.delivery_id").alias("delivery_id"), "delivered_at"))


def outdated_handoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms whose consumer holds outdated data, with the old and the new values."""
    configure(spark)
    return changed_since_handoff(tables.deliveries(spark, source_dir), tables.held_forms(spark, source_dir),
                                 tables.bot_handoffs(spark, source_dir))
