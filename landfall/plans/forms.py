"""Validation, drift, reshaping and enrichment reports over accepted deliveries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import failures as fl
from landfall.functions import jsonbody as jb
from landfall.operators import forms as fo
from landfall.operators import intake as op
from landfall.operators.rows import keep_rows
from landfall.session import AS_OF, configure
from landfall.sources import tables


def _accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return op.accepted(tables.deliveries(spark, source_dir)).select("delivery_id", "received_at", "parsed")


def _projected(spark, source_dir) -> DataFrame:
    return fo.contract_projection(_accepted(spark, source_dir))


def validation_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per failing contract field per accepted body."""
    return fo.validation_issues(_accepted(spark, source_dir))


def drift_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown top-level and address fields of each accepted body."""
    return fo.drift_fields(_accepted(spark, source_dir)).select("delivery_id", "field")


def failure_field_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue counts by field path and code over all accepted deliveries."""
    return fo.failure_field_breakdown(_accepted(spark, source_dir))


def drift_field_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries carrying each unknown field and when it was first seen."""
    return fo.drift_field_breakdown(_accepted(spark, source_dir))


def contract_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed contract records of valid bodies."""
    return _projected(spark, source_dir)


def name_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last name, mononym flag and merged middle names of valid forms."""
    return fo.name_split(_projected(spark, source_dir))


def dob_parse(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Parsed date of birth or the first failing reason."""
    return fo.dob_parse(_projected(spark, source_dir), as_of)


def phone_plausibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plausibility of UK phone and mobile numbers on valid forms."""
    return fo.phone_plausibility(_projected(spark, source_dir))


def quality_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality warnings of each valid form, in rule order."""
    return fo.quality_warnings(_projected(spark, source_dir))


def latest_geocode_reply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current reply per normalised postcode."""
    return fo.latest_geocode_reply(tables.geocode_replies(spark, source_dir))


def geocode_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates and lookup status of each valid form; none dropped."""
    latest = fo.latest_geocode_reply(tables.geocode_replies(spark, source_dir))
    return (fo.geocode_enrich(_projected(spark, source_dir), latest)
            .select("delivery_id", "postcode", "longitude", "latitude", "geocode_status"))


def unmatched_postcodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct normalised postcodes of valid forms with no reply, for an external lookup."""
    latest = fo.latest_geocode_reply(tables.geocode_replies(spark, source_dir))
    return (fo.geocode_enrich(_projected(spark, source_dir), latest)
            .filter(F.col("last_status").isNull() & F.col("postcode").isNotNull())
            .select("postcode").distinct())


def geocode_failure_hotspots(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Top postcodes by lookups that left valid forms without coordinates."""
    latest = fo.latest_geocode_reply(tables.geocode_replies(spark, source_dir))
    e = fo.geocode_enrich(_projected(spark, source_dir), latest)
    s = F.col("geocode_status")
    agg = (e.filter(s != fo.GEOCODE_OK).groupBy("postcode")
           .agg(F.count_if(s == fo.GEOCODE_UNAVAILABLE).alias("unavailable"),
                F.count_if(s == fo.GEOCODE_REJECTED).alias("rejected"),
                F.max("last_status").alias("last_status")))
    return (agg.orderBy((F.col("unavailable") + F.col("rejected")).desc(), F.col("postcode").asc())
            .limit(top))


def new_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """First accepted body of every key that no held form has (the CREATED deliveries)."""
    configure(spark)
    door = op.door_check(tables.deliveries(spark, source_dir))
    keyed = (op.with_keys(keep_rows(door, F.col("verdict") == jb.ACCEPTED))
             .select("delivery_id", "received_at", "body", "session_key", "synthesised", "payload_hash"))
    winners = op.first_write_wins(keyed)
    held = op.held_keys(tables.held_forms(spark, source_dir))
    fresh = winners.join(held.select("session_key"), "session_key", "left_anti")
    return fresh.select("delivery_id", "received_at", "session_key",
                        jb.parse_exactly_one(F.col("body")).alias("parsed"))


def processed_forms(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    latest = fo.latest_geocode_reply(tables.geocode_replies(spark, source_dir))
    return fo.process(new_forms(spark, source_dir), latest, as_of)


def form_processing_batch(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Processing outcome of every newly created form."""
    return processed_forms(spark, source_dir, as_of).select(
        "delivery_id", "status", "error_code", "warning_count", "has_unknown_fields")


def transform_forms(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Target records of forms that processing makes READY."""
    return fo.target_rows(processed_forms(spark, source_dir, as_of))


def _present_sessions(spark, source_dir) -> DataFrame:
    """Session ids already in the target: held forms with a SUCCESS attempt."""
    succeeded = (tables.form_attempts(spark, source_dir).filter(F.col("kind") == "SUCCESS")
                 .select("form_id").distinct())
    return (tables.held_forms(spark, source_dir).join(succeeded, "form_id", "left_semi")
            .select("session_id"))


def _new_targets(spark, source_dir, as_of) -> DataFrame:
    targets = fo.target_rows(processed_forms(spark, source_dir, as_of), extra=("received_at",))
    fresh = targets.join(_present_sessions(spark, source_dir), "session_id", "left_anti")
    return fresh.dropDuplicates(["session_id"])


def target_insert(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Target rows not yet present, at most one per session."""
    return _new_targets(spark, source_dir, as_of).select("delivery_id", "session_id")


def outbox_enqueue(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Exactly one PENDING notification per new target row."""
    return fo.outbox_rows(_new_targets(spark, source_dir, as_of)).drop("form_id")


def redact_identifiers(spark: SparkSession, source_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Shareable copy of target rows with identifiers replaced by a marker."""
    t = transform_forms(spark, source_dir, as_of).withColumn(
        "date_of_birth", F.date_format("date_of_birth", "yyyy-MM-dd"))
    return fo.redact(t).select("delivery_id", "first_name", "last_name", "email", "date_of_birth",
                               "phone_number", "mobile_number", "address_line_1", "postcode")


def http_failure_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transient or permanent failure class of each geocode reply."""
    r = tables.geocode_replies(spark, source_dir)
    return r.select("reply_id", fl.lookup_failure(F.col("status_code"), F.col("longitude"),
                                                  F.col("latitude")).alias("failure"))


def error_taxonomy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retryability and audit event type of each logged failure code."""
    codes = (tables.form_attempts(spark, source_dir).select("error_code")
             .filter(F.col("error_code").isNotNull()).distinct())
    return codes.select("error_code", fl.retryable(F.col("error_code")).alias("retryable"),
                        fl.event_type_for(F.col("error_code")).alias("event_type"))


# Reference SQL (DuckDB, tables as views under their own names) for the
# reports plain SQL can state; tests compare the Spark results with them.

LATEST_GEOCODE_REPLY_SQL = r"""
WITH r AS (
  SELECT upper(regexp_replace(postcode,
           '^[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+'
           || '|[\s\x0B\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
           '', 'g')) AS postcode,
         arg_max({'reply_id': reply_id, 'status_code': status_code, 'longitude': longitude,
                  'latitude': latitude}, (replied_at, reply_id)) AS latest
  FROM geocode_replies GROUP BY 1)
SELECT postcode, latest.reply_id, latest.status_code, latest.longitude, latest.latitude FROM r
"""

HTTP_FAILURE_CLASS_SQL = """
SELECT reply_id,
       CASE WHEN status_code = 200 AND longitude IS NOT NULL AND latitude IS NOT NULL THEN NULL
            WHEN status_code = 429 OR status_code >= 500 OR status_code = 200 THEN 'TRANSIENT'
            ELSE 'PERMANENT' END AS failure
FROM geocode_replies
"""

ERROR_TAXONOMY_SQL = """
SELECT DISTINCT error_code,
       error_code NOT IN ('SCHEMA_VALIDATION_FAILED', 'INVALID_DATE_OF_BIRTH', 'NAME_UNSPLITTABLE',
                          'GEOCODE_REJECTED') AS retryable,
       CASE WHEN error_code IN ('SCHEMA_VALIDATION_FAILED', 'INVALID_DATE_OF_BIRTH', 'NAME_UNSPLITTABLE')
                 THEN 'VALIDATION_FAILED'
            WHEN starts_with(error_code, 'GEOCODE') THEN 'GEOCODE_FAILED'
            ELSE 'PROCESSING_FAILED' END AS event_type
FROM form_attempts WHERE error_code IS NOT NULL
"""
