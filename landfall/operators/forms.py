"""Validation, drift, reshaping and enrichment of accepted bodies.

Input frames carry ``delivery_id``, ``received_at`` and ``parsed`` (the
VARIANT from the door check). The body is parsed once; every rule reads the
VARIANT.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import contract as ct
from landfall.functions import failures as fl
from landfall.functions import person as ps
from landfall.functions.text import iso_utc_millis, js_trim
from landfall.operators.rows import keep_rows

READY = "READY"
PENDING = "PENDING"
FAILED_VALIDATION = "FAILED_VALIDATION"

GEOCODE_OK = "OK"
GEOCODE_UNAVAILABLE = "UNAVAILABLE"
GEOCODE_REJECTED = "REJECTED"

TARGET_COLUMNS = ("session_id", "application_reference", "first_name", "last_name", "email", "gender", "date_of_birth",
                  "phone_number", "mobile_number", "address_line_1", "address_line_2", "address_line_3", "postcode",
                  "country", "longitude", "latitude")

# Where notifications are sent and from whom.
NOTIFY_TO = "happyforms@bots.com"
NOTIFY_FROM = "noreply@intake.example"


def with_issues(df: DataFrame, fallbacks: dict | None = None) -> DataFrame:
    """Adds ``issues`` (array of field/code/message), ``is_valid`` and the
    extracted contract fields (helper columns, see ``contract.with_contract_fields``)."""
    return (ct.with_contract_fields(df, fallbacks=fallbacks)
            .withColumn("issues", ct.contract_issues())
            .withColumn("is_valid", F.size("issues") == 0))


def validate_contract(df: DataFrame) -> DataFrame:
    checked = with_issues(df).drop(*ct.contract_columns())
    return checked.select(
        "delivery_id", "is_valid", F.size("issues").cast("int").alias("issue_count"),
        F.when(~F.col("is_valid"), F.array_join(F.transform("issues", lambda i: i["field"]), "; "))
        .alias("failed_fields"))


def checked_forms(df: DataFrame) -> DataFrame:
    """The verdict on each body with its issues; ``valid`` (yes or no) names the output it belongs to."""
    checked = with_issues(df).drop(*ct.contract_columns())
    invalid = ~F.col("is_valid")
    return checked.select(
        "delivery_id", "is_valid", F.size("issues").cast("int").alias("issue_count"),
        F.when(invalid, F.array_join(F.transform("issues", lambda i: i["field"]), "; ")).alias("failed_fields"),
        F.when(invalid, fl.SCHEMA_VALIDATION_FAILED).alias("error_code"), F.when(invalid, F.col("issues")).alias("issues"),
        F.when(invalid, "no").otherwise("yes").alias("valid"))


def validation_issues(df: DataFrame) -> DataFrame:
    """One row per failing field. Only bodies with issues reach the explode, and
    they reach it as a plain column, so the checks are evaluated once."""
    failing = keep_rows(with_issues(df).select("delivery_id", "issues"), F.size("issues") > 0)
    return (failing.select("delivery_id", F.explode("issues").alias("i"))
            .select("delivery_id", "i.field", "i.code", "i.message"))


def failure_field_breakdown(df: DataFrame) -> DataFrame:
    return validation_issues(df).groupBy("field", "code").agg(F.count(F.lit(1)).alias("n"))


def drift_fields(df: DataFrame) -> DataFrame:
    return (df.select("delivery_id", "received_at",
                      F.explode(ct.unknown_fields(F.col("parsed"))).alias("field")))


def drift_field_breakdown(df: DataFrame) -> DataFrame:
    return (drift_fields(df).groupBy("field")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_seen")))


def contract_projection(df: DataFrame, fallbacks: dict | None = None, keep: tuple = ()) -> DataFrame:
    """Typed contract record of each valid body (unknown fields dropped)."""
    valid = keep_rows(with_issues(df, fallbacks), F.col("is_valid"))
    return valid.select("delivery_id", *keep, *ct.contract_record())


def name_split(projected: DataFrame) -> DataFrame:
    return projected.select("delivery_id", ps.name_parts(F.col("name")).alias("n")).select("delivery_id", "n.*")


def dob_parse(projected: DataFrame, as_of: _dt.datetime) -> DataFrame:
    return (projected.select("delivery_id", ps.dob_check(F.col("date_of_birth"), as_of).alias("d"))
            .select("delivery_id", "d.*"))


def phone_plausibility(projected: DataFrame) -> DataFrame:
    return projected.select("delivery_id",
                            ps.phone_plausible(F.col("phone_number")).alias("phone_plausible"),
                            ps.phone_plausible(F.col("mobile_number")).alias("mobile_plausible"))


def warnings_array(name_parts, phone_ok, mobile_ok):
    """Quality warnings in order: MONONYM, MIDDLE_NAME_MERGED, phone, mobile."""
    def w(cond, code, fld):
        return F.when(cond, F.struct(F.lit(code).alias("code"), F.lit(fld).alias("field")))
    return F.array_compact(F.array(
        w(name_parts["is_mononym"], "MONONYM", "name"),
        w(name_parts["middle_count"] > 0, "MIDDLE_NAME_MERGED", "name"),
        w(phone_ok == F.lit(False), "IMPLAUSIBLE_PHONE_NUMBER", "phone_number"),
        w(mobile_ok == F.lit(False), "IMPLAUSIBLE_PHONE_NUMBER", "mobile_number"),
    ))


def with_warnings(projected: DataFrame) -> DataFrame:
    return projected.withColumn("warnings", warnings_array(
        ps.name_parts(F.col("name")), ps.phone_plausible(F.col("phone_number")),
        ps.phone_plausible(F.col("mobile_number"))))


def quality_warnings(projected: DataFrame) -> DataFrame:
    warned = keep_rows(with_warnings(projected).select("delivery_id", "warnings"), F.size("warnings") > 0)
    return (warned.select("delivery_id", F.posexplode("warnings").alias("pos", "w"))
            .select("delivery_id", (F.col("pos") + 1).cast("int").alias("seq"), "w.code", "w.field"))


def latest_geocode_reply(replies: DataFrame) -> DataFrame:
    """One current reply per normalised postcode: greatest (replied_at, reply_id)."""
    return (replies.groupBy(ps.normalised_postcode(F.col("postcode")).alias("postcode"))
            .agg(F.max_by(F.struct("reply_id", "status_code", "longitude", "latitude"),
                          F.struct("replied_at", "reply_id")).alias("r"))
            .select("postcode", "r.*"))


def geocode_status(status, lon, lat):
    failure = fl.lookup_failure(status, lon, lat)
    return (F.when(failure.isNull(), F.lit(GEOCODE_OK))
            .when(failure == fl.TRANSIENT, F.lit(GEOCODE_UNAVAILABLE))
            .otherwise(F.lit(GEOCODE_REJECTED)))


def geocode_enrich(projected: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join on normalised postcode: no form is dropped; status classifies failures.

    The reply side is one row per postcode; adaptive execution broadcasts it
    once its measured size is under the broadcast threshold and keeps a
    shuffle join otherwise.
    """
    reply = latest.select(F.col("postcode").alias("_pc"), "status_code",
                          F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"))
    # A missing postcode gets a unique key that matches nothing, so such rows
    # spread over partitions instead of hashing to one.
    norm = ps.normalised_postcode(F.col("postcode"))
    probe = F.coalesce(norm, F.concat(F.lit("\u0000no-postcode:"), F.col("delivery_id").cast("string")))
    j = (projected.withColumn("_norm", norm).withColumn("_probe", probe)
         .join(reply, F.col("_probe") == F.col("_pc"), "left"))
    status = geocode_status(F.col("status_code"), F.col("_lon"), F.col("_lat"))
    ok = status == GEOCODE_OK
    return (j.withColumn("geocode_status", status)
            .withColumn("postcode", F.col("_norm"))
            .withColumn("longitude", F.when(ok, F.col("_lon")))
            .withColumn("latitude", F.when(ok, F.col("_lat")))
            .withColumn("last_status", F.col("status_code"))
            .drop("_norm", "_probe", "_pc", "_lon", "_lat", "status_code"))


def form_id_for(key) -> F.Column:
    """A stable uuid-shaped id derived from the idempotency key."""
    h = F.sha2(F.concat(F.lit("form:"), key), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def process(df: DataFrame, latest: DataFrame, as_of: _dt.datetime,
            fallbacks: dict | None = None) -> DataFrame:
    """Outcome of processing each form once: drift, validate, geocode, DOB, reshape.

    Input: ``delivery_id``, ``received_at``, ``parsed`` (and any extra columns,
    kept). Output adds status, error_code, issues, unknown_fields, warnings
    and the target record columns (null unless READY).
    """
    checked = (with_issues(df, fallbacks)
               .withColumn("unknown_fields", ct.unknown_fields(F.col("parsed"))))
    projected = checked.select("*", *ct.contract_record()).drop(*ct.contract_columns())
    # Each step is a plain column that later ones refer to: the optimizer would copy
    # a struct's whole expression to wherever one of its fields is read.
    born, date, refused = F.col("_born"), F.col("_date"), F.col("_refused")
    enriched = (geocode_enrich(projected, latest)
                .withColumns({"_born": js_trim(F.col("date_of_birth")), "_tokens": ps.name_tokens(F.col("name"))})
                .withColumn("_date", ps.as_date(born))
                .withColumn("_refused", ps.dob_refusal(born, date, as_of)))
    dob = F.struct(F.when(refused.isNull(), date).alias("date_of_birth"), refused.alias("reason"))
    parts = ps.parts_of_tokens(F.col("_tokens"))
    g = F.col("geocode_status")
    status = (F.when(~F.col("is_valid"), F.lit(FAILED_VALIDATION))
              .when(g == GEOCODE_UNAVAILABLE, F.lit(PENDING))
              .when(g == GEOCODE_REJECTED, F.lit(FAILED_VALIDATION))
              .when(refused.isNotNull(), F.lit(FAILED_VALIDATION))
              .otherwise(F.lit(READY)))
    error = (F.when(~F.col("is_valid"), F.lit(fl.SCHEMA_VALIDATION_FAILED))
             .when(g == GEOCODE_UNAVAILABLE, F.lit(fl.GEOCODE_UNAVAILABLE))
             .when(g == GEOCODE_REJECTED, F.lit(fl.GEOCODE_REJECTED))
             .when(refused.isNotNull(), F.lit(fl.INVALID_DATE_OF_BIRTH)))
    ready = F.col("status") == READY
    out = (enriched.withColumn("status", status)
           .withColumn("error_code", error)
           .withColumn("dob", F.when(F.col("is_valid"), dob))
           .withColumn("parts", F.when(F.col("is_valid"), parts))
           .withColumn("warnings", F.when(ready, warnings_array(
               F.col("parts"), ps.phone_plausible(F.col("phone_number")),
               ps.phone_plausible(F.col("mobile_number"))))
               .otherwise(F.array().cast("array<struct<code:string,field:string>>")))
           .withColumn("warning_count", F.size("warnings").cast("int"))
           .withColumn("has_unknown_fields", F.size("unknown_fields") > 0))
    return out.drop("_born", "_tokens", "_date", "_refused")


def target_record() -> list[Column]:
    """The target record's columns from those of a processed form."""
    reshaped = {"first_name": F.col("parts.first_name"), "last_name": F.col("parts.last_name"),
                "gender": ps.mapped_gender(F.col("gender")), "date_of_birth": F.col("dob.date_of_birth")}
    return [reshaped.get(name, F.col(name)).alias(name) for name in TARGET_COLUMNS]


def target_rows(processed: DataFrame, key_col: str = "session_key", extra: tuple = (), form_id=None) -> DataFrame:
    """Target records of READY forms (plus any ``extra`` columns carried along).

    Held forms bring their own ``form_id``; a new form's follows from its key.
    """
    own = form_id_for(F.col(key_col)) if form_id is None else form_id
    return (keep_rows(processed, F.col("status") == READY)
            .select("delivery_id", *extra, own.alias("form_id"), *target_record()))


def notification(reference, session_id, form_id, received_at):
    """Subject and body of the 'form ingested' notice; carries no personal fields."""
    ref = F.coalesce(reference, F.lit(""))
    subject = F.concat(F.lit("Form ingested: "), ref)
    body = F.concat_ws("\n",
                       F.concat(F.lit("Application "), ref, F.lit(" is ready for review.")),
                       F.concat(F.lit("It arrived on "), iso_utc_millis(received_at), F.lit(" in session "),
                                F.coalesce(session_id, F.lit("")), F.lit(".")),
                       F.concat(F.lit("Look it up as form "), form_id, F.lit(".")))
    return subject, body


def outbox_rows(targets: DataFrame) -> DataFrame:
    """One PENDING message per target row (targets carry received_at)."""
    subject, body = notification(F.col("application_reference"), F.col("session_id"),
                                 F.col("form_id"), F.col("received_at"))
    return targets.select("delivery_id", "form_id", F.lit(NOTIFY_TO).alias("to_address"),
                          F.lit(NOTIFY_FROM).alias("from_address"), subject.alias("subject"),
                          body.alias("body"), F.lit("PENDING").alias("status"),
                          F.lit(0).alias("attempts"))


# Columns replaced by a marker in a shareable copy.
REDACTED_COLUMNS = ("first_name", "last_name", "email", "date_of_birth", "phone_number",
                    "mobile_number", "address_line_1", "address_line_2", "address_line_3")
REDACTION_MARK = "[redacted]"


def redact(df: DataFrame, columns=REDACTED_COLUMNS) -> DataFrame:
    """Replace identifying columns by a fixed marker; null stays null."""
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.lit(REDACTION_MARK)))
    return out
