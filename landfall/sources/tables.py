"""Readers for the intake tables, each with the columns the jobs rely on.

Tables are parquet folders or files named ``<table>.parquet`` under one source
folder. Readers select their columns explicitly, so scans read only what a
query uses once Catalyst prunes the projection further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "deliveries": ["delivery_id", "received_at", "body"],
    "geocode_replies": ["reply_id", "postcode", "status_code", "longitude", "latitude", "replied_at"],
    "held_forms": ["form_id", "session_id", "application_reference", "raw_payload", "received_at"],
    "form_attempts": ["attempt_id", "form_id", "ts", "kind", "error_code", "claimed_at"],
    "form_events": ["event_id", "form_id", "event_type", "error_code", "detail", "created_at"],
    "email_attempts": ["send_id", "form_id", "kind", "ts", "error"],
    "email_replies": ["reply_id", "form_id", "status_code", "replied_at"],
    "bot_handoffs": ["handoff_id", "form_id", "delivered_at", "consumer"],
    "retry_requests": ["request_id", "requested_at", "form_ids", "session_ids", "statuses",
                       "process_now", "requested_by"],
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(source_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


def table_schema(spark: SparkSession, source_dir: str, name: str):
    return read_table(spark, source_dir, name).schema


def deliveries(spark, source_dir):
    return read_table(spark, source_dir, "deliveries")


def geocode_replies(spark, source_dir):
    return read_table(spark, source_dir, "geocode_replies")


def held_forms(spark, source_dir):
    return read_table(spark, source_dir, "held_forms")


def form_attempts(spark, source_dir):
    return read_table(spark, source_dir, "form_attempts")


def form_events(spark, source_dir):
    return read_table(spark, source_dir, "form_events")


def email_attempts(spark, source_dir):
    return read_table(spark, source_dir, "email_attempts")


def email_replies(spark, source_dir):
    return read_table(spark, source_dir, "email_replies")


def bot_handoffs(spark, source_dir):
    return read_table(spark, source_dir, "bot_handoffs")


def retry_requests(spark, source_dir):
    return read_table(spark, source_dir, "retry_requests")
