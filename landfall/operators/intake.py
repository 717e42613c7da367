"""Door check, idempotency keys and first-write-wins deduplication.

The hot idempotency key (a retry storm can carry a large share of all
deliveries) is handled without ever collecting a key's deliveries in one
place: per-key facts come from aggregates that combine on the map side
(``min_by``, ``count``). Each delivery then meets its key's facts: the keys with
most deliveries are few enough to be sent to every task, so their deliveries
stay where they are, and only those of other keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import jsonbody as jb
from landfall.functions.text import non_empty_trimmed
from landfall.operators.rows import keep_rows

UNKEYED_PREFIX = "unkeyed:"

CREATED = "CREATED"
DUPLICATE = "DUPLICATE"
CONFLICT = "CONFLICT"
NEW = "NEW"
REPLAY = "REPLAY"

# Keys whose deliveries are not shuffled; any other key has less than a thousandth of all deliveries.
HOT_KEYS = 1000

# Which delivery of a key counts as first: by arrival time for landed tables,
# by landing order for a stream (which sees rows in delivery_id order).
ARRIVAL_ORDER = ("received_at", "delivery_id")
STREAM_ORDER = ("delivery_id",)


def door_check(deliveries: DataFrame) -> DataFrame:
    """Adds ``parsed`` (VARIANT, null unless parsed), ``verdict`` and ``received_kind``.

    Verdicts in order: OVERSIZE (over 1 MiB of UTF-8), MALFORMED (not exactly
    one JSON value), NOT_OBJECT (array, string, number, boolean or null),
    ACCEPTED.
    """
    body = F.col("body")
    parsed = F.when(~jb.body_too_large(body), jb.parse_exactly_one(body))
    return (deliveries
            .withColumn("parsed", parsed)
            .withColumn("verdict", jb.door_verdict(body, F.col("parsed")))
            .withColumn("received_kind",
                        F.when(F.col("verdict").isin(jb.NOT_OBJECT, jb.ACCEPTED), jb.json_kind(body))))


def accepted(deliveries: DataFrame) -> DataFrame:
    return keep_rows(door_check(deliveries), F.col("verdict") == jb.ACCEPTED)


def with_content_hash(df: DataFrame, parsed: str = "parsed") -> DataFrame:
    canonical = jb.canonical_json(F.col(parsed))
    return (df.withColumn("canonical", canonical)
            .withColumn("payload_hash", jb.content_hash(F.col("canonical"))))


def idempotency_key(parsed: Column, payload_hash: Column) -> Column:
    """Trimmed session_id when it is a non-empty JSON string, else 'unkeyed:' + hash."""
    session = non_empty_trimmed(jb.as_string(jb.field(parsed, "$.session_id")))
    return F.coalesce(session, F.concat(F.lit(UNKEYED_PREFIX), payload_hash))


def with_keys(accepted_df: DataFrame) -> DataFrame:
    """Adds canonical, payload_hash, session_key, synthesised, application_reference."""
    p = F.col("parsed")
    return (with_content_hash(accepted_df)
            .withColumn("session_key", idempotency_key(p, F.col("payload_hash")))
            .withColumn("synthesised", F.col("session_key").startswith(UNKEYED_PREFIX))
            .withColumn("application_reference",
                        non_empty_trimmed(jb.as_string(jb.field(p, "$.application_reference")))))


def keyed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Accepted deliveries with their keys (narrow: no body, no parsed value)."""
    return (with_keys(accepted(deliveries))
            .select("delivery_id", "received_at", "session_key", "synthesised", "payload_hash"))


def first_write_wins(keyed_with_body: DataFrame, order=None) -> DataFrame:
    """One row per key: the delivery with least (received_at, delivery_id), and copies.

    ``min_by`` and ``count`` combine on the map side, so a key with very many
    copies is reduced before the shuffle.
    """
    by = F.struct(*(order or ARRIVAL_ORDER))
    return (keyed_with_body.groupBy("session_key")
            .agg(F.min_by(F.struct("delivery_id", "received_at", "body"), by).alias("w"),
                 F.count(F.lit(1)).alias("copies"))
            .select("session_key", "w.delivery_id", "w.received_at", "w.body", "copies"))


def held_keys(held: DataFrame) -> DataFrame:
    """Idempotency key, content hash and form id of each held form.

    Held forms written without a session id carry an opaque 'unkeyed:' id from
    an earlier release; their key is recomputed from the held body's content,
    so an equal unkeyed delivery finds them. One row per key (earliest kept).
    """
    parsed = jb.parse_exactly_one(F.col("raw_payload"))
    h = jb.content_hash(jb.canonical_json(parsed))
    key = F.when(F.col("session_id").startswith(UNKEYED_PREFIX), F.concat(F.lit(UNKEYED_PREFIX), h)) \
        .otherwise(F.col("session_id"))
    keyed = held.select(key.alias("session_key"), h.alias("held_hash"), "form_id", "received_at")
    return (keyed.groupBy("session_key")
            .agg(F.min_by(F.struct("form_id", "held_hash"), F.struct("received_at", "form_id")).alias("h"))
            .select("session_key", F.col("h.form_id").alias("held_form_id"), "h.held_hash"))


def stored_bodies(keyed: DataFrame, held_key_df: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """Per key seen in deliveries: the first delivery and, if held, the held form.

    The stored body of a key is the held form's when held, else the first
    delivery's (least ``order``: received_at then delivery_id, or delivery_id
    alone for a stream, which sees rows in landing order).
    """
    firsts = (keyed.groupBy("session_key")
              .agg(F.min_by(F.struct("delivery_id", "payload_hash"),
                            F.struct(*order)).alias("f"), F.count(F.lit(1)).alias("copies"))
              .select("session_key", "copies", F.col("f.delivery_id").alias("first_delivery_id"),
                      F.col("f.payload_hash").alias("first_hash")))
    return firsts.join(held_key_df, "session_key", "left")


def classify(keyed: DataFrame, held_key_df: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """Outcome of each keyed delivery: CREATED, DUPLICATE or CONFLICT.

    A held key's deliveries compare with the held body; otherwise the first
    delivery is CREATED and the rest compare with it (never with the latest).
    """
    return with_outcome(keyed.join(stored_bodies(keyed, held_key_df, order).drop("copies"), "session_key"))


def meet_stored(keyed: DataFrame, stored: DataFrame, hot_keys: int = HOT_KEYS) -> DataFrame:
    """Each delivery with its key's row of ``stored``, however unevenly deliveries are spread over keys.

    Both tables are read twice, so they should be written ones.
    """
    hot = stored.orderBy(F.col("copies").desc(), "session_key").limit(hot_keys)
    others = keyed.join(F.broadcast(hot.select("session_key")), "session_key", "left_anti").join(stored, "session_key")
    return keyed.join(F.broadcast(hot), "session_key").unionByName(others).drop("copies")


def with_outcome(j: DataFrame) -> DataFrame:
    """Adds the outcome of deliveries that carry what is stored for their key."""
    outcome = (F.when(F.col("held_form_id").isNotNull(),
                      F.when(F.col("payload_hash") == F.col("held_hash"), F.lit(DUPLICATE))
                      .otherwise(F.lit(CONFLICT)))
               .when(F.col("delivery_id") == F.col("first_delivery_id"), F.lit(CREATED))
               .when(F.col("payload_hash") == F.col("first_hash"), F.lit(DUPLICATE))
               .otherwise(F.lit(CONFLICT)))
    return (j.withColumn("outcome", outcome)
            .withColumn("first_delivery_id",
                        F.when(F.col("held_form_id").isNull(), F.col("first_delivery_id"))))


def intake_outcomes(door: DataFrame, classified: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per delivery: reject reason or dedup outcome (plus ``extra`` columns
    present on both inputs)."""
    rejects = (door.filter(F.col("verdict") != jb.ACCEPTED)
               .select("delivery_id", F.col("verdict").alias("outcome"),
                       F.lit(None).cast("boolean").alias("synthesised"),
                       F.lit(None).cast("string").alias("session_key"), *extra))
    kept = classified.select(
        "delivery_id", "outcome", "synthesised",
        F.when(~F.col("synthesised"), F.col("session_key")).alias("session_key"), *extra)
    return rejects.unionByName(kept)


def insert_if_absent(winners: DataFrame, held_key_df: DataFrame) -> DataFrame:
    """NEW for winners whose key is not held, else REPLAY of the held form."""
    return (winners.join(held_key_df, "session_key", "left")
            .select("delivery_id", "held_form_id",
                    F.when(F.col("held_form_id").isNull(), F.lit(NEW)).otherwise(F.lit(REPLAY)).alias("action")))


def payload_conflicts(classified: DataFrame) -> DataFrame:
    """Keyed deliveries whose content differs from their key's stored body."""
    return (classified.filter((F.col("outcome") == CONFLICT) & ~F.col("synthesised"))
            .select("delivery_id", "session_key", "first_delivery_id", "held_form_id"))


def duplicate_storm_profile(keyed: DataFrame, min_deliveries: int = 10) -> DataFrame:
    """Sessions delivered at least ``min_deliveries`` times, with distinct bodies."""
    return (keep_rows(keyed, ~F.col("synthesised"))
            .groupBy("session_key")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("payload_hash").alias("distinct_bodies"),
                 F.min("received_at").alias("first_at"),
                 F.max("received_at").alias("last_at"))
            .filter(F.col("deliveries") >= min_deliveries))
