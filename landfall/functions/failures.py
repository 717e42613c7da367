"""Failure classification: error taxonomy, HTTP status classes and backoff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that will not succeed on a retry; every other code, unknown ones
# included, is treated as transient.
PERMANENT_CODES = ("SCHEMA_VALIDATION_FAILED", "INVALID_DATE_OF_BIRTH",
                   "NAME_UNSPLITTABLE", "GEOCODE_REJECTED")

# Codes reported as validation failures in the audit trail.
VALIDATION_CODES = ("SCHEMA_VALIDATION_FAILED", "INVALID_DATE_OF_BIRTH", "NAME_UNSPLITTABLE")

WORKER_CRASHED = "WORKER_CRASHED"
GEOCODE_UNAVAILABLE = "GEOCODE_UNAVAILABLE"
GEOCODE_REJECTED = "GEOCODE_REJECTED"
SCHEMA_VALIDATION_FAILED = "SCHEMA_VALIDATION_FAILED"
INVALID_DATE_OF_BIRTH = "INVALID_DATE_OF_BIRTH"

TRANSIENT = "TRANSIENT"
PERMANENT = "PERMANENT"

# Retry budget and backoff settings.
MAX_ATTEMPTS = 5
BACKOFF_BASE_MS = 1_000
BACKOFF_MAX_MS = 300_000
BACKOFF_JITTER = 0.25
LEASE_SECONDS = 60


def retryable(code: Column) -> Column:
    """Whether a retry may help; a failure without a code counts as transient."""
    return ~F.coalesce(code.isin(*PERMANENT_CODES), F.lit(False))


def event_type_for(code: Column) -> Column:
    return (F.when(code.isin(*VALIDATION_CODES), F.lit("VALIDATION_FAILED"))
            .when(code.startswith("GEOCODE"), F.lit("GEOCODE_FAILED"))
            .otherwise(F.lit("PROCESSING_FAILED")))


def lookup_failure(status: Column, longitude: Column, latitude: Column) -> Column:
    """null when the lookup succeeded, TRANSIENT or PERMANENT otherwise.

    A missing reply, 429, any 5xx and a 200 without both coordinates are
    transient; any other status is permanent.
    """
    ok = (status == 200) & longitude.isNotNull() & latitude.isNotNull()
    transient = status.isNull() | (status == 429) | (status >= 500) | (status == 200)
    return (F.when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string"))
            .when(transient, F.lit(TRANSIENT))
            .otherwise(F.lit(PERMANENT)))


def backoff_base_ms(failures: Column) -> Column:
    """min(base * 2^max(0, n-1), max) in milliseconds for the n-th consecutive failure."""
    exp = F.greatest(failures - 1, F.lit(0))
    # 2^19 * 1000 already exceeds the cap; bounding the exponent avoids overflow.
    doubled = (F.lit(BACKOFF_BASE_MS) * F.pow(F.lit(2.0), F.least(exp, F.lit(30)))).cast("bigint")
    return F.least(doubled, F.lit(BACKOFF_MAX_MS).cast("bigint")).cast("bigint")


def jitter_fraction(*seed: Column) -> Column:
    """A repeatable pseudo-random fraction in [0, 1) from the seed columns."""
    return F.pmod(F.xxhash64(*seed), F.lit(1 << 20)).cast("double") / F.lit(float(1 << 20))


def backoff_delay_ms(base_ms: Column, *seed: Column) -> Column:
    """base plus up to 25 % jitter, rounded to whole milliseconds."""
    return F.round(base_ms + base_ms * F.lit(BACKOFF_JITTER) * jitter_fraction(*seed)).cast("bigint")


def plus_ms(ts: Column, ms: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + ms * F.lit(1000))
