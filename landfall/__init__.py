"""Record intake on Spark.

Takes in unreliable JSON registration forms as tables or streams: lands every
body before parsing it, dedupes on an idempotency key (first write wins),
validates against a declared contract, detects schema drift, reshapes valid
forms with recorded quality warnings, enriches them from a postcode reply log,
derives each form's lifecycle from an append-only attempt log, and produces the
outbox, the once-only handoff, audit timelines and incident statistics.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and optimises the whole job.
"""

__all__ = ["AS_OF"]

from landfall.session import AS_OF
