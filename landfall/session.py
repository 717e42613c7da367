"""Session settings the library relies on, and where jobs write their outputs."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# The clock every report is evaluated at unless a caller passes its own.
AS_OF = _dt.datetime(2026, 3, 29, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Settings that results depend on. A JSON object that repeats a key keeps
# its last value (as JavaScript does); without this flag Spark rejects it.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams keep keys forever: on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings that make the plans behave at scale: adaptive execution re-plans
# joins from measured sizes (a broadcast is only chosen after the build side
# has been measured below the threshold), coalesces small shuffle partitions
# and splits skewed ones (the hot idempotency key).
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on. Idempotent."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "landfall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the library's settings, for command-line use and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**SCALE_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (the cluster names it). Only when it is
    unset, as in local tests, a fresh local folder is created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="landfall-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
