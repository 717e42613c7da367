"""Batch-committed tables: outputs written per batch, visible once they are listed.

Each output of a job is written to ``<root>/<table>/batch=<id>/`` with
overwrite, so replaying a batch rewrites the same files. Tables in ``SHARED``
belong to no single step: each step of a batch has its own folder there, so every
job adds to one ``attempts``, ``events`` or ``target`` table. After all outputs of
one step are written, their folders are added to the manifest of the root in one
change, so they become visible together or not at all. Readers take the folders
that the manifest lists and look at no others. A step that runs again first
withdraws its folders.

A table can also be rewritten as a whole (``replace``): the new rows go to a
folder of their own, a snapshot, which then takes the place of all folders up to a
batch. Readers see the old content or the new one. ``merge_small`` uses this to
keep the number of folders low.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import manifest

SHARED = frozenset({"attempts", "events", "target", "outbox", "sends"})

# A table of this many folders is worth merging.
MANY_FOLDERS = 64


def batch_path(root: str, table: str, batch_id: int, step: str | None = None) -> str:
    if (table in SHARED) != (step is not None):
        raise ValueError(f"a step is named for shared tables only, not for {table!r}" if step else f"{table!r} is shared: name the step")
    path = f"{root.rstrip('/')}/{table}/batch={int(batch_id)}"
    return f"{path}/step={step}" if step else path


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, step: str | None = None,
                partition_by: list[str] | None = None) -> None:
    """Write (or rewrite) one batch of a table; of a shared one, what ``step`` adds to it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(root, table, batch_id, step))


def commit(spark: SparkSession, root: str, batch_id: int, outputs: list[str]) -> None:
    """Make the outputs of one step of a batch visible; called last. The first output names the step."""
    batch_id, step = int(batch_id), outputs[0]
    added = [{"table": table, "batch": batch_id, "step": step} for table in outputs]

    def edit(listed: list[dict]) -> list[dict]:
        for old in listed:
            if "snapshot" in old and old["table"] in outputs and old["batch"] >= batch_id:
                raise ValueError(f"{old['table']} was rewritten up to batch {old['batch']}; batch {batch_id} cannot be added to it any more")
        return [old for old in listed if "snapshot" in old or (old["batch"], old["step"]) != (batch_id, step)] + added

    manifest.change(spark, root, edit)


def withdraw(spark: SparkSession, root: str, batch_id: int, step: str) -> None:
    """Before a step writes again: hide what it committed earlier, if anything."""
    manifest.change(spark, root, lambda listed: [
        old for old in listed if "snapshot" in old or (old["batch"], old["step"]) != (int(batch_id), step)])


def _of_table(spark: SparkSession, root: str, table: str) -> list[dict]:
    return [entry for entry in manifest.entries(spark, root) if entry["table"] == table]


def is_committed(spark: SparkSession, root: str, table: str) -> bool:
    """Whether any step has committed rows of a table, even none."""
    return bool(_of_table(spark, root, table))


def _rows(spark: SparkSession, root: str, table: str, listed: list[dict], schema: str | None) -> DataFrame:
    """The rows of some listed folders of a table, with a ``batch`` column."""
    base = f"{root.rstrip('/')}/{table}"
    reader = lambda: spark.read if schema is None else spark.read.schema(f"{schema}, batch long")
    folders = [batch_path(root, table, e["batch"], e["step"] if table in SHARED else None) for e in listed if "snapshot" not in e]
    parts = [reader().parquet(f"{base}/{e['snapshot']}") for e in listed if "snapshot" in e]
    if folders:
        parts.append(reader().option("basePath", base).parquet(*folders).drop("step"))
    if not parts:
        return (spark.createDataFrame([], f"{schema}, batch long") if schema is not None
                else spark.read.option("basePath", base).parquet(base).drop("step").limit(0))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def read_committed(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame:
    """All that is committed of a table now, with a ``batch`` column.

    Without a ``schema`` the table must exist; with one, a table that was never
    written is empty.
    """
    return _rows(spark, root, table, _of_table(spark, root, table), schema)


def replace(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Make ``df`` the content of a table up to ``batch_id``, in one step.

    Rows without a ``batch`` column get that of ``batch_id``. The folders replaced
    stay on disk for those who read them now. What a step adds or withdraws
    while ``df`` is written makes the change fail rather than get lost.
    """
    spark, batch_id = df.sparkSession, int(batch_id)
    covered = lambda listed: [e for e in listed if e["table"] == table and e["batch"] <= batch_id]
    before = covered(manifest.entries(spark, root))
    new = {"table": table, "batch": batch_id, "snapshot": f"snapshot-{uuid.uuid4().hex}"}
    rows = df if "batch" in df.columns else df.withColumn("batch", F.lit(batch_id).cast("long"))
    rows.write.parquet(f"{root.rstrip('/')}/{table}/{new['snapshot']}")

    def edit(listed: list[dict]) -> list[dict]:
        if covered(listed) != before:
            raise RuntimeError(f"{table} was changed while it was rewritten; rewrite it again")
        return [e for e in listed if e not in before] + [new]

    manifest.change(spark, root, edit)


def merge_small(spark: SparkSession, root: str, before_batch: int, many: int = MANY_FOLDERS) -> list[str]:
    """Merge the folders of finished batches in every table that has ``many`` of them; the tables merged.

    Rows keep their ``batch``. Spark chooses the number of files by their size.
    """
    finished: dict[str, list[dict]] = {}
    for entry in manifest.entries(spark, root):
        if entry["batch"] < before_batch:
            finished.setdefault(entry["table"], []).append(entry)
    merged = [table for table, listed in finished.items() if len(listed) >= many]
    for table in merged:
        replace(_rows(spark, root, table, finished[table], None).hint("rebalance"), root, table, before_batch - 1)
    return merged


def schema_of(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def with_committed(base: DataFrame, root: str, table: str) -> DataFrame:
    """The rows of ``base`` and those that committed steps have added to a table with its columns."""
    added = read_committed(base.sparkSession, root, table, schema_of(base))
    return base.unionByName(added.select(*base.columns))
