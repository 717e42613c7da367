"""How filters interact: what each one removes in every order in which they could run.

Only the set of filters that a document fails matters, so documents are counted
by that set first. In a given order a document goes at the smallest position
among the filters that it fails. That step, for every set and every order,
comes from the sets and the positions by minimum, and the counts are scattered
to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import ship_package, staged

SPACES = r"[\x09-\x0D]"
PARTS_AT_ONCE = 200
KINDS = ("n", "good", "toxic")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> list[Column]:
    """Which filters a text fails: too short, repetitive, many capitals, symbols."""
    words = F.filter(F.split(F.regexp_replace(text, SPACES, " "), " "), lambda w: w != "")
    return [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), text.rlike("[#$%&*|]")]


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``orders[o, step]`` (a filter), ``fails[set, filter]`` and ``steps[o, set]``.

    A set that fails nothing has a step behind the last one.
    """
    orders = np.array(list(permutations(range(filters))))
    fails = (np.arange(2 ** filters)[:, None] >> np.arange(filters)) & 1 == 1
    positions = np.argsort(orders, axis=1)  # of each filter in each order
    return orders, fails, np.where(fails, positions[:, None, :], filters).min(axis=2)


def _audited(names: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All orders and steps for each part, from its counts by set of failed filters."""
    size = len(names)
    orders, fails, steps = removal_steps(size)
    order_names = ["".join(names[f] for f in order) for order in orders]
    at = np.arange(len(orders))[:, None]
    failing = fails.T[orders]                                           # [order, step, set]: fails the step's filter
    earlier = failing & (steps[:, None, :] < np.arange(size)[:, None])  # ... and is gone by then
    for batch in batches:
        for first in range(0, batch.num_rows, PARTS_AT_ONCE):
            parts = batch.slice(first, PARTS_AT_ONCE)
            n = parts.num_rows
            counts = np.zeros((len(KINDS), len(fails), n), np.int64)
            sets = parts["sets"]
            rows = np.repeat(np.arange(n), np.diff(sets.offsets.to_numpy()))
            fields = dict(zip((f.name for f in sets.type.value_type), sets.flatten().flatten()))
            for k, kind in enumerate(KINDS):
                counts[k, fields["failed"].to_numpy(), rows] = fields[kind].to_numpy()
            gone = np.zeros((len(KINDS), len(orders), size + 1, n), np.int64)
            np.add.at(gone, (slice(None), at, steps), counts[:, None])
            removed, good, toxic = gone[:, :, :size]
            shares = np.stack([removed[orders == f].sum(axis=0) for f in range(size)])
            found = [counts[0].sum(axis=0) - removed.cumsum(axis=1), removed, earlier.astype(np.int64) @ counts[0],
                     counts[0][1 << orders], good, toxic, shares[orders]]
            yield pa.RecordBatch.from_arrays(
                [parts["part"].take(pa.array(np.repeat(np.arange(n), orders.size))), pa.array(np.repeat(order_names, size).tolist() * n),
                 pa.array(np.tile(np.arange(size, dtype=np.int32) + 1, len(orders) * n)),
                 *(pa.array(np.moveaxis(x, 2, 0).ravel()) for x in found)], ["part", "filter_order", "step", *COUNTS])


def filter_interactions(sets: DataFrame, names: str) -> DataFrame:
    """``part, filter_order, step`` and counts, for every order of the filters in ``names`` (a letter each).

    ``sets(part, failed, n, good, toxic)`` counts the documents of a part by the
    filters that they fail, as bits of ``failed``. Per part, order and step:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (fail its filter
    but went earlier), ``unique_fails`` (fail its filter only), ``good_lost``
    and ``toxic_lost`` of those removed, and ``shapley``, what its filter
    removes summed over all orders.
    """
    ship_package(sets.sparkSession)
    by_part = sets.groupBy("part").agg(F.collect_list(F.struct("failed", *KINDS)).alias("sets"))  # at most one entry per set
    return by_part.mapInArrow(partial(_audited, names), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Audit five filters on documents: A under 50 words, B repeated words, C capitals, D symbols, E copies.

    See ``filter_interactions`` for the result, ``text_failures`` for A to D. A
    document fails E if a document with a smaller id has the same text. A null
    text counts as empty, a null part as the part without a name. Rows that
    repeat an id are no copies of each other, and rows without an id are no
    copies of any. ``labels`` tells by id which documents are good (``quality``
    1) and toxic (``toxic`` 1); a document is if any row of its id says so. No
    documents give no rows. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    failed = sum((F.when(f, 2 ** k).otherwise(0) for k, f in enumerate(text_failures(text))), F.lit(0))
    measured = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), failed.alias("failed"),
                           F.unhex(F.sha2(text, 256)).alias("text_hash"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                            F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = staged(measured.join(marks, "id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    # A text's first id may have very many copies: they are found by text and id together, so no task gets them all.
    firsts = rows.groupBy("text_hash").agg(F.min("id").alias("id"))
    copies = rows.where("id is not null").join(firsts, ["text_hash", "id"], "left_anti")
    by_set = lambda df: df.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    copied = by_set(copies)
    less = copied.select("part", "failed", *(-F.col(k) for k in KINDS))
    counts = by_set(rows).union(less).union(copied.withColumn("failed", F.col("failed") + 16))
    sets = counts.toDF("part", "failed", *KINDS).groupBy("part", "failed").agg(*(F.sum(k).alias(k) for k in KINDS))
    return filter_interactions(sets, "ABCDE")
