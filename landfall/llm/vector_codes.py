"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted by Lloyd's rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts. A part keeps the distance to its
entry between rounds. While that entry stays where it is, only entries that
moved can be nearer, so only they are compared; other parts look at the whole
codebook again. Later rounds, in which few entries move, cost little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import ship_package, staged
from landfall.llm.vectors import SCALE, products, usable

PARTS, ENTRIES, ROUNDS = 4, 256, 4


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance; of equally near ones the first."""
    far = (rows ** 2).sum(axis=1)[:, None] - 2 * products(rows, entries).astype(np.int64) + (entries ** 2).sum(axis=1)
    nearest = far.argmin(axis=1)
    return nearest, far[np.arange(len(rows)), nearest]


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, far: np.ndarray) -> None:
    """Bring ``code`` and ``far`` (distance) of each row up to date after the entries in ``moved`` changed."""
    again = moved[code]
    if again.any():
        code[again], far[again] = nearest_entries(rows[again], entries)
    fixed, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(fixed) and len(active):
        nearest, distance = nearest_entries(rows[fixed], entries[active])
        nearest = active[nearest]
        nearer = (distance < far[fixed]) | ((distance == far[fixed]) & (nearest < code[fixed]))
        code[fixed[nearer]], far[fixed[nearer]] = nearest[nearer], distance[nearer]


def _matrix(lists: pa.Array, n: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).ravel()).cast(kind)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), flat)


def _assigned(books: np.ndarray, moved: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over the vectors; ``moved`` is None in the first, when no part has an entry yet."""
    for batch in batches:
        if not (n := batch.num_rows):
            continue
        rows = _matrix(batch["whole"], n).reshape(n, len(books), -1)
        if moved is None:
            found = [nearest_entries(rows[:, p], book) for p, book in enumerate(books)]
            codes, far = (np.stack(x, axis=1) for x in zip(*found))
        else:
            codes, far = _matrix(batch["codes"], n).astype(np.int64), _matrix(batch["far"], n).copy()
            for p, book in enumerate(books):
                code, distance = codes[:, p].copy(), far[:, p].copy()
                reassign(rows[:, p], book, moved[p], code, distance)
                codes[:, p], far[:, p] = code, distance
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["whole"], _lists(codes, pa.int32()), _lists(far, pa.int64())],
                                         ["id", "label", "whole", "codes", "far"])


def _sums(shape: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many parts each entry has in this partition, and their sums: one row per entry in use."""
    parts, entries, size = shape
    sums, counts = np.zeros(parts * entries * size, np.int64), np.zeros(parts * entries, np.int64)
    for batch in batches:
        if n := batch.num_rows:
            at = _matrix(batch["codes"], n) + entries * np.arange(parts)
            counts += np.bincount(at.ravel(), minlength=len(counts))
            np.add.at(sums, (at[:, :, None] * size + np.arange(size)).ravel(), _matrix(batch["whole"], n).ravel())
    used = np.flatnonzero(counts)
    if len(used):
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums.reshape(-1, size)[used], pa.int64())],
                                         ["entry", "n", "sums"])


def _moved_books(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    size = books.shape[2]
    sums = coded.select("codes", "whole").mapInArrow(partial(_sums, books.shape), "entry long, n long, sums array<long>")
    means = books.reshape(-1, size).copy()
    # One row per entry of the codebooks, whatever the number of vectors.
    for row in sums.groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("sums")[k]) for k in range(size))).collect():
        means[row[0]] = np.array(row[2:], np.int64) // row[1]
    return means.reshape(books.shape)


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``id, label, codes, far`` of every vector, and the codebooks as ``[part, entry, component]``.

    ``codes`` are the entries of the vector's parts and ``far`` the squared
    distances to them. The codebooks start with the vectors of the smallest
    ids. Components are whole numbers, see ``landfall.llm.vectors``. Rows whose
    vector is null, or holds a component that is null or not finite, are left
    out. Vectors that are shorter than the longest, or cannot be cut into equal
    parts, count as ending in zeros. Rows without an id come after all others
    where the codebooks start. Rows that repeat are coded like any other. No
    vectors give no rows and empty codebooks. Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    found = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
             .where(usable(F.col("vector"))))
    longest = found.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-max(longest, 1) // parts) * parts
    whole = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
    coded = found.select("id", "label", padded.alias("whole"), F.lit(None).cast("array<int>").alias("codes"),
                         F.lit(None).cast("array<long>").alias("far"))
    first = coded.orderBy(F.col("id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    books = np.array([r.whole for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    moved = None
    for k in range(rounds + 1):
        coded = staged(coded.mapInArrow(partial(_assigned, books, moved), coded.schema), "vector-codes")
        if k < rounds and len(first):
            before, books = books, _moved_books(coded, books)
            moved = (books != before).any(axis=2)
    return coded.select("id", "label", "codes", "far"), books


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    ``code`` has two hex digits per part, ``error`` is the squared distance
    between the vector and what its code stands for, ``label_error`` the sum
    over all vectors with an equal label, and the hash tells codebooks apart.
    """
    coded, books = vector_codes(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    error = F.aggregate("far", F.lit(0).cast("long"), lambda total, far: total + far)
    rows = coded.select(F.col("id").alias("vec_id"), "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
                        error.alias("error"))
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (rows.alias("v").join(labels.alias("l"), F.expr("v.label <=> l.label"))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
