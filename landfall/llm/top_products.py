"""Exact search for the vectors with the highest inner products.

Queries are dealt into blocks and all rows into shards, both by a hash of their
ids. Every block meets every shard in a group of its own, which multiplies them
tile by tile and selects each query's best rows of the shard. The lists of a
query are then merged as a tree, a few shards at a time. No task holds more
than one block and one shard, whatever the number of queries and rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import ship_package
from landfall.llm.vectors import products, usable, whole_rows

BLOCK = SHARD = 262_144     # vectors of a block and of a shard: the larger, the fewer copies are shuffled
TILE = (512, 16_384)        # queries and rows multiplied at once
MERGED_AT_ONCE = 32         # lists of one query
LISTS = "query_id long, shard long, best array<struct<below:bigint,vec_id:bigint>>"
NO_LISTS = pa.schema([("query_id", pa.int64()), ("shard", pa.int64()), ("best", pa.list_(pa.struct([("below", pa.int64()), ("vec_id", pa.int64())])))])


def best_entries(k: int, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> np.ndarray:
    """Which entries are among their query's ``k`` best, by query: highest score first, then smallest id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < k]


def _tile_entries(k: int, scores: np.ndarray, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query in one tile, as query positions, scores and row ids."""
    lowest = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
    mine = np.flatnonzero(np.isin(ids, own))
    scores[:, mine] = np.where(own[:, None] == ids[mine], lowest, scores[:, mine])
    last = max(scores.shape[1] - k, 0)
    bar = np.partition(scores, last, axis=1)[:, last]  # all rows that reach the k-th score, equal ones included
    query, row = np.nonzero((scores >= bar[:, None]) & (scores > lowest))
    entries = query, scores[query, row].astype(np.int64), ids[row]
    kept = best_entries(k, *entries)
    return tuple(e[kept] for e in entries)


def _tiled(k: int, width: int, key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of one shard for each query of one block."""
    if not len(queries) or not len(rows):  # a side without rows has no columns either
        return pa.Table.from_pylist([], NO_LISTS)
    asked, ids = queries["query_id"].to_numpy(), rows["id"].to_numpy()
    found = []
    for first in range(0, len(asked), TILE[0]):
        some = whole_rows(queries["query"].slice(first, TILE[0]), width)
        tiles = [_tile_entries(k, products(some, whole_rows(rows["vector"].slice(at, TILE[1]), width)),
                               asked[first:first + TILE[0]], ids[at:at + TILE[1]]) for at in range(0, len(ids), TILE[1])]
        query, score, vec_id = map(np.concatenate, zip(*tiles))
        kept = best_entries(k, query, score, vec_id)
        found.append((query[kept] + first, score[kept], vec_id[kept]))
    query, score, vec_id = map(np.concatenate, zip(*found))
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    best = pa.StructArray.from_arrays([pa.array(-score), pa.array(vec_id)], ["below", "vec_id"])
    return pa.table({"query_id": asked[query[starts]], "shard": np.full(len(starts), key[1].as_py(), np.int64),
                     "best": pa.ListArray.from_arrays(pa.array(np.append(starts, len(query)), pa.int32()), best)})


def merge_lists(lists: DataFrame, shards: int, k: int, at_once: int = MERGED_AT_ONCE) -> DataFrame:
    """One list of the ``k`` best per query from one list per query and shard."""
    while shards > 1:
        shards = math.ceil(shards / at_once)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / at_once).alias("shard"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
    return lists


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                 block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner products with each query.

    ``is_query`` tells by the id column which rows are queries; all rows but
    those with the query's own id are candidates. Ranks count from 1, and of
    equal scores the smaller id comes first. Components are whole numbers, see
    ``landfall.llm.vectors``, and so are scores. Rows take no part if they have
    no id, no vector, or a component that is null or not finite. Vectors of
    different lengths compare as if the shorter one ended in zeros. A query
    without any candidate has no rows; a row that is there twice counts twice
    as a candidate and once as a query. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    found = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
             .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    n, asking, width = found.agg(F.count(F.lit(1)), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, shards = max(1, math.ceil(asking / block)), max(spark.sparkContext.defaultParallelism, math.ceil(n / shard))
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    queries = (found.where("asks").dropDuplicates(["id"])
               .select(F.col("id").alias("query_id"), F.col("vector").alias("query"), dealt(blocks).alias("block"), every(shards).alias("shard")))
    rows = found.select("id", "vector", every(blocks).alias("block"), dealt(shards).alias("shard"))
    lists = (queries.groupBy("block", "shard").cogroup(rows.groupBy("block", "shard"))
             .applyInArrow(_with_key(partial(_tiled, k, width)), LISTS))
    best = merge_lists(lists, shards, k).select("query_id", F.posexplode("best").alias("place", "b"))
    return best.select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.below")).alias("score"))


def _with_key(tiled):
    """As a plain function of three arguments, by which Spark knows that the group's key is wanted."""
    def of_group(key, queries, rows):
        return tiled(key, queries, rows)

    return of_group
