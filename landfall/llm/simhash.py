"""SimHash near-duplicates, found in BK-trees of fingerprints.

A fingerprint keeps, for each of 64 bits, whether most word shingles have it
set in their hash. Two fingerprints within ``radius`` bits of each other agree
in at least two of ``radius + 2`` equal blocks, so each is filed once under
every pair of its blocks, and whatever links within the radius meets in one
bucket. Each bucket becomes a BK-tree (children keyed by their distance to the
parent); a search follows only the edges within the radius. A crowded bucket
is split into shards of bounded size, and every pair of shards is searched in
a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected
from landfall.llm.staging import ship_package, staged

SEED = 42
SHARD = 20_000       # fingerprints in one tree
HASHED_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    ones = np.zeros(64, np.int64)
    for at in range(0, total, HASHED_AT_ONCE):
        some = min(HASHED_AT_ONCE, total - at)
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s, _ in zip(shingles, range(some))), np.uint64, some)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(some, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": made.view(np.int64)})

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"doc_id {id_type}, fingerprint long"))


class BKTree:
    """Distinct fingerprints; each child hangs on the edge named by its distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        plain = values.tolist()
        for new in range(1, len(plain)):
            at = 0
            while (far := (plain[new] ^ plain[at]).bit_count()) in self.children[at]:
                at = self.children[at][far]
            self.children[at][far] = new

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For tree entries with matches: the entry and the positions of the queries within the radius."""
        open_ = [(0, np.arange(len(queries)))] if len(self.values) and len(queries) else []
        while open_:
            at, who = open_.pop()
            far = np.bitwise_count(queries[who] ^ self.values[at]).astype(np.int64)
            if (near := who[far <= radius]).size:
                yield at, near
            for edge, child in self.children[at].items():
                if (on := who[np.abs(far - edge) <= radius]).size:
                    open_.append((child, on))


def _links(values: np.ndarray, nodes: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int) -> list[tuple]:
    """Links that join whatever is connected among one task's fingerprints: one less than members each."""
    parent = np.arange(len(values))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    label = parent.copy()
    members, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
    for at, near in BKTree(values[members]).search(values[queries], radius):
        met = np.append(queries[near], members[at])
        roots = {root(x) for x in np.unique(label[met]).tolist()}
        top = min(roots)
        for x in roots:
            parent[x] = top
        label[met] = top
    ends = [(x, root(x)) for x in range(len(values))]
    return [(nodes[x], nodes[top]) for x, top in ends if x != top]


def _search_buckets(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            same = ~rows.duplicated(["bucket", "low", "high"], keep=False)
            rows = rows[~same]
            found = []
            keys = rows[["bucket", "low", "high"]].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
            values, nodes = rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy()
            home, low, high = (rows[c].to_numpy() for c in ("home", "low", "high"))
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    found += _links(values[a:b], nodes[a:b], home[a:b] == low[a:b], home[a:b] == high[a:b], radius)
            return pd.DataFrame(found, columns=["a", "b"])

        held = None
        for batch in batches:  # sorted by task; the last one of a batch may go on in the next
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[["bucket", "low", "high"]] == rows[["bucket", "low", "high"]].iloc[-1]).all(axis=1)
            held = rows[last]
            yield solve(rows[~last])
        if held is not None:
            yield solve(held)

    return run


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint``s of ``nodes(node, fingerprint)`` within the radius."""
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]

    def block(k: int):
        return F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - edges[k + 1]), 64 - edges[k + 1] + edges[k])

    filed = nodes.select("node", "fingerprint", F.explode(F.array(*(
        F.xxhash64(F.lit(n), block(i), block(j)) for n, (i, j) in enumerate(combinations(range(blocks), 2))))).alias("bucket"))
    crowded = (filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARD)
               .select("bucket", F.ceil(F.col("n") / SHARD).alias("shards")))
    dealt = (filed.join(crowded, "bucket", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
             .withColumn("home", F.pmod(F.xxhash64("fingerprint"), "shards"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
             .select("bucket", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"),
                     "home", "node", "fingerprint"))
    id_type = nodes.schema["node"].dataType.simpleString()
    return (dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "fingerprint")
            .mapInPandas(_search_buckets(radius), f"a {id_type}, b {id_type}"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents link when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest id reachable over links, the document's own
    included. ``fingerprint`` is 16 hex digits. Null and empty texts have
    fingerprint zero and link like any other. Rows that repeat an id each get a
    result. Rows without an id take part through their fingerprint only: they
    get the component of equal fingerprints that have an id, else null. Other
    columns are not read. No rows give no rows.
    """
    made = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = staged(made.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected(near_links(nodes, radius))
    found = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (made.join(found, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def distinct_documents(docs: DataFrame, text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of every group of near-duplicates, with all its columns.

    Every row counts by itself, also if it repeats another or has no id. Which
    row of a group stays follows from their order in the table.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    groups = simhash_groups(rows.select("row", F.col("document")[text_col].alias("text")), "row", "text", shingle, radius)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return rows.join(others, "row", "left_anti").select("document.*")
