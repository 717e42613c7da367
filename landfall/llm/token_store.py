"""Token files with constant-time access by document key.

A shard file holds the raw ids of its documents one after another, then an
index and a fixed-size footer:

    ids        little-endian unsigned integers, 2 bytes each if the vocabulary allows, else 4
    keys       int64 per document, ascending
    starts     uint64 per document and one more: ids before it in the shard
    pilots     int32 per bucket of the perfect hash
    prints     uint32 per distinct key: fingerprint, to refuse keys that are not there
    first      uint32 per distinct key: its first document
    footer     magic, width of an id, rows, rows without a key, distinct keys, buckets, ids

A key's bucket and that bucket's pilot give the one slot that can hold it, so
a look-up reads one pilot and one slot whatever the number of documents.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.staging import ship_package, staged
from landfall.llm.tokens import word_encoder
from landfall.session import run_folder

MAGIC = b"LFTOKEN1"
FOOTER = struct.Struct("<8s6Q")
SHARD_BYTES = 64 * 1024 * 1024
PER_BUCKET = 4
TRIED_AT_ONCE = 64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finishing steps of SplitMix64)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots, and each key's slot, such that the n distinct keys fill n slots exactly.

    Crowded buckets choose first. A bucket of one key stores its slot outright,
    as ``-1 - slot``.
    """
    n = len(keys)
    hashed = _mix(keys.view(np.uint64))
    pilots = np.zeros(max(1, -(-n // PER_BUCKET)), np.int32)
    slots, taken = np.zeros(n, np.int64), np.zeros(n, bool)
    order = np.argsort(bucket := hashed % np.uint64(len(pilots)), kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
    groups.sort(key=len, reverse=True)
    alone = [g for g in groups if len(g) == 1]
    for group in groups[:len(groups) - len(alone)]:
        pilot = 0
        while True:
            tried = np.arange(pilot, pilot + TRIED_AT_ONCE, dtype=np.uint64)
            at = (_mix(hashed[group][None, :] ^ _mix(tried)[:, None]) % np.uint64(n)).astype(np.int64)
            apart = (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
            if (good := np.flatnonzero(apart & ~taken[at].any(axis=1))).size:
                break
            pilot += TRIED_AT_ONCE
        pilots[int(bucket[group[0]])] = pilot + int(good[0])
        slots[group] = at[good[0]]
        taken[slots[group]] = True
    for group, slot in zip(alone, np.flatnonzero(~taken)):
        pilots[int(bucket[group[0]])] = -1 - slot
        slots[group] = slot
    return pilots, slots


def _files(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class ShardWriter:
    """Writes documents, in ascending order of their keys, to one shard file."""

    def __init__(self, folder: str, width: int):
        files, at = _files(folder)
        files.create_dir(at, recursive=True)
        self.name = f"{uuid.uuid4().hex}.tokens"  # a repeated task writes a file of its own
        self.file = files.open_output_stream(f"{at}/{self.name}")
        self.width, self.keys, self.starts = width, [], [0]

    def add(self, key: int | None, ids: bytes) -> None:
        self.file.write(ids)
        self.keys.append(key)
        self.starts.append(self.starts[-1] + len(ids) // self.width)

    def close(self) -> dict:
        without = sum(k is None for k in self.keys)  # they come first
        keys = np.array([k or 0 for k in self.keys], np.int64)
        distinct, first = np.unique(keys[without:], return_index=True)
        pilots, slots = perfect_hash(distinct)
        prints, rows = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.uint32)
        prints[slots], rows[slots] = _mix(distinct.view(np.uint64)) >> np.uint64(32), first + without
        for part in (keys, np.array(self.starts, np.uint64), pilots, prints, rows):
            self.file.write(part.tobytes())
        self.file.write(FOOTER.pack(MAGIC, self.width, len(keys), without, len(distinct), len(pilots), self.starts[-1]))
        self.file.close()
        return {"file": self.name, "first_key": None if without else self.keys[0], "last_key": self.keys[-1],
                "documents": len(keys), "tokens": self.starts[-1]}


class Shard:
    """Reads a shard file; ``get`` takes a key, ``ids`` a document's place."""

    def __init__(self, folder: str, name: str):
        files, at = _files(folder)
        self.file = files.open_input_file(f"{at}/{name}")
        self.file.seek(self.file.size() - FOOTER.size)
        magic, self.width, self.rows, self.without, distinct, buckets, tokens = FOOTER.unpack(self.file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        self.file.seek(tokens * self.width)

        def part(kind, n):
            return np.frombuffer(self.file.read(n * np.dtype(kind).itemsize), kind)

        self.keys, self.starts = part(np.int64, self.rows), part(np.uint64, self.rows + 1).astype(np.int64)
        self.pilots, self.prints, self.first = part(np.int32, buckets), part(np.uint32, distinct), part(np.uint32, distinct)

    def ids(self, row: int) -> np.ndarray:
        begin, end = int(self.starts[row]), int(self.starts[row + 1])
        self.file.seek(begin * self.width)
        return np.frombuffer(self.file.read((end - begin) * self.width), f"<u{self.width}")

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or -1 where the shard has none."""
        if not len(self.prints):
            return np.full(len(keys), -1)
        hashed = _mix(np.asarray(keys, np.int64).view(np.uint64))
        pilots = self.pilots[(hashed % np.uint64(len(self.pilots))).astype(np.int64)].astype(np.int64)
        moved = (_mix(hashed ^ _mix(np.maximum(pilots, 0).view(np.uint64))) % np.uint64(len(self.prints))).astype(np.int64)
        slots = np.where(pilots < 0, -1 - pilots, moved)
        return np.where(self.prints[slots] == hashed >> np.uint64(32), self.first[slots].astype(np.int64), -1)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the (first) document with this key."""
        row = int(self.places(np.array([key]))[0])
        return None if row < 0 or self.keys[row] != key else self.ids(row)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text", plain: bool = False) -> tuple[str, DataFrame]:
    """Encode whole texts and write them in ascending order of their ids.

    Returns the folder and its list of shards: ``file, first_key, last_key,
    documents, tokens`` and ``start``, the ids in all shards before it. Ids of
    documents are integers. Each document ends with ``end_id``; a null text
    counts as empty. Rows without an id come first and can be read by place
    only. Rows that repeat an id are all stored, next to each other; a look-up
    gives the first. No rows give no shards. ``folder`` must be open to all
    executors; by default it is a new one under the checkpoint folder. With
    ``plain``, control strings in a text are ordinary text.
    """
    ship_package(docs.sparkSession)
    folder = folder or run_folder(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, plain)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        shard, last, shards = None, None, []
        for batch in batches:
            for key, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                if shard and shard.starts[-1] * width >= SHARD_BYTES and key != last:  # a key's rows stay together
                    shards.append(shard.close())
                    shard = None
                shard = shard or ShardWriter(folder, width)
                shard.add(key, np.append(ids, end_id).astype(f"<u{width}").tobytes())
                last = key
        if shard:
            shards.append(shard.close())
        yield pa.RecordBatch.from_pylist(shards, pa.schema([("file", pa.string()), *(
            (c, pa.int64()) for c in ("first_key", "last_key", "documents", "tokens"))]))

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    shards = staged(ordered.mapInArrow(run, "file string, first_key long, last_key long, documents long, tokens long"), "token-shards")
    before = Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return folder, shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(folder: str, shards: DataFrame) -> DataFrame:
    """Every stored document: ``doc_id, start, n_tokens, ids_crc32``, found through the shards' indexes.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                shard = Shard(folder, name)
                rows = np.arange(shard.rows)
                again = np.append(False, shard.keys[1:] == shard.keys[:-1]) & (rows > shard.without)
                keyed = (rows >= shard.without) & ~again
                if (shard.places(shard.keys[keyed]) != rows[keyed]).any():
                    raise ValueError(f"{name}: the index does not lead to its documents")
                sums = [zlib.crc32(shard.ids(row).astype("<u4").tobytes()) for row in rows.tolist()]
                keys = pd.array(shard.keys, "Int64")
                keys[:shard.without] = pd.NA
                yield pd.DataFrame({"doc_id": keys, "start": start + shard.starts[:-1],
                                    "n_tokens": np.diff(shard.starts), "ids_crc32": sums})

    return (shards.select("file", "start").repartition(max(1, shards.count()), "file")  # a task for each shard
            .mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
