"""Pack documents into token sequences of a fixed length, wasting as little as possible.

Which pieces share a sequence depends on their lengths alone. So the plan is
made from the counts of each length (at most one number per token of a
sequence, whatever the size of the corpus): starting from the longest piece,
the gap it leaves is filled exactly by one, two or three lengths that are
still available; where no such sum exists, the best-fitting piece goes in and
the search goes on with the smaller gap. The pieces then look up their places
by their rank among pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.staging import ship_package, staged
from landfall.llm.tokens import tokenizer_path, word_encoder

RANKED_TOGETHER = 200_000  # pieces that one task numbers
HANDED_ON = 1_000_000      # ids handed back to Spark at once


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", plain: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids, cut only where longer than ``size``.

    Every document ends with ``end_id``; a null text counts as empty and so is
    that id alone. ``ids`` are little-endian unsigned 32-bit integers, ``start``
    counts the document's ids before the piece. With ``plain``, control strings
    in a text are ordinary text.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, plain)
        for batch in batches:
            rows, held = [], 0
            for at, ids in enumerate(encoder.encode(batch["text"])):
                ids = np.append(ids, end_id).astype("<u4")
                rows += [(at, start // size, start, min(size, len(ids) - start), ids[start:start + size].tobytes())
                         for start in range(0, len(ids), size)]
                if (held := held + len(ids)) >= HANDED_ON or at + 1 == len(batch):
                    from_, *columns = map(list, zip(*rows))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(from_)), *(
                        pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary())))],
                        ["doc_id", "piece", "start", "length", "ids"])
                    rows, held = [], 0

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids binary"))


def _pair(left: np.ndarray, gap: int, most: int) -> list[int] | None:
    """Two available lengths, neither over ``most``, that add up to ``gap``: the most unequal ones."""
    longer = np.arange(min(most, gap - 1), (gap - 1) // 2, -1)
    fits = (left[longer] > 0) & (left[gap - longer] > (2 * longer == gap))
    return [int(longer[k := int(fits.argmax())]), gap - int(longer[k])] if fits.any() else None


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that fill ``gap`` exactly."""
    if left[gap] > 0:
        return [gap]
    if pair := _pair(left, gap, gap - 1):
        return pair
    for first in (np.flatnonzero(left[:gap - 1]))[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        rest = _pair(left, gap - first, first)
        left[first] += 1
        if rest:
            return [first, *rest]
    return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """``(how many sequences, the lengths in each)`` that use up ``counts`` of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for longest in range(size, 0, -1):
        while left[longest]:
            inside, gap = [longest], size - longest
            left[longest] -= 1
            while gap:
                if not (more := exact_fill(left, gap)):
                    best = np.flatnonzero(left[:gap + 1])
                    if not best.size:
                        break
                    more = [int(best[-1])]
                for length in more:
                    left[length] -= 1
                inside += more
                gap -= sum(more)
            uses = Counter(inside)
            again = min(int(left[x]) // n for x, n in uses.items())  # the same filling as often as it lasts
            for length, n in uses.items():
                left[length] -= again * n
            plan.append((1 + again, inside))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """``length, first rank, last rank, first sequence, offset`` of every slot of the plan."""
    used, rows, sequence = Counter(), [], 0
    for times, inside in plan:
        offset = 0
        for length in inside:
            rows.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``length`` must lie between 1 and ``size``; the other columns are carried
    along and only serve to put rows of equal length in an order of their own.
    Offsets in a sequence have no gaps and start at 0. No rows give no rows.
    """
    spark = pieces.sparkSession
    named = pieces.columns
    given = staged(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in given.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if bad := [x for x in counts if x is None or not 0 < x <= size]:
        raise ValueError(f"lengths outside 1 to {size}: {bad[:5]}")
    parts = 1 + sum(counts.values()) // RANKED_TOGETHER
    given = given.withColumn("_part", F.pmod(F.xxhash64(*named), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (given.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
             .select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy("length", "_part").orderBy(*named)
    ranked = (given.withColumn("_rank", F.row_number().over(within) - 1)
              .join(bases, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_base")))
    # One row for each slot of a plan over at most `size` lengths: small however many pieces there are.
    places = spark.createDataFrame(_places(plan_sequences(counts, size)),
                                   "length long, _from long, _to long, _sequence long, offset long")
    return (ranked.join(F.broadcast(places), "length").where("_rank between _from and _to")
            .select(*named, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = 2048) -> DataFrame:
    """Where every piece of every document goes, with the checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_file or tokenizer_path("word_bpe_49k.json"), size)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)
