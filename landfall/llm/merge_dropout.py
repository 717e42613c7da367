"""SentencePiece encoding with merge-dropout, and decoding.

An encoder that always merges the same way shows a model one spelling of each
word. Here candidate merges wait in an agenda, best first, and each is skipped
with a small probability when its turn comes, anew at each occurrence of a word.
A keyed hash of the text and the word's place decides, so a seed always gives the
same ids and another seed (for another epoch) gives others. A worker remembers
words with the merges skipped in them, so equal draws are merged once.
Decoding restores every text exactly.
"""

from __future__ import annotations

import heapq
import math
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import ship_package
from landfall.llm.tokens import WordEncoder, free_mark

MOST_GAPS = 10  # skips of a word that are written out, in 6 bits each
HANDED_ON = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class MergeDropoutEncoder(WordEncoder):
    """Encodes with a SentencePiece byte-pair model that falls back on bytes and changes no text."""

    def __init__(self, model_file: str, dropout: float, seed: int):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        # The model writes a space as U+2581. Spaces stay spaces here, so that U+2581 itself goes by its bytes.
        self.pieces = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.rank = {piece: -model.get_score(i) for piece, i in self.pieces.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b""] * size
        for piece, i in self.pieces.items():
            self.bytes[i] = piece.encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        # No piece has one of these behind a letter or digit, so no merge reaches across.
        behind = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha() or a.isdecimal()}
        apart = "".join(re.escape(c) for c in string.punctuation if c not in behind)
        self.word_end = rf"([\p{{L}}\p{{Nd}}])([{apart}])" if apart else None
        self.dropout, self.seed = dropout, seed
        self.scale = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        self._forget()

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Cut before each run of spaces, and put behind each word a space and which of its merges are skipped."""
        mark = free_mark(texts)
        whole = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        cut = pc.replace_substring_regex(whole, "([^ ]) ", rf"\1{mark} ")
        if self.word_end:
            cut = pc.replace_substring_regex(cut, self.word_end, rf"\1{mark}\2")
        split = pc.split_pattern(cut, mark)
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        keys = np.array([zlib.crc32(t.as_buffer() or b"", self.seed) for t in texts], np.uint64) << np.uint64(32)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        words = split.flatten()
        skips = self._skips(_mixed(np.repeat(keys, counts) + place.astype(np.uint64)), pc.utf8_length(words).to_numpy(zero_copy_only=False))
        words = pc.binary_join_element_wise(words, pa.array(skips).cast(pa.string()), " ")
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), words)

    def _gaps(self, keys: np.ndarray, k: int) -> np.ndarray:
        """How many merges are made between a word's skips ``k - 1`` and ``k``."""
        drawn = (_mixed(keys + np.uint64(k + 1)) >> np.uint64(11)) + np.uint64(1)
        return np.minimum(np.log(drawn * 2.0 ** -53) * self.scale, 1e9).astype(np.int64)

    def _skips(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per word the gaps between its skips, each plus one in 6 bits; below zero is a key to draw them from.

        A word of n characters has n - 1 merges at most, so few skips are within its reach.
        """
        skips = np.zeros(len(keys), np.int64)
        if not self.dropout:
            return skips
        at = np.flatnonzero((sizes > 1) & (sizes < 64))
        left = sizes[at].astype(np.int64) - 2
        for k in range(MOST_GAPS):
            gaps = self._gaps(keys[at], k)
            reached = gaps <= left
            at, gaps = at[reached], gaps[reached]
            left = left[reached] - gaps
            skips[at] |= (gaps + 1) << 6 * k
        at = np.append(at, np.flatnonzero(sizes >= 64))
        skips[at] = -1 - (keys[at] >> np.uint64(1)).astype(np.int64)
        return skips

    def _read_skips(self, skips: int) -> Iterator[int]:
        """The gaps that ``_skips`` wrote."""
        if skips < 0:
            keys = np.array([(-1 - skips) << 1], np.uint64)
            for first in count(0, 64):
                yield from self._gaps(keys + np.arange(first, first + 64, dtype=np.uint64), 0).tolist()
        while skips:
            yield (skips & 63) - 1
            skips >>= 6

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [self.merge(word, self._read_skips(int(skips))) for word, _, skips in (w.rpartition(" ") for w in words)]

    def merge(self, word: str, gaps: Iterator[int]) -> list[int]:
        """The ids of one word; ``gaps`` are the numbers of merges made before each one that is skipped."""
        ids, rank, n = self.pieces, self.rank, len(word)
        end, start = list(range(1, n + 1)), list(range(n))  # where the part that starts or ends at a place has its other end
        agenda = [(rank[pair], k, k + 1, k + 2) for k, pair in enumerate(map(add, word, word[1:])) if pair in rank]
        heapq.heapify(agenda)
        gap = next(gaps, n)
        while agenda:
            _, left, middle, right = heapq.heappop(agenda)
            if end[left] != middle or end[middle] != right:
                continue  # one of the two parts was merged otherwise
            if not gap:
                gap = next(gaps, n)
                continue
            gap -= 1
            end[left], end[middle], start[right - 1] = right, 0, left
            if left and (merged := word[(first := start[left - 1]):right]) in rank:
                heapq.heappush(agenda, (rank[merged], first, left, right))
            if right < n and (merged := word[left:end[right]]) in rank:
                heapq.heappush(agenda, (rank[merged], left, right, end[right]))
        made, at = [], 0
        while at < n:
            part, at = word[at:end[at]], end[at]
            made += [ids[part]] if part in ids else [self.byte_ids[b] for b in part.encode()]
        return made

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def dropout_encoder(model_file: str, dropout: float, seed: int) -> MergeDropoutEncoder:
    """The worker's encoder, kept between tasks."""
    return MergeDropoutEncoder(model_file, dropout, seed)


def encode_with_dropout(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, lossless`` of every row.

    ``lossless`` tells that the ids decode to the text. Equal texts get equal
    ids. A null text counts as empty and has no ids. Ids of rows may repeat or be
    null. Other columns are not read. No rows give no rows.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model_file, dropout, seed)
        for batch in batches:
            held, total, first = [], 0, 0
            for at, ids in enumerate(encoder.encode(batch["text"]), 1):
                held.append(ids)
                total += len(ids)
                if total < HANDED_ON and at < len(batch):
                    continue
                texts = batch["text"].slice(first, len(held)).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, len(held)),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum([len(x) for x in held])).astype(np.int32),
                                             pa.array(np.concatenate(held), pa.int32())),
                    pa.array([encoder.decode(x.tolist()) == (t or "") for x, t in zip(held, texts)])], ["doc_id", "ids", "lossless"])
                held, total, first = [], 0, at

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {kind}, ids array<int>, lossless boolean"))


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``encoded(doc_id, ids)``, whatever dropout and seed made the ids."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model_file, 0.0, 0)
        for batch in batches:
            texts = [encoder.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
