import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm import packing, token_store, tokens
from landfall.llm.packing import pack, plan_sequences, token_pieces
from landfall.llm.token_store import Shard, perfect_hash, read_token_files, write_token_files
from landfall.llm.tokens import WordEncoder, tokenizer_path
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words

PRIVATE = "".join(map(chr, range(0xE000, 0xF900)))  # made up: every character that could mark a cut
TEXTS = [*ODD_TEXTS, "a <|endoftext|> b<|startoftext|>c", f"{PRIVATE} is a table \ue000 {PRIVATE[::-1]}", "one \ue001", *[words(random.Random(k), 30 * k) for k in range(40)], "long" * 500, words(random.Random(9), 9000)]


def whole(name, plain=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = plain
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("joined", [7, 1_000_000])
@pytest.mark.parametrize("plain", [True, False])
def test_word_by_word_ids_equal_whole_text_ids(name, joined, plain, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 50)
    monkeypatch.setattr(tokens, "JOINED_AT_ONCE", joined)
    monkeypatch.setattr(tokens, "TEXT_BYTES", 20 * joined)
    encoder = WordEncoder(tokenizer_path(name), plain)
    for _ in range(2):
        assert [[*ids.tolist(), 0] for ids in encoder.encode(pa.array(TEXTS))] == whole(name, plain)
    assert max(map(len, encoder.words.to_pylist())) <= tokens.LONGEST_WORD
    assert not list(encoder.encode(pa.array([], pa.string())))


def test_packed_pieces_hold_every_token_and_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 9)
    rows = pack(token_pieces(documents(spark, TEXTS), tokenizer_path("word_bpe_49k.json"), 256), 256).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length * 4 == len(r.ids) and r.start % 256 == 0
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert [ids[k] for k in range(len(TEXTS))] == whole("word_bpe_49k.json")
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1 + -(-sum(map(len, ids.values())) // 256)


def test_plan_uses_each_length_as_often_as_it_occurs():
    rng = random.Random(6)
    for size in (8, 50, 300):
        counts = Counter(min(size, int(rng.paretovariate(0.8))) for _ in range(2000))
        plan = plan_sequences(dict(counts), size)
        used = Counter()
        for times, inside in plan:
            assert times > 0 and sum(inside) <= size
            for length in inside:
                used[length] += times
        assert used == counts
        assert sum(times for times, _ in plan) <= 1 + -(-sum(k * n for k, n in counts.items()) // size)


def test_plan_fills_gaps_with_singles_pairs_and_triples():
    assert plan_sequences({70: 2, 30: 2}, 100) == [(2, [70, 30])]
    assert plan_sequences({70: 1, 20: 1, 10: 1}, 100) == [(1, [70, 20, 10])]
    assert plan_sequences({60: 1, 20: 1, 13: 1, 7: 1, 39: 0}, 100) == [(1, [60, 20, 13, 7])]
    assert plan_sequences({}, 100) == []


def test_token_files_round_trip_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_BYTES", 4000)
    folder, shards = write_token_files(documents(spark, TEXTS, first=-20), tokenizer_path("byte_bpe_50k.json"), f"file://{tmp_path}/tokens")
    expected, start = [], 0
    for doc_id, ids in enumerate(whole("byte_bpe_50k.json"), -20):
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(folder, shards).collect())) == expected
    row = next(r for r in shards.collect() if r.first_key <= 30 <= r.last_key)
    shard = Shard(folder, row.file)
    assert shard.get(30).tolist() == whole("byte_bpe_50k.json")[50]
    assert shard.get(10_000) is None and shard.get(row.first_key - 1) is None


def test_token_files_with_missing_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a b"), (4, "c"), (4, None), (9, "d"), (None, "e")], "doc_id long, text string")
    rows = read_token_files(*write_token_files(df, tokenizer_path("byte_bpe_50k.json"))).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.start)] == [None, None, 4, 4, 9]
    assert read_token_files(*write_token_files(nothing(spark), tokenizer_path("byte_bpe_50k.json"))).count() == 0


def test_pieces_of_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (4, "c"), (4, "c"), (4, None)], "doc_id long, text string")
    assert pack(token_pieces(df, tokenizer_path("word_bpe_49k.json"))).count() == 4
    assert pack(token_pieces(nothing(spark), tokenizer_path("word_bpe_49k.json"))).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_perfect_hash_gives_every_key_a_slot_of_its_own(n):
    keys = np.random.default_rng(7).choice(10**9, n, replace=False).astype(np.int64)
    assert sorted(perfect_hash(keys)[1].tolist()) == list(range(n))
