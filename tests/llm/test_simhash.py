import random

import numpy as np
import xxhash

from landfall.llm import simhash
from landfall.llm.simhash import BKTree, near_links, simhash_groups
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words


def brute_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    found = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, radius):
    component = dict.fromkeys(values)
    for start in sorted(values):
        open_ = [start] if component[start] is None else []
        while open_:
            at = open_.pop()
            if component[at] is None:
                component[at] = start
                open_ += [x for x in values if component[x] is None and (values[x] ^ values[at]).bit_count() <= radius]
    return component


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(2)
    long = words(rng, 3000).split(" ")
    near = [" ".join(long[:k] + ["changed"] + long[k + 1:]) for k in range(0, 3000, 150)]
    texts = [*ODD_TEXTS, *near, *near[:4], *[words(rng, 30) for _ in range(40)]]
    values = {k: brute_fingerprint(t) for k, t in enumerate(texts)}
    component = brute_components(values, 2)
    rows = simhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        k: (f"{values[k]:016x}", component[k]) for k in values}
    assert len({component[k] for k in range(len(ODD_TEXTS), len(ODD_TEXTS) + 24)}) < 10


def test_long_texts_hash_in_blocks(monkeypatch):
    text = words(random.Random(3), 500)
    monkeypatch.setattr(simhash, "HASHED_AT_ONCE", 64)
    assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_tree_search_finds_what_comparing_all_finds():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 1 << 12, 400).astype(np.uint64))
    found = {(at, q) for at, near in BKTree(values).search(values, 2) for q in near.tolist()}
    assert found == {(a, b) for a in range(len(values)) for b in range(len(values))
                     if int(values[a] ^ values[b]).bit_count() <= 2}


def test_crowded_buckets_split_into_shards_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 7)
    rng = random.Random(5)
    values = {k: v for k, v in enumerate({rng.getrandbits(9) << 20 for _ in range(90)} | {rng.getrandbits(63) for _ in range(20)})}
    links = near_links(spark.createDataFrame(list(values.items()), "node long, fingerprint long"), 2)
    got = {r.node: r.component for r in simhash.connected(links).collect()}
    assert {k: got.get(k, k) for k in values} == brute_components(values, 2)


def test_long_chains_join_up(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, 160), (3, 3), (500, 501)]
    got = {r.node: r.component for r in simhash.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 7 for k in range(100, 161)}, 501: 500}


def test_rows_without_an_id_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in simhash_groups(df).collect()), key=str) == [
        (4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash_groups(nothing(spark)).count() == 0
