import random
from collections import Counter

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from landfall.llm.merge_dropout import MergeDropoutEncoder, decode_ids, encode_with_dropout
from landfall.llm.tokens import tokenizer_path
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words

FILE = tokenizer_path("piece_bpe_32k.model")
TEXTS = [*ODD_TEXTS, "   ", "a   b", "<0x41> <s> </s>", "low▁line ▁", "long" * 2000, *[words(random.Random(k), 200) for k in range(12)]]


def encode(texts, dropout, seed=1):
    return [ids.tolist() for ids in MergeDropoutEncoder(FILE, dropout, seed).encode(pa.array(texts, pa.string()))]


def test_without_dropout_ids_are_those_of_the_library():
    plain = [t for t in TEXTS if t and "▁" not in t and "<" not in t]
    assert encode(plain, 0) == SentencePieceProcessor(model_file=FILE).encode(plain)


def test_every_segmentation_decodes_to_its_text():
    encoder = MergeDropoutEncoder(FILE, 0, 1)
    made = {seed: encode(TEXTS, 0.1, seed) for seed in (1, 2)}
    for ids in (*made.values(), encode(TEXTS, 0.999), encode(TEXTS, 0)):
        assert [encoder.decode(x) for x in ids] == [t or "" for t in TEXTS]
    assert made[1] != made[2] and made[1] == encode(TEXTS, 0.1, 1)


def test_dropout_varies_words_within_a_text_by_about_its_share():
    text = "theater garden window morning another reading " * 300
    ids, whole, full = (encode([text], dropout)[0] for dropout in (0.1, 0, 1))
    assert len(whole) < len(ids) < len(full)
    steps = encode([" ".join(words(random.Random(1), 5000).split())], 0.1)[0], encode([" ".join(words(random.Random(1), 5000).split())], 0)[0]
    assert 1.02 < len(steps[0]) / len(steps[1]) < 1.6


def test_occurrences_of_a_word_vary_as_those_of_the_library():
    encoder, library, n = MergeDropoutEncoder(FILE, 0.1, 1), SentencePieceProcessor(model_file=FILE), 20_000
    for word in ("other", "window", "information"):
        seen, ids = Counter(), []
        for i in [*next(encoder.encode(pa.array([" ".join([word] * n)]))).tolist(), None]:
            if ids and (i is None or encoder.bytes[i].startswith(b" ")):
                seen[tuple(ids)] += 1
                ids = []
            ids.append(i)
        want = Counter(tuple(library.encode(word, enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(n))
        assert seen.total() == n and len(seen) > 3
        assert all(abs(seen[x] - want[x]) < 0.02 * n for x in seen | want)


def test_tables_round_trip(spark):
    encoded = encode_with_dropout(documents(spark, TEXTS), FILE)
    assert {r.doc_id: r.text for r in decode_ids(encoded, FILE).collect()} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert encoded.where("lossless").count() == len(TEXTS)
    assert encode_with_dropout(nothing(spark), FILE).count() == 0
