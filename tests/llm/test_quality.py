import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import quality_rules as rules
from landfall.llm.quality_model import QualityModel, fit_quality
from landfall.llm.quality_rules import boilerplate_documents, clean_documents, quality_rules
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words


def brute_measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(found)
    return (n, sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            n < 50 or 100 * len(covered) > 50 * n)


def test_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a b a b a b a", "x y z x y z", "| a | b |\n| a | b |\nc", "again " * 200, words(rng, 20_000),
             *[words(rng, n) for n in range(0, 300, 17)], *["\n".join(words(rng, 4) for _ in range(40)) for _ in range(5)]]
    rows = quality_rules(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {k: brute_measures(t) for k, t in enumerate(texts)}
    assert quality_rules(nothing(spark)).count() == 0


def test_only_documents_made_of_boilerplate_are_rejected(spark):
    rng = random.Random(2)
    shared = [words(rng, 30) for _ in range(4)]
    clean = [words(rng, 60) + "\n" + shared[k % 4] for k in range(100)]
    empty = ["\n".join(rng.sample(shared, 4) + [words(rng, 3)]) for _ in range(12)]
    copies = ["\n".join(["their own shared line", "first line of a text with copies " * 3, "and its second line " * 9])] * 60
    docs = documents(spark, clean + empty + copies).drop("source").selectExpr("*", "'one' as source")
    assert {r.doc_id for r in boilerplate_documents(docs).collect()} == set(range(100, 112))


def test_a_menu_in_fixed_order_is_boilerplate(spark):
    rng = random.Random(4)
    menu = "\n".join(f"{word} of this site" for word in "home news sport culture travel money weather contact help imprint".split())
    articles = [f"{menu}\n{words(rng, 90)}\n{words(rng, 90)}" for _ in range(30)]
    bare = [f"{menu}\n{words(rng, 5)}" for _ in range(5)]
    copies = ["\n".join(f"sentence {word} of a text with copies" for word in "one two three four five".split())] * 40
    docs = documents(spark, articles + bare + copies).drop("source").selectExpr("*", "'one' as source")
    assert {r.doc_id for r in boilerplate_documents(docs).collect()} == set(range(30, 35))


def test_long_and_repeated_lines_are_boilerplate_too(spark):
    rng = random.Random(5)
    notice = "this site keeps cookies for the purposes that follow " * 12
    divider = "back to the top of this page of our site"
    articles = [f"{words(rng, 300)}\n{notice}\n{words(rng, 300)}" for _ in range(25)]
    repeats = ["\n".join(f"{words(rng, 30)}\n{divider}" for _ in range(9)) for _ in range(25)]
    bare = [f"{words(rng, 5)}\n{notice}", f"{words(rng, 5)}\n" + f"{divider}\n" * 9]
    docs = documents(spark, articles + repeats + bare).drop("source").selectExpr("*", "'one' as source")
    assert {r.doc_id for r in boilerplate_documents(docs).collect()} == {50, 51}


def test_kept_texts_lose_their_boilerplate_lines_only(spark):
    rng = random.Random(6)
    own = [(words(rng, 60), words(rng, 60) + "\n\n  " + words(rng, 9)) for _ in range(25)]
    texts = [f"Home\nNews  {k}\n\n{a}\nRead on\n{b}\nImprint" for k, (a, b) in enumerate(own)]
    plain = words(rng, 70) + "\n\n" + words(rng, 70) + "\n"
    docs = documents(spark, [*texts, plain, "Home\nNews\n" + words(rng, 3), None]).drop("source").selectExpr("*", "'one' as source")
    want = {k: f"\n{a}\n{b}" for k, (a, b) in enumerate(own)} | {25: plain}
    assert {r.doc_id: r.clean_text for r in quality_rules(docs).collect()} == want | {26: None, 27: None}
    # Rows without an id are judged by their own text.
    clean = clean_documents(docs.selectExpr("cast(null as long) as doc_id", *docs.columns[1:]))
    assert clean.columns == docs.columns and {r.hash: r.text for r in clean.collect()} == want


def test_a_few_documents_may_share_a_line(spark, monkeypatch):
    texts = [f"{a} start\nshared line of the host\n{a} end" for a in "bcdefghi"] + ["shared line of the host"]
    docs = documents(spark, texts).drop("source").selectExpr("*", "cast(null as string) as source")
    assert boilerplate_documents(docs).count() == 0
    monkeypatch.setattr(rules, "MOST_DOCUMENTS", 8)
    assert [r.doc_id for r in boilerplate_documents(docs).collect()] == [8]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    junk = (lambda: " ".join(w + "%%%" for w in words(rng, 60).split()), lambda: words(rng, 50).upper(),
            lambda: " ".join([rng.choice(["tion", "shea", "onnd"])] * 70))
    return [(words(rng, rng.randint(10, 200)), 1) if rng.random() < 0.6 else (rng.choice(junk)(), 0) for _ in range(600)]


def test_scores_of_unseen_texts_are_right_and_calibrated(labelled):
    model = QualityModel(*map(list, zip(*labelled[:400])))
    texts, labels = zip(*labelled[400:])
    scores = model.score(pa.array(texts))
    assert ((scores >= 0.5) == (np.array(labels) == 1)).mean() > 0.97
    assert abs(scores.mean() - np.mean(labels)) < 0.05
    odd = model.score(pa.array(ODD_TEXTS + ["word " * 30_000]))
    assert len(odd) == len(ODD_TEXTS) + 1 and ((odd >= 0) & (odd <= 1)).all()


def test_a_text_scores_the_same_alone_and_among_others(labelled):
    model = QualityModel(*map(list, zip(*labelled[:400])))
    texts = ["", "", "the", "the", "the the", None, "the", *ODD_TEXTS, "a1b2c3d4e5f6g7h8 x", "a1b2c3d4e5f6g7h9 x", *(t for t, _ in labelled[400:420])]
    alone = [model.score(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(model.score(pa.array(texts)), alone, atol=1e-6) and alone[2] == alone[3] == alone[6]


def test_fit_takes_one_text_per_id_and_a_bounded_number_of_bytes(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("landfall.llm.quality_model.QualityModel", lambda texts, labels: seen.append((texts, labels)))
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "long " * 100), (3, None), (4, "unlabelled")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, 0), (3, None), (5, 1)], "doc_id long, quality int")
    fit_quality(docs, labels)
    fit_quality(docs, labels, training_bytes=10)
    assert seen == [(["b", "long " * 100, ""], [1, 1, 0]), (["b", ""], [1, 0])]


def test_fit_reads_labels_by_id_and_scores_as_a_column(spark, labelled):
    docs = documents(spark, [t for t, _ in labelled])
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(labelled[:300])] + [(5, None), (99_999, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    rows = docs.select("doc_id", model.column("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == labelled[r.doc_id][1] for r in rows]) > 0.97
    assert docs.where("false").select(model.column("text")).count() == 0


def test_without_both_labels_the_share_is_the_score(spark):
    assert QualityModel(["a", "b"], [1, 1]).score(pa.array(["x", None])).tolist() == [1, 1]
    empty = fit_quality(nothing(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert empty.score(pa.array(["x"])).tolist() == [0.5]
