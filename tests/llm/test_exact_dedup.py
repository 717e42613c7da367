import hashlib
import random
from collections import defaultdict

import pytest

from landfall.llm.exact_dedup import distinct_documents, exact_duplicates
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_texts_byte_for_byte(spark, keep):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *ODD_TEXTS[3:9], *[words(rng, 40) for _ in range(30)], *["same again"] * 40, words(rng, 20_000)]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    choose = min if keep == "smallest" else max
    expected = {doc_id: (choose(ids), len(ids), doc_id == choose(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for doc_id in ids}
    rows = exact_duplicates(documents(spark, texts), keep=keep).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(texts)


def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr("landfall.llm.exact_dedup.F.md5", lambda c: F.lpad(F.hex(F.length(c)), 32, "0"))
    rows = exact_duplicates(documents(spark, ["ab", "cd", "ab", "cd", "ef", "xyz", "cd"])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [
        (0, 0, 2), (1, 1, 3), (2, 0, 2), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 1, 3)]
    assert sorted(r.doc_id for r in distinct_documents(documents(spark, ["ab", "cd", "ab", "cd", "ef"])).collect()) == [0, 1, 4]


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = exact_duplicates(df).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str) == [
        (4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 2, True), (None, None, 2, True)]
    assert exact_duplicates(nothing(spark)).count() == 0


@pytest.mark.parametrize("keep, want", [("smallest", [(1, None), (7, "a"), (None, "b")]), ("largest", [(3, ""), (8, "a"), (None, "b")])])
def test_one_row_of_every_text_stays(spark, keep, want):
    rows = [(None, "a"), (None, "a"), (7, "a"), (7, "a"), (8, "a"), (None, "b"), (None, "b"), (3, ""), (1, None)]
    df = spark.createDataFrame([(i, "h", t, "r") for i, t in rows], "doc_id long, hash string, text string, row string").repartition(4)
    found = distinct_documents(df, keep=keep)
    assert found.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(want, key=str)
    assert distinct_documents(nothing(spark)).count() == 0
