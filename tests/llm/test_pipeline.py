import random

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, nothing, words


def test_each_stage_takes_effect_and_keeps_columns(spark, tmp_path):
    rng = random.Random(1)
    good = [words(rng, 80) for _ in range(150)]
    junk = [" ".join(w + "%%%" for w in words(rng, 80).split()) for _ in range(100)]
    looped = words(rng, 6) + " "
    texts = [*good, *junk, *good[:10], good[20] + " and", *ODD_TEXTS, looped * 20]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 150)) for k in range(250)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, str(tmp_path))
        if stage is not corpus_pipeline.training_sequences:
            assert made.columns == docs.columns
            made = spark.createDataFrame(made.toPandas(), docs.schema)
            kept[name] = {r.doc_id for r in made.select("doc_id").collect()}
        docs = made
    assert not kept["quality classifier"] & set(range(150, 250)) and set(range(150)) <= kept["quality classifier"]
    assert len(texts) - 1 not in kept["quality rules"]
    assert kept["exact dedup"] & {0, 250} == {250} and set(range(10, 150)) <= kept["exact dedup"]
    assert {r.doc_id for r in docs.collect()} == kept["SimHash near-dedup"] >= set(range(10, 150))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_no_documents(spark, tmp_path):
    nothing(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_without_or_with_the_same_id_are_documents_of_their_own(spark, tmp_path):
    rng = random.Random(2)
    one, other = words(rng, 80), words(rng, 90)
    rows = [(i, one) for i in (None, None, 7, 7, 8)] + [(7, other), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x", 1) for i, t in rows], nothing(spark).schema).repartition(3)
    for stage in (corpus_pipeline.one_of_equal_texts, corpus_pipeline.one_of_near_duplicates):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and sorted(str(r.text) for r in kept.collect()) == sorted([one, other, "None"])
