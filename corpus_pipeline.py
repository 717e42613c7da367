"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps with all their columns; the last one returns where every piece of every
remaining document lies in the training sequences. Every row is a document of
its own, also if its id is null or repeated; rows that are equal leave one. A
null text counts as empty. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import exact_dedup, simhash
from landfall.llm.packing import pack_documents
from landfall.llm.quality_model import fit_quality
from landfall.llm.quality_rules import clean_documents
from landfall.llm.queries import GOOD_SCORE, HELD_OUT
from landfall.llm.staging import staged
from landfall.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose quality score is good enough."""
    model = fit_quality(docs, read_table(spark, source_dir, "labels").where(f"not ({HELD_OUT})"))
    return docs.where(model.column("text") >= GOOD_SCORE)


def within_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without their boilerplate lines."""
    return clean_documents(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.distinct_documents(docs, keep="largest")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.distinct_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("exact dedup", one_of_equal_texts),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
