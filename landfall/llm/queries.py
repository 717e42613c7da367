"""One function per report over the corpus tables; each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.chat import conversation_digests, format_turns
from landfall.llm.exact_dedup import exact_duplicates
from landfall.llm.filter_audit import audit_filters
from landfall.llm.html_text import fit_main_text
from landfall.llm.merge_dropout import encode_with_dropout
from landfall.llm.packing import pack_documents
from landfall.llm.quality_model import fit_quality
from landfall.llm.quality_rules import quality_rules
from landfall.llm.simhash import simhash_groups
from landfall.llm.token_store import read_token_files, write_token_files
from landfall.llm.tokens import tokenizer_path
from landfall.llm.top_products import top_products
from landfall.llm.vector_codes import coded_vectors
from landfall.sources.tables import read_table

GOOD_SCORE = 0.3
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"  # a fifth of the labels only measures the model


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays: the latest."""
    return exact_duplicates(read_table(spark, source_dir, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and its group of near-duplicates."""
    return simhash_groups(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to indexed binary files and read them back."""
    return read_token_files(*write_token_files(read_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the labels of held-out documents."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality(docs, read_table(spark, source_dir, "labels").where(f"not ({HELD_OUT})"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    return quality_rules(read_table(spark, source_dir, "documents"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read them back: per conversation, digests of what was found."""
    return conversation_digests(format_turns(turns, tokenizer_path("byte_bpe_50k.json")), tokenizer_path("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, source_dir, "pages")
    return (pages.select("page_id", "url", fit_main_text().column("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def dropout_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SentencePiece ids with merge-dropout, and whether they decode to its text."""
    return encode_with_dropout(read_table(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they could run."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, and how much the code loses."""
    return coded_vectors(read_table(spark, source_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten embeddings most like each hundredth one."""
    return top_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
