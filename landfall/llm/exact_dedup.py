"""Exact duplicates: group by a 128-bit content hash, then compare the bytes.

Verdicts need only a narrow table of hashes and ids. Whole texts are compared
by an aggregate over each hash: copies combine before they are shuffled, so a
text with very many copies is as cheap as any other. Texts that share a hash but
differ (a collision) are told apart by their whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import staged


def _content(text_col: str) -> tuple[Column, Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.unhex(F.md5(text)).alias("hash"), text.alias("text")


def _check(keep: str) -> None:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is smallest or largest, not {keep!r}")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep`` names which id of a group of equal texts stays, ``smallest`` or
    ``largest``. A null text counts as empty, and all empty texts are equal. An
    id stands for one document: rows that repeat an id and its text share one
    verdict and each counts in ``group_size``. A row without an id is kept only
    if no row of its group has one. Other columns are not read, so their names
    do not matter. No rows give no rows.
    """
    _check(keep)
    chosen = F.min if keep == "smallest" else F.max
    texts = docs.select(F.col(id_col).alias("doc_id"), *_content(text_col))
    narrow = staged(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "content-hashes")
    collisions = staged(texts.groupBy("hash").agg(F.min("text").alias("first"), F.max("text").alias("last"))
                        .where("first != last").select("hash"), "collisions")
    others = texts.join(collisions, "hash").select("doc_id", "hash", F.col("text").alias("other")).distinct()
    told_apart = narrow.join(others.withColumn("text_sha256", F.sha2("other", 256)), ["doc_id", "hash", "text_sha256"], "left")
    groups = told_apart.groupBy("hash", "other").agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (told_apart.alias("d").join(groups.alias("g"), F.expr("d.hash = g.hash and d.other <=> g.other"))
            .select("d.doc_id", "keep_id", "group_size", F.expr("d.doc_id <=> keep_id").alias("kept"), "text_sha256"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row of every group of equal texts, with all its columns, in one shuffle of the texts.

    It is the row with the smallest or largest id; a row without an id stays only
    if no row of its group has one, and of rows that repeat an id and a text one
    stays. A null text counts as empty and stays null.
    """
    _check(keep)
    row = F.struct(F.col(text_col).isNull().alias("without_text"), F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("others"))
    rows = docs.select(*_content(text_col), F.col(id_col).alias("id"), row.alias("row"))
    by = F.struct(F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull(), "id")
    # Grouping by the text behind its hash compares the bytes of texts whose hashes are equal.
    kept = rows.groupBy("hash", "text").agg((F.min_by if keep == "smallest" else F.max_by)("row", by).alias("row"))
    text = F.when(~F.col("row.without_text"), F.col("text"))
    return kept.select(*(text.alias(c) if c == text_col else F.col("row.others")[c].alias(c) for c in docs.columns))
