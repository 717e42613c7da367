"""Rules that reject poor documents, from their own text and from lines that many documents share.

A line is boilerplate when many different documents of one host carry it. The
count is of documents, not of occurrences, and copies do not make a line
boilerplate: adjacent shared lines are one run, such as a menu, and in copies a
run stands between the same lines, while boilerplate stands between different
ones. Boilerplate lines are taken out, and
a document with little else left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.staging import staged
from landfall.operators.rows import keep_rows

SPACE = r"\x20\x09-\x0D"
LOOSE = rf"[{SPACE}0-9]{{2,}}|[\x09-\x0D0-9]"  # all but single spaces: lines compare with one space instead
FEWEST_WORDS = 50
MOST_REPEATED = 50      # percent of the words in repeated windows
MOST_DOCUMENTS = 20     # of one host that may share a line
FEWEST_NEIGHBOURS = 0.5  # different surroundings of its run, per document, that make a shared line boilerplate
LEAST_LEFT = 0.2        # of a document's characters outside boilerplate lines
WINDOW = 3


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))


def _row(id_col: str, text_col: str, host_col: str) -> Column:
    """What a row's boilerplate lines follow from. Equal for rows that repeat an id and its text, and never null."""
    return F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(F.col(host_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))).alias("content"))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every row.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    more than once in the text.
    """
    return _measured(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))).drop("text")


def _measured(texts: DataFrame, *carried: str) -> DataFrame:
    """The measures of ``texts(doc_id, text)``, with the text and the columns ``carried``."""
    words = texts.select("doc_id", "text", *carried, F.regexp_extract_all("text", F.lit(f"([^{SPACE}]+)"), F.lit(1)).alias("words"),
                         _lines(F.col("text")).alias("lines"))
    n = F.size("words")
    ahead = [F.slice("words", 1 + k, F.greatest(n - WINDOW + 1, F.lit(0))) for k in range(WINDOW)]
    windows = words.select(
        "doc_id", "text", *carried, n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.arrays_zip(*(a.alias(f"w{k}") for k, a in enumerate(ahead))),
                    lambda w, at: F.struct(F.xxhash64(w).alias("window"), at.alias("at"))).alias("windows"))
    # Equal windows are neighbours once sorted; each such pair covers the words of both.
    ordered = windows.withColumn("windows", F.sort_array("windows"))
    pairs = F.filter(F.arrays_zip(F.col("windows").alias("a"), F.slice("windows", 2, F.greatest(F.size("windows") - 1, F.lit(0))).alias("b")),
                     lambda p: p["a"]["window"] == p["b"]["window"])
    covered = F.flatten(F.transform(pairs, lambda p: F.array(*(p[x]["at"] + k for x in "ab" for k in range(WINDOW)))))
    return ordered.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("windows")


def boilerplate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows that hold boilerplate lines, as ``row, places, depleted``.

    ``row`` is the row's id and content, ``places`` are those of the boilerplate
    lines among all lines of the text, from 0 and in order, and ``depleted``
    tells that too little text is outside them.
    """
    texts = docs.select(_row(id_col, text_col, host_col).alias("row"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines"))
    worded = F.filter(F.transform("lines", lambda line, at: F.struct(line.alias("text"), at.alias("at"))),
                      lambda x: x["text"].rlike(f"[^{SPACE}]"))
    # Lines compare within a host, without regard to case, white space and digits.
    hashed = F.transform(worded, lambda x: F.struct(
        F.xxhash64("host", F.lower(F.trim(F.regexp_replace(x["text"], LOOSE, " ")))).alias("line"),
        x["at"].alias("at"), F.length(x["text"]).alias("chars")))
    stored = staged(texts.select(F.monotonically_increasing_id().alias("doc"), "row", hashed.alias("lines")), "lines")

    shared = staged(stored.select(F.explode(F.array_distinct("lines.line")).alias("line"))
                    .groupBy("line").count().where(F.col("count") > MOST_DOCUMENTS).select("line"), "shared-lines")
    nothing = F.array(F.lit(0).cast("long"))
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda n, chars: n + chars)
    placed = stored.select("doc", "row", total.alias("total"), F.posexplode(F.arrays_zip(
        F.col("lines").alias("own"), F.concat(nothing, F.col("lines.line")).alias("before"),
        F.concat(F.slice("lines.line", 2, F.greatest(F.size("lines") - 1, F.lit(0))), nothing).alias("after"))).alias("k", "x")).where("x.own is not null")
    found = placed.select("doc", "row", "total", "k", "x.own.*", "x.before", "x.after").join(shared, "line")
    # Shared lines in a row are one run, and what stands around the run stands around each of them.
    run = Window.partitionBy("doc", "run")
    runs = (found.withColumn("run", F.col("k") - F.row_number().over(Window.partitionBy("doc").orderBy("k")))
            .withColumn("around", F.xxhash64(F.min_by("before", "k").over(run), F.max_by("after", "k").over(run))))
    stored_runs = staged(runs.select("doc", "row", "total", "line", "at", "chars", "around"), "runs")

    boilerplate = (stored_runs.groupBy("line", "doc").agg(F.min("around").alias("around"))
                   .groupBy("line", "around").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("line").agg(F.sum("n").alias("documents"), F.count(F.lit(1)).alias("neighbours"))
                   .where((F.col("documents") > MOST_DOCUMENTS) & (F.col("neighbours") > FEWEST_NEIGHBOURS * F.col("documents"))).select("line"))
    taken = (stored_runs.join(boilerplate, "line").groupBy("doc", "row", "total")
             .agg(F.sort_array(F.collect_list("at")).alias("places"), F.sum("chars").alias("chars")))
    return (taken.withColumn("depleted", F.col("total") - F.col("chars") < LEAST_LEFT * F.col("total"))
            .groupBy("row").agg(F.first("places").alias("places"), F.first("depleted").alias("depleted")))


def boilerplate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id`` of every document with too little text outside its host's boilerplate lines."""
    return boilerplate_lines(docs, id_col, text_col, host_col).where("depleted").select("row.doc_id").distinct()


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """The measures and verdict of every row, its ``clean_text``, and its columns other than the text as ``others``."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), _row(id_col, text_col, host_col).alias("row"),
                        F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("others"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    # Only texts that may be kept travel to their boilerplate lines.
    measured = _measured(texts, "row", "others").withColumn("base_failed", failed).withColumn("text", F.when(~F.col("base_failed"), F.col("text")))
    found = staged(boilerplate_lines(docs, id_col, text_col, host_col), "boilerplate")
    # What was found grows with the documents, so it is shuffled to the texts at every size and never broadcast.
    judged = (measured.join(found.hint("merge"), "row", "left").withColumn("kept", ~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False)))
              .withColumn("lines", F.when(F.col("kept") & F.col("places").isNotNull(), F.split("text", "\n"))))
    # What stays are the stretches between boilerplate lines.
    stretches = F.arrays_zip(F.concat(F.array(F.lit(-1)), "places").alias("after"), F.concat("places", F.array(F.size("lines"))).alias("before"))
    rest = F.flatten(F.transform(stretches, lambda x: F.slice("lines", x["after"] + 2, x["before"] - x["after"] - 1)))
    return (judged.withColumn("clean_text", F.when(F.col("lines").isNotNull(), F.array_join(rest, "\n")).when(F.col("kept"), F.col("text")))
            .drop("row", "text", "lines", "places", "depleted"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of every row, its verdict as ``base_failed`` and ``kept``, and its ``clean_text``.

    The base rules reject texts of fewer than 50 words and texts more than half
    of whose words lie in repeated three-word windows; ``kept`` also needs enough
    text outside boilerplate lines. ``clean_text`` is the text of a kept row
    without its boilerplate lines, and null for others. Null and empty texts have
    no words and fail. Rows without a host count as one host. Every row is a
    document with a verdict of its own, also if its id is null or repeated.
    """
    return _judged(docs, id_col, text_col, host_col).drop("others")


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows that the quality rules keep, with all their columns, their texts without boilerplate lines."""
    kept = keep_rows(_judged(docs, id_col, text_col, host_col), F.col("kept"))
    return kept.select(*(F.col("clean_text").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns))
