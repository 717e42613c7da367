"""Text quality from random-indexing word vectors and a small network.

Every word class has a sparse random index vector; a word's vector adds up the
index vectors of the words around it in the training texts. A document is the
mean of its word vectors, scored by a network of two layers whose output is
calibrated by a temperature. Rare words stand for their shape (``Aa,`` or
``a%%%``), and a word that repeats the one before it is a class of its own, so
texts made of unseen words still have a meaningful mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.staging import ship_package
from landfall.llm.tokens import runs_of

MOST_LABELLED = 3_000   # labelled texts that the model is fitted on
TRAINING_BYTES = 64 * 1024 * 1024  # of their texts, in all
MOST_CLASSES = 20_000   # words and shapes with vectors of their own
SIZE, ONES, AROUND = 128, 8, 2
HIDDEN, STEPS, RATE, DECAY = 32, 400, 0.01, 1e-4
PAIRED_AT_ONCE = 100_000
TEXT_BYTES = 4 * 1024 * 1024
SPACE = r"[\t-\r ]+"
SHAPES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0"))
REPEATED, OTHER = "=", "?"


def _shapes(words: pa.Array) -> pa.Array:
    """Each run of capitals, other letters or digits as one character; a space tells shapes from words."""
    for kind, name in SHAPES:
        words = pc.replace_substring_regex(words, kind, name)
    return pc.binary_join_element_wise(" ", words, "")


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and how many each text has."""
    split = pc.split_pattern_regex(pc.replace_substring_regex(texts.fill_null(""), r"\A[\t-\r ]+|[\t-\r ]+\z", ""), SPACE)
    return split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy(zero_copy_only=False)


class QualityModel:
    """Fit on texts with labels 0 or 1; ``score`` gives the probability of label 1.

    Without both labels among the texts there is nothing to tell apart, and
    every score is the share of label 1 (one half without any text).
    """

    def __init__(self, texts: list[str | None], labels: list[int], seed: int = 7):
        self.share = float(np.mean(labels)) if len(labels) else 0.5
        self.classes = None
        if len(set(labels)) < 2:
            return
        rng = np.random.default_rng(seed)
        words, counts = _words(pa.array(texts, pa.string()))
        names, used = words.dictionary, np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        order = np.argsort(-used, kind="stable")[:MOST_CLASSES // 2]
        frequent = names.take(pa.array(order[used[order] >= 20]))
        shapes = pc.unique(_shapes(names))
        self.classes = pa.concat_arrays([pa.array([OTHER, REPEATED]), frequent, shapes[:MOST_CLASSES // 2]])
        ids = self._classify(words, counts)
        index = np.zeros((len(self.classes), SIZE), np.float32)
        for row in index:  # sparse: a few ones and minus ones
            row[rng.choice(SIZE, ONES, replace=False)] = rng.choice([-1, 1], ONES)
        text = np.repeat(np.arange(len(counts)), counts)
        vectors = index.copy()
        for away in range(1, AROUND + 1):
            near = np.flatnonzero(text[away:] == text[:-away])
            for some in np.array_split(near, 1 + len(near) // PAIRED_AT_ONCE):
                a, b = ids[some], ids[some + away]
                np.add.at(vectors, a, index[b])
                np.add.at(vectors, b, index[a])
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)
        self._train(self._pool(ids, counts, self.vectors), np.array(labels, np.float64), rng)

    def _classify(self, words: pa.DictionaryArray, counts: np.ndarray) -> np.ndarray:
        """The class of each word: its own, that of its shape, or the one of words that repeat the one before in their text."""
        own = pc.index_in(words.dictionary, value_set=self.classes)
        kind = pc.coalesce(own, pc.index_in(_shapes(words.dictionary), value_set=self.classes), pa.scalar(0, pa.int32()))
        at = words.indices.to_numpy()
        ids = kind.to_numpy(zero_copy_only=False)[at]
        repeats = np.append(False, at[1:] == at[:-1])[:len(at)]
        repeats[(np.cumsum(counts) - counts)[counts > 0]] = False
        ids[repeats] = 1
        return ids

    @staticmethod
    def _pool(ids: np.ndarray, counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The mean vector of each text."""
        ends = np.cumsum(counts)
        return np.array([vectors[ids[end - n:end]].mean(axis=0) for end, n in zip(ends, counts)], np.float64)

    def _train(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - mean) / spread
        tuned = rng.random(len(x)) < 0.2  # these only set the temperature
        w = [rng.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in w]
        xs, ys = x[~tuned], y[~tuned]
        for step in range(1, STEPS + 1):
            hidden = np.tanh(xs @ w[0] + w[1])
            error = (1 / (1 + np.exp(-(hidden @ w[2] + w[3]))) - ys) / max(1, len(ys))
            back = np.outer(error, w[2]) * (1 - hidden ** 2)
            slopes = [xs.T @ back + DECAY * w[0], back.sum(axis=0), hidden.T @ error + DECAY * w[2], error.sum(keepdims=True)]
            for p, slope, (m, v) in zip(w, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                p -= RATE * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        logits = np.tanh(x[tuned] @ w[0] + w[1]) @ w[2] + w[3]
        heats = np.geomspace(0.5, 20, 60)
        losses = [np.logaddexp(0, np.where(y[tuned] == 1, -1, 1) * logits / heat).sum() for heat in heats]
        heat = heats[int(np.argmin(losses))]
        # Means and the first layer are linear, so the layer can be applied to each word's vector beforehand.
        first = w[0] / spread[:, None]
        self.vectors = (self.vectors @ first).astype(np.float32)
        self.bias, self.out, self.last = w[1] - mean @ first, w[2] / heat, w[3] / heat

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text; null texts count as empty."""
        if self.classes is None:
            return np.full(len(texts), self.share)
        found = [np.zeros(0)]
        sizes = pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64)
        for begin, end in runs_of(sizes, TEXT_BYTES):
            words, counts = _words(texts.slice(begin, end - begin))
            pooled = self._pool(self._classify(words, counts), counts, self.vectors)
            found.append(1 / (1 + np.exp(-(np.tanh(pooled + self.bias) @ self.out + self.last))))
        return np.concatenate(found)

    def column(self, text: Column | str) -> Column:
        """The score as a column expression."""
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(self.score(pa.array(batch, pa.string())))

        return F.pandas_udf(scored, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_labelled: int = MOST_LABELLED, training_bytes: int = TRAINING_BYTES) -> QualityModel:
    """Fit on at most ``most_labelled`` labelled documents of at most ``training_bytes`` in all.

    They are taken in the order of a hash of their ids, and a text that would go
    beyond the bytes is passed over. Labels that are null or belong to no
    document are left out. An id counts once: with its largest label, and with
    the last of its texts in their order.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_labelled))
    chosen = spark.createDataFrame(chosen.collect(), chosen.schema)  # at most `most_labelled` rows
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sizes = (texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.max(F.octet_length("text")).alias("size"))
             .orderBy(F.xxhash64("id"), "id").collect())
    left, taken = training_bytes, []
    for row in sizes:
        if row["size"] <= left:
            left -= row["size"]
            taken.append((row["id"],))
    taken = chosen.join(spark.createDataFrame(taken, chosen.select("id").schema), "id")
    rows = texts.join(F.broadcast(taken), "id").groupBy("id", "label").agg(F.max("text").alias("text")).orderBy("id").collect()
    return QualityModel([r["text"] for r in rows], [r["label"] for r in rows])
