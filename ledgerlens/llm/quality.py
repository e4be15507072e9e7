"""A quality classifier over random-indexing word vectors.

Every word has a fixed sparse random vector. A frequent word's own vector adds up the
random vectors of the words around it in the training texts, so words that are used alike
get similar vectors; other words fall back to the vector of their shape (case, length,
signs). A document is the mean of its words' vectors plus a few measures of repetition. A
two-layer network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import corpus_table
from ledgerlens.llm.toxicity import remainder

#: Labelled documents that the model is fitted on at most (those with the smallest hashed
#: ids); words that get a vector of their own at most.
TRAINING_DOCUMENTS = 5_000
VOCABULARY = 4_096
DIMENSIONS = 96
WINDOW = 2
_WORDS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|\n")


def shape(word: str) -> str:
    """A word's kind: case, kind of signs and rough length."""
    if word.isalpha():
        case = "X" if word.isupper() else "Xx" if word[0].isupper() else "x"
        return f"<{case}{min(len(word), 24) // 4}>"
    return f"<{'9' if word.isdigit() else word[0]}{min(len(word), 4)}>"


def index_vector(word: str, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The word's random vector: eight entries of 1 or -1, fixed by its CRC-32."""
    rng = np.random.default_rng(zlib.crc32(word.encode("utf-8", "replace")))
    out = np.zeros(dimensions, "float32")
    out[rng.choice(dimensions, 8, replace=False)] = rng.choice([-1.0, 1.0], 8)
    return out


@dataclass
class WordVectors:
    """Rows of ``matrix`` by word; shapes are words too."""

    rows: dict[str, int]
    matrix: np.ndarray

    def ids(self, text: str) -> np.ndarray:
        """The row of each word of a text; new words are kept with the row of their shape."""
        words = _WORDS.findall(text)
        rows = self.rows
        found = list(map(rows.get, words))
        if None in found:
            if len(rows) > 100 * VOCABULARY:
                for w in list(rows)[len(self.matrix):]:
                    del rows[w]
            for i, row in enumerate(found):
                if row is None:
                    found[i] = rows[words[i]] = rows.get(shape(words[i]), 0)
        return np.array(found, "int64")

    def document(self, text: str | None) -> np.ndarray:
        """Mean word vector and measures of length and repetition. Empty texts are zeros."""
        out = np.zeros(self.matrix.shape[1] + 4, "float32")
        ids = self.ids(text or "")
        if len(ids):
            counts = np.bincount(ids, minlength=len(self.matrix)).astype("float32")
            used = np.flatnonzero(counts)
            out[:-4] = counts[used] @ self.matrix[used] / len(ids)
            lines = text.split("\n")
            words = text.split()
            out[-4:] = (np.log1p(len(ids)) / 10, len(set(words)) / max(1, len(words)),
                        len(set(lines)) / len(lines), len(words) / len(ids))
        return out

    def documents(self, texts: Sequence[str | None]) -> np.ndarray:
        return np.array([self.document(t) for t in texts], "float32").reshape(len(texts), self.matrix.shape[1] + 4)


def learn_vectors(texts: Sequence[str], vocabulary: int = VOCABULARY, dimensions: int = DIMENSIONS) -> WordVectors:
    """Random indexing over ``texts`` with a window of two words to each side."""
    counts: Counter = Counter()
    for text in texts:
        counts.update(set(_WORDS.findall(text)))
    kinds = sorted({shape(w) for w in counts})
    names = ["<other>", *kinds, *(w for w, n in counts.most_common(vocabulary) if n >= 3)]
    index = np.array([index_vector(n, dimensions) for n in names])
    vectors = WordVectors({n: i for i, n in enumerate(names)}, index)
    context = np.zeros_like(index)
    for text in texts:
        ids = vectors.ids(text)
        near = np.zeros((len(ids), dimensions), "float32")
        for k in range(1, min(WINDOW, len(ids) - 1) + 1):
            near[k:] += index[ids[:-k]]
            near[:-k] += index[ids[k:]]
        order = np.argsort(ids, kind="stable")
        starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        if len(ids):
            context[ids[order][starts]] += np.add.reduceat(near[order], starts)
    size = np.linalg.norm(context, axis=1, keepdims=True)
    vectors.matrix = (index / np.sqrt(8) + context / np.maximum(size, 1e-6)).astype("float32")
    vectors.rows = {n: i for i, n in enumerate(names)}
    return vectors


@dataclass
class QualityModel:
    vectors: WordVectors
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        z = self.logits(self.vectors.documents(texts)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3,
                decay: float = 1e-3, seed: int = 0) -> tuple:
    """Two layers fitted by Adam on the log loss, with weight decay."""
    rng = np.random.default_rng(seed)
    share = min(max(y.mean(), 1e-3), 1 - 1e-3) if len(y) else 0.5
    params = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(1 / hidden), hidden), np.array(np.log(share / (1 - share)))]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            h = np.maximum(x[rows] @ params[0] + params[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30))) - y[rows]) / max(1, len(rows))
            back = np.outer(error, params[2]) * (h > 0)
            grads = [x[rows].T @ back + decay * params[0], back.sum(0), h.T @ error + decay * params[2], error.sum()]
            step += 1
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                params[i] = params[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return params[0], params[1], params[2], float(params[3])


def fit(texts: Sequence[str], good: Sequence[bool]) -> QualityModel:
    """Fit the word vectors and the network, with the temperature that gives held-back
    documents (every fifth) the smallest log loss."""
    y = np.asarray(good, "float64")
    vectors = learn_vectors(texts)
    x = vectors.documents(texts).astype("float64")
    held = np.arange(len(y)) % 5 == 4
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
    model = QualityModel(vectors, mean, scale, fit_network((x[~held] - mean) / scale, y[~held]))
    if held.any():
        z = np.clip(model.logits(x[held]), -30, 30)
        losses = {t: np.logaddexp(0, np.where(y[held] == 1, -z, z) / t).mean() for t in np.geomspace(0.5, 8, 40)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train(docs: DataFrame, labels: DataFrame, train_rows: Column, key: str = "doc_id", text: str = "text",
          label: str = "quality", most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``most`` labelled documents for which ``train_rows`` holds. Only
    they reach the caller's process. Documents without a label are left out."""
    wanted = (labels.where(train_rows & F.col(label).isNotNull()).groupBy(key).agg(F.min(label).alias("_good"))
              .orderBy(F.xxhash64(key), key).limit(most))
    rows = (docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(wanted), key)
            .groupBy(key).agg(F.min(text).alias(text), F.min("_good").alias("_good"))
            .orderBy(F.xxhash64(key), key).toPandas())
    return fit(rows[text].tolist(), rows["_good"].astype(bool).tolist())


def score(docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add the probability that each text is good; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(sent.value.scores(texts.tolist()))

    return docs.withColumn(output, probability(F.col(text)))


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality, learned from two of three folds of the labels."""
    docs = corpus_table(spark, source_dir, "documents")
    model = train(docs, corpus_table(spark, source_dir, "labels"), remainder("doc_id", 3) != 1)
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def reject_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents whose quality reaches one half."""
    labels = corpus_table(spark, source_dir, "labels")
    kept = score(docs, train(docs, labels, remainder("doc_id", 3) != 1), output="_quality")
    return kept.where("_quality >= 0.5").drop("_quality")
