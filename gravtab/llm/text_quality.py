"""A text quality classifier on random-indexing word vectors.

Every word of the training texts gets a sparse random index vector, and its
word vector is the sum of the index vectors of the words around it. A text is
the mean of its word vectors. A network of two layers scores it, and a
temperature fitted on rows kept apart turns the score into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gravtab.llm.corpus import byte_texts, read_documents, with_text_features
from gravtab.sources.tables import read_table

# Runs of letters (all bytes beyond ASCII count as letters), of digits, of marks.
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff\s]+")
# Training reads so many labelled texts at most, chosen by a hash of the id.
TRAINING_TEXTS = 6000
DIMENSIONS = 48
NONZERO = 6
WINDOW = 2
LEAST_TEXTS = 3
HIDDEN = 16
ROUNDS = 400
RATE = 0.02
DECAY = 1e-4
GOOD = 0.7


@dataclass
class QualityModel:
    """``words`` numbers the known words from 1; row 0 of ``vectors`` is for
    all others."""
    words: dict[bytes, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def features(self, texts: list[bytes]) -> np.ndarray:
        out = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for row, text in enumerate(texts):
            numbers = np.array([self.words.get(token, 0) for token in TOKEN.findall(text)], np.int64)
            if len(numbers):
                known, times = np.unique(numbers, return_counts=True)
                out[row] = times @ self.vectors[known] / len(numbers)
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        _, top = _forward((features - self.mean) / self.scale, self.layers)
        return 1 / (1 + np.exp(-np.clip(top / self.temperature, -30, 30)))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def word_vectors(texts: list[bytes], rng: np.random.Generator) -> tuple[dict[bytes, int], np.ndarray]:
    """Numbers and unit vectors of the words that occur in LEAST_TEXTS texts."""
    tokens = [TOKEN.findall(text) for text in texts]
    seen: dict[bytes, int] = {}
    for text in tokens:
        for word in set(text):
            seen[word] = seen.get(word, 0) + 1
    words = {word: i for i, word in enumerate(sorted(w for w, n in seen.items() if n >= LEAST_TEXTS), 1)}
    index = np.zeros((len(words) + 1, DIMENSIONS), np.float32)
    for row in index:
        row[rng.choice(DIMENSIONS, NONZERO, replace=False)] = rng.choice([-1, 1], NONZERO)
    gap = [-1] * WINDOW
    line = np.array([n for text in tokens for n in [*(words.get(w, 0) for w in text), *gap]], np.int64)
    vectors = np.zeros_like(index)
    for distance in range(1, WINDOW + 1):
        left, right = line[:-distance], line[distance:]
        both = (left >= 0) & (right >= 0)
        left, right = left[both], right[both]
        for axis in range(DIMENSIONS):
            vectors[:, axis] += (np.bincount(left, index[right, axis], len(index))
                                 + np.bincount(right, index[left, axis], len(index)))
    return words, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit vectors, network and temperature. Without texts of both labels the
    score is the share of label 1 (one half without any)."""
    rng = np.random.default_rng(seed)
    words, vectors = word_vectors(texts, rng)
    share = float(np.mean(labels)) if len(labels) else 0.5
    layers = (rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
              np.zeros(HIDDEN), np.array(np.log((share + 1e-6) / (1 - share + 1e-6))))
    model = QualityModel(words, vectors, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), layers)
    if len(set(labels)) < 2:
        return model
    x = model.features(texts)
    apart = rng.random(len(x)) < 0.2
    model.mean, model.scale = x[~apart].mean(0), x[~apart].std(0) + 1e-6
    x = (x - model.mean) / model.scale
    model.layers = _descend(x[~apart], labels[~apart], layers)
    if apart.any():
        top = _forward(x[apart], model.layers)[1]
        losses = {t: np.mean(np.logaddexp(0, np.where(labels[apart] == 1, -top, top) / t))
                  for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def _descend(x: np.ndarray, labels: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Adam on the log loss over all rows at once."""
    first = [np.zeros_like(w) for w in layers]
    second = [np.zeros_like(w) for w in layers]
    for step in range(1, ROUNDS + 1):
        hidden, top = _forward(x, layers)
        error = (1 / (1 + np.exp(-top)) - labels) / len(x)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = (x.T @ back + DECAY * layers[0], back.sum(0), hidden.T @ error + DECAY * layers[2], error.sum())
        first = [0.9 * m + 0.1 * g for m, g in zip(first, slopes)]
        second = [0.999 * v + 0.001 * g * g for v, g in zip(second, slopes)]
        layers = tuple(w - RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                       for w, m, v in zip(layers, first, second))
    return layers


def held_out(doc_id: str | Column) -> Column:
    """Rows kept out of training: crc32 of the id as text leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """Train on at most TRAINING_TEXTS labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1). Ids without a label or with
    contradicting ones are left out.
    """
    known = (labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
             .where(F.col("quality") == F.col("_most"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS).drop("_most"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    texts = byte_texts(rows.column("text").combine_chunks())
    return train(texts, rows.column("quality").to_numpy().astype(float), seed)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from GOOD on) of every
    document; texts without words are scored too."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_text_features(docs, ["doc_id"], StructType([StructField("score", DoubleType())]),
                                lambda texts: [sent.value.scores(sent.value.features(texts)).astype(float)])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    docs = read_documents(spark, base_dir)
    return score_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
