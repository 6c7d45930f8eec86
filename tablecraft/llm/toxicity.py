"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees the words of a document and the probabilities of the
categories before it, so that what is known about one category informs the next. A model that learned from another
model's answers to its own training rows would trust them too much; during training those probabilities therefore
come from models fitted without the row's fold.

The chain is fitted on a bounded sample of labelled documents and applied to all documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import load

#: Labelled documents that a chain is fitted on at most.
SAMPLE_ROWS = 12_000
#: Word features that one model uses at most.
MODEL_FEATURES = 2048
#: How far from chance, in standard deviations, a feature must be to enter a model.
SURPRISE = 4.0
FOLDS = 3
#: Predicted in this order.
CATEGORIES = ("quality", "toxic")
_WORD = re.compile(r"\w+")
#: Beginnings of words that count as features of their own, so that a stem is known in all its forms.
_STEMS = (4, 5)
#: Words whose features a worker remembers.
_REMEMBERED = 1 << 17


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a lower-case word: the word itself and its first letters."""
    stems = [f"{word[:n]}-" for n in _STEMS if len(word) >= n]
    return tuple(zlib.crc32(f.encode()) for f in [word, *stems])


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class LinearModel:
    """A logistic model over the presence of features and over the probabilities of earlier categories."""

    bias: float
    weights: dict[int, float]
    chained: list[float]

    def probability(self, present: set[int], earlier: list[float]) -> float:
        z = self.bias + sum(self.weights.get(f, 0.0) for f in present)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z + sum(a * b for a, b in zip(self.chained, earlier))))))


@dataclass
class Chain:
    """The models in their order, and the probability from which the last category counts as present."""

    models: list[LinearModel]
    threshold: float

    def probabilities(self, present: set[int]) -> list[float]:
        found: list[float] = []
        for model in self.models:
            found.append(model.probability(present, found))
        return found


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Presence:
    """Which features each document has: parallel arrays of document and feature numbers, and the features' hashes."""

    row: np.ndarray
    feature: np.ndarray
    names: np.ndarray
    rows: int

    @classmethod
    def of(cls, documents: list[np.ndarray], least: int = 3) -> Presence:
        """Features that fewer than ``least`` documents have are left out."""
        names, seen = np.unique(np.concatenate([*documents, np.empty(0, "<u4")]), return_counts=True)
        names = names[seen >= least]
        # One document at a time, as positions of all features at once take several times the memory of the sample.
        found = [cls._positions(names, d) for d in documents]
        row = np.repeat(np.arange(len(documents), dtype=np.int32), [len(f) for f in found])
        return cls(row, np.concatenate([*found, np.empty(0, np.int32)]), names, len(documents))

    @staticmethod
    def _positions(names: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Where those of ``features`` that are in the sorted ``names`` stand there."""
        first = np.searchsorted(names, features)
        return first[np.searchsorted(names, features, "right") > first].astype(np.int32)

    def of_rows(self, chosen: np.ndarray) -> Presence:
        """The documents for which ``chosen`` is true, numbered anew."""
        kept = chosen[self.row]
        return Presence((np.cumsum(chosen) - 1)[self.row[kept]], self.feature[kept], self.names, int(chosen.sum()))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each document's features."""
        return np.bincount(self.row, weights=weights[self.feature], minlength=self.rows)


def fit_linear(present: Presence, earlier: np.ndarray, y: np.ndarray, penalty: float = 1e-4,
               steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic model by accelerated gradient descent.

    ``earlier`` holds a column for each category before. A feature is used if it is found with ``y`` more or less
    often than chance explains, by ``SURPRISE`` standard deviations; of these, the ``MODEL_FEATURES`` that stand out
    most. Returns the features' weights and those of ``earlier`` with the bias at the end.
    """
    n, positives, size = len(y), int(y.sum()), len(present.names)
    if positives in (0, n):
        return np.zeros(size), np.append(np.zeros(earlier.shape[1]), 30.0 if positives else -30.0)
    base = positives / n
    seen = np.bincount(present.feature, minlength=size)
    hits = np.bincount(present.feature[(y > 0)[present.row]], minlength=size)
    surprise = np.abs(hits - seen * base) / np.sqrt(np.maximum(seen, 1) * base * (1 - base))
    chosen = np.zeros(size, dtype=bool)
    chosen[np.argsort(-surprise, kind="stable")[:MODEL_FEATURES]] = True
    chosen &= surprise >= SURPRISE
    used = chosen[present.feature]
    row, column = present.row[used], (np.cumsum(chosen) - 1)[present.feature[used]]
    width, dense = int(chosen.sum()), np.column_stack([earlier, np.ones(n)])

    def total(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=w[column], minlength=n) + dense @ w[width:]

    def slope(error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, weights=error[row], minlength=width), dense.T @ error) / n

    # The steepest curvature, by power iteration, bounds the step.
    steepest = np.ones(width + dense.shape[1])
    for _ in range(20):
        steepest = slope(total(steepest / np.linalg.norm(steepest)))
    step = 1 / (0.3 * np.linalg.norm(steepest) + penalty)
    weights = ahead = np.append(np.zeros(width + earlier.shape[1]), np.log(base / (1 - base)))
    for i in range(steps):
        moved = ahead - step * (slope(_sigmoid(total(ahead)) - y) + penalty * np.append(ahead[:-1], 0))
        ahead, weights = moved + i / (i + 3) * (moved - weights), moved
    of_features = np.zeros(size)
    of_features[chosen] = weights[:width]
    return of_features, weights[width:]


def fit_chain(documents: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> Chain:
    """Fit one model for each column of ``labels`` (0 or 1), in order, on the features of ``documents``.

    The threshold is the one that would have judged the last category best (by F1) on probabilities from models that
    had not seen the document.
    """
    present = Presence.of(documents)
    fold = np.arange(present.rows) % folds
    earlier, models = np.zeros((present.rows, 0)), []
    for y in labels.T.astype(float):
        held_out = np.zeros(present.rows)
        for k in range(min(folds, present.rows)):
            weights, rest = fit_linear(present.of_rows(fold != k), earlier[fold != k], y[fold != k])
            held_out[fold == k] = _sigmoid(present.of_rows(fold == k).total(weights)
                                           + earlier[fold == k] @ rest[:-1] + rest[-1])
        weights, rest = fit_linear(present, earlier, y)
        used = np.flatnonzero(weights)
        models.append(LinearModel(float(rest[-1]), dict(zip(present.names[used].tolist(), weights[used].tolist())),
                                  rest[:-1].tolist()))
        earlier = np.column_stack([earlier, held_out])
    return Chain(models, best_threshold(earlier[:, -1], labels[:, -1]) if len(labels) else 0.5)


def best_threshold(probabilities: np.ndarray, y: np.ndarray) -> float:
    """The threshold with the highest F1, midway between the two probabilities that it parts; at least 0.05."""
    order = np.argsort(-probabilities, kind="stable")
    p, hits = probabilities[order], np.cumsum(y[order])
    score = 2 * hits / (np.arange(1, len(p) + 1) + max(1, y.sum()))
    score[:-1][p[:-1] == p[1:]] = -1
    cut = int(np.argmax(score))
    return max(0.05, float(p[cut] + (p[cut + 1] if cut + 1 < len(p) else 0.0)) / 2) if y.sum() else 0.5


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                    sample_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``sample_rows`` labelled documents, chosen by a hash of their ``doc_id``.

    Rows with a missing label are left out.
    """
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(sorted({f for w in text_words(t) for f in word_features(w)}), "<u4").tobytes()
                             for t in texts])

    complete = labels.select(F.col("doc_id").alias("id"), *[F.col(c).cast("int").alias(f"y{i}")
                                                            for i, c in enumerate(categories)]).dropna()
    # At most sample_rows rows of a few numbers, so every task can hold them.
    sample = F.broadcast(complete.orderBy(F.xxhash64("id"), *complete.columns).limit(sample_rows))
    found = (docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("id"))
             .select("id", *complete.columns[1:], F.pandas_udf(features, "binary")("text").alias("features"))
             .toArrow().sort_by("id"))
    y = np.array([found[c].to_numpy() for c in complete.columns[1:]]).T.reshape(-1, len(categories))
    return [np.frombuffer(f, "<u4") for f in found["features"].to_pylist()], y


def score(docs: DataFrame, chain: Chain, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """``doc_id``, ``p_<category>`` for each category and ``rejected``, whether the last one reaches the threshold."""
    known = frozenset().union(*(m.weights for m in chain.models))

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            found = []
            for text in texts:
                words = text_words(text)
                for word in words:
                    if word not in features:
                        features[word] = tuple(f for f in word_features(word) if f in known)
                found.append(chain.probabilities({f for w in words for f in features[w]}))
                if len(features) > _REMEMBERED:
                    features.clear()
            yield pd.DataFrame(found, columns=names, dtype="float64")

    names = [f"p_{c}" for c in categories]
    scored = docs.select("doc_id", F.pandas_udf(of_batches, ", ".join(f"{n} double" for n in names))("text").alias("p"))
    return scored.select("doc_id", "p.*").withColumn("rejected", F.col(names[-1]) >= chain.threshold)


def judge(docs: DataFrame, labelled: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Fit a chain on ``labels`` of ``labelled`` documents and score all of ``docs``; see :func:`score`.

    Null and empty texts have no features and are judged by the models' base rates. Without usable labels nothing is
    rejected. Repeated rows are scored alike.
    """
    return score(docs, fit_chain(*labelled_sample(labelled, labels, categories, sample_rows)), categories)


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not judged toxic, columns unchanged."""
    chain = fit_chain(*labelled_sample(labelled, labels, CATEGORIES, SAMPLE_ROWS))
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    return score(rows, chain).where(~F.col("rejected")).select("doc_id.*")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a chain fitted on the labelled ones."""
    docs = load(spark, data_dir, "documents")
    return judge(docs, docs, load(spark, data_dir, "labels"))
