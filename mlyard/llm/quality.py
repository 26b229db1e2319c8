"""Text quality by ordinal regression on graded documents.

A cumulative-link model: one weight vector over hashed text features gives a
document's score, and ordered thresholds cut the scores into grades,

    P(grade > k) = logistic(score - threshold[k]).

All grades share the weights, so few documents of a grade suffice.  The
model gives the expected grade and, for selection, the probability of a
grade or better.

Features are the lower-case words and the words' shapes (which kinds of
letters, digits and signs follow one another, and whether the word repeats
the one before).  A document's score is the mean over its words.

The model is fitted on a bounded sample of graded documents; every document
is scored, whole.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .samples import held_out, labelled_sample
from .tables import filter_batches, map_batches, read
from .words import find_words, mix, text_data, total_by

BUCKETS = 1 << 18
_KINDS = np.array([1 if chr(b).isupper() and b < 128 else 2 if b >= 128 or chr(b).isalpha() else 3 if chr(b).isdigit() else b + 4 for b in range(256)])
_STEPS = np.random.default_rng(7).integers(0, 1 << 64, (260, 260), np.uint64)
np.fill_diagonal(_STEPS, 0)  # a run of one kind counts once


class Features(NamedTuple):
    text: np.ndarray  # of each word: index of its text
    word: np.ndarray
    shape: np.ndarray


class QualityModel(NamedTuple):
    features: np.ndarray  # sorted buckets
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one less than there are grades


def features(column: pa.Array) -> Features:
    data, bounds = text_data(column)
    found = find_words(data, bounds)
    kinds = _KINDS[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_STEPS[kinds[:-1], kinds[1:]], out=sums[2:])
    shape = sums[found.end] - sums[found.start + 1] + _STEPS[0, kinds[found.start]]
    again = np.zeros(len(shape), np.uint64)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    shapes = mix(shape + again) % np.uint64(BUCKETS)
    return Features(found.text, (found.hash % np.uint64(BUCKETS)).astype(np.int32), shapes.astype(np.int32) + BUCKETS)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, grade: Column, grades: int, most: int = 12_000,
        least_documents: int = 5, penalty: float = 1e-5, steps: int = 300) -> QualityModel:
    """Fit to at most `most` graded documents; `grade`, from 0 to grades - 1, is a column of `labels`.

    Features in fewer than `least_documents` of them get no weight.  Without
    graded documents, all texts get the same score.
    """
    def make():
        def step(batch):
            f = features(batch.column(0))
            cuts = np.searchsorted(f.text, np.arange(batch.num_rows + 1))
            packed = [np.concatenate([f.word[a:b], f.shape[a:b]]).tobytes() for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays([batch.column(1), pa.array(packed, pa.binary())], ["label", "features"])
        return step

    sample = map_batches(labelled_sample(docs, labels, grade, most), "label int, features binary", make).toArrow()
    truth = np.array(sample["label"].to_pylist(), int)
    thresholds = np.arange(grades - 1) - (grades - 2) / 2.0
    found = [np.unique(np.frombuffer(f, np.int32), return_counts=True) for f in sample["features"].to_pylist()]
    if not found:
        return QualityModel(np.zeros(0, np.int32), np.zeros(0), thresholds)
    owner = np.repeat(np.arange(len(found)), [len(f) for f, _ in found])
    name, share = np.concatenate([f for f, _ in found]), np.concatenate([2 * n / max(n.sum(), 1) for _, n in found])
    known = np.flatnonzero(np.bincount(name, minlength=2 * BUCKETS) >= least_documents)
    at = np.minimum(np.searchsorted(known, name), max(len(known) - 1, 0))
    kept = known[at] == name if len(known) else np.zeros(len(name), bool)
    owner, at, share = owner[kept], at[kept], share[kept]

    # The thresholds are the first one and positive distances, which keeps them in order.
    values = np.concatenate([np.zeros(len(known)), thresholds[:1], np.zeros(grades - 2)])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    weights, rows = values[:len(known)], np.arange(len(truth))
    for n in range(1, steps + 1):  # Adam over all of the sample
        thresholds = _thresholds(values[len(known):])
        score = total_by(owner, share * weights[at], len(truth))
        above = _logistic(score[:, None] - thresholds)  # P(grade > k)
        edges = np.hstack([np.ones((len(truth), 1)), above, np.zeros((len(truth), 1))])
        likely = np.maximum(edges[rows, truth] - edges[rows, truth + 1], 1e-12)
        slopes = np.hstack([np.zeros((len(truth), 1)), above * (1 - above), np.zeros((len(truth), 1))])
        by_edge = np.zeros_like(edges)  # of the loss, by score minus threshold
        by_edge[rows, truth] -= slopes[rows, truth] / likely
        by_edge[rows, truth + 1] += slopes[rows, truth + 1] / likely
        by_edge /= len(truth)
        by_threshold = -by_edge[:, 1:-1].sum(0)
        gaps = np.exp(values[len(known) + 1:])
        gradient = np.concatenate([np.bincount(at, share * by_edge.sum(1)[owner], len(known)) + penalty * weights, [by_threshold.sum()],
                                   gaps * by_threshold[::-1].cumsum()[::-1][1:]])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        values -= 0.3 * (1 - n / (steps + 1)) * (mean / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-9)
    return QualityModel(known, weights, _thresholds(values[len(known):]))


def _thresholds(values: np.ndarray) -> np.ndarray:
    return values[0] + np.concatenate([[0], np.exp(values[1:]).cumsum()])


def scorer(model: QualityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from a text column to P(grade >= k + 1), one column for each k."""
    weights = np.zeros(2 * BUCKETS)
    weights[model.features] = model.weights

    def probabilities(column: pa.Array) -> np.ndarray:
        f = features(column)
        words = total_by(f.text, np.ones(len(f.text)), len(column))
        scores = total_by(f.text, weights[f.word] + weights[f.shape], len(column)) / np.maximum(words, 1)
        return _logistic(scores[:, None] - model.thresholds) * (words > 0)[:, None]

    return probabilities


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, expected_grade, at_least array) for every document; at_least[k] is P(grade >= k + 1).

    A NULL text, or one without words, has the lowest grade for certain.
    """
    def make():
        probabilities = scorer(model)

        def step(batch):
            above = probabilities(batch.column(1))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(1)), pa.array(above.tolist(), pa.list_(pa.float64()))],
                                              ["doc_id", "expected_grade", "at_least"])
        return step

    return map_batches(docs.select("doc_id", "text"), "doc_id long, expected_grade double, at_least array<double>", make)


def learn_grades(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Grades by the labels of documents not held out: 0 poor, 1 well written but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return fit(docs, labels.where(~held_out()), grade, 3)


def well_written(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that are well written with a probability of `least` or more."""
    model = learn_grades(docs, labels)

    def make():
        probabilities = scorer(model)
        return lambda column: probabilities(column)[:, 0] >= least

    return filter_batches(docs, "text", make)


def document_quality(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    """Every document's expected grade, the probability that it is well written, and whether to keep it."""
    well = F.col("at_least")[0]
    docs = read(spark, root, "documents")
    return (score(docs, learn_grades(docs, read(spark, root, "labels")))
            .select("doc_id", held_out().alias("held_out"), "expected_grade", well.alias("tail_probability"), (well >= least).alias("keep")))
