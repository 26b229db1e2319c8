"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's probability is logistic in the weights of its words; a document
is toxic unless all of its sentences are clean (noisy-or).  The weights are
fitted to document labels alone, and then show which sentences offend.

A text does not become toxic by its length.  A sentence counts only if it
stands out from those of clean documents; all others count together as one
sentence without any known word.  Sentences of more than MOST_WORDS words,
as in text without punctuation, are cut into parts of PART_WORDS.

The model is fitted on a bounded sample of labelled documents; every
document is scored, whole.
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
from .words import NOT_LETTERS, find_words, text_data, total_by

BUCKETS = 1 << 20
MOST_WORDS = 128
PART_WORDS = 32
_ENDS = np.isin(np.arange(256), [10, 33, 46, 63])  # line feed, exclamation mark, full stop, question mark


class Sentences(NamedTuple):
    text: np.ndarray  # of each sentence: index of its text
    start: np.ndarray  # first byte of its first word
    end: np.ndarray  # behind its last word
    word_sentence: np.ndarray  # of each word: index of its sentence
    word: np.ndarray  # bucket of the word
    stem: np.ndarray  # bucket of its first letters


class ToxicityModel(NamedTuple):
    words: np.ndarray  # sorted buckets, of words and stems
    weights: np.ndarray
    bias: float
    level: float  # log-odds above which a sentence counts


def sentences(column: pa.Array) -> Sentences:
    data, bounds = text_data(column)
    found = find_words(data, bounds, NOT_LETTERS)
    ends = np.flatnonzero(_ENDS[data])
    number = np.searchsorted(ends, found.start)
    new = np.ones(len(number), bool)
    new[1:] = (number[1:] != number[:-1]) | (found.text[1:] != found.text[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(new)))
    new |= np.repeat(length > MOST_WORDS, length) & ((np.arange(len(new)) - np.repeat(first, length)) % PART_WORDS == 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(number)) - 1 if len(first) else first
    return Sentences(found.text[first], found.start[first], found.end[last], np.cumsum(new) - 1,
                     (found.hash % np.uint64(BUCKETS)).astype(np.int32), (found.stem % np.uint64(BUCKETS)).astype(np.int32) + BUCKETS)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def fit(docs: DataFrame, labels: DataFrame, label: Column, most: int = 12_000, least_documents: int = 1,
        penalty: float = 0.15, steps: int = 300) -> ToxicityModel:
    """Fit to at most `most` labelled documents; `label` (0 or 1) is a column of `labels`.

    Weights are positive or zero: words can make a sentence toxic, never
    clean it.  A word gets a weight only if it explains more than
    `least_documents` toxic documents that other words don't.  Without any
    toxic document, every text scores near zero.
    """
    def make():
        def step(batch):
            s = sentences(batch.column(0))
            cuts = np.searchsorted(s.text[s.word_sentence], np.arange(batch.num_rows + 1))
            words = np.stack([s.word_sentence.astype(np.int32), s.word, s.stem], 1)
            return pa.RecordBatch.from_arrays([batch.column(1), pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["label", "words"])
        return step

    sample = map_batches(labelled_sample(docs, labels, label, most), "label int, words binary", make).toArrow()
    truth = np.array(sample["label"].to_pylist(), float)
    words = [np.frombuffer(w, np.int32).reshape(-1, 3) for w in sample["words"].to_pylist()]
    number = np.array([w[-1, 0] - w[0, 0] + 1 if len(w) else 0 for w in words], np.int64)  # of sentences
    known = _suspects(words, truth, least_documents)
    if not len(known):
        return ToxicityModel(known, np.zeros(0), -12.0, -6.0)
    at, sentence = [], []
    for i, w in enumerate(words):
        own = np.concatenate([w[:, 1], w[:, 2]])
        found = np.searchsorted(known, own)
        kept = known[np.minimum(found, len(known) - 1)] == own
        at.append(found[kept]), sentence.append(np.tile(w[:, 0], 2)[kept] + (np.int64(i) << 32))
    at = np.concatenate(at)
    named, sentence = np.unique(np.concatenate(sentence), return_inverse=True)  # sentences with a known word
    owner = named >> 32
    plain = number - np.bincount(owner, minlength=len(truth))  # the others, alike in having the bias alone

    weights = np.append(np.zeros(len(known)), -6.0)  # the last is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for n in range(1, steps + 1):  # Adam over all of the sample
        z, bias = total_by(sentence, weights[at], len(named)) + weights[-1], weights[-1]
        clean = total_by(owner, _softplus(z), len(truth)) + plain * _softplus(bias)  # -log P(no sentence is toxic)
        pull = np.where(truth > 0, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
        slope = pull[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(at, slope[sentence], len(known)) + penalty, slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias)))
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        weights -= 0.2 * (1 - n / (steps + 1)) * (mean / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-9)
        weights[:-1] = np.maximum(weights[:-1], 0)
    used, bias = weights[:-1] > 1e-3, float(weights[-1])
    weights = np.where(used, weights[:-1], 0)
    z = total_by(sentence, weights[at], len(named)) + bias
    # Clean documents not seen here reach a little higher, so the level is half way from the highest sentence
    # to even odds.  One that is likelier toxic than not is no background, even in a document labelled clean.
    level = z[(truth[owner] == 0) & (z < 0)].max(initial=bias) / 2
    return ToxicityModel(known[used], weights[used], bias, float(level))


def _suspects(words: list[np.ndarray], truth: np.ndarray, least_documents: float) -> np.ndarray:
    """Words that more than `least_documents` toxic documents have, and toxic ones twice as often as all."""
    seen = [np.unique(w[:, 1:]) for w in words]
    total = np.bincount(np.concatenate([*seen, np.zeros(0, np.int32)]), minlength=2 * BUCKETS)
    toxic = np.bincount(np.concatenate([*(w for w, t in zip(seen, truth) if t > 0), np.zeros(0, np.int32)]), minlength=2 * BUCKETS)
    return np.flatnonzero((toxic > least_documents) & (toxic > 2 * total * truth.mean())) if len(truth) else np.zeros(0, np.int64)


def scorer(model: ToxicityModel) -> Callable[[pa.Array], tuple[Sentences, np.ndarray, np.ndarray]]:
    """A function from a text column to its sentences, their log-odds, and the texts' probabilities."""
    weights = np.zeros(2 * BUCKETS)
    weights[model.words] = model.weights

    def sentence_scores(column: pa.Array) -> tuple[Sentences, np.ndarray, np.ndarray]:
        s = sentences(column)
        z = total_by(s.word_sentence, weights[s.word] + weights[s.stem], len(s.text)) + model.bias
        counts = z > model.level
        rest = np.bincount(s.text, minlength=len(column)) > 0
        return s, z, -np.expm1(-total_by(s.text[counts], _softplus(z[counts]), len(column)) - rest * _softplus(model.bias))

    return sentence_scores


def score(docs: DataFrame, model: ToxicityModel, offends: float = 0.5) -> DataFrame:
    """(doc_id, score, offending) for every document.

    `offending` lists the sentences whose own probability is `offends` or
    more.  A NULL text, or one without words, scores 0.
    """
    def make():
        sentence_scores = scorer(model)

        def step(batch):
            column = batch.column(1)
            s, z, scores = sentence_scores(column)
            found: list[list[str]] = [[] for _ in range(batch.num_rows)]
            guilty = np.flatnonzero(z >= np.log(offends / (1 - offends)))
            if len(guilty):
                data, _ = text_data(column)
                for i in guilty:
                    found[s.text[i]].append(data[s.start[i]:s.end[i]].tobytes().decode())
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "offending"])
        return step

    return map_batches(docs.select("doc_id", "text"), "doc_id long, score double, offending array<string>", make)


def civil(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` whose toxicity, learned from documents not held out, is under `threshold`."""
    model = fit(docs, labels.where(~held_out()), F.col("toxic"))

    def make():
        sentence_scores = scorer(model)
        return lambda column: sentence_scores(column)[2] < threshold

    return filter_batches(docs, "text", make)


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, learned from the labels of those not held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit(docs, labels.where(~held_out()), F.col("toxic"))
    return (score(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending"))
