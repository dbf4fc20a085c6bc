"""A toxicity classifier: logistic regression over hashed words, word pairs and skip-grams.

Weights are learned online with a step size for each coordinate and an L1 penalty that leaves
most of them at zero (follow the regularised leader, proximal form), so the model is small
enough to send to every task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.sampling import labelled_sample
from urbanpulse.llm.words import LOWER, SPACE, mixed, runs, span_hashes, text_slices

#: Most labelled documents that training collects; a uniform choice by a hash of the id.
TRAINING_ROWS = 12_000
BITS = 20
#: Word distances of the pairs that count as features: neighbours, and one or two words apart.
DISTANCES = (1, 2, 3)

_WORD = ~SPACE
_WORD[:128] = False
_WORD[[*range(48, 58), *range(97, 123)]] = True


def word_features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(features, first) for single words and for pairs at each distance; text ``i`` has the
    features ``first[i]`` to ``first[i + 1]``. Words are lower-case letters and digits."""
    data = LOWER[data]
    starts, ends, first = runs(_WORD[data], bounds)
    words = span_hashes(data, starts, ends)
    shift = np.uint64(64 - BITS)
    found = [((words >> shift).astype(np.int32), first)]
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    for distance in DISTANCES:
        same = np.flatnonzero(rows[distance:] == rows[:-distance]) if len(rows) > distance else []
        same = np.asarray(same, np.int64)
        pairs = mixed(words[same] * np.uint64(2 * distance + 1) + words[same + distance])
        found.append(((pairs >> shift).astype(np.int32), np.searchsorted(rows[same],
                                                                         np.arange(len(bounds)))))
    return found


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 1.0,
                beta: float = 1.0, l1: float = 12.0, l2: float = 0.0,
                least_rows: int = 5) -> tuple[np.ndarray, float]:
    """(weights, bias) from the distinct features of each row, seen ``epochs`` times in order.

    Features of fewer than ``least_rows`` rows are left out: they would only mark those rows.
    """
    if rows:
        common = np.bincount(np.concatenate(rows), minlength=1 << BITS) >= least_rows
        rows = [row[common[row]] for row in rows]
    lean, seen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_seen = 0.0, 0.0

    def weights(at):
        z = lean[at]
        return np.where(np.abs(z) <= l1, 0.0,
                        (np.sign(z) * l1 - z) / ((beta + np.sqrt(seen[at])) / alpha + l2))

    for _ in range(epochs):
        for row, label in zip(rows, labels.tolist()):
            current = weights(row)
            error = 1 / (1 + np.exp(-np.clip(bias + current.sum(), -30, 30))) - label
            step = (np.sqrt(seen[row] + error * error) - np.sqrt(seen[row])) / alpha
            lean[row] += error - step * current
            seen[row] += error * error
            bias_seen += error * error
            bias -= alpha * error / (beta + np.sqrt(bias_seen))
    return weights(slice(None)).astype(np.float32), bias


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            found = word_features(data, bounds)
            features = [np.unique(np.concatenate([x[f[i]:f[i + 1]] for x, f in found]))
                        for i in range(len(bounds) - 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(features)),
                 pa.array(features, pa.list_(pa.int32()))], names=["label", "features"])


def _scores(batches: Iterator[pa.RecordBatch], places: np.ndarray, values: np.ndarray,
            bias: float) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(1 << BITS, np.float32)
    weights[places] = values
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            met = []
            for features, first in word_features(data, bounds):
                at = np.flatnonzero(weights[features])
                met.append((np.searchsorted(first, at, "right") - 1) << BITS | features[at])
            met = np.unique(np.concatenate(met))
            total = bias + np.bincount(met >> BITS, weights[met & (1 << BITS) - 1],
                                       len(bounds) - 1)
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(score)),
                                              pa.array(score)], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, may_train: Column,
                   id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Trains on labelled documents for which ``may_train`` (over the id column) holds, then
    returns doc_id and score, the probability of toxicity, for every document.

    Whole texts are read; null texts count as empty and get the score of a text without words.
    Null labels are left out; without usable labels all scores are 0.5. Repeated rows get equal
    scores; an empty table gives no rows. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    known = labelled_sample(labels.filter(may_train & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(label_column).cast("int").alias("label")), training_rows)
    # Learning depends on the order of rows; that of the files may follow their topics.
    sample = (rows.join(known, "doc_id").select("label", "text")
              .orderBy(F.xxhash64("text"), "label")
              .mapInArrow(_training, "label int, features array<int>").toArrow())
    features = sample["features"].combine_chunks()
    first = features.offsets.to_numpy()
    flat = features.values.to_numpy()
    weights, bias = fit_weights([flat[a:b] for a, b in zip(first, first[1:])],
                                sample["label"].to_numpy())
    places = np.flatnonzero(weights).astype(np.int32)
    return rows.mapInArrow(functools.partial(_scores, places=places, values=weights[places],
                                             bias=bias), "doc_id long, score double")
