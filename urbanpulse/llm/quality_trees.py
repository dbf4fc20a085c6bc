"""A text quality classifier: boosted trees over document statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, so a whole batch
of documents walks down a tree in a few numpy steps.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.statistics import text_statistics
from urbanpulse.llm.sampling import labelled_sample
from urbanpulse.llm.storage import stored
from urbanpulse.llm.words import text_slices

#: Most labelled documents that training collects; a uniform choice by a hash of the id.
TRAINING_ROWS = 40_000
_PER_WORD = ("word_chars", "n_symbols", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper",
             "n_digits", "n_stops", "n_commas", "n_long_words", "n_short_words", "n_capitalised")
_PER_LINE = ("n_dup_lines", "n_ended_lines")


def quality_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of statistics per text: its number of words, then counts per word and per line."""
    found = text_statistics(data, bounds, more=True)
    words, lines = np.maximum(found["n_words"], 1), np.maximum(found["n_lines"], 1)
    return np.stack([found["n_words"], *(found[k] / words for k in _PER_WORD),
                     *(found[k] / lines for k in _PER_LINE)], axis=1).astype(np.float32)


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
              rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> BoostedTrees:
    """Logistic boosting; each split is the best one between histogram bins.

    Without rows, or with a single label, the score is the labels' smoothed share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, 2 ** depth - 1), int),
                         np.full((trees, 2 ** depth - 1), np.inf), np.zeros((trees, 2 ** depth)))
    if not 0 < labels.sum() < len(labels):
        return model
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[j], rows[:, j]) for j in range(width)])
    total = np.full(len(rows), model.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cells = (node - first) * bins + binned
            sums = [np.stack([np.bincount(c, v, count * bins) for c in cells])
                    .reshape(width, count, bins).cumsum(2) for v in (slope, curve)]
            (left, weight), (all_left, all_weight) = sums, (s[:, :, -1:] for s in sums)
            gain = (left ** 2 / (weight + smooth)
                    + (all_left - left) ** 2 / (all_weight - weight + smooth))[:, :, :-1]
            best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(1)
            feature, cut = np.divmod(best, bins - 1)
            model.feature[tree, first:first + count] = feature
            model.threshold[tree, first:first + count] = edges[feature, cut]
            own = node - first
            node = 2 * node + 1 + (binned[feature[own], np.arange(len(rows))] > cut[own])
        node -= 2 ** depth - 1
        model.leaf[tree] = rate * np.bincount(node, slope, 2 ** depth) / (
            np.bincount(node, curve, 2 ** depth) + smooth)
        total += model.leaf[tree][node]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch.column(1)):
            values = quality_features(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(values)),
                 pa.array(list(values), pa.list_(pa.float32()))], names=["doc_id", "features"])


def _scores(batches: Iterator[pa.RecordBatch], model: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))],
                                         names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, may_train: Column,
                  id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Trains on labelled documents for which ``may_train`` (over the id column) holds, then
    returns doc_id and score, the probability of good quality, for every document.

    Statistics cover whole texts; null texts count as empty and get a score too. Null labels are
    left out; without usable labels all scores are 0.5. Repeated rows get equal scores; an empty
    table gives no rows. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    features = stored(rows.mapInArrow(_features, "doc_id long, features array<float>"),
                      "quality-features")
    known = labelled_sample(labels.filter(may_train & F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(label_column).cast("int").alias("label")), training_rows)
    sample = (features.join(known, "doc_id").select("features", "label")
              .orderBy(F.xxhash64("features"), "label").toArrow())
    width = 1 + len(_PER_WORD) + len(_PER_LINE)
    values = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    model = fit_trees(values, sample["label"].to_numpy())
    return features.mapInArrow(functools.partial(_scores, model=model), "doc_id long, score double")
