"""Quality classifier: logistic regression over hashed word pairs, fitted with follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.labelled import sampled_texts
from mercato.llm.words import WordBlock, mixed, word_blocks

FEATURE_BITS = 18
INTERCEPT = (1 << FEATURE_BITS) - 1

BYTE_KIND = np.arange(256, dtype=np.uint64)
BYTE_KIND[ord("0") : ord("9") + 1] = ord("0")
BYTE_KIND[ord("A") : ord("Z") + 1] = ord("A")
BYTE_KIND[ord("a") : ord("z") + 1] = ord("a")
BYTE_KIND[128:] = 128


def word_shapes(block: WordBlock) -> np.ndarray:
    """What a word looks like, whatever it says: the kind of its first, second and last byte, and if it repeats."""
    kinds = BYTE_KIND[block.data]
    second = kinds[np.minimum(block.start + 1, block.end - 1)]
    shape = (kinds[block.start] << np.uint64(16)) | (second << np.uint64(8)) | kinds[block.end - 1]
    return mixed((shape << np.uint64(1)) | (block.word == block.previous))


def feature_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hashed feature of every word, pair of neighbouring words and word shape, and the words per row."""
    rows, features, words = [], [], np.zeros(len(column), np.int64)
    shift = np.uint64(64 - FEATURE_BITS)
    for block in word_blocks(column):
        pair = mixed(block.word ^ (block.previous * np.uint64(3)))
        paired = block.previous != 0
        rows += [block.row, block.row[paired], block.row]
        features += [(x >> shift).astype(np.int32) for x in (block.word, pair[paired], word_shapes(block))]
        words += np.bincount(block.row, minlength=len(column))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), words
    return np.concatenate(rows), np.concatenate(features), words


class FollowTheLeader:
    """Logistic regression whose weights follow from sums of gradients, kept sparse by an L1 penalty."""

    def __init__(self, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.sums = np.zeros(1 << FEATURE_BITS)
        self.squares = np.zeros(1 << FEATURE_BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        shrunk = np.sign(sums) * self.l1 - sums
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return np.where(np.abs(sums) <= self.l1, 0.0, shrunk / rate)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        gradient = (sigmoid(weights @ values) - label) * values
        squares = self.squares[features]
        step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.alpha
        self.sums[features] += gradient - step * weights
        self.squares[features] = squares + gradient**2


def sigmoid(value: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(value, -35, 35)))


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, shards: int = 4, epochs: int = 3) -> np.ndarray:
    """Weights learned from at most about `max_rows` labelled documents, chosen evenly by the hash of their id.

    `labels` holds doc_id and label (0 or 1). Each of `shards` tasks fits a model to its share of the sample;
    the mean of their weights is the result, an array of fixed size. Without labelled rows it is all zero.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples = FollowTheLeader(), []
        for batch in batches:
            rows, features, words = feature_counts(batch["text"])
            order = np.argsort(rows, kind="stable")
            ends = np.cumsum(np.bincount(rows, minlength=len(words)))
            for own, label, count in zip(np.split(features[order], ends[:-1]), batch["label"].to_pylist(), words, strict=True):
                own, times = np.unique(own, return_counts=True)
                examples.append((np.append(own, INTERCEPT), np.append(times / np.sqrt(max(count, 1)), 1.0), label))
        chance = np.random.default_rng(7)
        for _ in range(epochs):
            for i in chance.permutation(len(examples)):
                model.learn(*examples[i])
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(kept, pa.int32()), "weight": pa.array(weights[kept], pa.float64())})

    sample = sampled_texts(documents, labels, max_rows)
    fitted = sample.repartition(shards, "doc_id").select("text", "label").mapInArrow(fit, "feature int, weight double")
    mean = fitted.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toArrow().to_pandas()
    weights = np.zeros(1 << FEATURE_BITS)
    weights[mean["feature"].to_numpy()] = mean["weight"].to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score: the chance, from 0 to 1, that a whole text is of good quality.

    Empty and null texts have no words and get the score of the intercept alone. Repeated rows are scored
    alike. Other columns of `documents` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, features, words = feature_counts(batch["text"])
            total = np.bincount(rows, weights[features], minlength=len(words)) / np.sqrt(np.maximum(words, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sigmoid(total + weights[INTERCEPT]))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
