"""Toxicity: one Kneser-Ney model of toxic text and one of ordinary text, compared per word.

A word is read as a path of growing beginnings ("lo", "los", "lose", "loser", end of word). Each model gives
the next step of a path the probability

    max(count - D, 0) / total + D * kinds / total * shared

with the class's own counts. `shared` is the backoff probability that both models have in common, taken from
how many different words continue that way in either class. In the ratio of the two models it cancels for
every step that neither class has seen, so that a rare word is judged by its longest known beginning.

A ratio counts only as far as it exceeds its margin of error, since most words of a text are rare and their
chance differences would otherwise outweigh the few that matter. For the same reason an ordinary word
speaks against toxicity by FLOOR at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.labelled import sampled_texts
from mercato.llm.words import WordBlock, mixed, word_blocks

BEGINNINGS = (2, 3, 4, 5, 6, 8)
DISCOUNT = 0.75
SLOT_BITS = 22
MARGIN, STANDARD_ERRORS, FLOOR = 1.0, 2.0, -0.5
#: Words of ordinary text that every text is taken to have besides its own, so that a few words prove little.
PSEUDO_WORDS = 5


@dataclass
class ToxicityModel:
    """Log-likelihood ratios by hashed path, and the logistic curve from a text's mean ratio to a score."""

    keys: np.ndarray
    ratios: np.ndarray
    ordinary_mean: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def means(self, column: pa.Array) -> np.ndarray:
        """Mean log-likelihood ratio per word of each text."""
        total, words = np.zeros(len(column)), np.zeros(len(column))
        for block in word_blocks(column):
            ratio, open_ = np.zeros(len(block.word)), np.arange(len(block.word))
            for path in reversed(paths(block)):
                at = path[open_]
                slot = (at >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                known = self.keys[slot] == at.astype(np.uint32)
                ratio[open_[known]] = self.ratios[slot[known]]
                open_ = open_[~known]
            total += np.bincount(block.row, ratio, minlength=len(column))
            words += np.bincount(block.row, minlength=len(column))
        return (total + PSEUDO_WORDS * self.ordinary_mean) / (words + PSEUDO_WORDS)

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.means(column) + self.offset, -35, 35)))


def paths(block: WordBlock) -> list[np.ndarray]:
    """Hashes of the steps of each word's path; steps beyond a word's end repeat its last beginning."""
    return [block.head(length) for length in BEGINNINGS] + [mixed(block.word + np.uint64(1))]


def count_paths(texts: DataFrame) -> DataFrame:
    """Per step of a path: its parent, how often each class takes it and how many different words do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for block in word_blocks(batch["text"]):
                steps = np.stack(paths(block), axis=1)
                _, first, which = np.unique(block.word, return_index=True, return_inverse=True)
                toxic = np.bincount(which, labels[block.row], minlength=len(first)).astype(np.int64)
                steps = steps[first].view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(steps.ravel()), steps.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([lists, pa.array(toxic), pa.array(np.bincount(which) - toxic)], ["path", "toxic", "ordinary"])

    words = texts.select("text", "label").mapInArrow(count, "path array<long>, toxic long, ordinary long")
    words = words.groupBy("path").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    steps = words.select(F.explode(F.arrays_zip(
        F.col("path").alias("step"), F.concat(F.array(F.lit(0).cast("long")), F.col("path")).alias("parent"))).alias("at"), "toxic", "ordinary")
    steps = steps.where("at.step is not null and at.step != at.parent").groupBy("at.step", "at.parent")
    return steps.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("words"))


def ratio_table(steps: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hash table from path to log-likelihood ratio: the sum over its steps, and the way out for a word that ends unseen."""
    below = steps.assign(toxic_kinds=steps["toxic"] > 0, ordinary_kinds=steps["ordinary"] > 0).groupby("parent")[
        ["toxic", "ordinary", "toxic_kinds", "ordinary_kinds", "words"]].sum()
    parent = below.reindex(steps["parent"])
    shared = steps["words"].to_numpy() / parent["words"].to_numpy()

    def step_probability(kind: str) -> np.ndarray:
        total, kinds = parent[kind].to_numpy(), parent[f"{kind}_kinds"].to_numpy()
        own = np.maximum(steps[kind].to_numpy() - DISCOUNT, 0) / np.maximum(total, 1)
        return own + np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1) * shared

    step = pd.Series(np.log(step_probability("toxic") / step_probability("ordinary")), steps["step"])
    ratio, parents = step.copy(), steps["parent"].to_numpy()
    for _ in range(len(BEGINNINGS)):
        ratio = step + ratio.reindex(parents).fillna(0).to_numpy()
    unseen = {}
    for kind in ("toxic", "ordinary"):
        unseen[kind] = np.where(below[kind] > 0, DISCOUNT * below[f"{kind}_kinds"] / np.maximum(below[kind], 1), 1)
    way_out = pd.Series(np.log(unseen["toxic"] / unseen["ordinary"]), below.index)
    ratio = ratio + way_out.reindex(ratio.index).fillna(0)
    error = np.sqrt(1 / (steps["toxic"].to_numpy() + 1) + 1 / (steps["ordinary"].to_numpy() + 1))
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - MARGIN - STANDARD_ERRORS * error, 0)
    ratio = ratio.clip(lower=FLOOR)
    order = np.argsort(np.abs(ratio.to_numpy()) * np.sqrt(steps["toxic"] + steps["ordinary"]).to_numpy())
    path = ratio.index.to_numpy().astype(np.int64).view(np.uint64)[order]
    keys, ratios = np.zeros(1 << SLOT_BITS, np.uint32), np.zeros(1 << SLOT_BITS, np.float32)
    slot = (path >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    keys[slot], ratios[slot] = path.astype(np.uint32), ratio.to_numpy()[order]
    return keys, ratios


def logistic_curve(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels best, slightly regularised, by Newton's method."""
    spread = max(float(value.std()), 1e-9)
    x = np.stack([(value - value.mean()) / spread, np.ones(len(value))], axis=1)
    curve = np.array([1.0, -1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -35, 35)))
        slope = x.T @ (label - chance) - 0.01 * curve
        curve = curve + np.clip(np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2), slope), -2, 2)
    return curve[0] / spread, curve[1] - curve[0] * value.mean() / spread


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 40_000, max_paths: int = 1 << 20) -> ToxicityModel:
    """Learn from at most about `max_rows` labelled documents (doc_id; label 1 for toxic), chosen by the hash of their id.

    Three quarters of them are counted, the rest fix the curve from ratio to score. The `max_paths` most
    frequent steps are kept, so that the model has a fixed size. Without labels of both kinds every score is 0.
    """
    texts = sampled_texts(documents, labels, max_rows).withColumn("part", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(4)))
    steps = count_paths(texts.where("part != 0")).where("toxic + ordinary > 1")
    steps = steps.orderBy(F.desc(F.col("toxic") + F.col("ordinary")), "step").limit(max_paths).toArrow().to_pandas()
    model = ToxicityModel(np.zeros(1 << SLOT_BITS, np.uint32), np.zeros(1 << SLOT_BITS, np.float32), offset=-35.0)
    if steps.empty or not steps["toxic"].sum() or not steps["ordinary"].sum():
        return model
    model.keys, model.ratios = ratio_table(steps)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.means(batch["text"])), batch["label"]], ["mean", "label"])

    tried = texts.where("part = 0").select("text", "label").mapInArrow(measure, "mean double, label int").toArrow().to_pandas()
    if tried["label"].nunique() == 2:
        model.ordinary_mean = float(tried["mean"][tried["label"] == 0].mean())
        model.slope, model.offset = logistic_curve(tried["mean"].to_numpy(), tried["label"].to_numpy())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score: the chance, from 0 to 1, that a whole text is toxic.

    Null and empty texts are scored as ordinary text without evidence. Repeated rows are scored alike. Other
    columns of `documents` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(batch["text"]))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """The rows of `documents`, with all their columns, whose score is below `limit`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch["text"]) < limit))

    return documents.mapInArrow(keep, documents.schema)
