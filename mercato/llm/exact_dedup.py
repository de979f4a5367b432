"""Exact duplicates by chunk recipes: texts are equal when they consist of the same chunks in the same order.

A text is cut where its own bytes say so, which puts the cuts of a shared passage at the same places in every
text. Each chunk is replaced by its SHA-256, which identifies it beyond doubt, and texts are compared by their
ordered lists of identifiers. The texts themselves never leave the task that read them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import mixed

WINDOW = 16
SMALLEST, LARGEST = 512, 16_384
#: One position in 1024 is a cut on average.
CUT_BITS = 10


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text end: after a window of bytes whose hash is marked, within the size limits."""
    if len(data) <= SMALLEST:
        return [len(data)] if len(data) else []
    padded = np.zeros(-(-len(data) // 8) * 8 + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data) - WINDOW + 1]
    first = np.ascontiguousarray(eights).view(np.uint64).ravel()
    window = first[:-8] * np.uint64(0x9E3779B97F4A7C15) + first[8:]
    marked = np.flatnonzero(mixed(window) >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    ends, last = [], 0
    for end in [*marked.tolist(), len(data)]:
        while end - last > LARGEST:
            last += LARGEST
            ends.append(last)
        if end - last >= SMALLEST or end == len(data) > last:
            ends.append(last := end)
    return ends


def recipes(documents: DataFrame) -> DataFrame:
    """doc_id, recipe (the identifiers of its chunks in order) and text_sha256 of each text with A-Z lower-cased."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, digests = [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode().lower()
                ends = chunk_ends(np.frombuffer(data, np.uint8))
                lists.append(b"".join(hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends, strict=False)))
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lists, pa.binary()), pa.array(digests)], ["doc_id", "recipe", "text_sha256"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, recipe binary, text_sha256 string")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty, and empty texts
    equal each other. Of equal texts the one with the largest doc_id stays; rows that repeat its doc_id
    stay with it. An empty table gives an empty result. Other columns are ignored.
    """
    listed = recipes(documents)
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = listed.join(groups.where("group_size > 1"), "recipe", "left")
    return found.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id").eqNullSafe(F.col("doc_id")) | F.col("keep_id").isNull(), F.lit(True)).alias("kept"), "text_sha256")
