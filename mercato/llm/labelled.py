"""Labelled documents: which labels a classifier may learn from, and even samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sampled_texts(documents: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """doc_id, text and label of about `max_rows` labelled documents at most.

    Rows are taken by the hash of their id, so that the sample is even and the same on every run. Labels
    that are null or whose document is missing are left out; a label given several times counts once.
    """
    known = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    taken = known.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))) | F.lit(share >= 1))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(taken, "doc_id")
