"""From raw documents to packed training sequences: drop toxic texts and copies, mask personal data, pack.

Each stage is a function of (spark, docs, folder) that works on everything the stage before it kept. `run` writes
the result of each stage to the shared folder of the session and reads it again for the next.

In every stage a null text counts as an empty one, rows with a null id are treated like others, an empty table gives
an empty result, and columns besides doc_id and text pass through unchanged, whatever their names (all but packing,
which returns pieces of sequences).
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import exact_dedup, packing, personal_data, simhash, toxicity
from mercato.session import new_run_dir


def staying(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id is in `kept`; a null id matches a null id."""
    ids = kept.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity models, fitted to all labelled ones, reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all rows with the same text, upper case aside: one of those with the largest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id", "text_sha256").distinct()
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2(text, 256).alias("digest"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return staying(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    masked = personal_data.without_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
