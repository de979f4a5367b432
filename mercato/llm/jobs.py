"""Jobs that apply each operation to the tables of a folder: `job(spark, folder)` returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_pairs, chat, exact_dedup, line_dedup, neighbours, packing, personal_data, quality, repeated_passages, simhash, token_alignment, toxicity, whitening
from mercato.llm.labelled import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one third of the documents is held out from learning."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one quarter of the documents is held out from learning."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text of every conversation, read back from its formatted text."""
    template = chat.ChatTemplate()
    read = chat.read_back(chat.format_conversations(turns, template), template)
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    embeddings = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the byte-level BPE ids of every document, and the digest of what they decode to."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    both = byte_pairs.decode_documents(byte_pairs.encode_documents(table(spark, folder, "documents"), ranks), ranks)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda span: span["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents, and the line that stays of all that equal or nearly equal it."""
    return line_dedup.near_lines(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere: numbers of bytes and cuts, and a digest of the rest."""
    found = repeated_passages.without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, cut: total + cut["end"] - cut["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every usable embedding, one row each, with the distance from the mean."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    squares = F.zip_with("grid", F.lit(found.sums), lambda value, total: (value * found.count - total) * (value * found.count - total))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)
    rows = found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(found.explained), "place").alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how common its links are in the corpus."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(
        table(spark, folder, "documents"), f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
