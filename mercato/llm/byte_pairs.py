"""Byte-level BPE encoding and decoding.

Bytes are held as characters U+0000 to U+00FF, so that Spark can cut, join and look up pieces of words. A word
begins as its single bytes; a fold of higher-order functions over it merges the neighbours of lowest rank, one
pair at a time, until no pair has a rank. This is done once for every distinct word that is frequent; tasks look
their words up and merge the rare and the very long ones with a heap. Both ways give the same ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: White space as Unicode defines it, for engines whose own class differs.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The split pattern of the vocabulary.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+".replace("SPACE", SPACE)
NO_RANK = 2**31 - 1
#: The fold copies a word at every merge; longer words are left to the heap.
FOLDED_BYTES = 32
#: Documents whose words are encoded beforehand, and most words to keep of them and to remember in a task.
SAMPLED_DOCUMENTS, KNOWN_WORDS, REMEMBERED_WORDS = 5_000, 40_000, 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences of a vocabulary file and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


class LiteralMap:
    """A constant map from text to a number, in slots by CRC-32 so that a lookup compares few keys."""

    def __init__(self, entries: dict[str, int]) -> None:
        self.slots = 1 << max(1, (len(entries) - 1).bit_length())
        slots: list[dict[str, int]] = [{} for _ in range(self.slots)]
        for key, value in entries.items():
            slots[zlib.crc32(key.encode()) & (self.slots - 1)][key] = value
        self.column = F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")

    def __getitem__(self, key: Column) -> Column:
        slot = F.crc32(F.encode(key, "UTF-8")).bitwiseAND(F.lit(self.slots - 1)).cast("int")
        return F.try_element_at(F.get(self.column, slot), key)


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, rank: LiteralMap) -> Column:
    """Ids of a word after all merges."""
    single = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(word, i, F.lit(1)))

    def merge_lowest(pieces: Column) -> Column:
        def pair(at: Column) -> Column:
            return F.concat(F.get(pieces, at - 1), F.get(pieces, at))

        ranks = F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 1),
            lambda at: F.struct(F.coalesce(rank[pair(at)], F.lit(NO_RANK)).alias("rank"), at.alias("at")))

        def merge(lowest: Column) -> Column:
            at = lowest["at"]
            joined = F.concat(F.slice(pieces, F.lit(1), at - 1), F.array(pair(at)), F.slice(pieces, at + 2, F.size(pieces)))
            return F.when(lowest["rank"] == NO_RANK, F.struct(pieces.alias("pieces"), F.lit(True).alias("done"))).otherwise(
                F.struct(joined.alias("pieces"), (F.size(pieces) == 2).alias("done")))

        return given(F.array_min(ranks), merge)

    start = F.struct(single.alias("pieces"), (F.length(word) < 2).alias("done"))
    state = F.aggregate(single, start, lambda state, _: F.when(state["done"], state).otherwise(merge_lowest(state["pieces"])))
    return F.transform(state["pieces"], lambda piece: rank[piece])


def encoded_words(documents: DataFrame, ranks: dict[bytes, int]) -> dict[str, bytes]:
    """Ids, as little-endian 32-bit integers, of the most frequent words of about SAMPLED_DOCUMENTS documents."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, documents.count()))
    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    words = some.select(F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("word")).groupBy("word").count()
    words = words.where(F.octet_length("word") <= FOLDED_BYTES).orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).select("word")
    literal = LiteralMap({piece.decode("latin-1"): rank for piece, rank in ranks.items()})
    spread = words.repartition(documents.sparkSession.sparkContext.defaultParallelism * 2, "word")
    found = spread.select("word", merged(F.decode(F.encode("word", "UTF-8"), "ISO-8859-1"), literal).alias("ids")).toArrow()
    return {
        word: np.array(ids, "<u4").tobytes()
        for batch in found.to_batches()
        for word, ids in zip(batch["word"].to_pylist(), batch["ids"].to_pylist(), strict=True)}


def merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> bytes:
    """Ids of a word of any length, in time proportional to its length times the logarithm of it."""
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], at, at + 2) for at in range(size - 1) if (pair := word[at : at + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, at, end = heapq.heappop(heap)
        middle = ends[at]
        if middle >= size or not middle or ends[middle] != end:
            continue
        ends[at], ends[middle] = end, 0
        if end < size:
            before[end] = at
            if (longer := ranks.get(word[at : ends[end]])) is not None:
                heapq.heappush(heap, (longer, at, ends[end]))
        if (left := before[at]) >= 0 and (longer := ranks.get(word[left:end])) is not None:
            heapq.heappush(heap, (longer, left, end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : ends[at]]])
        at = ends[at]
    return np.array(ids, "<u4").tobytes()


class ByteEncoder:
    """Ids of whole texts, word by word."""

    def __init__(self, ranks: dict[bytes, int], known: dict[str, bytes]) -> None:
        self.ranks, self.known, self.own = ranks, known, {}
        self.split = regex.compile(WORDS).findall

    def word(self, word: str) -> bytes:
        found = self.known.get(word) or self.own.get(word)
        if found is None:
            if len(self.own) >= REMEMBERED_WORDS:
                self.own.clear()
            found = self.own[word] = merge_with_heap(word.encode(), self.ranks)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.word, self.split(text)))


def encode_documents(documents: DataFrame, rank_path: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every whole text.

    Null and empty texts have no ids. Repeated rows are encoded alike; an empty table gives an empty result.
    Other columns are ignored.
    """
    ranks = read_ranks(rank_path)
    shared = documents.sparkSession.sparkContext.broadcast((ranks, encoded_words(documents, ranks)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(*shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [encoder.encode(text.as_py() or "") for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """The columns of `encoded` and `decoded`: the bytes that each row's ids stand for, piece after piece."""
    pieces = {rank: piece for piece, rank in read_ranks(rank_path).items()}
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, np.frombuffer(ids.as_py(), "<u4").tolist())) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
