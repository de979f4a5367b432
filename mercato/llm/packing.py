"""Packing: training sequences of related documents, filled by lexical retrieval.

Documents are read in shards of bounded size, each with its own BM25 inverted index over token ids. A seed
document opens a window and its best-ranked unused neighbours fill it; the one that crosses the end is cut, and
its rest is the next seed. What is left at the end of a task's last shard goes into sequences whose lengths are
falling powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Tokens whose documents share one index.
SHARD_TOKENS = 1_500_000
CACHED_WORDS = 1_500_000
#: A character that is a token of its own when it stands alone.
MARK = "\x01"
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def word_parts(word: str) -> tuple[str, str]:
    """A word as the tokenizer sees it, in lower case, and a full stop or comma after its last letter, which is a token of its own."""
    end = word[-1] if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha() else ""
    stem = word[: len(word) - len(end)]
    return (stem.lower() if stem.isascii() else stem), end


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    The tokenizer never joins characters across white space, so a text's ids are those of its words in order.
    Remembering the ids of words saves most of the work; the memory of it is bounded.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words).difference(self.known))
        if len(new) + len(self.known) > CACHED_WORDS:
            self.known = {}
            new = list(set().union(*words))
        parts = [word_parts(word) for word in new]
        plain = list({stem for stem, _ in parts}.union(".,", [""]).difference(self.known))
        for at in range(0, len(plain), 1000):
            self.known.update(self.encode_words(plain[at : at + 1000]))
        self.known.update((word, self.known[stem] + self.known[end]) for word, (stem, end) in zip(new, parts, strict=True))
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, own)), "<u4") for own in words]


    def encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words and their ids. One text with a mark between the words takes a fraction of the time of one text each."""
        plain = [word for word in words if MARK not in word]
        texts = [f" {MARK} ".join([*plain, ""]), *(word for word in words if MARK in word)]
        first, *others = (np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ends = np.flatnonzero(first == self.mark)
        yield from zip(plain, (first[a:b].tobytes() for a, b in zip([0, *(ends + 1)], ends, strict=False)), strict=True)
        yield from zip(texts[1:], (ids.tobytes() for ids in others), strict=True)


class InvertedIndex:
    """BM25 weights of every token in every document of a shard, by token."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75) -> None:
        lengths = np.array([len(ids) for ids in documents], np.int64)
        self.size, width = len(documents), int(max(ids.max() for ids in documents)) + 1
        tokens = np.concatenate(documents).astype(np.int64)
        pairs, times = np.unique(tokens * self.size + np.repeat(np.arange(self.size), lengths), return_counts=True)
        token, self.document = np.divmod(pairs, self.size)
        found_in = np.bincount(token, minlength=width)
        self.first = np.concatenate([[0], np.cumsum(found_in)])
        self.rarity = np.log1p((self.size - found_in + 0.5) / (found_in + 0.5))
        damping = k1 * (1 - b + b * lengths / lengths.mean())
        self.weight = self.rarity[token] * times * (k1 + 1) / (times + damping[self.document])
        self.found_in = found_in

    def neighbours(self, ids: np.ndarray) -> np.ndarray:
        """All documents of the shard, the most similar to `ids` first; ties in reading order."""
        tokens = np.unique(ids).astype(np.int64)
        tokens = tokens[tokens < len(self.found_in)]
        spans = [slice(0, 0), *map(slice, self.first[tokens].tolist(), self.first[tokens + 1].tolist())]
        found, weights = (np.concatenate([column[span] for span in spans]) for column in (self.document, self.weight))
        return np.argsort(-np.bincount(found, weights, minlength=self.size), kind="stable")


@dataclass
class Packer:
    """Fills windows in order and keeps the pieces of finished ones."""

    sequence: int
    window: int = WINDOW
    open: list[tuple[int | None, int, np.ndarray, int]] = field(default_factory=list)
    filled: int = 0
    done: list[tuple] = field(default_factory=list)

    def place(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> np.ndarray:
        """Put as much of `ids` into the open window as fits; the rest is returned."""
        taken = ids[: self.window - self.filled]
        self.open.append((doc_id, start, taken, doc_tokens))
        self.filled += len(taken)
        if self.filled == self.window:
            self.close(self.open)
            self.open, self.filled = [], 0
        return ids[len(taken) :]

    def close(self, pieces: list[tuple[int | None, int, np.ndarray, int]]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def pack(self, doc_ids: list[int | None], documents: list[np.ndarray]) -> None:
        """Place every document of a shard, following lexical neighbours from seed to seed."""
        index = InvertedIndex(documents)
        unused = np.ones(len(documents), bool)
        query, next_seed = (np.concatenate([ids for _, _, ids, _ in self.open]) if self.open else None), 0
        while True:
            if query is None:
                while next_seed < len(documents) and not unused[next_seed]:
                    next_seed += 1
                if next_seed == len(documents):
                    return
                ranked = [next_seed]
            else:
                ranked = index.neighbours(query)
                ranked = ranked[unused[ranked]].tolist()
                if not ranked:
                    return
            for chosen in ranked:
                unused[chosen] = False
                ids, start, sequence = documents[chosen], 0, self.sequence
                rest = ids
                while len(rest):
                    rest = self.place(doc_ids[chosen], start, rest, len(ids))
                    start = len(ids) - len(rest)
                if query is None or self.sequence != sequence:
                    query = ids if self.filled else None
                    break

    def finish(self) -> None:
        """Deal what is left to sequences of falling powers of two."""
        rest, self.open = self.open, []
        while self.filled:
            room, own = 1 << (self.filled.bit_length() - 1), []
            self.filled -= room
            while room:
                doc_id, start, ids, doc_tokens = rest.pop(0)
                own.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= len(own[-1][2])
            self.close(own)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, so that its tasks share the words."""
    return WordTokenizer(path)


def packer(tokenizer_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packed = word_tokenizer(tokenizer_path), Packer(TaskContext.get().partitionId() << 33)
        doc_ids, documents, tokens = [], [], 0

        def finished() -> pa.RecordBatch:
            columns = list(zip(*packed.done, strict=True)) or [[]] * 7
            packed.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in SCHEMA.split(", ")])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode([x or "" for x in part["text"].to_pylist()]), strict=True):
                    doc_ids.append(doc_id)
                    documents.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                    tokens += len(documents[-1])
                if tokens >= SHARD_TOKENS:
                    packed.pack(doc_ids, documents)
                    doc_ids, documents, tokens = [], [], 0
                    yield finished()
        if documents:
            packed.pack(doc_ids, documents)
        packed.finish()
        yield finished()

    return pack


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document is its token ids and the id 1, which also stands for a null or empty text. Every id lies in
    exactly one piece. Sequences hold 2048 ids; the last ones of each task are shorter powers of two. Repeated
    rows are packed as often as they occur; an empty table gives an empty result. Other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(packer(tokenizer_path), SCHEMA)
