"""Alignment of the tokens of two tokenizers: the smallest groups of tokens that cover the same bytes of a text.

Both token sequences are arrays of the offsets at which tokens end. Where tokens correspond one to one, the two
arrays agree at a constant shift of their indexes; such stretches are found by probing twice as far each time.
Between them a group of several tokens is resolved offset by offset, which gives the next shift.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.session import new_run_dir

#: Characters aligned at a time, and characters of texts whose links are weighed together.
SLICE, BLOCK = 2_000_000, 30_000_000
#: Words and links that a worker remembers.
CACHED_WORDS, CACHED_LINKS = 400_000, 5_000_000
#: Neither tokenizer joins characters across a space that follows a character other than white space.
WORD_END = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
SPACES_BEFORE_SPACE = [f"{chr(code)} " for code in range(0x3001) if chr(code).isspace()]
#: Ids of the second tokenizer are below this.
SECOND = 1 << 17


def characters_of_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself if it is one, else the next free one from 256."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + n): byte for n, byte in enumerate(others)}


def words_of(text: str) -> list[str]:
    """Parts of a text that can be encoded on their own, with the space before each."""
    plain = text[0] != " " != text[-1] and not any(pair in text for pair in SPACES_BEFORE_SPACE)
    return text.split(" ") if plain else WORD_END.split(text)


def group_ends(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[bytearray, bytearray]:
    """For each token of two sequences, given as the offsets where tokens end, 1 if it is the last of its group."""
    first, second = first_ends.tolist(), second_ends.tolist()
    first_data, second_data = (ends.astype(np.int64).tobytes() for ends in (first_ends, second_ends))  # quick to compare
    last_first, last_second = bytearray(b"\1") * len(first), bytearray(b"\1") * len(second)
    i = j = 0
    while True:
        reach = 8
        while i < len(first) and first_data[8 * i : 8 * (i + reach)] == second_data[8 * j : 8 * (j + reach)]:
            i, j, reach = i + reach, j + reach, reach * 2
        if i >= len(first):
            break
        while reach > 1:
            reach //= 2
            if first_data[8 * i : 8 * (i + reach)] == second_data[8 * j : 8 * (j + reach)]:
                i, j = i + reach, j + reach
        while first[i] != second[j]:
            if first[i] < second[j]:
                last_first[i] = 0
                i += 1
            else:
                last_second[j] = 0
                j += 1
        i, j = i + 1, j + 1
    return last_first, last_second


class AlignedWords:
    """Aligned tokens of words, each with the space before it. Both tokenizers end a token at every end of a word,
    so the groups of a text are those of its words in order. New words are aligned together, as one long text."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        value = characters_of_bytes()
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(value[c] for c in name) if all(c in value for c in name) else name.encode() for name in names]
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.second.get_piece_size())]
        self.first_sizes = np.array([len(name) for name in self.first_bytes])
        self.second_sizes = np.array([len(name) for name in self.second_bytes])
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        #: Each id with a comma, with a bar and with a semicolon after it.
        self.names = np.array([[f"{i}{mark}".encode() for i in ids] for mark in ",|;"])
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        #: Groups of each word as text, each with a semicolon after it; None where the tokens do not spell the word.
        self.groups: list[str | None] = []
        #: Numbers of tokens by each tokenizer, of groups and of links of each word.
        self.counts = np.empty((0, 4), np.int64)
        #: Linked id pairs of all words, as the first id times SECOND plus the second id.
        self.pairs = np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words. Words that end in white space, as a text can, would join the next one, so they stand alone."""
        joined = [word for word in words if word and not word[-1].isspace()]
        found = [self.align(joined), *(self.align([word]) for word in words if not word or word[-1].isspace())]
        for part in found:
            for aligned in part:
                self.counts = np.concatenate([self.counts, aligned[2]])
                self.pairs = np.concatenate([self.pairs, aligned[3]])
                self.place.update(zip(aligned[0], range(len(self.groups), len(self.groups) + len(aligned[0])), strict=True))
                self.groups += aligned[1]

    def align(self, words: list[str]) -> Iterator[tuple[list[str], list[str | None], np.ndarray, np.ndarray]]:
        """Words, their groups as text, their counts and their linked pairs."""
        if not words:
            return
        text = " ".join(words)
        first = self.first.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        second = self.second.encode(text)
        spelled = f" {text}".encode()
        if b"".join([self.first_bytes[i] for i in first]) != spelled or b"".join([self.second_bytes[i] for i in second]) != spelled:
            if len(words) == 1:
                yield words, [None], np.zeros((1, 4), np.int64), np.empty(0, np.int64)
            else:
                yield from self.align(words[: len(words) // 2])
                yield from self.align(words[len(words) // 2 :])
            return
        ids = np.array(first), np.array(second)
        ends = np.cumsum(self.first_sizes[ids[0]]), np.cumsum(self.second_sizes[ids[1]])
        last = [np.frombuffer(side, np.bool_) for side in group_ends(*ends)]
        sizes = np.stack([np.diff(np.flatnonzero(side), prepend=-1) for side in last])
        starts = np.cumsum(sizes, axis=1) - sizes

        repeats = np.repeat(sizes[1], sizes[0])  # of each token of the first side: one for each link
        token = np.repeat(np.arange(len(first)), repeats)
        group = np.repeat(np.arange(sizes.shape[1]), sizes[0])[token]
        partner = starts[1][group] + np.arange(len(token)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        pairs = ids[0][token] * SECOND + ids[1][partner]

        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        groups_to = np.searchsorted(ends[0][last[0]], word_ends, "right")
        totals = np.stack([sizes[0], sizes[1], np.ones_like(sizes[0]), sizes[0] * sizes[1]], axis=1)
        counts = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(totals, axis=0)])[np.append(0, groups_to)], axis=0)
        names = np.empty(len(first) + len(second), self.names.dtype)
        group = [np.repeat(np.arange(sizes.shape[1]), side) for side in sizes]
        names[np.arange(len(first)) + starts[1][group[0]]] = self.names[last[0].astype(np.int64), ids[0]]
        names[np.arange(len(second)) + np.cumsum(sizes[0])[group[1]]] = self.names[2 * last[1], ids[1]]
        written = names.tobytes().translate(None, b"\0").decode()
        edges = np.append(0, np.cumsum(np.char.str_len(names)))[np.append(0, sizes.sum(axis=0).cumsum()[groups_to - 1])].tolist()
        yield words, [written[a:b] for a, b in zip(edges, edges[1:], strict=False)], counts, pairs

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text, its distinct linked pairs, how often each occurs, and where those of each text begin and end."""
        split = [words_of(text) if text else [] for text in texts]
        new = set().union(*split).difference(self.place)
        if len(new) + len(self.place) > CACHED_WORDS or len(self.pairs) > CACHED_LINKS:
            self.forget()
            new = set().union(*split)
        self.learn(list(new))
        written, places = [], []
        for words in split:
            own = list(map(self.place.__getitem__, words))
            groups = list(map(self.groups.__getitem__, own))
            if None in groups:
                own, groups = [], []
            places.append(own)
            written.append("".join(groups)[:-1])
        text = np.repeat(np.arange(len(texts)), [len(own) for own in places])
        word = np.fromiter(chain.from_iterable(places), np.int64, len(text))
        counts = np.stack([np.bincount(text, self.counts[word, side], len(texts)) for side in range(4)], axis=1).astype(np.int64)
        links = self.counts[word, 3]
        starts = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[word]
        at = np.arange(links.sum()) + np.repeat(starts - np.cumsum(links) + links, links)
        width = SECOND * SECOND
        keys, times = np.unique(np.repeat(text, links) * width + self.pairs[at], return_counts=True)
        return counts, written, keys % width, times, np.searchsorted(keys // width, np.arange(len(texts) + 1))


@cache
def aligned_words(byte_level: str, pieces: str) -> AlignedWords:
    """One table of words for each Python worker, which its tasks share."""
    return AlignedWords(byte_level, pieces)


def align_documents(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per row of `documents`: doc_id, n_a, n_b (tokens), n_groups, n_links, groups (their ids, as `a1,a2|b1;a3|b2,b3`)
    and, for `weigh_links`, the distinct linked pairs, how often each occurs, and the block of the row.

    A text is encoded with a space before it. Texts that are null, empty or not spelled by the tokens of both
    tokenizers have no tokens. Every token of a group is linked to all of the other side. Special tokens in a text
    are ordinary text. Rows that repeat a doc_id stay apart. An empty table gives an empty result. Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligned_words(byte_level, pieces)
        block, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            lengths = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            edges = np.flatnonzero(np.diff(lengths // SLICE, prepend=0, append=-1))
            for start, end in zip([0, *(edges[:-1] + 1)], edges + 1 if len(edges) else [], strict=False):
                part = batch.slice(start, min(end, len(batch)) - start)
                if not len(part):
                    continue
                counts, written, pairs, times, ends = words.texts(part["text"].to_pylist())
                seen += int(lengths[start + len(part) - 1] - (lengths[start - 1] if start else 0))
                if seen > BLOCK:
                    block, seen = block + 1, 0
                ends = pa.array(ends.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, counts.T), pa.array(written), pa.ListArray.from_arrays(ends, pa.array(pairs)),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                     pa.array(np.full(len(part), block))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "block"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>, block long"
    return documents.select("doc_id", "text").mapInArrow(align, schema)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Adds to the result of `align_documents` n_best and count_sum, and drops the columns made for this.

    The count of an id pair is the number of texts in the corpus that link it. count_sum adds it up over all links
    of a text; n_best counts the links whose pair has the highest count of all pairs with the same first id.
    Counts are looked up once for each block of texts.
    """
    spark, folder = aligned.sparkSession, new_run_dir(aligned.sparkSession, "alignment")
    aligned.write.parquet(f"{folder}/aligned")
    stored = spark.read.parquet(f"{folder}/aligned")
    used = stored.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("texts"))
    used.write.parquet(f"{folder}/used")
    used = spark.read.parquet(f"{folder}/used")
    first = F.floor(F.col("pair") / SECOND).alias("first")
    counts = used.groupBy("pair").agg(F.sum("texts").alias("count")).withColumn("first", first)
    counts = counts.join(counts.groupBy("first").agg(F.max("count").alias("highest")), "first")
    counts.select("pair", "count", (F.col("count") == F.col("highest")).alias("best")).write.parquet(f"{folder}/counts")
    weighed = used.select("block", "pair").join(spark.read.parquet(f"{folder}/counts"), "pair")
    kept = [column for column in stored.columns if column not in ("pairs", "times", "block")]

    def add_up(texts: pa.Table, weights: pa.Table) -> pa.Table:
        order = np.argsort(weights["pair"].to_numpy())
        pairs, counts, best = (weights[name].to_numpy()[order] for name in ("pair", "count", "best"))
        lists = texts["pairs"].combine_chunks()
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        times = texts["times"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        sums = [np.append(0, np.cumsum(times * values[at])) for values in (best, counts)]
        found = [pa.array((total[ends] - total[np.append(0, ends[:-1])]).astype(np.int64)) for total in sums]
        return pa.table([*(texts[name] for name in kept), *found], [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"`{name}` {stored.schema[name].dataType.simpleString()}" for name in kept)
    return stored.groupBy("block").cogroup(weighed.groupBy("block")).applyInArrow(add_up, f"{schema}, n_best long, count_sum long")
