"""Passages that occur more than once in a corpus, found byte by byte and cut out.

Every string of `length` bytes has an anchor: the shorter string in it with the smallest hash. Equal strings have
equal anchors, so neighbouring strings with the same anchor travel as one passage, and only passages whose anchor
occurs elsewhere are looked at again. Passages that share an anchor and differ are compared through the
Burrows-Wheeler transform of a bounded group of them (see `suffixes`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.suffixes import repeated_starts
from mercato.llm.words import mixed, text_bytes
from mercato.session import new_run_dir

#: Strings hashed at a time.
BLOCK = 1 << 19
#: Bytes of passages that one transform holds.
GROUP_BYTES = 1_500_000
#: From so many places on, the passages of an anchor are compared string by string instead, which Spark can spread.
CROWDED = 4_000
BASE = 0x9E3779B97F4A7C15


@cache
def powers(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random weight for every byte, and the powers of the base of the hash and of its inverse, modulo 2**64."""
    weights = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
    rising, falling = np.full((2, count), [[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
    rising[0] = falling[0] = 1
    return weights, np.cumprod(rising), np.cumprod(falling)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def passages(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with the same anchor: start, size in bytes, anchor, digest and whether the anchor occurs twice in it.

    `data` holds texts one after the other, which end at `ends`.
    """
    part = max(length // 3, 1)
    weights, rising, falling = powers(BLOCK + length)
    places = np.uint64(BLOCK * 2 - 1)
    for start in range(0, len(data) - length + 1, BLOCK):
        block = data[start : start + BLOCK + length - 1]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(weights[block] * rising[: len(block)], out=sums[1:])
        hashes = mixed((sums[part:] - sums[:-part]) * falling[: len(sums) - part])
        at = smallest(hashes & ~places | np.arange(len(hashes), dtype=np.uint64), length - part + 1) & places
        anchors = hashes[at]
        strings = np.arange(start, start + len(at))
        texts = np.searchsorted(ends, [start, start + len(at) - 1], "right")
        own = ends[texts[0] : texts[1] + 1]
        whole = strings + length <= np.repeat(own, np.diff(np.clip(own, start, start + len(at)), prepend=start))
        new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])))
        last = np.append(new[1:], len(at)) - 1
        new, last = new[whole[new]], last[whole[new]]
        size = last - new + length
        digests = mixed((sums[new + size] - sums[new]) * falling[new] + size.astype(np.uint64))
        yield new + start, size, anchors[new], digests, at[new] != at[last]


def all_passages(texts: DataFrame, length: int) -> DataFrame:
    """key, start, size, anchor, digest and twice of the passages of all texts (columns key and text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch["text"])
            for start, size, anchor, digest, twice in passages(data, starts[1:], length):
                text = np.searchsorted(starts, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(text)), *map(pa.array, (start - starts[text], size, anchor.view(np.int64), digest.view(np.int64), twice))],
                    ["key", "start", "size", "anchor", "digest", "twice"])

    return texts.mapInArrow(cut, "key binary, start long, size long, anchor long, digest long, twice boolean")


def compared(found: DataFrame, length: int) -> DataFrame:
    """anchor, digest and the repeated stretches of distinct passages (anchor, digest, copies, text), in bounded groups."""
    schema = "anchor long, digest long, repeats array<struct<start:long,end:long>>"
    groups = 1 + (found.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES

    def compare(table: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        repeated = repeated_starts(texts, length)
        stretches, at = [], 0
        for text, copies in zip(texts, table["copies"].to_pylist(), strict=True):
            own = np.zeros(len(text) - length + 3, np.int8)
            own[1:-1] = repeated[at : at + len(text) - length + 1] | (copies > 1)
            edges = np.flatnonzero(np.diff(own)).reshape(-1, 2) + [0, length - 1]
            stretches.append([{"start": int(a), "end": int(b)} for a, b in edges])
            at += len(text)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"anchor": table["anchor"], "digest": table["digest"], "repeats": pa.array(stretches, kind)})

    return found.groupBy(F.pmod("anchor", F.lit(groups))).applyInArrow(compare, schema)


def compared_by_string(found: DataFrame, length: int, folder: str) -> DataFrame:
    """As `compared`, for anchors with any number of passages: counts the digests of all their strings."""
    strings = F.transform(F.sequence(F.lit(1), F.octet_length("text") - length + 1), lambda at: F.md5(F.substring("text", at, F.lit(length))))
    listed = found.select("anchor", "digest", "copies", F.posexplode(strings).alias("start", "string"))
    counts = listed.groupBy("string").agg(F.sum("copies").alias("places")).where("places > 1").select("string")
    counts.write.parquet(f"{folder}/strings")
    repeated = listed.join(found.sparkSession.read.parquet(f"{folder}/strings"), "string")
    stretch = span(F.col("start").cast("long"), (F.col("start") + length).cast("long"))
    return repeated.groupBy("anchor", "digest").agg(F.collect_list(stretch).alias("repeats"))


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def repeated_spans(texts: DataFrame, length: int, crowded: int = CROWDED) -> DataFrame:
    """key and spans (start and end in bytes, possibly overlapping) of the texts that hold repeated strings."""
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "passages")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    places = stored(all_passages(texts, length), "places")
    anchors = places.groupBy("anchor").agg(
        F.count("*").alias("shared"), (F.max("twice") | (F.min("digest") != F.max("digest"))).alias("varied"))
    linked = stored(places.drop("twice").join(stored(anchors.where("shared > 1 or varied"), "anchors"), "anchor"), "linked")

    distinct = linked.where("varied").groupBy("anchor", "digest", "shared").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "size")).alias("place"))
    wanted = distinct.groupBy("place.key").agg(F.collect_list(F.struct("anchor", "digest", "shared", "copies", "place.start", "place.size")).alias("wanted"))
    data = F.col("text").cast("binary")
    taken = F.transform("wanted", lambda one: one.withField("text", F.substring(data, (one["start"] + 1).cast("int"), one["size"].cast("int"))))
    found = texts.join(wanted, "key").select(F.explode(taken).alias("one")).select("one.*")
    found = stored(found.dropDuplicates(["anchor", "digest"]), "found")

    few = compared(found.where(F.col("shared") < crowded), length)
    many = compared_by_string(found.where(F.col("shared") >= crowded), length, folder)
    repeats = stored(few.union(many), "repeats")
    start = F.col("start")
    same = linked.where("not varied").select("key", span(start, start + F.col("size")).alias("span"))
    other = linked.where("varied").join(repeats, ["anchor", "digest"])
    other = other.select("key", F.explode(F.transform("repeats", lambda one: span(start + one["start"], start + one["end"]))).alias("span"))
    return same.union(other).groupBy("key").agg(F.collect_set("span").alias("spans"))


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """One row per row of `documents`: doc_id, n_bytes, removed (start and end of each cut in bytes) and kept (the other bytes).

    A byte is removed if a string of `length` bytes that covers it also starts at another place, in the same text
    or another one; every occurrence goes, and strings are judged on the texts as given. Texts count as UTF-8 and
    null as empty. A cut can split a character, so `kept` is binary. Rows without doc_id and rows that repeat
    another one are treated as texts of their own. An empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"), text)))
    texts = documents.select("doc_id", text.alias("text"), key.alias("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, merged, at, rest = text.encode(), [], 0, []
                for start, end in sorted((one["start"], one["end"]) for one in spans or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                for one in merged:
                    rest.append(data[at : one["start"]])
                    at = one["end"]
                removed.append(merged)
                kept.append(b"".join([*rest, data[at:]]))
            sizes = pc.cast(pc.binary_length(batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], sizes, pa.array(removed, batch["spans"].type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    found = texts.join(repeated_spans(texts.select("key", "text"), length), "key", "left").select("doc_id", "text", "spans")
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(cut, f"doc_id {doc_id}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
