"""SimHash near-duplicates: fingerprints that differ in few bits, found by a generalised pigeonhole search.

The 64 bits are dealt to parts, correlated bits together. If two fingerprints differ in at most D bits, then for
any thresholds of the parts that add up to D - parts + 1 they differ in some part by no more than its threshold.
The thresholds are chosen by dynamic programming for the fewest estimated candidates; -1 skips a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.session import checkpoint_root

SEED = 42
BLOCK = 1 << 16
#: Fingerprints that agree in a part and are at most so many are compared in pairs; larger buckets by common neighbours.
PAIRED = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bits that more than half of the text's word shingles have in their XXH64; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every whole text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, fingerprint long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 columns of `bits` to parts of equal width, each bit beside those it goes with most."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    together = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, dealt = list(range(64)), []
    for part in range(parts):
        own = [free.pop(0)]
        while len(own) < 64 // parts + (part < 64 % parts):
            own.append(free.pop(int(np.argmax(together[np.ix_(free, own)].sum(axis=1)))))
        dealt.append(sorted(own))
    return dealt


def estimated_rows(bits: np.ndarray, part: list[int], threshold: int, rows: int, named: int) -> float:
    """Estimated rows that a search by `part` makes for `rows` fingerprints, of which `bits` is a sample.

    Each fingerprint probes all keys within `threshold` bits and meets the candidates there, or names `named`
    values where it would meet more.
    """
    if threshold < 0:
        return 0.0
    scale = rows / max(len(bits), 1)
    values, counts = np.unique(bits[:, part] @ (1 << np.arange(len(part), dtype=np.int64)), return_counts=True)
    met = counts - 1
    masks = [sum(1 << p for p in places) for count in range(1, threshold + 1) for places in combinations(range(len(part)), count)]
    for mask in masks:
        at = np.minimum(np.searchsorted(values, values ^ mask), len(values) - 1)
        met = met + counts[at] * (values[at] == values ^ mask)
    return rows * (1 + len(masks)) + float((counts * scale * np.minimum(met * scale, named)).sum())


def allocate_thresholds(costs: list[dict[int, float]], total: int) -> list[int]:
    """Threshold of each part, adding up to `total`, for the least sum of costs."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (price, chosen) in best.items():
            for threshold, more in cost.items():
                option = (price + more, [*chosen, threshold])
                if spent + threshold not in reached or option < reached[spent + threshold]:
                    reached[spent + threshold] = option
        best = reached
    return best[total][1]


def search_plan(distinct: DataFrame, max_distance: int, sample_rows: int = 10_000) -> list[tuple[list[int], int]]:
    """Parts and their thresholds, estimated from about `sample_rows` fingerprints; any sample gives exact results."""
    size = distinct.count()
    share = min(1.0, sample_rows / max(1, size))
    rows = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) <= int(share * (1 << 20))).toArrow().to_pandas()
    values = rows["fingerprint"].to_numpy(np.int64)
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64)
    parts = correlated_parts(bits, max_distance + 1) if len(bits) else [list(range(i, 64, max_distance + 1)) for i in range(max_distance + 1)]
    named = len(flips(list(range(64)), max_distance // 2))
    costs = [{t: estimated_rows(bits, part, t, size, named) for t in range(-1, min(max_distance, 1) + 1)} for part in parts]
    return list(zip(parts, allocate_thresholds(costs, max_distance - len(parts) + 1), strict=True))


def masked(value: Column, part: list[int]) -> Column:
    mask = sum(1 << bit for bit in part)
    return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def flips(places: list[int], most: int) -> list[int]:
    """All masks with at most `most` of the given bits set, as signed longs."""
    masks = [sum(1 << p for p in some) for count in range(most + 1) for some in combinations(places, count)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def close_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Edges a, b between fingerprints that connect all those at most `max_distance` bits apart, and no others.

    A bucket holds the fingerprints with its key; others probe it when their key is within the part's threshold.
    Buckets of up to PAIRED fingerprints are verified in pairs. In larger ones every fingerprint names all
    values within half the distance of it; two that name the same value are within the distance. Linking
    each to the smallest that names the value connects the bucket without listing its pairs.
    """
    keys, plan = [], search_plan(distinct, max_distance)
    for number, (part, threshold) in enumerate(plan):
        if threshold >= 0:
            probes = F.explode(F.array(*[F.lit(mask) for mask in flips(part, threshold)]))
            keys.append(distinct.select(F.lit(number).alias("part"), "fingerprint", probes.alias("flipped")).withColumn(
                "key", masked(F.col("fingerprint"), part).bitwiseXOR(F.col("flipped"))))
    probed = keys[0]
    for more in keys[1:]:
        probed = probed.union(more)
    sizes = probed.where("flipped = 0").groupBy("part", "key").agg(F.count("*").alias("size"))
    by_others = F.col("part").isin([number for number, (_, threshold) in enumerate(plan) if threshold > 0])
    shared = probed.join(sizes, ["part", "key"]).where((F.col("size") > 1) | by_others)
    shared = shared.select("part", "key", "fingerprint", "flipped", "size").checkpoint()
    few = shared.where(F.col("size") <= PAIRED)
    other = few.where("flipped = 0").select("part", "key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = few.select("part", "key", F.col("fingerprint").alias("a")).join(other, ["part", "key"]).where((F.col("a") != F.col("b")) & near)
    many = shared.where(F.col("size") > PAIRED).select("fingerprint").distinct()
    around = F.explode(F.array(*[F.lit(mask) for mask in flips(list(range(64)), max_distance // 2)]))
    named = many.select("fingerprint", around.alias("flip")).withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    least = named.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = named.join(least, "value").select(F.col("fingerprint").alias("a"), "b").where("a != b")
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row of `documents`.

    Documents are linked when their fingerprints differ in at most `max_distance` bits (an even number); the
    component is the smallest doc_id that can be reached over links. Null and empty texts have fingerprint 0
    and are linked like others. Repeated rows fall into one component; an empty table gives an empty result.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    checkpoint_root(documents.sparkSession)
    printed = fingerprints(documents, shingle_words).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(placed, "fingerprint").select("doc_id", "fingerprint", "component_id")
