"""Line dedup: classes of lines that are equal or one edit apart, found by a deletion-neighbourhood join.

Deleting one character from each of two lines at most makes them equal exactly if they are one insertion,
deletion or substitution apart. Lines are therefore grouped by the hashes of themselves and of their variants
with one character less. Each is linked to one line of every group, which connects the group without listing
its pairs; the edit distance of every link is verified on the texts. Classes are the connected components.

A single edit leaves one half of a line as it was. Only lines that share a half with another line at the same
length, give or take one, can have a partner, and only these emit their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.words import hashed, mixed, powers, prefix_sums
from mercato.session import checkpoint_root

#: The place of a key that stands for a line as it is, not for a line less a character.
WHOLE = -1
#: Shares into which the copies of a line are dealt, so that a very frequent one does not meet in one task.
SALTS = 16
#: How many of the most frequent lines are dealt into shares when lines meet their classes.
FREQUENT = 1000


def halves(line: Column) -> Column:
    """Hashes of both halves of a line, cut as for its own length and as for a line one character shorter."""
    size, keys = F.length(line), []
    for length in (size, size - 1):
        cut = F.shiftright(length, 1)
        keys.append(F.xxhash64(F.lit(0), length, F.substring(line, F.lit(1), cut)))
        keys.append(F.xxhash64(F.lit(1), length, F.substring(line, size - length + cut + 1, length - cut)))
    return F.array(*keys)


def variants(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a line and of all its variants less one character, the place of that character or WHOLE, and
    whether no earlier place gives the same variant."""
    line = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    sums, size = prefix_sums(line), len(line)
    inverse = pow(int(powers(0x9E3779B97F4A7C15, 2)[1]), -1, 1 << 64)
    places = np.arange(size)
    with np.errstate(over="ignore"):
        without = sums[places] + (sums[size] - sums[places + 1]) * np.uint64(inverse)
    whole = mixed(np.append(without, sums[size]) + np.append(np.full(size, size - 1), size).astype(np.uint64))
    return whole.view(np.int64), np.append(places, WHOLE), np.concatenate([[True], line[1:] != line[:-1], [True]])


def placed_lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank: its place (doc_id, number, text_id), the line and its SHA-256."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.where("trim(line) != ''").select(
        F.struct("doc_id", "number", "text_id").alias("place"), "line", F.unhex(F.sha2("line", 256)).alias("digest"))


def likely_lines(lines: DataFrame) -> DataFrame:
    """node (a number), digest and text of the different lines that share a half with another one."""
    keys = lines.select(F.explode(halves(F.col("line"))).alias("half"), F.xxhash64("line").alias("line_id"))
    shared = keys.groupBy("half").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low != high")
    likely = keys.distinct().join(shared, "half", "left_semi").select("line_id").distinct()
    likely = likely.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.select("digest", "line", F.xxhash64("line").alias("line_id"), F.pmod(F.hash("place"), F.lit(SALTS)).alias("salt"))
    some = salted.join(likely, ["line_id", "salt"], "left_semi").select("digest", "line").distinct()
    return some.withColumn("node", F.monotonically_increasing_id()).checkpoint()


def linked_lines(likely: DataFrame) -> DataFrame:
    """digest, component and links of the lines that have others within one edit; `links` is the number of these."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, line in zip(batch["node"].to_pylist(), batch["line"].to_pylist(), strict=True):
                keys, places, leads = variants(line)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), node)), pa.array(keys), pa.array(places, pa.int32()), pa.array(leads)], ["node", "key", "place", "leads"])

    keys = likely.select("node", "line").mapInArrow(emit, "node long, key long, place int, leads boolean")
    is_whole = F.col("place") == WHOLE
    same_key, same_place = Window.partitionBy("key"), Window.partitionBy("key", "place")
    met = keys.withColumns({
        "whole": F.min(F.when(is_whole, F.col("node"))).over(same_key), "longer": F.count(F.when(~is_whole & F.col("leads"), 1)).over(same_key)})
    met = met.withColumns({"least": F.min("node").over(same_place), "same": F.count("*").over(same_place)})
    shorter = ~is_whole & F.col("leads") & F.col("whole").isNotNull()
    links = F.when(is_whole, F.col("longer")).otherwise(F.col("same") - 1 + shorter.cast("int"))
    met = met.select("node", links.alias("links"), F.when(~is_whole, F.col("least")).alias("least"), F.when(shorter, F.col("whole")).alias("whole"))
    met = met.where("links > 0").checkpoint()
    pairs = met.select(F.col("node").alias("a"), F.explode(F.array("least", "whole")).alias("b")).where("a != b").distinct()
    pairs = pairs.join(likely.select(F.col("node").alias("a"), F.col("line").alias("one")), "a")
    pairs = pairs.join(likely.select(F.col("node").alias("b"), F.col("line").alias("other")), "b")
    near = pairs.where(F.levenshtein("one", "other", 1) == 1).select("a", "b")
    counted = met.groupBy("node").agg(F.sum("links").alias("links"))
    return likely.select("node", "digest").join(connected_components(near), "node").join(counted, "node").drop("node")


def line_classes(lines: DataFrame) -> DataFrame:
    """One row per different line that has copies or others within one edit: digest, times, links, and the place
    (keep) and SHA-256 (class_id) of the earliest line of its class."""
    groups = lines.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("times"))
    found = groups.join(linked_lines(likely_lines(lines)), "digest", "left").where("times > 1 or component is not null").checkpoint()
    earliest = found.where("component is not null").groupBy("component").agg(F.min(F.struct("first", "digest")).alias("earliest"))
    return found.join(earliest, "component", "left").select(
        "digest", "times", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("earliest.first", "first").alias("keep"), F.coalesce("earliest.digest", "digest").alias("class_id"))


def judged_lines(documents: DataFrame) -> DataFrame:
    """place, keep, class_id, links, times and kept of every line that is not blank."""
    checkpoint_root(documents.sparkSession)
    lines = placed_lines(documents)
    classes = line_classes(lines).checkpoint()
    # A line outside the FREQUENT most frequent ones has at most a share of 1 / FREQUENT of all lines.
    frequent = classes.orderBy(F.desc("times"), "digest").limit(FREQUENT).select("digest", F.lit(SALTS).alias("salts"))
    salts = F.coalesce("salts", F.lit(1))
    dealt = classes.join(F.broadcast(frequent), "digest", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("salts")
    salted = lines.select("place", "digest").join(F.broadcast(frequent), "digest", "left")
    salted = salted.withColumn("salt", F.pmod(F.hash("place"), salts)).drop("salts")
    found = salted.join(dealt, ["digest", "salt"], "left").withColumn("keep", F.coalesce("keep", "place"))
    return found.select(
        "place", "keep", F.coalesce("class_id", "digest").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("times", F.lit(1)).alias("times"), F.col("place").eqNullSafe(F.col("keep")).alias("kept"))


def near_lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank, the class of lines that it is in, and whether it stays.

    Lines are in one class when they are equal or connected by single edits; the earliest stays. One row per
    line: doc_id, number, keep_doc_id and keep_number (the place of the line that stays), kept, class_id (SHA-256
    of the line that stays), links (how many different lines are within one edit) and times (how often the very
    same line occurs). Lines are ordered by doc_id, then by number; a null doc_id comes first. Null and empty
    texts have no lines. Rows that repeat id and text stay or go together. An empty table gives an empty result.
    """
    return judged_lines(documents).select(
        "place.doc_id", "place.number", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.number").alias("keep_number"),
        "kept", F.lower(F.hex("class_id")).alias("class_id"), "links", "times")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The rows and columns of `documents`, their texts without the lines that do not stay; blank lines stay.

    Null texts stay null. Rows that repeat id and text lose the same lines. An empty table gives an empty result.
    """
    dropped = judged_lines(documents).where("not kept").groupBy("place.doc_id", "place.text_id").agg(F.collect_set("place.number").alias("dropped"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    whole = F.col("row")["text"]

    def rest(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(staying, lambda number: F.get(lines, number)), "\n")

    text = F.when(F.col("dropped").isNull(), whole).otherwise(F.transform(F.array(F.split(whole, "\n")), rest)[0])
    cut = rows.join(dropped, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_id")), "left")
    return cut.select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in documents.columns])
