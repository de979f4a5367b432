"""Approximate nearest neighbours by collision counting over single projections.

Every vector is projected on random lines, and each line keeps its vectors sorted. A query opens a window around
its own place on every line and widens all of them by a constant factor until enough vectors are found. A vector
that lies in the windows of enough lines is verified by its exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
#: Share of the lines on which a vector must fall into the window.
COLLISIONS = 0.8
FIRST_WIDTH, WIDENING = 1.3, 1.12
#: A search of a block ends when this share of it is to be verified, besides so many vectors for each neighbour asked for.
VERIFIED, FOR_EACH = 0.08, 15
#: Vectors in an index, and queries that search it at a time.
BLOCK, TOGETHER = 8192, 64


class ProjectedBlock:
    """Sorted projections of a block of vectors, lifted to equal length so that the nearest has the largest inner product."""

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        self.vectors = vectors
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.lines = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, LINES))
        places = np.column_stack([vectors, lift]) @ self.lines / max(longest, 1e-300)
        order = np.argsort(places, axis=0, kind="stable").T
        self.places = np.take_along_axis(places.T, order, axis=1)
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=np.uint16)[None, :], axis=1)

    def collisions(self, centre: np.ndarray, width: float) -> np.ndarray:
        """On how many lines each vector lies within `width` of each query."""
        counts = np.zeros((centre.shape[1], len(self.vectors)), np.uint8)
        for places, ranks, at in zip(self.places, self.ranks, centre, strict=True):
            low, high = np.searchsorted(places, at - width), np.searchsorted(places, at + width, side="right")
            counts += ranks - low[:, None].astype(np.uint16) < (high - low)[:, None].astype(np.uint16)
        return counts

    def search(self, queries: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and inner products of the vectors verified for each query."""
        enough = min(len(self.vectors), FOR_EACH * count + int(VERIFIED * len(self.vectors)))
        length = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        for at in range(0, len(queries), TOGETHER):
            some = queries[at : at + TOGETHER]
            centre, width = (some / length[at : at + TOGETHER] @ self.lines[:-1]).T, FIRST_WIDTH
            found, open_ = np.zeros((len(some), len(self.vectors)), bool), np.arange(len(some))
            while len(open_):
                found[open_] = self.collisions(centre[:, open_], width) >= COLLISIONS * LINES
                open_, width = open_[found[open_].sum(axis=1) < enough], width * WIDENING
            for query, own in zip(some, found, strict=True):
                rows = np.flatnonzero(own)
                yield rows, self.vectors[rows] @ query


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, as doubles, of vectors that have a direction and only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return doubles.where(finite & F.exists("embedding", lambda x: x != 0))


def blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Vectors packed into rows of at most `size`: a block number, the ids and a matrix of `width` columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                lists = part["embedding"]
                matrix, lengths = np.zeros((len(part), width)), np.diff(lists.offsets.to_numpy())
                matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
                ids = part["vec_id"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([matrix.tobytes()])], ["ids", "matrix"])

    return vectors.mapInArrow(pack, "ids binary, matrix binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The `count` vectors found with the largest inner product for each query: query_id, rank, vec_id and score.

    Both tables hold vec_id and embedding. A query's own vec_id is no candidate; ties go to the smaller
    vec_id. Vectors that are null, zero or hold null or non-finite components take no part; shorter vectors
    count as padded with zeros. All queries meet all vectors, block by block. Empty tables give an empty result.
    """
    vectors, queries = usable(vectors), usable(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    rows, width, longest = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(length)).first()
    width = max(width or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1)
    groups = max(1, -(-rows // BLOCK))
    dealt = vectors.repartition(groups, "vec_id")
    stored = blocks(dealt, BLOCK, width).withColumn("block", F.monotonically_increasing_id())
    stored = stored.withColumn("deal", F.pmod(F.xxhash64("block"), F.lit(groups)))
    asked = blocks(queries, BLOCK // 8, width).select(
        F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("deal"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, ids = None, None, None
        for batch in batches:
            for row in range(len(batch)):
                if batch["block"][row].as_py() != block:
                    block = batch["block"][row].as_py()
                    ids = np.frombuffer(batch["ids"][row].as_py(), np.int64)
                    index = ProjectedBlock(np.frombuffer(batch["matrix"][row].as_py()).reshape(-1, width), longest)
                query_ids = np.frombuffer(batch["query_ids"][row].as_py(), np.int64)
                query_matrix = np.frombuffer(batch["query_matrix"][row].as_py()).reshape(-1, width)
                found = []
                for query_id, (rows, scores) in zip(query_ids, index.search(query_matrix, count), strict=True):
                    other = ids[rows] != query_id
                    near, scores = ids[rows][other], scores[other]
                    best = np.lexsort((near, -scores))[:count]
                    found.append((np.full(len(best), query_id), near[best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    pairs = stored.join(asked, "deal").select("block", "ids", "matrix", "query_ids", "query_matrix")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
