"""Whitening: rotates and scales vectors so that their components are uncorrelated and have unit variance.

The distinct vectors are laid out as a distributed block matrix. Its product with its own transpose gives the
covariance, which is as small as the vectors are long, so its eigenvectors are found on the driver. A second
block product projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import new_run_dir

ROWS_PER_BLOCK = 1024
#: Blocks whose products one task adds up before the sums meet.
BLOCKS_PER_TASK = 16
#: Vectors are rounded down to this fraction and moved by OFFSET, which makes their sums exact.
STEPS, OFFSET = 64, 1_000_000
#: Components of larger size count as not finite.
LARGEST = 2.0**46
#: Share of the largest eigenvalue below which a direction holds nothing but rounding.
EMPTY = 1e-12


@dataclass
class Whitened:
    """`rows`: all columns of the usable rows, `grid` (the vector in steps) and `whitened` (one value per component)."""

    rows: DataFrame
    count: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def numbered(rows: DataFrame, folder: str) -> DataFrame:
    """`rows` as written to `folder`, with an `index` that counts from 0 without gaps."""
    rows.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    part = F.shiftright("_place", 33)
    sizes = sorted(stored.groupBy(part.alias("part")).count().collect())
    firsts = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(row.part, first) for row, first in zip(sizes, firsts, strict=False)], "_part long, _first long")
    index = F.col("_first") + F.col("_place").bitwiseAND(2**33 - 1)
    return stored.join(starts, part == F.col("_part")).withColumn("index", index).drop("_part", "_first", "_place")


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of a tall matrix's transpose with the matrix. The long dimension is split, so that no task gets all blocks."""
    splits = 1 + matrix.numRows() // (ROWS_PER_BLOCK * BLOCKS_PER_TASK)
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def usable(vector: str) -> Column:
    finite = F.forall(vector, lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < LARGEST))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def whiten(table: DataFrame, vector: str = "embedding", components: int = 16) -> Whitened:
    """Whiten the column `vector` (an array of numbers) of `table`, fitted to its distinct vectors.

    Rows whose vector is null, empty or holds null or non-finite values are left out, and so are those of another
    length than most vectors have. Components are numbered by falling variance; there are fewer than `components`
    if the vectors vary in fewer directions, and none if all are equal or the table is empty. Other columns stay;
    those named `grid` or `whitened` are replaced.
    """
    spark, folder = table.sparkSession, new_run_dir(table.sparkSession, "whitening")
    steps = F.transform(vector, lambda value: F.floor(value.cast("double") * STEPS) + OFFSET)
    rows = table.where(usable(vector)).withColumn("grid", steps).drop("whitened")
    common = rows.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return Whitened(rows.withColumn("whitened", F.array().cast("array<double>")), 0, [], [], 0.0)
    width = common.width
    rows = rows.where(F.size("grid") == width)
    distinct = numbered(rows.select("grid").distinct(), f"{folder}/distinct")
    sums = [row.total for row in distinct.select(F.posexplode("grid")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    count = distinct.count()

    centred = F.zip_with("grid", F.lit(sums), lambda value, total: (value * count - total) / F.lit(float(count)))
    vectors = MLUtils.convertVectorColumnsFromML(distinct.select("index", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(vectors, count, width).toBlockMatrix(ROWS_PER_BLOCK, width).persist(StorageLevel.MEMORY_AND_DISK)
    values, directions = np.linalg.eigh(scatter(matrix) / count)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > EMPTY * max(values[0], 0)).sum()))
    if not kept:
        return Whitened(rows.withColumn("whitened", F.array().cast("array<double>")), count, sums, [], 0.0)
    scales = directions[:, :kept] / np.sqrt(values[:kept])
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, kept, scales.ravel("F").tolist()))], 1), width, kept)
    projected = matrix.multiply(projection).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(scatter(projected) / count - np.eye(kept)).max())

    found = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    found = spark.createDataFrame(found, "index long, whitened array<double>")
    distinct.join(found, "index").drop("index").write.parquet(f"{folder}/whitened")
    explained = (values[:kept] / values.sum()).tolist()
    return Whitened(rows.join(spark.read.parquet(f"{folder}/whitened"), "grid"), count, sums, explained, error)
