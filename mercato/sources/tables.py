"""Access to the raw feed tables held as Parquet in one folder per environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.feeds import FEEDS
from mercato.sources.paths import is_dir, split_parent


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` (a Parquet file or a folder of Parquet files)."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a raw feed table with its declared column names and types, by name."""
    spec = FEEDS[feed]
    df = read_table(spark, folder, feed)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table.

    A folder is watched for new files. A single file is watched through its
    parent folder with a name filter, so a one-file table streams as well.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = split_parent(path)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    return stream_parquet(spark, path, schema, max_files_per_trigger)
