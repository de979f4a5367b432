"""Small file-system queries through the Hadoop FileSystem Spark itself uses.

Only metadata is touched here (existence, listings); data always moves through
Spark readers and writers, so any storage Spark can reach works the same.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing; existing content is left alone."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet; missing parents are made."""
    fs, jpath = _fs(spark, source)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(jpath, new):
        raise OSError(f"cannot move {source} to {target}")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def split_parent(path: str) -> tuple[str, str]:
    path = path.rstrip("/")
    cut = path.rfind("/")
    return path[:cut], path[cut + 1:]
