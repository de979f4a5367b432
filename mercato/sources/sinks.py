"""Idempotent table layouts for jobs that rewrite or append results.

Plain Parquet has no row-level MERGE or DELETE, so a table that changes is kept
as numbered, immutable version folders, and an append-only log as one folder
per stream epoch. A write whose number already holds a complete copy is
skipped, so a replayed micro-batch or a restarted job changes nothing. Nothing
is ever deleted: an interrupted attempt stays beside the complete one and is
ignored because it lacks Spark's ``_SUCCESS`` marker. Numbered folders sit in
groups of a thousand (``g=000000012/epoch=000000012345.<attempt>``) so that
listings stay short for streams that run for years.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.paths import child_dirs, exists

_ENTRY = re.compile(r"^(v|epoch|base)=(\d+)\.([0-9a-f]+)$")
_GROUP = re.compile(r"^g=(\d+)$")
# Numbered folders are kept in groups of this many, so a lookup lists only
# the groups it needs however many epochs a long-running stream has written.
GROUP_SIZE = 1000


class _NumberedFolders:
    prefix = "v"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _group_dir(self, group: int) -> str:
        return f"{self.path}/g={group:09d}"

    def _groups(self) -> list[int]:
        found = (_GROUP.match(name) for name in child_dirs(self.spark, self.path))
        return sorted(int(m.group(1)) for m in found if m)

    def _candidates(self, group: int) -> dict[int, list[str]]:
        """Number -> attempt folders in one group, complete or not."""
        out: dict[int, list[str]] = {}
        folder = self._group_dir(group)
        for name in child_dirs(self.spark, folder):
            m = _ENTRY.match(name)
            if m and m.group(1) == self.prefix:
                out.setdefault(int(m.group(2)), []).append(f"{folder}/{name}")
        return out

    def _complete(self, attempts: list[str]) -> str | None:
        return next((f for f in attempts if exists(self.spark, f"{f}/_SUCCESS")), None)

    def committed(self, lowest: int | None = None, highest: int | None = None) -> dict[int, str]:
        """Number -> folder of the first complete attempt, for numbers in [lowest, highest]."""
        found: dict[int, str] = {}
        for group in self._groups():
            if lowest is not None and (group + 1) * GROUP_SIZE <= lowest:
                continue
            if highest is not None and group * GROUP_SIZE > highest:
                continue
            for num, attempts in self._candidates(group).items():
                if (lowest is None or num >= lowest) and (highest is None or num <= highest):
                    folder = self._complete(attempts)
                    if folder is not None:
                        found[num] = folder
        return found

    def has(self, number: int) -> bool:
        attempts = self._candidates(number // GROUP_SIZE).get(number, [])
        return self._complete(attempts) is not None

    def latest(self, below: int | None = None) -> tuple[int, str] | None:
        """The highest complete number (under ``below``) and its folder."""
        for group in reversed(self._groups()):
            if below is not None and group * GROUP_SIZE >= below:
                continue
            candidates = self._candidates(group)
            for num in sorted(candidates, reverse=True):
                if below is not None and num >= below:
                    continue
                folder = self._complete(candidates[num])
                if folder is not None:
                    return num, folder
        return None

    def _target(self, number: int) -> str:
        return f"{self._group_dir(number // GROUP_SIZE)}/{self.prefix}={number:012d}.{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, number: int) -> bool:
        if self.has(number):
            return False
        df.write.mode("errorifexists").parquet(self._target(number))
        return True

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"no complete data under {self.path}")
        return self.spark.createDataFrame([], self.schema)


class VersionedTable(_NumberedFolders):
    """A table whose every rewrite is a new, complete version folder."""

    prefix = "v"

    def write(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version``; returns False if that version already exists."""
        return self._write(df, version)

    def latest_version(self, below: int | None = None) -> int | None:
        found = self.latest(below)
        return None if found is None else found[0]

    def latest_path(self, below: int | None = None) -> str | None:
        found = self.latest(below)
        return None if found is None else found[1]

    def read(self, below: int | None = None) -> DataFrame:
        """The newest complete version, or the newest one numbered under ``below``."""
        path = self.latest_path(below)
        if path is None:
            return self._empty()
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)


class _Bases(_NumberedFolders):
    prefix = "base"


class EpochLog(_NumberedFolders):
    """An append-only log with one folder per stream epoch.

    ``compact`` folds every epoch up to a number into one ``base`` folder, so
    readers open one folder plus the epochs after it instead of one folder per
    micro-batch ever written. Epoch folders are kept (never deleted), which
    also keeps the skip-if-written check of replayed epochs working.
    """

    prefix = "epoch"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        super().__init__(spark, path, schema)
        self._bases = _Bases(spark, path)

    def _full_schema(self) -> T.StructType | None:
        if self.schema is None:
            return None
        return T.StructType(list(self.schema.fields) + [T.StructField("_epoch", T.LongType(), True)])

    def write(self, df: DataFrame, epoch: int) -> bool:
        return self._write(df.withColumn("_epoch", F.lit(epoch).cast("bigint")), epoch)

    def numbers(self, lowest: int | None = None, highest: int | None = None) -> list[int]:
        return sorted(self.committed(lowest, highest))

    def is_empty(self) -> bool:
        return self.latest() is None and self._bases.latest() is None

    def latest_number(self) -> int | None:
        found = self.latest()
        return None if found is None else found[0]

    def read(self) -> DataFrame:
        found = self._bases.latest()
        base = None if found is None else found[0]
        lowest = None if base is None else base + 1
        folders = [f for _, f in sorted(self.committed(lowest).items())]
        if found is not None:
            folders.insert(0, found[1])
        if not folders:
            empty = self._empty()
            return empty.withColumn("_epoch", F.lit(None).cast("bigint"))
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self._full_schema())
        return reader.parquet(*folders)

    def compact(self, upto: int, reduce=None) -> bool:
        """Fold epochs up to ``upto`` into one base folder; ``reduce`` may merge rows."""
        if self._bases.has(upto):
            return False
        rows = self.read().filter(F.col("_epoch") <= F.lit(upto))
        if reduce is not None:
            rows = reduce(rows)
        rows.write.mode("errorifexists").parquet(self._bases._target(upto))
        return True


def replace_snapshot(spark: SparkSession, df: DataFrame, folder: str) -> tuple[int, DataFrame]:
    """Publish ``df`` as the next complete snapshot of ``folder`` and return it re-read."""
    table = VersionedTable(spark, folder, df.schema)
    latest = table.latest_version()
    version = 0 if latest is None else latest + 1
    table.write(df, version)
    return version, table.read()
