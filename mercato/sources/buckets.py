"""Tables that are changed bucket by bucket.

Plain Parquet has no row-level MERGE or DELETE. Rows are therefore dealt into buckets by a hash of their key, and a
change writes only the buckets it touches, as new files beside the old ones. `rows` holds the data by run and
bucket; `runs` lists the runs that are complete. What an interrupted run left behind is never listed, so it is
never read. Nothing is deleted: files of replaced buckets can be removed by whoever owns the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.paths import child_dirs, exists

#: Buckets of a table. Must stay the same for its life; choose it so that one bucket is a few files.
BUCKETS = 16

RUNS = "run string, bucket int, source string"


class BucketedTable:
    """Rows of `schema` under `path`. `source` names what a run has written, so that nothing is written twice."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self._newest: dict[int | None, tuple[str, str]] | None = None

    def bucket_of(self, *key: str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int").alias("bucket")

    def runs(self) -> DataFrame:
        """run, bucket and source of everything that was written completely."""
        if not exists(self.spark, f"{self.path}/runs"):
            return self.spark.createDataFrame([], RUNS)
        return self.spark.read.schema(RUNS).parquet(f"{self.path}/runs")

    def written(self, source: str) -> bool:
        """Whether `source` has written."""
        return exists(self.spark, f"{self.path}/runs") and not self.runs().where(F.col("source") == source).isEmpty()

    def write(self, rows: DataFrame, source: str, replaced: list[int] | None = None, dealt: bool = False) -> list[int]:
        """Write rows (with their `bucket`) and return the buckets written.

        `replaced` names the buckets whose rows are all in `rows`, including those that are empty now. Rows that are
        `dealt` out by bucket already are not shuffled again.
        """
        last = self.last_run()
        run = f"r{int(last[1:13]) + 1 if last else 0:012d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/rows/run={run}"
        (rows if dealt else rows.hint("rebalance", "bucket")).write.partitionBy("bucket").parquet(target)
        touched = replaced if replaced is not None else sorted(int(name.split("=")[1]) for name in child_dirs(self.spark, target) if "=" in name)
        listed = self.spark.createDataFrame([(run, bucket, source) for bucket in touched or [None]], RUNS)
        known = self._last()
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        self._newest = known | dict.fromkeys(touched or [None], (run, source))
        return touched

    def _all(self) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("run", T.StringType()), T.StructField("bucket", T.IntegerType())])
        if not exists(self.spark, f"{self.path}/rows"):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(f"{self.path}/rows")

    def _last(self) -> dict[int | None, tuple[str, str]]:
        """The last run of each bucket and its source. A table has one writer at a time, so an object that writes knows it from then on."""
        if not exists(self.spark, f"{self.path}/runs"):
            return {}
        if self._newest is None:
            last = self.runs().groupBy("bucket").agg(F.max(F.struct("run", "source")).alias("last"))
            self._newest = {row.bucket: tuple(row.last) for row in last.collect()}
        return self._newest

    def newest(self) -> dict[int | None, str]:
        """The last run of each bucket; None stands for runs that wrote no rows."""
        return {bucket: run for bucket, (run, _) in self._last().items()}

    def sources(self) -> dict[int | None, str]:
        """The source of the last run of each bucket."""
        return {bucket: source for bucket, (_, source) in self._last().items()}

    def last_run(self) -> str:
        return max(self.newest().values(), default="")

    def current(self, upto: str | None = None, since: str | None = None) -> DataFrame:
        """Rows of the last run of each bucket, of those up to the run `upto`; only of buckets written after `since`."""
        newest = self.newest()
        buckets = [bucket for bucket, run in newest.items() if since is None or run > since]
        if upto is not None:
            newest = dict(self.runs().where(F.col("run") <= upto).groupBy("bucket").agg(F.max("run")).collect())
        # One literal for each bucket, by which Spark chooses the folders to read.
        folders = [f"{newest[bucket]}/{bucket}" for bucket in buckets if bucket in newest]
        return self._all().where(F.concat_ws("/", "run", "bucket").isin(folders)).select(*self.schema.names)

    def history(self, buckets: list[int]) -> DataFrame:
        """Rows of all runs in some buckets, with their `bucket`."""
        rows = self._all().where(F.col("bucket").isin(buckets))
        return rows.join(self.runs().select("run").distinct(), "run", "left_semi").select(*self.schema.names, "bucket")

    def current_sql(self, columns: list[str]) -> str:
        """A query for the current rows. In a view it shows whatever has been written by the time it is read."""
        names = ", ".join(f"`{name}`" for name in columns)
        # The condition holds for all runs; with it, Spark reads only the folders that the join keeps.
        newest = f"SELECT bucket, max(run) AS run FROM parquet.`{self.path}/runs` WHERE run > 'r' GROUP BY bucket"
        return f"SELECT {names} FROM parquet.`{self.path}/rows` LEFT SEMI JOIN ({newest}) USING (run, bucket)"
