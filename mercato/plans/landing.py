"""Landing files of all departments into their final tables, each file once, damaged files set aside.

A root holds the final tables (see ``plans.load``), ``quarantine/<feed>`` with the content of damaged files and
``loads/<feed>`` with the numbers of every load. The landing files themselves stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.feeds import FEEDS, RAW_TABLES
from mercato.plans.backfill import FINALIZE
from mercato.plans.load import final_rows, load_final
from mercato.session import new_run_dir, query_name, run_to_end
from mercato.sources.files import DAMAGED, FILE, landing_text, typed_columns

#: Damaged files whose content one job copies.
FILES_PER_COPY = 1000

LOADS = "load bigint, landed_rows bigint, complete_rows bigint, damaged_files bigint"


def load_files(rows: DataFrame, feed: str, root: str, load: int, strict: bool) -> None:
    """Load the records of whole new files (as ``landing_text`` gives them) into the final table of ``feed``.

    A file is damaged if one of its records is, or holds a value that does not convert to its column's type. It is
    set aside whole and adds no row; a strict load fails instead, before it has written anything.
    """
    spark, staged = rows.sparkSession, new_run_dir(rows.sparkSession, f"landing_{feed}")
    columns, failed = typed_columns(FEEDS[feed])
    rows.select(FILE, (F.col(DAMAGED).isNotNull() | failed).alias("bad"), *columns).write.parquet(staged)
    rows = spark.read.parquet(staged)
    damaged = rows.where("bad").select(FILE).distinct()
    count = damaged.count()
    if count and strict:
        names = [row[0] for row in damaged.orderBy(FILE).limit(5).collect()]
        raise ValueError(f"{count} damaged landing files of {feed}, such as {', '.join(names)}")
    if count:
        paths = [row[0] for row in damaged.orderBy(FILE).toLocalIterator()]
        for at in range(0, count, FILES_PER_COPY):
            files = spark.read.format("binaryFile").load(paths[at : at + FILES_PER_COPY])
            files.write.mode("append").parquet(f"{root}/quarantine/{feed}")
    good = rows.join(damaged, FILE, "left_anti").select(*FEEDS[feed].names)
    load_final(spark, good, feed, root, f"files {load}")
    numbers = good.agg(F.count("*")).first()[0], FINALIZE[feed](good).count()
    spark.createDataFrame([(load, *numbers, count)], LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loads/{feed}")


def load_landing(spark: SparkSession, landing: str, root: str, feeds: tuple[str, ...] = RAW_TABLES, strict: bool = False) -> DataFrame:
    """Load the new files of every feed, which lie in ``<landing>/<feed>``, and report what all loads so far did.

    One row per feed: landed_rows (in good files), incomplete_rows (dropped for missing values), repeated_rows
    (dropped as exact repeats), final_rows and damaged_files. The device inventory is replaced by each load.
    """
    root = root.rstrip("/")

    def loader(feed: str):
        return lambda rows, epoch: None if rows.isEmpty() else load_files(rows, feed, root, epoch, strict)

    streams = []
    for feed in feeds:
        rows = landing_text(spark.readStream, f"{landing.rstrip('/')}/{feed}", feed)
        writer = rows.writeStream.foreachBatch(loader(feed)).queryName(query_name(f"{feed}_landing"))
        streams.append(writer.option("checkpointLocation", f"{root}/_checkpoints/{feed}_landing").trigger(availableNow=True).start())
    for stream in streams:
        run_to_end(stream)
    return landing_report(spark, root, feeds)


def landing_report(spark: SparkSession, root: str, feeds: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """The report of ``load_landing``, for final tables that no changes have been applied to yet."""
    report = None
    for feed in feeds:
        loads = spark.read.schema(LOADS).parquet(f"{root}/loads/{feed}").dropDuplicates(["load"])
        if feed == "devices":
            loads = loads.join(loads.agg(F.max("load").alias("load")), "load")
        totals = loads.agg(*[F.sum(name).alias(name) for name in ("landed_rows", "complete_rows", "damaged_files")])
        row = totals.crossJoin(final_rows(spark, root, feed).agg(F.count("*").alias("final_rows"))).select(
            F.lit(feed).alias("feed"), "landed_rows", (F.col("landed_rows") - F.col("complete_rows")).alias("incomplete_rows"),
            (F.col("complete_rows") - F.col("final_rows")).alias("repeated_rows"), "final_rows", "damaged_files")
        report = row if report is None else report.unionByName(row)
    return report
