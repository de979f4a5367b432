"""Bringing all stored final tables up to date with the changes that arrived since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.feeds import CHANGE_LOG
from mercato.functions.cleaning import fingerprints
from mercato.plans.load import feed_root
from mercato.plans.sync import LEDGER_FEEDS, MERGE_FEEDS, SyncedTable, start_sync
from mercato.session import run_to_end
from mercato.sources.tables import stream_table

REPORT = "feed string, changes bigint, added_rows bigint, removed_rows bigint, final_rows bigint"


def changed_rows(table: SyncedTable, since: str) -> tuple[int, int]:
    """Rows added to and removed from a final table after the run ``since``, as multisets. Reads only the buckets written since."""
    if table.final.last_run() == since:
        return 0, 0
    return tuple(row_changes(table.final.current(upto=since, since=since), table.final.current(since=since)).first())


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows ``new`` has more and ``old`` has more, as multisets over all columns, NULL equal to NULL.

    Rows are compared by their 128-bit fingerprints, so that the tables themselves need not be shuffled.
    """
    first, second = fingerprints(old.columns)
    signed = [rows.select(first.alias("first"), second.alias("second"), F.lit(sign).alias("sign")) for rows, sign in ((new, 1), (old, -1))]
    net = signed[0].unionByName(signed[1]).groupBy("first", "second").agg(F.sum("sign").alias("net"))
    added, removed = F.sum(F.greatest("net", F.lit(0))), F.sum(F.greatest(-F.col("net"), F.lit(0)))
    return net.agg(F.coalesce(added, F.lit(0)).alias("added"), F.coalesce(removed, F.lit(0)).alias("removed"))


def catch_up(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Apply the changes in the change log of ``folder`` that came since the last run to the final tables under ``root``.

    Each feed has a change stream of its own, which remembers how far it has come. One row per feed: changes
    applied, redelivered ones included, rows added and removed, and rows in the final table. Nothing is written for
    a feed without new changes.
    """
    tables = {feed: SyncedTable(spark, feed, feed_root(root, feed)) for feed in MERGE_FEEDS + LEDGER_FEEDS}
    before = {feed: table.final.last_run() for feed, table in tables.items()}
    streams = [start_sync(stream_table(spark, folder, CHANGE_LOG), table, f"{root.rstrip('/')}/_checkpoints/{feed}_sync") for feed, table in tables.items()]
    for stream in streams:
        run_to_end(stream)
    rows = [(feed, table.applied, *changed_rows(table, before[feed]), table.read().count()) for feed, table in tables.items()]
    return spark.createDataFrame(rows, REPORT)
