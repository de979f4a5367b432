"""Final tables under one root folder: loading them from raw rows or landing files, and reading them.

A root holds ``feeds/<feed>`` for every maintained feed and ``it`` for the
device inventory and events. The streaming service and the refresh job write
the same layout, so whatever one of them has loaded, the others continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans.backfill import backfill
from mercato.plans.sync import SyncedTable
from mercato.sources.files import load_feed
from mercato.sources.paths import is_dir
from mercato.sources.sinks import VersionedTable, replace_snapshot
from mercato.sources.tables import read_raw


def feed_root(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/it/devices_final" if feed == "devices" else f"{root.rstrip('/')}/feeds/{feed}"


def load_final(spark: SparkSession, raw: DataFrame, feed: str, root: str, source: str = "load") -> DataFrame:
    """Load the raw rows of a feed into its final table (and its history) under ``root``.

    The device inventory is replaced by every load. Any other feed loads each
    ``source`` once and is then kept by its changes, so a second load leaves it as it is.
    """
    if feed == "devices":
        return replace_snapshot(spark, backfill(raw, feed), feed_root(root, feed))[1]
    sync = SyncedTable(spark, feed, feed_root(root, feed))
    sync.load_base(raw, source)
    return sync.read()


def load_landing_files(spark: SparkSession, landing: str, feed: str, root: str,
                       skip_errors: bool = False) -> DataFrame:
    """Load the landing files of a feed, in the feed's own format, into its final table.

    A damaged file or a value that does not convert fails the load before the
    table exists; with ``skip_errors`` such files and rows are left out.
    """
    return load_final(spark, load_feed(spark, landing, feed, skip_errors=skip_errors), feed, root)


def final_rows(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Final rows of a feed: its final table if ``folder`` is a root that has one, else computed from its raw table."""
    if is_dir(spark, feed_root(folder, feed)):
        if feed == "devices":
            return VersionedTable(spark, feed_root(folder, feed)).read()
        return SyncedTable(spark, feed, feed_root(folder, feed)).read()
    return backfill(read_raw(spark, folder, feed), feed)
