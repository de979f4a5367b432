"""Long-running service: every stream of the business, each on its own schedule.

``start_all`` starts the device-event ingest and forwarding streams and one
change stream per maintained feed (finance every 5 minutes, HR and sales and
marketing every minute). A processing-time trigger with nothing new to read
runs no batch, so idle feeds cost nothing. Every stream keeps its progress in
its own checkpoint under ``root``; stopping and starting again resumes where
each left off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercato.feeds import CHANGE_LOG, LANDED_EVENT_FILES
from mercato.plans.load import load_final
from mercato.plans.sync import LEDGER_FEEDS, MERGE_FEEDS, SyncedTable, start_sync, sync_interval
from mercato.sources.tables import read_raw, stream_table
from mercato.streaming.device_events import FORWARD_INTERVAL, start_forward, start_ingest

# How often the landing folder is checked for new device-event files.
INGEST_INTERVAL = "30 seconds"


def start_all(spark: SparkSession, folder: str, root: str, load_base: bool = True,
              intervals: dict[str, str] | None = None) -> dict[str, StreamingQuery]:
    """Start every stream; ``intervals`` may override a schedule by stream name."""
    intervals = intervals or {}
    root = root.rstrip("/")
    queries: dict[str, StreamingQuery] = {}
    queries["device_events_ingest"] = start_ingest(
        stream_table(spark, folder, LANDED_EVENT_FILES), f"{root}/it/events_raw",
        f"{root}/_checkpoints/events_ingest", intervals.get("device_events_ingest", INGEST_INTERVAL))
    queries["device_events_sync"] = start_forward(
        spark, f"{root}/it/events_raw", f"{root}/it/events_processed",
        f"{root}/_checkpoints/events_forward", intervals.get("device_events_sync", FORWARD_INTERVAL))
    if load_base:
        load_final(spark, read_raw(spark, folder, "devices"), "devices", root)
    for feed in MERGE_FEEDS + LEDGER_FEEDS:
        sync = SyncedTable(spark, feed, f"{root}/feeds/{feed}")
        if load_base:
            sync.load_base(read_raw(spark, folder, feed))
        name = f"{feed}_sync"
        queries[name] = start_sync(stream_table(spark, folder, CHANGE_LOG), sync,
                                   f"{root}/_checkpoints/{name}", intervals.get(name, sync_interval(feed)))
    return queries


def stop_all(queries: dict[str, StreamingQuery]) -> None:
    for query in queries.values():
        query.stop()
