"""One scheduled refresh of the whole business, every step in dependency order.

1. Replace the device inventory.
2. Ingest landed device-event files and forward them to the processed table.
3. For each of the eight maintained feeds: initial load, then apply every
   waiting change batch through its change stream.
4. Publish the two subsidiary exports from the refreshed tables.
5. Materialise the dashboard tiles from the refreshed tables.
6. Point the department views of the session catalog (``hr``, ``it``,
   ``finance``, ``sales_marketing``) at the refreshed final tables.

Each step writes under one run folder, and a summary row per written table
records its location and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.feeds import CHANGE_LOG, LANDED_EVENT_FILES
from mercato.plans import exports, tiles, views
from mercato.plans.backfill import FINAL_COLUMNS, backfill
from mercato.plans.sync import LEDGER_FEEDS, MERGE_FEEDS, SyncedTable, start_sync
from mercato.session import new_run_dir, run_to_end
from mercato.sources.catalog import FINAL_TABLES, SHARED_VIEWS, create_departments, define_view, masked_sql, register_view
from mercato.sources.sinks import VersionedTable, replace_snapshot
from mercato.sources.tables import read_raw, stream_table
from mercato.streaming.device_events import start_forward, start_ingest

SUMMARY_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType(), False), T.StructField("name", T.StringType(), False),
    T.StructField("path", T.StringType(), False), T.StructField("rows", T.LongType(), False)])


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "feeds_refresh")
    written: list[tuple[int, str, str]] = []

    devices = VersionedTable(spark, f"{run}/it/devices_final")
    devices.write(backfill(read_raw(spark, folder, "devices"), "devices"), 0)
    written.append((1, "devices_final", devices.path))

    run_to_end(start_ingest(stream_table(spark, folder, LANDED_EVENT_FILES), f"{run}/it/events_raw",
                            f"{run}/_checkpoints/events_ingest"))
    run_to_end(start_forward(spark, f"{run}/it/events_raw", f"{run}/it/events_processed",
                             f"{run}/_checkpoints/events_forward", "availableNow"))
    written += [(2, "events_raw", f"{run}/it/events_raw"),
                (2, "events_processed", f"{run}/it/events_processed")]

    synced = {feed: SyncedTable(spark, feed, f"{run}/feeds/{feed}") for feed in MERGE_FEEDS + LEDGER_FEEDS}
    for feed, sync in synced.items():
        sync.load_base(read_raw(spark, folder, feed), refresh=False)
    streams = [start_sync(stream_table(spark, folder, CHANGE_LOG), sync, f"{run}/_checkpoints/{feed}_sync") for feed, sync in synced.items()]
    for stream in streams:
        run_to_end(stream)
    for sync in synced.values():
        sync.refresh()
    finals = {feed: sync.read() for feed, sync in synced.items()}
    written += [(3, f"{feed}_final", sync.final.path) for feed, sync in synced.items()]

    stores_a = views.masked_stores(finals["stores"], exports.SUBSIDIARY_A_ROLE)
    stores_b = views.masked_stores(finals["stores"], exports.SUBSIDIARY_B_ROLE)
    guard = {"contact_info": exports.phone_is_masked(F.col("contact_info"))}
    exports.export_snapshot(spark, views.sales_with_store(finals["store_sales"], stores_a),
                            f"{run}/exports/subsidiary_a", guard)
    exports.export_snapshot(spark, views.store_performance(finals["revenue"], stores_b,
                                                           finals["store_sales"]),
                            f"{run}/exports/subsidiary_b", guard)
    written += [(4, "share_sales_detail", f"{run}/exports/subsidiary_a"),
                (4, "share_store_performance", f"{run}/exports/subsidiary_b")]

    performance = views.store_performance(finals["revenue"], finals["stores"], finals["store_sales"])
    processed = spark.read.parquet(f"{run}/it/events_processed")
    dashboard = {
        "tile_products_per_store": tiles.products_per_store(finals["store_sales"], finals["stores"]),
        "tile_store_info": tiles.store_info(performance),
        "tile_store_totals": tiles.store_totals(performance),
        "tile_attendance": tiles.attendance(finals["attendance"]),
        "tile_headcount": tiles.headcount(finals["employees"]),
        "tile_headcount_by_department": tiles.headcount_by_department(finals["employees"]),
        "tile_device_status": tiles.device_status(processed),
    }
    for name, df in dashboard.items():
        target = f"{run}/dashboard/{name}"
        replace_snapshot(spark, df, target)
        written.append((5, name, target))

    create_departments(spark, f"{run}/catalog")
    register_view(spark, *FINAL_TABLES["devices"], devices.latest_path())
    register_view(spark, *FINAL_TABLES["device_events"], f"{run}/it/events_processed")
    for feed in MERGE_FEEDS + LEDGER_FEEDS:
        query = synced[feed].final.current_sql(FINAL_COLUMNS[feed])
        define_view(spark, *FINAL_TABLES[feed], masked_sql(query, FINAL_COLUMNS[feed]))
    for name, query in SHARED_VIEWS.items():
        define_view(spark, "shared", name, query)

    rows = []
    for step, name, path in written:
        if name.startswith("events_"):
            count = spark.read.parquet(path).count()
        elif step == 4:
            count = spark.read.parquet(path).count()
        elif step == 3:
            count = finals[name.removesuffix("_final")].count()
        else:
            count = VersionedTable(spark, path).read().count()
        rows.append((step, name, path, count))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
