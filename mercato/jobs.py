"""Runnable jobs, one per query: each takes a session and the folder of raw tables.

The folder holds one Parquet table per raw feed (``expenses.parquet``, ...),
the landed device-event files (``device_event_files.parquet``: path, arrival
time and body of each file) and the change log (``change_log.parquet``).
Jobs that maintain tables write them under a fresh folder of the shared
checkpoint location (``spark.checkpoint.dir``) and return the table's current
state read from storage; report jobs return their result lazily.

Report jobs also take the root folder that the streaming service or a sync keeps; they then read its final
tables and processed events instead of computing them from raw ones.

Jobs that read masked data take the reader's role as a keyword; without one they read as
an unprivileged viewer, who sees masked values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.feeds import CHANGE_LOG, DEVICE_EVENTS, FEEDS, LANDED_EVENT_FILES, RAW_TABLES
from mercato.functions.cleaning import clean_phone, phone_extension
from mercato.functions.events import EVENT_COLUMNS, accepted_events, parse_event_fields
from mercato.operators.diff import diff_counts
from mercato.operators.ledger import base_entries, change_entries, row_counts
from mercato.operators.merge import greatest_per_key
from mercato.plans import exports, forecast, history, reports, tiles, views
from mercato.plans.backfill import expense_columns
from mercato.plans.load import feed_root, final_rows, load_final
from mercato.plans.refresh import refresh_all
from mercato.plans.sync import SyncedTable, parse_changes, start_sync
from mercato.session import new_run_dir, run_to_end
from mercato.sources.catalog import describe_columns, publish_departments
from mercato.sources.files import infer_json_schema
from mercato.sources.paths import is_dir
from mercato.sources.sinks import EpochLog, VersionedTable
from mercato.sources.tables import read_raw, read_table, stream_table
from mercato.streaming import monitors
from mercato.streaming.device_events import processed_stream, start_forward, start_ingest

# Role of a viewer with no grants: every protected column is masked for it.
VIEWER_ROLE = "PUBLIC"

PROCESSED_SCHEMA = T.StructType(list(DEVICE_EVENTS.schema.fields) + [
    T.StructField("ingestion_time", T.TimestampNTZType(), True)])


# ---------------------------------------------------------------- shared inputs

def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed device-event files."""
    return read_table(spark, folder, LANDED_EVENT_FILES).select("file_path", "arrived_at", "body")


def processed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Processed device events: every accepted landed event, stamped with its load time.

    Read from the table that the forwarding stream writes if ``folder`` holds it, else computed in batch.
    """
    if is_dir(spark, f"{folder}/it/events_processed"):
        return spark.read.schema(PROCESSED_SCHEMA).parquet(f"{folder}/it/events_processed")
    events = accepted_events(landed_files(spark, folder))
    return events.withColumn("ingestion_time", F.localtimestamp())


def _masked_stores(spark, folder, role):
    return views.masked_stores(final_rows(spark, folder, "stores"), role)


# ---------------------------------------------------------------- device events

def device_events_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files into the typed raw event table; unreadable files are skipped."""
    run = new_run_dir(spark, "device_events_ingest")
    run_to_end(start_ingest(stream_table(spark, folder, LANDED_EVENT_FILES), f"{run}/raw",
                            f"{run}/_checkpoints/ingest"))
    return spark.read.schema(DEVICE_EVENTS.schema).parquet(f"{run}/raw")


def _load_processed(spark: SparkSession, folder: str, run: str) -> str:
    run_to_end(start_ingest(stream_table(spark, folder, LANDED_EVENT_FILES), f"{run}/raw",
                            f"{run}/_checkpoints/ingest"))
    run_to_end(start_forward(spark, f"{run}/raw", f"{run}/processed", f"{run}/_checkpoints/forward",
                             "availableNow"))
    return f"{run}/processed"


def device_events_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then forward raw events to the processed table with their load time."""
    run = new_run_dir(spark, "device_events_sync")
    processed = _load_processed(spark, folder, run)
    return spark.read.schema(PROCESSED_SCHEMA).parquet(processed)


def device_events_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landed files the ingest job rejects, with the first failing reason."""
    run = new_run_dir(spark, "device_events_quarantine")
    parsed = parse_event_fields(landed_files(spark, folder))
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "file_path", "arrived_at", F.col("reject_reason").alias("reason"), "body")
    table = VersionedTable(spark, f"{run}/quarantine", rejected.schema)
    table.write(rejected, 0)
    return table.read()


def device_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every landed file; unreadable values are NULL, no file is dropped."""
    parsed = parse_event_fields(landed_files(spark, folder))
    return parsed.select("file_path", "arrived_at", *EVENT_COLUMNS)


def landing_file_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landing_file_list(landed_files(spark, folder))


def infer_event_schema(spark: SparkSession, folder: str) -> DataFrame:
    return infer_json_schema(landed_files(spark, folder))


def devices_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the final device inventory with the raw inventory, unchanged."""
    return run_backfill(spark, folder, "devices")


def tile_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Device-status counts kept by a streaming aggregate over the processed events."""
    run = new_run_dir(spark, "tile_device_status")
    processed = _load_processed(spark, folder, run)
    log = EpochLog(spark, f"{run}/status_log", monitors.DEVICE_STATUS_SCHEMA)
    run_to_end(monitors.start_device_status(processed_stream(spark, processed), log,
                                            f"{run}/_checkpoints/status"))
    return monitors.device_status_result(spark, log, PROCESSED_SCHEMA)


def device_events_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct devices per event hour and type, kept by a streaming aggregate."""
    run = new_run_dir(spark, "device_events_hourly")
    processed = _load_processed(spark, folder, run)
    log = EpochLog(spark, f"{run}/hourly_log", monitors.HOURLY_SCHEMA)
    run_to_end(monitors.start_hourly_events(processed_stream(spark, processed), log,
                                            f"{run}/_checkpoints/hourly"))
    return monitors.hourly_events_result(log)


def unknown_device_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_device_events(processed_events(spark, folder),
                                         final_rows(spark, folder, "devices"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_event_report(accepted_events(landed_files(spark, folder), ("arrived_at",)))


def top_devices_by_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_devices_by_events(processed_events(spark, folder))


def distinct_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_devices_approx(processed_events(spark, folder))


def events_by_device_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.events_by_device_type(processed_events(spark, folder),
                                         final_rows(spark, folder, "devices"))


def device_service_overdue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_service_overdue(final_rows(spark, folder, "devices"),
                                          processed_events(spark, folder))


def device_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_activity_summary(final_rows(spark, folder, "devices"),
                                           processed_events(spark, folder))


# ---------------------------------------------------------------- backfills and syncs

def run_backfill(spark: SparkSession, folder: str, feed: str, root: str | None = None) -> DataFrame:
    """Load a feed's raw table into its final table (and its dedup ledger) under ``root``, by default a new folder."""
    return load_final(spark, read_raw(spark, folder, feed), feed, root or new_run_dir(spark, f"{feed}_backfill"))


# Change epochs between two written versions of a synced final table.


def run_sync(spark: SparkSession, folder: str, feed: str, root: str | None = None) -> DataFrame:
    """Backfill a feed, then apply every captured change that waits to it through the change stream.

    A later run on the same ``root`` applies only the changes that came since.
    """
    root = (root or new_run_dir(spark, f"{feed}_sync")).rstrip("/")
    sync = SyncedTable(spark, feed, feed_root(root, feed))
    sync.load_base(read_raw(spark, folder, feed), refresh=False)
    run_to_end(start_sync(stream_table(spark, folder, CHANGE_LOG), sync, f"{root}/_checkpoints/{feed}_sync"))
    sync.refresh()
    return sync.read()


def expenses_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the expenses feed into its final table."""
    return run_backfill(spark, folder, "expenses")


def revenue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the revenue feed into its final table."""
    return run_backfill(spark, folder, "revenue")


def reviews_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the reviews feed into its final table."""
    return run_backfill(spark, folder, "reviews")


def attendance_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the attendance feed into its final table."""
    return run_backfill(spark, folder, "attendance")


def employees_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the employees feed into its final table."""
    return run_backfill(spark, folder, "employees")


def campaigns_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the campaigns feed into its final table."""
    return run_backfill(spark, folder, "campaigns")


def stores_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the stores feed into its final table."""
    return run_backfill(spark, folder, "stores")


def store_sales_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-time load of the store_sales feed into its final table."""
    return run_backfill(spark, folder, "store_sales")


def expenses_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The expenses final table after every captured change."""
    return run_sync(spark, folder, "expenses")


def revenue_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue final table after every captured change."""
    return run_sync(spark, folder, "revenue")


def reviews_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews final table after every captured change."""
    return run_sync(spark, folder, "reviews")


def attendance_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The attendance final table after every captured change."""
    return run_sync(spark, folder, "attendance")


def employees_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The employees final table after every captured change."""
    return run_sync(spark, folder, "employees")


def campaigns_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The campaigns final table after every captured change."""
    return run_sync(spark, folder, "campaigns")


def stores_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The stores final table after every captured change."""
    return run_sync(spark, folder, "stores")


def store_sales_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The store_sales final table after every captured change."""
    return run_sync(spark, folder, "store_sales")


def expense_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per expense id: its greatest version, amount capped, columns renamed."""
    raw = read_raw(spark, folder, "expenses").filter(
        F.col("expense_id").isNotNull() & F.col("amount").isNotNull())
    best = greatest_per_key(raw, "expense_id",
                            ["dates", "amount", "employee_id", "category", "comments"])
    named = best.select("expense_id", *[F.col(f"_o{i}").alias(n) for i, n in enumerate(
        ["dates", "amount", "employee_id", "category", "comments"])])
    return named.select(*expense_columns(named))


def employees_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Net inserts and deletes between the employee master and its state after all changes."""
    spec = FEEDS["employees"]
    raw = read_raw(spark, folder, "employees")
    changes = parse_changes(read_table(spark, folder, CHANGE_LOG), spec)
    ledger = base_entries(raw, spec).unionByName(change_entries(changes, spec))
    counts = row_counts(ledger, spec).select(
        *spec.names, F.col("base_copies").alias("old_copies"),
        F.greatest(F.col("net"), F.lit(0)).alias("new_copies"))
    return diff_counts(counts, spec.names, "employee_id")


def phone_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee phone and store contact number split into number and extension."""
    def split(df, source, id_col, number):
        rows = df.filter(F.col(number).isNotNull())
        return rows.select(F.lit(source).alias("source"), F.col(id_col).alias("id"),
                           F.col(number).alias("raw"), clean_phone(number).alias("phone"),
                           phone_extension(number).alias("extension"))
    return split(read_raw(spark, folder, "employees"), "employees", "employee_id", "phone") \
        .unionByName(split(read_raw(spark, folder, "stores"), "stores", "store_id", "contact_info"))


# ---------------------------------------------------------------- views, masks and exports

def masked_employees(spark, folder, role: str | None = VIEWER_ROLE):
    return views.masked_employees(final_rows(spark, folder, "employees"), role)


def masked_campaigns(spark, folder, role: str | None = VIEWER_ROLE):
    return views.masked_campaigns(final_rows(spark, folder, "campaigns"), role)


def masked_stores(spark, folder, role: str | None = VIEWER_ROLE):
    return _masked_stores(spark, folder, role)


def sales_with_store(spark, folder, role: str | None = VIEWER_ROLE):
    return views.sales_with_store(final_rows(spark, folder, "store_sales"),
                                  _masked_stores(spark, folder, role))


def store_performance(spark, folder, role: str | None = VIEWER_ROLE):
    return views.store_performance(final_rows(spark, folder, "revenue"),
                                   _masked_stores(spark, folder, role),
                                   final_rows(spark, folder, "store_sales"))


def store_performance_true_totals(spark, folder, role: str | None = VIEWER_ROLE):
    return views.store_performance_true_totals(final_rows(spark, folder, "revenue"),
                                               _masked_stores(spark, folder, role),
                                               final_rows(spark, folder, "store_sales"))


def share_sales_detail(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Publish the sales-with-store snapshot for subsidiary A (contact numbers masked)."""
    target = export_dir or f"{new_run_dir(spark, 'exports')}/subsidiary_a"
    data = sales_with_store(spark, folder, exports.SUBSIDIARY_A_ROLE)
    return exports.export_snapshot(spark, data, target,
                                   {"contact_info": exports.phone_is_masked(F.col("contact_info"))})


def share_store_performance(spark: SparkSession, folder: str,
                            export_dir: str | None = None) -> DataFrame:
    """Publish the store performance snapshot for subsidiary B (contact numbers masked)."""
    target = export_dir or f"{new_run_dir(spark, 'exports')}/subsidiary_b"
    data = store_performance(spark, folder, exports.SUBSIDIARY_B_ROLE)
    return exports.export_snapshot(spark, data, target,
                                   {"contact_info": exports.phone_is_masked(F.col("contact_info"))})


# ---------------------------------------------------------------- dashboard tiles

def tile_products_per_store(spark, folder):
    return tiles.products_per_store(final_rows(spark, folder, "store_sales"),
                                    final_rows(spark, folder, "stores"))


def tile_store_info(spark, folder):
    return tiles.store_info(store_performance(spark, folder))


def tile_store_totals(spark, folder):
    return tiles.store_totals(store_performance(spark, folder))


def tile_attendance(spark, folder, start=None, end=None):
    return tiles.attendance(final_rows(spark, folder, "attendance"), start, end)


def tile_headcount(spark, folder):
    return tiles.headcount(final_rows(spark, folder, "employees"))


def tile_headcount_by_department(spark, folder):
    return tiles.headcount_by_department(final_rows(spark, folder, "employees"))


# ---------------------------------------------------------------- reports

def sale_amount_quantiles(spark, folder):
    return reports.sale_amount_quantiles(final_rows(spark, folder, "store_sales"))


def sales_by_month_product(spark, folder):
    return reports.sales_by_month_product(final_rows(spark, folder, "store_sales"))


def revenue_vs_sales_by_store_month(spark, folder):
    return reports.revenue_vs_sales_by_store_month(final_rows(spark, folder, "revenue"),
                                                   final_rows(spark, folder, "store_sales"))


def product_mix_by_region(spark, folder):
    return reports.product_mix_by_region(final_rows(spark, folder, "store_sales"),
                                         final_rows(spark, folder, "stores"))


def payment_method_share(spark, folder):
    return reports.payment_method_share(final_rows(spark, folder, "store_sales"))


def top_stores_by_sales(spark, folder):
    return reports.top_stores_by_sales(final_rows(spark, folder, "store_sales"))


def daily_sales_by_store(spark, folder):
    return reports.daily_sales_by_store(final_rows(spark, folder, "store_sales"))


def campaign_window_sales(spark, folder):
    return reports.campaign_window_sales(final_rows(spark, folder, "campaigns"),
                                         final_rows(spark, folder, "store_sales"))


def campaign_overlap_by_store(spark, folder):
    return reports.campaign_overlap_by_store(final_rows(spark, folder, "campaigns"))


def campaign_budget_by_store(spark, folder, role: str | None = VIEWER_ROLE):
    return reports.campaign_budget_by_store(masked_campaigns(spark, folder, role))


def expense_cap_report(spark, folder):
    return reports.expense_cap_report(read_raw(spark, folder, "expenses"))


def monthly_revenue_by_region(spark, folder):
    return reports.monthly_revenue_by_region(final_rows(spark, folder, "revenue"))


def expense_by_category_month(spark, folder):
    return reports.expense_by_category_month(final_rows(spark, folder, "expenses"))


def attendance_rate_by_employee(spark, folder):
    return reports.attendance_rate_by_employee(final_rows(spark, folder, "attendance"))


def attendance_by_shift(spark, folder):
    return reports.attendance_by_shift(final_rows(spark, folder, "attendance"))


def store_revenue_share(spark, folder):
    return reports.store_revenue_share(final_rows(spark, folder, "revenue"))


def review_score_summary(spark, folder):
    return reports.review_score_summary(final_rows(spark, folder, "reviews"))


def repeated_rows_report(spark, folder):
    return reports.repeated_rows_report({t: read_raw(spark, folder, t) for t in RAW_TABLES})


# ---------------------------------------------------------------- live monitors

def change_log_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and feed: distinct inserts, deletes and updates, and redelivered rows."""
    run = new_run_dir(spark, "change_log_batch_summary")
    log = EpochLog(spark, f"{run}/summary_log", monitors.CHANGE_SUMMARY_SCHEMA)
    run_to_end(monitors.start_change_summary(stream_table(spark, folder, CHANGE_LOG), log,
                                             f"{run}/_checkpoints/summary"))
    return monitors.change_summary_result(log)


def live_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running lines, units and amount per store over landed point-of-sale lines."""
    run = new_run_dir(spark, "live_sales_totals")
    log = EpochLog(spark, f"{run}/totals_log", monitors.SALES_TOTALS_SCHEMA)
    run_to_end(monitors.start_sales_totals(stream_table(spark, folder, "store_sales"), log,
                                           f"{run}/_checkpoints/totals"))
    return monitors.sales_totals_result(log)


def feeds_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run every feed's load, sync, export and tile step; one summary row per written table."""
    return refresh_all(spark, folder)


def expense_outliers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Expense claims far above their category's typical amount, before the cap hides them."""
    return reports.expense_outliers_by_category(read_raw(spark, folder, "expenses"))


def sync_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and batch, the time from commit to the sync that applied it."""
    return reports.sync_lag_report(read_table(spark, folder, "change_log"), read_table(spark, folder, "sync_epochs"))


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each employee's record, with the change batches between which it was valid."""
    changes = parse_changes(read_table(spark, folder, CHANGE_LOG), FEEDS["employees"])
    return history.record_history(read_raw(spark, folder, "employees"), changes, "employees")


def device_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a device was shut down, with its length."""
    return history.device_outages(processed_events(spark, folder))


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly demand forecast of every store and product for the next four weeks, and return how the
    same forecast did in the last four."""
    run = new_run_dir(spark, "store_demand_forecast")
    forecast.weekly_units(final_rows(spark, folder, "store_sales")).write.parquet(f"{run}/weekly")
    weekly = spark.read.parquet(f"{run}/weekly")
    forecast.next_weeks_forecast(weekly).write.parquet(f"{run}/next_weeks")
    return forecast.held_out_forecast(weekly)


def department_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every department's final tables and both shared views by name, and list what their columns show."""
    tables = {feed: final_rows(spark, folder, feed) for feed in RAW_TABLES} | {"device_events": processed_events(spark, folder)}
    return describe_columns(spark, publish_departments(spark, tables, new_run_dir(spark, "department_catalog")))
