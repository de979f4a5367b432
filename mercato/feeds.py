"""The ten raw feeds: their columns, landing formats and keys.

Every pipeline in the package is written once and driven by these
descriptions; a feed differs from another only in its data, not its code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Feed:
    """One raw feed.

    name: table name of the raw feed and its ``feed`` value in the change log.
    columns: raw columns in file order, as (name, type) pairs.
    landing: landing format: ``csv``, ``json_array``, ``json_object`` or ``parquet``.
    key: business key, empty where rows have none.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    landing: str
    key: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in self.columns])

    @property
    def string_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, T.StringType(), True) for n, _ in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.columns)


DEVICE_EVENTS = Feed("device_events", (
    ("event_id", "bigint"), ("device_id", "string"), ("event_type", "string"),
    ("event_timestamp", "timestamp_ntz"), ("event_details", "string")), "json_object")

DEVICES = Feed("devices", (
    ("device_id", "string"), ("department", "string"), ("device_type", "string"),
    ("operating_system", "string"), ("device_status", "string"), ("purchase_date", "date"),
    ("last_service_date", "date"), ("location", "string")), "csv", ("device_id",))

EXPENSES = Feed("expenses", (
    ("expense_id", "string"), ("employee_id", "string"), ("category", "string"),
    ("amount", "bigint"), ("dates", "date"), ("comments", "string")), "csv", ("expense_id",))

REVENUE = Feed("revenue", (
    ("revenue_id", "string"), ("store_id", "string"), ("revenue_amount", "string"),
    ("revenue_date", "date"), ("region", "string")), "csv", ("revenue_id",))

REVIEWS = Feed("reviews", (
    ("employee_id", "string"), ("evaluation_date", "string"), ("performance_score", "bigint"),
    ("review_comments", "string")), "json_array", ("employee_id",))

ATTENDANCE = Feed("attendance", (
    ("date_atten", "date"), ("employee_id", "string"), ("shift_time", "string"),
    ("status", "string")), "json_array")

EMPLOYEES = Feed("employees", (
    ("employee_id", "string"), ("first_name", "string"), ("last_name", "string"),
    ("dob", "date"), ("email", "string"), ("phone", "string"), ("hire_date", "date"),
    ("department", "string"), ("salary", "bigint")), "parquet", ("employee_id",))

CAMPAIGNS = Feed("campaigns", (
    ("campaign_id", "string"), ("campaign_name", "string"), ("start_date", "date"),
    ("end_date", "date"), ("budget", "bigint"), ("status", "string"),
    ("store_id", "string")), "csv", ("campaign_id",))

STORES = Feed("stores", (
    ("store_id", "string"), ("store_name", "string"), ("city", "string"), ("region", "string"),
    ("store_manager", "string"), ("contact_info", "string")), "json_array", ("store_id",))

STORE_SALES = Feed("store_sales", (
    ("sales_id", "string"), ("store_id", "string"), ("product", "string"),
    ("quantity_sold", "bigint"), ("sale_price", "double"), ("total_sale", "double"),
    ("payment_method", "string"), ("sale_date", "date")), "csv", ("sales_id",))

FEEDS: dict[str, Feed] = {f.name: f for f in (
    DEVICE_EVENTS, DEVICES, EXPENSES, REVENUE, REVIEWS, ATTENDANCE, EMPLOYEES, CAMPAIGNS,
    STORES, STORE_SALES)}

# Feeds whose raw rows are stored as tables (the device stream lands as files).
RAW_TABLES = ("devices", "expenses", "revenue", "reviews", "attendance", "employees",
              "campaigns", "stores", "store_sales")

# Table of landed device-event files and the change log captured on raw tables.
LANDED_EVENT_FILES = "device_event_files"
CHANGE_LOG = "change_log"
