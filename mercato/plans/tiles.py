"""Dashboard tiles over the final tables and views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event types the device-status tile counts, as (output column, exact event_type).
DEVICE_STATUS_TYPES = (("login", "Login"), ("error", "Error"), ("shutdown", "Shutdown"),
                       ("device_check", "Device Check"), ("maintenance", "Maintenance"))
# Attendance statuses the attendance tile splits out, as (output column, exact status).
ATTENDANCE_STATUSES = (("present", "Present"), ("absent", "Absent"), ("on_leave", "On Leave"))


def _count_when(cond):
    # SUM over a 0/1 flag: NULL on empty input, as a dashboard total of nothing.
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def products_per_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units sold per store and product, ordered by store (NULL store last).

    Equals grouping the sales-with-store view: every sales line appears there
    once per matching store row (once when there is none). Sales are
    aggregated per (store, product) first and multiplied by that match count,
    so the join touches one row per group instead of one per sales line.
    """
    units = sales.groupBy("store_id", "product").agg(F.sum("quantity_sold").alias("_units"))
    matches = stores.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_matches"))
    joined = units.join(matches, "store_id", "left")
    return joined.select(
        "store_id", "product",
        (F.col("_units") * F.coalesce(F.col("_matches"), F.lit(1))).cast("bigint").alias("units_sold"),
    ).orderBy(F.asc_nulls_last("store_id"), F.asc_nulls_last("product"))


def store_info(performance: DataFrame) -> DataFrame:
    return performance.select("store_id", "store_manager", "store_name")


def store_totals(performance: DataFrame) -> DataFrame:
    return performance.select("total_revenue", "total_sale", "store_id")


def attendance(att: DataFrame, start: dt.date | str | None = None,
               end: dt.date | str | None = None) -> DataFrame:
    """Attendance per day in the half-open bracket [start, end); a missing bound does not limit."""
    rows = att
    if start is not None:
        rows = rows.filter(F.col("date_atten") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("date_atten") < F.lit(end).cast("date"))
    return rows.groupBy("date_atten").agg(
        F.count(F.lit(1)).alias("records"),
        *[_count_when(F.col("status") == F.lit(v)).alias(n) for n, v in ATTENDANCE_STATUSES])


# The attendance tile as SQL for dashboard clients: the bracket arrives as named
# parameters, a NULL bound does not limit.
ATTENDANCE_TILE_SQL = """
SELECT date_atten, count(*) AS records,
       sum(CASE WHEN status = 'Present' THEN 1 ELSE 0 END) AS present,
       sum(CASE WHEN status = 'Absent' THEN 1 ELSE 0 END) AS absent,
       sum(CASE WHEN status = 'On Leave' THEN 1 ELSE 0 END) AS on_leave
FROM {view}
WHERE (:start IS NULL OR date_atten >= :start) AND (:end IS NULL OR date_atten < :end)
GROUP BY date_atten
"""


def attendance_sql(spark, view: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The attendance tile over a registered view, with the bracket bound as SQL parameters."""
    return spark.sql(ATTENDANCE_TILE_SQL.format(view=view), args={"start": start, "end": end})


def headcount(employees: DataFrame) -> DataFrame:
    return employees.agg(F.count(F.lit(1)).alias("employees"))


def headcount_by_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy("department").agg(F.count(F.lit(1)).alias("employees"))


def device_status_aggregates() -> list:
    """Aggregates of the device-status tile; also used by its streaming form."""
    return [F.count("device_id").alias("device_events"),
            *[_count_when(F.col("event_type") == F.lit(v)).alias(n) for n, v in DEVICE_STATUS_TYPES]]


def device_status(events: DataFrame) -> DataFrame:
    """Events with a device id, and events per exact event type (NULL device ids included)."""
    return events.agg(*device_status_aggregates())
