"""Analytics reports over final tables, processed device events and raw feeds.

Every report is one or two aggregations. Where a fact is joined to a
dimension, the fact is aggregated first on the join key (eager aggregation),
so the join sees one row per key rather than one per line, and a hot key (a
flagship store, a chatty device) is reduced by map-side partial aggregation
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.cleaning import EXPENSE_CAP, month_start
from mercato.operators.ranking import top_k

# Delay after which a device event counts as late, in seconds.
LATE_AFTER_SECONDS = 3600
# Relative standard deviation asked of the distinct-device sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantiles of the line-amount report, and the sketch accuracy (rank error <= n / accuracy).
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000
# Rows in the ranked top reports.
TOP_K = 10


def _count_when(cond):
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


# ---------------------------------------------------------------- device events

def unknown_device_events(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device id unknown to the inventory: events, first and last event time."""
    per_device = (events.filter(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.min("event_timestamp").alias("first_seen"),
                       F.max("event_timestamp").alias("last_seen")))
    return per_device.join(devices.select("device_id"), "device_id", "left_anti")


def late_event_report(accepted: DataFrame) -> DataFrame:
    """Per event day: accepted events, those landing over an hour late, and the longest delay.

    ``accepted`` holds accepted events with the ``arrived_at`` time of their file.
    """
    timed = accepted.filter(F.col("event_timestamp").isNotNull()).withColumn(
        "_delay", F.expr("timestampdiff(SECOND, event_timestamp, arrived_at)").cast("bigint"))
    return timed.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        F.count(F.lit(1)).alias("events"),
        _count_when(F.col("_delay") > F.lit(LATE_AFTER_SECONDS)).alias("late_events"),
        F.max("_delay").alias("max_delay_seconds"))


def top_devices_by_events(events: DataFrame, k: int = TOP_K) -> DataFrame:
    per_device = (events.filter(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("events"),
                       _count_when(F.col("event_type") == F.lit("Error")).alias("errors")))
    return top_k(per_device, [F.desc("events"), F.asc("device_id")], k)


def distinct_devices_approx(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event day: estimated distinct devices (HyperLogLog++ sketch) and exact event count."""
    dated = events.filter(F.col("event_timestamp").isNotNull())
    return dated.groupBy(F.to_date("event_timestamp").alias("event_day")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"),
        F.count(F.lit(1)).alias("events"))


def events_by_device_type(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Events per inventory device type, department and event type (unknown devices as NULL)."""
    per_device = events.groupBy("device_id", "event_type").agg(F.count(F.lit(1)).alias("_n"))
    dims = devices.select("device_id", "device_type", "department")
    joined = per_device.join(dims, "device_id", "left")
    return joined.groupBy("device_type", "department", "event_type").agg(
        F.sum("_n").cast("bigint").alias("events"))


def device_activity_summary(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Per inventory device: status, events, errors and the last event time."""
    per_device = events.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_events"),
        _count_when(F.col("event_type") == F.lit("Error")).alias("_errors"),
        F.max("event_timestamp").alias("last_event"))
    joined = devices.select("device_id", "device_status").join(per_device, "device_id", "left")
    return joined.select(
        "device_id", "device_status",
        F.coalesce(F.col("_events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("_errors"), F.lit(0)).cast("bigint").alias("errors"),
        "last_event")


# Days after which a device without a service counts as overdue.
SERVICE_INTERVAL_DAYS = 180


def device_service_overdue(devices: DataFrame, events: DataFrame,
                           interval_days: int = SERVICE_INTERVAL_DAYS) -> DataFrame:
    """Inventory devices not serviced within ``interval_days`` of the latest event day.

    The reference day is the latest event day in the processed events (a
    scalar subquery); a device never serviced is overdue. Each overdue device
    comes with its event and error counts, aggregated per device before the join.
    """
    as_of = events.agg(F.max(F.to_date("event_timestamp"))).scalar()
    per_device = events.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_events"),
        _count_when(F.col("event_type") == F.lit("Error")).alias("_errors"))
    since = F.datediff(as_of, F.col("last_service_date"))
    overdue = devices.select("device_id", "device_status", "last_service_date").filter(
        F.col("last_service_date").isNull() | (since > F.lit(interval_days)))
    return overdue.join(per_device, "device_id", "left").select(
        "device_id", "device_status", "last_service_date",
        since.cast("int").alias("days_since_service"),
        F.coalesce(F.col("_events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("_errors"), F.lit(0)).cast("bigint").alias("errors"))


def landing_file_list(files: DataFrame) -> DataFrame:
    """Landed files with their size in UTF-8 bytes and arrival time."""
    return files.select("file_path", F.octet_length("body").cast("bigint").alias("bytes"),
                        "arrived_at")


# ---------------------------------------------------------------- sales

def sale_amount_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per store: line count and approximate 50th, 90th and 99th percentile of line amounts."""
    q = F.percentile_approx("total_sale", list(QUANTILES), accuracy)
    per_store = (sales.filter(F.col("store_id").isNotNull()).groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")))
    return per_store.select("store_id", "lines",
                            *[F.col("_q")[i].cast("double").alias(n)
                              for i, n in enumerate(("p50", "p90", "p99"))])


def sales_by_month_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_start("sale_date").alias("month"), "product").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_sold").cast("bigint").alias("units"),
        F.sum("total_sale").cast("bigint").alias("total_sale"))


def revenue_vs_sales_by_store_month(revenue: DataFrame, sales: DataFrame) -> DataFrame:
    """True revenue and sales totals per store and month, each aggregated before the join."""
    rev = (revenue.filter(F.col("store_id").isNotNull() & F.col("revenue_date").isNotNull())
           .groupBy("store_id", month_start("revenue_date").alias("month"))
           .agg(F.sum("revenue_amount").cast("double").alias("total_revenue")))
    sold = (sales.filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("store_id", month_start("sale_date").alias("month"))
            .agg(F.sum("total_sale").cast("bigint").alias("total_sale")))
    return rev.join(sold, ["store_id", "month"], "full").select(
        "store_id", "month", "total_revenue", "total_sale")


def product_mix_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines, units and amount per store region and product (unknown stores: NULL region).

    Equal to grouping the sales-with-store view, with sales aggregated per
    (store, product) before the store join.
    """
    per_store = sales.groupBy("store_id", "product").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity_sold").alias("_units"),
        F.sum("total_sale").alias("_sale"))
    joined = per_store.join(stores.select("store_id", "region"), "store_id", "left")
    return joined.groupBy("region", "product").agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.sum("_units").cast("bigint").alias("units"),
        F.sum("_sale").cast("bigint").alias("total_sale"))


def payment_method_share(sales: DataFrame) -> DataFrame:
    """Each payment method's share of its store's sales amount (NULL when the store sums to 0)."""
    per_method = sales.groupBy("store_id", "payment_method").agg(
        F.sum("total_sale").cast("bigint").alias("total_sale"))
    store_total = F.sum("total_sale").over(Window.partitionBy("store_id"))
    return per_method.withColumn(
        "share", F.when(store_total != 0, F.col("total_sale") / store_total).cast("double"))


def top_stores_by_sales(sales: DataFrame, k: int = TOP_K) -> DataFrame:
    per_store = (sales.filter(F.col("store_id").isNotNull()).groupBy("store_id")
                 .agg(F.sum("total_sale").cast("bigint").alias("total_sale"),
                      F.count(F.lit(1)).alias("lines")))
    return top_k(per_store, [F.desc_nulls_last("total_sale"), F.asc("store_id")], k)


def daily_sales_by_store(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_sold").cast("bigint").alias("units"),
        F.sum("total_sale").cast("bigint").alias("total_sale"))


def campaign_window_sales(campaigns: DataFrame, sales: DataFrame) -> DataFrame:
    """Per campaign: lines, units and amount its store sold between its start and end dates.

    The date-range condition is turned into an equi-join: sales are reduced to
    one row per (store, day) and each campaign is expanded into the days it
    ran, so the join never pairs a campaign with individual sales lines. Days
    before the store's first sale and after its last are left out, so a campaign
    with no real end costs no more than one that lasts as long as the sales do.
    """
    daily = sales.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity_sold").alias("_units"),
        F.sum("total_sale").alias("_sale"))
    sold = daily.groupBy("store_id").agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
    ran = campaigns.join(sold, "store_id").select(
        "campaign_id", "store_id", F.greatest("start_date", "_first").alias("_from"),
        F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(), F.least("end_date", "_last")).alias("_to"))
    days = ran.filter(F.col("_to") >= F.col("_from")).select(
        "campaign_id", "store_id", F.explode(F.sequence("_from", "_to")).alias("sale_date"))
    matched = days.join(daily, ["store_id", "sale_date"]).groupBy("campaign_id").agg(
        F.sum("_lines").alias("_lines"), F.sum("_units").alias("_units"),
        F.sum("_sale").alias("_sale"))
    base = campaigns.select("campaign_id", "store_id", "start_date", "end_date")
    return base.join(matched, "campaign_id", "left").select(
        "campaign_id", "store_id", "start_date", "end_date",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("_sale"), F.lit(0)).cast("bigint").alias("total_sale"))


def campaign_overlap_by_store(campaigns: DataFrame) -> DataFrame:
    """Per store: days on which campaigns overlap, the most run at once, and overlapping pair-days.

    Each campaign adds one on its first day and takes one away after its last, so
    the number running is a running sum that changes only on those days, however long
    campaigns last. A day with c campaigns holds c(c-1)/2 overlapping pairs, so pairs
    are counted without ever being listed. Campaigns ending before they start run on no day.
    """
    ran = campaigns.filter(F.col("end_date") >= F.col("start_date"))
    turns = ran.select("store_id", F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("_step")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("_step")))))
    # One row per store and day on which the number changes, so a store's window stays short.
    in_order = Window.partitionBy("store_id").orderBy("day")
    spells = turns.groupBy("store_id", "day").agg(F.sum("_step").alias("_step")).select(
        "store_id", F.sum("_step").over(in_order).alias("_c"),
        F.datediff(F.lead("day").over(in_order), "day").alias("_days")).where("_c > 0")
    return spells.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(F.col("_c") >= 2, F.col("_days"))), F.lit(0)).cast("bigint").alias("overlap_days"),
        F.max("_c").cast("bigint").alias("max_concurrent"),
        F.sum(F.col("_days") * F.col("_c") * (F.col("_c") - 1) / 2).cast("bigint").alias("pair_days"))


def campaign_budget_by_store(campaigns_masked: DataFrame) -> DataFrame:
    return campaigns_masked.groupBy("store_id", "status").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("budget").cast("bigint").alias("total_budget"))


# ---------------------------------------------------------------- finance

def store_revenue_share(revenue: DataFrame) -> DataFrame:
    """Each store's share of its region's revenue, per region as recorded on the revenue lines."""
    per_store = (revenue.filter(F.col("store_id").isNotNull())
                 .groupBy("region", "store_id")
                 .agg(F.sum("revenue_amount").cast("double").alias("total_revenue"),
                      F.count(F.lit(1)).alias("records")))
    region_total = F.sum("total_revenue").over(Window.partitionBy("region"))
    return per_store.withColumn(
        "share", F.when(region_total != 0, F.col("total_revenue") / region_total))


def expense_cap_report(expenses_raw: DataFrame, cap: int = EXPENSE_CAP) -> DataFrame:
    """Per employee: raw claims above the cap, the amount the cap removes, the largest claim."""
    over = expenses_raw.filter(F.col("amount") > F.lit(cap))
    return over.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("capped_claims"),
        F.sum(F.col("amount") - F.lit(cap)).cast("bigint").alias("excess"),
        F.max("amount").cast("bigint").alias("largest"))


def monthly_revenue_by_region(revenue: DataFrame) -> DataFrame:
    return revenue.groupBy("region", month_start("revenue_date").alias("month")).agg(
        F.sum("revenue_amount").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("records"))


def expense_by_category_month(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("expense_type", month_start("expense_date").alias("month")).agg(
        F.sum("amount").cast("bigint").alias("total_amount"), F.count(F.lit(1)).alias("claims"))


# ---------------------------------------------------------------- HR

def attendance_rate_by_employee(att: DataFrame) -> DataFrame:
    per = att.groupBy("employee_id", month_start("date_atten").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_when(F.col("status") == F.lit("Present")).alias("present"))
    return per.withColumn("present_rate", (F.col("present") / F.col("records")).cast("double"))


def attendance_by_shift(att: DataFrame) -> DataFrame:
    """Attendance records per month, shift and status, to staff each shift."""
    return att.groupBy(month_start("date_atten").alias("month"), "shift_time", "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("employee_id").alias("employees"))


def review_score_summary(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("performance_score").cast("double").alias("avg_score"),
        F.min("performance_score").cast("bigint").alias("min_score"),
        F.max("performance_score").cast("bigint").alias("max_score"),
        F.max("evaluation_date").alias("last_review"))


# ---------------------------------------------------------------- data quality

def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over all columns (NULL equal to NULL) and repeats."""
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def expense_outliers_by_category(expenses: DataFrame) -> DataFrame:
    """Claims whose raw amount lies more than three quartile ranges above their category's upper quartile.

    Quartiles are exact. Rows without an amount are left out; NULL is a category of its own.
    """
    claims = expenses.where("amount is not null")
    quartiles = F.percentile("amount", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    limits = claims.groupBy(F.col("category").alias("_category")).agg(quartiles.alias("_q")).select(
        "_category", F.col("_q")[1].alias("typical_amount"),
        (F.col("_q")[2] + 3 * (F.col("_q")[2] - F.col("_q")[0])).alias("upper_limit"))
    return (claims.join(limits, F.col("category").eqNullSafe(F.col("_category"))).drop("_category")
            .where(F.col("amount") > F.col("upper_limit")))


def sync_lag_report(changes: DataFrame, epochs: DataFrame) -> DataFrame:
    """Seconds from the commit of each feed's batch to the first sync that applied it; NULL if none has."""
    committed = changes.groupBy("feed", "batch_id").agg(F.min("committed_at").alias("committed_at"))
    applied = epochs.groupBy("feed", "batch_id").agg(F.min("applied_at").alias("applied_at"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("committed_at"), F.col("applied_at")) / 1e6
    return committed.join(applied, ["feed", "batch_id"], "left").withColumn("lag_seconds", seconds)
