"""Cleaning of raw feed rows into final-table rows (the backfill form of each feed).

Each ``finalize_*`` function turns raw rows into final rows: it applies the
feed's completeness gate and its column rules. Extra columns (such as the row
fingerprint) pass through unchanged. ``backfill`` applies it to a whole raw
table, first collapsing exact repeats where the feed counts them once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.feeds import FEEDS
from mercato.functions.cleaning import (EXPENSE_CAP, all_present, cap_value, clean_phone,
                                        fill_default, iso_date, parse_amount, phone_extension,
                                        repair_sentinel, round_whole)

FINAL_COLUMNS: dict[str, list[str]] = {
    "devices": FEEDS["devices"].names,
    "expenses": ["expense_id", "employee_id", "expense_type", "amount", "expense_date",
                 "expense_description"],
    "revenue": ["revenue_id", "store_id", "revenue_amount", "revenue_date", "region"],
    "reviews": ["employee_id", "evaluation_date", "performance_score", "review_comments"],
    "attendance": ["date_atten", "employee_id", "shift_time", "status"],
    "employees": ["employee_id", "first_name", "last_name", "dob", "email", "phone",
                  "phone_extension", "hire_date", "department"],
    "campaigns": FEEDS["campaigns"].names,
    "stores": ["city", "contact_info", "extension", "region", "store_id", "store_manager",
               "store_name"],
    "store_sales": FEEDS["store_sales"].names,
}


def _extras(df: DataFrame, feed: str) -> list[str]:
    raw = set(FEEDS[feed].names) | set(FINAL_COLUMNS[feed])
    return [c for c in df.columns if c not in raw and c not in ("net", "base_copies", "deleted")]


def expense_columns(df: DataFrame) -> list[Column]:
    """Final expense columns: amount capped at 5000, three columns renamed."""
    return [F.col("expense_id"), F.col("employee_id"), F.col("category").alias("expense_type"),
            cap_value("amount", EXPENSE_CAP).cast("bigint").alias("amount"),
            F.col("dates").alias("expense_date"), F.col("comments").alias("expense_description")]


def finalize_expenses(df: DataFrame) -> DataFrame:
    """Backfill gate: id, amount, date and comment present. Repeats are all kept."""
    kept = df.filter(all_present("expense_id", "amount", "dates", "comments"))
    return kept.select(*expense_columns(kept), *_extras(df, "expenses"))


def revenue_columns() -> list[Column]:
    return [F.col("revenue_id"), F.col("store_id"),
            parse_amount("revenue_amount").alias("revenue_amount"),
            F.col("revenue_date"), F.col("region")]


def finalize_revenue(df: DataFrame) -> DataFrame:
    """No gate: every row stays, the amount text becomes a capped number."""
    return df.select(*revenue_columns(), *_extras(df, "revenue"))


def finalize_devices(df: DataFrame) -> DataFrame:
    return df.select(*FINAL_COLUMNS["devices"], *_extras(df, "devices"))


def _review_gates(df: DataFrame) -> Column:
    backfill_gate = all_present("employee_id", "evaluation_date", "performance_score")
    incremental_gate = (all_present("employee_id", "performance_score", "review_comments")
                        & iso_date("evaluation_date").isNotNull())
    if "base_copies" not in df.columns:
        return backfill_gate
    # Rows of the initial load that no batch deletes keep the backfill rules.
    use_backfill = (F.col("base_copies") > 0) & ~F.coalesce(F.col("deleted"), F.lit(False))
    return F.when(use_backfill, backfill_gate).otherwise(incremental_gate)


def finalize_reviews(df: DataFrame) -> DataFrame:
    """Backfill rules: id, date text and score present; a bad date becomes NULL.

    Incremental rules (rows that arrived or were deleted through changes): the
    date must parse and the comment be present. Both repair the -100 score and
    default a missing comment.
    """
    kept = df.filter(_review_gates(df))
    return kept.select(
        "employee_id", iso_date("evaluation_date").alias("evaluation_date"),
        repair_sentinel("performance_score").cast("bigint").alias("performance_score"),
        fill_default("review_comments").alias("review_comments"), *_extras(df, "reviews"))


def finalize_attendance(df: DataFrame) -> DataFrame:
    kept = df.filter(all_present(*FINAL_COLUMNS["attendance"]))
    return kept.select(*FINAL_COLUMNS["attendance"], *_extras(df, "attendance"))


def finalize_employees(df: DataFrame) -> DataFrame:
    """Rows complete but for salary; phone split into number and extension; salary dropped."""
    required = [c for c in FEEDS["employees"].names if c != "salary"]
    kept = df.filter(all_present(*required))
    return kept.select(
        "employee_id", "first_name", "last_name", "dob", "email",
        clean_phone("phone").alias("phone"), phone_extension("phone").alias("phone_extension"),
        "hire_date", "department", *_extras(df, "employees"))


def finalize_campaigns(df: DataFrame) -> DataFrame:
    """Complete rows only; an end before the start is kept as it is."""
    kept = df.filter(all_present(*FEEDS["campaigns"].names))
    return kept.select(*FINAL_COLUMNS["campaigns"], *_extras(df, "campaigns"))


def finalize_stores(df: DataFrame) -> DataFrame:
    """Complete rows only; contact number split into number and extension."""
    kept = df.filter(all_present(*FEEDS["stores"].names))
    return kept.select(
        "city", clean_phone("contact_info").alias("contact_info"),
        phone_extension("contact_info").alias("extension"), "region", "store_id",
        "store_manager", "store_name", *_extras(df, "stores"))


def finalize_store_sales(df: DataFrame) -> DataFrame:
    """Complete rows only; both prices rounded to whole units, halves away from zero."""
    kept = df.filter(all_present(*FEEDS["store_sales"].names))
    return kept.select(
        "sales_id", "store_id", "product", "quantity_sold",
        round_whole("sale_price").alias("sale_price"), round_whole("total_sale").alias("total_sale"),
        "payment_method", "sale_date", *_extras(df, "store_sales"))


FINALIZE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "devices": finalize_devices, "expenses": finalize_expenses, "revenue": finalize_revenue,
    "reviews": finalize_reviews, "attendance": finalize_attendance,
    "employees": finalize_employees, "campaigns": finalize_campaigns,
    "stores": finalize_stores, "store_sales": finalize_store_sales,
}

# Feeds whose final table holds one row per distinct raw row (exact repeats once).
DISTINCT_ROWS = ("reviews", "attendance", "store_sales")


def backfill(raw: DataFrame, feed: str) -> DataFrame:
    """Final rows for a whole raw table, as the one-time load writes them."""
    rows = raw.select(*FEEDS[feed].names)
    if feed in DISTINCT_ROWS:
        rows = rows.distinct()
    return FINALIZE[feed](rows)
