"""Role-aware views over the final tables.

Masks are applied to the final tables first (``masked_*``); every view below is
built on the masked tables, so filters, joins and groupings only see what the
role may see. Stored data is never altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.masking import mask_budget, mask_email, mask_phone

STORE_DETAIL = ["city", "contact_info", "extension", "region", "store_manager", "store_name"]
PERFORMANCE_GROUP = ["store_id", "city", "store_manager", "store_name", "contact_info", "extension"]


def masked_employees(employees: DataFrame, role: str | None) -> DataFrame:
    """Email and phone in clear for HR and administrators, masked for every other role."""
    return employees.withColumns({"email": mask_email(F.col("email"), role),
                                  "phone": mask_phone(F.col("phone"), role)})


def masked_campaigns(campaigns: DataFrame, role: str | None) -> DataFrame:
    """Budget visible to sales and marketing and administrators, NULL for others."""
    return campaigns.withColumn("budget", mask_budget(F.col("budget"), role))


def masked_stores(stores: DataFrame, role: str | None) -> DataFrame:
    """Contact number in clear for HR and administrators; the extension is never masked."""
    return stores.withColumn("contact_info", mask_phone(F.col("contact_info"), role))


def sales_with_store(sales: DataFrame, stores_masked: DataFrame) -> DataFrame:
    """Every sales line with its store's details; unknown stores keep the line with NULLs.

    The store side is a dimension; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and otherwise shuffles both
    sides on ``store_id`` (splitting a hot store's partition if it is skewed).
    """
    dims = stores_masked.select("store_id", *STORE_DETAIL)
    return sales.join(dims, "store_id", "left").select(
        "sales_id", "store_id", "product", "quantity_sold", "sale_price", "total_sale",
        "payment_method", "sale_date", *STORE_DETAIL)


def _store_sums(revenue: DataFrame, sales: DataFrame):
    rev = revenue.groupBy("store_id").agg(F.sum("revenue_amount").alias("_rev"),
                                          F.count(F.lit(1)).alias("_rev_rows"))
    sold = (sales.filter(F.col("store_id").isNotNull()).groupBy("store_id")
            .agg(F.sum("total_sale").alias("_sale"), F.count(F.lit(1)).alias("_sale_rows")))
    return rev, sold


def store_performance(revenue: DataFrame, stores_masked: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue and sales per store as the fan-out join of the two facts defines them.

    Joining revenue lines to sales lines on ``store_id`` multiplies each
    revenue amount by the store's sales-line count (at least 1) and each sale
    by the store's revenue-line count. The same totals are computed here in
    linear work: both facts are aggregated per store first (eager aggregation)
    and the multipliers are applied to the per-store sums. Stores without
    revenue do not appear; revenue of unknown or NULL stores forms one group
    whose six store columns are NULL.
    """
    rev, sold = _store_sums(revenue, sales)
    dims = stores_masked.select(*PERFORMANCE_GROUP, F.lit(True).alias("_known"))
    joined = rev.join(sold, "store_id", "left").join(dims, "store_id", "left")
    # The group columns come from the store table, so unknown stores fall into the NULL group.
    grouped = joined.select(
        F.when(F.col("_known"), F.col("store_id")).alias("store_id"),
        "city", "store_manager", "store_name", "contact_info", "extension",
        (F.col("_rev") * F.greatest(F.coalesce(F.col("_sale_rows"), F.lit(0)), F.lit(1)))
        .alias("_r"),
        (F.col("_sale") * F.col("_rev_rows")).alias("_s"))
    out = grouped.groupBy(*PERFORMANCE_GROUP).agg(
        F.sum("_r").cast("double").alias("total_revenue"),
        F.sum("_s").cast("bigint").alias("total_sale"))
    return out.orderBy(F.asc_nulls_last("store_id"))


def store_performance_true_totals(revenue: DataFrame, stores_masked: DataFrame,
                                  sales: DataFrame) -> DataFrame:
    """True revenue and sales totals per known-or-unknown store id, without fan-out."""
    rev, sold = _store_sums(revenue.filter(F.col("store_id").isNotNull()), sales)
    both = rev.join(sold, "store_id", "full")
    dims = stores_masked.select("store_id", "city", "store_manager", "store_name",
                                "contact_info", "extension")
    return both.join(dims, "store_id", "left").select(
        "store_id", "city", "store_manager", "store_name", "contact_info", "extension",
        F.coalesce(F.col("_rev_rows"), F.lit(0)).cast("bigint").alias("revenue_rows"),
        F.col("_rev").cast("double").alias("total_revenue"),
        F.coalesce(F.col("_sale_rows"), F.lit(0)).cast("bigint").alias("sales_rows"),
        F.col("_sale").cast("bigint").alias("total_sale"))
