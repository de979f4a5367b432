"""Versions of records over time: who worked where, and when devices stood still."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.feeds import FEEDS
from mercato.operators.ledger import base_entries, change_entries
from mercato.plans.backfill import FINALIZE


def record_history(raw: DataFrame, changes: DataFrame, feed: str) -> DataFrame:
    """Final rows of a ledger feed for every stretch of batches in which their raw row was live.

    ``from_batch`` made the row live (NULL: it was live when loading), ``to_batch`` is the first later batch after
    which it no longer is (NULL: it still is). Counts run over the batches of one raw row, never over a table.
    """
    spec = FEEDS[feed]
    row = ["row_hash", *spec.names]
    entries = base_entries(raw, spec).unionByName(change_entries(changes, spec))
    steps = entries.groupBy(*row, "batch_id").agg(F.sum("weight").alias("weight"))
    batches = Window.partitionBy(*row).orderBy(F.asc_nulls_first("batch_id"))
    live = steps.withColumn("live", F.sum("weight").over(batches) > 0).withColumn("was", F.coalesce(F.lag("live").over(batches), F.lit(False)))
    turns = live.where(F.col("live") != F.col("was")).drop("was")
    spans = turns.withColumn("to_batch", F.lead("batch_id").over(batches)).where("live")
    return FINALIZE[feed](spans.withColumnRenamed("batch_id", "from_batch").drop("row_hash", "weight", "live"))


def device_outages(events: DataFrame) -> DataFrame:
    """Stretches from a device's shutdown to its first later event of another type.

    Shutdowns with the same end are one outage. Events are first reduced to the moments of a device, and looked up
    within a day and then across days, so that a busy device does not fill one task.
    """
    down = F.col("event_type").eqNullSafe("Shutdown")
    known = events.where(F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull())
    moments = known.groupBy("device_id", F.col("event_timestamp").alias("at")).agg(F.max(down).alias("down"), F.max(~down).alias("other"))
    moments = moments.withColumn("day", F.to_date("at"))
    other = F.when(F.col("other"), F.col("at"))
    later = Window.orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    same_day = moments.withColumn("back_at", F.min(other).over(later.partitionBy("device_id", "day"))).where("down")
    days = moments.groupBy("device_id", "day").agg(F.min(other).alias("first"))
    next_days = Window.partitionBy("device_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("device_id", "day", F.min("first").over(next_days).alias("next"))
    ends = same_day.join(days, ["device_id", "day"]).select("device_id", "at", F.coalesce("back_at", "next").alias("back_at"))
    outages = ends.groupBy("device_id", "back_at").agg(F.min("at").alias("down_from"))
    seconds = F.timestamp_diff("SECOND", F.col("down_from"), F.col("back_at"))
    return outages.select("device_id", "down_from", "back_at", seconds.cast("bigint").alias("down_seconds"))
