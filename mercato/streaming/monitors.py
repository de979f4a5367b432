"""Live aggregates kept current as rows stream in.

Every micro-batch is aggregated on its own, and its partial totals are appended to an
epoch log (once per epoch, so a replayed batch adds nothing). The current result is the sum
of all partial totals of a group. Nothing is held between batches: a restart needs no saved
state, and a late row simply adds to its own group. Distinct counts are kept exact by
aggregating one level finer (one group per distinct member) and finishing on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.plans.tiles import device_status_aggregates
from mercato.session import query_name
from mercato.sources.sinks import EpochLog


# Epochs between two compactions of a monitor's log.
COMPACT_EVERY = 100


def merged(partials: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of a monitor's log: its partial totals added up, and the last epoch that had any."""
    values = [name for name in partials.columns if name not in keys and name != "_epoch"]
    sums = [F.sum(name).cast(partials.schema[name].dataType).alias(name) for name in values]
    return partials.groupBy(*keys).agg(*sums, F.max("_epoch").alias("_epoch"))


def start_monitor(stream: DataFrame, keys: list[Column], aggs: list[Column], log: EpochLog,
                  checkpoint: str, name: str, trigger: str = "availableNow",
                  compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Append each micro-batch's totals per group to ``log``; ``aggs`` must be counts or sums.

    Every ``compact_every`` epochs the log is folded to one row per group, so that reading
    the current result never opens the whole history of batches.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        totals = batch.groupBy(*keys).agg(*aggs)
        log.write(totals, epoch)
        if epoch > 0 and epoch % compact_every == 0:
            log.compact(epoch, lambda partials: merged(partials, totals.columns[:len(keys)]))

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(query_name(name))
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------- device status tile

DEVICE_STATUS_SCHEMA = T.StructType([T.StructField(n, T.LongType(), True) for n in (
    "device_events", "login", "error", "shutdown", "device_check", "maintenance")])


def start_device_status(events: DataFrame, log: EpochLog, checkpoint: str,
                        trigger: str = "availableNow") -> StreamingQuery:
    return start_monitor(events, [], device_status_aggregates(), log, checkpoint,
                         "tile_device_status", trigger)


def device_status_result(spark: SparkSession, log: EpochLog, events_schema: T.StructType) -> DataFrame:
    if log.is_empty():
        return spark.createDataFrame([], events_schema).agg(*device_status_aggregates())
    return merged(log.read(), []).drop("_epoch")


# ---------------------------------------------------------------- hourly event counts

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType(), True), T.StructField("event_type", T.StringType(), True),
    T.StructField("device_id", T.StringType(), True), T.StructField("events", T.LongType(), True)])


def start_hourly_events(events: DataFrame, log: EpochLog, checkpoint: str,
                        trigger: str = "availableNow") -> StreamingQuery:
    """Events per (hour, event type, device); late events land in their own hour."""
    dated = events.filter(F.col("event_timestamp").isNotNull())
    ts = F.col("event_timestamp")
    # The hour is rebuilt from wall-clock fields, so no session time zone is involved.
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    keys = [hour.alias("hour"), F.col("event_type"), F.col("device_id")]
    return start_monitor(dated, keys, [F.count(F.lit(1)).alias("events")], log, checkpoint,
                         "device_events_hourly", trigger)


def hourly_events_result(log: EpochLog) -> DataFrame:
    per_device = merged(log.read(), ["hour", "event_type", "device_id"])
    return per_device.groupBy("hour", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("device_id").alias("devices"))


# ---------------------------------------------------------------- change-log monitor

CHANGE_SUMMARY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True), T.StructField("feed", T.StringType(), True),
    T.StructField("action", T.StringType(), True), T.StructField("is_update", T.BooleanType(), True),
    T.StructField("row_key", T.StringType(), True), T.StructField("copies", T.LongType(), True)])


def start_change_summary(change_log: DataFrame, log: EpochLog, checkpoint: str,
                         trigger: str = "availableNow") -> StreamingQuery:
    """Copies of each distinct change row (batch, feed, action, update flag, row)."""
    keys = [F.col("batch_id"), F.col("feed"), F.col("action"), F.col("is_update"),
            F.sha2(F.col("row_json"), 256).alias("row_key")]
    return start_monitor(change_log, keys, [F.count(F.lit(1)).alias("copies")], log, checkpoint,
                         "change_log_batch_summary", trigger)


def change_summary_result(log: EpochLog) -> DataFrame:
    rows = merged(log.read(), ["batch_id", "feed", "action", "is_update", "row_key"])
    out = rows.groupBy("batch_id", "feed").agg(
        F.count(F.when(F.col("action") == F.lit("INSERT"), F.lit(1))).alias("inserts"),
        F.count(F.when(F.col("action") == F.lit("DELETE"), F.lit(1))).alias("deletes"),
        F.count(F.when((F.col("action") == F.lit("INSERT")) & F.col("is_update"), F.lit(1)))
        .alias("updates"),
        F.sum("copies").cast("bigint").alias("delivered"),
        F.count(F.lit(1)).alias("_distinct"))
    return out.select("batch_id", "feed", "inserts", "deletes", "updates", "delivered",
                      (F.col("delivered") - F.col("_distinct")).alias("redelivered"))


# ---------------------------------------------------------------- live sales totals

SALES_TOTALS_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType(), True), T.StructField("lines", T.LongType(), True),
    T.StructField("units", T.LongType(), True), T.StructField("amount", T.DoubleType(), True)])


def start_sales_totals(sales: DataFrame, log: EpochLog, checkpoint: str,
                       trigger: str = "availableNow", compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    aggs = [F.count(F.lit(1)).alias("lines"), F.sum("quantity_sold").cast("bigint").alias("units"),
            F.sum("total_sale").cast("double").alias("amount")]
    return start_monitor(sales, [F.col("store_id")], aggs, log, checkpoint, "live_sales_totals",
                         trigger, compact_every)


def sales_totals_result(log: EpochLog) -> DataFrame:
    return merged(log.read(), ["store_id"]).drop("_epoch")
