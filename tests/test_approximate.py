"""Approximate and open-ended queries checked against exact computations."""

import math

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import views


def test_distinct_devices_within_five_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    got = {r.event_day: (r.devices, r.events) for r in jobs.distinct_devices_approx(spark, sf).collect()}
    exact = jobs.processed_events(spark, sf).filter(F.col("event_timestamp").isNotNull()).groupBy(
        F.to_date("event_timestamp").alias("d")).agg(F.countDistinct("device_id").alias("n"),
                                                      F.count(F.lit(1)).alias("e"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        devices, events = got[r.d]
        assert events == r.e
        assert abs(devices - r.n) <= 0.05 * r.n, (r.d, devices, r.n)


def test_infer_event_schema_finds_the_fields(spark, data_dir):
    rows = {r.column_name: r for r in jobs.infer_event_schema(spark, f"{data_dir}/sf0.01").collect()}
    assert {"event_id", "device_id", "event_type", "event_timestamp", "event_details"} <= set(rows)
    assert rows["event_timestamp"].data_type == "STRING" and rows["device_id"].nullable
    assert [r.position for r in sorted(rows.values(), key=lambda r: r.column_name)] == list(range(1, len(rows) + 1))


def test_feeds_refresh_publishes_every_table(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    summary = {r.name: r for r in jobs.feeds_refresh(spark, sf).collect()}
    assert summary["store_sales_final"].rows == jobs.store_sales_sync(spark, sf).count()
    synced = views.store_performance(jobs.revenue_sync(spark, sf),
                                     views.masked_stores(jobs.stores_sync(spark, sf), "SUBSIDIARY_B"),
                                     jobs.store_sales_sync(spark, sf))
    assert summary["share_store_performance"].rows == synced.count()
    assert summary["tile_headcount"].rows == 1
    view = spark.sql("SELECT * FROM hr.employee_data_final")
    assert view.columns == jobs.employees_sync(spark, sf).columns
    assert view.count() == summary["employees_final"].rows
