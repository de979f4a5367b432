"""Streams restart without losing or repeating rows, and monitors equal batch results."""

import json

import pandas as pd
from pyspark.sql import functions as F

from mercato.feeds import DEVICE_EVENTS
from mercato.plans import tiles
from mercato.sources.sinks import EpochLog
from mercato.sources.tables import stream_parquet
from mercato.streaming import monitors
from mercato.streaming.device_events import (landed_files_stream, processed_stream, start_forward,
                                             start_ingest)

SALES_COLUMNS = ["sales_id", "store_id", "product", "quantity_sold", "sale_price", "total_sale",
                 "payment_method", "sale_date"]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def land_events(folder, start, count, bad=False):
    # Made-up device events, one JSON object per file.
    for i in range(start, start + count):
        body = {"event_id": i, "device_id": f"D{i % 3:06d}", "event_type": "Error" if i % 2 else "Login",
                "event_timestamp": f"2026-01-0{1 + i % 3} 1{i % 10}:00:00"}
        text = json.dumps(body) if not bad else '{"event_id": 1, "device_id": "D0'
        (folder / f"evt-{i:05d}.json").write_text(text)


def test_ingest_and_forward_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land_events(landing, 0, 5)
    land_events(landing, 100, 1, bad=True)
    raw, processed = str(tmp_path / "raw"), str(tmp_path / "processed")

    def cycle():
        run(start_ingest(landed_files_stream(spark, str(landing)), raw, str(tmp_path / "ck_in")))
        run(start_forward(spark, raw, processed, str(tmp_path / "ck_fw"), "availableNow"))

    cycle()
    assert spark.read.parquet(processed).count() == 5
    cycle()                                   # nothing new: nothing added
    land_events(landing, 5, 4)                # new files, some for old days
    (landing / "evt-00000-retry.json").write_text((landing / "evt-00000.json").read_text())
    cycle()
    out = spark.read.parquet(processed)
    assert out.count() == 10
    assert out.filter(F.col("ingestion_time").isNull()).count() == 0
    assert out.filter(F.col("event_id") == 0).count() == 2  # a redelivered body is kept, not merged


def test_monitor_restart_equals_batch(spark, tmp_path):
    src = tmp_path / "sales"
    rows = [("S1", "ST1", "Laptop", 1, 1.0, 10.0, "Cash", None), ("S2", None, "Tablet", 2, 1.0, None, "Cash", None),
            ("S1", "ST1", "Laptop", 1, 1.0, 10.0, "Cash", None), ("S3", "ST2", "Tablet", None, 1.0, 5.5, "Card", None)]
    schema = "sales_id string, store_id string, product string, quantity_sold bigint, sale_price double, " \
             "total_sale double, payment_method string, sale_date date"
    spark.createDataFrame(rows[:2], schema).write.mode("append").parquet(str(src))
    log = EpochLog(spark, str(tmp_path / "log"), monitors.SALES_TOTALS_SCHEMA)
    stream = lambda: stream_parquet(spark, str(src), spark.createDataFrame([], schema).schema)
    run(monitors.start_sales_totals(stream(), log, str(tmp_path / "ck"), compact_every=1))
    spark.createDataFrame(rows[2:3], schema).write.mode("append").parquet(str(src))
    run(monitors.start_sales_totals(stream(), log, str(tmp_path / "ck"), compact_every=1))
    spark.createDataFrame(rows[3:], schema).write.mode("append").parquet(str(src))
    run(monitors.start_sales_totals(stream(), log, str(tmp_path / "ck"), compact_every=1))
    run(monitors.start_sales_totals(stream(), log, str(tmp_path / "ck"), compact_every=1))
    assert len(log._bases.committed()) >= 1
    got = sorted((tuple(r) for r in monitors.sales_totals_result(log).collect()), key=str)
    assert got == sorted([("ST1", 2, 2, 20.0), (None, 1, 2, None), ("ST2", 1, None, 5.5)], key=str)


def test_hourly_events_and_changes_add_up_over_batches(spark, tmp_path):
    """A late event and a redelivered change in a later batch land in their own groups; no batch counts twice."""
    events = DEVICE_EVENTS.schema.add("ingestion_time", "timestamp_ntz")
    hour, late = pd.Timestamp("2026-01-02 10:00:00").to_pydatetime(), pd.Timestamp("2026-01-01 09:59:59").to_pydatetime()
    batches = [[(1, "D1", "Login", hour, None, hour), (2, "D2", "Login", hour, None, hour)],
               [(1, "D1", "Login", hour, None, hour), (3, None, "Login", late, None, hour), (4, "D1", None, None, None, hour)]]
    changes = "change_id long, batch_id long, feed string, action string, is_update boolean, row_json string"
    captured = [[(1, 1, "stores", "INSERT", True, "a"), (2, 1, "stores", "DELETE", True, "b")], [(3, 1, "stores", "INSERT", True, "a")]]
    hourly = EpochLog(spark, str(tmp_path / "hourly"), monitors.HOURLY_SCHEMA)
    summary = EpochLog(spark, str(tmp_path / "summary"), monitors.CHANGE_SUMMARY_SCHEMA)
    for event_rows, change_rows in [*zip(batches, captured, strict=True), (None, None)]:
        if event_rows:
            spark.createDataFrame(event_rows, events).write.mode("append").parquet(str(tmp_path / "events"))
            spark.createDataFrame(change_rows, changes).write.mode("append").parquet(str(tmp_path / "changes"))
        run(monitors.start_hourly_events(stream_parquet(spark, str(tmp_path / "events"), events), hourly, str(tmp_path / "ck_h")))
        schema = spark.createDataFrame([], changes).schema
        run(monitors.start_change_summary(stream_parquet(spark, str(tmp_path / "changes"), schema), summary, str(tmp_path / "ck_s")))
    found = {(r.hour, r.event_type): (r.events, r.devices) for r in monitors.hourly_events_result(hourly).collect()}
    assert found == {(hour, "Login"): (3, 2), (late.replace(minute=0, second=0), "Login"): (1, 0)}
    assert [tuple(r) for r in monitors.change_summary_result(summary).collect()] == [(1, "stores", 1, 1, 1, 3, 1)]
    assert not (tmp_path / "ck_h" / "state").exists() and not (tmp_path / "ck_s" / "state").exists()


def test_device_status_empty_and_streamed(spark, tmp_path):
    schema = DEVICE_EVENTS.schema.add("ingestion_time", "timestamp_ntz")
    empty_log = EpochLog(spark, str(tmp_path / "empty"), monitors.DEVICE_STATUS_SCHEMA)
    row = monitors.device_status_result(spark, empty_log, schema).collect()[0]
    assert tuple(row) == (0, None, None, None, None, None)

    folder = tmp_path / "processed"
    events = pd.DataFrame({"event_id": [1, 2, 3], "device_id": ["D1", None, "D1"],
                           "event_type": ["Login", "Error", " Error"],
                           "event_timestamp": pd.to_datetime(["2026-01-01 10:00:00"] * 3),
                           "event_details": ["x", "y", "z"],
                           "ingestion_time": pd.to_datetime(["2026-01-02"] * 3)})
    batch = spark.createDataFrame(events, schema)
    batch.write.parquet(str(folder))
    log = EpochLog(spark, str(tmp_path / "log"), monitors.DEVICE_STATUS_SCHEMA)
    run(monitors.start_device_status(processed_stream(spark, str(folder)), log, str(tmp_path / "ck")))
    got = tuple(monitors.device_status_result(spark, log, schema).collect()[0])
    assert got == tuple(tiles.device_status(batch).collect()[0]) == (2, 1, 1, 0, 0, 0)
