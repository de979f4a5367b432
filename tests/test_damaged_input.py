"""Damaged landing files, event bodies with trailing text and change batches numbered 0."""

import pytest
from pyspark.sql import functions as F

from mercato.feeds import FEEDS
from mercato.functions.events import parse_event_fields
from mercato.operators.ledger import base_entries, change_entries, live_rows
from mercato.sources.files import read_json_feed


def test_truncated_json_file(spark, tmp_path):
    # Made up: the second file breaks off within its second record.
    (tmp_path / "a.json").write_text('[{"store_id": "ST1", "store_name": "One"}]')
    (tmp_path / "b.json").write_text('[{"store_id": "ST2", "store_name": "Two"}, {"store_id": "ST')
    with pytest.raises(Exception, match="damaged"):
        read_json_feed(spark, str(tmp_path), "stores").collect()
    kept = read_json_feed(spark, str(tmp_path), "stores", skip_errors=True).collect()
    assert None not in [row.store_id for row in kept]
    assert "ST1" in [row.store_id for row in kept]


def test_event_body_is_one_object(spark):
    # Made up: only the first body is one JSON object with an id of digits.
    bodies = ['{"event_id": "1"}', '{"event_id": 1} junk', '{"event_id": 1}{"event_id": 2}', '{"event_id": 1},{"event_id": 2}', "", '{"event_id": "1\\n"}', '{"event_id": 1},0] junk']
    rows = parse_event_fields(spark.createDataFrame(list(enumerate(bodies)), "n int, body string")).orderBy("n").collect()
    assert [row.reject_reason for row in rows] == [None, "malformed", "malformed", "malformed", "malformed", "bad_event_id", "malformed"]


def test_batch_zero_is_a_change_batch(spark):
    feed = FEEDS["attendance"]
    values = {"employee_id": "E1", "status": "Present"}
    row = spark.range(1).select(*[F.lit(values.get(name)).cast(kind).alias(name) for name, kind in feed.columns])
    inserted = row.select(F.lit(0).alias("batch_id"), F.lit("INSERT").alias("action"), "*")
    deleted = row.select(F.lit(0).alias("batch_id"), F.lit("DELETE").alias("action"), "*")
    ledger = change_entries(inserted, feed).unionByName(change_entries(inserted, feed)).unionByName(change_entries(deleted, feed))
    assert live_rows(ledger, feed).count() == 0
    assert live_rows(base_entries(row, feed).unionByName(change_entries(inserted, feed)), feed).count() == 1
