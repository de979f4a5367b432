"""Exports publish whole snapshots and refuse unmasked protected values."""

import pytest
from pyspark.sql import functions as F

from mercato.plans import exports
from mercato.sources.sinks import EpochLog, VersionedTable


def test_export_replaces_snapshot_and_guards(spark, tmp_path):
    folder = str(tmp_path / "exp")
    check = {"contact_info": exports.phone_is_masked(F.col("contact_info"))}
    first = spark.createDataFrame([("ST1", "XXX-XXX-0100"), ("ST2", None)], "store_id string, contact_info string")
    second = spark.createDataFrame([("ST3", "XXX-XXX-0101")], "store_id string, contact_info string")
    assert exports.export_snapshot(spark, first, folder, check).count() == 2
    assert [r.store_id for r in exports.export_snapshot(spark, second, folder, check).collect()] == ["ST3"]
    leak = spark.createDataFrame([("ST4", "202-555-0100")], "store_id string, contact_info string")
    with pytest.raises(Exception, match="unmasked value"):
        exports.export_snapshot(spark, leak, folder, check)
    assert [r.store_id for r in spark.read.parquet(folder).collect()] == ["ST3"]


def test_numbered_folders_skip_existing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert table.write(a, 0) and not table.write(b, 0) and table.write(b, 1)
    assert table.read().collect()[0].x == 2 and table.read(below=1).collect()[0].x == 1
    log = EpochLog(spark, str(tmp_path / "l"), a.schema)
    assert log.read().count() == 0
    log.write(a, 0)
    log.write(b, 0)
    log.write(b, 3)
    assert sorted(r.x for r in log.read().collect()) == [1, 2]


def test_numbered_folders_across_groups(spark, tmp_path, monkeypatch):
    from mercato.sources import sinks
    monkeypatch.setattr(sinks, "GROUP_SIZE", 3)
    one = spark.createDataFrame([(1,)], "x int")
    log = EpochLog(spark, str(tmp_path / "log"), one.schema)
    for epoch in (0, 1, 2, 3, 4, 7, 8):
        log.write(one.withColumn("x", one.x * 0 + epoch), epoch)
    assert log.numbers() == [0, 1, 2, 3, 4, 7, 8] and log.numbers(lowest=4, highest=7) == [4, 7]
    assert log.latest_number() == 8 and log.has(7) and not log.has(5)
    log.compact(4)
    assert sorted(r.x for r in log.read().collect()) == [0, 1, 2, 3, 4, 7, 8]
    log.write(one.withColumn("x", one.x * 0 + 99), 7)          # replay: skipped
    assert sorted(r.x for r in log.read().collect()) == [0, 1, 2, 3, 4, 7, 8]
    table = VersionedTable(spark, str(tmp_path / "t"))
    for v in (0, 2, 5):
        table.write(one.withColumn("x", one.x * 0 + v), v)
    assert table.latest_version() == 5 and table.latest_version(below=5) == 2
    assert table.read(below=2).collect()[0].x == 0
