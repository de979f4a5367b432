"""Landing files reach the final tables, and jobs continue from and read the tables of an existing root."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.feeds import FEEDS, RAW_TABLES
from mercato.plans.backfill import backfill
from mercato.plans.load import feed_root, final_rows, load_landing_files
from mercato.plans.sync import SyncedTable
from mercato.sources.files import LANDING_KEYS
from mercato.sources.tables import read_raw


def same_rows(left, right) -> bool:
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def land(raw, feed: str, path: str) -> None:
    """Write raw rows as landing files of the feed's format."""
    if FEEDS[feed].landing == "csv":
        raw.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    elif FEEDS[feed].landing == "json_array":
        keys = LANDING_KEYS.get(feed, {})
        line = F.to_json(F.struct(*[F.col(c).alias(keys.get(c, c)) for c in raw.columns]))
        arrays = raw.groupBy(F.pmod(F.hash(*raw.columns), F.lit(3)).alias("file")).agg(
            F.to_json(F.collect_list(F.parse_json(line))).alias("value"))
        arrays.write.partitionBy("file").text(path)
    else:
        raw.write.parquet(path)


@pytest.mark.parametrize("feed", RAW_TABLES)
def test_landing_files_reach_the_final_table(spark, data_dir, tmp_path, feed):
    raw = read_raw(spark, f"{data_dir}/sf0.001", feed)
    land(raw, feed, str(tmp_path / "landing"))
    loaded = load_landing_files(spark, str(tmp_path / "landing"), feed, str(tmp_path / "root"))
    assert same_rows(backfill(raw, feed), loaded)
    assert same_rows(loaded, final_rows(spark, str(tmp_path / "root"), feed))


def test_cut_off_file_fails_or_is_left_out(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = {"store_name": "One", "city": "C", "region": "R", "store_manager": "M", "contact_info": "202-555-0100"}
    (landing / "a.json").write_text(json.dumps([{"store_id": "ST1", **store}]))
    # Deliberately cut off in its second record.
    (landing / "b.json").write_text(json.dumps([{"store_id": "ST2", **store}, {"store_id": "ST3", **store}])[:-20])
    with pytest.raises(Exception, match="damaged"):
        load_landing_files(spark, str(landing), "stores", str(tmp_path / "strict"))
    loaded = load_landing_files(spark, str(landing), "stores", str(tmp_path / "lenient"), skip_errors=True)
    assert [row.store_id for row in loaded.collect()] == ["ST1"]


@pytest.mark.parametrize("feed", ["stores", "revenue"])
def test_sync_continues_from_its_root(spark, data_dir, tmp_path, feed):
    folder, root = tmp_path / "tables", str(tmp_path / "root")
    folder.mkdir()
    shutil.copy(f"{data_dir}/sf0.001/{feed}.parquet", folder)
    log = spark.read.parquet(f"{data_dir}/sf0.001/change_log.parquet")
    middle = log.where(F.col("feed") == feed).agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    log.where(F.col("batch_id") <= middle).write.parquet(f"{folder}/change_log.parquet")
    jobs.run_sync(spark, str(folder), feed, root)
    last_run = lambda: SyncedTable(spark, feed, feed_root(root, feed)).history.last_run()
    first = last_run()
    jobs.run_sync(spark, str(folder), feed, root)
    assert last_run() == first
    log.where(F.col("batch_id") > middle).write.mode("append").parquet(f"{folder}/change_log.parquet")
    continued = jobs.run_sync(spark, str(folder), feed, root)
    assert int(last_run()[1:13]) == int(first[1:13]) + 1
    assert same_rows(jobs.run_sync(spark, f"{data_dir}/sf0.001", feed), continued)


def test_reports_read_final_tables(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path)
    jobs.run_backfill(spark, folder, "store_sales", root)
    jobs.run_backfill(spark, folder, "devices", root)
    jobs.device_events_sync(spark, folder).write.parquet(f"{root}/it/events_processed")
    top = jobs.top_stores_by_sales(spark, root)
    assert same_rows(jobs.top_stores_by_sales(spark, folder), top)
    assert "ReadSchema: struct<store_id:string,total_sale:bigint>" in top._jdf.queryExecution().executedPlan().toString()
    events = jobs.events_by_device_type(spark, root)
    assert same_rows(jobs.events_by_device_type(spark, folder), events)
    assert "parse_json" not in events._jdf.queryExecution().toString()
