"""All streams of the service start on their schedules, process what waits and stop."""

from mercato import jobs
from mercato.plans.sync import SyncedTable
from mercato.streaming.service import start_all, stop_all


def test_service_runs_every_stream(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    fast = {name: "1 second" for name in (
        "device_events_ingest", "device_events_sync", "expenses_sync", "revenue_sync", "reviews_sync",
        "attendance_sync", "employees_sync", "campaigns_sync", "stores_sync", "store_sales_sync")}
    queries = start_all(spark, folder, str(tmp_path / "svc"), intervals=fast)
    try:
        queries["device_events_ingest"].processAllAvailable()
        for name, query in queries.items():
            query.processAllAvailable()
            assert query.exception() is None, name
    finally:
        stop_all(queries)
    sales = SyncedTable(spark, "store_sales", str(tmp_path / "svc" / "feeds" / "store_sales")).read()
    assert sales.count() == jobs.store_sales_sync(spark, folder).count()
    revenue = SyncedTable(spark, "revenue", str(tmp_path / "svc" / "feeds" / "revenue")).read()
    assert revenue.count() == jobs.revenue_sync(spark, folder).count()
