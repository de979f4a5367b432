"""Every query that has DuckDB SQL returns the same rows as DuckDB over the same tables."""

import pytest

from mercato import jobs
from mercato.plans import reports
from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows, query_sql

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Queries whose edge cases (repeats, NULL keys, dirty values, change batches) are
# also checked on the table set built to hold many of them.
ODD = ["store_performance", "tile_products_per_store", "reviews_sync", "store_sales_sync",
       "expenses_sync", "revenue_sync", "employees_snapshot_diff", "device_events_quarantine",
       "device_events_hourly", "campaign_window_sales", "expense_dedup", "revenue_backfill",
       "campaign_overlap_by_store", "device_service_overdue", "attendance_sync", "employee_history", "device_outages"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, data_dir, name):
    sf = f"{data_dir}/sf0.001"
    assert_same_rows(getattr(jobs, name)(spark, sf), duckdb_rows(sf, query_sql(name)))


def test_campaigns_without_a_real_end(spark):
    """A campaign until the end of the calendar counts like one until the last sale."""
    campaigns = spark.sql("""SELECT * FROM VALUES ('a', 's', date'2026-01-02', date'9999-12-31'), ('b', 's', date'2026-01-04', date'2026-01-05'),
        ('c', 's', date'2026-01-05', date'2026-01-04'), ('d', 't', date'2026-01-01', NULL) AS (campaign_id, store_id, start_date, end_date)""")
    sales = spark.sql("""SELECT 's' store_id, date_add(date'2026-01-01', int(id)) sale_date, 1L quantity_sold, 10L total_sale FROM range(6)""")
    found = {r.campaign_id: r.lines for r in reports.campaign_window_sales(campaigns, sales).collect()}
    assert found == {"a": 5, "b": 2, "c": 0, "d": 0}
    assert [tuple(r) for r in reports.campaign_overlap_by_store(campaigns).collect()] == [("s", 2, 2, 2)]
