"""Physical plans stay on the JVM, push filters into scans and aggregate before joins."""

from mercato import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report_plan(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    for name in ("store_performance", "tile_products_per_store", "unknown_device_events",
                 "events_by_device_type", "campaign_window_sales", "device_event_fields",
                 "expense_dedup", "employees_snapshot_diff", "sale_amount_quantiles"):
        text = plan(getattr(jobs, name)(spark, sf))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_gates_reach_the_scan(spark, data_dir):
    text = jobs.final_rows(spark, f"{data_dir}/sf0.001", "store_sales")._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "isnotnull(sale_date" in text
    formatted = plan(jobs.expenses_backfill(spark, f"{data_dir}/sf0.001"))
    assert "Scan parquet" in formatted


def test_store_performance_aggregates_before_joining(spark, data_dir):
    text = plan(jobs.store_performance(spark, f"{data_dir}/sf0.001"))
    first_join = min(i for i in (text.find("Join"), text.find("BroadcastHashJoin")) if i >= 0)
    assert "HashAggregate" in text[first_join:], "facts must be aggregated below the join"


def test_no_report_pairs_rows_without_keys(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    for name in ("store_performance", "store_performance_true_totals", "sales_with_store",
                 "campaign_window_sales", "product_mix_by_region", "events_by_device_type",
                 "device_activity_summary", "unknown_device_events", "revenue_vs_sales_by_store_month",
                 "payment_method_share", "infer_event_schema", "employees_snapshot_diff",
                 "repeated_rows_report", "top_devices_by_events"):
        text = plan(getattr(jobs, name)(spark, sf))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, name
