"""Published tables: SQL users append to them, protected columns show masks only, shared views stay current."""

import pytest

from mercato.plans.backfill import backfill
from mercato.sources.catalog import describe_columns, publish_departments
from mercato.sources.tables import read_raw


def test_published_tables_take_appends(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    feeds = ("revenue", "stores", "store_sales", "employees")
    tables = {feed: backfill(read_raw(spark, folder, feed), feed) for feed in feeds}
    names = publish_departments(spark, tables, str(tmp_path / "first"))
    assert len(names) == 6
    store = spark.sql("SELECT min(store_id) FROM sales_marketing.store_locations_final").first()[0]
    count = spark.table("shared.sales_marketing_store_joined").count()
    # Made up: one more sale and one more revenue record of a known store.
    spark.sql(f"INSERT INTO sales_marketing.store_sales_final VALUES ('SX', '{store}', 'Laptop', 1, 5, 5, 'Cash', DATE'2026-01-01')")
    joined = spark.table("shared.sales_marketing_store_joined")
    assert joined.count() == count + 1
    assert joined.where("sales_id = 'SX'").first().contact_info.startswith("XXX-XXX-")
    with pytest.raises(Exception, match="(?i)cannot|cast"):
        spark.sql("INSERT INTO finance.revenue_final VALUES ('RX', 'ST001', DATE'2026-01-01', DATE'2026-01-01', 'North')")
    shown = {(row.table_name, row.column_name): row for row in describe_columns(spark, names).collect()}
    assert shown["employee_data_final", "email"].greatest_text.startswith("XXX@")
    assert shown["store_performance_view", "contact_info"].greatest_text.startswith("XXX-XXX-")
    assert shown["revenue_final", "revenue_amount"].data_type == "double"
    publish_departments(spark, tables, str(tmp_path / "second"))
    assert spark.table("shared.sales_marketing_store_joined").count() == count
