"""Masks and store views on small made-up tables, checked against brute force."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from mercato.plans import tiles, views

D = dt.date(2026, 1, 1)
STORE_DDL = ("city string, contact_info string, extension string, region string, store_id string, "
             "store_manager string, store_name string")
SALES_DDL = ("sales_id string, store_id string, product string, quantity_sold bigint, sale_price bigint, "
             "total_sale bigint, payment_method string, sale_date date")
REV_DDL = "revenue_id string, store_id string, revenue_amount double, revenue_date date, region string"


def stores(spark):
    # Made-up stores; ST1 and ST2 are known, the phone numbers are invented.
    return spark.createDataFrame([
        ("Torlo", "846-555-0142", None, "South", "ST1", "Ann", "One"),
        ("Zeos", "404-555-0120", "12", "East", "ST2", "Bob", "Two")], STORE_DDL)


def sales(spark):
    rows = [("S1", "ST1", "Laptop", 1, 10, 1, "Cash", D), ("S2", "ST1", "laptop", 2, 10, 2, "Cash", D),
            ("S3", "ST1", "Laptop", 3, 10, 3, "Card", D), ("S4", "ST9", "Tablet", 4, 10, 40, "Cash", D),
            ("S5", None, "Tablet", 5, 10, 50, "Cash", D)]
    return spark.createDataFrame(rows, SALES_DDL)


def revenue(spark):
    rows = [("R1", "ST1", 10.0, D, "South"), ("R2", "ST1", 20.0, D, "South"),
            ("R3", "ST9", 5.0, D, "East"), ("R4", None, 7.0, D, None)]
    return spark.createDataFrame(rows, REV_DDL)


def literal_performance(rev, st, sa):
    """The fan-out join, row by row, grouped by the six store columns."""
    known = {s["store_id"]: s for s in st}
    groups = {}
    for r in rev:
        s = known.get(r["store_id"])
        key = tuple(s[c] for c in views.PERFORMANCE_GROUP) if s else (None,) * 6
        matches = [x for x in sa if r["store_id"] is not None and x["store_id"] == r["store_id"]]
        acc = groups.setdefault(key, [0.0, None])
        for m in matches or [None]:
            acc[0] += r["revenue_amount"]
            if m is not None:
                acc[1] = (acc[1] or 0) + m["total_sale"]
    return sorted((k + (v[0], v[1]) for k, v in groups.items()), key=str)


def test_store_performance_equals_literal_fan_out(spark):
    got = views.store_performance(revenue(spark), stores(spark), sales(spark))
    rows = sorted((tuple(r) for r in got.collect()), key=str)
    want = literal_performance([r.asDict() for r in revenue(spark).collect()],
                               [r.asDict() for r in stores(spark).collect()],
                               [r.asDict() for r in sales(spark).collect()])
    assert rows == want
    st1 = [r for r in got.collect() if r.store_id == "ST1"][0]
    assert (st1.total_revenue, st1.total_sale) == (90.0, 12)


def test_products_per_store_equals_view_grouping(spark):
    st = stores(spark).unionByName(stores(spark).filter(F.col("store_id") == "ST2"))
    got = sorted((tuple(r) for r in tiles.products_per_store(sales(spark), st).collect()), key=str)
    view = views.sales_with_store(sales(spark), st)
    want = sorted((tuple(r) for r in view.groupBy("store_id", "product")
                   .agg(F.sum("quantity_sold").alias("units_sold")).collect()), key=str)
    assert got == want
    ordered = [r.store_id for r in tiles.products_per_store(sales(spark), st).collect()]
    assert ordered[-1] is None and ordered[:-1] == sorted(ordered[:-1])


def test_masks_by_role(spark):
    emp = spark.createDataFrame([("a@b.example", "202-555-0100"), ("none", "12"), (None, None),
                                 ("x@y@z", "555-0199")], "email string, phone string")
    for role, clear in (("HR_ROLE", True), ("ADMIN_ROLE", True), ("ACCOUNTADMIN", True),
                        ("hr_role", False), ("SALES_MARKETING_ROLE", False), (None, False)):
        rows = views.masked_employees(emp, role).collect()
        if clear:
            assert [tuple(r) for r in rows] == [tuple(r) for r in emp.collect()]
        else:
            assert [tuple(r) for r in rows] == [("XXX@b.example", "XXX-XXX-0100"), ("XXX@", "XXX-XXX-12"),
                                               (None, None), ("XXX@y", "XXX-XXX-0199")]


def test_mask_applies_before_filters(spark):
    masked = views.masked_stores(stores(spark), "PUBLIC")
    assert masked.filter(F.col("contact_info") == "846-555-0142").count() == 0
    assert masked.filter(F.col("contact_info") == "XXX-XXX-0142").count() == 1
    assert views.masked_stores(stores(spark), "SALES_MARKETING_ROLE").filter(
        F.col("contact_info").startswith("XXX")).count() == 2


def test_budget_mask(spark):
    camp = spark.createDataFrame([("C1", 100)], "campaign_id string, budget bigint")
    for role, want in (("SALES_MARKETING_ROLE", 100), ("ADMIN_ROLE", 100), ("HR_ROLE", None), (None, None)):
        assert views.masked_campaigns(camp, role).collect()[0].budget == want


def test_true_totals(spark):
    got = {r.store_id: r for r in views.store_performance_true_totals(
        revenue(spark), stores(spark), sales(spark)).collect()}
    assert set(got) == {"ST1", "ST9"}
    assert (got["ST1"].total_revenue, got["ST1"].revenue_rows, got["ST1"].total_sale, got["ST1"].sales_rows) == (30.0, 2, 6, 3)
    assert got["ST9"].city is None and got["ST9"].total_sale == 40


def test_attendance_bracket(spark):
    att = spark.createDataFrame(
        [(dt.date(2026, 1, d), "E1", "Night", s) for d, s in itertools.product((1, 2, 3), ("Present", "present", "Sick"))],
        "date_atten date, employee_id string, shift_time string, status string")
    got = tiles.attendance(att, "2026-01-02", "2026-01-03").collect()
    assert [(r.date_atten.day, r.records, r.present, r.absent, r.on_leave) for r in got] == [(2, 3, 1, 0, 0)]
    assert tiles.attendance(att).count() == 3


def test_attendance_tile_sql_parameters(spark):
    att = spark.createDataFrame(
        [(dt.date(2026, 1, d), "E1", "Night", s) for d, s in itertools.product((1, 2, 3), ("Present", "Absent"))],
        "date_atten date, employee_id string, shift_time string, status string")
    att.createOrReplaceTempView("attendance_final_test")
    bracket = tiles.attendance_sql(spark, "attendance_final_test", dt.date(2026, 1, 2), None).collect()
    assert sorted((r.date_atten.day, r.records, r.present, r.absent) for r in bracket) == [(2, 2, 1, 1), (3, 2, 1, 1)]
    assert len(tiles.attendance_sql(spark, "attendance_final_test").collect()) == 3
