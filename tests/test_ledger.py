"""Signed-ledger and latest-batch semantics on made-up change batches, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.feeds import FEEDS
from mercato.operators.ledger import base_entries, change_entries, live_rows
from mercato.plans.catch_up import row_changes
from mercato.plans.sync import SyncedTable

D = dt.date(2026, 3, 1)
ATT = FEEDS["attendance"]


def att(spark, rows):
    return spark.createDataFrame(rows, ATT.schema)


def changes(spark, rows, feed):
    schema = "batch_id bigint, action string, " + FEEDS[feed].ddl
    return spark.createDataFrame(rows, schema)


def live(spark, base, change_rows):
    entries = base_entries(att(spark, base), ATT).unionByName(
        change_entries(changes(spark, change_rows, "attendance"), ATT))
    return sorted(tuple(r[c] for c in ATT.names) for r in live_rows(entries, ATT).collect())


def test_delete_one_of_two_identical_rows_keeps_it(spark):
    r = (D, "E1", "Night", "Present")
    assert live(spark, [r, r], [(1, "DELETE", *r)]) == [r]


def test_redelivered_batch_counts_once(spark):
    r = (D, "E1", "Night", "Present")
    assert live(spark, [r], [(1, "DELETE", *r), (1, "DELETE", *r)]) == []


def test_insert_delete_insert_and_unknown_delete(spark):
    r = (D, "E1", "Night", "Present")
    ghost = (D, "E9", "Morning", "Absent")
    rows = [(1, "INSERT", *r), (2, "DELETE", *r), (3, "INSERT", *r), (4, "DELETE", *ghost)]
    assert live(spark, [], rows) == [r]


def test_null_fields_compare_equal(spark):
    r = (D, "E1", None, "Present")
    assert live(spark, [r], [(1, "DELETE", *r)]) == []


def test_ledger_sync_replay_and_split_batches(spark, tmp_path):
    r1, r2 = (D, "E1", "Night", "Present"), (D, "E2", "Night", "Absent")
    inc = (D, "E3", None, "Present")
    batches = [(1, "INSERT", *r2), (2, "DELETE", *r1), (2, "INSERT", *inc), (3, "DELETE", *r2)]

    one = SyncedTable(spark, "attendance", str(tmp_path / "one"))
    one.load_base(att(spark, [r1, r1]))
    one.apply(changes(spark, batches, "attendance"), 0)

    split = SyncedTable(spark, "attendance", str(tmp_path / "split"))
    split.load_base(att(spark, [r1, r1]))
    for epoch, b in enumerate(batches):
        split.apply(changes(spark, [b], "attendance"), epoch)
    split.apply(changes(spark, [batches[1]], "attendance"), 1)     # replayed epoch
    split.apply(changes(spark, [batches[0]], "attendance"), 9)     # batch delivered again later

    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(one.read()) == key(split.read()) == [r1]


def exp_row(eid, amount, date, comment="c"):
    return (eid, "E1", "Travel", amount, date, comment)


def test_merge_latest_batch_wins(spark, tmp_path):
    base = spark.createDataFrame([exp_row("X1", 100, D), exp_row("X1", 200, D), exp_row("X2", 9000, D)],
                                 FEEDS["expenses"].schema)
    sync = SyncedTable(spark, "expenses", str(tmp_path / "m"))
    sync.load_base(base)
    rows = [(1, "INSERT", *exp_row("X1", 300, D)), (1, "INSERT", *exp_row("X1", 250, dt.date(2026, 4, 1))),
            (2, "DELETE", *exp_row("X2", 9000, D)), (3, "INSERT", *exp_row("X3", None, D)),
            (3, "DELETE", *exp_row("X4", 1, D)), (4, "INSERT", *exp_row(None, 5, D))]
    sync.apply(changes(spark, rows, "expenses"), 0)
    # Batch 1 delivered again after newer batches has no further effect.
    sync.apply(changes(spark, rows[:2], "expenses"), 1)
    got = sorted((r.expense_id, r.amount, str(r.expense_date)) for r in sync.read().collect())
    assert got == [("X1", 250, "2026-04-01")]


def test_merge_delete_only_latest_batch_removes_key(spark, tmp_path):
    base = spark.createDataFrame([exp_row("X1", 100, D)], FEEDS["expenses"].schema)
    sync = SyncedTable(spark, "expenses", str(tmp_path / "d"))
    sync.load_base(base)
    rows = [(1, "INSERT", *exp_row("X1", 300, D)), (2, "DELETE", *exp_row("X1", 300, D))]
    sync.apply(changes(spark, rows, "expenses"), 0)
    assert sync.read().count() == 0
    assert sync.read().filter(F.col("expense_id") == "X1").count() == 0


def test_one_changed_row_rewrites_one_bucket(spark, tmp_path):
    rows = [(D, f"E{n}", "Night", "Present") for n in range(40)]
    sync = SyncedTable(spark, "attendance", str(tmp_path / "t"))
    sync.load_base(att(spark, rows))
    loaded = sync.final.last_run()
    assert len(sync.final.newest()) > 8
    sync.apply(changes(spark, [(1, "DELETE", *rows[0])], "attendance"), 0)
    assert sum(run > loaded for run in sync.final.newest().values()) == 1
    left = lambda df: sorted(row.employee_id for row in df.collect())
    assert left(sync.read()) == sorted(row[1] for row in rows[1:])
    assert left(sync.final.current(upto=loaded)) == sorted(row[1] for row in rows)
    view = spark.sql(sync.final.current_sql(["employee_id"]))
    assert left(view) == left(sync.read())


def test_delete_using_and_insert_if_absent(spark):
    from mercato.operators.merge import delete_using, insert_if_absent
    tgt = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    dels = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted((r.k, r.v) for r in delete_using(tgt, dels, ["k"]).collect() if r.k) == [("b", 2)]
    assert delete_using(tgt, dels, ["k"]).count() == 2          # the NULL key is never matched
    src = spark.createDataFrame([("b", 9), ("c", 4)], "k string, v int")
    assert sorted(r.k or "" for r in insert_if_absent(src, tgt, ["k"]).collect()) == ["", "a", "b", "c"]


def test_final_rows_follow_with_one_shuffle(spark, tmp_path):
    sync = SyncedTable(spark, "attendance", str(tmp_path / "t"))
    sync.load_base(att(spark, [(D, f"E{n}", "Night", "Present") for n in range(40)] * 2))
    rows = sync._final_rows(sync.history.history(list(range(16))))
    assert rows.count() == 40 and "row_hash" not in sync.history.schema.names
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(bucket") == 1 and "Exchange hashpartitioning(row_hash" not in plan


def test_changes_between_tables_are_counted_by_fingerprint(spark):
    old = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c")], "x string, y string")
    new = spark.createDataFrame([("a", None), (None, "a"), (None, "a"), ("d", "c"), ("c", "b")], "x string, y string")
    changes = row_changes(old, new)
    assert tuple(changes.first()) == (3, 2)
    assert "hashpartitioning(first" in changes._jdf.queryExecution().executedPlan().toString()
