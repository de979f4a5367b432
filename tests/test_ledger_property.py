"""Incremental ledger sync equals a brute-force net count for random batches and splits."""

import collections
import datetime as dt
import random

from mercato.feeds import FEEDS
from mercato.plans.sync import SyncedTable

ATT = FEEDS["attendance"]
# A tiny made-up domain, so repeats, re-inserts and deletes of unknown rows all happen.
DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
PEOPLE = ["E1", "E2"]
SHIFTS = ["Night", None]
STATUS = ["Present", "Absent"]


def random_row(rng):
    return (rng.choice(DAYS), rng.choice(PEOPLE), rng.choice(SHIFTS), rng.choice(STATUS))


def expected(base, changes):
    """Net count per raw row: base copies, +1 per batch inserting it, -1 per batch deleting it."""
    net = collections.Counter(base)
    for batch_id, action, *row in set(changes):
        net[tuple(row)] += -1 if action == "DELETE" else 1
    return sorted(r for r, n in net.items() if n > 0 and all(v is not None for v in r))


def test_random_batches_any_split(spark, tmp_path):
    schema = "batch_id bigint, action string, " + ATT.ddl
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        base = [random_row(rng) for _ in range(6)]
        changes = [(rng.randint(1, 4), rng.choice(["INSERT", "DELETE"]), *random_row(rng)) for _ in range(12)]
        changes += changes[:3]                                   # a redelivered part of the log
        cut = sorted(rng.sample(range(1, len(changes)), 2))
        epochs = [changes[:cut[0]], changes[cut[0]:cut[1]], changes[cut[1]:]]
        sync = SyncedTable(spark, "attendance", str(tmp_path / f"s{seed}"))
        sync.load_base(spark.createDataFrame(base, ATT.schema))
        for epoch, part in enumerate(epochs):
            sync.apply(spark.createDataFrame(part, schema), epoch)
        sync.apply(spark.createDataFrame(epochs[1], schema), 1)   # replayed epoch
        got = sorted(tuple(r) for r in sync.read().select(*ATT.names).collect())
        assert got == expected(base, changes), seed


EXP = FEEDS["expenses"]


def random_claim(rng, with_id=True):
    # Made-up expense claims over a tiny domain of ids, dates and amounts.
    return (rng.choice(["X1", "X2", "X3"]) if with_id else None, rng.choice(["E1", "E2"]),
            rng.choice(["Travel", "Other"]), rng.choice([100, 7000, None]),
            rng.choice([dt.date(2026, 1, 1), dt.date(2026, 2, 1), None]), rng.choice(["a", "b", None]))


def null_low(row):
    return tuple((0,) if v is None else (1, v) for v in row)


def expected_expenses(base, changes):
    final = [r for r in base if r[0] is not None and r[3] is not None and r[4] is not None and r[5] is not None]
    latest = {}
    for batch_id, action, *row in changes:
        if row[0] is not None:
            latest[row[0]] = max(latest.get(row[0], batch_id), batch_id)
    out = [r for r in final if r[0] not in latest]
    for key, batch in latest.items():
        inserts = [tuple(r) for b, a, *r in changes if r[0] == key and b == batch and a != "DELETE" and r[3] is not None]
        if inserts:
            best = max(inserts, key=lambda r: null_low((r[4], r[3], r[1], r[2], r[5])))
            out.append(best)
    capped = [(r[0], r[1], r[2], min(r[3], 5000), r[4], r[5]) for r in out]
    return sorted(capped, key=null_low)


def test_random_merge_batches_any_split(spark, tmp_path):
    schema = "batch_id bigint, action string, " + EXP.ddl
    for seed in (4, 5, 6):
        rng = random.Random(seed)
        base = [random_claim(rng) for _ in range(5)]
        changes = [(rng.randint(1, 4), rng.choice(["INSERT", "DELETE"]), *random_claim(rng, rng.random() > 0.1))
                   for _ in range(12)]
        changes += changes[:2]
        cut = sorted(rng.sample(range(1, len(changes)), 2))
        sync = SyncedTable(spark, "expenses", str(tmp_path / f"m{seed}"))
        sync.load_base(spark.createDataFrame(base, EXP.schema))
        for epoch, part in enumerate([changes[:cut[0]], changes[cut[0]:cut[1]], changes[cut[1]:]]):
            sync.apply(spark.createDataFrame(part, schema), epoch)
        got = sorted((tuple(r) for r in sync.read().collect()), key=null_low)
        assert got == expected_expenses(base, changes), seed


def test_snapshot_diff_equals_multiset_difference(spark):
    from mercato.operators.diff import snapshot_diff
    rng = random.Random(7)
    # Made-up rows: a key with optional NULLs, a value, many repeats.
    rows = lambda n: [(rng.choice(["k1", "k2", None]), rng.choice([1, 2, None])) for _ in range(n)]
    old, new = rows(15), rows(15)
    got = snapshot_diff(spark.createDataFrame(old, "k string, v int"),
                        spark.createDataFrame(new, "k string, v int"), ["k", "v"], "k").collect()
    o, n = collections.Counter(old), collections.Counter(new)
    want = [("INSERT",) + r for r in (n - o).elements()] + [("DELETE",) + r for r in (o - n).elements()]
    assert sorted(((r.action, r.k, r.v) for r in got), key=str) == sorted(want, key=str)
    sides = collections.defaultdict(set)
    for action, k, _ in want:
        sides[k].add(action)
    for r in got:
        assert r.is_update == (r.k is not None and len(sides[r.k]) == 2)
