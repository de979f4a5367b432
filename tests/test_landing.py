"""Landing files load once, damaged ones are set aside whole, and a strict load fails on them."""

import json

import pytest

from mercato.plans.landing import load_landing
from mercato.plans.load import final_rows

HEADER = "revenue_id,store_id,revenue_amount,revenue_date,region\n"


def numbers(report):
    return {row.feed: tuple(row)[1:] for row in report.collect()}


def test_damaged_files_are_set_aside(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "root")
    for feed in ("revenue", "stores"):
        (landing / feed).mkdir(parents=True)
    # Made up: one sound file, and files with a missing field, an extra field and an unreadable date.
    (landing / "revenue" / "a.csv").write_text(HEADER + 'R1,ST1,"1,000.00",2026-01-01,North\nR2,ST1,5,,"two\nlines"\n')
    (landing / "revenue" / "b.csv").write_text(HEADER + "R3,ST1,5,2026-01-01,North\nR4,ST1,5")
    (landing / "revenue" / "c.csv").write_text(HEADER + "R5,ST1,5,2026-01-01,North,more\n")
    (landing / "revenue" / "d.csv").write_text(HEADER + "R6,ST1,5,yesterday,North\n")
    store = {"store_id": "ST1", "store_name": "One", "city": "C", "region": "R", "store_manager": "M", "contact_info": "202-555-0100"}
    (landing / "stores" / "a.json").write_text(json.dumps([store, store | {"store_manager": None}]))
    (landing / "stores" / "b.json").write_text(json.dumps([store]) * 2)
    feeds = ("revenue", "stores")
    expected = {"revenue": (2, 0, 0, 2, 3), "stores": (2, 1, 0, 1, 1)}
    assert numbers(load_landing(spark, str(landing), root, feeds)) == expected
    assert numbers(load_landing(spark, str(landing), root, feeds)) == expected
    assert sorted(row.revenue_id for row in final_rows(spark, root, "revenue").collect()) == ["R1", "R2"]
    aside = spark.read.parquet(f"{root}/quarantine/revenue").collect()
    assert sorted(row.path[-5:] for row in aside) == ["b.csv", "c.csv", "d.csv"] and all(b"R" in row.content for row in aside)
    (landing / "revenue" / "e.csv").write_text(HEADER + "R7,ST1,5,2026-01-01,North\n")
    assert numbers(load_landing(spark, str(landing), root, feeds))["revenue"] == (3, 0, 0, 3, 3)
    with pytest.raises(Exception, match="damaged landing files of revenue"):
        load_landing(spark, str(landing), str(tmp_path / "strict"), ("revenue",), strict=True)
