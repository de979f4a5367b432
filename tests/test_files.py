"""Landing-file readers on small made-up files, including odd values."""

import json
import re

import pytest
from pyspark.sql import functions as F

from mercato.sources.files import (copy_into, infer_file_schema, infer_json_schema, landing_text, list_landing_files,
                                   read_csv_feed, read_json_feed)


def test_csv_feed(spark, tmp_path):
    # Made-up expense claims; the header names differ from the raw column names on purpose.
    text = ('expense_id,employee_id,expense_type,amount,expense_date,expense_description\n'
            'EXP1,E1,Travel,100,2026-01-05,"Hotel, 3 nights\nincl. ""breakfast"""\n'
            'EXP2,\\N,Other,NULL,,\n'
            '"EXP3",E3,Software,7,2026-02-01,"Ünïcode, ok"\n')
    (tmp_path / "a.csv").write_text(text, encoding="utf-8")
    rows = sorted(tuple(r) for r in read_csv_feed(spark, str(tmp_path), "expenses").collect())
    assert rows[0][0] == "EXP1" and rows[0][5] == 'Hotel, 3 nights\nincl. "breakfast"'
    assert rows[1] == ("EXP2", None, "Other", None, None, None)
    assert rows[2][3] == 7 and str(rows[2][4]) == "2026-02-01"


def test_csv_strict_load_fails_on_bad_value(spark, tmp_path):
    (tmp_path / "b.csv").write_text("a,b,c,d,e,f\nEXP1,E1,Travel,12.5x,2026-01-05,c\n")
    with pytest.raises(Exception, match="does not convert"):
        read_csv_feed(spark, str(tmp_path), "expenses").collect()


def test_json_arrays_pretty_and_single_line(spark, tmp_path):
    # Made-up reviews; one file pretty-printed, one on a single line, one lone object.
    a = [{"employee_id": "EMP1", "evaluation_date": "2026-01-01", "performance_score": 70},
         {"employee_id": "EMP2", "evaluation_date": None, "performance_score": -100,
          "review_comments": "  padded  "}]
    (tmp_path / "a.json").write_text(json.dumps(a, indent=2))
    (tmp_path / "b.json").write_text(json.dumps([{"employee_id": "EMP3", "performance_score": 55}]))
    (tmp_path / "c.json").write_text(json.dumps({"employee_id": "EMP4"}))
    rows = sorted(tuple(r) for r in read_json_feed(spark, str(tmp_path), "reviews").collect())
    assert rows == [("EMP1", "2026-01-01", 70, None), ("EMP2", None, -100, "  padded  "),
                    ("EMP3", None, 55, None), ("EMP4", None, None, None)]


def test_attendance_json_key_date(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"date": "2026-01-02", "employee_id": "E1",
                                                  "shift_time": "Night", "status": "Sick"}]))
    row = read_json_feed(spark, str(tmp_path), "attendance").collect()[0]
    assert str(row.date_atten) == "2026-01-02" and row.status == "Sick"


def test_copy_into_loads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    (landing / "w1.json").write_text(json.dumps([{"store_id": "ST1", "store_name": "One"}]))
    for _ in range(2):
        copy_into(spark, str(landing), "stores", table, ck).awaitTermination()
    assert spark.read.parquet(table).count() == 1
    (landing / "w2.json").write_text(json.dumps([{"store_id": "ST2"}, {"store_id": "ST3"}]))
    copy_into(spark, str(landing), "stores", table, ck).awaitTermination()
    assert sorted(r.store_id for r in spark.read.parquet(table).collect()) == ["ST1", "ST2", "ST3"]


def test_list_and_infer(spark, tmp_path):
    (tmp_path / "e1.json").write_text('{"event_id": 1, "device_id": "D1"}')
    (tmp_path / "e2.json").write_text('{"event_id": "2", "extra": null}')
    files = list_landing_files(spark, str(tmp_path))
    assert files.count() == 2 and files.filter(F.col("bytes") <= 0).count() == 0
    bodies = spark.createDataFrame([('{"event_id": 1, "device_id": "D1"}',), ('{"event_id": 2, "x": null}',),
                                    ("{bad",)], "body string")
    got = {r.column_name: (r.data_type, r.nullable, r.documents) for r in infer_json_schema(bodies).collect()}
    assert got == {"device_id": ("STRING", True, 1), "event_id": ("BIGINT", False, 2), "x": ("VOID", True, 1)}


def test_unquoted_csv_and_skip_errors(spark, tmp_path):
    # Made-up claims: a quote is plain text when quoting is off; a bad amount drops its row only.
    (tmp_path / "a.csv").write_text('h1,h2,h3,h4,h5,h6\nEXP1,E1,"Travel",100,2026-01-05,say "hi"\n'
                                    'EXP2,E2,Other,12x,2026-01-05,bad amount\nEXP3,,Other,,,\n')
    rows = sorted(tuple(r) for r in read_csv_feed(spark, str(tmp_path), "expenses", quoted=False,
                                                  skip_errors=True).collect())
    assert [r[0] for r in rows] == ["EXP1", "EXP3"]
    assert rows[0][2] == '"Travel"' and rows[0][5] == 'say "hi"' and rows[1][1:] == (None, "Other", None, None, None)


def test_infer_file_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,amount,day\nA,12,2026-01-05\nB,,2026-01-06\n")
    got = [tuple(r) for r in infer_file_schema(spark, str(tmp_path), "csv").collect()]
    assert got == [(1, "id", "string", True), (2, "amount", "int", True), (3, "day", "date", True)]


def test_department_views(spark, tmp_path):
    from mercato.sources.catalog import create_departments, register_view
    path = str(tmp_path / "t")
    spark.createDataFrame([("ST1", "x")], "store_id string, row_hash string").write.parquet(path)
    create_departments(spark, str(tmp_path / "catalog"))
    name = register_view(spark, "sales_marketing", "store_locations_final", path, ["store_id"])
    assert [tuple(r) for r in spark.sql(f"SELECT * FROM {name}").collect()] == [("ST1",)]


def test_records_do_not_carry_their_file(spark, tmp_path):
    """Rows of a JSON array file hold one record and the file's name, not the text or the other records."""
    (tmp_path / "a.json").write_text('[{"employee_id": "E1"}, {"employee_id": "E2"}]')
    rows = landing_text(spark.read, str(tmp_path), "reviews")
    assert sorted(row.employee_id for row in rows.collect()) == ["E1", "E2"]
    assert re.search(r"Generate explode\(.*\), \[_file#\d+\], false", rows._jdf.queryExecution().executedPlan().toString())
