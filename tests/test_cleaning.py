"""Column rules on small made-up rows, including odd ones."""

from pyspark.sql import functions as F

from mercato.functions import cleaning as C


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_parse_amount(spark):
    cases = {"2500.75": 2500.75, " 2500.75 ": 2500.75, "\t12\n": 12.0, "n/a": 0.0, "": 0.0,
             "-": 0.0, "1,250.00": 0.0, "TBD": 0.0, "NaN": 10000.0, "12000": 10000.0,
             "1e3": 1000.0, "+3.5": 3.5, "-7": -7.0, ".5": 0.5, "5.": 5.0, "Infinity": 0.0,
             "10000.01": 10000.0, None: 0.0}
    df = one_column(spark, list(cases)).select("v", C.parse_amount("v").alias("a"))
    got = {r.v: r.a for r in df.collect()}
    assert got == cases


def test_phone_rules(spark):
    cases = {"+1-202-555-0100x123": ("202-555-0100", "123"),
             "001-202-555-0100": ("202-555-0100", None),
             "(202)555-0100x123456": ("(202)555-0100x123456", None),
             "202.555.0100x12 ": ("202.555.0100", None),
             "  +1-404-555-0120  ": ("404-555-0120", None),
             "001-+1-555": ("+1-555", None)}
    df = one_column(spark, list(cases)).select(
        "v", C.clean_phone("v").alias("p"), C.phone_extension("v").alias("x"))
    assert {r.v: (r.p, r.x) for r in df.collect()} == cases


def test_iso_date_is_strict(spark):
    df = one_column(spark, ["2026-03-14", "2026-02-30", "14/03/2026", "2026-3-14", "2026-03-14 ", None])
    got = [r.d for r in df.select(C.iso_date("v").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2026-03-14", None, None, None, None, None]


def test_round_whole_halves_away_from_zero(spark):
    df = one_column(spark, [100.5, 100.49, -100.5, 2.5, None], "double")
    assert [r.r for r in df.select(C.round_whole("v").alias("r")).collect()] == [101, 100, -101, 3, None]


def test_cap_and_sentinel_keep_nulls(spark):
    df = one_column(spark, [6000, 5000, -20, None, -100], "bigint").select(
        C.cap_value("v", 5000).alias("c"), C.repair_sentinel("v").alias("s"))
    rows = [(r.c, r.s) for r in df.collect()]
    assert rows == [(5000, 6000), (5000, 5000), (-20, -20), (None, None), (-100, 100)]


def test_record_hash_ignores_column_order_and_places_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", "b"), (None, "a"), ("a", None)], "x string, y string")
    one = [r.h for r in df.select(C.record_hash(["x", "y"]).alias("h")).collect()]
    two = [r.h for r in df.select(C.record_hash(["y", "x"]).alias("h")).collect()]
    assert one == two and len(set(one)) == 3 and one[0] == one[3] and len(one[0]) == 32


def test_null_tokens(spark):
    df = one_column(spark, ["\\N", "NULL", "", "null", "x"]).select(C.null_tokens(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == [None, None, None, "null", "x"]


def test_whole_number(spark):
    df = one_column(spark, ["12", " 12.0", "1.2e1", "12.5", "-12.5", "12x", "", None, "99999999999999999999"])
    got = [r.n for r in df.select(C.whole_number("v").alias("n")).collect()]
    assert got == [12, 12, 12, 13, -13, None, None, None, None]
