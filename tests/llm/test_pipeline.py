"""Every stage of the corpus pipeline on odd rows and columns, and personal data in texts that are full of it."""

import os
import re
import time

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")

from mercato.llm import line_dedup, personal_data

#: Names that the operators might use themselves.
EXTRA = "base string, spans string, _text string, _key string, _more string, _dropped string, row string, key string, digest string, id string"
SCHEMA = f"doc_id long, text string, n_chars long, {EXTRA}"


def table(spark, texts):
    return spark.createDataFrame([(i, text, len(text or ""), *"abcdefghij") for i, text in texts], SCHEMA)


# Made up: an invented insult, and addresses that belong to nobody.
WORDS = "river stone cloud paper green walk light table winter bread".split()
PLAIN = " ".join(WORDS[i * i % 10] for i in range(60))


def test_copies_leave_one_row(spark):
    docs = table(spark, [(1, "Same text"), (2, "same TEXT"), (2, "same text"), (2, "other"), (3, None), (4, ""), (None, "no id"), (1, "other")])
    left = pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns and {tuple(row[3:]) for row in left.collect()} == {tuple("abcdefghij")}
    rows = sorted(((row.doc_id, (row.text or "").lower()) for row in left.collect()), key=str)
    assert rows == sorted([(2, "same text"), (2, "other"), (4, ""), (None, "no id")], key=str)
    assert pipeline.drop_copies(spark, docs.limit(0), "").count() == 0


def test_near_copies_leave_the_first(spark):
    docs = table(spark, [(5, PLAIN), (6, PLAIN.upper()), (7, "something else entirely, on its own"), (8, None)])
    left = pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns and sorted(row.doc_id for row in left.collect()) == [5, 7, 8]


def test_masked_texts_keep_all_else(spark):
    docs = table(spark, [(1, "mail ann@example.com, now"), (2, None), (3, ""), (None, "host 10.0.0.1")])
    left = {row.doc_id: row for row in pipeline.mask_personal_data(spark, docs, "").collect()}
    assert {key: row.text for key, row in left.items()} == {1: "mail [email], now", 2: None, 3: "", None: "host [ip]"}
    assert left[1].n_chars == 17 and tuple(left[1][3:]) == tuple("abcdefghij")
    assert pipeline.mask_personal_data(spark, docs.limit(0), "").count() == 0


def test_toxic_texts_leave(spark, tmp_path):
    docs = table(spark, [(i, " ".join(f"w{(i * k) % 97}" for k in range(40)) + " blorkhead" * (3 * (i % 4 == 0))) for i in range(400)] + [(1000, None)])
    docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) toxic").where("doc_id < 400").write.parquet(str(tmp_path / "labels.parquet"))
    left = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and {row.doc_id for row in left.collect()} == {i for i in range(400) if i % 4} | {1000}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the public vocabulary files")
def test_all_rows_are_packed(spark):
    docs = table(spark, [(1, PLAIN), (1, PLAIN), (2, None), (None, "no id")])
    starts = pipeline.pack(spark, docs, "").where("start = 0")
    assert sorted((row.doc_id for row in starts.collect()), key=str) == [1, 1, 2, None]


def test_lines_of_tables_with_clashing_columns(spark):
    left = line_dedup.without_repeated_lines(table(spark, [(1, "a line\nown"), (2, "a line\nmine indeed")]))
    assert {row.doc_id: (row.text, row._dropped) for row in left.collect()} == {1: ("a line\nown", "f"), 2: ("mine indeed", "f")}


def test_time_grows_with_the_number_of_matches(spark):
    """Texts full of addresses: spans equal those of a plain search, and twice the text takes about twice as long."""
    seconds = []
    for count in (200, 8_000, 16_000):
        text = " ".join(f"é{i} person{i}@example.com" for i in range(count))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        begun = time.monotonic()
        row = personal_data.find_personal_data(docs).withColumn("left", personal_data.redacted(F.col("text"), F.col("spans"))).first()
        seconds.append(time.monotonic() - begun)
        assert [(s.start, s.end) for s in row.base] == [m.span() for m in re.finditer(r"person\d+@example\.com", text)]
        assert row.left.count("[email]") >= count and "@" not in row.left
    assert seconds[2] < 3 * seconds[1] + 2
