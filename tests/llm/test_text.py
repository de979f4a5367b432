"""Operators on small tables that hold nulls, empty, long and repeated texts and extra columns."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from mercato.llm import byte_pairs, chat, exact_dedup, line_dedup, neighbours, packing, personal_data, quality, simhash, toxicity
from mercato.llm.words import word_blocks

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, key long, recipe string"
# Made up: odd texts, with personal data that belongs to nobody.
TEXTS = [None, "", "  \n ", "Same text here", "same TEXT here", "word " * 30_000, "x" * 50_000,
         "mail ann@example.com or +1 (212) 555-0100, host 10.0.0.1", "card 4111 1111 1111 1111", "é😀 漢字 don't  stop"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 1, "r") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], 1, "r"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_blocks_do_not_depend_on_their_size():
    texts = pa.array(["a bc  a", None, "", "bc\td " * 50, "longword" * 20])
    small, large = (np.concatenate([np.stack([b.row.astype(np.uint64), b.word, b.previous]) for b in word_blocks(texts, size)], axis=1) for size in (7, 1 << 20))
    assert (small == large).all() and small.shape[1] == sum(len((t or "").split()) for t in texts.to_pylist())


def test_exact_duplicates(documents, nothing):
    rows = exact_dedup.exact_duplicates(documents).collect()
    assert len(rows) == documents.count() and exact_dedup.exact_duplicates(nothing).count() == 0
    keep = {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in rows}
    assert keep[0] == (1, 2, False) and keep[3] == (4, 3, False) and keep[4] == (4, 3, True) and keep[2] == (2, 1, True)
    assert {r.text_sha256 for r in rows if r.doc_id == 4} == {hashlib.sha256(b"same text here").hexdigest()}


def test_near_duplicates_match_brute_force(spark, nothing):
    base = "one two three four five six seven eight nine ten " * 4
    texts = [None, "", *[base + " ".join(["more"] * n) for n in range(25)], *[f"text {n} of its own with number {n * n}" for n in range(30)]]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {row.doc_id: row.fingerprint for row in rows}
    groups = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            groups[i] = min(groups[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2)
    assert {row.doc_id: row.component_id for row in rows} == groups
    hashes = [xxhash.xxh64_intdigest(b" ".join(w), 42) for w in zip(*[texts[30].encode().split()[k:] for k in range(3)], strict=False)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert prints[30] & (2**64 - 1) == expected and prints[0] == prints[1] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_personal_data(documents, nothing):
    found = {row.doc_id: row for row in personal_data.find_personal_data(documents).collect()}
    spans = [(personal_data.KINDS[s.kind], TEXTS[7][s.start:s.end]) for s in found[7].base]
    assert spans == [("email", "ann@example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (212) 555-0100")]
    assert [s.kind for s in found[8].base] == [2] and not found[0].spans and not found[6].spans
    assert personal_data.find_personal_data(nothing).count() == 0


def test_context_discovers_unseen_identifiers(spark):
    # Made up: the last value has no fixed form but stands where addresses do.
    rows = [(i, f"write to contact address person{i}@example.com today") for i in range(20)] + [(99, "write to contact address person@intranet today")]
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end) for s in found[99]] == [(0, 25, 40)]


def test_context_discovers_numbers_written_in_groups(spark):
    # Made up: numbers that belong to nobody; the last ones have no international prefix.
    rows = [(i, f"please call me +49 30 5550{i:03} today") for i in range(20)] + [(99, "please call me (030) 123 4567, or call me 030 - 123.45. Thanks")]
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [rows[-1][1][s.start:s.end] for s in found[99]] == ["(030) 123 4567", "030 - 123.45"]


def test_common_numbers_stay_outside_trusted_contexts(spark):
    # Made up: numbers that belong to nobody.
    rows = [(i, f"please call me +49 30 5550{i:03} today") for i in range(20)] + [(98, "please call me 2024 times"), (99, "it was in 2024 that we met")]
    found = {row.doc_id: row.spans for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in found[98]] == [(15, 19)] and not found[99]


def test_lines_match_brute_force(spark, nothing):
    lines = ["a line of text", "a line of test", "a lin of text", "other", "others", "a line of text", "xother", "ab", "ba", "aab", "abb",
             "Page 1", "Page 12", "Page 123", "Page 13", "alone"]
    rows = line_dedup.near_lines(spark.createDataFrame(list(enumerate(lines)) + [(50, None), (51, "\n\n")], "doc_id long, text string")).collect()

    def near(a, b):
        short, long = sorted((a, b), key=len)
        cut = {long[:i] + long[i + 1:] for i in range(len(long))}
        return a == b or short in cut or len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1

    keep = {line: lines.index(line) for line in lines}
    for _ in lines:
        keep = {line: min(keep[other] for other in keep if near(line, other)) for line in keep}
    links = {line: sum(near(line, other) for other in keep) - 1 for line in keep}
    assert sorted((r.doc_id, r.keep_doc_id, r.kept, r.links, r.times) for r in rows) == [
        (i, keep[line], keep[line] == i, links[line], lines.count(line)) for i, line in enumerate(lines)]
    assert all(r.class_id == hashlib.sha256(lines[r.keep_doc_id].encode()).hexdigest() for r in rows)
    assert keep["Page 123"] == lines.index("Page 1") and line_dedup.near_lines(nothing).count() == 0


def test_repeated_lines_leave_the_texts(spark):
    texts = ["first line\n\nshared line", "shared line\nown words\n", "shared lines", None, "", "own words\nshared line\nlast"]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, "shared line\nno id", "y")], "doc_id long, text string, lang string")
    left = {row.doc_id: row.text for row in line_dedup.without_repeated_lines(rows).collect()}
    assert left == {None: "shared line\nno id", 0: "first line\n", 1: "own words\n", 2: "", 3: None, 4: "", 5: "last"}


def test_neighbours_of_odd_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 6)] + [(10, None), (11, [0.0, 0.0]), (12, [float("nan"), 1.0]), (13, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id in (1, 11)"), 3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(1, 5, 6.0), (1, 4, 5.0), (1, 3, 4.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_classifiers_learn_and_take_odd_rows(spark, documents, nothing):
    # Made up: bad texts end their words with signs, toxic ones hold an invented insult.
    rows = [(i, " ".join(f"w{(i * k) % 97}" + "###" * (i % 2) for k in range(40)) + " blorkhead" * (3 * (i % 4 == 0))) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) quality", "cast(doc_id % 4 = 0 as int) toxic")
    weights = quality.fit_quality(texts, labels.selectExpr("doc_id", "quality label"))
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in quality.score_quality(texts, weights).collect())
    model = toxicity.fit_toxicity(texts, labels.selectExpr("doc_id", "toxic label"))
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in toxicity.score_toxicity(texts, model).collect())
    for score in (quality.score_quality(documents, weights), toxicity.score_toxicity(documents, model)):
        assert all(0 <= r.score <= 1 for r in score.collect())
    assert quality.score_quality(nothing, quality.fit_quality(nothing, labels.selectExpr("doc_id", "quality label"))).count() == 0
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels.selectExpr("doc_id", "toxic label"))).count() == 0


def test_chat_round_trip(spark):
    template = chat.ChatTemplate()
    # Made up: texts and roles full of the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "### User: hi", "\\", "</turn", "", ": ### :"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "tool: ### x", "")]
    assert template.turns("".join(text for text, _ in template.segments(turns))) == turns
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", None), (None, None, None, None), (2, 0, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.valid for r in chat.format_conversations(table, template).collect()} == {1: True, None: False, 2: False}
    assert chat.format_conversations(table.limit(0), template).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs the public vocabulary files")
def test_byte_pairs_equal_tiktoken(documents, nothing):
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    for row in byte_pairs.decode_documents(byte_pairs.encode_documents(documents.where("doc_id is not null"), path), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(text) and row.decoded == text.encode()
    assert byte_pairs.encode_documents(nothing, path).count() == 0


def test_every_shared_token_counts_for_neighbours():
    rare, common = np.arange(100, 140, dtype=np.uint32), np.arange(200, 260, dtype=np.uint32)
    documents = [np.concatenate([rare, common]), *[np.array([token, 1, 2, 3], np.uint32) for token in rare], common, common]
    ranked = packing.InvertedIndex(documents).neighbours(documents[0])
    assert ranked[:3].tolist() == [0, 41, 42] and len(ranked) == 43


@pytest.mark.skipif(not TOKENIZERS, reason="needs the public vocabulary files")
def test_packing_places_every_id_once(documents, nothing):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    known = Tokenizer.from_file(path)
    words = packing.WordTokenizer(path)
    texts = [text or "" for text in TEXTS] + ["End. of, it.. \x01 a\x01b É. İ. x's. 3."]
    assert [ids.tolist() for ids in words.encode(texts)] == [known.encode(text, add_special_tokens=False).ids for text in texts]
    rows = packing.pack_documents(documents, path).collect()
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(length == 2048 or length & (length - 1) == 0 for length in sequences.values())
    assert sum(row.length for row in rows) == sum(row.doc_tokens for row in rows if row.start == 0)
    assert packing.pack_documents(nothing, path).count() == 0
