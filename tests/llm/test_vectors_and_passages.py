"""Repeated passages, whitening and token alignment against brute-force versions on small, odd tables."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercato.llm import repeated_passages, token_alignment, whitening
from mercato.llm.suffixes import repeated_starts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_repeated_starts_match_counted_strings():
    rng = random.Random(3)
    for trial in range(150):
        length = rng.choice([2, 3, 9, 20, 40])
        alphabet = b"ab\0" if trial % 2 else b"abcdefgh"
        texts = [bytes(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(rng.randint(1, 12))]
        texts.append(texts[0][:40] + b"x" + texts[-1][5:])
        counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
        expected = [i + length <= len(text) and counts[text[i : i + length]] > 1 for text in texts for i in range(len(text))]
        assert repeated_starts(texts, length).tolist() == expected


def without_repeats(texts: list[bytes], length: int) -> list[tuple]:
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    found = []
    for text in texts:
        marks = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                marks[i : i + length] = b"\1" * length
        starts = sum(1 for i, mark in enumerate(marks) if mark and (not i or not marks[i - 1]))
        found.append((len(text), sum(marks), starts, bytes(byte for byte, mark in zip(text, marks, strict=True) if not mark)))
    return found


@pytest.mark.parametrize("crowded", [1, 4000])
def test_repeated_passages(spark, monkeypatch, crowded):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5))) for _ in range(30)]
    texts = [None, "", "x" * 700, "ab" * 300, "xy" * 20, *[" ".join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(40)]]
    for _ in range(40):
        first, second = rng.choice(texts[5:]), rng.choice(texts[5:])
        at = rng.randint(0, len(first))
        texts.append(first[at : at + rng.randint(10, 300)] + second[rng.randint(0, len(second)) :])
    rows = [(i, text, "clash") for i, text in enumerate(texts + texts[10:14])] + [(7, texts[7], None), (None, texts[9], None)]
    monkeypatch.setattr(repeated_passages.repeated_spans, "__defaults__", (crowded,))
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = repeated_passages.without_repeats(table, 50).collect()
    got = [(row.doc_id, row.n_bytes, sum(cut.end - cut.start for cut in row.removed), len(row.removed), bytes(row.kept)) for row in found]
    expected = [(row[0], *one) for row, one in zip(rows, without_repeats([(row[1] or "").encode() for row in rows], 50), strict=True)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert repeated_passages.without_repeats(table.limit(0), 50).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(60, 5)) * [3, 2, 1, 1, 0]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [1.0]]
    rows = list(enumerate([*vectors, vectors[0], vectors[0], *odd])) + [(None, vectors[1])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=16)
    result = {row.vec_id: row for row in found.rows.collect()}
    assert len(result) == 63 and found.count == 60 and len(found.explained) == 4 and found.identity_error < 1e-9
    grid = np.floor(np.array(vectors) * 64) + 1_000_000
    assert found.sums == grid.sum(axis=0).tolist() and result[0].grid == grid[0].tolist()
    white = np.array([result[i].whitened for i in range(60)])
    assert np.abs(white.T @ white / 60 - np.eye(4)).max() < 1e-9 and result[60].whitened == result[0].whitened
    values = np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1]
    assert np.allclose(found.explained, values[:4] / values.sum())
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    assert same.rows.first().whitened == []
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).rows.count() == 0


def aligned(words: token_alignment.AlignedWords, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of whole texts, offset by offset."""
    first = words.first.encode(f" {text}", add_special_tokens=False).ids if text else []
    second = words.second.encode(text) if text else []
    sides = [(first, words.first_bytes), (second, words.second_bytes)]
    if {b"".join(names[i] for i in ids) for ids, names in sides} != {f" {text}".encode()}:
        return []
    ends = [np.cumsum([len(names[i]) for i in ids]) for ids, names in sides]
    shared = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
    cuts = [[0, *(np.searchsorted(side, shared) + 1).tolist()] for side in ends]
    return [(first[a:b], second[c:d]) for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:], strict=False)]


@pytest.mark.skipif(not TOKENIZERS, reason="needs vocabulary files")
def test_token_alignment(spark, data_dir):
    files = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
    texts = [None, "", " ", "a ", "  two  spaces ", "line\n next\r\n\tx", "▁x and ▁", "<s> <|endoftext|> </s>", "漢字かな混じり文。です", "é ① ﬁ 😀", "don't" * 50, "\x00\x1c a　 b"]
    texts += [row.text for row in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(60).collect()]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[-1], (None, "no id", None)], "doc_id long, text string, block string")
    found = token_alignment.weigh_links(token_alignment.align_documents(table, *files)).collect()
    words = token_alignment.AlignedWords(*files)
    expected = [(row[0], aligned(words, row[1])) for row in [*rows, rows[-1], (None, "no id")]]
    counts, best = Counter(), defaultdict(int)
    for _, groups in expected:
        counts.update({(a, b) for first, second in groups for a in first for b in second})
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    wanted = []
    for doc_id, groups in expected:
        links = [(a, b) for first, second in groups for a in first for b in second]
        text = ";".join(f"{','.join(map(str, first))}|{','.join(map(str, second))}" for first, second in groups)
        wanted.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), text,
                       sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links)))
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
