"""Counts of the quality rules against plain Python, and their verdicts on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ledgerlens.llm.quality_rules import judge_documents
from ledgerlens.llm.queries import quality_verdicts


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [*zip(words, words[1:], words[2:])]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def got(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words


def test_counts_of_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = quality_verdicts(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = counts(texts[row.doc_id])
        assert got(row) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


@pytest.fixture(scope="module")
def judged(spark):
    # texts made up for the test: plain prose, the same with symbols, and odd rows
    prose = " ".join(f"the w{chr(97 + i % 23)}{chr(97 + i % 19)}x of and" for i in range(120))
    rows = [(i, prose[i:], "en", "a") for i in range(40)]
    rows += [(100, prose.replace(" ", "### "), "en", None), (101, None, None, "b"), (102, "", "en", "c"),
             (103, "a b c a b c x \x0b a b c\n \na\na", "xx", "d"), (104, "word " * 30000, "en", "e"),
             (105, " a\na\r\nb \na\r\nb ", "en", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    return {r.doc_id: r for r in judge_documents(docs).collect()}, {r[0]: r[1] for r in rows}


def test_odd_rows(judged):
    rows, texts = judged
    for i in (100, 101, 102, 103, 104, 105):
        assert got(rows[i]) == counts(texts[i])
    assert all(rows[i].kept for i in range(40) if not rows[i].base_failed)
    assert not any(rows[i].kept for i in (100, 101, 102, 103, 104, 105))


def test_columns_of_any_name_pass_through(spark):
    names = ["_known", "_words", "_text", "_classes", "_row", "_whole", "_lang", "_left0", "a.b", "word_mean"]
    docs = spark.createDataFrame([(1, "some words", "en", *range(len(names)))], ["doc_id", "text", "lang", *names])
    row = judge_documents(docs).first()
    assert [row[n] for n in names] == [*range(len(names))] and row.n_words == 2 and not row.kept


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
