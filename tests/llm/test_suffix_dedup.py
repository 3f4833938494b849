"""Removal of repeated strings against a plain scan of every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm.queries import repeated_text_removal
from ledgerlens.llm.suffix_dedup import cut_pieces, remove_repeats, suffix_array


def plain(texts, length=50):
    """Kept bytes and number of removed runs of each document, smallest key first."""
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        own = [data[i:i + length] for i in range(len(data) - length + 1)]
        for i, window in enumerate(own):
            if window in seen:
                gone[i + 1:i + 1 + length] = True
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        out[key] = len(data), len(data) - len(kept), int((gone[1:] > gone[:-1]).sum()), kept
    return out


def test_suffix_array_of_short_strings():
    rnd = np.random.default_rng(3)
    for _ in range(200):
        s = rnd.integers(1, 4, rnd.integers(0, 40))
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_all_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    want = plain(texts)
    rows = repeated_text_removal(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, removed, runs, kept = want[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (n, removed, runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_made_up_overlaps(spark):
    # texts made up for the test: shared passages, repeats inside a text, periodic text and odd rows
    rnd = random.Random(8)
    passages = ["".join(rnd.choice("abé ") for _ in range(rnd.randrange(40, 160))) for _ in range(12)]
    rows = [(3 * i, "".join(rnd.choice(passages)[rnd.randrange(20):] for _ in range(rnd.randrange(5))))
            for i in range(80)]
    rows += [(1, None), (2, ""), (4, "ab" * 400), (5, "ab" * 300), (7, "x" * 49), (8, "x" * 50), (10, "x" * 51)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS spans")
    want = plain(dict(rows))
    got = remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        n, removed, runs, kept = want[r.doc_id]
        assert (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed)) == (n, removed, runs)
        assert bytes(r.kept) == kept


@pytest.mark.parametrize("length", [16, 50, 300, 1000])
def test_lengths(spark, length):
    # texts made up for the test: shared passages longer and shorter than the length, and runs of one or a few letters
    rnd = random.Random(length)
    passages = ["".join(rnd.choice("abcdé ") for _ in range(rnd.randrange(length // 2, 3 * length))) for _ in range(9)]
    passages += [" " * 3 * length, "ab" * length, "- - _" * length]
    rows = [(i, "".join(rnd.choice(passages)[rnd.randrange(20):] for _ in range(rnd.randrange(6)))) for i in range(60)]
    want = plain(dict(rows), length)
    for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length).collect():
        n, removed, runs, kept = want[r.doc_id]
        assert (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) == (n, removed, runs, kept)


def test_other_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame([], "doc_id long, text string"), 15)


def test_runs_are_sent_as_one_piece(spark):
    for text in (b" " * 200_000, b"ab" * 100_000, b"- - _" * 40_000):
        assert len(cut_pieces(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 50)[0]) < 20
    rows = [(i, f"{i} begins{' ' * 300_000}{i} ends") for i in range(24)]
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and all(len(got[i]) < 120 for i in range(1, 24))


def test_very_long_text(spark):
    # random letters made up for the test; the copied stretch crosses a slice of the long text
    rnd = random.Random(5)
    long, before, after = (bytes(rnd.choices(range(97, 123), k=k)).decode() for k in (9 << 20, 700, 900))
    copied = long[(4 << 20) - 3000:(4 << 20) + 2000]
    docs = spark.createDataFrame([(1, long), (2, before + copied + after), (3, long[-60:])], "doc_id long, text string")
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert bytes(rows[1].kept) == long.encode() and not rows[1].removed
    (span,) = rows[2].removed
    assert span.start in range(698, 701) and span.end - span.start in range(5000, 5005)
    assert rows[3].kept == b""


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
