"""Fingerprints of improbable features: windows by brute force, neighbours, and odd rows."""

from __future__ import annotations

import hashlib
from collections import Counter
from math import log2

import numpy as np

from ledgerlens.llm import rare_features
from ledgerlens.llm.queries import edit_fingerprints
from ledgerlens.llm.rare_features import LEVELS, compare_edits, entropy_levels


def test_entropy_of_each_window():
    rnd = np.random.default_rng(2)
    raw = np.concatenate([rnd.integers(0, k, 150) for k in (1, 3, 20, 256)]).astype(np.uint8)
    got = entropy_levels(raw)
    assert len(got) == len(raw) - 63
    for i, level in enumerate(got):
        counts = Counter(raw[i:i + 64].tolist()).values()
        want = -sum(c / 64 * log2(c / 64) for c in counts) * LEVELS / 6
        assert abs(min(want, LEVELS - 1) - level) <= 1.001


def test_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    ids = sorted(texts)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    rows = {r.doc_id: r for r in edit_fingerprints(spark, odd_dir).collect()}
    assert sorted(rows) == ids
    by_text, near_edited, near_next = {}, [], []
    for i, r in rows.items():
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[after[i]][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        if text != texts[after[i]] and len(text) > 500:
            near_edited.append(r.near_edited)
            near_next.append(r.near_next)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert np.median(near_edited) > 0.4 and np.median(near_next) < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, None), (-2, ""), (9, "ab"), (7, "é" * 70000), (8, "é" * 70000)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in compare_edits(docs).collect()}
    assert got[-2].near_next == 1 and got[5].near_next == 0 and got[7].near_next == 1
    assert got[7].fingerprint == got[8].fingerprint and got[9].edited == "a" and got[5].fingerprint == ""


def test_single_and_empty(spark):
    one = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    assert [r.edited for r in compare_edits(one).collect()] == ["abab"]
    assert compare_edits(one.limit(0)).count() == 0


def test_long_chains_are_compared_in_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    chains = [rng.integers(0, 1 << 63, (n, rare_features.FILTER_BITS // 64), dtype=np.uint64) for n in (1, 9, 30)]
    chains.append(np.concatenate([chains[2][::3], chains[1]]))
    whole = [rare_features.likeness(a, b) for a in chains for b in chains]
    monkeypatch.setattr(rare_features, "FILTERS_AT_ONCE", 4)
    assert [rare_features.likeness(a, b) for a in chains for b in chains] == whole
    assert whole[0] == 1 and 0 < whole[1] < 1
