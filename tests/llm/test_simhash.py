"""SimHash groups against a comparison of every two documents."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerlens.llm.queries import simhash_groups
from ledgerlens.llm.simhash import near_duplicate_groups


def plain_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable id by repeated comparison with all others."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    label = np.arange(len(ids))
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= 3) for v in values]
    changed = True
    while changed:
        new = np.array([label[n].min() for n in near])
        changed = (new != label).any()
        label = new
    return {i: ids[k] for i, k in zip(ids, label)}


def test_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    prints = {i: plain_print(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    rows = simhash_groups(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id])


def test_large_group_of_near_copies(spark):
    # made-up texts: many edits of one text, which chain, and unrelated ones
    rnd = random.Random(5)
    base = [f"w{rnd.randrange(500)}" for _ in range(120)]
    rows = [(i, " ".join(base[:i % 119] + [f"e{i}"] + base[i % 119 + 1:])) for i in range(400)]
    rows += [(1000 + i, " ".join(f"w{rnd.randrange(500)}" for _ in range(30))) for i in range(300)]
    rows += [(2000, None), (2001, ""), (2002, "one"), (2003, "ONE"), (2004, "one two")]
    want = plain_groups({i: plain_print(t) for i, t in rows})
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS component_id")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == want


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
