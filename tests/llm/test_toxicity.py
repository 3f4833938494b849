"""Held-out accuracy of the toxicity scores, and odd rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from ledgerlens.llm.arrow import text_bytes
from ledgerlens.llm.queries import toxicity_scores
from ledgerlens.llm.toxicity import features, fit_toxicity, score_toxicity
from tests.conftest import data_root


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(data_root(), "sf0.1")


def test_held_out_labels(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").select("doc_id", "toxic")
    lang = spark.read.parquet(f"{large_dir}/documents.parquet").select("doc_id", "lang")
    rows = toxicity_scores(spark, large_dir).join(labels, "doc_id").join(lang, "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang == "en"]
    toxic, clean = [r for r in held if r.toxic], [r for r in held if not r.toxic]
    assert len(toxic) > 40
    # about one in seventeen documents labelled toxic has nothing in its text that says so
    assert sum(r.predicted for r in toxic) > 0.85 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.01 * len(clean)
    # the other languages have a quarter of the examples or fewer
    for name, least in (("de", 0.7), ("fr", 0.8), ("es", 0.3)):
        held = [r for r in rows if r.held_out and r.lang == name]
        toxic, clean = [r for r in held if r.toxic], [r for r in held if not r.toxic]
        assert sum(r.predicted for r in toxic) >= least * len(toxic), name
        assert sum(r.predicted for r in clean) < 0.03 * len(clean), name


def test_beginnings_of_words():
    texts = pa.array(["un", "unkind", "unkindly", None, "unk ind"])
    found = [set() for _ in texts]
    for slots, docs in features(*text_bytes(texts)):
        for slot, doc in zip(slots.tolist(), docs.tolist()):
            found[doc].add(slot)
    assert [len(x) for x in found] == [1, 3, 4, 0, 3]
    assert len(found[1] & found[2]) == 2 and not found[1] & found[4]


def test_odd_rows(spark):
    # made-up examples: "bad" marks the toxic ones
    rows = [(f"w{i} x{i % 7} y{i % 5}" + (" Bad!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    weights = fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("q", None)], "text string, label int"))
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "so bad, it is", None), (4, "fine " * 50000, "d")],
                                 "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in score_toxicity(docs, weights).collect()}
    assert got[1] == got[2] < 0.5 and got[3] > 0.5 and 0 <= got[4] < 0.5


def test_without_examples(spark):
    empty = spark.createDataFrame([], "text string, label int")
    weights = fit_toxicity(empty)
    assert score_toxicity(empty, weights).count() == 0
