"""The smoothed model: probabilities sum to one, and good text is told from junk."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import kneser_ney
from ledgerlens.llm.arrow import text_bytes
from ledgerlens.llm.kneser_ney import ORDER, fold_repeats, gram_chances, gram_counts, judge_by_perplexity
from ledgerlens.llm.letters import BITS, DITTO, SYMBOLS, TABLE
from ledgerlens.llm.queries import perplexity_verdicts
from tests.conftest import data_root


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([("en", "the cat sat on the mat, the end"), ("de", "der")], "lang string, text string")
    every = spark.range(SYMBOLS ** ORDER).select(F.col("id").cast("int").alias("gram"), F.explode(F.array(
        F.lit("en"), F.lit("de"))).alias("lang"))
    counts = every.join(F.broadcast(gram_counts(docs)), ["lang", "gram"], "left").fillna(0, "n")
    sums = gram_chances(counts).groupBy("lang", F.shiftright("gram", BITS)).agg(F.sum("chance").alias("all"), F.count("*").alias("n"))
    got = {r.lang: r for r in sums.groupBy("lang").agg(F.count("*").alias("contexts"), F.min("n").alias("letters"),
                                                       F.max(F.abs(F.col("all") - 1)).alias("off")).collect()}
    assert set(got) == {"en", "de"}
    for r in got.values():
        assert r.contexts == SYMBOLS ** (ORDER - 1) and r.letters == SYMBOLS and r.off < 1e-9


def plain_perplexity(trusted: list[str], text: str) -> float:
    """The same model, from dictionaries."""
    def sequences(t: str) -> list[tuple[int, ...]]:
        letters = [0] * (ORDER - 1) + [int(TABLE[b]) for b in t.encode()]
        return [tuple(letters[i:i + ORDER]) for i in range(len(letters) - ORDER + 1)]
    levels = [Counter(g for t in trusted for g in sequences(t))]
    for _ in range(ORDER - 1):
        levels.append(Counter(g[1:] for g in levels[-1]))

    def chance(gram: tuple[int, ...]) -> float:
        if not gram:
            return 1 / SYMBOLS
        counts = levels[ORDER - len(gram)]
        n = Counter(counts.values())
        y = n[1] / max(n[1] + 2 * n[2], 1)
        cut = [0.0] + [max(0.1, min(i, i - (i + 1) * y * n[i + 1] / n[i] if n[i] else 0.5)) for i in (1, 2, 3)]
        after = [counts[(*gram[:-1], s)] for s in range(SYMBOLS)]
        if not sum(after):
            return chance(gram[1:])
        cuts = [min(cut[min(c, 3)], c) for c in after]
        return (after[gram[-1]] - cuts[gram[-1]] + sum(cuts) * chance(gram[1:])) / sum(after)
    asked = sequences(text)
    return 2 ** (-sum(math.log2(chance(g)) for g in asked) / len(asked))


def test_perplexity_equals_plain_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", 40)
    english = ["the cat sat on the mat", "a dog and the cat ran to town", "then the end came, at last"]
    german = ["der Hund und die Katze", "das Ende der Welt"]
    rows = [(i, lang, t) for i, (lang, t) in enumerate(
        [*[("en", t) for t in english], *[("de", t) for t in german], ("en", "the hat #12 sat"), ("de", "the hat #12 sat"),
         ("fr", "le chat"), (None, "the cat"), ("en", "")])] + [(None, "en", "cats on mats"), (0, "en", "zebra")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    # keys of another type, one unknown and one null
    trusted = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 4, 4, 99, None)], "doc_id int")
    known = {"en": [*english, "zebra"], "de": german}
    want = [(i, lang or "", plain_perplexity(known[lang], t) if lang in known and t else None) for i, lang, t in rows]
    got = [(r.doc_id, r.lang, r.perplexity) for r in judge_by_perplexity(docs, trusted).collect()]

    def order(r: tuple) -> tuple:
        return r[0] is None, r[0] or 0, r[1], r[2] or 0
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=order), sorted(want, key=order)):
        assert a == (*b[:2], b[2] and pytest.approx(b[2], rel=1e-5))


def test_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = perplexity_verdicts(spark, folder).join(labels, "doc_id").collect()
    good, bad = [r for r in rows if r.quality], [r for r in rows if not r.quality]
    assert sum(r.kept for r in good) > 0.985 * len(good)
    assert sum(not r.kept for r in bad) > 0.5 * len(bad)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kinds = defaultdict(list)
    for r in texts.join(labels.filter("quality = 0"), "doc_id").collect():
        words = r.text.lower().split()
        repeats = sum(a == b for a, b in zip(words, words[1:])) > 0.3 * len(words)
        kinds["repeated words" if repeats else "bars" if r.text.count("|") > 0.3 * len(words) else "marks"].append(r.doc_id)
    dropped = {r.doc_id for r in bad if not r.kept}
    assert len(kinds) == 3
    for kind, ids in kinds.items():
        assert len(dropped.intersection(ids)) > 0.95 * len(ids), kind


def test_repeated_words_are_one_symbol():
    texts = pa.array(["the the, The dog", None, "dog dogs", "dog", "dog été ÉTÉ\nété été"])
    raw, offsets = fold_repeats(*text_bytes(texts))
    got = [raw[i:j].tobytes().replace(bytes([DITTO]), b"=").decode() for i, j in zip(offsets, offsets[1:])]
    assert got == ["the== dog", "", "dog dogs", "dog", "dog été ÉTÉ\nété="]


def test_odd_rows(spark):
    rows = [(i, "en", "the cat and the dog " * 5) for i in range(20)]
    rows += [(20, None, "x"), (21, "en", None), (22, "en", ""), (23, "fr", "le"), (24, "en", "#|#|" * 40000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "1 AS key")
    got = {r.doc_id: r for r in judge_by_perplexity(docs, docs.filter("doc_id < 10")).collect()}
    assert len(got) == 25 and all(got[i].kept for i in (*range(20), 20, 23))
    assert not any(got[i].kept for i in (21, 22, 24)) and got[21].perplexity is None
    assert judge_by_perplexity(docs.limit(0), docs).count() == 0
