import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import types as T

from ledgerlens.llm import phrases
from ledgerlens.llm.phrases import Automaton, Counts, compose, fold, mine_phrases, summed, unfold

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("rank", T.StringType())])


def plain(rows, least, longest=4, covered=80, top=2000):
    """The definition, phrase by phrase."""
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        good = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in good.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i:i + n]] = max(around[p[i:i + n]], a)
        rest = []
        for p, a in good.items():
            cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * around[p] < covered * a:
                rest.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(rest)[:top], 1)]
    return sorted(out)


def made_up_rows(seed=0, docs=120):
    rng = random.Random(seed)
    words = ["a", "B", "of", "the", "é", "x\ty", "New", "york", "Ü", "z" * 300, "in", "no.", "end,", "q r"]
    text = lambda: " ".join(rng.choice(words[:rng.randrange(2, 15)]) for _ in range(rng.randrange(0, 60)))
    rows = [(i, text(), rng.choice(["en", "de", None, "und"]), "x") for i in range(docs)]
    return [*rows, *rows[:9], (None, None, "en", None), (7, "", None, "y"), (8, "the new york of\n" * 200, "en", None)]


@pytest.mark.parametrize("block", [1 << 22, 50])
def test_equals_the_definition_however_text_is_cut(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "SLICE", 4 * block)
    rows = made_up_rows()
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 5)
    few = mine_phrases(spark.createDataFrame(rows, SCHEMA), least=5, top=3)
    assert sorted(map(tuple, few.collect())) == plain(rows, 5, top=3)
    pairs = mine_phrases(spark.createDataFrame(rows, SCHEMA), least=5, longest=2)
    assert sorted(map(tuple, pairs.collect())) == plain(rows, 5, longest=2)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rare_pairs_are_not_sent_as_text(spark):
    docs = spark.createDataFrame([("en", f"the end of part{i}") for i in range(40)], "lang string, text string")
    frequent = phrases._pair_map(phrases._pair_hashes(docs, "text", 3), 30)
    sent = phrases._shards(docs, "text", 4, 3, frequent).filter("level > 1").collect()
    assert {p for row in sent for p in unfold(Automaton(row.automaton)).texts()} == {b"the end", b"end of", b"the end of"}


def test_automaton_keeps_phrases_and_shares_endings():
    rng = random.Random(1)
    words = [b"", *(bytes([97 + i]) for i in range(8))]
    found = Counter(tuple([*(rng.randrange(1, 9) for _ in range(n)), *[0] * (4 - n)])
                    for n in (rng.randrange(1, 5) for _ in range(3000)))
    counts = Counts(words, *summed(np.array([*found], np.int32), np.array([*found.values()])))
    whole = Automaton(fold(counts))
    assert dict(zip(unfold(whole).texts(), unfold(whole).counts.tolist())) == dict(zip(counts.texts(), counts.counts.tolist()))
    assert len(whole.sizes) < len(np.unique(counts.phrases[:, :3], axis=0)) + 2
    starts = unfold(whole, beginnings=True)
    assert all(n == sum(c for q, c in found.items() if q[:len(p)] == p) for p, n in
               ((tuple(x for x in row if x), n) for row, n in zip(starts.phrases.tolist(), starts.counts.tolist())))
    some = Counts(words, counts.phrases[::7], counts.counts[::7] * 0 + 1)
    answer = compose(Automaton(fold(some)), whole)
    known = dict(zip(counts.texts(), counts.counts.tolist()))
    assert dict(zip(answer.texts(), answer.counts.tolist())) == {t: known[t] for t in some.texts()}
