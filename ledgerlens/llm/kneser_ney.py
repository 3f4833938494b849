"""Quality by perplexity under an n-gram model of trusted text.

The model predicts letters (folded to 64 symbols) from the three before them,
with interpolated modified Kneser-Ney smoothing, one model for each language.
A word that repeats the one before counts as a single symbol of its own: by its
letters it would be as likely as any word, however often it comes in a row.
Counts, continuation counts and chances are Spark tables dealt out by sequence
and context, and stay on the cluster.  Documents travel once, to the block that
their key names.  Each block asks for the sequences that its texts hold; joined
to the counts, they come back with their chances, and the block adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import pieces, text_bytes
from ledgerlens.llm.hashing import WORD, words
from ledgerlens.llm.letters import BITS, DITTO, SYMBOLS, grams
from ledgerlens.session import ensure_checkpoint_dir

ORDER = 4
BATCH_BYTES = 4 << 20
#: Text that asks for its chances together; one task holds it.
BLOCK_BYTES = 16 << 20


def fold_repeats(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with one ``DITTO`` for each word that repeats the one before, and for what parts the two."""
    start, word, doc = words(raw, offsets)
    again = np.flatnonzero((word[1:] == word[:-1]) & (doc[1:] == doc[:-1])) + 1
    if not len(again):
        return raw, offsets
    ends = np.append(start[1:], len(raw))
    letters = WORD[raw] > 0
    repeated, followed = np.zeros((2, len(raw) + 1), np.int8)
    for change, at in ((repeated, again), (followed, again - 1)):
        change[start[at]] += 1
        change[ends[at]] -= 1
    gone = np.where(letters, np.cumsum(repeated[:-1]), np.cumsum(followed[:-1])) > 0
    gone[start[again]] = False
    raw = raw.copy()
    raw[start[again]] = DITTO
    return raw[~gone], offsets - np.append(0, np.cumsum(gone))[offsets]


def ditto_grams(raw: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """``grams`` after ``fold_repeats``; each ``DITTO`` of a run follows the word itself, not the one before it."""
    raw, offsets = fold_repeats(raw, offsets)
    code, doc = grams(raw, offsets, order)
    ditto = raw == DITTO
    at = np.arange(len(raw))
    at[1:][ditto[1:] & ditto[:-1]] = 0
    return code[np.maximum.accumulate(at)], doc


def gram_counts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each sequence of ``order`` letters occurs in ``text``, by ``lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            code, doc = grams(*text_bytes(batch["text"]), order)
            names = batch["lang"].dictionary_encode()
            lang = names.indices.to_numpy()[doc].astype(np.int64)
            found, n = np.unique(lang << (BITS * order) | code, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(found >> (BITS * order))),
                 pa.array((found & ((1 << (BITS * order)) - 1)).astype(np.int32)), pa.array(n)], ["lang", "gram", "n"])
    return docs.select("lang", "text").mapInArrow(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


def smoothed(counts: DataFrame) -> DataFrame:
    """``own`` share of each sequence after its discount, and the ``rest`` its context leaves.

    Sequences with a count of zero have no share of their own; languages
    without any count drop out.  Discounts of sequences seen once, twice and
    more come from the numbers of sequences seen one to four times.
    """
    seen = [F.count_if(F.col("n") == i).cast("double") for i in range(1, 5)]
    rare = counts.groupBy("lang").agg(F.max("n").alias("most"), *[s.alias(f"n{i}") for i, s in enumerate(seen, 1)])
    y = F.col("n1") / F.greatest(F.col("n1") + 2 * F.col("n2"), F.lit(1.0))
    # too few sequences for an estimate: the usual half
    discounts = [F.greatest(F.lit(0.1), F.least(F.lit(float(i)), F.coalesce(
        F.when(F.col(f"n{i}") > 0, i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}")), F.lit(0.5))))
        for i in (1, 2, 3)]
    rare = rare.where("most > 0").select("lang", *[d.alias(f"d{i}") for i, d in enumerate(discounts, 1)])
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    # one row for each language, so counts stay spread and are next dealt out by context
    cut = counts.join(F.broadcast(rare), "lang").select(
        "lang", "gram", "n", F.least(cut, F.col("n").cast("double")).alias("cut"), F.shiftright("gram", BITS).alias("context"))
    context = Window.partitionBy("lang", "context")
    total = F.sum("n").over(context)
    return cut.select("lang", "gram", F.coalesce(F.try_divide(F.col("n") - F.col("cut"), total), F.lit(0.0)).alias("own"),
                      F.coalesce(F.try_divide(F.sum("cut").over(context), total), F.lit(1.0)).alias("rest"))


def gram_chances(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``chance`` of the last letter of each sequence in ``counts`` after the letters before it.

    ``counts`` has ``lang``, ``gram`` and ``n``, which is zero for sequences
    that are asked for but do not occur in trusted text.
    """
    own = smoothed(counts)
    if order == 1:
        return own.select("lang", "gram", (F.col("own") + F.col("rest") / SYMBOLS).alias("chance"))
    shorter = F.col("gram").bitwiseAND((1 << (BITS * (order - 1))) - 1).alias("shorter")
    # lower orders count the different letters before a sequence
    fewer = counts.groupBy("lang", shorter).agg(F.count_if(F.col("n") > 0).alias("n")).withColumnRenamed("shorter", "gram")
    lower = gram_chances(fewer, order - 1).select("lang", F.col("gram").alias("shorter"), F.col("chance").alias("lower"))
    return own.withColumn("shorter", shorter).join(lower, ["lang", "shorter"]).select(
        "lang", "gram", (F.col("own") + F.col("rest") * F.col("lower")).alias("chance"))


def ask_chances(texts: pa.Table, trusted: pa.Table) -> pa.Table:
    """Sequences in a block's ``texts``, with the block and their count in ``trusted`` ones as one number, ``place``."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int32()), ("place", pa.int64())])
    if not texts.num_rows:
        return schema.empty_table()
    good = pc.is_in(texts["key"], value_set=trusted["key"].combine_chunks()).to_numpy()
    names = texts["lang"].combine_chunks().dictionary_encode()
    texts = texts.select(["text"]).append_column("good", pa.array(good)).append_column("lang", names.indices)
    found, counts = [], []
    for batch in pieces(texts.to_batches(), "text", BATCH_BYTES):
        code, doc = ditto_grams(*text_bytes(batch["text"]), ORDER)
        lang = batch["lang"].to_numpy().astype(np.int64) << (BITS * ORDER)
        good = batch["good"].to_numpy(zero_copy_only=False)
        some, n = np.unique((lang[doc] | code) << 1 | good[doc], return_counts=True)
        found.append(some >> 1)
        counts.append(n * (some & 1))
    found, at = np.unique(np.concatenate(found), return_inverse=True)
    n = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
    return pa.Table.from_arrays(
        [names.dictionary.take(pa.array(found >> (BITS * ORDER))).cast(pa.string()),
         pa.array((found & ((1 << (BITS * ORDER)) - 1)).astype(np.int32)), pa.array(n)], schema=schema)


def add_chances(texts: pa.Table, chances: pa.Table) -> pa.Table:
    """``key``, ``lang``, ``filled`` and ``perplexity`` of a block's ``texts``, from the ``bits`` of their sequences."""
    parts = []
    bits = np.zeros(SYMBOLS ** ORDER, np.float32)
    for lang in pc.unique(texts["lang"]):
        mine = texts.filter(pc.equal(texts["lang"], lang))
        known = chances.filter(pc.equal(chances["lang"], lang))
        # every sequence of these texts is among them, so what other languages left is never read
        bits[known["gram"].to_numpy()] = known["bits"].to_numpy()
        for batch in pieces(mine.to_batches(), "text", BATCH_BYTES):
            code, doc = ditto_grams(*text_bytes(batch["text"]), ORDER)
            size = np.bincount(doc, minlength=batch.num_rows)
            mean = np.bincount(doc, bits[code], batch.num_rows) / np.maximum(size, 1)
            parts.append(pa.table({
                "key": batch["key"], "lang": batch["lang"], "filled": pa.array(size > 0),
                "perplexity": pa.array(2 ** -mean, mask=(size == 0) | (known.num_rows == 0))}))
    return pa.concat_tables(parts)


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``perplexity`` of each of ``docs`` (``key``, ``lang``, ``text``) under the texts whose keys ``trusted`` holds.

    It is null for an empty text and for a language without trusted text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES

    def block(name: Column) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int").alias("block")

    # documents without a key are never trusted and may lie anywhere
    texts = docs.select(block(F.coalesce(F.col("key").cast("string"), "text")), "key", "lang", "text").groupBy("block")
    keys = trusted.select(block(F.col("key").cast("string")), "key").groupBy("block")

    def ask(key: tuple[pa.Scalar, ...], mine: pa.Table, chosen: pa.Table) -> pa.Table:
        asked = ask_chances(mine, chosen)
        return asked.set_column(2, "place", pc.add(asked["place"], key[0].as_py() << 32))

    def add(mine: pa.Table, chances: pa.Table) -> pa.Table:
        return add_chances(mine, chances)

    # block and count are one column: both uses below then read the same shuffled rows, and texts are read once for them
    asked = texts.cogroup(keys).applyInArrow(
        ask, "lang string not null, gram int not null, place long not null").repartition("lang", "gram")
    counts = asked.groupBy("lang", "gram").agg(F.sum(F.col("place").bitwiseAND(F.lit((1 << 32) - 1))).alias("n"))
    chances = asked.join(gram_chances(counts), ["lang", "gram"]).select(
        F.shiftright("place", 32).cast("int").alias("block"), "lang", "gram", F.log2("chance").cast("float").alias("bits"))
    schema = T.StructType([docs.schema["key"], docs.schema["lang"], T.StructField("filled", T.BooleanType()),
                           T.StructField("perplexity", T.DoubleType())])
    return texts.cogroup(chances.groupBy("block")).applyInArrow(add, schema)


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame, quantile: float = 0.95, slack: float = 1.25,
                        key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` of each document.

    ``trusted`` holds the keys of the documents to learn from.  A document is
    kept up to ``slack`` times the ``quantile`` of its language's trusted
    perplexities.  Where nothing can be measured (empty text, language without
    trusted text) the perplexity or threshold is null and the document is
    dropped if empty, else kept.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(lang, F.lit("")).alias("lang"),
                         F.coalesce(text, F.lit("")).alias("text"))
    chosen = trusted.select(F.col(key).cast(source.schema["key"].dataType).alias("key")).dropna().distinct()
    ensure_checkpoint_dir(docs.sparkSession)
    found = perplexities(source, chosen).checkpoint()
    limits = found.join(chosen, "key", "left_semi").groupBy("lang").agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold"))
    # one row for each language
    return found.join(F.broadcast(limits), "lang", "left").select(
        F.col("key").alias(key), "lang", "perplexity", "threshold",
        (F.col("filled") & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept"))
