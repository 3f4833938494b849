"""Toxicity scores by logistic regression on hashed words, their beginnings, word pairs and skip-pairs.

Beginnings tie together the forms and compounds of one stem, each of which may
be too rare to learn from.

The weights are learned online with the follow-the-regularised-leader rule:
each coordinate has its own learning rate, and an L1 penalty keeps only
features with evidence, so the model is a short list that fits a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import pieces, text_bytes
from ledgerlens.llm.hashing import WORD, Stretches, mix, words

SLOTS_LOG2 = 22
BATCH_BYTES = 4 << 20
#: Bytes of the beginnings of words.
BEGINNINGS = (4, 6, 8)


def features(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slot and document of each word, its beginnings, each two neighbours, and each two words with one between."""
    start, word, doc = words(raw, offsets)
    shift = np.uint64(64 - SLOTS_LOG2)
    yield (word >> shift).astype(np.int64), doc
    stretches = Stretches(WORD[raw])
    for size in BEGINNINGS:
        # separators do not count: a shorter word has no such beginning
        longer = np.flatnonzero(start + size <= len(raw))
        longer = longer[WORD[raw[start[longer] + size - 1]] > 0]
        longer = longer[start[longer] + size <= np.append(start[1:], len(raw))[longer]]
        begin = stretches.hashes(start[longer], start[longer] + size)
        yield (mix(begin + np.uint64(size)) >> shift).astype(np.int64), doc[longer]
    for gap in (1, 2):
        same = np.flatnonzero(doc[gap:] == doc[:-gap])
        pair = mix(word[same] * np.uint64(2 * gap + 1) + word[same + gap])
        yield (pair >> shift).astype(np.int64), doc[same]


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BATCH_BYTES):
        slot, doc = (np.concatenate(x) for x in zip(*features(*text_bytes(batch["text"]))))
        found = np.unique(doc << SLOTS_LOG2 | slot)
        ends = np.searchsorted(found >> SLOTS_LOG2, np.arange(batch.num_rows + 1)).astype(np.int32)
        slots = pa.array((found & ((1 << SLOTS_LOG2) - 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch["label"], pa.ListArray.from_arrays(pa.array(ends), slots)],
                                         ["label", "slots"])


def _fit(alpha: float, beta: float, l1: float, l2: float, passes: int):
    """One pass after another over the examples; slot -1 holds the intercept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(x, y) for b in batches for x, y in zip(b["slots"], b["label"].to_pylist())]
        examples = [(np.append(x.values.to_numpy(), 1 << SLOTS_LOG2), y) for x, y in examples]
        z, n = np.zeros((2, (1 << SLOTS_LOG2) + 1))
        penalty = np.append(np.full(1 << SLOTS_LOG2, l1), 0.0)

        def weights(at):
            zi = z[at]
            return np.where(np.abs(zi) <= penalty[at], 0.0,
                            -(zi - np.sign(zi) * penalty[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))
        for _ in range(passes):
            for at, label in examples:
                w = weights(at)
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                grown = n[at] + slope * slope
                z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
                n[at] = grown
        at = np.append(np.flatnonzero(np.abs(z[:-1]) > l1), 1 << SLOTS_LOG2)
        found = weights(at)
        at[-1] = -1
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(found)], ["slot", "weight"])
    return run


def fit_toxicity(examples: DataFrame, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0,
                 passes: int = 8) -> dict[int, float]:
    """Learn slot weights from ``text`` and ``label`` (0 or 1); slot -1 is the intercept.

    All examples meet in one task, so the caller bounds their number.
    """
    slots = examples.select("text", F.col("label").cast("int").alias("label")).dropna(subset=["label"]).mapInArrow(
        _features_of, "label int, slots array<int>")
    ordered = slots.repartition(1).sortWithinPartitions(F.xxhash64("slots", "label"))
    return dict(map(tuple, ordered.mapInArrow(_fit(alpha, beta, l1, l2, passes), "slot int, weight double").collect()))


def score_toxicity(docs: DataFrame, weights: dict[int, float], text: str = "text", score: str = "score") -> DataFrame:
    """Append the probability that ``text`` is toxic; a null or empty text gets the base rate."""
    slots = np.array([s for s in weights if s >= 0], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((slots, np.array([weights[s] for s in slots.tolist()])))
    base = weights.get(-1, 0.0)
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOTS_LOG2)
        table[shared.value[0]] = shared.value[1]
        for batch in pieces(batches, text, BATCH_BYTES):
            hits = [doc[known] << SLOTS_LOG2 | slot[known] for slot, doc in features(*text_bytes(batch[text]))
                    for known in [table[slot] != 0]]
            found = np.unique(np.concatenate(hits))
            total = np.bincount(found >> SLOTS_LOG2, table[found & ((1 << SLOTS_LOG2) - 1)], batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total + base, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, score])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))
