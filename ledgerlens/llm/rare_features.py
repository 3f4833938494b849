"""Document fingerprints from improbable features, compared by shared filter bits.

Every window of 64 bytes has an entropy; the rarer that entropy is over the
whole corpus, the higher the window ranks.  Windows that rank highest for long
stretches of text are the features.  They go into a chain of Bloom filters,
160 to each, and two fingerprints are as alike as their filters share bits
beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import pieces, text_bytes
from ledgerlens.llm.hashing import Stretches

WINDOW = 64
#: A feature ranks highest in at least this many of the 64 stretches around it.
POPULAR = 16
LEVELS = 1024
FILTER_BITS = 2048
#: Filters of either chain that are compared at once.
FILTERS_AT_ONCE = 256
PER_FILTER = 160
BATCH_BYTES = 1 << 20
#: Growth of the sum of c * log2(c) as a count rises by one, in fixed point: no rounding drifts.
GROWTH = np.round(np.diff([c * np.log2(c) if c else 0 for c in range(WINDOW + 2)]) * 2 ** 20).astype(np.int64)


def entropy_levels(raw: np.ndarray) -> np.ndarray:
    """Entropy of the 64 bytes from each position on, from 0 to ``LEVELS`` - 1."""
    if len(raw) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros((2, len(raw)), np.uint8)
    for gap in range(1, WINDOW):
        same = (raw[gap:] == raw[:-gap]).view(np.uint8)
        before[gap:] += same
        after[:-gap] += same
    total = np.cumsum(GROWTH[before])
    total[WINDOW:] -= np.cumsum(GROWTH[after])[:-WINDOW]
    bits = 6 - total[WINDOW - 1:] / (WINDOW * 2 ** 20)
    return np.clip((bits * (LEVELS / 6)).astype(np.int64), 0, LEVELS - 1)


def _inside(n: int, offsets: np.ndarray) -> np.ndarray:
    """Windows that lie in one document."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + WINDOW <= ends


def level_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, the rarest over all texts first; repetitive windows come last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in pieces(batches, "text", BATCH_BYTES):
            raw, offsets = text_bytes(batch["text"])
            levels = entropy_levels(raw)
            total += np.bincount(levels[_inside(len(levels), offsets)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])
    counts = np.zeros(LEVELS, np.int64)
    for level, n in docs.select("text").mapInArrow(run, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    counts[:LEVELS // 10] = counts.max() + 1
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def filters(raw: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """The chain of Bloom filters of each document; none for an empty one."""
    n = len(offsets) - 1
    levels = entropy_levels(raw)
    inside = _inside(len(levels), offsets)
    key = np.where(inside, ranks[levels], LEVELS) << 32 | np.arange(len(levels))
    # windows outside a document never win, so stretches may reach over its end
    key = np.append(key, np.full(WINDOW, (LEVELS + 1) << 32))
    best, width = key, 1
    while width < WINDOW:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    at = best[_starts(len(best), offsets)] & 0xFFFFFFFF
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])[:len(at)])
    chosen = at[first][np.diff(np.append(first, len(at))) >= POPULAR]
    chosen = chosen[inside[chosen]]
    doc = np.searchsorted(offsets, chosen, "right") - 1
    end = chosen + WINDOW
    # a text without features is a feature itself
    bare = np.setdiff1d(np.flatnonzero(np.diff(offsets)), doc)
    doc, chosen, end = np.append(doc, bare), np.append(chosen, offsets[bare]), np.append(end, offsets[bare + 1])
    order = np.argsort(doc, kind="stable")
    doc, chosen, end = doc[order], chosen[order], end[order]
    hashes = Stretches(np.maximum(raw, 1)).hashes(chosen, end)
    count = np.bincount(doc, minlength=n)
    chain = -(-count // PER_FILTER)
    base = np.append(0, np.cumsum(chain))
    place = np.arange(len(doc)) - np.append(0, np.cumsum(count))[doc]
    home = (base[doc] + place // PER_FILTER) * FILTER_BITS
    bits = np.zeros(int(base[-1]) * FILTER_BITS, bool)
    for k in range(5):
        bits[home + (hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits).view(np.uint64).reshape(-1, FILTER_BITS // 64)
    return [packed[i:j] for i, j in zip(base.tolist(), base[1:].tolist())]


def _starts(n: int, offsets: np.ndarray) -> np.ndarray:
    """Stretches that begin at a window of some document."""
    return np.flatnonzero(_inside(n, offsets))


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Overlap of every filter of ``a`` with every one of ``b`` beyond chance."""
    x, y = (np.bitwise_count(c).sum(axis=1, dtype=np.int64) for c in (a, b))
    shared = np.bitwise_count(a[:, None] & b[None]).sum(axis=2, dtype=np.int64)
    most = np.minimum(x[:, None], y[None])
    chance = x[:, None] * y[None] / FILTER_BITS
    # a filter that lacks features of the other's is no full match
    whole = np.maximum(x[:, None], y[None])
    return np.where(whole > chance, (shared - chance) / np.maximum(whole - chance, 1e-9), shared == most)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain of the best overlap beyond chance, from 0 to 1.

    Long chains are compared block by block, so memory stays bounded.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    best = np.full(len(a), -np.inf)
    for i in range(0, len(a), FILTERS_AT_ONCE):
        for j in range(0, len(b), FILTERS_AT_ONCE):
            found = _overlap(a[i:i + FILTERS_AT_ONCE], b[j:j + FILTERS_AT_ONCE]).max(axis=1)
            best[i:i + FILTERS_AT_ONCE] = np.maximum(best[i:i + FILTERS_AT_ONCE], found)
    return float(np.clip(best.mean(), 0, 1))


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal ``doc, text`` out in ascending order, each part with the first row of the next one.

    The added rows have ``guest`` true and close their part; the last part
    ends with the very first row.
    """
    bounds = sorted(set(docs.approxQuantile("doc", [i / parts for i in range(1, parts)], 0.1 / parts)))
    if bounds:
        docs = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="doc",
                          outputCol="part").transform(docs).withColumn("part", F.col("part").cast("int"))
    else:
        docs = docs.withColumn("part", F.lit(0))
    # one row for each part
    firsts = sorted(map(tuple, docs.groupBy("part").agg(F.min("doc")).collect()))
    if not firsts:
        return docs.withColumn("guest", F.lit(False))
    hosts = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    hosts = F.broadcast(docs.sparkSession.createDataFrame(hosts, "doc long, host int"))
    guests = docs.select("doc", "text").join(hosts, "doc").select("doc", "text", F.col("host").alias("part"),
                                                                 F.lit(True).alias("guest"))
    return (docs.select("doc", "text", "part", F.lit(False).alias("guest")).union(guests)
            .repartition(parts, "part").sortWithinPartitions("part", "guest", "doc"))


RESULT = ("doc long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint each text and an edited one whose second half comes from the next document.

    ``key`` is a unique integer; the next document of the last is the first.
    Returns ``key``, ``n_chars``, ``edited`` (text), both fingerprints in
    base 64, and how alike the text's is to the edited text's
    (``near_edited``) and to the next document's (``near_next``).  Null texts
    count as empty; empty texts are alike to each other only.
    """
    source = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranks = level_ranks(source)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def judge(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        """All but the last text, which is only the last but one's next."""
        edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
        own, changed = (filters(*text_bytes(pa.array(x, pa.string())), ranks) for x in (texts, edited))
        spell = [[base64.b64encode(f.tobytes()).decode() for f in x] for x in (own[:-1], changed)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array(edited, pa.string()), *[pa.array(x, pa.string()) for x in spell],
             pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
             pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64())],
            ["doc", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        for batch in pieces(batches, "text", BATCH_BYTES):
            for doc, body, guest in zip(*(batch[c].to_pylist() for c in ("doc", "text", "guest"))):
                ids.append(doc)
                texts.append(body)
                if guest:
                    yield judge(ids, texts)
                    ids, texts = [], []
            if len(ids) > 1:
                yield judge(ids, texts)
                ids, texts = ids[-1:], texts[-1:]

    return with_next(source, parts).mapInArrow(run, RESULT).withColumnRenamed("doc", key)
