"""Near-duplicate detection on 64-bit SimHash fingerprints by the general pigeonhole principle.

Two fingerprints within ``k`` bits, cut into ``m`` parts with thresholds that
sum to ``k - m + 1``, agree within the threshold of at least one part.  Bits
that tend to be equal together go into the same part, so that the others tell
fingerprints apart; a dynamic program then gives each part the threshold (or
none) with the fewest expected probes and candidates.  Candidates are verified
on all 64 bits, and only a spanning forest of each probe bucket leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import pieces, texts
from ledgerlens.llm.components import connected_components
from ledgerlens.session import ensure_checkpoint_dir

BITS = 64
BATCH_BYTES = 4 << 20
#: Neighbours compared at once in small buckets; larger buckets are searched member by member.
SMALL = 16


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the word shingles: a bit is set if it is set in over half of their hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends, digest = ends.tolist()[shingle - 1:] or [len(joined)], xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j], 42) for i, j in zip(starts, ends)]), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and 64-bit ``fingerprint`` of each document; a text without words has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, BATCH_BYTES):
            found = pa.array([fingerprint(t, shingle) for t in texts(batch[text])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[key], found], ["key", "fingerprint"])
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints: a 64 by 64 matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(total.ravel())], ["at", "n"])
    rows = prints.select("fingerprint").mapInArrow(run, "at int, n double").groupBy("at").agg(F.sum("n")).collect()
    out = np.zeros(BITS * BITS)
    for at, n in rows:
        out[at] = n
    return out.reshape(BITS, BITS)


def group_bits(counts: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, the most correlated ones together."""
    p = np.diag(counts) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    likeness = np.abs(counts / n - np.outer(p, p)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        part = [min(free, key=lambda b: (-sum(likeness[b, c] for c in free if c != b), b))]
        free -= {part[0]}
        while len(part) < size:
            best = max(sorted(free), key=lambda b: likeness[b, part].sum())
            part.append(best)
            free.remove(best)
        out.append(sorted(part))
    return out


def allocate(counts: np.ndarray, n: int, distance: int, most_parts: int = 8) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the least expected work; a part left out is not probed."""
    p = np.diag(counts) / n
    same = p * p + (1 - p) * (1 - p)
    best: tuple[float, list] = (np.inf, [])
    for m in range(1, most_parts + 1):
        parts = group_bits(counts, n, m)
        # states: thresholds plus one spent so far -> (work, choices)
        states: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in parts:
            differ = np.array([1.0])  # chance of 0, 1, ... differing bits
            for b in bits:
                differ = np.convolve(differ, [same[b], 1 - same[b]])
            work = [0.0] + [comb(len(bits), t) * n * 4.0 + n * n / 2 * differ[:t + 1].sum() * comb(len(bits), t) ** 0.5
                            for t in range(distance + 1)]
            after: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in states.items():
                for t in range(min(distance + 1 - spent, len(bits)) + 1):
                    option = cost + work[t], [*chosen, (bits, t - 1)] if t else chosen
                    if option[0] < after.get(spent + t, (np.inf,))[0]:
                        after[spent + t] = option
            states = after
        best = min(best, states.get(distance + 1, (np.inf, [])), key=lambda s: s[0])
    return best[1]


def probe_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bits to compare exactly: each part without any ``threshold`` of its bits."""
    return [sum(1 << (BITS - 1 - b) for b in bits if b not in left_out)
            for bits, threshold in plan for left_out in combinations(bits, threshold)]


def bucket_links(buckets: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each bucket, whatever lies within ``distance`` bits."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(np.append(starts, len(buckets)))
    size = np.repeat(sizes, sizes)
    left, right = [], []
    for k in range(1, SMALL):
        i = np.flatnonzero((size[:-k] <= SMALL) & (size[:-k] > k) & (buckets[k:] == buckets[:-k]))
        i = i[np.bitwise_count(values[i] ^ values[i + k]) <= distance]
        left.append(values[i])
        right.append(values[i + k])
    for start, count in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        rest = values[start:start + count]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                value = reached.pop()
                near = np.bitwise_count(rest ^ value) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), value))
                    right.append(found)
                    reached.extend(found)
    return np.concatenate(left), np.concatenate(right)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct values in ``fingerprint``.  Chains are kept:
    two fingerprints get the same component as if every pair were linked.
    """
    n = prints.count()
    schema = "a long, b long"
    if n < 2:
        return prints.sparkSession.createDataFrame([], schema)
    masks = probe_masks(allocate(bit_counts(prints), n, distance))
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    probes = prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("probe", "mask"))
    bucket = F.xxhash64("probe", F.col("fingerprint").bitwiseAND(F.col("mask")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def links(whole: pa.Table) -> pa.RecordBatch:
            a, b = bucket_links(whole["bucket"].to_numpy(), whole["fingerprint"].to_numpy().view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= 200_000:  # leave the last bucket, which may go on
                whole = pa.Table.from_batches(held)
                buckets = whole["bucket"].to_numpy()
                cut = int(np.searchsorted(buckets, buckets[-1]))
                if cut:
                    yield links(whole.slice(0, cut))
                    held = whole.slice(cut).to_batches()
                    rows = whole.num_rows - cut
        if rows:
            yield links(pa.Table.from_batches(held))

    dealt = probes.select(bucket.alias("bucket"), "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, schema)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (smallest key reachable) of each document.

    Documents link when their fingerprints differ in at most ``distance``
    bits.  Equal fingerprints are compared once.  Null and empty texts have
    fingerprint 0 and link like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, text, key).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    groups = connected_components(near_links(first.select("fingerprint"), distance))
    labelled = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = labelled.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labelled, "fingerprint").select(key, "fingerprint", "component_id")
