"""Removal of byte strings that already appear in an earlier document.

Any string of ``length`` bytes that also starts in a document with a smaller
key is repeated, and every byte it covers goes.  The work is done by suffix
sorting with the difference-cover method, distributed in three steps:

1. Each document is cut into pieces at content-defined anchors, so that every
   window of ``length`` bytes lies in one piece and equal windows lie at the
   same place around equal anchors.  Pieces meet by anchor; equal pieces
   collapse into the earliest one, and pieces whose anchor is unique drop out.
2. The text of the remaining distinct pieces is dealt out by anchor.  Each task
   sorts their suffixes: sampled triples are sorted and named, names are sorted
   recursively, the other suffixes are merged in, and neighbours that share a
   prefix of ``length`` bytes reveal the windows of later documents.
3. The repeated windows go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import pieces, text_bytes
from ledgerlens.session import run_folder

GRAM = 16
BATCH_BYTES = 4 << 20
#: Bytes of pieces whose suffixes are sorted together, more only for one anchor.
SORT_BYTES = 2 << 20
ODD = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on, doubling the length."""
    h, width = raw.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        h = h[:-width] * np.uint64(pow(ODD, width, 1 << 64)) + h[width:]
        width *= 2
    return _mix(h)


def cut_pieces(raw: np.ndarray, offsets: np.ndarray, length: int):
    """Anchor hash, content hash, document, start, number of windows and repetitions of each piece.

    The anchor of a window is its leftmost gram with the lowest hash; windows
    in a row with the same anchor form a piece.  Where text repeats itself, as in
    a run of blanks, equal pieces follow each other and are sent as one.
    """
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    n = len(raw) - length + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 4
    grams = _gram_hashes(raw)
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:][:n])
    at = (least & low).astype(np.int64)
    inside = np.arange(n) + length <= ends[:n]
    first = inside & np.append(True, (at[1:] != at[:-1]) | (starts[1:n] != starts[:n - 1]))
    begin = np.flatnonzero(first)
    windows = np.add.reduceat(inside, begin, dtype=np.int64) if len(begin) else begin
    power = np.multiply.accumulate(np.full(len(raw) + 1, ODD, np.uint64))
    back = np.multiply.accumulate(np.full(len(raw) + 1, pow(ODD, -1, 1 << 64), np.uint64))
    total = np.append(np.uint64(0), np.cumsum(_mix(raw.astype(np.uint64) + np.uint64(7)) * power[:-1]))
    content = _mix((total[begin + windows + length - 1] - total[begin]) * back[begin] + windows.astype(np.uint64))
    doc = np.searchsorted(offsets, begin, "right") - 1
    anchor, start = grams[at[begin]], begin - offsets[doc]
    again = np.zeros(len(begin), bool)
    again[1:] = ((anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]) & (doc[1:] == doc[:-1])
                 & (windows[1:] == windows[:-1]) & (start[1:] == start[:-1] + windows[:-1]))
    first = np.flatnonzero(~again)
    times = np.diff(np.append(first, len(begin)))
    return anchor[first], content[first], doc[first], start[first], windows[first], times


def _dense(x: np.ndarray) -> np.ndarray:
    return np.unique(x, return_inverse=True)[1] + 1


def _triples(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    """One number for each triple, in the triples' order."""
    wide_x, wide_y, wide_z = (int(v.max(initial=0)).bit_length() for v in (x, y, z))
    if wide_x + wide_y + wide_z < 64:
        return (x << wide_y | y) << wide_z | z
    return _dense(x << 32 | y) << 32 | z


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``s`` (integers from 1 on), by a difference cover modulo 3."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    s = np.append(s.astype(np.int64), [0, 0, 0])
    ones, twos, zeros = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.append(ones, twos)
    names = _dense(_triples(s[sample], s[sample + 1], s[sample + 2]))
    if names.max() < len(names):
        order = suffix_array(names)
        names[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names
    sorted_sample = np.empty(len(names), np.int64)
    sorted_sample[names - 1] = sample
    key = s[zeros] << 32 | rank[zeros + 1]
    order = np.argsort(key, kind="stable")
    zeros, key = zeros[order], key[order]
    # how many sampled suffixes of either kind come before each of the others
    is_one = sorted_sample % 3 == 1
    a, b = sorted_sample[is_one], sorted_sample[~is_one]
    before = np.searchsorted(s[a] << 32 | rank[a + 1], key)
    both = np.append(b, zeros)
    triple = _triples(s[both], s[both + 1], rank[both + 2])
    before += np.searchsorted(triple[:len(b)], triple[len(b):])
    out = np.empty(len(sorted_sample) + len(zeros), np.int64)
    place = before + np.arange(len(zeros))
    out[place] = zeros
    free = np.ones(len(out), bool)
    free[place] = False
    out[free] = sorted_sample
    return out[out < n]


def repeated_windows(raw: np.ndarray, offsets: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``raw`` whose next ``length`` bytes also start in a piece of a smaller document."""
    piece = np.repeat(np.arange(len(docs)), np.diff(offsets))
    # a separator after each piece keeps suffixes apart
    text = np.insert(raw.astype(np.int64) + 2, offsets[1:], 1)
    where = np.arange(len(raw)) + piece
    back = np.full(len(text), -1)
    back[where] = np.arange(len(raw))
    order = back[suffix_array(text)]
    order = order[order >= 0]
    order = order[order + length <= offsets[1:][piece[order]]]
    if not len(order):
        return order
    windows = np.lib.stride_tricks.sliding_window_view(raw, length)
    same = _equal_next(windows, order)
    group = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(docs[piece[order]], group), np.diff(np.append(group, len(order))))
    return np.sort(order[docs[piece[order]] > least])


def _equal_next(windows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each suffix shares its whole window with the one before it."""
    same = np.zeros(len(order), bool)
    for i in range(1, len(order), 100_000):
        now = order[i:i + 100_000]
        same[i:i + len(now)] = (windows[now] == windows[order[i - 1:i - 1 + len(now)]]).all(axis=1)
    return same


def _runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First number and length of each run of consecutive numbers."""
    first = np.flatnonzero(np.append(True, np.diff(at) != 1)[:len(at)])
    return at[first], np.diff(np.append(first, len(at)))


def _send_pieces(length: int, buckets: int):
    """Deal the pieces of a batch out by anchor, one row for each bucket."""
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Keys, start and bytes of several texts, or of a slice of one long text.

        Slices share ``length - 1`` bytes, so that each window lies in one.
        """
        for batch in pieces(batches, "text", BATCH_BYTES):
            raw, offsets = text_bytes(batch["text"])
            for at in range(0, len(raw), BATCH_BYTES):
                part = raw[at:at + BATCH_BYTES + length - 1]
                yield batch["doc"].to_numpy(), at, part, np.clip(offsets - at, 0, len(part))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, at, raw, offsets in slices(batches):
            anchor, content, doc, start, windows, times = cut_pieces(raw, offsets, length)
            doc, start = docs[doc], start + at
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            columns = [(anchor // np.uint64(buckets)).astype(np.uint32), content, doc, start.astype(np.int32),
                       windows.astype(np.uint16), times.astype(np.uint32)]
            bounds = [*first.tolist(), len(order)]
            columns = [c[order] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found)] + [pa.array([c[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
                                     for c in columns], ["bucket", *PIECE])
    return run


PIECE = {"anchor": np.uint32, "content": np.uint64, "doc": np.int64, "start": np.int32, "windows": np.uint16,
         "times": np.uint32}
SPANS = "doc long, start int, windows int, times int, anchor long"


def _meet_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of pieces that repeat an earlier document (anchor null), and of those to be sorted."""
    def judge(bucket: int, rows: list[dict]) -> pa.RecordBatch:
        anchor, content, doc, start, windows, times = (
            np.frombuffer(b"".join([r[name] for r in rows]), kind) for name, kind in PIECE.items())
        order = np.lexsort((doc, content, anchor))
        anchor, content, doc, start, windows, times = (x[order] for x in (anchor, content, doc, start, windows, times))
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        piece = np.flatnonzero(new_anchor | np.append(True, content[1:] != content[:-1]))
        sizes = np.diff(np.append(piece, len(doc)))
        later = doc > np.repeat(doc[piece], sizes)
        group = np.flatnonzero(new_anchor)
        of = np.diff(np.append(group, len(doc)))
        # texts that share an anchor but differ: some windows may be equal still
        differ = np.repeat(np.add.reduceat(np.isin(np.arange(len(doc)), piece, assume_unique=True), group) > 1, of)
        differ &= np.repeat(np.minimum.reduceat(doc, group) < np.maximum.reduceat(doc, group), of)
        keep = later | differ
        ids = np.where(later, -1, anchor.astype(np.int64) << 24 | bucket & 0xFFFFFF)[keep]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[keep]), pa.array(start[keep]), pa.array(windows[keep].astype(np.int32)),
             pa.array(times[keep].astype(np.int32)), pa.array(ids, mask=ids < 0)],
            ["doc", "start", "windows", "times", "anchor"])

    held, now = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != now and held:
                yield judge(now, held)
                held = []
            now = row["bucket"]
            held.append(row)
    if held:
        yield judge(now, held)


def _cut_out(length: int):
    """The text of each piece that has to be sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            raw, offsets = text_bytes(batch["text"])
            spans = batch["spans"]
            each = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
            start, windows, times, anchor = (x.to_numpy() for x in spans.flatten().flatten())
            begin = offsets[each] + start
            data = raw.tobytes()
            cut = [data[i:j] for i, j in zip(begin.tolist(), (begin + windows + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(batch["doc"].to_numpy()[each]), pa.array(start), pa.array(times),
                 pa.array(cut, pa.binary())], ["anchor", "doc", "start", "times", "piece"])
    return run


def _sort_suffixes(length: int):
    """Windows of pieces that also start in a piece of an earlier document."""
    def judge(rows: pa.Table) -> pa.RecordBatch:
        raw, offsets = text_bytes(rows["piece"].combine_chunks())
        docs, start, times = (rows[name].to_numpy() for name in ("doc", "start", "times"))
        at = repeated_windows(raw, offsets, docs, length)
        piece = np.searchsorted(offsets, at, "right") - 1
        # a gap between pieces keeps their runs apart
        first, count = _runs(at + piece)
        piece = piece[np.searchsorted(at + piece, first)]
        begin = start[piece] + first - piece - offsets[piece]
        # what repeats in a piece repeats each time it follows itself; whole pieces stay one span
        size = np.diff(offsets)[piece] - length + 1
        whole = count == size
        count = np.where(whole, count * times[piece], count)
        each = np.where(whole, 1, times[piece])
        row = np.repeat(np.arange(len(piece)), each)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[piece][row]), pa.array((begin[row] + turn * size[row]).astype(np.int32)),
             pa.array(count[row].astype(np.int32))], ["doc", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["piece"].nbytes
            if size > SORT_BYTES:
                rows = pa.Table.from_batches(held)
                anchors = rows["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield judge(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
                    size = sum(b["piece"].nbytes for b in held)
        if held:
            yield judge(pa.Table.from_batches(held))
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            raw, offsets = text_bytes(batch["text"])
            spans = batch["spans"]
            bounds = spans.offsets.to_numpy()
            each = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            start, windows = (x.to_numpy().astype(np.int64) for x in spans.flatten().flatten())
            # documents lie one byte apart, so that their spans never touch
            begin = offsets[each] + each + start
            change = np.bincount(begin, minlength=len(raw) + batch.num_rows + 1)
            change -= np.bincount(begin + windows + length - 1, minlength=len(change))
            gone = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
            first, last = edges[::2], edges[1::2]
            doc = np.searchsorted(offsets[1:] + np.arange(1, batch.num_rows + 1), first, "right")
            shift = offsets[doc] + doc
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            removed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(first - shift), pa.array(last - shift)], ["start", "end"]))
            kept = ~np.delete(gone[:len(raw) + batch.num_rows], offsets[1:] + np.arange(batch.num_rows))
            sizes = np.append(0, np.cumsum(kept))[offsets].tolist()
            data = raw[kept].tobytes()
            left = [data[i:j] for i, j in zip(sizes, sizes[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(np.diff(offsets)), removed, pa.array(left, pa.binary())],
                ["doc", "n_bytes", "removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` (spans of bytes, end exclusive) and ``kept`` (bytes left).

    ``key`` is a unique integer and decides which document is earlier.  Texts
    count as UTF-8 bytes, a null text as empty; strings are judged on the
    input, not on what is left, and never cross documents.  ``length`` lies
    between 16 and 65,000.
    """
    if not GRAM <= length <= 65_000:
        raise ValueError(f"length must be between {GRAM} and 65,000, not {length}")
    spark = docs.sparkSession
    folder = run_folder(spark, "remove_repeats")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    blobs = "bucket long, " + ", ".join(f"{name} binary" for name in PIECE)
    met = (source.mapInArrow(_send_pieces(length, 4 * parts), blobs).repartition(parts, "bucket")
           .sortWithinPartitions("bucket").mapInArrow(_meet_pieces, SPANS))
    met.write.parquet(f"{folder}/met")
    met = spark.read.schema(SPANS).parquet(f"{folder}/met")

    unsure = met.filter("anchor IS NOT NULL").groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows", "times", "anchor")).alias("spans"))
    # both joins keep all documents: with equal inputs, the texts are shuffled once for the two
    marked = source.join(unsure, "doc", "left").select(
        "doc", F.when(F.col("spans").isNotNull(), F.col("text")).otherwise("").alias("text"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,windows:int,times:int,anchor:bigint>>")).alias("spans"))
    cut = marked.mapInArrow(_cut_out(length), "anchor long, doc long, start int, times int, piece binary")
    found = cut.repartition(parts, "anchor").sortWithinPartitions("anchor").mapInArrow(
        _sort_suffixes(length), "doc long, start int, windows int")

    spans = met.filter("anchor IS NULL").select("doc", "start", (F.col("windows") * F.col("times")).alias("windows")).union(found).groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    none = F.array().cast("array<struct<start:int,windows:int>>")
    joined = source.join(spans, "doc", "left").withColumn("spans", F.coalesce("spans", none))
    schema = T.StructType([
        T.StructField("doc", T.LongType()), T.StructField("n_bytes", T.LongType()),
        T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                           T.StructField("end", T.LongType())]))),
        T.StructField("kept", T.BinaryType())])
    return joined.select("doc", "text", "spans").mapInArrow(_remove(length), schema).withColumnRenamed("doc", key)
