"""Phrase mining with weighted automata of word sequences.

Each task sorts the phrases of its share of the text and folds them into an
acyclic automaton whose arcs carry a word and how often the phrase up to there
occurs; equal endings are stored once.  Automata of the same range of leading
words are then united and their weights summed.  Text is read twice: first only
hashes of pairs are counted, then words and phrases, which can only be frequent
where all their pairs are.  A bitmap of fixed size says so; it may pass a rare
pair, never miss a frequent one.  Most pairs are rare, so few are sent as text.

The parts of a phrase lie in other ranges than the phrase.  So every range sends
an automaton of the parts it needs, which is composed with the counts where
those lie and sent back.  A part that many phrases share travels once per range.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import pieces as cut_batches
from ledgerlens.llm.hashing import ODD, mix
from ledgerlens.session import run_folder

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
STOPS = b".,;:!?\n\x0b\x0c\r"
WORDS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]").findall
BREAK = re.compile(rb"[ \t.,;:!?\n-\r]")
#: Bytes of text cut into words at once, and words counted at once.
SLICE, BLOCK = 1 << 22, 1 << 22
#: Bits of the map of frequent pairs; a bitmap of Spark holds 2**15.
MAP_BITS = 27


@dataclass
class Counts:
    """Distinct phrases as rows of word numbers, in order, 0 after the end; ``words[i]`` is the word of number i."""

    words: list[bytes]
    phrases: np.ndarray
    counts: np.ndarray

    def texts(self) -> list[bytes]:
        named = np.array([*self.words, None], object)[:-1]
        sizes = (self.phrases > 0).sum(1)
        return [b" ".join(row[:n]) for row, n in zip(named[self.phrases].tolist(), sizes.tolist())]


def summed(phrases: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sort phrases, keep each once and sum its counts."""
    if phrases.shape[1] == 2 and counts is None:
        keys, counts = np.unique(phrases[:, 0].astype(np.int64) << 32 | phrases[:, 1], return_counts=True)
        return np.stack([keys >> 32, keys & 0xFFFFFFFF], 1).astype(np.int32), counts
    order = np.lexsort(phrases.T[::-1])
    phrases = phrases[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(1))[:len(phrases)])
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    return phrases[first], np.add.reduceat(counts, first) if len(first) else counts


def fold(found: Counts) -> bytes:
    """The automaton of sorted phrases, smallest last states first, as bytes.

    An arc holds a word, the count of all phrases through it and its target.
    States whose arcs are all equal become one.
    """
    phrases, counts = found.phrases, found.counts
    used, numbers = np.unique(np.append(0, phrases), return_inverse=True)
    phrases = numbers[1:].reshape(phrases.shape).astype(np.int64)
    new = np.zeros(len(phrases), bool)
    new[:1] = True
    starts = []
    for column in phrases.T:
        starts.append(np.flatnonzero(new))
        new[1:] |= column[1:] != column[:-1]
    starts.append(np.flatnonzero(new))  # starts[d]: where a new beginning of d words begins
    word, weight, target, sizes = [], [], [], [np.zeros(1, np.int64)]
    states, state_of = 1, np.zeros(len(starts[-1]), np.int64)  # state 0 has no arcs
    for depth in range(phrases.shape[1], 0, -1):
        at = starts[depth]
        arcs = phrases[at, depth - 1] > 0
        w, n, t = phrases[at, depth - 1][arcs], np.add.reduceat(counts, at)[arcs] if len(at) else at, state_of[arcs]
        owner = np.searchsorted(starts[depth - 1], at[arcs], "right") - 1
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
        size = np.diff(np.append(begins, len(owner)))
        chosen, same = _equal_states(begins, size, w, n, t)
        keep = np.repeat(chosen == np.arange(len(begins)), size)
        fresh = np.cumsum(chosen == np.arange(len(begins))) - 1 + states
        word.append(w[keep])
        weight.append(n[keep])
        target.append(t[keep])
        sizes.append(size[same])
        state_of = np.zeros(len(starts[depth - 1]), np.int64)
        state_of[owner[begins]] = fresh[chosen]
        states += len(same)
    columns = [np.concatenate(x) for x in (word, weight, target, sizes)]
    small = [x.astype(np.min_scalar_type(int(x.max(initial=0)))) for x in columns]
    content = pickle.dumps(([found.words[i] for i in used.tolist()], phrases.shape[1],
                            int(state_of[0]) if len(state_of) else 0, small), 5)
    return len(content).to_bytes(8, "little") + pa.compress(content, "zstd", asbytes=True)


def _equal_states(begins: np.ndarray, size: np.ndarray, *arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each state the first one with the same arcs, and which states these are.

    A hash proposes the state, a comparison of all arcs confirms it.
    """
    mark = np.zeros(len(arcs[0]), np.uint64)
    for column in arcs:
        mark = mix(mark * np.uint64(ODD) + column.astype(np.uint64) + np.uint64(1))
    marks = np.add.reduceat(mark, begins) if len(begins) else mark
    _, first, group = np.unique(marks, return_index=True, return_inverse=True)
    like = np.where(size[first[group]] == size, first[group], np.arange(len(begins)))
    inside = np.arange(len(mark)) - np.repeat(begins, size)
    other = np.repeat(begins[like], size) + inside
    differs = np.zeros(len(mark), bool)
    for column in arcs:
        differs |= column != column[other]
    wrong = np.add.reduceat(differs, begins, dtype=np.int64) > 0 if len(begins) else differs
    chosen = np.where(wrong, np.arange(len(begins)), like)
    return chosen, np.flatnonzero(chosen == np.arange(len(begins)))


class Automaton:
    """The arcs of a folded automaton, state by state and by rising word number in each."""

    def __init__(self, content: bytes):
        size = int.from_bytes(content[:8], "little")
        self.words, self.depth, self.root, columns = pickle.loads(pa.decompress(content[8:], size, "zstd", asbytes=True))
        self.word, self.weight, self.target, self.sizes = (x.astype(np.int64) for x in columns)
        self.first = np.cumsum(self.sizes) - self.sizes
        total = np.append(0, np.cumsum(self.weight))
        leaving = total[self.first + self.sizes] - total[self.first]
        self.own = self.weight - leaving[self.target]  # of the phrase that ends with this arc

    def follow(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs that leave ``states``, and for each arc the position of its state."""
        size = self.sizes[states]
        row = np.repeat(np.arange(len(states)), size)
        return row, np.arange(len(row)) + np.repeat(self.first[states] - np.cumsum(size) + size, size)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The arc of each state that carries the given word, -1 where there is none."""
        keys = np.repeat(np.arange(len(self.sizes)), self.sizes) * len(self.words) + self.word
        wanted = states * len(self.words) + words
        arc = np.searchsorted(keys, wanted)
        hit = (words >= 0) & (arc < len(keys))
        hit[hit] = keys[arc[hit]] == wanted[hit]
        return np.where(hit, arc, -1)


def unfold(automaton: Automaton, beginnings: bool = False) -> Counts:
    """The phrases of an automaton, in order; with ``beginnings`` also every phrase that starts one of them."""
    state, prefix = np.array([automaton.root]), np.zeros((1, automaton.depth), np.int32)
    out, amount = [], []
    for level in range(automaton.depth):
        row, arc = automaton.follow(state)
        prefix = prefix[row]
        prefix[:, level] = automaton.word[arc]
        state = automaton.target[arc]
        out.append(prefix)
        amount.append((automaton.weight if beginnings else automaton.own)[arc])
    phrases, counts = np.concatenate(out), np.concatenate(amount)
    phrases, counts = phrases[counts > 0], counts[counts > 0]
    order = np.lexsort(phrases.T[::-1])
    return Counts(automaton.words, phrases[order], counts[order])


def compose(asked: Automaton, known: Automaton) -> Counts:
    """The phrases that end in ``asked``, each with its count in ``known``; others are left out.

    Both are walked side by side, one word at a time.
    """
    number = {w: i for i, w in enumerate(known.words)}
    same = np.array([number.get(w, -1) for w in asked.words], np.int64)
    state, other, prefix = np.array([asked.root]), np.array([known.root]), np.zeros((1, asked.depth), np.int32)
    out, amount = [], []
    for level in range(asked.depth):
        row, arc = asked.follow(state)
        match = known.step(other[row], same[asked.word[arc]])
        row, arc, match = row[match >= 0], arc[match >= 0], match[match >= 0]
        prefix = prefix[row]
        prefix[:, level] = asked.word[arc]
        state, other = asked.target[arc], known.target[match]
        ends = asked.own[arc] > 0
        out.append(prefix[ends])
        amount.append(known.own[match[ends]])
    phrases, counts = np.concatenate(out), np.concatenate(amount)
    order = np.lexsort(phrases.T[::-1])
    return Counts(asked.words, phrases[order], counts[order])


def unite(automata: list[bytes], beginnings: bool = False) -> Counts:
    """Sum the counts of several automata."""
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    number[b""] = 0
    parts = []
    for automaton in automata:
        part = unfold(Automaton(automaton), beginnings)
        new = np.fromiter(map(number.__getitem__, part.words), np.int32, len(part.words))
        parts.append((new[part.phrases], part.counts))
    phrases, counts = summed(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
    return Counts([*number], phrases, counts)


class Shard:
    """The words of one language in one task, counted block by block."""

    def __init__(self, depth: int):
        self.depth = depth
        self.start([])

    def start(self, words: list[bytes]) -> None:
        """A new block that begins with the last ``words`` of the one before."""
        self.number: dict[bytes, int] = defaultdict(None, {bytes([b]): i for i, b in enumerate(STOPS)})
        self.number.default_factory = self.number.__len__
        self.ids = [np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))]
        self.size = len(words)

    def add(self, text: bytes) -> None:
        found = WORDS(text)
        self.ids.append(np.fromiter(map(self.number.__getitem__, found), np.int32, len(found)))
        self.size += len(found)

    def block(self, last: bool) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Words, numbers in the order of the text with 0 for a stop, and which of them start a phrase here.

        Phrases that may go on in the next block are left to it.
        """
        ids, words, ahead = np.concatenate(self.ids), [*self.number], 0
        if not last:
            ahead = min(len(ids), self.depth - 1)
        self.start([words[i] for i in ids[len(ids) - ahead:].tolist()] if ahead else [])
        ids[ids < len(STOPS)] = 0
        words[0] = b""
        starts = ids > 0
        starts[len(ids) - ahead:] = False
        return words, ids, starts


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _lead(hashes: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Hash of whole phrases."""
    lead = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        lead = mix(lead * np.uint64(ODD) + hashes[column])
    return lead


def _by_range(words: list[bytes], phrases: np.ndarray, counts: np.ndarray, lead: int,
              ranges: int) -> Iterator[tuple[int, bytes]]:
    """An automaton for each range of the first ``lead`` words."""
    place = (_lead(_hashes(words), phrases[:, :lead]) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(place[order]) > 0)[:len(order)])
    for rows in np.split(order, cuts[1:]) if len(order) else []:
        yield int(place[rows[0]]), fold(Counts(words, phrases[rows], counts[rows]))


def _in_blocks(docs: DataFrame, text: str, depth: int, count: Callable[..., Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """What ``count`` makes of each block of words, given its language and what ``Shard.block`` returns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = defaultdict(lambda: Shard(depth))

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            for lang, shard in shards.items():
                if shard.size:
                    yield from count(lang, *shard.block(last))

        for batch in cut_batches(batches, text, SLICE):
            for lang, content in zip(batch["lang"].to_pylist(), batch[text].cast(pa.large_binary())):
                content = memoryview(content.as_buffer() or b"")
                start = 0
                while start < len(content):
                    cut = BREAK.search(content, start + SLICE)
                    end = cut.start() if cut else len(content)
                    shards[lang].add(bytes(content[start:end]).translate(LOWER))
                    start = end
                    if sum(s.size for s in shards.values()) >= BLOCK:
                        yield from flush(False)
                shards[lang].add(b"\n")
        yield from flush(True)

    return docs.mapInArrow(run, schema)


def _pair_hashes(docs: DataFrame, text: str, ranges: int) -> DataFrame:
    """Hashes of the pairs of each block, 32 bits each, with their counts; a row for each range of hashes."""
    def count(lang: str, words: list[bytes], ids: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(starts[:-1] & (ids[1:] > 0))
        pairs, counts = summed(np.stack([ids[at], ids[at + 1]], 1))
        hashes = _lead(_hashes(words), pairs) >> np.uint64(32)
        order = np.argsort(hashes)
        cuts = np.searchsorted(hashes[order] * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(range(ranges), pa.int32()),
            "hashes": pa.ListArray.from_arrays(cuts, hashes[order].astype(np.uint32).view(np.int32)),
            "counts": pa.ListArray.from_arrays(cuts, counts[order].astype(np.int32))})

    return _in_blocks(docs, text, 2, count, "place int, hashes array<int>, counts array<int>")


def _shards(docs: DataFrame, text: str, longest: int, ranges: int, pairs: bytes) -> DataFrame:
    """Automata of words, of pairs and of longer phrases, as far as the map of frequent ``pairs`` lets them through."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def found(words: list[bytes], ids: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        single = np.bincount(ids[starts], minlength=len(words))
        seen = np.flatnonzero(single)
        yield from ((1, *x) for x in _by_range(words, seen[:, None].astype(np.int32), single[seen], 1, ranges))
        bits, hashes = np.frombuffer(shared.value, np.uint8), _hashes(words)
        spot = _lead(hashes, np.stack([ids[:-1], ids[1:]], 1)) >> np.uint64(64 - MAP_BITS)
        joined = np.append((bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                           & (ids[:-1] > 0) & (ids[1:] > 0), np.zeros(longest, bool))
        at = np.flatnonzero(starts & joined[:len(ids)])
        yield from ((2, *x) for x in _by_range(words, *summed(np.stack([ids[at], ids[at + 1]], 1)), 2, ranges))
        if longest == 2:
            return
        at = at[joined[at + 1]]
        padded, on = np.append(ids, np.zeros(longest, np.int32)), np.ones(len(at), bool)
        columns = [padded[at]]
        for step in range(1, longest):
            on = on & joined[at + step - 1]
            columns.append(np.where(on, padded[at + step], 0))
        yield from ((3, *x) for x in _by_range(words, *summed(np.stack(columns, 1)), 3, ranges))

    def count(lang: str, *block: list[bytes] | np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = [*found(*block)]
        if rows:
            level, place, automaton = zip(*rows)
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(rows), "level": pa.array(level, pa.int32()),
                "place": pa.array(place, pa.int32()), "automaton": pa.array(automaton, pa.binary())})

    return _in_blocks(docs, text, longest, count, "lang string, level int, place int, automaton binary")


def _spots(found: Counts) -> np.ndarray:
    """Each phrase's place in the map, which also tells the range that holds its count."""
    hashes, sizes = _hashes(found.words), (found.phrases > 0).sum(1)
    spots = np.zeros(len(sizes), np.int64)
    for size in np.unique(sizes).tolist():
        rows = sizes == size
        spots[rows] = _lead(hashes, found.phrases[rows, :size]) >> np.uint64(64 - MAP_BITS)
    return spots


def _frequent(shards: DataFrame, least: int, ranges: int) -> DataFrame:
    """Phrases found ``least`` times or more, with the range that holds their count; a null phrase has a range's words."""
    def run(table: pa.Table) -> pa.Table:
        level = table["level"][0].as_py()
        found = unite(table["automaton"].to_pylist(), beginnings=True)
        sizes = (found.phrases > 0).sum(1)
        keep = (sizes >= level) & (found.counts >= least)
        total = int(found.counts[sizes == 1].sum()) if level == 1 else 0
        found, sizes = Counts(found.words, found.phrases[keep], found.counts[keep]), sizes[keep]
        spot = _spots(found)
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * (len(spot) + 1), pa.string()),
            "phrase": pa.array([*found.texts(), None], pa.binary()).cast(pa.string()),
            "size": pa.array(np.append(sizes, 0), pa.int32()), "count": pa.array(np.append(found.counts, total)),
            "spot": pa.array(np.append(spot, 0)), "home": pa.array(np.append(spot, 0) % ranges, pa.int32())})

    return shards.groupBy("lang", "level", "place").applyInArrow(
        run, "lang string, phrase string, size int, count long, spot long, home int")


def _pair_map(hashed: DataFrame, least: int) -> bytes:
    """One bit for each hash of a pair found ``least`` times or more, ``2 ** MAP_BITS`` in all."""
    def frequent(table: pa.Table) -> pa.Table:
        hashes, counts = (pc.list_flatten(table[c]).to_numpy() for c in ("hashes", "counts"))
        hashes, counts = summed(hashes.view(np.uint32)[:, None], counts.astype(np.int64))
        return pa.table({"spot": (hashes[counts >= least, 0] >> (32 - MAP_BITS)).astype(np.int64)})

    spot = F.col("spot")
    parts = (hashed.groupBy("place").applyInArrow(frequent, "spot long")
             .groupBy(F.bitmap_bucket_number(spot + 1).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot + 1)).alias("bits")).collect())
    whole = bytearray(1 << MAP_BITS - 3)
    for part, bits in parts:
        whole[(part - 1) * len(bits):part * len(bits)] = bits
    return bytes(whole)


def _listed(phrases: list[str], counts: list[int]) -> Counts:
    """Phrases given as texts."""
    number: dict[bytes, int] = defaultdict(None, {b"": 0})
    number.default_factory = number.__len__
    cut = [[number[w] for w in p.encode().split(b" ")] for p in phrases]
    depth = max(map(len, cut), default=1)
    rows = np.array([[*c, *[0] * (depth - len(c))] for c in cut], np.int32).reshape(len(cut), depth)
    return Counts([*number], *summed(rows, np.array(counts, np.int64)))


def _cuts(phrase: str) -> list[tuple[str, str]]:
    words = phrase.split(" ")
    return [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]


def _scored(frequent: DataFrame, ranges: int) -> DataFrame:
    """Every phrase of two words or more with its weakest cut."""
    def ask(table: pa.Table) -> pa.Table:
        """Automata of the parts that this range's phrases need, one for each range that counts them."""
        parts = {part for phrase in table["phrase"].to_pylist() for cut in _cuts(phrase) for part in cut}
        asked = _listed([*parts], [1] * len(parts))
        home = _spots(asked) % ranges
        groups = np.unique(home).tolist()
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(groups), pa.string()), "home": pa.array(groups, pa.int32()),
            "asker": pa.array([table["home"][0].as_py()] * len(groups), pa.int32()),
            "automaton": pa.array([fold(Counts(asked.words, asked.phrases[home == g], asked.counts[home == g]))
                                   for g in groups], pa.binary())})

    def answer(table: pa.Table, asked: pa.Table) -> pa.Table:
        known = Automaton(fold(_listed(table["phrase"].to_pylist(), table["count"].to_pylist())))
        found = [fold(compose(Automaton(parts), known)) for parts in asked["automaton"].to_pylist()]
        return pa.table({"lang": asked["lang"], "home": asked["asker"], "automaton": pa.array(found, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        count: dict[bytes, int] = {}
        for automaton in answers["automaton"].to_pylist():
            part = unfold(Automaton(automaton))
            count |= zip(part.texts(), part.counts.tolist())
        rows = []
        for phrase, a in zip(table["phrase"].to_pylist(), table["count"].to_pylist()):
            sides = [(count[x.encode()], count[y.encode()]) for x, y in _cuts(phrase)]
            rows.append((phrase, a, *min(((l, r, 2_000_000 * a // (l + r)) for l, r in sides), key=lambda s: s[2])))
        phrase, a, l, r, scores = zip(*rows) if rows else [()] * 5
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(rows) if rows else [], pa.string()),
                         "phrase": pa.array(phrase, pa.string())}
                        | {k: pa.array(v, pa.int64()) for k, v in (("a", a), ("l", l), ("r", r), ("score", scores))})

    counted, longer = frequent.filter("size > 0"), frequent.filter("size > 1")
    asked = longer.groupBy("lang", "home").applyInArrow(ask, "lang string, home int, asker int, automaton binary")
    answers = counted.groupBy("lang", "home").cogroup(asked.groupBy("lang", "home")).applyInArrow(
        answer, "lang string, home int, automaton binary")
    return longer.groupBy("lang", "home").cogroup(answers.groupBy("lang", "home")).applyInArrow(
        score, "lang string, phrase string, a long, l long, r long, score long")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 covered: int = 80, top: int = 2000) -> DataFrame:
    """The most tightly bound phrases of 2 to ``longest`` words in each language.

    Upper-case ASCII letters count as lower-case ones; blanks and tabs separate words,
    and no phrase crosses one of ``.,;:!?`` or a line's end.  A phrase found ``least``
    times or more is scored at its weakest cut: ``2,000,000 * a / (l + r)``, where
    ``a``, ``l`` and ``r`` count the phrase and its parts.  It is dropped if a longer
    phrase around it occurs at least ``covered`` per cent as often.  ``n`` counts all
    words of the language.

    A null text counts as empty, a null language as ``und``.  Repeated rows count each
    time; other columns are ignored.  Counts lie in the cluster's shared folder meanwhile.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "phrases")
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    pairs = _pair_map(_pair_hashes(docs, "text", ranges), least)
    _frequent(_shards(docs, "text", longest, ranges, pairs), least, ranges).write.parquet(folder)
    frequent = spark.read.parquet(folder)
    inner = F.expr("""flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),
                      i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    around = (frequent.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("around")))
    totals = frequent.filter("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    order = F.desc("score"), F.desc("a"), "phrase"
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    kept = (_scored(frequent, ranges).join(around, ["lang", "phrase"], "left")
            .filter(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a"))))
    # the best of each share first, so that no task ranks all phrases of a language
    for keys in (["lang", share], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return (kept.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
