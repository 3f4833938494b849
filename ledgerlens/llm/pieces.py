"""Byte-pair encoding over pieces by a table of last tokens.

The encoding of a text's prefix ends in one certain token, whatever follows
inside the prefix.  So one pass from left to right settles the last token of
every prefix: an automaton finds the pieces that end there, and the right one is
the one compatible with the last token of the prefix before it, that is, merging
their joined text yields just these two.  Walking back from the end through the
table recovers the encoding in time linear in the text.

The vocabulary is a SentencePiece BPE model that keeps text as it is, marks
blanks and the start of a text by ``▁`` and writes characters without a piece as
bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.arrow import pieces as cut_batches
from ledgerlens.llm.arrow import texts

BLANK = "▁"
#: Distinct chunks, and pairs of pieces, that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters of the longest chunk worth remembering.
LONGEST_KEPT = 40
#: Numbers from here on stand for characters without a piece.
FIRST_SPARE = 1 << 24
BATCH_BYTES = 4 << 20
#: Characters of a text that are cut into chunks at once.
SLICE = 1 << 22
#: Bytes that aren't UTF-8 after decoding, as Python marks them.
BROKEN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces that text can hold with their scores, and the ids of the 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    decoded: tuple[bytes, ...]

    @staticmethod
    def load(model: bytes) -> Vocabulary:
        """Read a model file's content; other kinds of models are refused."""
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        every = range(source.vocab_size())
        names = [source.id_to_piece(i) for i in every]
        byte_ids = tuple(i for i in every if source.is_byte(i))
        if len(byte_ids) != 256 or any(source.is_unused(i) for i in every) or source.normalize(" ﬁ  x ") != "▁▁ﬁ▁▁x▁":
            raise ValueError("the model must keep text as it is, start it with a blank and fall back to bytes")
        plain = [i for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        decoded = [b""] * len(names)
        for i in plain:
            decoded[i] = names[i].replace(BLANK, " ").encode()
        for value, i in enumerate(byte_ids):
            decoded[i] = bytes([value])
        decoded[source.unk_id()] = " ⁇ ".encode()
        return Vocabulary({names[i]: i for i in plain}, {names[i]: source.get_score(i) for i in plain},
                          byte_ids, tuple(decoded))


class Characters(dict):
    """Number of each single character: its piece's id, or one beyond all ids."""

    def __missing__(self, character: str) -> int:
        self[character] = number = FIRST_SPARE + ord(character)
        return number


class PieceEncoder:
    """Encodes and decodes texts; remembers the chunks it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.byte_ids
        self.decoded = np.array([*vocabulary.decoded, None], object)[:-1]
        self.names = {i: piece for piece, i in vocabulary.ids.items()}
        self.characters = Characters({p: i for p, i in vocabulary.ids.items() if len(p) == 1})
        self.matcher = ahocorasick.Automaton()
        joined = {p: i for p, i in vocabulary.ids.items() if len(p) > 1}
        for piece, i in joined.items():
            self.matcher.add_word(piece, (i, len(piece)))
        self.matcher.make_automaton()
        # no merge crosses the start of a run of blanks, nor touches a character that no longer piece holds
        inside = {c for p in joined for c in p}
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in inside)
        whole = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in joined)
        self.chunks = re.compile("(?s:.+)" if whole else f"{BLANK}*+[^{BLANK}{alone}]+|{BLANK}+|[{alone}]").findall
        self.cut = None if whole else re.compile(f"(?<=[^{BLANK}]){BLANK}")
        self.fits: dict[int, bool] = {}
        self.seen: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Encoding by definition: join the neighbours of the best score, the leftmost of equals, until none is left."""
        parts = [*text]
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` stays a token of its own after ``left``, or at the start of a text (-1)."""
        pair = [self.names.get(i) or chr(i - FIRST_SPARE) for i in (left, right) if i >= 0]
        return self.merge("".join(pair)) == pair

    def tokens(self, chunk: str) -> list[int]:
        """Encoding of a chunk through the last token of each prefix: a character, unless a longer piece fits."""
        last = [*map(self.characters.__getitem__, chunk), -1]  # the last entry stands before the first character
        sizes = [1] * len(chunk)
        fits, settled = self.fits, -1
        for end, (token, size) in self.matcher.iter(chunk):
            if end == settled:
                continue
            before = last[end - size]
            pair = before << 32 | token
            fit = fits.get(pair)
            if fit is None:
                fit = fits[pair] = self.compatible(before, token)
            if fit:
                last[end], sizes[end], settled = token, size, end
        found, end = [], len(chunk) - 1
        while end >= 0:
            found.append(last[end])
            end -= sizes[end]
        return found[::-1]

    def learn(self, chunk: str) -> bytes:
        found = self.tokens(chunk)
        if max(found) >= FIRST_SPARE:
            found = [j for i in found for j in (
                (i,) if i < FIRST_SPARE else map(self.byte_ids.__getitem__, chr(i - FIRST_SPARE).encode()))]
        packed = array("i", found).tobytes()
        if len(chunk) <= LONGEST_KEPT:
            self.seen[chunk] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids; an empty text has none."""
        marked = BLANK + text.replace(" ", BLANK) if text else ""
        found, start = [], 0
        while start < len(marked):
            cut = self.cut.search(marked, start + SLICE) if self.cut else None
            end = cut.start() if cut else len(marked)
            for memory in (self.seen, self.fits):
                if len(memory) > REMEMBERED:
                    memory.clear()
            known, learn = self.seen.get, self.learn
            found.append(b"".join([known(c) or learn(c) for c in self.chunks(marked, start, end)]))
            start = end
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; the blank that marks its start goes, a byte that isn't UTF-8 becomes U+FFFD."""
        text = b"".join(self.decoded[ids].tolist()).decode(errors="surrogateescape").removeprefix(" ")
        return text if text.isascii() else BROKEN.sub("�", text)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One for each worker, which keeps what it has learned from task to task."""
    return PieceEncoder(Vocabulary.load(model))


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text",
                  ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """Append the token ids of ``text`` and the text they decode to.

    ``model`` is the content of the vocabulary file, which is broadcast.  A null
    text counts as empty and has no tokens.  Columns already named ``ids`` or
    ``decoded`` are replaced; others pass through.
    """
    Vocabulary.load(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(ids, decoded)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False)),
                           T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in cut_batches(batches, text, BATCH_BYTES):
            found = [encoder.encode(t) for t in texts(batch[text])]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            plain = pa.array([encoder.decode(f) for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, plain], [*batch.schema.names, ids, decoded])

    return docs.mapInArrow(run, schema)
