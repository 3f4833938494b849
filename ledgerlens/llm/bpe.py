"""Byte-pair encoding by speculation: guess the tokens, check the guess, merge only on failure.

A greedy longest match proposes the tokens of each distinct word.  The proposal
equals the true byte-pair encoding exactly when every two neighbouring tokens
are compatible, that is, when merging their joined text yields the same two
tokens.  One vectorised pass tests all distinct neighbours of a batch; words
with an incompatible pair are merged step by step.

The vocabulary is a ``tokenizers`` JSON file whose words end in a suffix such
as ``</w>``, whose text is composed (NFC), lower-cased and cut by a ``Split``
pattern, and which has no decoder, so decoding joins tokens with a space.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.arrow import pieces, texts

NEVER = np.int64(1 << 40)
#: Distinct chunks a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
BATCH_BYTES = 4 << 20
#: Marks the end of a word; never part of one.
END = " "
#: Punctuation that is always a word of its own after letters.
PLAIN_ENDS = {".", ",", ";", ":", "!", "?"}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in set(shown) else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes white-space separated chunks of text; remembers what it has seen."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = np.full(max((vocab | special).values()) + 1, "", object)
        for token, i in (vocab | special).items():
            self.names[i] = token
        self.special = special
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        letters = byte_letters()
        self.letters = dict(enumerate(letters))
        self.inner_letter, self.final_letter = np.zeros((2, 512), np.int64)
        for letter in letters:
            self.inner_letter[ord(letter)] = vocab[letter]
            self.final_letter[ord(letter)] = vocab[letter + suffix]
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in special:
                self.matcher.add_word(token.removesuffix(suffix) + END if token.endswith(suffix) else token, i)
        self.matcher.make_automaton()

        # the merge that makes each token, its rank, and all merges sorted by pair
        size = len(self.names)
        self.rank = np.full(size, -1, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        a = np.array([vocab[x] for x, _ in merges], np.int64)
        b = np.array([vocab[y] for _, y in merges], np.int64)
        made = np.array([vocab[x + y] for x, y in merges], np.int64)
        ranks = np.arange(len(merges))
        self.rank[made], self.left[made], self.right[made] = ranks, a, b
        keys = a << 32 | b
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], ranks[order]
        self.made = made
        self.seen: dict[str, bytes] = {}

    def _words_of(self, chunk: str) -> list[str]:
        """Normalised words of a chunk, as byte letters; capital sigma has no final form."""
        if chunk.isascii() and chunk.isprintable():
            text = chunk.lower()
            if text.isalpha():
                return [text]
            return [text[:-1], text[-1]] if text[-1:] in PLAIN_ENDS and text[:-1].isalpha() else self.words(text)
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        found = [text] if text.isalpha() else self.words(text)
        return [w.encode().decode("latin-1").translate(self.letters) for w in found]

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest matches from the left over all words.

        Returns tokens, each token's word, and the words whose last match left out the word's end.
        """
        joined = END.join(words) + END
        found = np.array([*self.matcher.iter_long(joined)], np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 1 for w in words])
        word = np.searchsorted(ends, found[:, 0], "right")
        ended = np.zeros(len(words), bool)
        ended[word[found[:, 0] == ends[word] - 1]] = True
        return found[:, 1], word, ~ended

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of many words: each round applies every word's merge of lowest rank."""
        joined = np.frombuffer((END.join(words) + END).encode("utf-16-le"), np.uint16)
        stop = joined == ord(END)
        last = np.append(stop[1:], False)[~stop]
        letters = joined[~stop]
        token = np.where(last, self.final_letter[letters], self.inner_letter[letters])
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_token, done_word = [], []
        while len(token):
            rank = np.append(self.pair_rank(token[:-1], token[1:]), NEVER)
            rank[:-1][word[1:] != word[:-1]] = NEVER
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = lowest == NEVER
            done_token.append(token[over])
            done_word.append(word[over])
            # of overlapping equal pairs, the first, third, ... merge
            hit = np.flatnonzero((rank == lowest) & ~over)
            fresh = np.append(True, np.diff(hit) != 1)[:len(hit)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0)) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            token[hit] = self.made[rank[hit]]
            stay = ~over
            stay[hit + 1] = False
            token, word = token[stay], word[stay]
        token, word = np.concatenate(done_token), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return token[order], word[order]

    def pair_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, ``NEVER`` where there is none."""
        key = x << 32 | y
        spot = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[spot] == key, self.pair_ranks[spot], NEVER)

    def compatible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins ``x``'s end to ``y``'s start.

        Undoes the merges of both tokens from the last to the first.  The parts
        that meet at the boundary may merge only before the merge that
        swallowed them; of equal ranks the left one comes first.
        """
        x, y = x.copy(), y.copy()
        good = np.ones(len(x), bool)
        before_x, before_y = np.full(len(x), NEVER), np.full(len(x), NEVER)
        at = np.arange(len(x))
        while len(at):
            rank = self.pair_rank(x[at], y[at])
            clash = (rank < before_x[at]) & (rank <= before_y[at]) & (rank < NEVER)
            good[at[clash]] = False
            rx, ry = self.rank[x[at]], self.rank[y[at]]
            on = ~clash & ((rx >= 0) | (ry >= 0))
            at, rx, ry = at[on], rx[on], ry[on]
            undo_y = ry >= rx
            i, j = at[undo_y], at[~undo_y]
            before_y[i], y[i] = ry[undo_y], self.left[y[i]]
            before_x[j], x[j] = rx[~undo_y], self.right[x[j]]
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, and where each word's tokens start and end."""
        token, word, wrong = self.guess(words)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(token[inside] << 32 | token[inside + 1], return_inverse=True)
        wrong[word[inside[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]]]] = True
        failed = np.flatnonzero(wrong)
        if len(failed):
            exact, of = self.merge([words[i] for i in failed.tolist()])
            keep = ~wrong[word]
            token, word = np.append(token[keep], exact), np.append(word[keep], failed[of])
            order = np.argsort(word, kind="stable")
            token, word = token[order], word[order]
        return token, np.searchsorted(word, np.arange(len(words) + 1))

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that were not seen before and remember ids and decoded text."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = [c for c in chunks if c not in self.seen]
        plans: list[list[str | int]] = []
        for chunk in new:
            if self.cut_special and "<" in chunk:
                parts: list[str | int] = []
                for part in self.cut_special.split(chunk):
                    parts += [self.special[part]] if part in self.special else self._words_of(part)
                plans.append(parts)
            else:
                plans.append(self._words_of(chunk))
        words = list({w for p in plans for w in p if isinstance(w, str)})
        known: dict[str | int, bytes] = {i: np.int32(i).tobytes() for i in self.special.values()}
        if words:
            token, bounds = self.encode_words(words)
            packed, bounds = token.astype(np.int32).tobytes(), (4 * bounds).tolist()
            known |= {w: packed[i:j] for w, i, j in zip(words, bounds, bounds[1:])}
        self.seen |= {chunk: known[parts[0]] if len(parts) == 1 else b"".join([known[p] for p in parts])
                      for chunk, parts in zip(new, plans)}

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.names[ids].tolist())

    def encode(self, documents: list[str]) -> list[np.ndarray]:
        """Token ids of each document."""
        # chunks end at white space, where neither words nor composed letters continue
        cut = [BLANKS.split(t) if SEPARATORS.search(t) else t.split() for t in documents]
        self.learn(set().union(*cut))
        return [np.frombuffer(b"".join([*map(self.seen.__getitem__, chunks)]), np.int32) for chunks in cut]


BLANKS = re.compile(r"[\x09-\x0D ]")
#: ``str.split`` takes these for white space; the vocabulary's pattern takes them for symbols.
SEPARATORS = re.compile(r"[\x1C-\x1F]")


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text",
                     ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Append the token ids of ``text`` and the text they decode to.

    ``tokenizer_json`` is the content of the vocabulary file, which is
    broadcast.  A null text counts as empty and has no tokens.  Columns
    already named ``ids`` or ``decoded`` are replaced; others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    docs = docs.drop(ids, decoded)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False)),
                           T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in pieces(batches, text, BATCH_BYTES):
            found = encoder.encode(texts(batch[text]))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            plain = [encoder.decode(f) for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(plain, pa.string())],
                                             [*batch.schema.names, ids, decoded])

    return docs.mapInArrow(run, schema)
