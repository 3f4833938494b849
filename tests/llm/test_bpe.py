"""The speculative encoder against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import WordEncoder, encode_documents
from ledgerlens.llm.queries import token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "  ", "a", "aaaaaaa aaaa", "<|endoftext|>x y<|startoftext|>", "don't I'LL 'S", "é Ȩ́",
       "ΑΣ ΟΔΟΣ σς", "İstanbul ǅ ﬁ", "x\x85y\xa0z w\x1cq", "日本語 テスト 123 ４５", "🙂🙂 👨‍👩",
       "\x00\x01a", "ẞß straße", "ⅷⅧ ²³", "<|endoftext|", "½x", "q" * 300, "hendand hend!? ..."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return WordEncoder(file.read())


def check(encoder, library, texts):
    for text, ids in zip(texts, encoder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_odd_texts(encoder, library):
    check(encoder, library, ODD)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("abcdehinorstABTé '.,!<|>\n19"), max_size=40), min_size=1, max_size=5))
def test_random_texts(encoder, library, texts):
    check(encoder, library, texts)


def test_dataframe_columns_and_nulls(spark, encoder):
    rows = [(1, None, "kept"), (2, "", None), (3, "Hello world", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    with open(PATH, encoding="utf-8") as file:
        got = {r.doc_id: r for r in encode_documents(docs, file.read()).collect()}
    assert got[1].token_ids == got[2].token_ids == [] and got[1].decoded_text == ""
    assert got[3].token_ids == encoder.encode(["Hello world"])[0].tolist()


def test_digests_of_all_documents(spark, odd_dir, library):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in token_digests(spark, odd_dir).collect()}
    assert len(got) == len(docs)
    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    for row in docs:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        r = got[row.doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))
