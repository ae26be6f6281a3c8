"""Token files: exact round trips against the tokenizer library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrolake.llm import simple8b
from ferrolake.llm.token_files import PieceEncoder, read_ids, token_index, write_token_files

TEXTS = ["", " ", "a", "  two  spaces ", "line\n next\n\n\tend\n", "don't we'll  ' s", "日本語 テスト　x", "é̈ ̈a \x85 c",
         "x" * 500 + " y", "12 34  5,6 !! ?", "<|endoftext|> is text <|endoftext|>", "one two one two three"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300))
@settings(deadline=None)
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint64)
    assert np.array_equal(simple8b.decode(*simple8b.encode(ids), len(ids)), ids)


def test_small_ids_share_words():
    assert len(simple8b.encode(np.ones(600, np.uint64))[0]) == 10
    assert len(simple8b.encode(np.full(600, 40_000, np.uint64))[0]) == 200


@given(st.lists(st.text(alphabet=" \t\n\x0b\x85\xa0\u2003aZé'ſ1.日́", max_size=30), min_size=1, max_size=8))
@settings(deadline=None)
def test_pieces_give_the_ids_of_whole_texts(tokenizer_path, reference, texts):
    encoder = test_pieces_give_the_ids_of_whole_texts.__dict__.setdefault(
        "encoder", PieceEncoder(open(tokenizer_path, encoding="utf-8").read()))
    assert [ids.tolist() for ids in encoder.encode(texts)] == [*map(reference, texts)]


def test_special_names_have_their_own_id(tokenizer_path, reference):
    encoder = PieceEncoder(open(tokenizer_path, encoding="utf-8").read())
    texts = ["a<|endoftext|> b c", "a <|endoftext|> b", "<|endoftext|>", "plain words"]
    found = [ids.tolist() for ids in encoder.encode(texts)]
    assert found == [*map(reference, texts)]
    assert [50256 in ids for ids in found] == [True, True, True, False]


def test_new_line_starts_are_tokenised_together(tokenizer_path, reference, monkeypatch):
    encoder = PieceEncoder(open(tokenizer_path, encoding="utf-8").read())
    given_texts, whole = [], encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: given_texts.extend(texts) or whole(texts))
    texts = ["\n".join(f"line{i}é, and more" for i in range(300)), "\n\n\nfar down\n\tend", "Start"]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [*map(reference, texts)]
    assert len(given_texts) < 12


def test_forgetting_changes_no_ids(tokenizer_path, reference, monkeypatch):
    monkeypatch.setattr("ferrolake.llm.token_files.KEPT_PIECES", 6)
    encoder = PieceEncoder(open(tokenizer_path, encoding="utf-8").read())
    texts = [f"the word{i} and the other{i % 3}" for i in range(20)]
    assert [encoder.encode([t])[0].tolist() for t in texts] == [*map(reference, texts)]


def test_files_hold_every_document_in_order(spark, scratch, tokenizer_path, reference):
    rows = [(i * 7 % len(TEXTS), text, "x") for i, text in enumerate(TEXTS)] + [(3, "again", "x"), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string")
    write_token_files(docs, f"{scratch}/files", tokenizer_path)
    index = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"])
                   for r in token_index(spark, f"{scratch}/files").collect())
    expected = sorted((-1 if i is None else i, zlib.crc32(np.array([*reference(t), 2], "<u4").tobytes()))
                      for i, t, _ in rows)
    assert sorted((-1 if i is None else i, crc) for _, i, _, crc in index) == expected
    assert [i for _, i, _, _ in index] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert all(a[0] + a[2] == b[0] for a, b in zip(index, index[1:], strict=False)) and index[0][0] == 0
    ids = {r["doc_id"]: r["ids"] for r in read_ids(spark, f"{scratch}/files").collect()}
    assert ids[0] == [*reference(TEXTS[0]), 2]


def test_no_documents(spark, scratch, tokenizer_path):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/none", tokenizer_path)
    assert token_index(spark, f"{scratch}/none").count() == 0
