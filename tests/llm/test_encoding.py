"""Tokenizers against their libraries, and exact round trips of the file formats."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadrisk.llm import bpe, packed, pieces
from roadrisk.llm.jobs import tokenizer_file
from roadrisk.llm.pieces import PieceIds
from roadrisk.session import run_dir

# Made up for the test: odd texts, one with the string of a special token.
TEXTS = [None, "", " ", "a", "Hello world, it's 12:30!\n\n  Ünïcödé 日本語 ", "<|endoftext|> x",
         "aaaa" * 3000, "ná \x1c   b", "FOO... bar. Foo. ''s 'tis", "x" * 70 + " y"]
DOCS = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


@settings(deadline=None, max_examples=200)
@given(text=st.text(max_size=60))
def test_encoding_equals_tiktoken(text, ranks_path, reference):
    codec = bpe.load_codec(ranks_path)
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_encoding_digests(spark, ranks_path, reference):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], DOCS)
    for r in bpe.encoding_digests(docs, ranks_path).collect():
        text = TEXTS[r.doc_id] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4").tobytes()
        assert (r.n_tokens, r.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encoding_digests(docs.limit(0), ranks_path).count() == 0


@given(bits=st.integers(1, 32), n=st.integers(0, 40), seed=st.integers(0, 99))
def test_packing_round_trip(bits, n, seed):
    ids = np.random.default_rng(seed).integers(0, 1 << bits, n).astype(np.uint32)
    data = packed.pack(ids, bits)
    assert len(data) == -(-n * bits // 8)
    assert packed.unpack(data, n, bits).tolist() == ids.tolist()


def test_token_files(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(None, "no id", ""), *((7 * i, t, "") for i, t in enumerate(TEXTS))]
    docs = spark.createDataFrame(list(reversed(rows)), DOCS).repartition(3)
    out = run_dir(spark, "test-token-files")
    packed.write_token_files(docs, out, path, end_id=1)
    got = {r.doc_id: r for r in packed.token_positions(spark, out).collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        r = got[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_one_document_by_offset(spark):
    docs = spark.createDataFrame([(i, f"word {i}", "") for i in range(50)], DOCS)
    out = run_dir(spark, "test-token-blocks")
    packed.write_token_files(docs.coalesce(1), out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(out).first()
    data = memoryview(bytes(content.content))
    _, index = packed.read_index(data)
    doc_ids, sizes, ids = packed.read_block(data, int(index[0][0]))
    assert len(ids) == sum(sizes) and doc_ids == sorted(doc_ids)
    assert os.path.basename(content.path).startswith("part-")


@settings(deadline=None, max_examples=100)
@given(texts=st.lists(st.text("ab '\n1é日ABs.", max_size=30), max_size=8), long=st.integers(0, 400))
def test_pre_tokens_of_a_batch_merge_together(texts, long, ranks_path, reference):
    """New pre-tokens, short and long, give the same ids as each alone."""
    codec = bpe.load_codec(ranks_path)
    codec.pieces = PieceIds(codec.merge_all)
    texts = [*texts, "ab" * long, "", "a" * long]
    for _ in range(2):  # the second time all are remembered
        got = [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode_all(texts)]
        assert got == [reference.encode_ordinary(text) for text in texts]


def test_pieces_are_forgotten_and_found_again(monkeypatch):
    monkeypatch.setattr(pieces, "PIECES", 2)
    calls = []

    def lengths(new):
        calls.append(new)
        return np.array([len(p) for p in new for _ in p], np.uint32), np.array([len(p) for p in new])

    ids = PieceIds(lengths)
    for texts, asked in [([["a", "bb", "a"], []], ["a", "bb"]), ([["ccc", "bb"]], ["ccc"]),
                         ([["bb"]], ["bb"])]:
        flat, sizes = ids.of(texts)
        assert flat.tolist() == [len(p) for t in texts for p in t for _ in p]
        assert sizes.tolist() == [sum(map(len, t)) for t in texts] and calls[-1] == asked
    assert ids.of([])[1].tolist() == []
    assert [len(c) for c in pieces.chunks(["aa", None, "b", "cc"], 3)] == [3, 1]


def test_the_most_used_pieces_stay_known(monkeypatch):
    monkeypatch.setattr(pieces, "PIECES", 8)
    encoded = []

    def lengths(found):
        encoded.extend(found)
        return np.array([len(p) for p in found], np.uint32), np.ones(len(found), np.int64)

    ids = PieceIds(lengths)
    for i in range(40):
        flat, sizes = ids.of([["the"] * 3, [f"rare{i}" + "x" * i], [], ["the", "of"]])
        assert flat.tolist() == [3, 3, 3, len(f"rare{i}") + i, 3, 2] and sizes.tolist() == [3, 1, 0, 2]
    assert encoded.count("the") == encoded.count("of") == 1


def test_words_with_marks_are_encoded_together():
    # Made up for the test: words of letters, most with marks after them.
    path = tokenizer_file("word_bpe_49k.json")
    letters = "aeiouäöüéñ"
    words = [f"{a}k{b}r{c}{mark}" for a in letters for b in letters for c in letters
             for mark in ("", ",", "?!")]
    odd = ["b2b,", "漢字.", "\ua7cb.", "12:30", "...", "it's", "x-y;"]
    encoder, asked = packed.WordEncoder(path), []
    encode = encoder._encoded
    encoder._encoded = lambda texts: asked.extend(texts) or encode(texts)
    tokenizer = Tokenizer.from_file(path)
    found = encoder.encode([" ".join(odd + words + odd)], 1)[0]
    assert np.frombuffer(found, "<u4").tolist() == [
        *tokenizer.encode(" ".join(odd + words + odd), add_special_tokens=False).ids, 1]
    assert len(asked) <= len(words) // 500 + 1 + len(odd)
