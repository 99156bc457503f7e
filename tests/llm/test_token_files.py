"""Wavelet matrices and token files against plain lists; all texts are made up for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketplane.llm import token_files
from marketplane.llm.wavelet import WaveletMatrix
from marketplane.llm.words import WordEncoder

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size", [0, 1, 63, 64, 511, 512, 513, 5000])
def test_wavelet_matrix(size):
    values = np.random.default_rng(size).zipf(1.5, size).clip(0, 127).astype(np.uint32)
    matrix = WaveletMatrix.of(values, 7)
    assert (matrix.values() == values).all()
    assert (matrix.access(np.arange(size)) == values).all()
    for value in (0, 1, 2, 5, 127, 128, 1000):
        assert (matrix.find(value) == np.flatnonzero(values == value)).all()
        assert matrix.count(value) == (values == value).sum()
        assert matrix.count(value, size // 3, size // 2) == (values[size // 3 : size // 2] == value).sum()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = [" ".join(draw.choice("Red green, blue! Größe 日本 x1".split()) for _ in range(n)) for n in (1, 5, 40, 3000)]
    rows = [(k * 7 % 101, texts[k % 4]) for k in range(101)]
    return rows + [(200, None), (201, ""), (202, " \n"), (None, "no id"), (5, "again"), (203, "<|endoftext|>")]


@pytest.mark.parametrize("shard_tokens", [1, 1000, 1 << 22])
def test_round_trip_and_lookups(spark, scratch, rows, shard_tokens):
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, part long, size long, tie long")
    path = scratch + "/tokens"
    token_files.write_token_files(docs, VOCABULARY.read_text(), path, end=2, shard_tokens=shard_tokens)
    got = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    ids = [tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    expected = [(i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in rows]
    first = lambda pair: (pair[0] is not None, pair[0] or 0, pair[1])
    assert sorted(zip([r.doc_id for r in got], ids), key=first) == sorted(expected, key=first)
    assert [r.doc_id for r in got] == sorted([i for i, _ in rows], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist() and all(r.n_tokens == len(i) for r, i in zip(got, ids))

    common = expected[3][1][0]
    wanted = [common, 2, 7, 60_000]
    places = sorted((w, d, p) for d, own in expected if d is not None for p, w in enumerate(own) if w in wanted)
    found = token_files.find_ids(spark, path, wanted).where("doc_id is not null").collect()
    assert sorted((r.id, r.doc_id, r.place) for r in found) == places
    counts = {r.id: r.n for r in token_files.count_ids(spark, path, wanted).collect()}
    assert counts == {w: sum(own.count(w) for _, own in expected) for w in wanted}


def test_words_are_encoded_like_whole_texts():
    tokenizer, draw = Tokenizer.from_file(str(VOCABULARY)), random.Random(4)
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    # Two words are remembered at most, and odd white space and marks stand next to spaces.
    own = WordEncoder(encode, remembered=2)
    for n in range(100):
        texts = ["".join(draw.choice(["The", "don't", " ", " ", "\n", "\x1c", "\xa0", "\u0301", "Σ", "İ", "12", "?!"]) for _ in range(n)) for _ in range(3)]
        assert [i.tolist() for i in own(texts)] == encode(texts)


def test_runs_are_encoded_like_whole_texts():
    tokenizer, draw = Tokenizer.from_file(str(VOCABULARY)), random.Random(5)
    encode, _ = token_files.encoder(VOCABULARY.read_text())
    parts = ["The", "straße", "ÀÉÞ", "ÿ", "×", "÷", "ñ", "Ł", "İ", "Σ", "K", "J", "\u030c", "\u0301", "'s", "'", "12", "٣", "²", "_", "?!", ",", "<", "<|endoftext|>",
             "<|ENDOFTEXT|>", "日本", "🙂", "\x7f", "\x00", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\xad", "\u2028", " ", " ", " ", "\n"]
    for n in range(400):
        texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(n // 4 + 1))) for _ in range(4)]
        assert [i.tolist() for i in encode(texts)] == [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_words_that_differ_in_case_and_marks_are_encoded_once():
    token_files.encoder.cache_clear()
    encode, _ = token_files.encoder(VOCABULARY.read_text())
    encode(["The the, THE. É2é", "(the) don't the!"])
    assert sorted(encode.known.to_pylist()) == sorted(["the", ",", ".", "é", "2", "(", ")", "don't", "!"])


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, VOCABULARY.read_text(), scratch + "/none", end=2)
    assert token_files.read_documents(spark, scratch + "/none").count() == 0
