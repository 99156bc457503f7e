"""Token counts under edits against encoding the whole text again; all texts are made up for the tests."""

import os
import random
from pathlib import Path

import pytest

from marketplane.llm import tokens

PARTS = ["word", " word", "don't", "'", "'l", "l", "re", " ", "  ", "\n", "\n\n \t", "12", " 3", "!?", " --", "é", "漢字", "😀", " ", "\x1c", "\x85", "ſ", "a" * 90]


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def edited(text, edits):
    for start, end, new in reversed(edits):
        text = text[:start] + new + text[end:]
    return text


def test_edits_give_the_counts_of_a_fresh_encoding(ranks):
    count, draw = tokens.counter(ranks), random.Random(6)
    for trial in range(400):
        text = "".join(draw.choices(PARTS, k=draw.choice([0, 1, 5, 300, 2000])))
        tree = tokens.count_text(text, count)
        assert tree[1, 1] == count(text) and tree[0, 1] == len(text)
        for _ in range(3):
            places = [draw.randrange(len(text) + 1) for _ in range(draw.choice([1, 2, 9]))]
            edits = tokens.tidy_edits([
                {"start": p, "end": p + draw.choice([0, 1, 7, 400]), "text": "".join(draw.choices(PARTS, k=draw.choice([0, 1, 3, 500])))} for p in places], len(text))
            want = edited(text, edits)
            text, tree, _ = tokens.edit_text(text, tree, edits, count)
            assert text == want
            assert (tree[0, 1], tree[1, 1]) == (len(want), count(want)), (trial, edits)
            assert (tree == tokens.build_tree(tree[:, tree.shape[1] // 2 :])).all()


def test_a_small_edit_encodes_a_small_part(ranks):
    count = tokens.counter(ranks)
    text = "some words of a long text " * 20_000
    _, tree, encoded = tokens.edit_text(text, tokens.count_text(text, count), [(250_000, 250_004, "other")], count)
    assert 0 < encoded < 1500


def test_documents_with_odd_rows(spark, ranks):
    rows = [(1, "Write to a@b.c now", [(9, 14, "[MAIL]"), (12, 16, "x"), (None, 3, "y")]), (1, "Write to a@b.c now", None), (None, None, [(-5, 90, "new text")]),
            (3, "", []), (4, " " * 5000 + "x" * 5000, [(4999, 5001, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>").selectExpr("*", "1 as tree", "2 as n_tokens")
    counted = tokens.count_tokens(docs, ranks)
    count = tokens.counter(ranks)
    assert sorted(r.n_tokens for r in counted.collect()) == sorted(count(t or "") for _, t, _ in rows)
    edits = docs.where("doc_id is not null").select("doc_id", "edits").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in tokens.recount_tokens(counted.where("doc_id != 1").join(edits, "doc_id"), ranks).collect()}
    assert {k: (r.text, r.n_encoded) for k, r in got.items()} == {3: ("", 0), 4: (" " * 4999 + "x" * 4999, 9998)}
    assert all(r.n_tokens == count(r.text) for r in got.values())
    assert tokens.tidy_edits([{"start": 9, "end": 14, "text": "[MAIL]"}, {"start": 12, "end": 16, "text": "x"}, {"start": None, "end": 3, "text": "y"}], 18) == [(9, 16, "[MAIL]")]
    assert tokens.recount_tokens(tokens.count_tokens(docs.limit(0), ranks).selectExpr("*", "cast(null as array<struct<start:int,end:int,text:string>>) as edits"), ranks).collect() == []
