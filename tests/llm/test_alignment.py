"""Token alignment against a plain version; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from marketplane.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = (FOLDER / "byte_bpe_50k.json").read_text()
MODEL = (FOLDER / "piece_bpe_32k.model").read_bytes()


def plain_groups(text):
    a, b = alignment.byte_level(TOKENIZER), alignment.pieces(MODEL)
    sides = []
    for side in (a, b):
        ids, at, out = side.encode([" " + (text or "")])[0], 0, []
        for i in ids:
            at += len(side.tokens[i])
            out.append((at, i))
        sides.append(out)
        if not text or b"".join(side.tokens[i] for i in ids) != b" " + text.encode():
            return []
    common = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    return [tuple([i for e, i in side if start < e <= end] for side in sides) for start, end in zip([0, *common], common)]


def plain_alignment(rows):
    groups = [(doc, plain_groups(text)) for doc, text in rows]
    links = [[(x, y) for a, b in own for x in a for y in b] for _, own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    out = []
    for (doc, own), pairs in zip(groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        out.append((doc, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs), sum(counts[p] == most[p[0]] for p in pairs),
                    sum(counts[p] for p in pairs), hashlib.sha256(text.encode()).hexdigest() if own else ""))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = "The cat's 12345 Überraschung naïve 日本語の文 emoji🙂 <|endoftext|> <s> http://a.b/c?d=e antidisestablishmentarianism 3.14 x".split()
    texts = [" ".join(draw.choice(words) for _ in range(n)) for n in (1, 2, 9, 30, 400)]
    texts += [None, "", " ", "  two  spaces ", "tab\tand\nline", "a▁b", "ﬁ ligature", " ", "=" * 300, "ab" * 5000, "-=" * 40 + " end", "\x00", "a\n  b \t c\x1c d\xa0 e \n", "was.\nThe  end.\n "]
    return [(k, texts[k % len(texts)]) for k in range(60)] + [(None, "no id"), (3, "again"), (3, "again")]


@pytest.mark.parametrize("size, wide", [(1 << 22, 4096), (10, 1)])
def test_alignment(spark, monkeypatch, rows, size, wide):
    monkeypatch.setattr(alignment, "WIDE", wide)
    docs = spark.createDataFrame([(i, t, 1, b"k", 2) for i, t in rows], "doc_id long, text string, copies long, key binary, n_a long")
    got = alignment.align_vocabularies(docs, TOKENIZER, MODEL, size).collect()
    assert sorted(map(tuple, got), key=repr) == plain_alignment(rows)


def test_wide_groups_count_like_narrow_ones(monkeypatch, rows):
    sides = alignment.byte_level(TOKENIZER), alignment.pieces(MODEL)
    texts = [" " + t for _, t in rows if t]
    narrow = alignment.align_words(texts, *sides)
    monkeypatch.setattr(alignment, "WIDE", 0)
    wide = alignment.align_words(texts, *sides)
    assert all((getattr(narrow, name) == getattr(wide, name)).all() for name in ("first", "pair", "times"))


def test_long_words_are_encoded_like_short_ones(monkeypatch):
    side, draw = alignment.byte_level(TOKENIZER), random.Random(3)
    texts = [" " + "".join(draw.choice("abc,. \t\n1") for _ in range(n)) for n in range(200)]
    fast = side.encode(texts)
    monkeypatch.setattr(alignment, "SHORT", 0)
    assert side.encode(texts) == fast


def test_no_documents(spark):
    assert alignment.align_vocabularies(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, MODEL).count() == 0
