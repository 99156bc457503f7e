"""Stages of the corpus pipeline on documents without ids and with repeated ids; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(count))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)


def pairs(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_each_group_of_near_copies_stays(spark):
    a, b, c, d, e = (words(i, 60) for i in range(5))
    rows = [(1, a), (1, a), (None, a), (1, b), (None, c), (None, c), (None, d), (7, e), (5, e + " more")]
    want = [(1, a), (1, b), (None, c), (None, d), (5, e + " more")]
    assert pairs(corpus.drop_near_copies(spark, frame(spark, rows), "")) == sorted(want, key=str)


def test_texts_with_four_fifths_in_common_are_near_copies(spark):
    text = words(9, 104).split()
    # Two changed words change 10 of 100 shingles: 90 of 110 are common.
    other = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(text)]
    assert pairs(corpus.drop_near_copies(spark, frame(spark, [(1, " ".join(text)), (2, " ".join(other))]), "")) == [(1, " ".join(text))]


def test_only_contaminated_rows_go(spark, scratch):
    bad, a, b, c = (words(i, 40) for i in range(4))
    spark.createDataFrame([(1, bad)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, bad), (None, a), (1, bad), (1, b), (2, c)]
    assert pairs(corpus.drop_contaminated(spark, frame(spark, rows), scratch)) == sorted([(None, a), (1, b), (2, c)], key=str)


def test_mix_takes_documents_without_an_id(spark):
    rows = [(None, words(1, 40)), (None, words(2, 80)), (3, words(3, 40)), (3, words(4, 80)), (4, words(5, 40))]
    got = corpus.mix_by_source(spark, frame(spark, rows), "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    assert all(r["size"] == len(r.text.split()) for r in got)
    assert sum(r.taken for r in got) == pytest.approx(1.5 * 280, abs=8)
