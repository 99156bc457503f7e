"""Operators on documents against plain versions; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketplane.llm import contamination, jobs, mixing, near_duplicates, personal_data, quality, repeats
from marketplane.operators.graph import connected_components
from tests.llm import brute

SCHEMA = "doc_id long, text string, source string, node long, row long, n long"


def words(draw, count):
    return " ".join(draw.choice("alpha beta gamma delta Épsilon zeta eta theta iota kappa".split()) + str(draw.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    base = [words(draw, n) for n in (7, 30, 120, 400, 3000)]
    out = [None, "", " \n\t", "one", "ONE", "one two three", "a b c d e", "A b c d e"]
    for text in base:
        out += [text, text, text.upper(), text + " more", " ".join(w if i % 25 else "changed" for i, w in enumerate(text.split()))]
    shared = words(draw, 60)
    out += [f"{words(draw, n)} {shared} {words(draw, 9)}" for n in (3, 5, 8, 200)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k % 5 else None, 7, 7, 7) for k, t in texts.items()], SCHEMA)


@pytest.mark.parametrize("limit", [5000, 2])
def test_near_duplicates(docs, texts, limit):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 85, group_limit=limit).collect()}
    assert got == brute.components(texts, 85)


def test_no_part_holds_a_large_group(spark):
    rows = spark.range(3000).select(F.lit(1).alias("key"), F.col("id").alias("node"), (F.col("id") % 100 > 0).alias("linked"))
    met, parts = set(), {}
    for r in near_duplicates.in_parts(rows, "key", F.lit(1 / 100)).collect():
        parts.setdefault(r.part, []).append(r.node)
    for nodes in parts.values():
        met |= {(a, b) for a in nodes if a % 100 == 0 for b in nodes}
    assert max(map(len, parts.values())) < 300 and len(met) == 30 * 3000


def test_large_group_with_members_beyond_the_hubs_reach(spark):
    draw = random.Random(8)
    base = words(draw, 200).split()
    # Chains of texts that each change a few more words than the one before.
    texts = {}
    for chain in range(6):
        text = list(base)
        for step in range(12):
            text[10 * step + chain] = f"c{chain}"
            texts[len(texts)] = " ".join(text)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 96, group_limit=10).collect()}
    want = brute.components(texts, 96)
    assert got == want and len({component for _, component in want.values()}) > 1


def test_near_duplicates_of_odd_rows(spark, docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(odd).collect()), key=str)
    assert got == [(3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False), (None, 2, None, True)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (100, 101), (5, 5), (None, 3)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_contamination(spark, docs, texts):
    some = texts[18].split()
    items = [(1, " ".join(some[10:40])), (2, " ".join(some[10:40]).upper()), (10, " ".join(some[50:57])), (3, "one two"), (4, None), (5, "?!"), (None, "one"), (6, "kappa1")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination.find_contamination(docs, bench).collect()}
    assert got == brute.contamination(texts, items, 13)
    assert not any(r.contaminated for r in contamination.find_contamination(docs, bench.limit(0)).collect())
    assert contamination.find_contamination(docs.limit(0), bench).collect() == []


def test_contamination_with_a_full_filter(spark, docs, texts, monkeypatch):
    """A benchmark too large for its filter gives the same result."""
    monkeypatch.setattr(contamination, "LEAST_FILTER_BITS", contamination.BITMAP_BITS)
    monkeypatch.setattr(contamination, "MOST_FILTER_BITS", contamination.BITMAP_BITS)
    filler = random.Random(8)
    items = [("long", " ".join(str(filler.randrange(10**6)) for _ in range(150_000))), ("known", " ".join(texts[18].split()[10:40]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    shingles = bench.withColumnRenamed("item_id", "item").mapInArrow(contamination._item_windows(5), "item string, n int, shingles array<long>").selectExpr("shingles[0] AS shingle")
    assert np.unpackbits(contamination._shingle_filter(shingles)).mean() > 0.95
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination.find_contamination(docs, bench).collect()}
    assert got == brute.contamination(texts, items, 13)


@pytest.mark.parametrize("limit", [20_000, 0])
def test_repeated_passages(docs, texts, limit):
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs, length=60, gram=20, group_limit=limit).collect()}
    assert got == dict(zip(texts, brute.without_repeats(list(texts.values()), 60)))


def test_repeats_within_a_text_and_equal_rows(spark):
    passage = "é" + "".join(map(chr, range(40, 120)))
    rows = [(1, passage + "x" + passage), (None, "q" * 300), (2, "w" + passage[:50]), (2, "w" + passage[:50])]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=40, gram=16).collect()
    want = brute.without_repeats([t for _, t in rows], 40)
    assert sorted((bytes(r.kept), r.n_spans) for r in got) == sorted(want)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_text_without_repeated_passages_can_be_read(spark, scratch):
    """The two letters before the passage share their last byte, so the cut goes through them."""
    passage = " ".join(f"word{i}" for i in range(80))
    rows = [(1, "One \u00e9" + passage + " end"), (2, "Two \u0129" + passage), (3, "\u00fcber"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, scratch).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "One \ufffd end", 2: "Two \ufffd", 3: "\u00fcber", 4: ""}
    assert bytes(got[1].kept) == b"One \xc3 end" and got[1].kept_sha256 == hashlib.sha256(b"One \xc3 end").hexdigest()


def test_mix_reaches_its_targets(spark):
    draw = random.Random(1)
    rows = [(i, words(draw, draw.randrange(0, 60)), draw.choice(["a", "a", "a", "b", "ç", None])) for i in range(900)] + [(900, None, "a"), (None, "x y", "b"), (None, "x y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, shard_words=2000).collect()
    again = mixing.mix_sources(docs.repartition(5), shard_words=2000).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, again))
    total = sum(r["size"] for r in got)
    targets = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in targets.items():
        taken = sum(r.taken for r in got if r.source == source)
        assert target <= 2 * size and abs(taken - target) <= 8 * (size // 2000 + 1)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert mixing.mix_sources(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_apportionment_matches_seat_by_seat_allocation(spark, block):
    draw = random.Random(block)
    goals = {i: draw.random() ** 4 * 20_000 for i in range(30)}
    seats = dict.fromkeys(goals, 0)
    for _ in range(int(sum(goals.values()) / block + 0.5)):
        seats[max(goals, key=lambda g: goals[g] / (2 * seats[g] + 1))] += 1
    groups = spark.createDataFrame(list(goals.items()), "source long, goal double")
    assert {r.source: r.quota for r in mixing.apportion(groups, ["source"], "goal", block).collect()} == seats


PATTERNS = {  # what the strict patterns must find, as Python writes it
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def strict(text):
    def luhn(d):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda v: re.sub(r"\D", "", v)
    good = {"email": lambda v: True, "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
            "card": lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v)), "phone": lambda v: 8 <= len(digits(v)) <= 15}
    return [(i, m.start(), m.end()) for i, k in enumerate(PATTERNS) for m in re.finditer(PATTERNS[k], text or "") if good[k](m.group())]


def test_personal_data(spark):
    draw = random.Random(2)
    parts = ["a@b.c_d@e.f", "x@y", "é 😀", "1.2.3.4.5.6.7.8", "001.0256.3.4", "255.255.255.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-567", "+1 2", "+12345678901234567", "5 5 5", "@", "a.b+c@mail-x.example.org", "--", "\n", "tel ", "0004.1.1.1"]
    texts = [None, "", "1 " * 20_000, "a" * 50_000, "+1" * 5000, "1.2.3.4 " * 700] + ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    model = personal_data.train_span_model(spark)
    got = personal_data.find_personal_data(docs, model).select("doc_id", "strict", "spans", personal_data.redact(F.coalesce("text", F.lit("")), F.col("spans")).alias("clean")).collect()
    for r in got:
        want = strict(texts[r.doc_id])
        assert [tuple(s) for s in r.strict] == want
        assert set(want) <= {tuple(s) for s in r.spans}
        assert not any(k == "email" for k, *_ in [(personal_data.KINDS[s[0]],) for s in strict(r.clean)])
    # Made-up sentences the trees have not seen.
    held = personal_data.example_sentences(600, seed=77)
    seen = personal_data.find_personal_data(spark.createDataFrame(held, "text string, kind string, label double"), model)
    right, wrong, all_of_them = seen.agg(F.sum(F.when(F.size("spans") > 0, F.col("label"))), F.sum(F.when(F.size("spans") > 0, 1 - F.col("label"))), F.sum("label")).first()
    assert right / (right + wrong) > 0.95 and right / all_of_them > 0.7


def test_quality_rules_on_held_out_rows(spark):
    draw = random.Random(3)
    good = [words(draw, draw.randrange(20, 90)).replace("1", "") + "." for _ in range(150)]
    poor = [" ".join(w + "###" for w in words(draw, 30).split()) if i % 2 else "BUY NOW!! " * 20 for i in range(150)]
    rows = [(i, t, label) for i, (t, label) in enumerate([*((t, 1) for t in good), *((t, 0) for t in poor), ("x", None), (None, 0)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train_rules(docs, docs.where("doc_id % 3 != 1"))
    scored = quality.score_quality(docs, model).join(docs, "doc_id").where("doc_id % 3 = 1 and label is not null").collect()
    assert sum(r.predicted == r.label for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.train_rules(docs, docs.limit(0)).rules == ()


def test_rows_without_an_id_spread_over_shards(spark):
    docs = spark.createDataFrame([(None, "a", f"w{i} " * 20) for i in range(200)], "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, share=0.5, repeats=1.0, shard_words=400)
    # One shard would take whole documents only; every shard of about 20 cuts one.
    assert got.where("taken > 0 AND taken < size").count() > 3
    assert got.agg({"taken": "sum"}).first()[0] == 2000
