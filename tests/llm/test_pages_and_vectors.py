"""Operators on pages and embeddings against plain versions; addresses and pages are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketplane.llm import main_text, topk, urls
from marketplane.llm.labelled_pages import labelled_pages
from marketplane.llm.page_blocks import page_blocks


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "", "block"), ("org", "", "allow"), (None, "/", "block")]
    given = {
        1: "http://Www.Example.NET/en/1?q=/de/", 2: "https://example.net/de/", 3: "ftp://a.example.net/en/xyz", 4: "https://counterexample.net/en/a", 5: "x.org/a",
        6: None, 7: "", 8: "http://x.org", 9: "http://net", 10: "http://net/", 11: "a://b://c.org/", 12: "http://" + "a." * 500 + "net/" + "b/" * 2000, 13: "http://x.com/",
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in given.items()], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}

    def expected(url):
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), v, h + p) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (max(fits)[2], max(fits)[1]) if fits else (None, "allow")

    assert got == {k: expected(u) for k, u in given.items()}
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame([], "host string, path string, verdict string")).collect() == []


def test_top_k_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(0)
    vectors = {i: v for i, v in enumerate(draw.normal(0, 0.2, (300, 8)).astype(np.float32).tolist())}
    vectors |= {i: vectors[0] for i in range(300, 340)} | {340: [50.0] * 8}
    odd = [(400, None), (401, [0.1, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] + [0.0] * 7), (404, []), (None, [0.1] * 8), (405, [0.5, 0.5]), (406, [0.25, -1.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = {}
    for r in topk.top_k(frame, F.col("vec_id") % 5 == 0, k=20, block_rows=100, batch_queries=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    quantised = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors.items()}
    for q in [i for i in vectors if i % 5 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(quantised[q], v)), i) for i, v in quantised.items() if i != q)[:20]
        assert sorted(got.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert got == {405: [(1, 406, 16 * 32 - 64 * 32)]}
    assert topk.top_k(frame.limit(0), F.lit(True)).collect() == []


def test_top_k_when_files_are_split_anew(spark):
    draw = np.random.default_rng(1)
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(draw.normal(0, 0.2, (400, 8)).tolist())], "vec_id long, embedding array<double>").repartition(8)
    found = topk.top_k(frame, F.col("vec_id") % 5 == 0, k=20)
    # From here on, all files are read by one task.
    changed = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.maxPartitionBytes": "1g"}
    before = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        got = found.collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert len(got) == 80 * 20 and not [r for r in got if r.query_id == r.vec_id]


def test_blocks_of_broken_markup():
    page = "<p>a &amp; b<b> c<br>d<p>e<ul><li>f<li>g</ul><!-- <p>no</p> --><script>var t='</p>';</script>h <i>i</i>j < k<div title='a > b'>&eacute;&nbsp; l"
    assert [b.text for b in page_blocks(page)] == ["a & b c d", "e", "f", "g", "h ij < k", "é l"]
    shown = lambda html: [b.text for b in page_blocks(html)]
    assert shown('<p>a<svg class="x" /><p>b<svg><text>no</text></svg><p>c<svg x=y/>no</svg><p>d') == ["a", "b", "c", "d"]
    assert shown("<head><meta name='a>b'><title>no</title><script>'<p>no'</script><p>a<p>b") == ["a", "b"]
    assert shown("<head><title>no</title> a <p>b") == ["a", "b"]
    assert shown("<head><title>no</head><body>a") == shown("<head><title>no</title></head>a") == ["a"]
    assert shown("<p>a<object><p>b") == ["a", "b"]
    assert page_blocks("<style>x") == page_blocks("") == page_blocks("<p> </p>") == []


def test_main_text_of_unseen_pages(spark):
    model = main_text.train_page_model(labelled_pages(300, seed=1))
    pages = list(labelled_pages(200, seed=2))
    blocks = [(b.text in set(main), label) for html, main in pages for b, label in zip(page_blocks(html), model.label(page_blocks(html)))]
    assert sum(a == b for a, b in blocks) > 0.99 * len(blocks)
    draw = random.Random(5)
    rows = [(i, "u", html) for i, (html, _) in enumerate(draw.sample(pages, 20))] + [(20, None, None), (21, "u", ""), (21, "u", "<nav>x</nav>")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash")), model).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == sorted((i, t := main_text.main_text(h, model), len(t)) for i, _, h in rows)
