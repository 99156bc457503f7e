"""Manifests against a plain hash tree; all rows are made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from marketplane.llm import merkle

SCHEMA = "doc_id long, lang string, text string, at long, tree long, node long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root over a list of digests, and each one's siblings per level as (left, right)."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    proofs[i].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
        below = [[i for k in run for i in below[k]] for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    """Per row (doc_id, lang, text): leaf, subroot, root and siblings."""
    first = lambda v: (v is not None, v if v is not None else 0)
    langs = sorted({lang for _, lang, _ in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees, out = [], []
    for lang in langs:
        own = sorted((first(i), leaf_of(i, lang, text), i) for i, other, text in rows if other == lang)
        trees.append((own, *plain_tree([leaf for _, leaf, _ in own])))
    root, upper = plain_tree([t[1] for t in trees])
    for lang, (own, subroot, proofs), rest in zip(langs, trees, upper):
        out += [(i, lang, leaf, subroot, root, tuple(p + rest)) for (_, leaf, i), p in zip(own, proofs)]
    return sorted(out, key=repr)


def manifest(spark, rows):
    df = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)
    made = merkle.build_manifest(
        df.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
        .withColumn("other", merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))), carried=["other"])
    return made.withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", merkle.folded(F.col("other"), F.col("proof"))).withColumn("digest", merkle.proof_digest(F.col("proof"))).collect()


def check(spark, rows):
    got = manifest(spark, rows)
    pairs = lambda proof: tuple((bytes(s.left).hex(), bytes(s.right).hex()) for s in proof)
    assert sorted([(r.doc_id, r.lang, r.leaf, r.subroot, r.root, pairs(r.proof)) for r in got], key=repr) == plain_manifest(rows)
    assert all(r.again == r.root and r.digest == sha("".join(a + b for a, b in pairs(r.proof))) for r in got)
    assert all((r.changed == r.root) == (r.other == r.leaf) for r in got)
    return got


def test_uneven_groups_nulls_and_repeated_rows(spark):
    rows = [(i, "en", f"Text {i}") for i in range(600)]
    rows += [(i, None, "tail") for i in range(9)] + [(5000, "é", None), (None, "en", "x"), (None, "en", "y"), (7, "en", "Text 7"), (None, None, None)]
    rows += [(i, f"l{i:02}", "" if i % 2 else "A" * 50_000) for i in range(12)]
    got = check(spark, rows)
    assert sum(r.changed != r.root for r in got) > 600


def test_one_row_and_one_group(spark):
    assert check(spark, [(1, "en", "a")])[0].root == leaf_of(1, "en", "a")
    check(spark, [(i, "en", "a") for i in range(8)])


def test_no_rows(spark):
    assert manifest(spark, []) == []


def test_leaves_tell_apart_rows_that_read_alike():
    assert leaf_of("a", None) != leaf_of("a", "-") and leaf_of("ab", "c") != leaf_of("a", "bc")
