"""A manifest of a dataset: one root digest, and for every row the proof that ties it to the root.

The rows of each group form a hash tree with up to eight children per node, and the groups' roots form one more tree.
Proofs are found by pointer jumping: every inner node starts with the segment of siblings that leads to its parent.
Joining the nodes with themselves appends the segment of the node reached so far, which doubles the distance covered,
until all nodes have reached the root.  Nothing but eight digests at a time ever has to meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.llm.ordering import numbered
from marketplane.session import staged

WIDTH = 8
# A node is named by its first leaf's number times LEVELS plus its level.
LEVELS = 64


def leaf_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of values with their byte lengths (``3:abc``), so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to when combined with a proof's siblings."""
    text = lambda side: F.lower(F.hex(side))
    return F.aggregate(proof, leaf, lambda h, step: F.sha2(F.concat(text(step["left"]), h, text(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over the hex text of all siblings of a proof, from the leaf's level to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.lower(F.hex(F.concat(s["left"], s["right"])))), ""), 256)


def _siblings(digests: Column, place: Column) -> Column:
    """What stands left and right of a place (from 0) among the digests of one run."""
    joined = lambda some: F.unhex(F.array_join(some, ""))
    return F.struct(joined(F.slice(digests, F.lit(1), place)).alias("left"),
                    joined(F.slice(digests, place + 2, F.lit(WIDTH))).alias("right"))


def _above(n: Column | str) -> Column:
    return F.ceil(F.col(n) / WIDTH).cast("long")


def _grow(nodes: DataFrame, level: int, most: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Join runs of nodes until each tree has one left: the links found, the trees' roots, and the last level.

    ``nodes`` has ``tree``, ``idx`` (place in its level), ``n`` (nodes in that level), ``node`` and ``hash``; ``most`` is
    the greatest ``n``.
    """
    links, roots = [], [nodes.where("n = 1")]
    while most > 1:
        level += 1
        runs = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"idx div {WIDTH}").alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("idx", "node", "hash"))).alias("kids"))
        runs = staged(runs.select(
            "tree", F.col("run").alias("idx"), _above("n").alias("n"),
            F.expr(f"kids[0].node div {LEVELS} * {LEVELS} + {level}").alias("node"),
            F.sha2(F.array_join("kids.hash", ""), 256).alias("hash"), "kids"), "merkle-level")
        links.append(runs.select(F.col("node").alias("up"), F.col("kids.hash").alias("all"), F.posexplode("kids").alias("place", "kid")).select(
            F.col("kid.node").alias("node"), "up", F.array(_siblings(F.col("all"), F.col("place"))).alias("path")))
        nodes = runs.drop("kids")
        roots.append(nodes.where("n = 1"))
        most = -(-most // WIDTH)
    return links, reduce(DataFrame.union, roots), level


def _paths(links: list[DataFrame], root: DataFrame) -> DataFrame:
    """``node`` and ``path`` (siblings up to the root) for every node, by pointer jumping."""
    none = F.lit(None).cast("long").alias("up")
    end = root.select("node", none, F.array().cast("array<struct<left:binary,right:binary>>").alias("path"))
    nodes = staged(reduce(DataFrame.union, links, end), "merkle-paths")
    distance = 1
    while not nodes.where("up IS NOT NULL").isEmpty():
        # After each round, pointers lead at least ``distance`` levels up, so lower nodes are no one's target.
        reached = nodes.where(F.col("node") % LEVELS > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        moved = nodes.join(reached, "up").select("node", F.col("next").alias("up"), F.concat("path", "rest").alias("path"))
        nodes = staged(nodes.where("up IS NULL").union(moved), "merkle-paths")
        distance *= 2
    return nodes.select("node", "path")


def build_manifest(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``carried`` columns, one row per input row.

    ``rows`` has ``doc_id``, ``lang`` and ``leaf`` (see ``leaf_digest``).  Leaves stand by ``doc_id`` within each
    ``lang``, groups by ``lang``; nulls come first and form a group of their own.  Rows with equal ids are ordered by
    leaf, so the root depends on the rows alone.  Of an empty table there is no root and no row.
    """
    own = [c for c in carried if c not in ("doc_id", "lang", "leaf")]
    leaves = numbered(rows.select("doc_id", "lang", "leaf", *own), ["lang", "doc_id", "leaf"])
    groups = staged(leaves.groupBy("lang").agg(F.min("at").alias("tree"), F.count("*").alias("n")), "merkle-groups")
    n_groups, most = groups.agg(F.count("*"), F.max("n")).first()
    known = groups.withColumnRenamed("lang", "__lang")
    runs = leaves.join(known, F.col("lang").eqNullSafe(F.col("__lang"))).withColumn("idx", F.col("at") - F.col("tree")).groupBy(
        "tree", "n", F.expr(f"idx div {WIDTH}").alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("at", "doc_id", "lang", "leaf", *own))).alias("kids"))
    runs = staged(runs.select(
        "tree", F.col("run").alias("idx"), _above("n").alias("n"), (F.col("n") == 1).alias("lone"),
        F.expr(f"kids[0].at * {LEVELS} + 1").alias("node"),
        F.when(F.col("n") == 1, F.expr("kids[0].leaf")).otherwise(F.sha2(F.array_join("kids.leaf", ""), 256)).alias("hash"), "kids"),
        "merkle-level")

    inner, subroots, level = _grow(runs.drop("kids", "lone"), 1, -(-(most or 0) // WIDTH))
    subroots = staged(subroots.select("tree", "node", "hash"), "merkle-subroots")
    tops = numbered(subroots, ["tree"]).select(
        F.lit(0).cast("long").alias("tree"), F.col("at").alias("idx"), F.lit(n_groups).cast("long").alias("n"), "node", "hash")
    outer, root, _ = _grow(tops, level, n_groups)
    found = root.select("hash").first()

    step = F.when(F.col("lone"), F.array().cast("array<struct<left:binary,right:binary>>")).otherwise(
        F.array(_siblings(F.col("leaves"), F.col("place"))))
    return (
        runs.join(_paths(inner + outer, root), "node")
        .join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
        .select("lone", "subroot", "path", F.col("kids.leaf").alias("leaves"), F.posexplode("kids").alias("place", "kid"))
        .select("kid.doc_id", "kid.lang", "kid.leaf", "subroot", F.lit(found and found[0]).cast("string").alias("root"),
                F.concat(step, "path").alias("proof"), *[F.col("kid")[c].alias(c) for c in own])
    )
