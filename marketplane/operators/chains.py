"""Resolving parent pointers (organisation trees, offer revision chains) to their roots.

The walk uses pointer doubling: every round each unfinished node jumps to the pointer of the node it points
at, so the distance covered doubles and a chain of length ``d`` resolves in about ``log2 d`` rounds of one
join each.  Nodes on a cycle, or leading into one, never reach a root and are reported with NULLs.

Each round's output is written to a table in the shared checkpoint folder, partitioned by round and by
whether the node is finished.  That cuts the lineage (a lost executor costs one round, not the whole walk),
writes every finished node exactly once, and lets each round read only the nodes still walking.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketplane.session import run_dir, staged


def _rounds_needed(pending: int, rounds_done: int) -> int:
    """Rounds after which every acyclic node is finished, given ``pending`` unfinished after ``rounds_done``.

    After k rounds a node is finished exactly when its depth is below 2**k.  An unfinished node outside any
    cycle has depth d >= 2**k, and the first d - 2**k + 1 nodes of its chain are unfinished too, so
    d <= pending + 2**k - 1: once 2**rounds >= pending + 2**k, whatever is still pending loops.
    """
    if pending == 0:
        return rounds_done
    return max(rounds_done, math.ceil(math.log2(pending + 2**rounds_done)))


def resolve_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """One row per node: ``node``, ``root`` and ``depth`` (steps to the root, 0 for a root).

    A node is a root when its parent is NULL or names no node.  ``nodes`` must hold each node once.
    """
    spark = nodes.sparkSession
    table = f"{run_dir(spark, 'chain-walk')}/rounds"
    edges = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    known = edges.select(F.col("node").alias("__known"))
    is_root = F.col("__known").isNull()
    start = edges.join(known, edges["parent"] == known["__known"], "left").select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("hop"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        is_root.alias("done"),
        F.lit(0).alias("round"),
    )
    start.write.mode("append").partitionBy("round", "done").parquet(table)

    node_type = edges.schema["node"].dataType
    schema = T.StructType(
        [
            T.StructField("node", node_type),
            T.StructField("hop", node_type),
            T.StructField("dist", T.LongType()),
            T.StructField("round", T.IntegerType()),
            T.StructField("done", T.BooleanType()),
        ]
    )

    def read_rounds() -> DataFrame:
        return spark.read.schema(schema).parquet(table)

    def pending_of(k: int) -> DataFrame:
        return read_rounds().where((F.col("round") == k) & ~F.col("done")).select("node", "hop", "dist")

    rounds = 0
    pending = pending_of(0).count()
    needed = _rounds_needed(pending, 0)
    while pending and rounds < needed:
        todo = pending_of(rounds)
        lookup = read_rounds().where(F.col("done") | (F.col("round") == rounds)).select(
            F.col("node").alias("__node"),
            F.col("hop").alias("__hop"),
            F.col("dist").alias("__dist"),
            F.col("done").alias("__done"),
        )
        advanced = lookup.join(todo, todo["hop"] == lookup["__node"], "inner").select(
            "node",
            F.col("__hop").alias("hop"),
            (F.col("dist") + F.col("__dist")).alias("dist"),
            F.col("__done").alias("done"),
            F.lit(rounds + 1).alias("round"),
        )
        advanced.write.mode("append").partitionBy("round", "done").parquet(table)
        rounds += 1
        pending = pending_of(rounds).count()
        needed = min(needed, _rounds_needed(pending, rounds))

    finished = read_rounds().where(F.col("done")).select(
        "node", F.col("hop").alias("root"), F.col("dist").cast("int").alias("depth")
    )
    looping = pending_of(rounds).select(
        "node", F.lit(None).cast("long").alias("root"), F.lit(None).cast("int").alias("depth")
    )
    return finished.unionByName(looping)


def _loops(edges: DataFrame) -> DataFrame:
    """``node`` and ``lowest`` for every node on a loop: the lowest node of its loop.  Every node has a parent in ``edges``.

    After as many steps as there are nodes, every walk is on a loop, and each node of a loop is where some walk ends.
    """
    walks = staged(edges.select("node", F.col("parent").alias("hop"), F.least("node", "parent").alias("lowest")), "loop-walk")
    for _ in range(math.ceil(math.log2(max(walks.count(), 1)))):
        ahead = walks.select(F.col("node").alias("hop"), F.col("hop").alias("next"), F.col("lowest").alias("ahead"))
        walks = staged(walks.join(ahead, "hop").select("node", F.col("next").alias("hop"), F.least("lowest", "ahead").alias("lowest")), "loop-walk")
    return walks.join(walks.select(F.col("hop").alias("node")).distinct(), "node", "left_semi").select("node", "lowest")


def sum_below(nodes: DataFrame, node: str, parent: str, values: list[str]) -> DataFrame:
    """``node`` and ``values`` summed over the node itself and every node that reaches it through its parents.

    Nodes on a loop reach each other, so they share one sum; they are summed as one node.  In round k every node hands its
    sum to the node 2**k steps up, so a chain of length d takes about log2(d) rounds.  ``nodes`` must hold each node once; a
    parent that names no node leads nowhere.
    """
    roots = staged(resolve_roots(nodes, node, parent), "chain-roots")
    edges = nodes.select(F.col(node).alias("node"), F.col(parent).alias("parent"), *values)
    loops = staged(_loops(edges.join(roots.where("root IS NULL"), "node", "left_semi")), "loops")
    merged = edges.join(loops, "node", "left").withColumn("group", F.coalesce("lowest", "node"))
    groups = merged.select("node", "group")
    # A loop has no parent of its own; a root's parent is NULL or unknown and finds no group.
    up = groups.select(F.col("node").alias("parent"), F.col("group").alias("hop"))
    above = merged.where("lowest IS NULL AND parent IS NOT NULL").join(up, "parent").select("group", "hop")
    total = [F.sum(c).cast(nodes.schema[c].dataType).alias(c) for c in values]
    sums = staged(merged.groupBy("group").agg(*total).join(above, "group", "left"), "sums-below")
    while not sums.where("hop IS NOT NULL").isEmpty():
        handed = sums.where("hop IS NOT NULL").select(F.col("hop").alias("group"), *values)
        grown = sums.select("group", *values).unionByName(handed).groupBy("group").agg(*total)
        climbing = sums.where("hop IS NOT NULL").select("group", "hop")
        higher = climbing.join(climbing.select(F.col("group").alias("hop"), F.col("hop").alias("next")), "hop").select("group", F.col("next").alias("hop"))
        sums = staged(grown.join(higher, "group", "left"), "sums-below")
    return groups.join(sums.drop("hop"), "group").select(F.col("node").alias(node), *values)
