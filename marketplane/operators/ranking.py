"""Ranking rows within groups: keep the best row or number the rows.

Orders must be total for a deterministic result: callers append tie-breakers until tied rows are equal in
every output column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cols = Sequence[str | Column]


def best_per_key(df: DataFrame, keys: Cols, order: Cols) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    Filtering directly on ``row_number() == 1`` lets Spark plan a ``WindowGroupLimit`` on both sides of the
    shuffle, so each task forwards only its best row per key instead of sorting whole groups.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def rank_within(df: DataFrame, keys: Sequence[str], lead: dict[str, Column], order: Cols, name: str = "row_rank") -> DataFrame:
    """Number the rows of each ``keys`` group 1..n under ``lead``, then ``order``, and keep them all.

    ``lead`` maps the leading sort columns to their sort order.  Rows are numbered within one value of them, and the
    counts of the values before it are added from a grouped table, so a task sorts a slice of a large group only.
    """
    parts = [*keys, *lead]
    sizes = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(*lead.values()).rowsBetween(Window.unboundedPreceding, -1)
    # Structs compare NULL fields as equal.
    sizes = sizes.select(F.struct(*parts).alias("__of"), F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = df.withColumn("__part", F.struct(*parts))
    numbered = numbered.withColumn("__rn", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    out = numbered.join(sizes, F.col("__part") == F.col("__of"))
    return out.withColumn(name, F.col("__before") + F.col("__rn")).drop("__part", "__of", "__before", "__rn")


def top_n(df: DataFrame, n: int, order: Cols, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total ``order``, numbered 1..n.

    Spark plans ``orderBy().limit()`` as a take-ordered: each task keeps its own top ``n`` and only those
    reach the final step, so the numbering window sees at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
