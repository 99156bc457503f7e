"""Rows numbered in a global order that no single task sees whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketplane.session import staged

# monotonically_increasing_id keeps the row's place within its partition in the lower 33 bits.
_PLACE = (1 << 33) - 1


def with_start(df: DataFrame, size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows with a smaller ``part``.

    Only one sum per part is put in order, and parts are as many as a shuffle has partitions.
    """
    sums = df.groupBy("part").agg(F.sum(size).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("part").alias("__part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(name))
    return df.join(staged(starts, "starts"), F.col("part") == F.col("__part")).drop("__part")


def numbered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``at``: how many rows come before this one, ordered by ``keys`` with nulls first; the result is stored."""
    # Finding the ranges reads the rows once more, so they are written before.
    rows = staged(df, "rows").repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = staged(rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "ordered")
    return with_start(rows, F.lit(1), "start").withColumn(
        "at", F.col("start") + F.col("place").bitwiseAND(F.lit(_PLACE))).drop("part", "place", "start")
