"""The row before or after each row in time, without sorting all rows of a busy key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, *, after: bool = False, unit: str = "month") -> DataFrame:
    """Add ``name``: the ``order`` columns of the row before (or ``after``) within ``keys``, as a struct; NULL where there is none.

    The first ``order`` column is a timestamp.  No key or order column may be NULL, and no two rows may agree in all of
    them.  Rows are compared within one calendar ``unit`` each; its outermost row is handed on to the next unit that the
    key has, so a task holds one unit of a key at most.
    """
    sliced = df.withColumn("__slice", F.date_trunc(unit, order[0])).withColumn("__row", F.struct(*order))
    outermost = sliced.groupBy(*keys, "__slice").agg((F.min if after else F.max)("__row").alias("__row"))
    of_key = Window.partitionBy(*keys).orderBy("__slice")
    # The rows handed on lie outside their new unit, so sorting puts them where they belong.
    handed = outermost.withColumn("__slice", (F.lag if after else F.lead)("__slice").over(of_key)).where("__slice IS NOT NULL")
    both = sliced.withColumn("__own", F.lit(True)).unionByName(handed, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "__slice").orderBy("__row")
    found = both.withColumn(name, (F.lead if after else F.lag)("__row").over(within)).where("__own")
    return found.select(*df.columns, name)
