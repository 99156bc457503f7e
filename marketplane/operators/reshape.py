"""Reshaping rows: one output row per grain, and one column per category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_grains(df: DataFrame, grains: Mapping[str, Mapping[str, Column]], grain_col: str = "grain_name") -> DataFrame:
    """Emit one row per input row and grain; each grain fills its own columns and leaves the others NULL.

    ``grains`` maps a grain name to ``{output column: expression}``.  All grains must name the same output
    columns.  Runs as one ``inline`` over an array of structs, inside the scan's stage.
    """
    names = None
    structs = []
    for grain, cols in grains.items():
        if names is None:
            names = list(cols)
        structs.append(F.struct(F.lit(grain).alias(grain_col), *[cols[n].alias(n) for n in names]))
    return df.select(F.inline(F.array(*structs)))


def latest_per_category(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    categories: Mapping[str, str],
    ts: Column,
    where: Column,
) -> DataFrame:
    """One row per ``keys`` with one column per category: the latest ``ts`` among rows matching ``where``.

    ``categories`` maps a category value to its output column.  Written as conditional aggregates in a single
    grouped pass with map-side partial aggregation.
    """
    aggs = [
        F.max(F.when((F.col(category) == F.lit(value)) & where, ts)).alias(out) for value, out in categories.items()
    ]
    return df.groupBy(*keys).agg(*aggs)
