"""Approximate distinct counts from mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: Column, name: str, relative_error: float = 0.01) -> DataFrame:
    """Distinct non-NULL ``value`` per ``keys`` group, in one pass with partial sketches before the shuffle.

    The sketch lists its values while they are few, so counts of some hundred or less come out exact; larger ones
    have about the given standard error.  A group with only NULL values counts 0.
    """
    precision = min(max(math.ceil(2 * math.log2(1.04 / relative_error)), 4), 21)
    # Sketches skip empty text, so every value gets a letter in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), value.cast("string")), F.lit(precision))
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias(name))
