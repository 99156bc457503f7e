"""What each key had added up to by any moment, without sorting all rows of a busy key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(events: DataFrame, key: str, at: str, *, sums: Sequence[str] = (), latest: Sequence[str] = (), inclusive: bool = False) -> DataFrame:
    """One row per ``key`` and moment ``at`` of ``events``: the sums and greatest values of all earlier rows.

    ``sums`` are 0 and ``latest`` NULL when nothing came before; ``inclusive`` also takes in the rows of the moment itself.
    Rows without a key or moment are left out.  Rows are added up per hour first, so a task holds one hour of a key, or
    one row for each of its hours.
    """
    added = [*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest]]
    moments = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(*added)
    moments = moments.withColumn("__hour", F.date_trunc("hour", at))
    hours = moments.groupBy(key, "__hour").agg(*added)

    def so_far(window):
        return {**{c: F.sum(c).over(window) for c in sums}, **{c: F.max(c).over(window) for c in latest}}

    earlier_hours = so_far(Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1))
    in_hour = so_far(Window.partitionBy(key, "__hour").orderBy(at).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    carried = hours.select(key, "__hour", *[c.alias(f"__{name}") for name, c in earlier_hours.items()])
    both = moments.withColumns(in_hour).join(carried, [key, "__hour"])
    total = lambda c: (F.coalesce(c, F.lit(0)) + F.coalesce(f"__{c}", F.lit(0))).cast(moments.schema[c].dataType).alias(c)
    # Any value of this hour is compared with those before it; greatest skips NULLs.
    return both.select(key, at, *[total(c) for c in sums], *[F.greatest(c, f"__{c}").alias(c) for c in latest])
