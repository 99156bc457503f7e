"""Splitting timestamped activity into sessions separated by a gap of silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """One row per session of each ``key``: ``session_start``, ``session_end`` and ``n_events``.

    A new session starts when the time since the previous row exceeds ``gap_minutes``; equal gaps continue.

    Work is split in two so that one very busy key never lands in a single task:

    1. Rows are sessionized within (key, calendar day).  Each task holds one key's day at most.
    2. The per-day fragments are merged across day boundaries with a second window per key.  A key has at
       most one fragment per day plus one per session, which is bounded by the time span, not the row count.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = df.select(F.col(key).alias("__key"), F.col(ts).alias("__ts")).withColumn("__day", F.to_date("__ts"))
    w_day = Window.partitionBy("__key", "__day").orderBy("__ts")
    rows = rows.withColumn("__prev", F.lag("__ts").over(w_day))
    starts = (F.col("__prev").isNull() | (F.col("__ts") > F.col("__prev") + gap)).cast("int")
    rows = rows.withColumn("__frag", F.sum(starts).over(w_day.rowsBetween(Window.unboundedPreceding, 0)))
    frags = rows.groupBy("__key", "__day", "__frag").agg(
        F.min("__ts").alias("__s"), F.max("__ts").alias("__e"), F.count(F.lit(1)).alias("__n")
    )
    w_key = Window.partitionBy("__key").orderBy("__s", "__e")
    frags = frags.withColumn("__pe", F.lag("__e").over(w_key))
    joins = (F.col("__pe").isNull() | (F.col("__s") > F.col("__pe") + gap)).cast("int")
    frags = frags.withColumn("__sess", F.sum(joins).over(w_key.rowsBetween(Window.unboundedPreceding, 0)))
    return frags.groupBy("__key", "__sess").agg(
        F.min("__s").alias("session_start"),
        F.max("__e").alias("session_end"),
        F.sum("__n").cast("bigint").alias("n_events"),
    ).select(F.col("__key").alias(key), "session_start", "session_end", "n_events")
