"""Which state every offer was in, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketplane.operators.neighbours import with_neighbour


def offer_state_history(events: DataFrame) -> DataFrame:
    """One row per offer and period in one state; the last period is current and has no end.

    Of events at the same time the greatest state counts, and events that repeat the state before change nothing.
    """
    states = events.where("state IS NOT NULL AND event_ts IS NOT NULL").groupBy(
        F.col("offer_instance_id").alias("offer_id"), "event_ts").agg(F.max("state").alias("state"))
    starts = with_neighbour(states, ["offer_id"], ["event_ts", "state"], "before").where(
        "before IS NULL OR before.state != state").drop("before")
    return with_neighbour(starts, ["offer_id"], ["event_ts", "state"], "next", after=True).select(
        "offer_id", "state", F.col("event_ts").alias("valid_from"), F.col("next.event_ts").alias("valid_to"), F.col("next").isNull().alias("is_current"))


def offer_backlog_daily(history: DataFrame) -> DataFrame:
    """How many offers stand in each state at the end of every day, from the first to the last day on which one changed.

    Only the changes per day and state are counted over all offers; running totals of those fill the days between.
    """
    change = lambda at, n: F.struct(F.to_date(at).alias("day"), F.lit(n).alias("n"))
    moves = history.select("state", F.explode(F.array(change("valid_from", 1), change("valid_to", -1))).alias("move"))
    daily = moves.where("move.day IS NOT NULL").groupBy("state", F.col("move.day").alias("day")).agg(F.sum("move.n").alias("n"))
    in_state = Window.partitionBy("state").orderBy("day")
    last = history.agg(F.to_date(F.max("valid_from")).alias("last"))
    held = daily.withColumn("n_offers", F.sum("n").over(in_state)).withColumn("next", F.lead("day").over(in_state))
    until = F.coalesce(F.date_sub("next", 1), F.col("last"))
    return held.where("n_offers > 0").join(F.broadcast(last)).select(
        F.explode(F.sequence("day", until)).alias("day"), "state", F.col("n_offers").cast("bigint").alias("n_offers"))
