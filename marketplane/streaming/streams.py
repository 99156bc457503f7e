"""Structured Streaming jobs over files landing in a folder.

Every stream is checkpointed: a restart with the same checkpoint folder resumes after the last committed
micro-batch.  ``foreachBatch`` appends each micro-batch's rows, reduced to one per key, and readers reduce the
appended rows again.  A micro-batch replayed after a failure appends the same rows again, which readers take once.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketplane.operators.ranking import best_per_key
from marketplane.plans.activity import login_dates_delta
from marketplane.plans.hiring import offer_response_summary
from marketplane.sources.catalog import read_appended
from marketplane.streaming.incremental import without_loaded

# Events reaching the feed more than this long after their hour has ended are not counted.
HOURLY_LATENESS = dt.timedelta(hours=24)


def _file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source_dir)


def _query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id Spark keeps in a checkpoint: the same after a restart, another one for a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_each_batch(stream: DataFrame, build: Callable[[DataFrame], DataFrame], target: str, checkpoint_dir: str) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("append").parquet(target)

    _run(stream.writeStream.foreachBatch(each), checkpoint_dir)


# --- login dates ----------------------------------------------------------------------------------------------------

def login_dates_stream(
    spark: SparkSession, source_dir: str, persons: DataFrame, target: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Keep the login dates at ``target`` current from login stories landing in ``source_dir``.

    Stories may arrive in any order; none is dropped for lateness, since earliest and latest do not depend on
    arrival order.  ``incremental.read_login_dates`` reads the table.
    """
    stream = _file_stream(spark, source_dir, files_per_batch)
    _append_each_batch(stream, lambda batch: login_dates_delta(batch, persons), target, checkpoint_dir)


# --- offer responses ------------------------------------------------------------------------------------------------

def read_offer_responses(spark: SparkSession, path: str) -> DataFrame:
    """Latest response time and visibility per offer over all micro-batches; empty before the first."""
    rows = read_appended(spark, path, "offer_id bigint, offer_response_ts timestamp_ntz, is_visible_offer boolean")
    return rows.groupBy("offer_id").agg(
        F.max("offer_response_ts").alias("offer_response_ts"), F.max("is_visible_offer").alias("is_visible_offer")
    )


def offer_response_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Keep per-offer latest response time and visibility current from offer events landing in a folder."""
    _append_each_batch(_file_stream(spark, source_dir, files_per_batch), offer_response_summary, target, checkpoint_dir)


# --- device events --------------------------------------------------------------------------------------------------

DEVICE_STREAM_COLUMNS = [
    "id",
    "username",
    "device_browser_type",
    "device_os",
    "device_type",
    "ts",
    "realipaddress_loc_country",
    "realipaddress_loc_countrycode",
    "realipaddress_loc_city",
    "realipaddress_loc_region",
    "event_id",
    "ingest_ts",
]


def _first_copy_order():
    """Earliest ingest first; event time and username only break ties between differing copies."""
    return [F.col("ingest_ts").asc_nulls_last(), F.col("ts").asc_nulls_last(), F.col("username").asc_nulls_last()]


def new_first_arrivals(batch: DataFrame, emitted: DataFrame) -> DataFrame:
    """The micro-batch's ids not emitted before, each as its earliest-ingested copy.  Redelivery delay needs no bound."""
    firsts = best_per_key(batch.select(*DEVICE_STREAM_COLUMNS), ["id"], _first_copy_order())
    return without_loaded(firsts, emitted, "id")


def device_dedup_stream(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Append each device event id once, at its first arrival, to the Parquet table at ``sink_dir``.

    The sink itself is the memory of emitted ids: a micro-batch replayed after a failure finds its ids
    already there and appends nothing, so output is exactly-once across restarts with no state store.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        emitted = read_appended(batch.sparkSession, sink_dir, batch.select(*DEVICE_STREAM_COLUMNS).schema)
        new_first_arrivals(batch, emitted).write.mode("append").parquet(sink_dir)

    _run(_file_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(each), checkpoint_dir)


HOURLY_KEY = ["window_start", "window_end", "countrycode"]
HOURLY_COUNTS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, countrycode string, n_events bigint"


def _hours(length: dt.timedelta) -> Column:
    return F.make_dt_interval(hours=F.lit(int(length.total_seconds() // 3600)))


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Events per hour and country over all micro-batches; counts that a replay wrote again are taken once."""
    rows = read_appended(spark, f"{path}/counts", HOURLY_COUNTS_SCHEMA + ", batch string")
    once = rows.groupBy("batch", *HOURLY_KEY).agg(F.max("n_events").alias("n_events"))
    return once.groupBy(*HOURLY_KEY).agg(F.sum("n_events").cast("bigint").alias("n_events"))


def read_final_windows(spark: SparkSession, path: str) -> DataFrame:
    """The hourly counts published as final."""
    return read_appended(spark, f"{path}/final", HOURLY_COUNTS_SCHEMA).distinct()


def hourly_country_counts(events: DataFrame) -> DataFrame:
    """Events per hour of ``ts`` and country code, leaving out events that arrived too late for their hour."""
    start = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    end = start + _hours(dt.timedelta(hours=1))
    on_time = F.col("ingest_ts") <= end + _hours(HOURLY_LATENESS)
    rows = events.select(
        start.alias("window_start"), end.alias("window_end"), F.col("realipaddress_loc_countrycode").alias("countrycode"), on_time.alias("__on_time")
    ).where(F.col("__on_time"))
    return rows.groupBy("window_start", "window_end", "countrycode").agg(F.count(F.lit(1)).alias("n_events"))


def device_hourly_country_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Hourly event counts per country from the device feed, each id counted once by its first arrival.

    An event counts only if it reached the feed at most 24 hours after its hour ended.  The feed is taken to land in
    order of ``ingest_ts``; once it has passed that limit an hour's counts cannot change, and they are appended to
    the final windows.  A replayed micro-batch leaves out its own earlier traces, so it writes the same rows again.
    """
    seen_dir = f"{target}/first_arrivals"

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = f"{_query_id(spark, checkpoint_dir)}-{batch_id}"
        seen = read_appended(batch.sparkSession, seen_dir, "id bigint, ingest_ts timestamp_ntz, batch string").where(F.col("batch") != tag)
        new = new_first_arrivals(batch, seen).persist()
        _append_tagged(hourly_country_counts(new), f"{target}/counts", tag)
        before = seen.agg(F.max("ingest_ts")).first()[0]
        now = new.agg(F.max("ingest_ts")).first()[0]
        if now is not None:
            final_windows(read_hourly_counts(spark, target), before, now).write.mode("append").parquet(f"{target}/final")
        _append_tagged(new.select("id", "ingest_ts"), seen_dir, tag)
        new.unpersist()

    _run(_file_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(each), checkpoint_dir)


def _append_tagged(rows: DataFrame, path: str, batch: str) -> None:
    rows.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(path)


def final_windows(counts: DataFrame, before: dt.datetime | None, now: dt.datetime) -> DataFrame:
    """The windows that became final while the feed went from ``before`` (None: its start) to ``now``."""
    limit = F.col("window_end") + _hours(HOURLY_LATENESS)
    passed = counts.where(limit < F.lit(now).cast("timestamp_ntz"))
    return passed if before is None else passed.where(limit >= F.lit(before).cast("timestamp_ntz"))
