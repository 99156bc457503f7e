"""Incremental runs: keep a table current by appending what each run adds, or append only unseen rows.

Parquet rows cannot be updated, so a run appends its own rows, reduced to one per key, and readers reduce the
appended rows again by the same rule (earliest and latest, or greatest event).  These rules take a row once however
often it was written, so runs may come in any split and order, and a run that failed half way is simply done again.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketplane.operators.ranking import best_per_key
from marketplane.plans.activity import login_dates_delta
from marketplane.plans.devices import device_id_events
from marketplane.sources.catalog import read_appended

LOGIN_DATES_SCHEMA = "username string, first_login_ts timestamp_ntz, last_login_ts timestamp_ntz"

DEVICE_COLUMNS = ["device_os", "device_browser_type", "device_type", "realipaddress_loc_countrycode"]
LATEST_DEVICE_SCHEMA = "username string, id bigint, ts timestamp_ntz, " + ", ".join(f"{c} string" for c in DEVICE_COLUMNS)


def without_loaded(rows: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``loaded``; rows without a key stay.

    Only the range of keys that ``rows`` spans is read: Parquet's statistics skip the files of runs whose ids lie
    elsewhere, so where ids grow with time a run does not read all ids ever loaded.  ``rows`` is evaluated twice.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return rows
    return rows.join(loaded.where(F.col(key).between(low, high)).select(key), key, "left_anti")


def read_login_dates(spark: SparkSession, path: str) -> DataFrame:
    """Earliest and latest login per username over all runs; empty before the first."""
    return read_appended(spark, path, LOGIN_DATES_SCHEMA).groupBy("username").agg(
        F.min("first_login_ts").alias("first_login_ts"), F.max("last_login_ts").alias("last_login_ts")
    )


def merge_login_stories(stories: DataFrame, persons: DataFrame, path: str) -> None:
    """Merge the login dates of stories not merged before into the table at ``path``.

    The ids of merged stories are kept beside the table and written after the dates: a run that stops between the
    two merges its stories again, which changes nothing.
    """
    merged = f"{path}/_merged_stories"
    new = without_loaded(stories, read_appended(stories.sparkSession, merged, "story_id bigint"), "story_id")
    login_dates_delta(new, persons).write.mode("append").parquet(path)
    new.select("story_id").write.mode("append").parquet(merged)


def _latest_device(events: DataFrame) -> DataFrame:
    """Per user the latest event, then the highest id; the device columns only break ties between copies."""
    return best_per_key(events, ["username"], [F.col(c).desc_nulls_last() for c in ["ts", "id", *DEVICE_COLUMNS]])


def read_latest_devices(spark: SparkSession, path: str) -> DataFrame:
    """Every user's latest device event over all runs; empty before the first."""
    return _latest_device(read_appended(spark, path, LATEST_DEVICE_SCHEMA))


def merge_device_events(devices: DataFrame, path: str) -> None:
    """Merge device events into the current-device table at ``path``; older arrivals never replace newer state."""
    named = devices.where(F.col("username").isNotNull())
    events = named.select(F.lower("username").alias("username"), "id", "ts", *DEVICE_COLUMNS)
    _latest_device(events).write.mode("append").parquet(path)


def load_new_device_events(devices: DataFrame, target_path: str, load_ts: dt.datetime | None = None) -> int:
    """Append to the staging table the device-identification events whose id it does not hold yet.

    Copies of an id within the run are reduced to the earliest-ingested one.  The target is partitioned by the
    month of the event time for the readers.  Returns the number of rows appended; rerunning with the same input
    appends nothing.
    """
    order = [F.col("ingest_ts").asc_nulls_last(), F.col("ts").asc_nulls_last(), F.col("username").asc_nulls_last()]
    firsts = best_per_key(devices.where(F.col("event_id") == 2), ["id"], order)
    staged = device_id_events(firsts, load_ts).withColumn("ts_month", F.trunc(F.to_date("ts"), "month"))
    staged = without_loaded(staged, read_appended(devices.sparkSession, target_path, staged.schema), "id").persist()
    n = staged.count()
    if n:
        staged.write.mode("append").partitionBy("ts_month").parquet(target_path)
    staged.unpersist()
    return n


def read_device_staging(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.parquet(target_path).drop("ts_month")
