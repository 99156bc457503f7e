"""Device sightings from the trust-and-safety feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.operators.sketches import approx_distinct_by

DEVICE_ID_EVENT = 2

IP_LOCATION_COLUMNS = [
    "realipaddress_loc_country",
    "realipaddress_loc_countrycode",
    "realipaddress_loc_city",
    "realipaddress_loc_region",
]

DEVICE_EVENT_COLUMNS = [
    "id",
    "username",
    "device_browser_type",
    "device_os",
    "device_type",
    "ts",
    *IP_LOCATION_COLUMNS,
    "event_id",
]



def load_ts_column(load_ts: dt.datetime | str | None) -> Column:
    """The audit load time: the given value, or the current time of the run."""
    if load_ts is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(load_ts).cast("timestamp_ntz")


def device_id_events(devices: DataFrame, load_ts: dt.datetime | str | None = None) -> DataFrame:
    """Device-identification events (type 2) with lower-cased usernames and audit columns; no de-duplication."""
    return devices.where(F.col("event_id") == DEVICE_ID_EVENT).select(
        "id",
        F.lower("username").alias("username"),
        "device_browser_type",
        "device_os",
        "device_type",
        "ts",
        *IP_LOCATION_COLUMNS,
        "event_id",
        load_ts_column(load_ts).alias("dw_create_ts"),
        F.lit(0).cast("int").alias("dw_create_user_id"),
    )


DEVICE_KEY = ["username", "device_os", "device_browser_type", "device_type"]


def new_device_sightings(devices: DataFrame) -> DataFrame:
    """First and last sighting and number of distinct event ids of each (user, device) combination."""
    rows = devices.where(F.col("username").isNotNull()).withColumn("username", F.lower("username"))
    return rows.groupBy(*DEVICE_KEY).agg(
        F.min("ts").alias("first_seen_ts"),
        F.max("ts").alias("last_seen_ts"),
        F.countDistinct("id").cast("bigint").alias("n_sightings"),
    )


def distinct_device_users_per_country_approx(devices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct lower-cased usernames per IP country code: a sketch estimate, exact for small countries."""
    rows = devices.select(F.col("realipaddress_loc_countrycode").alias("countrycode"), "username")
    return approx_distinct_by(rows, ["countrycode"], F.lower("username"), "approx_users", relative_error)


def device_late_arrivals(devices: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Events that reached the feed more than ``max_delay_hours`` after they happened, with the delay."""
    late = devices.where(F.col("ingest_ts") > F.col("ts") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS"))
    delay = (
        F.unix_micros(F.col("ingest_ts").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))
    ) / F.lit(3_600_000_000.0)
    return late.select("id", "ts", "ingest_ts", delay.cast("double").alias("delay_hours"))
