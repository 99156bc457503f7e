"""Signs of shared, stolen or duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketplane.functions.columns import parse_id
from marketplane.operators.graph import connected_components
from marketplane.operators.joins import left_join_skipping_nulls
from marketplane.operators.neighbours import with_neighbour
from marketplane.operators.running import running_totals
from marketplane.session import staged

SWITCH_HOURS = 12


def _traits(persons: DataFrame, logins: DataFrame) -> DataFrame:
    """``uid`` and ``trait``: the username, email and login addresses of every person, marked by kind."""
    names = persons.select("uid", F.explode(F.array(
        F.struct(F.lit("username").alias("kind"), F.lower("legacy_id").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")))).alias("trait"))
    # A busy account repeats few addresses, so they are made distinct before they meet the persons.
    used = logins.where("success").select(parse_id("user_id").alias("legacy_user_id"), F.col("client_ip")).where(
        "legacy_user_id IS NOT NULL AND client_ip <> ''").distinct()
    addresses = used.join(persons.select("uid", "legacy_user_id"), "legacy_user_id").select(
        "uid", F.struct(F.lit("address").alias("kind"), F.col("client_ip").alias("value")).alias("trait"))
    return names.union(addresses).where("trait.value <> ''").distinct()


def linked_accounts(persons: DataFrame, logins: DataFrame) -> DataFrame:
    """The group of every person: all that share a username, an email or a login address, directly or through others.

    Everyone with a trait is linked to the lowest uid that has it, so a trait of n persons gives n links and not n squared.
    """
    traits = staged(_traits(persons, logins), "person-traits")
    # Written before the join, so that a trait that very many persons have can be split between tasks.
    shared = staged(traits.groupBy("trait").agg(F.min("uid").alias("lowest"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-traits")
    groups = connected_components(traits.join(shared, "trait").select(F.col("uid").alias("a"), F.col("lowest").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    known = groups.join(sizes, "component").select(F.col("node").alias("uid"), "component", "group_size")
    return persons.select("uid").join(known, "uid", "left").select(
        F.col("uid").alias("person_id"), F.coalesce("component", "uid").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def country_switch_alerts(devices: DataFrame, hours: int = SWITCH_HOURS) -> DataFrame:
    """Sightings of an account in another country than the one before, at most ``hours`` earlier.

    Usernames are compared in lower case, and copies of a sighting count once.
    """
    sightings = devices.select(
        F.lower("username").alias("username"), "ts", F.col("realipaddress_loc_countrycode").alias("countrycode")
    ).dropna().distinct()
    last = F.col("last")
    near = F.col("ts") <= last["ts"] + F.make_dt_interval(hours=F.lit(hours))
    return with_neighbour(sightings, ["username"], ["ts", "countrycode"], "last", unit="day").where(
        near & (last["countrycode"] != F.col("countrycode"))
    ).select("username", "ts", "countrycode", last["ts"].alias("previous_ts"), last["countrycode"].alias("previous_countrycode"))


def login_devices(logins: DataFrame, persons: DataFrame, devices: DataFrame) -> DataFrame:
    """Every successful login with the account's last device sighting up to then.

    Of sightings at the same time, the greatest id counts, then the greatest device columns.  Later sightings never change
    a login's row.
    """
    names = persons.where("legacy_user_id IS NOT NULL").groupBy("legacy_user_id").agg(F.lower(F.min_by("legacy_id", "uid")).alias("username"))
    successful = logins.where("success").select("story_id", F.col("created_ts").alias("login_ts"), parse_id("user_id").alias("user"))
    named = left_join_skipping_nulls(successful, names, F.col("user"), "legacy_user_id").select("story_id", "login_ts", "username")
    seen = F.struct(
        F.col("ts").alias("device_ts"), "id", "device_os", "device_browser_type", "device_type", F.col("realipaddress_loc_countrycode").alias("countrycode"))
    sightings = devices.select(F.lower("username").alias("username"), F.col("ts").alias("at"), seen.alias("seen"))
    events = sightings.unionByName(named.select("username", F.col("login_ts").alias("at")), allowMissingColumns=True)
    last = running_totals(events, "username", "at", latest=["seen"], inclusive=True).where("seen IS NOT NULL")
    moment = F.when(F.col("username").isNotNull() & F.col("login_ts").isNotNull(), F.struct("username", F.col("login_ts").alias("at")))
    found = left_join_skipping_nulls(named, last.select(F.struct("username", "at").alias("moment"), "seen"), moment, "moment")
    return found.select(
        "story_id", "login_ts", "username", *[F.col("seen")[c].alias(c) for c in ("device_ts", "device_os", "device_browser_type", "device_type", "countrycode")])
