"""Accounts: paid memberships, accounting-entity owners, internal staff accounts, invited talent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketplane.functions.columns import parse_id
from marketplane.operators.joins import exists_flag
from marketplane.operators.ranking import best_per_key, rank_within
from marketplane.operators.reshape import unpivot_grains
from marketplane.session import staged

# Plan that is a pack of bids, not a membership.
NON_MEMBERSHIP_PLAN = "Connects"
INVALID_ACCOUNT_PATTERN = "%invalid"

FREELANCER = "Freelancer"
AGENCY = "Agency"
CLIENT = "Client"
UNKNOWN = "Unknown"
# Removal time used for owners that were never removed, so they sort as the most recent.
NEVER_REMOVED = dt.datetime(9999, 12, 31)

INTERNAL_FLAG = "I"


def active_memberships(
    subscriptions: DataFrame, receivers: DataFrame, plans: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Most expensive unexpired paid plan per account as of ``as_of`` (default: today).

    Subscriptions reach their account through ``receiver_id`` and their plan through ``product_id`` (ids
    stored as text).  The bid-pack plan, accounts whose id ends in ``invalid`` (any case) and subscriptions
    expiring on or before ``as_of`` are left out; no expiry means active.  Per account the highest fee wins
    (an unknown fee ranks highest), then the latest update.
    """
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    s = subscriptions.select(
        parse_id("receiver_id").alias("__rid"),
        parse_id("product_id").alias("__pid"),
        "effective_date",
        "expiry_date",
        "update_timestamp",
    )
    r = receivers.select(F.col("id").alias("__rid2"), "legacy_id")
    p = plans.select(F.col("membership_id").alias("__pid2"), "membership_name", "membership_category_name", "membership_fee")
    j = s.join(r, s["__rid"] == r["__rid2"]).join(p, s["__pid"] == p["__pid2"])
    live = j.where(
        (F.col("membership_name") != NON_MEMBERSHIP_PLAN)
        & ~F.col("legacy_id").ilike(INVALID_ACCOUNT_PATTERN)
        & (F.col("expiry_date").isNull() | (F.to_date("expiry_date") > day))
    )
    order = [
        F.col("membership_fee").desc_nulls_first(),
        F.col("update_timestamp").desc_nulls_first(),
        F.col("effective_date").desc_nulls_first(),
        F.col("membership_category_name").asc_nulls_last(),
    ]
    best = best_per_key(live, ["legacy_id"], order)
    return best.select(
        "legacy_id", "membership_category_name", "update_timestamp", F.to_date("effective_date").alias("src_modified_ts")
    )


def entity_subtype():
    t = F.col("ae_type")
    return (
        F.when((t == "V") & F.col("ae_developer_rid").isNotNull(), F.lit(FREELANCER))
        .when((t == "V") & F.col("ae_root_team_rid").isNotNull(), F.lit(AGENCY))
        .when(t == "C", F.lit(CLIENT))
        .otherwise(F.lit(UNKNOWN))
    )


def entity_owners(owners: DataFrame, entities: DataFrame) -> DataFrame:
    """Each owner row with its entity's cost center and subtype, its two ranks, and whether it is the owner's current entity.

    ``rn_fl`` ranks the rows of a person and subtype, ``rn_team`` those of an organisation: never removed first, then
    latest removal, then highest owner row id.  The first decides for freelancers, the second for clients and agencies.
    """
    e = entities.select(
        F.col("ae_uid").alias("__ae"), "ae_type", "ae_cost_center", "ae_developer_rid", "ae_root_team_rid"
    )
    j = owners.join(e, owners["aeo_ace_rid"] == e["__ae"], "left").withColumn("accounting_entity_subtype", entity_subtype())
    # Written once: each ranking reads its input twice.
    j = staged(j.withColumn("__removed", F.coalesce(F.col("aeo_removed_ts"), F.lit(NEVER_REMOVED).cast("timestamp_ntz"))), "entity-owners")
    lead, rest = {"__removed": F.desc("__removed")}, [F.desc("aeo_rid")]
    j = rank_within(j, ["aeo_person_uid", "accounting_entity_subtype"], lead, rest, "rn_fl")
    j = rank_within(j, ["aeo_org_uid"], lead, rest, "rn_team")
    sub = F.col("accounting_entity_subtype")
    latest = (
        F.when(sub == FREELANCER, F.col("rn_fl") == 1)
        .when(sub.isin(CLIENT, AGENCY), F.col("rn_team") == 1)
        .otherwise(F.lit(False))
    )
    return j.select(*owners.columns, "ae_cost_center", "accounting_entity_subtype", "rn_fl", "rn_team", latest.alias("is_latest"))


def internal_accounts(entities: DataFrame, lookup: DataFrame) -> DataFrame:
    """Internal accounts at company grain (root team) and user grain (username), de-duplicated.

    Entities flagged internal in the lookup that have a root team or a username each give one company row
    and one user row; the NULL test is on the entity, so an entity without a team still gives a company row.
    """
    internal = lookup.where(F.col("entity_type_flag") == INTERNAL_FLAG).select(F.col("accounting_entity_number").alias("__n"))
    e = entities.join(internal, entities["ae_number"] == internal["__n"], "left_semi").where(
        F.col("ae_root_team_rid").isNotNull() | F.col("ae_user_nid").isNotNull()
    )
    rows = unpivot_grains(
        e,
        {
            "company": {"client_id": F.col("ae_root_team_rid").cast("bigint"), "username": F.lit(None).cast("string")},
            "user": {"client_id": F.lit(None).cast("bigint"), "username": F.col("ae_user_nid")},
        },
    )
    return rows.distinct()


def invited_relationships(invitations: DataFrame, orgs: DataFrame) -> DataFrame:
    """Client-invited (bring-your-own) and manage-and-pay relationships with the first invited offer time.

    Invitations join the sending organisation; the client is its top-level organisation.  Groups are
    (invitee type as written, client, agency for agency invitees, person for freelancer invitees).  Grouping
    aggregates partially on the map side, so a very large client is cheap.
    """
    o = orgs.select(F.col("uid").alias("__org"), "top_level_org_uid")
    j = invitations.join(o, invitations["sender_org_uid"] == o["__org"]).where(
        F.col("person_uid").isNotNull() | F.col("agency_uid").isNotNull()
    )
    kind = F.col("invitee_type")
    rel = F.col("relationship_type")
    keyed = j.select(
        "invitee_type",
        F.coalesce(F.col("top_level_org_uid"), F.col("__org")).alias("client_agora_company_id"),
        F.when(kind.ilike("agency"), F.col("agency_uid")).alias("agency_agora_company_id"),
        F.when(kind.ilike("freelancer"), F.col("person_uid")).alias("freelancer_person_id"),
        rel.ilike("legacy_byo").alias("__byo"),
        rel.ilike("manage_and_pay").alias("__map"),
        F.when(rel.ilike("legacy_byo"), F.timestamp_millis(F.col("offer_created_ms")).cast("timestamp_ntz")).alias("__byo_ts"),
    )
    return keyed.groupBy("invitee_type", "client_agora_company_id", "agency_agora_company_id", "freelancer_person_id").agg(
        F.max("__byo").alias("is_byo"), F.max("__map").alias("is_manage_and_pay"), F.min("__byo_ts").alias("byo_ts")
    )


def offer_fact_flags(offer_fact: DataFrame, relationships: DataFrame, rate_plans: DataFrame, orgs: DataFrame) -> DataFrame:
    """The offer fact with its bring-your-own and scheduled-rate-increase columns filled.

    ``is_byo``: the top-level organisation of the offer's client, and the offer's freelancer or agency, form a
    bring-your-own relationship.
    ``is_sri_enabled`` and the two ``sri_`` columns: a live rate-increase plan exists for the offer's
    contract; with several, the highest rate wins, then the shortest cadence.
    """
    byo = relationships.where(F.col("is_byo") == F.lit(True))
    people = byo.where(F.col("freelancer_person_id").isNotNull()).select(
        F.col("client_agora_company_id").alias("__c1"), F.col("freelancer_person_id").alias("__p")
    ).distinct()
    teams = byo.where(F.col("agency_agora_company_id").isNotNull()).select(
        F.col("client_agora_company_id").alias("__c2"), F.col("agency_agora_company_id").alias("__t")
    ).distinct()
    tops = orgs.groupBy(F.col("uid").alias("__org")).agg(F.min("top_level_org_uid").alias("__top"))
    f = offer_fact.join(tops, F.col("client_org_id") == tops["__org"], "left")
    client = F.coalesce("__top", "client_org_id")
    f = f.join(people, (client == people["__c1"]) & (F.col("vendor_person_id") == people["__p"]), "left")
    f = f.join(teams, (client == teams["__c2"]) & (F.col("vendor_team_id") == teams["__t"]), "left")
    plans = best_per_key(
        rate_plans.where(F.col("domain") == "contract"),
        ["domain_id"],
        [F.col("rate").desc_nulls_last(), F.col("cadence_months").asc_nulls_last()],
    ).select(F.col("domain_id").alias("__cid"), F.col("rate").alias("__rate"), F.col("cadence_months").alias("__cad"))
    f = f.join(plans, F.col("contract_id") == plans["__cid"], "left")
    filled = {
        "is_byo": (F.col("__p").isNotNull() | F.col("__t").isNotNull()),
        "is_sri_enabled": F.col("__cid").isNotNull(),
        "sri_rate_increase_percent": F.coalesce(F.round(F.col("__rate") * 100).cast("int"), F.lit(0)),
        "sri_cadence_months": F.coalesce(F.col("__cad").cast("int"), F.lit(0)),
    }
    return f.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in offer_fact.columns])
