"""Organisation and person dimensions, hierarchies, usernames and address standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketplane.functions.columns import decode, geo_hash, is_not, truncate_text
from marketplane.operators.chains import resolve_roots
from marketplane.operators.joins import exists_flag, left_join_skipping_nulls
from marketplane.operators.ranking import best_per_key
from marketplane.sources.catalog import require_columns

ORG_REQUIRED_COLUMNS = ["uid", "legacy_id", "legacy_ref", "type", "legacy_type"]

CLIENT = "Client"
AGENCY = "Agency"
FREELANCER = "Freelancer"


def stage_orgs_copy(orgs: DataFrame) -> DataFrame:
    """The organisations source unchanged, after checking its required columns."""
    require_columns(orgs, ORG_REQUIRED_COLUMNS, "orgs")
    return orgs.select("*")


def account_type(type_: str = "type", legacy_type: str = "legacy_type"):
    t, lt = F.col(type_), F.col(legacy_type)
    return (
        F.when((t == 1) & (lt == 1), F.lit(CLIENT))
        .when((t == 1) & (lt == 2), F.lit(AGENCY))
        .when((t == 2) & (lt == 2), F.lit(FREELANCER))
    )


def organisation_owners(memberships: DataFrame) -> DataFrame:
    """The owner membership of each organisation: lowest status, newest, then lowest person id."""
    owners = memberships.where(F.col("is_owner") == 1)
    order = [
        F.col("act_status").asc_nulls_last(),
        F.col("created_on").desc_nulls_last(),
        F.col("prs_uid").asc_nulls_last(),
    ]
    return best_per_key(owners, ["org_uid"], order).select("org_uid", "prs_uid", "act_status")


def _users_by_folded_name(persons: DataFrame) -> DataFrame:
    return persons.where(F.col("legacy_id").isNotNull()).select(
        F.lower("legacy_id").alias("__folded"), F.col("legacy_user_id").alias("user_id")
    )


def org_directory(orgs: DataFrame, memberships: DataFrame, persons: DataFrame) -> DataFrame:
    """Organisation dimension with owner person, legacy ids, account type, geo hash and latest flag.

    ``is_latest_org`` marks one row per (owner person, account type).  The winning organisation is found with
    a grouped top-1 (map-side limited, so the large group of ownerless organisations is cheap) and joined
    back on the organisation id; among the winner's rows the one with the lowest user id is flagged.
    """
    owners = organisation_owners(memberships)
    owner_people = persons.select(
        F.col("uid").alias("__owner_uid"),
        F.col("legacy_id").alias("__owner_legacy_id"),
        F.col("legacy_ref").alias("__owner_legacy_ref"),
    )
    o = orgs.where(~F.col("legacy_ref").eqNullSafe(0))
    o = o.join(owners, o["uid"] == owners["org_uid"], "left")
    o = left_join_skipping_nulls(o, owner_people, F.col("prs_uid"), "__owner_uid")
    acct = account_type()
    base = o.select(
        F.col("__owner_uid").alias("person_id"),
        F.lower("__owner_legacy_id").alias("username"),
        F.col("__owner_legacy_id").alias("developer_pii_id"),
        F.col("__owner_legacy_ref").alias("freelancer_id"),
        F.col("uid").alias("agora_team_id"),
        F.lower("legacy_id").alias("team_username"),
        F.col("legacy_ref").alias("team_id"),
        F.col("parent_uid").alias("agora_parent_team_id"),
        F.col("top_level_org_uid").alias("agora_top_level_team_id"),
        F.when(acct == AGENCY, F.col("legacy_ref")).alias("agency_team_id"),
        F.col("created_on").alias("account_creation_ts"),
        F.col("updated_on").alias("account_modified_ts"),
        acct.alias("account_type"),
        is_not("is_active").alias("is_account_closed"),
        F.col("name").alias("team_name"),
        F.col("description").alias("team_description"),
        truncate_text("city").alias("team_city"),
        F.col("state").alias("team_state"),
        F.col("country").alias("team_country"),
        truncate_text("zip").alias("team_zip"),
        F.col("timezone_name").alias("team_timezone"),
        F.col("website").alias("team_url"),
        decode("act_status", {1: True, 2: False}).cast("boolean").alias("is_owner_active"),
        geo_hash("country", "state", "city").alias("org_geo_hash"),
    )
    latest_order = [
        F.col("is_owner_active").desc_nulls_last(),
        F.col("account_creation_ts").desc_nulls_last(),
        F.col("agora_team_id").desc(),
    ]
    winners = best_per_key(
        base.select("person_id", "account_type", "is_owner_active", "account_creation_ts", "agora_team_id"),
        ["person_id", "account_type"],
        latest_order,
    ).select(F.col("agora_team_id").alias("__win"))
    base = exists_flag(base, winners, "agora_team_id", "__win", "__is_winner")

    with_users = left_join_skipping_nulls(base, _users_by_folded_name(persons), F.col("developer_pii_id"), "__folded")
    first_of_org = F.row_number().over(
        Window.partitionBy("agora_team_id").orderBy(F.col("user_id").asc_nulls_last())
    ) == 1
    out = with_users.withColumn("is_latest_org", F.col("__is_winner") & first_of_org)
    return out.select(*ORG_DIRECTORY_COLUMNS)


ORG_DIRECTORY_COLUMNS = [
    "person_id",
    "username",
    "user_id",
    "developer_pii_id",
    "freelancer_id",
    "agora_team_id",
    "team_username",
    "team_id",
    "agora_parent_team_id",
    "agora_top_level_team_id",
    "agency_team_id",
    "account_creation_ts",
    "account_modified_ts",
    "account_type",
    "is_account_closed",
    "team_name",
    "team_description",
    "team_city",
    "team_state",
    "team_country",
    "team_zip",
    "team_timezone",
    "team_url",
    "is_owner_active",
    "org_geo_hash",
    "is_latest_org",
]


def default_agencies(memberships: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each person's newest active default membership of an agency organisation."""
    agencies = orgs.where((F.col("type") == 1) & (F.col("legacy_type") == 2)).select(
        F.col("uid").alias("__agency_uid"), F.col("legacy_ref").alias("__agency_ref"), F.col("name").alias("__agency_name")
    )
    m = memberships.where((F.col("act_status") == 1) & (F.col("is_default") == F.lit(True)))
    m = m.join(agencies, m["org_uid"] == agencies["__agency_uid"], "inner")
    best = best_per_key(m, ["prs_uid"], [F.col("created_on").desc_nulls_last(), F.col("org_uid").desc()])
    return best.select(
        F.col("prs_uid").alias("__da_person"),
        F.col("__agency_ref").alias("default_agency_team_id"),
        F.col("__agency_name").alias("default_team_name"),
    )


def person_directory(persons: DataFrame, memberships: DataFrame, orgs: DataFrame, org_dir: DataFrame) -> DataFrame:
    """Person dimension: legacy user id, latest freelancer organisation, default agency and profile geo hash."""
    latest = org_dir.where((F.col("account_type") == FREELANCER) & (F.col("is_latest_org") == F.lit(True))).select(
        F.col("person_id").alias("__fl_person"),
        F.col("is_owner_active").alias("__fl_active"),
        F.col("agora_team_id").alias("agora_company_id"),
        F.col("is_account_closed").alias("is_company_account_closed"),
        F.col("account_creation_ts").alias("company_account_creation_ts"),
    )
    p = persons.join(latest, persons["uid"] == latest["__fl_person"], "left")
    p = left_join_skipping_nulls(p, _users_by_folded_name(persons), F.lower("legacy_id"), "__folded")
    agencies = default_agencies(memberships, orgs)
    p = p.join(agencies, p["uid"] == agencies["__da_person"], "left")
    active = F.coalesce(F.col("__fl_active"), F.lit(False))
    return p.select(
        F.col("uid").alias("person_id"),
        F.lower("legacy_id").alias("username"),
        F.col("legacy_ref").alias("freelancer_id"),
        "user_id",
        is_not("is_active").alias("is_account_closed"),
        F.col("created_on").alias("account_creation_ts"),
        F.col("last_updated_on").alias("account_modified_ts"),
        "first_name",
        "last_name",
        "email",
        "timezone",
        "country",
        "state",
        truncate_text("city").alias("city"),
        truncate_text("zip").alias("zip"),
        geo_hash("country", "state", "city").alias("profile_geo_hash"),
        active.alias("is_provider"),
        active.alias("is_owner_active"),
        "default_agency_team_id",
        "default_team_name",
        "agora_company_id",
        "is_company_account_closed",
        F.to_date("company_account_creation_ts").alias("company_account_creation_date"),
        "company_account_creation_ts",
    )


def org_hierarchy_roots(orgs: DataFrame) -> DataFrame:
    """Root of each organisation's parent chain and the steps to it; NULL for chains that loop."""
    out = resolve_roots(orgs.select("uid", "parent_uid"), "uid", "parent_uid")
    return out.select(F.col("node").alias("uid"), F.col("root").alias("root_uid"), "depth")


def username_case_collisions(persons: DataFrame) -> DataFrame:
    """Usernames held by two or more person rows once case is folded, with the number of spellings."""
    rows = persons.where(F.col("legacy_id").isNotNull())
    counts = rows.groupBy(F.lower("legacy_id").alias("username")).agg(
        F.count(F.lit(1)).alias("n_persons"), F.countDistinct("legacy_id").cast("bigint").alias("n_spellings")
    )
    return counts.where(F.col("n_persons") >= 2)


def city_places(places: DataFrame) -> DataFrame:
    """The city rows of the places lookup, keyed by their address hash."""
    return places.where(F.col("kind") == "CITY")


def invoice_geo(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Latest live invoice address per (client, freelancer), standardised through the city lookup by hash.

    ``addresses`` columns: address_id, developer_id, company_id, country, state, city, postal_code, street,
    created_ts, removed_ts.  The newest live address wins per (company_id, developer_id), ties to the
    highest address_id; NULL ids form one group.
    """
    live = addresses.where(F.col("removed_ts").isNull())
    latest = best_per_key(
        live, ["company_id", "developer_id"], [F.col("created_ts").desc_nulls_last(), F.col("address_id").desc()]
    ).withColumn("__hash", geo_hash("country", "state", "city"))
    cities = city_places(places).select(
        F.col("geo_uid").alias("__geo"),
        F.col("region_name").alias("invoice_region_name"),
        F.col("country_code").alias("invoice_country_code"),
        F.col("country_name").alias("invoice_country_name"),
        F.col("state_code").alias("invoice_state_code"),
        F.col("state_name").alias("invoice_state_name"),
        F.col("name").alias("__place_city"),
    )
    out = latest.join(cities, F.col("__hash") == F.col("__geo"), "left")
    return out.select(
        F.col("developer_id").alias("freelancer_id"),
        F.col("company_id").alias("client_id"),
        "invoice_region_name",
        "invoice_country_code",
        "invoice_country_name",
        "invoice_state_code",
        "invoice_state_name",
        F.coalesce(F.col("__place_city"), F.col("city")).alias("invoice_city_name"),
        F.col("postal_code").alias("invoice_postal_code"),
        F.col("street").alias("invoice_street"),
    )


def org_geo_match_rate(orgs: DataFrame, places: DataFrame) -> DataFrame:
    """Per country: organisations, those whose address hash the city lookup knows, and the share."""
    hashed = orgs.select("country", geo_hash("country", "state", "city").alias("__hash"))
    known = city_places(places).select("geo_uid")
    flagged = exists_flag(hashed, known, "__hash", "geo_uid", "__matched")
    out = flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_orgs"), F.count_if(F.col("__matched")).cast("bigint").alias("n_matched")
    )
    return out.withColumn("match_rate", (F.col("n_matched") / F.col("n_orgs")).cast("double"))
