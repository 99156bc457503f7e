"""Job posts and offers: enriched openings, ghost-post rules, locations, offer facts and funnels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.functions.columns import decode, title_case_word, to_money
from marketplane.functions.json import is_json, json_value, lenient_json, offer_terms_columns
from marketplane.operators.chains import resolve_roots
from marketplane.operators.joins import left_join_skipping_nulls, typed_lookup_key

# Post statuses the enriched openings keep.
KEPT_STATUSES = ["CANCELLED", "FILLED", "REQUESTED"]
# Post sources whose hidden posts are ghosts unless a counted contract exists.
DIRECT_SOURCES = ["direct_hire", "fls-direct-contract"]
OFF_NETWORK_SOURCE = "micro_payments"
UNCOUNTED_DELIVERY_MODEL = "MICRO_PAYMENTS"

# Code tables of the enriched openings.
JOB_TYPES = {"FIXED_PRICE": "Fixed", "HOURLY": "Hourly"}
CONTRACTOR_TIERS = {"ENTRY_LEVEL": 1, "INTERMEDIATE": 2, "EXPERT": 3}
ENGAGEMENT_TYPES = {"FULL_TIME": 1, "PART_TIME": 2, "AS_NEEDED": 4}
ENGLISH_LEVELS = {"BASIC": 1, "CONVERSATIONAL": 2, "FLUENT": 3, "NATIVE": 4}

# Location kinds and the places rows they are looked up in.
LOCATION_KINDS = ["POSTAL_CODE", "AREA", "CITY"]

# Offer event states that count as a response, and the one that makes an offer visible.
RESPONSE_STATES = ["ACCEPTED", "DECLINED", "WITHDRAWN", "EXPIRED", "CANCELED", "CHANGED"]
VISIBLE_STATE = "ACTIVE"
ACCEPTED_STATE = "ACCEPTED"

OFFER_SOURCE_TAG = "wms_offers.offers"


# --- openings -------------------------------------------------------------------------------------------------------

def counted_contract_stats(contracts: DataFrame) -> DataFrame:
    """Per opening: that a counted contract exists, and the greatest status among them."""
    counted = contracts.where(F.coalesce(F.col("delivery_model"), F.lit("N/A")) != UNCOUNTED_DELIVERY_MODEL)
    return counted.groupBy(F.col("opening_uid").alias("__c_opening")).agg(
        F.max("status").alias("assignment_status")
    ).where(F.col("__c_opening").isNotNull())


def opening_drop_reasons(openings: DataFrame, contracts: DataFrame) -> DataFrame:
    """Openings with the counted-contract columns and ``__drop_reason``: the first row rule that fails."""
    stats = counted_contract_stats(contracts)
    o = openings.join(stats, openings["uid"] == stats["__c_opening"], "left")
    site = F.coalesce(F.col("site_source"), F.lit("N/A"))
    off_network = (site == OFF_NETWORK_SOURCE) & F.coalesce(F.col("off_the_network"), F.lit(True))
    hidden_direct = (
        F.coalesce(F.col("is_hidden"), F.lit(True)) & site.isin(DIRECT_SOURCES) & F.col("__c_opening").isNull()
    )
    reason = (
        F.when(~F.coalesce(F.col("status").isin(KEPT_STATUSES), F.lit(False)), F.lit("status"))
        .when(off_network, F.lit("off_network"))
        .when(hidden_direct, F.lit("hidden_direct"))
    )
    return o.withColumn("__drop_reason", reason)


def _listed() -> Column:
    loc = F.col("locations")
    return loc.isNotNull() & (F.trim(loc) != "") & (loc != "[]")


def with_location(openings: DataFrame, places: DataFrame) -> DataFrame:
    """Add kind, place id, coordinates and metro code of each post's first listed location; NULL without one.

    An id is only looked up among places of the listed kind; postal codes reach their city's metro code through a
    second lookup.
    """
    v = F.when(_listed(), lenient_json("locations"))
    kind = F.col("location_kind")
    first = openings.withColumn("__v", v).withColumns({
        "location_kind": json_value(F.col("__v"), "$[0][0]", "string"), "location_id": json_value(F.col("__v"), "$[0][1]", "bigint")}).drop("__v")
    p = places.select(F.struct("kind", "id").alias("__place"), "latitude", "longitude", F.col("city_id").alias("__p_city"))
    key = F.when(kind.isin(LOCATION_KINDS) & F.col("location_id").isNotNull(), F.struct(kind.alias("kind"), F.col("location_id").alias("id")))
    out = left_join_skipping_nulls(first, p, key, "__place").drop("__place")
    cities = places.where(F.col("kind") == "CITY").select(F.col("id").alias("__city_id"), "metro_code")
    return left_join_skipping_nulls(out, cities, typed_lookup_key(kind, "POSTAL_CODE", F.col("__p_city")), "__city_id").drop("__city_id", "__p_city")


def opening_locations(openings: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates and metro code of the first location of every post that lists one."""
    return with_location(openings.where(_listed()).select("uid", "locations"), places).select(
        "uid", "location_kind", "location_id", "latitude", "longitude", "metro_code")


def _derived_opening_columns() -> list[Column]:
    premium = F.col("is_premium")
    return [
        F.col("assignment_status"),
        to_money(F.nullif(F.col("amount"), F.lit(""))).alias("derived_amount"),
        to_money(F.nullif(F.col("max_amount"), F.lit(""))).alias("derived_max_amount"),
        title_case_word("status").alias("derived_status"),
        decode("type", JOB_TYPES).cast("string").alias("derived_type"),
        decode("contractor_tier", CONTRACTOR_TIERS).cast("int").alias("derived_contractor_tier"),
        decode("engagement_type", ENGAGEMENT_TYPES, 0).cast("int").alias("derived_engagement_type"),
        decode("english_proficiency", ENGLISH_LEVELS, 0).cast("int").alias("derived_english_proficiency"),
        F.col("onsite_type").alias("pref_onsite_type"),
        F.col("latitude").alias("job_location_latitude"),
        F.col("longitude").alias("job_location_longitude"),
        F.col("metro_code").cast("int").alias("job_postal_metro_code"),
        F.coalesce(F.lower("ai_description_opt_in") == "yes", F.lit(False)).alias("is_ai_generated_post"),
        F.when(premium, F.col("featured_price")).alias("featured_job_price"),
        F.when(premium, F.col("featured_ts")).alias("job_featured_ts"),
        F.coalesce(F.col("direct_hire"), F.lit(False)).alias("is_direct_hire"),
    ]


def job_openings(openings: DataFrame, contracts: DataFrame, places: DataFrame) -> DataFrame:
    """Enriched job posts without ghost posts.

    Openings hold each uid once and every lookup joined here yields at most one row per uid, so each kept
    post gives exactly one distinct row without a full-width de-duplication.
    """
    kept = opening_drop_reasons(openings, contracts).where(F.col("__drop_reason").isNull())
    return with_location(kept, places).select(*[F.col(c) for c in openings.columns], *_derived_opening_columns())


def ghost_post_quarantine(openings: DataFrame, contracts: DataFrame) -> DataFrame:
    """The posts the enriched openings drop, with the first rule that drops each."""
    marked = opening_drop_reasons(openings, contracts)
    return marked.where(F.col("__drop_reason").isNotNull()).select(
        "uid", "status", "site_source", F.col("__drop_reason").alias("reason")
    )


def openings_daily_status_counts(openings: DataFrame) -> DataFrame:
    """Per day and normalised status: posts, premium posts and the total posted amount."""
    return openings.groupBy(
        F.to_date("created_ts").alias("day"), F.upper(F.trim("status")).alias("status")
    ).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("is_premium") == F.lit(True)).cast("bigint").alias("n_premium"),
        F.sum(F.nullif(F.col("amount"), F.lit("")).try_cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_amount"),
    )


# --- offers ---------------------------------------------------------------------------------------------------------

def offer_terms_parsed(offers: DataFrame) -> DataFrame:
    """Job type, hourly rate, fixed budget and weekly stipend from each offer's JSON terms."""
    parsed = offers.select(F.col("instance_id").alias("offer_id"), lenient_json("offer_terms").alias("__v"))
    cols = offer_terms_columns(F.col("__v"))
    return parsed.select("offer_id", *[c.alias(n) for n, c in cols.items()])


def offer_terms_reasons(offers: DataFrame) -> DataFrame:
    """Add ``reason`` for offers whose terms text cannot be read: blank, malformed or not an object."""
    text = F.col("offer_terms")
    reason = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(text.rlike(r"^\s*$"), F.lit("blank"))
        .when(~is_json(text), F.lit("malformed"))
        .when(F.json_object_keys(text).isNull(), F.lit("not_object"))
    )
    return offers.withColumn("reason", reason)


def offer_terms_quarantine(offers: DataFrame) -> DataFrame:
    marked = offer_terms_reasons(offers)
    return marked.where(F.col("reason").isNotNull()).select(
        F.col("instance_id").alias("offer_id"), "offer_terms", "reason"
    )


def offer_response_summary(events: DataFrame) -> DataFrame:
    """Per offer with a response or visibility event: the latest response time and whether it was visible."""
    state = F.col("state")
    rows = events.where(state.isin(RESPONSE_STATES + [VISIBLE_STATE]))
    return rows.groupBy(F.col("offer_instance_id").alias("offer_id")).agg(
        F.max(F.when(state.isin(RESPONSE_STATES), F.col("event_ts"))).alias("offer_response_ts"),
        F.max(state == VISIBLE_STATE).alias("is_visible_offer"),
    )


def offer_chain_heads(offers: DataFrame) -> DataFrame:
    """The first offer of each offer's revision chain and its position; NULL for chains that loop."""
    out = resolve_roots(offers.select("instance_id", "previous_instance_id"), "instance_id", "previous_instance_id")
    return out.select(
        F.col("node").alias("offer_id"), F.col("root").alias("head_offer_id"), F.col("depth").alias("chain_position")
    )


def offer_acceptance_by_delivery_model(offers: DataFrame) -> DataFrame:
    out = offers.groupBy("delivery_model").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("state") == ACCEPTED_STATE).cast("bigint").alias("n_accepted"),
    )
    return out.withColumn("acceptance_rate", (F.col("n_accepted") / F.col("n_offers")).cast("double"))


def offer_amount_quantiles_approx(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and upper quantiles of hourly rates (Hourly offers) and budgets (Fixed offers).

    ``percentile_approx`` keeps a mergeable quantile sketch per task; with ``accuracy`` 10000 the rank error
    is at most one ten-thousandth of the value count, and every reported value is an input value.
    """
    parsed = offer_terms_parsed(offers)
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))

    def one(job_type: str, column: str) -> DataFrame:
        rows = parsed.where((F.col("job_type_name") == job_type) & F.col(column).isNotNull())
        q = rows.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("__q"))
        return q.where(F.col("__q").isNotNull()).select(
            F.lit(job_type).alias("job_type_name"),
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )

    return one("Hourly", "hourly_rate").unionByName(one("Fixed", "bid_amount"))


def client_post_offer_funnel(openings: DataFrame, offers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per client company: posts, offers on them, accepted offers and contracts.

    Offers and contracts are counted per post first, so the join to posts moves one row per post, and each
    post of a company is counted once however often it is listed.
    """
    rows = openings.where(F.col("company_uid").isNotNull()).select("uid", "company_uid")
    n_posts = rows.groupBy(F.col("company_uid").alias("__company")).agg(F.count(F.lit(1)).alias("n_posts"))
    posts = rows.distinct()
    offer_counts = offers.groupBy(F.col("job_posting_uid").alias("__p")).agg(
        F.count(F.lit(1)).alias("__offers"),
        F.count_if(F.col("state") == ACCEPTED_STATE).alias("__accepted"),
    )
    contract_counts = contracts.groupBy(F.col("opening_uid").alias("__q")).agg(F.count(F.lit(1)).alias("__contracts"))
    joined = posts.join(offer_counts, posts["uid"] == offer_counts["__p"], "left").join(
        contract_counts, posts["uid"] == contract_counts["__q"], "left"
    )
    sums = joined.groupBy("company_uid").agg(
        F.coalesce(F.sum("__offers"), F.lit(0)).cast("bigint").alias("n_offers"),
        F.coalesce(F.sum("__accepted"), F.lit(0)).cast("bigint").alias("n_accepted"),
        F.coalesce(F.sum("__contracts"), F.lit(0)).cast("bigint").alias("n_contracts"),
    )
    out = n_posts.join(sums, n_posts["__company"] == sums["company_uid"], "inner")
    return out.select("company_uid", "n_posts", "n_offers", "n_accepted", "n_contracts")


def proposal_application_pairs(submitted: DataFrame) -> DataFrame:
    """Distinct (draft proposal, job application) pairs; NULLs count as values."""
    return submitted.select("draft_proposal_uid", "job_application_uid").distinct()


def offer_fact(offers: DataFrame, events: DataFrame, contracts: DataFrame, openings: DataFrame) -> DataFrame:
    """One row per offer with parsed terms, response time, visibility, subtype and post attributes."""
    from marketplane.plans.billing import terms_crosswalk

    crosswalk = terms_crosswalk(contracts).select(
        F.col("terms_id").alias("__terms"), F.col("contract_id").alias("__contract")
    )
    summary = offer_response_summary(events).withColumnRenamed("offer_id", "__resp_offer")
    posts = openings.select(
        F.col("uid").alias("__post"),
        F.col("created_by_uid").alias("src_post_created_person_id"),
        "organization_uid",
        "company_uid",
        F.col("direct_hire").alias("__direct_hire"),
    )
    o = offers.withColumn("__v", lenient_json("offer_terms"))
    o = o.join(crosswalk, o["contract_id"] == crosswalk["__terms"], "left")
    o = o.join(summary, o["instance_id"] == summary["__resp_offer"], "left")
    o = o.join(posts, o["job_posting_uid"] == posts["__post"], "left")
    terms = offer_terms_columns(F.col("__v"))
    dm = F.col("delivery_model")
    subtype = (
        F.when(dm == "CATALOG_PROJECT", F.lit("CatalogProject"))
        .when(dm == "TALENT_SCOUT", F.lit("TalentScout"))
        .when(F.col("traits").contains("PAYROLL"), F.lit("Payroll"))
        .otherwise(F.lit("N/A"))
    )
    src = F.col("source_type")
    return o.select(
        F.col("instance_id").alias("offer_id"),
        F.col("previous_instance_id").alias("previous_offer_id"),
        F.col("next_instance_id").alias("new_offer_id"),
        F.when(src == "JOB_APPLICATION", F.col("source_id")).alias("agora_bid_id"),
        F.col("job_posting_uid").alias("agora_post_id"),
        F.col("__contract").alias("contract_id"),
        F.col("title").alias("offer_title"),
        terms["job_type_name"].alias("job_type_name"),
        terms["hourly_rate"].alias("hourly_rate"),
        terms["bid_amount"].alias("bid_amount"),
        terms["weekly_payment_amount"].alias("weekly_payment_amount"),
        F.to_date("contract_start").alias("proposed_start_date"),
        "client_org_id",
        "client_person_id",
        "client_team_id",
        "vendor_person_id",
        "vendor_team_id",
        "vendor_type",
        F.to_date("creation_timestamp").alias("offer_date"),
        F.col("creation_timestamp").alias("offer_ts"),
        "offer_response_ts",
        F.to_date("offer_response_ts").alias("offer_response_date"),
        F.lower("state").alias("offer_status_name"),
        F.col("termination_reason_id").alias("offer_reason_id"),
        F.lit(OFFER_SOURCE_TAG).alias("src_table_name"),
        F.col("creation_timestamp").alias("src_create_ts"),
        F.col("modification_timestamp").alias("src_modified_ts"),
        subtype.alias("offer_job_subtype"),
        F.when(src == "CONTRACT_PROPOSAL", F.col("source_id")).alias("contract_proposal_uid"),
        F.lit(False).alias("is_byo"),
        dm.ilike("manage_and_pay").alias("is_manage_and_pay"),
        F.lit(False).alias("is_sri_enabled"),
        F.lit(0).alias("sri_rate_increase_percent"),
        F.lit(0).alias("sri_cadence_months"),
        F.coalesce(F.col("is_visible_offer"), F.lit(False)).alias("is_visible_offer"),
        "src_post_created_person_id",
        "organization_uid",
        "company_uid",
        F.coalesce(F.col("__direct_hire"), F.lit(False)).alias("is_direct_hire"),
        "delivery_model",
        "source_type",
        F.when(F.col("__contract").isNotNull(), F.col("contract_id")).alias("contract_terms_id"),
    )
