"""Entry points of the form ``job(spark, root) -> DataFrame``.

Each job reads the raw marketplace tables stored as ``<root>/<table>.parquet``, narrows them to the columns
its plan needs (so the Parquet reader skips the rest), and returns the plan's lazy result.  Publishing the
result (overwrite, append or merge) is up to the caller; ``marketplane.build`` writes the staging tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marketplane.plans import activity as act
from marketplane.plans import billing as bill
from marketplane.plans import client_quality as cq
from marketplane.plans import clients as cli
from marketplane.plans import devices as dev
from marketplane.plans import directory as dirs
from marketplane.plans import hiring as hire
from marketplane.plans import offer_states as states
from marketplane.plans import predictions
from marketplane.plans import risk
from marketplane.session import prepare, shared_dir, staged
from marketplane.sources.catalog import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


# --- client quality -------------------------------------------------------------------------------------------------

def client_quality_stage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cq.client_quality_stage(
        t("quality_scores", "source", "opening", "employer", "pred_label", "opening_uid", "dollar_amount"),
        t("openings", "uid", "company_uid", "created_ts", "is_premium"),
        t("orgs", "uid", "legacy_ref", "type", "legacy_type"),
        cq.quality_segments(spark),
    )


def client_quality_best(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cq.client_quality_best(
        t("quality_scores", "source", "opening", "employer", "pred_label", "opening_uid", "dollar_amount"),
        t("openings", "uid", "company_uid", "created_ts", "is_premium"),
        t("orgs", "uid", "legacy_ref", "type", "legacy_type"),
        cq.quality_segments(spark),
    )


def segment_band_assignment(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cq.segment_band_assignment(
        t("quality_scores", "score_id", "source", "dollar_amount"), cq.quality_segments(spark)
    )


def client_quality_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cq.client_quality_backtest(
        t("quality_scores", "source", "opening", "employer", "pred_label", "opening_uid", "dollar_amount"),
        t("openings", "uid", "company_uid", "created_ts", "is_premium"),
        t("orgs", "uid", "legacy_ref", "type", "legacy_type"),
        cq.quality_segments(spark),
        t("client_spend", "opening_uid", "spend_12m"),
    )


def client_quality_model(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return predictions.client_quality_model(
        t("openings", "uid", "amount", "max_amount", *predictions.POST_WORDS),
        t("orgs", "uid", "country", "type", "legacy_type"),
        client_history_features(spark, root),
        t("client_spend", "opening_uid", "spend_12m"),
        cq.quality_segments(spark),
    )


def offer_acceptance_model(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    columns = ["instance_id", "job_posting_uid", "delivery_model", "offer_terms", "creation_timestamp"]
    return predictions.offer_acceptance_model(
        t("offers", *columns), t("settled_offers", *columns, "state"), t("openings", "uid", "amount", "max_amount", *predictions.POST_WORDS)
    )


# --- clients --------------------------------------------------------------------------------------------------------

def client_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cli.client_monthly_statements(
        t("ledger", "entry_id", "related_assignment", "type", "accounting_subtype", "amount", "date_created"),
        t("contracts", "id", "terms_ids", "opening_uid"),
        t("openings", "uid", "company_uid"),
    )


def client_history_features(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cli.client_history_features(
        t("openings", "uid", "company_uid", "created_ts"),
        t("contracts", "id", "terms_ids", "opening_uid", "created_ts"),
        t("ledger", "entry_id", "related_assignment", "type", "amount", "date_created"),
    )


def org_spend_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cli.org_spend_rollup(
        t("orgs", "uid", "parent_uid"),
        t("ledger", "entry_id", "related_assignment", "type", "amount", "date_created"),
        t("contracts", "id", "terms_ids", "opening_uid"),
        t("openings", "uid", "company_uid"),
    )


def client_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cli.client_retention_cohorts(_tables(spark, root)("openings", "company_uid", "created_ts"))


# --- shared and stolen accounts -------------------------------------------------------------------------------------

def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return risk.linked_accounts(t("persons", "uid", "legacy_id", "email", "legacy_user_id"), t("login_events", "user_id", "success", "client_ip"))


def login_devices(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return risk.login_devices(
        t("login_events", "story_id", "user_id", "success", "created_ts"),
        t("persons", "uid", "legacy_id", "legacy_user_id"),
        t("device_events", "id", "username", "ts", "device_os", "device_browser_type", "device_type", "realipaddress_loc_countrycode"),
    )


def country_switch_alerts(spark: SparkSession, root: str) -> DataFrame:
    return risk.country_switch_alerts(_tables(spark, root)("device_events", "username", "ts", "realipaddress_loc_countrycode"))


# --- states of offers -----------------------------------------------------------------------------------------------

def offer_state_history(spark: SparkSession, root: str) -> DataFrame:
    return states.offer_state_history(_tables(spark, root)("offer_events", "offer_instance_id", "state", "event_ts"))


def offer_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Reads the history twice, so it is written first."""
    return states.offer_backlog_daily(staged(offer_state_history(spark, root), "offer-states"))


# --- activity -------------------------------------------------------------------------------------------------------

STORY_COLUMNS = ("story_id", "user_id", "request_id", "request_id1", "template_id", "success", "created_ts")


def _stories(t: Tables) -> DataFrame:
    return t("login_events", *STORY_COLUMNS)


def _login_persons(t: Tables) -> DataFrame:
    return t("persons", "legacy_user_id", "legacy_id")


def login_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return act.login_activity(_stories(t), _login_persons(t))


def login_dates(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return act.login_dates(act.login_activity(_stories(t), _login_persons(t)))


def login_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return act.login_sessions(t("login_events", "user_id", "success", "created_ts"))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return act.daily_active_users_approx(t("login_events", "user_id", "success", "template_id", "created_ts"))


def top_login_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return act.top_login_users(t("login_events", "user_id", "success"))


def login_story_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return act.login_story_quarantine(t("login_events", "story_id", "user_id", "template_id", "request_id", "request_id1"))


def person_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    activity = act.login_activity(_stories(t), _login_persons(t))
    sightings = dev.new_device_sightings(t("device_events", "id", "username", *dev.DEVICE_KEY[1:], "ts"))
    return act.person_activity_profile(t("persons", "uid", "legacy_id", "legacy_user_id"), activity, sightings)


# --- devices --------------------------------------------------------------------------------------------------------

def device_id_events(spark: SparkSession, root: str, load_ts=None) -> DataFrame:
    t = _tables(spark, root)
    return dev.device_id_events(t("device_events", *dev.DEVICE_EVENT_COLUMNS), load_ts)


def new_device_sightings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dev.new_device_sightings(t("device_events", "id", *dev.DEVICE_KEY, "ts"))


def distinct_device_users_per_country_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dev.distinct_device_users_per_country_approx(t("device_events", "username", "realipaddress_loc_countrycode"))


def device_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dev.device_late_arrivals(t("device_events", "id", "ts", "ingest_ts"))


# --- billing --------------------------------------------------------------------------------------------------------

CONTRACT_FEE_COLUMNS = ("id", "opening_uid", "terms_ids", "delivery_model", "fee_override_reasons")
LEDGER_FEE_COLUMNS = ("related_assignment", "type", "accounting_subtype", "service_fee_pct", "date_created")


def _contract_fees(t: Tables) -> DataFrame:
    return bill.contract_service_fees(
        t("contracts", *CONTRACT_FEE_COLUMNS),
        t("openings", "uid", "group_uid"),
        t("ledger", *LEDGER_FEE_COLUMNS),
        bill.rate_cards(t.spark),
    )


def contract_service_fees(spark: SparkSession, root: str) -> DataFrame:
    return _contract_fees(_tables(spark, root))


def contract_terms_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return bill.terms_crosswalk(t("contracts", "id", "terms_ids"))


def ledger_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return bill.ledger_exact_dedup(_tables(spark, root)("ledger"))


def ledger_orphan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return bill.ledger_orphan_quarantine(t("ledger", "entry_id", "related_assignment"), t("contracts", "id", "terms_ids"))


def offer_contract_fees(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    crosswalk = bill.terms_crosswalk(t("contracts", "id", "terms_ids"))
    return bill.offer_contract_fees(t("offers", "instance_id", "contract_id"), crosswalk, _contract_fees(t))


def service_fee_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return bill.service_fee_totals_by_month(_tables(spark, root)("ledger"))


def stage_hourly_limit_terms(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return bill.stage_hourly_limit_terms(t("contracts", "id", "terms_ids", "opening_uid", "weekly_hour_limit"))


# --- directory ------------------------------------------------------------------------------------------------------

def stage_orgs_copy(spark: SparkSession, root: str) -> DataFrame:
    return dirs.stage_orgs_copy(_tables(spark, root)("orgs"))


def companies_copy(spark: SparkSession, root: str) -> DataFrame:
    """The legacy companies table as it is, all columns."""
    return _tables(spark, root)("companies")


def _org_directory(t: Tables) -> DataFrame:
    return dirs.org_directory(
        t("orgs"),
        t("memberships", "org_uid", "prs_uid", "is_owner", "act_status", "created_on"),
        t("persons", "uid", "legacy_id", "legacy_ref", "legacy_user_id"),
    )


def org_directory(spark: SparkSession, root: str) -> DataFrame:
    return _org_directory(_tables(spark, root))


def person_directory(spark: SparkSession, root: str, built_org_directory: DataFrame | None = None) -> DataFrame:
    t = _tables(spark, root)
    return dirs.person_directory(
        t("persons"),
        t("memberships", "org_uid", "prs_uid", "is_default", "act_status", "created_on"),
        t("orgs", "uid", "type", "legacy_type", "legacy_ref", "name"),
        _org_directory(t) if built_org_directory is None else built_org_directory,
    )


def org_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    return dirs.org_hierarchy_roots(_tables(spark, root)("orgs", "uid", "parent_uid"))


def username_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return dirs.username_case_collisions(_tables(spark, root)("persons", "legacy_id"))


def org_geo_match_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return dirs.org_geo_match_rate(t("orgs", "country", "state", "city"), t("places", "kind", "geo_uid"))


# --- hiring ---------------------------------------------------------------------------------------------------------

def job_openings(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hire.job_openings(t("openings"), t("contracts", "opening_uid", "status", "delivery_model"), t("places"))


def ghost_post_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hire.ghost_post_quarantine(
        t("openings", "uid", "status", "site_source", "off_the_network", "is_hidden"),
        t("contracts", "opening_uid", "status", "delivery_model"),
    )


def opening_locations(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hire.opening_locations(t("openings", "uid", "locations"), t("places"))


def openings_daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hire.openings_daily_status_counts(t("openings", "created_ts", "status", "is_premium", "amount"))


def offer_terms_parsed(spark: SparkSession, root: str) -> DataFrame:
    return hire.offer_terms_parsed(_tables(spark, root)("offers", "instance_id", "offer_terms"))


def offer_terms_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return hire.offer_terms_quarantine(_tables(spark, root)("offers", "instance_id", "offer_terms"))


def offer_response_summary(spark: SparkSession, root: str) -> DataFrame:
    return hire.offer_response_summary(_tables(spark, root)("offer_events"))


def offer_chain_heads(spark: SparkSession, root: str) -> DataFrame:
    return hire.offer_chain_heads(_tables(spark, root)("offers", "instance_id", "previous_instance_id"))


def offer_acceptance_by_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    return hire.offer_acceptance_by_delivery_model(_tables(spark, root)("offers", "delivery_model", "state"))


def offer_amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return hire.offer_amount_quantiles_approx(_tables(spark, root)("offers", "instance_id", "offer_terms"))


def client_post_offer_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hire.client_post_offer_funnel(
        t("openings", "uid", "company_uid"), t("offers", "job_posting_uid", "state"), t("contracts", "opening_uid")
    )


def offer_fact(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return hire.offer_fact(
        t("offers"),
        t("offer_events", "offer_instance_id", "state", "event_ts"),
        t("contracts", "id", "terms_ids"),
        t("openings", "uid", "created_by_uid", "organization_uid", "company_uid", "direct_hire"),
    )


# --- checks and builds ----------------------------------------------------------------------------------------------

def table_checks(spark: SparkSession, root: str) -> DataFrame:
    from marketplane.plans import checks

    t = _tables(spark, root)
    return checks.table_checks(
        t("orgs", "uid"),
        t("persons", "uid"),
        t("openings", "uid", "status"),
        t("contracts", "id", "opening_uid"),
        t("offers", "instance_id", "job_posting_uid"),
        t("ledger", "entry_id"),
        t("device_events", "id"),
        t("memberships", "org_uid"),
        t("quality_scores", "pred_label"),
    )


def full_staging_build(spark: SparkSession, root: str) -> DataFrame:
    """Build every staging table into the folder that the shared checkpoint folder keeps for the tables of ``root``."""
    from marketplane.build import build_staging

    return build_staging(spark, root, f"{shared_dir(spark)}/staging-{hashlib.sha256(root.encode()).hexdigest()[:12]}")
