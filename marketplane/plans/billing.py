"""Contracts and billing: terms crosswalk, effective service fees, ledger hygiene and fee totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketplane.functions.columns import parse_id_trimmed, parse_number_as_id
from marketplane.operators.joins import exists_flag
from marketplane.operators.ranking import best_per_key

# Service-fee percent of each fee override reason (rate cards).
FEE_RATE_CARDS = [
    ("ENTERPRISE_TIER", "8"),
    ("NONPROFIT", "5"),
    ("PROMO_LAUNCH", "0"),
    ("LEGACY_RATE", "12.5"),
    ("PARTNER_REFERRAL", "7.5"),
]

# Opening groups whose contracts pay the raised fee.
RAISED_FEE_GROUPS = ["770282580668416101", "770282584862720202", "770282580668423303"]

RAISED_FEE = "15"
DIRECT_CONTRACT_FEE = "5"
DIRECT_CONTRACT_PATTERN = "DIRECT_CONTRACT%"
REMOTE_HIRE_FEE = "0"
REMOTE_HIRE_PATTERN = "REMOTE_HIRE"
DEFAULT_FEE = "10"
FEE_TYPE = "decimal(9,4)"

SERVICE_FEE_LEDGER_TYPE = "APAdjustment"
SERVICE_FEE_LEDGER_SUBTYPE = "Service Fee"


def rate_cards(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [T.StructField("reason_code", T.StringType()), T.StructField("rate_percent", T.DecimalType(9, 4))]
    )
    return spark.createDataFrame([(r, Decimal(p)) for r, p in FEE_RATE_CARDS], schema)


def terms_crosswalk(contracts: DataFrame) -> DataFrame:
    """One row per terms id of a contract: its contract, 1-based version and whether it is the current one."""
    exploded = contracts.select(
        F.col("id").alias("contract_id"),
        F.size("terms_ids").alias("__n"),
        F.posexplode("terms_ids").alias("__pos", "terms_id"),
    )
    return exploded.where(F.col("terms_id").isNotNull()).select(
        "terms_id",
        "contract_id",
        (F.col("__pos") + 1).cast("int").alias("terms_version"),
        (F.col("__pos") == F.col("__n") - 1).alias("is_current"),
    )


def service_fee_rows(ledger: DataFrame) -> DataFrame:
    """Ledger service-fee adjustments that carry a fee, with the terms id they name."""
    return ledger.where(
        (F.col("type") == SERVICE_FEE_LEDGER_TYPE)
        & (F.col("accounting_subtype") == SERVICE_FEE_LEDGER_SUBTYPE)
        & F.col("service_fee_pct").isNotNull()
    ).select(parse_id_trimmed("related_assignment").alias("terms_id"), "date_created", "service_fee_pct")


def latest_ledger_fee(ledger: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per contract, the fee of its latest service-fee adjustment (NULL dates last, ties to the highest fee).

    The latest row is picked per terms id before the join and again per contract after it; both are
    grouped top-1 selections that Spark limits on the map side, so a busy contract never sorts all its rows.
    """
    order = [F.col("date_created").desc_nulls_last(), F.col("service_fee_pct").desc()]
    per_terms = best_per_key(service_fee_rows(ledger).where(F.col("terms_id").isNotNull()), ["terms_id"], order)
    joined = per_terms.join(crosswalk.select("terms_id", "contract_id"), "terms_id", "inner")
    return best_per_key(joined, ["contract_id"], order).select(
        F.col("contract_id").alias("__fee_contract"), F.col("service_fee_pct").alias("__ledger_fee")
    )


def contract_service_fees(
    contracts: DataFrame,
    openings: DataFrame,
    ledger: DataFrame,
    cards: DataFrame,
    raised_groups: list[str] = RAISED_FEE_GROUPS,
) -> DataFrame:
    """Effective service fee per contract and fee override reason, by rule precedence.

    1. the latest ledger fee of the contract's terms; 2. the rate card of the override reason; 3. the raised
    fee for listed opening groups; 4. direct contracts; 5. remote hire; 6. the default.  Contracts without an
    existing opening drop; each override reason gives a row, and no reason gives one row.
    """
    with_opening = contracts.join(
        openings.select(F.col("uid").alias("__opening"), "group_uid"),
        contracts["opening_uid"] == F.col("__opening"),
        "inner",
    )
    fees = latest_ledger_fee(ledger, terms_crosswalk(contracts))
    rows = with_opening.select(
        "id", "delivery_model", "group_uid", F.explode_outer("fee_override_reasons").alias("__reason")
    )
    rows = rows.join(fees, rows["id"] == fees["__fee_contract"], "left").join(
        F.broadcast(cards), F.col("__reason") == cards["reason_code"], "left"
    )
    dm = F.col("delivery_model")
    fee = F.coalesce(
        F.col("__ledger_fee"),
        F.col("rate_percent"),
        F.when(F.col("group_uid").isin(raised_groups), F.lit(RAISED_FEE)),
        F.when(dm.ilike(DIRECT_CONTRACT_PATTERN), F.lit(DIRECT_CONTRACT_FEE)),
        F.when(dm.ilike(REMOTE_HIRE_PATTERN), F.lit(REMOTE_HIRE_FEE)),
        F.lit(DEFAULT_FEE),
    )
    return rows.select(F.col("id").alias("contract_id"), fee.cast(FEE_TYPE).alias("service_fee_percent"))


def offer_contract_fees(offers: DataFrame, crosswalk: DataFrame, fees: DataFrame) -> DataFrame:
    """Each offer with the fee rows of the contract its terms belong to; one NULL row when there are none."""
    fee_terms = crosswalk.select("terms_id", F.col("contract_id").alias("__cid")).join(
        fees, F.col("__cid") == fees["contract_id"], "inner"
    )
    out = offers.select(F.col("instance_id").alias("offer_id"), F.col("contract_id").alias("__terms")).join(
        fee_terms, F.col("__terms") == fee_terms["terms_id"], "left"
    )
    return out.select("offer_id", "contract_id", "service_fee_percent")


def ledger_exact_dedup(ledger: DataFrame) -> DataFrame:
    """Each distinct ledger row once (all columns compared, NULL equal to NULL)."""
    return ledger.distinct()


def ledger_orphan_reasons(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``reason``: why a ledger row reaches no contract terms, or NULL when it does."""
    known = terms_crosswalk(contracts).select("terms_id")
    parsed = ledger.withColumn("__terms", parse_id_trimmed("related_assignment"))
    flagged = exists_flag(parsed, known, "__terms", "terms_id", "__known")
    reason = (
        F.when(F.col("related_assignment").isNull(), F.lit("null"))
        .when(F.col("__terms").isNull(), F.lit("not_integer"))
        .when(~F.col("__known"), F.lit("unknown_terms"))
    )
    return flagged.withColumn("reason", reason).drop("__terms", "__known")


def split_ledger_orphans(ledger: DataFrame, contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger rows that reach a contract, unchanged; quarantined rows with their reason)."""
    marked = ledger_orphan_reasons(ledger, contracts)
    good = marked.where(F.col("reason").isNull()).select(*ledger.columns)
    bad = marked.where(F.col("reason").isNotNull()).select("entry_id", "related_assignment", "reason")
    return good, bad


def ledger_orphan_quarantine(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    return split_ledger_orphans(ledger, contracts)[1]


def service_fee_totals_by_month(ledger: DataFrame) -> DataFrame:
    """Monthly count, amount and mean fee percent of distinct service-fee adjustments."""
    rows = ledger.where(
        (F.col("type") == SERVICE_FEE_LEDGER_TYPE) & (F.col("accounting_subtype") == SERVICE_FEE_LEDGER_SUBTYPE)
    ).distinct()
    return rows.groupBy(F.trunc(F.to_date("date_created"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("amount").cast("decimal(38,2)").alias("total_amount"),
        F.avg(F.col("service_fee_pct").cast("double")).alias("avg_fee_pct"),
    )


def rate_increase_plans(plans: DataFrame) -> DataFrame:
    """Live scheduled rate-increase plans whose domain id reads as a number (rounded half up to an id)."""
    domain_id = parse_number_as_id("domain_id")
    return plans.where(
        (F.col("cadence_months") > 0) & (F.col("deleted") == F.lit(False)) & domain_id.isNotNull()
    ).select("domain", domain_id.alias("domain_id"), F.col("cadence_months").cast("int"), F.col("rate").cast(FEE_TYPE))


def stage_hourly_limit_terms(contracts: DataFrame) -> DataFrame:
    """Contract hour limits and terms, unchanged."""
    return contracts.select("id", "terms_ids", "opening_uid", "weekly_hour_limit")
