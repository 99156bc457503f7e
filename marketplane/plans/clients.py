"""What client companies post, pay and keep doing over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketplane.functions.columns import parse_id_trimmed
from marketplane.operators.chains import sum_below
from marketplane.operators.joins import left_join_skipping_nulls
from marketplane.operators.running import running_totals
from marketplane.plans.billing import SERVICE_FEE_LEDGER_SUBTYPE, SERVICE_FEE_LEDGER_TYPE, terms_crosswalk
from marketplane.session import staged

SUMS = ("payments", "refunds", "service_fees", "total_amount")


def terms_companies(contracts: DataFrame, openings: DataFrame) -> DataFrame:
    """``terms`` and ``company_uid``: who posted the job of the contract (the lowest id, if several) that holds the terms."""
    holders = terms_crosswalk(contracts).groupBy("terms_id").agg(F.min("contract_id").alias("id"))
    posts = openings.select(F.col("uid").alias("opening_uid"), "company_uid")
    return holders.join(contracts.select("id", "opening_uid"), "id").join(posts, "opening_uid").select(
        F.col("terms_id").alias("terms"), "company_uid")


def client_monthly_statements(ledger: DataFrame, contracts: DataFrame, openings: DataFrame) -> DataFrame:
    """Entries, payments, refunds, service fees and balance of every company and month; the balances add up to the ledger.

    Entries that reach no company form a group of their own, as do entries without a date, which come last.  Entries
    are summed per terms and month before they meet the contracts.
    """
    amount, kind = F.col("amount"), F.col("type")
    only = lambda wanted: F.sum(F.when(wanted, amount).otherwise(F.lit(0).cast("decimal(38,2)")))
    entries = ledger.select("entry_id", "related_assignment", "type", "accounting_subtype", "amount", "date_created").distinct()
    by_terms = entries.groupBy(
        parse_id_trimmed("related_assignment").alias("assignment"), F.trunc(F.to_date("date_created"), "month").alias("month")
    ).agg(
        F.count("*").alias("n_entries"), only(kind == "Payment").alias("payments"), only(kind == "Refund").alias("refunds"),
        only((kind == SERVICE_FEE_LEDGER_TYPE) & (F.col("accounting_subtype") == SERVICE_FEE_LEDGER_SUBTYPE)).alias("service_fees"),
        F.sum("amount").alias("total_amount"))
    owned = left_join_skipping_nulls(by_terms, terms_companies(contracts, openings), F.col("assignment"), "terms")
    monthly = owned.groupBy("company_uid", "month").agg(
        F.sum("n_entries").alias("n_entries"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in SUMS])
    so_far = Window.partitionBy("company_uid").orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_total", F.sum("total_amount").over(so_far).cast("decimal(38,2)"))


def client_retention_cohorts(openings: DataFrame) -> DataFrame:
    """Of the companies that first posted in a month, how many posted again in each month after it."""
    months = openings.where("company_uid IS NOT NULL").groupBy("company_uid").agg(
        F.collect_set(F.trunc(F.to_date("created_ts"), "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("n_active"))
    # All companies of a cohort are active in its own month.
    size = F.first("n_active").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def _payments(ledger: DataFrame, contracts: DataFrame, openings: DataFrame, *by: str) -> DataFrame:
    """Payments and refunds per company and the columns ``by``; entries loaded twice count once."""
    entries = ledger.where("type IN ('Payment', 'Refund')").select("entry_id", "related_assignment", "type", "amount", "date_created").distinct()
    of = lambda kind: F.sum(F.when(F.col("type") == kind, F.col("amount")))
    # Summed per terms before they meet the contracts.
    sums = entries.groupBy(parse_id_trimmed("related_assignment").alias("assignment"), *by).agg(
        of("Payment").alias("payments"), of("Refund").alias("refunds")).where("assignment IS NOT NULL")
    companies = terms_companies(contracts, openings)
    return sums.join(companies, sums["assignment"] == companies["terms"]).where("company_uid IS NOT NULL").groupBy("company_uid", *by).agg(
        F.sum("payments").cast("decimal(38,2)").alias("payments"), F.sum("refunds").cast("decimal(38,2)").alias("refunds"))


def client_history_features(openings: DataFrame, contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the client of every post had posted, contracted and paid strictly before that post.

    These are training features: nothing that happened at the time of the post or later changes them.
    """
    posts = openings.select(F.col("uid").alias("opening_uid"), "company_uid", F.col("created_ts").alias("post_ts"))
    posted = posts.select("company_uid", F.col("post_ts").alias("at"), F.lit(1).cast("bigint").alias("n_prior_posts"), F.col("post_ts").alias("previous_post_ts"))
    signed = contracts.select("opening_uid", F.col("created_ts").alias("at")).join(posts, "opening_uid").select(
        "company_uid", "at", F.lit(1).cast("bigint").alias("n_prior_contracts"))
    paid = _payments(ledger, contracts, openings, "date_created").select(
        "company_uid", F.col("date_created").alias("at"), F.col("payments").alias("prior_payments"), F.col("refunds").alias("prior_refunds"))
    events = posted.unionByName(signed, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    sums = ["n_prior_posts", "n_prior_contracts", "prior_payments", "prior_refunds"]
    history = running_totals(events, "company_uid", "at", sums=sums, latest=["previous_post_ts"])
    moment = F.when(F.col("company_uid").isNotNull() & F.col("post_ts").isNotNull(), F.struct("company_uid", F.col("post_ts").alias("at")))
    known = left_join_skipping_nulls(posts, history.select(F.struct("company_uid", "at").alias("moment"), *sums, "previous_post_ts"), moment, "moment")
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return known.select(
        "opening_uid", "company_uid", "post_ts", zero("n_prior_posts", "bigint"), "previous_post_ts", zero("n_prior_contracts", "bigint"),
        zero("prior_payments", "decimal(38,2)"), zero("prior_refunds", "decimal(38,2)"))


def org_spend_rollup(orgs: DataFrame, ledger: DataFrame, contracts: DataFrame, openings: DataFrame) -> DataFrame:
    """Payments of every organisation alone, and together with all organisations below it."""
    paid = _payments(ledger, contracts, openings).select(F.col("company_uid").alias("uid"), "payments")
    own = orgs.select("uid", "parent_uid").join(paid, "uid", "left").select(
        "uid", "parent_uid", F.lit(1).cast("bigint").alias("n_orgs"), F.coalesce("payments", F.lit(0)).cast("decimal(38,2)").alias("group_payments"))
    own = staged(own, "own-payments")
    below = sum_below(own, "uid", "parent_uid", ["n_orgs", "group_payments"])
    return own.select("uid", F.col("group_payments").alias("own_payments")).join(below, "uid").select(
        F.col("uid").alias("org_uid"), "n_orgs", "own_payments", "group_payments")
