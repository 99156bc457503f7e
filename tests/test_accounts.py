"""Account pipelines on fixed rows."""

import datetime as dt

from pyspark.sql import functions as F

from marketplane.operators.sketches import approx_distinct_by
from marketplane.plans import accounts


def test_internal_accounts(spark):
    entities = spark.createDataFrame(
        [("1", 70, "ann"), ("1", 70, "ann"), ("2", None, "bo"), ("3", None, None), ("4", 90, "cy")],
        "ae_number string, ae_root_team_rid long, ae_user_nid string")
    lookup = spark.createDataFrame([("1", "I"), ("2", "I"), ("3", "I"), ("4", "E")], "accounting_entity_number string, entity_type_flag string")
    got = accounts.internal_accounts(entities, lookup)
    assert got.schema["client_id"].dataType.simpleString() == "bigint"
    assert sorted(((r.client_id, r.username) for r in got.collect()), key=str) == sorted(
        [(70, None), (None, None), (None, "ann"), (None, "bo")], key=str)


def test_offer_flags_use_the_top_level_organisation(spark):
    offers = spark.createDataFrame(
        [(1, 12, 5, None, 100), (2, 10, 5, None, None), (3, 12, 6, 8, 101), (4, 99, 5, None, None), (5, None, 5, None, None)],
        "instance_id long, client_org_id long, vendor_person_id long, vendor_team_id long, contract_id long",
    ).selectExpr("*", "cast(null as boolean) as is_byo", "cast(null as boolean) as is_sri_enabled",
                 "cast(null as int) as sri_rate_increase_percent", "cast(null as int) as sri_cadence_months")
    orgs = spark.createDataFrame([(10, 10), (12, 10), (20, None)], "uid long, top_level_org_uid long")
    relationships = spark.createDataFrame(
        [(10, 5, None, True), (10, None, 8, True), (10, 6, None, False)],
        "client_agora_company_id long, freelancer_person_id long, agency_agora_company_id long, is_byo boolean")
    plans = spark.createDataFrame([("contract", 100, 0.05, 6), ("contract", 100, 0.07, 12)], "domain string, domain_id long, rate double, cadence_months int")
    got = {r.instance_id: (r.is_byo, r.is_sri_enabled, r.sri_rate_increase_percent, r.sri_cadence_months)
           for r in accounts.offer_fact_flags(offers, relationships, plans, orgs).collect()}
    none = (False, 0, 0)
    assert got == {1: (True, True, 7, 12), 2: (True, *none), 3: (True, *none), 4: (False, *none), 5: (False, *none)}


def test_every_owner_has_one_current_entity(spark):
    day = dt.datetime(2025, 1, 1)
    owners = spark.createDataFrame(
        [(1, 50, 7, 50, day), (2, 51, 7, 51, None), (3, 52, 7, 52, None), (4, 60, 8, 60, day), (5, 60, 9, 60, None), (6, 77, 9, 77, None)],
        "aeo_rid long, aeo_ace_rid long, aeo_person_uid long, aeo_org_uid long, aeo_removed_ts timestamp_ntz")
    entities = spark.createDataFrame(
        [(50, "V", "a", 1, None), (51, "V", "a", 1, None), (52, "V", "a", 1, None), (60, "C", "b", None, 3)],
        "ae_uid long, ae_type string, ae_cost_center string, ae_developer_rid long, ae_root_team_rid long")
    got = {r.aeo_rid: (r.accounting_entity_subtype, r.is_latest) for r in accounts.entity_owners(owners, entities).collect()}
    assert got == {1: ("Freelancer", False), 2: ("Freelancer", False), 3: ("Freelancer", True), 4: ("Client", False), 5: ("Client", True), 6: ("Unknown", False)}


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(300 * 301 // 2 * 2).select((F.floor((F.sqrt(8 * F.floor(F.col("id") / 2) + 1) - 1) / 2)).alias("k"), F.col("id"))
    values = rows.select("k", F.concat(F.lit("v"), F.floor(F.col("id") / 2)).alias("v")).unionByName(
        spark.createDataFrame([(None, None), (None, "x")], "k long, v string"))
    got = {r.k: r.n for r in approx_distinct_by(values, ["k"], F.col("v"), "n").collect()}
    assert got == {None: 1, **{k: k + 1 for k in range(300)}}
