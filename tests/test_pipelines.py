"""Pipeline rules on small hand-built rows, and approximate queries against exact counts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketplane import jobs
from marketplane.plans import activity
from tests.compare import data_dir, duck


def test_login_story_reasons_take_the_first_rule(spark):
    rows = [
        (1, "12", None, "r", "2"),
        (2, "x1", None, None, "2"),
        (3, "12", "r", None, "abc"),
        (4, "12", None, None, "2"),
        (5, None, None, None, None),
        (6, " 12", "r", None, "2"),
    ]
    df = spark.createDataFrame(rows, "story_id long, user_id string, request_id string, request_id1 string, template_id string")
    got = {r["story_id"]: r["reason"] for r in activity.login_story_quarantine(df).collect()}
    assert got == {2: "bad_user_id", 3: "bad_template_id", 4: "no_request", 5: "no_request", 6: "bad_user_id"}


def test_login_activity_one_template_and_repeats(spark):
    t0 = dt.datetime(2025, 1, 1, 8)
    stories = spark.createDataFrame(
        [
            (1, "7", None, "q", "130", True, t0),
            (2, "7", None, "q", "130", True, t0),
            (3, "8", "q", None, "2", True, None),
            (4, "8", "q", None, "2", False, t0),
        ],
        "story_id long, user_id string, request_id string, request_id1 string, template_id string, success boolean, created_ts timestamp_ntz",
    )
    persons = spark.createDataFrame([(7, "Ann"), (7, "ann"), (8, "bo")], "legacy_user_id long, legacy_id string")
    got = sorted(tuple(r) for r in activity.login_activity(stories, persons).collect())
    assert got == [(7, "Ann", t0, None, True), (7, "ann", t0, None, True), (8, "bo", None, None, False)]
    dates = sorted(tuple(r) for r in activity.login_dates(activity.login_activity(stories, persons)).collect())
    assert dates == [("Ann", t0, None), ("ann", t0, None)]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_daily_active_users_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {r["day"]: r["active_users"] for r in jobs.daily_active_users_approx(spark, root).collect()}
    exact = dict(
        duck(root).execute(
            "SELECT CAST(created_ts AS DATE), count(DISTINCT user_id) FROM login_events "
            "WHERE success AND template_id = '2' AND created_ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_device_users_exact_when_small(spark, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip("no tables")
    got = {r["countrycode"]: r["approx_users"] for r in jobs.distinct_device_users_per_country_approx(spark, root).collect()}
    exact = dict(
        duck(root).execute(
            "SELECT realipaddress_loc_countrycode, count(DISTINCT lower(username)) FROM device_events GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_offer_amount_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    got = {r["job_type_name"]: r for r in jobs.offer_amount_quantiles_approx(spark, root).collect()}
    parsed = {r["offer_id"]: r for r in jobs.offer_terms_parsed(spark, root).collect()}
    for job_type, col in [("Hourly", "hourly_rate"), ("Fixed", "bid_amount")]:
        vals = sorted(float(r[col]) for r in parsed.values() if r["job_type_name"] == job_type and r[col] is not None)
        n = len(vals)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[job_type][name]
            ranks = [i for i, x in enumerate(vals) if x == v]
            target = p * n
            assert ranks and min(abs(i + 1 - target) for i in ranks) <= 0.01 * n + 1
    assert con is not None


def test_segment_bands_shared_bound_gives_two_rows(spark):
    from decimal import Decimal

    from marketplane.plans.client_quality import quality_segments, segment_band_assignment

    scores = spark.createDataFrame(
        [(1, "value_model", Decimal("2000.00")), (2, "value_model", Decimal("-1.00")), (3, "label_model", Decimal("5.00")), (4, "value_model", None)],
        "score_id long, source string, dollar_amount decimal(38,2)",
    )
    got = sorted((r["score_id"], r["quality_value"]) for r in segment_band_assignment(scores, quality_segments(spark)).collect())
    assert got == [(1, 1), (1, 2)]
    plan = segment_band_assignment(scores, quality_segments(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan or "Broadcast" in plan
