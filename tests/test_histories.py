"""Running totals, sums over hierarchies, and the models that learn from what clients and offers came to."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketplane import jobs
from marketplane.operators.chains import sum_below
from marketplane.operators.running import running_totals
from marketplane.plans import clients, predictions, risk
from tests.compare import data_dir

T0 = dt.datetime(2025, 1, 1, 10, 30)
MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_totals_match_a_plain_count(spark, inclusive):
    rng = random.Random(5)
    events = [(rng.choice(["a", "b", None]), rng.choice([None, *[T0 + 17 * i * MINUTE for i in range(12)]]), rng.choice([None, 1, 2, 5]), rng.choice([None, "x", "y"]))
              for _ in range(150)]
    df = spark.createDataFrame(events, "who string, at timestamp_ntz, n long, word string")
    got = {(r["who"], r["at"]): (r["n"], r["word"]) for r in running_totals(df, "who", "at", sums=["n"], latest=["word"], inclusive=inclusive).collect()}
    want = {}
    for who, at, *_ in events:
        if who and at:
            before = [e for e in events if e[0] == who and e[1] and (e[1] < at or inclusive and e[1] == at)]
            want[who, at] = sum(e[2] or 0 for e in before), max((e[3] for e in before if e[3]), default=None)
    assert got == want


def test_sums_below_match_a_plain_walk(spark):
    rng = random.Random(3)
    chain = {i: i - 1 for i in range(1, 20)}
    loops = {30: 31, 31: 32, 32: 30, 33: 32, 34: 33, 40: 40, 41: 40, 50: 99, 51: None}
    parents = {0: None} | chain | loops | {i: rng.choice([0, 5, 31, 34, 41, 50]) for i in range(100, 130)}
    values = {node: rng.randrange(100) for node in parents}
    want = {node: 0 for node in parents}
    for node in parents:
        reached, at = set(), node
        while at in parents and at not in reached:
            reached.add(at)
            at = parents[at]
        for above in reached:
            want[above] += values[node]
    df = spark.createDataFrame([(n, p, values[n]) for n, p in parents.items()], "uid long, parent long, v long")
    assert {r["uid"]: r["v"] for r in sum_below(df, "uid", "parent", ["v"]).collect()} == want
    assert sum_below(df.limit(0), "uid", "parent", ["v"]).isEmpty()


def test_what_happens_at_a_post_or_later_is_not_its_history(spark):
    posts = spark.createDataFrame([(1, 7, T0), (2, 7, T0), (3, 7, T0 + MINUTE), (4, None, T0)], "uid long, company_uid long, created_ts timestamp_ntz")
    contracts = spark.createDataFrame([(1, [10], 3, T0 - MINUTE), (2, [20], 1, T0)], "id long, terms_ids array<long>, opening_uid long, created_ts timestamp_ntz")
    ledger = [(1, " 10", "Payment", 5, T0 - MINUTE), (1, " 10", "Payment", 5, T0 - MINUTE), (2, "20", "Refund", -2, T0), (3, "20", "payment", 9, T0), (4, "20", "Payment", 9, None)]
    ledger = spark.createDataFrame(ledger, "entry_id long, related_assignment string, type string, amount long, date_created timestamp_ntz").withColumn("amount", F.col("amount").cast("decimal(38,2)"))
    got = {r[0]: tuple(r)[3:] for r in clients.client_history_features(posts, contracts, ledger).collect()}
    assert got == {1: (0, None, 1, 5, 0), 2: (0, None, 1, 5, 0), 3: (2, T0, 2, 5, -2), 4: (0, None, 0, 0, 0)}


def test_a_login_has_the_last_device_up_to_then(spark):
    logins = spark.createDataFrame(
        [(1, "5", True, T0), (2, "5", True, T0 - MINUTE), (3, " 5", True, T0), (4, "5", False, T0), (5, "+5", True, None), (6, "5", True, T0 + 3000 * MINUTE)],
        "story_id long, user_id string, success boolean, created_ts timestamp_ntz")
    persons = spark.createDataFrame([(1, "Ann", 5), (2, "bo", 5)], "uid long, legacy_id string, legacy_user_id long")
    seen = [(1, "ANN", T0, "a", None, "t", "DE"), (2, "ann", T0, None, "b", "t", "FR"), (3, "ann", T0 + MINUTE, "c", "b", "t", "US"), (9, "bo", T0, "d", "b", "t", "US")]
    devices = spark.createDataFrame(seen, "id long, username string, ts timestamp_ntz, device_os string, device_browser_type string, device_type string, realipaddress_loc_countrycode string")
    got = {r["story_id"]: (r["username"], r["device_ts"], r["device_os"], r["countrycode"]) for r in risk.login_devices(logins, persons, devices.union(devices)).collect()}
    assert got == {1: ("ann", T0, None, "FR"), 2: ("ann", None, None, None), 3: (None,) * 4, 5: ("ann", None, None, None), 6: ("ann", T0 + MINUTE, "c", "US")}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_quality_beats_the_most_common_segment_on_unseen_clients(spark, scale):
    rows = jobs.client_quality_model(spark, data_dir(scale)).collect()
    assert len(rows) == len({r["opening_uid"] for r in rows}) == spark.read.parquet(f"{data_dir(scale)}/openings.parquet").count()
    clients_of = lambda held_out: {r["company_uid"] for r in rows if r["held_out"] == held_out and r["company_uid"] is not None}
    assert not clients_of(True) & clients_of(False)
    judged = [(r["predicted_quality_value"], r["realised_quality_value"]) for r in rows if r["held_out"] and r["realised_quality_value"] is not None]
    realised = [want for _, want in judged]
    most_common = max(realised.count(v) for v in set(realised))
    assert sum(got == want for got, want in judged) > 1.2 * most_common


def test_acceptance_probabilities_hold_for_later_offers(spark):
    rows = [r for r in jobs.offer_acceptance_model(spark, data_dir("sf0.1")).collect() if r["held_out"]]
    error = lambda guess: sum((guess(r) - r["accepted"]) ** 2 for r in rows) / len(rows)
    share = sum(r["accepted"] for r in rows) / len(rows)
    assert error(lambda r: r["accept_probability"]) < 0.8 * error(lambda r: share)
    for low in (0.0, 0.25, 0.5, 0.75):
        near = [r for r in rows if low <= r["accept_probability"] < low + 0.25]
        assert abs(sum(r["accept_probability"] - r["accepted"] for r in near)) < 0.07 * len(near)


def test_models_score_rows_with_nothing_but_an_id(spark):
    root = data_dir("odd")
    assert jobs.client_quality_model(spark, root).where("predicted_quality_value IS NULL").isEmpty()
    settled, openings = spark.read.parquet(f"{root}/settled_offers.parquet"), spark.read.parquet(f"{root}/openings.parquet")
    bare = spark.createDataFrame([(1, None, None, None, None)], "instance_id long, job_posting_uid long, delivery_model string, offer_terms string, creation_timestamp timestamp_ntz")
    scored = predictions.offer_acceptance_model(bare, settled, openings).where("instance_id = 1").collect()
    assert [(r["held_out"], r["accepted"]) for r in scored] == [(False, None)] and 0 < scored[0]["accept_probability"] < 1
