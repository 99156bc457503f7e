"""Linked accounts, country switches, offer periods, statements and cohorts on fixed rows made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from marketplane import jobs
from marketplane.operators.neighbours import with_neighbour
from marketplane.operators.sketches import approx_distinct_by
from marketplane.plans import client_quality, clients, offer_states, risk
from pyspark.sql import functions as F
from tests.compare import data_dir, duck

T0 = dt.datetime(2025, 1, 31, 18)
HOUR = dt.timedelta(hours=1)
PERSONS = "uid long, legacy_id string, email string, legacy_user_id long"
LOGINS = "user_id string, success boolean, client_ip string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_accounts_are_linked_through_any_chain(spark):
    persons = [(1, "Ann", " A@x ", 10), (2, "ann", None, 20), (3, "bo", "c@x", 30), (4, "cy", "a@X", 40), (5, "", "", None), (6, "", "", None),
               (7, None, None, 70), (8, "di", "d@x", 30), (9, "ann ", None, 90)]
    logins = [("20", True, "1.1.1.1"), ("+30", True, "1.1.1.1"), ("20", True, "1.1.1.1"), ("70", False, "1.1.1.1"), (" 90", True, "1.1.1.1"),
              ("x", True, "1.1.1.1"), ("70", True, ""), ("90", True, None)]
    got = rows(risk.linked_accounts(spark.createDataFrame(persons, PERSONS), spark.createDataFrame(logins, LOGINS)))
    ring = {1, 2, 3, 4, 8}
    assert got == [(p[0], 1 if p[0] in ring else p[0], 5 if p[0] in ring else 1) for p in persons]


def test_accounts_without_logins_or_persons(spark):
    none = spark.createDataFrame([], LOGINS)
    assert rows(risk.linked_accounts(spark.createDataFrame([(1, "a", "b", 2)], PERSONS), none)) == [(1, 1, 1)]
    assert rows(risk.linked_accounts(spark.createDataFrame([], PERSONS), none)) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linked_accounts_match_a_search_over_the_tables(spark, scale):
    con = duck(data_dir(scale))
    traits = con.execute(
        "SELECT DISTINCT * FROM (SELECT uid, 'n' || lower(legacy_id) FROM persons WHERE legacy_id <> '' UNION ALL "
        "SELECT uid, 'e' || lower(trim(email)) FROM persons WHERE trim(email) <> '' UNION ALL "
        "SELECT uid, 'a' || client_ip FROM persons JOIN login_events ON success AND client_ip <> '' "
        "AND CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN try_cast(user_id AS BIGINT) END = legacy_user_id)").fetchall()
    people, of = defaultdict(list), defaultdict(list)
    for uid, trait in traits:
        people[trait].append(uid)
        of[uid].append(trait)
    group = {}
    for (uid,) in con.execute("SELECT DISTINCT uid FROM persons ORDER BY uid").fetchall():
        found = [] if uid in group else [uid]
        while found:
            if (one := found.pop()) not in group:
                group[one] = uid
                found += [p for t in of[one] for p in people.pop(t, [])]
    sizes = Counter(group.values())
    got = [tuple(r) for r in jobs.linked_accounts(spark, data_dir(scale)).collect()]
    assert {r[0]: r[1:] for r in got} == {uid: (g, sizes[g]) for uid, g in group.items()}


def test_country_switches_over_midnight_and_at_the_limit(spark):
    seen = [("Bo", T0, "DE"), ("bo", T0 + 12 * HOUR, "FR"), ("bo", T0 + 12 * HOUR, "FR"), ("bo", T0 + 25 * HOUR, "DE"),
            ("cy", T0, "DE"), ("cy", T0, "FR"), ("cy", T0 + HOUR, "FR"), (None, T0, "DE"), ("cy", T0 + HOUR / 2, None), ("di", T0, "DE")]
    devices = spark.createDataFrame(seen, "username string, ts timestamp_ntz, realipaddress_loc_countrycode string")
    assert rows(risk.country_switch_alerts(devices)) == [("bo", T0 + 12 * HOUR, "FR", T0, "DE"), ("cy", T0, "FR", T0, "DE")]


def test_neighbours_across_months(spark):
    times = [T0 + d * dt.timedelta(days=1) for d in (0, 1, 1.5, 90, 200)]
    df = spark.createDataFrame([("a", t, i) for i, t in enumerate(times)] + [("b", T0, 9)], "k string, ts timestamp_ntz, i int")
    before = {r.i: r.n and r.n.i for r in with_neighbour(df, ["k"], ["ts", "i"], "n").collect()}
    after = {r.i: r.n and r.n.i for r in with_neighbour(df, ["k"], ["ts", "i"], "n", after=True).collect()}
    assert before == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 9: None}
    assert after == {0: 1, 1: 2, 2: 3, 3: 4, 4: None, 9: None}


def test_offer_periods_and_backlog(spark):
    day = dt.timedelta(days=1)
    events = [(1, "ACTIVE", T0), (1, "ACTIVE", T0), (1, "ACTIVE", T0 + HOUR), (1, "ACCEPTED", T0 + 2 * day), (1, "ACTIVE", T0 + 2 * day),
              (1, "DECLINED", T0 + 40 * day), (2, "active", T0 + day), (2, None, T0 + 2 * day), (2, "x", None)]
    history = offer_states.offer_state_history(spark.createDataFrame(events, "offer_instance_id long, state string, event_ts timestamp_ntz"))
    assert rows(history) == [(1, "ACTIVE", T0, T0 + 40 * day, False), (1, "DECLINED", T0 + 40 * day, None, True), (2, "active", T0 + day, None, True)]
    first = T0.date()
    want = [(first + k * day, "ACTIVE", 1) for k in range(40)] + [(first + 40 * day, "DECLINED", 1)] + [(first + k * day, "active", 1) for k in range(1, 41)]
    assert rows(offer_states.offer_backlog_daily(history)) == sorted(want, key=repr)


def test_statements_add_up_to_the_ledger(spark):
    jan, feb = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 1)
    entries = [(1, " 7 ", "Payment", None, Decimal(10), jan), (1, " 7 ", "Payment", None, Decimal(10), jan), (2, "8", "Refund", None, Decimal(-3), feb),
               (3, "7", "APAdjustment", "Service Fee", Decimal(1), None), (4, "N/A", "payment", None, Decimal(5), jan), (5, None, "Payment", None, Decimal(2), jan)]
    ledger = spark.createDataFrame(entries, "entry_id long, related_assignment string, type string, accounting_subtype string, amount decimal(38,2), date_created timestamp_ntz")
    contracts = spark.createDataFrame([(1, [7, 8], 100), (2, [7], 200)], "id long, terms_ids array<long>, opening_uid long")
    openings = spark.createDataFrame([(100, 5), (200, 6)], "uid long, company_uid long")
    got = rows(clients.client_monthly_statements(ledger, contracts, openings))
    assert got == sorted([(5, jan.date().replace(day=1), 1, 10, 0, 0, 10, 10), (5, feb.date(), 1, 0, -3, 0, -3, 7), (5, None, 1, 0, 0, 1, 1, 8),
                          (None, jan.date().replace(day=1), 2, 2, 0, 0, 7, 7)], key=lambda r: repr(tuple(Decimal(f"{v}.00") if i > 2 else v for i, v in enumerate(r))))


def test_cohorts(spark):
    at = lambda y, m: dt.datetime(y, m, 9)
    posts = [(1, at(2024, 11)), (1, at(2025, 1)), (1, at(2025, 1)), (2, at(2024, 11)), (3, at(2025, 1)), (None, at(2020, 1))]
    got = rows(clients.client_retention_cohorts(spark.createDataFrame(posts, "company_uid long, created_ts timestamp_ntz")))
    assert got == [(dt.date(2024, 11, 1), 0, 2, 2, 1.0), (dt.date(2024, 11, 1), 2, 1, 2, 0.5), (dt.date(2025, 1, 1), 0, 1, 1, 1.0)]


def test_spend_on_a_bound_belongs_to_the_higher_segment(spark):
    scores = spark.createDataFrame([("label_model", str(p), "70", 1, None, None) for p in (1, 1, 2, 3, 4)],
                                   "source string, opening string, employer string, pred_label int, opening_uid string, dollar_amount decimal(38,2)")
    openings = spark.createDataFrame([(p, 9, T0, True) for p in (1, 2, 3, 4)], "uid long, company_uid long, created_ts timestamp_ntz, is_premium boolean")
    orgs = spark.createDataFrame([(9, 70, 1, 1)], "uid long, legacy_ref long, type int, legacy_type int")
    spend = spark.createDataFrame([(1, Decimal(2000)), (2, Decimal(0)), (3, None), (4, Decimal(-1))], "opening_uid long, spend_12m decimal(38,2)")
    got = client_quality.client_quality_backtest(scores, openings, orgs, client_quality.quality_segments(spark), spend)
    assert rows(got) == [("match.fjp_ltv", 1, 1, 1, 1 / 3), ("match.fjp_ltv", 1, 2, 2, 2 / 3)]


TEXTS = {
    '{"a":1}': None, ' {"a":{"b":[1]}} ': None, '{"a":1,"a":2}': None, '{"a":1} xyz': "malformed", '{"a":1}{"b":2}': "malformed", '{"a":1},0]': "malformed",
    '1},"b":{"c":1': "malformed", '{"a":1},"b":{"c":1}': "malformed", "{": "malformed", "nope": "malformed", "": "blank", " \n": "blank", '[{"a":1,"a":2}]': "not_object",
    "null": "not_object", "12": "not_object", '"x"': "not_object", "1,2": "malformed", "": "blank",
}


def test_sketches_count_empty_text(spark):
    df = spark.createDataFrame([("x", ""), ("x", "a"), ("x", "b"), ("x", None), ("y", None)], "k string, v string")
    assert rows(approx_distinct_by(df, ["k"], F.col("v"), "n")) == [("x", 3), ("y", 0)]
