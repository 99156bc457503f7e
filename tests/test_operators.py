"""Operators on small hand-built rows, each compared with a brute-force version."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketplane.operators.chains import resolve_roots
from marketplane.operators.joins import band_join, exists_flag, left_join_skipping_nulls
from marketplane.operators.ranking import best_per_key, rank_within, top_n
from marketplane.operators.sessions import sessionize


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, ts in rows:
        by_key.setdefault(k, []).append(ts)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_midnight(spark):
    base = dt.datetime(2025, 3, 1, 23, 0, 0)
    rows = [
        ("a", base),
        ("a", base + dt.timedelta(minutes=30)),  # exactly 30 minutes continues
        ("a", base + dt.timedelta(minutes=59)),  # crosses midnight inside one session
        ("a", base + dt.timedelta(minutes=59)),  # repeated time counts twice
        ("a", base + dt.timedelta(minutes=89, seconds=1)),  # just over 30 minutes: new session
        ("b", base),
        (" a", base),  # spaces make another user
    ]
    rng = random.Random(7)
    t = base
    for _ in range(300):  # one busy user over several days
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 600]))
        rows.append(("busy", t))
    df = spark.createDataFrame(rows, "user_id string, created_ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "created_ts", 30).collect())
    assert got == brute_sessions(rows, dt.timedelta(minutes=30))


def brute_roots(parent):
    out = {}
    for start in parent:
        seen, cur, depth = set(), start, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[start] = (cur, depth)
                break
            if cur in seen:
                out[start] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def test_chain_roots_with_cycles_and_dangling_parents(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 7, 9: 7, 10: 10, 11: 9}
    rng = random.Random(3)
    for n in range(100, 160):  # a long chain and some branches
        parent[n] = n - 1 if n > 100 else 4
    for n in range(200, 230):
        parent[n] = rng.choice(list(range(100, 160)))
    df = spark.createDataFrame(list(parent.items()), "uid long, parent_uid long")
    got = {r["node"]: (r["root"], r["depth"]) for r in resolve_roots(df, "uid", "parent_uid").collect()}
    assert got == brute_roots(parent)


def test_band_join_inclusive_bounds_and_bucketed_path_agree(spark):
    bands = spark.createDataFrame([(1, 0.0, 10.0), (2, 10.0, 20.0), (3, 50.0, 1000.0)], "v int, lo double, hi double")
    vals = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, 30.0), (4, None), (5, 1000.0)], "id int, x double")
    small = sorted(tuple(r) for r in band_join(vals, F.broadcast(bands), "x", "lo", "hi").select("id", "v").collect())
    assert small == [(1, 1), (1, 2), (2, 1), (5, 3)]
    bucketed = band_join(vals, bands, "x", "lo", "hi", bucket_width=7.0).select("id", "v")
    assert sorted(tuple(r) for r in bucketed.collect()) == small


def test_best_per_key_groups_nulls_and_breaks_ties_by_order(spark):
    df = spark.createDataFrame(
        [(None, 1, "x"), (None, 3, "y"), ("k", 2, "z"), ("k", 2, "a"), ("k", None, "b")],
        "k string, n int, s string",
    )
    got = sorted(
        (tuple(r) for r in best_per_key(df, ["k"], [F.col("n").desc_nulls_last(), F.col("s").asc()]).collect()),
        key=str,
    )
    assert got == sorted([(None, 3, "y"), ("k", 2, "a")], key=str)


def test_top_n_ranks_without_gaps(spark):
    df = spark.createDataFrame([(f"u{i}", i % 3) for i in range(10)], "u string, n int")
    got = top_n(df, 4, [F.col("n").desc(), F.col("u").asc()]).collect()
    assert [(r["u"], r["rank"]) for r in got] == [("u2", 1), ("u5", 2), ("u8", 3), ("u1", 4)]


def test_exists_flag_and_null_skipping_join_keep_every_row(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, None)], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("a", 11), ("c", 30)], "rk string, val int")
    flagged = exists_flag(left, right, "k", "rk", "hit")
    assert sorted((r["id"], r["hit"]) for r in flagged.collect()) == [(1, True), (2, False), (3, True), (4, False)]
    joined = left_join_skipping_nulls(left, right, F.col("k"), "rk")
    got = sorted((r["id"], r["val"]) for r in joined.collect())
    assert got == sorted([(1, 10), (1, 11), (2, None), (3, 30), (4, None)], key=lambda x: (x[0], x[1] or 0))


def test_check_table_counts(spark):
    from marketplane.operators.quality import Rule, check_table, reconcile

    df = spark.createDataFrame([(1, "A", 5), (1, "B", 9), (None, "Z", None), (2, None, 0)], "id long, s string, n int")
    parent = spark.createDataFrame([(5,), (0,)], "k int")
    rules = [
        Rule("not_null", "id"),
        Rule("unique", "id"),
        Rule("accepted_values", "s", values=("A", "B")),
        Rule("range", "n", low=1, high=7),
        Rule("foreign_key", "n", parent=parent, parent_column="k"),
    ]
    got = {(r["rule"], r["column_name"]): r["violations"] for r in check_table(df, "t", rules).collect()}
    assert got == {
        ("not_null", "id"): 1,
        ("unique", "id"): 2,
        ("accepted_values", "s"): 1,
        ("range", "n"): 2,
        ("foreign_key", "n"): 1,
    }
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1)], "k int, x string, y int")
    new = spark.createDataFrame([(1, "a", None), (2, "B", 1), (4, "d", 1)], "k int, x string, y int")
    status = {r["k"]: (r["status"], list(r["changed_columns"])) for r in reconcile(old, new, ["k"]).collect()}
    assert status == {1: ("same", []), 2: ("changed", ["x"]), 3: ("only_old", []), 4: ("only_new", [])}
    same = reconcile(old, old, ["k"]).where(F.col("status") != "same")
    assert same.count() == 0


def test_ranks_of_a_split_group_equal_one_plain_sort(spark):
    rows = [(k, lead, n) for k in ("a", "b", None) for lead in (None, 1, 2) for n in range(4)]
    df = spark.createDataFrame(rows, "k string, lead int, n int")
    got = rank_within(df, ["k"], {"lead": F.desc_nulls_first("lead")}, [F.desc("n")]).collect()
    for key in ("a", "b", None):
        ranked = [(r.lead, r.n) for r in sorted((r for r in got if r.k == key), key=lambda r: r.row_rank)]
        assert ranked == [(lead, n) for lead in (None, 2, 1) for n in (3, 2, 1, 0)]
