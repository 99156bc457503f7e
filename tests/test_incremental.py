"""Merges, appends and streams: reruns change nothing and run order does not matter."""

import datetime as dt

from pyspark.sql import functions as F

from marketplane.plans.checks import login_dates_reconcile
from marketplane.streaming import incremental as inc
from marketplane.streaming import streams

T0 = dt.datetime(2025, 5, 1, 12)
DEVICE_SCHEMA = "id long, username string, device_browser_type string, device_os string, device_type string, ts timestamp_ntz, realipaddress_loc_country string, realipaddress_loc_countrycode string, realipaddress_loc_city string, realipaddress_loc_region string, event_id int, ingest_ts timestamp_ntz"


def hours(n):
    return dt.timedelta(hours=n)


def test_device_merge_keeps_the_latest_event_in_any_order_of_runs(spark, scratch):
    event = lambda i, ts, os="b", country="A", name="Ann": (i, name, "x", os, "t", ts, None, country, None, None, 1, T0)
    older = spark.createDataFrame([event(9, T0), event(1, T0, name=None)], DEVICE_SCHEMA)
    newer = spark.createDataFrame([event(1, T0 + hours(1), "a", "Z"), event(1, T0 + hours(1), "b", "B"), event(2, None, name="bo")], DEVICE_SCHEMA)
    for name, runs in {"one": [older, newer], "two": [newer, older, newer]}.items():
        assert inc.read_latest_devices(spark, f"{scratch}/{name}").isEmpty()
        for run in runs:
            inc.merge_device_events(run, f"{scratch}/{name}")
        got = {r["username"]: (r["id"], r["device_os"], r["realipaddress_loc_countrycode"]) for r in inc.read_latest_devices(spark, f"{scratch}/{name}").collect()}
        assert got == {"ann": (1, "b", "B"), "bo": (2, "b", "A")}


def test_only_ids_not_loaded_remain(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    left = lambda rows, loaded: sorted((r["id"] for r in inc.without_loaded(rows, loaded, "id").collect()), key=str)
    assert left(ids(3, 5, 7, None), ids(1, 5, 9, None)) == [3, 7, None]
    assert left(ids(None), ids(1)) == [None]
    assert left(ids(), ids(1)) == []


def test_reconciling_login_dates_finds_a_changed_value(spark):
    t0 = dt.datetime(2025, 1, 1)
    merged = spark.createDataFrame([("ann", t0, t0), ("bo", t0, t0)], inc.LOGIN_DATES_SCHEMA)
    rebuilt = spark.createDataFrame([("ann", t0, t0), ("bo", t0, t0 + dt.timedelta(days=1))], inc.LOGIN_DATES_SCHEMA)
    got = {r["username"]: (r["status"], r["changed_columns"]) for r in login_dates_reconcile(merged, rebuilt).collect()}
    assert got == {"ann": ("same", []), "bo": ("changed", ["last_login_ts"])}


def test_device_load_appends_each_id_once(spark, scratch):
    t0, cols = T0, DEVICE_SCHEMA
    row = lambda i, ingest, ev=2, ts=t0: (i, "Ann", "b", "os", "t", ts, "c", "CC", "city", "r", ev, ingest)
    first = spark.createDataFrame([row(1, t0), row(1, t0 + dt.timedelta(hours=1)), row(2, t0), row(3, t0, ev=1)], cols)
    later = spark.createDataFrame([row(1, t0 + dt.timedelta(hours=20)), row(4, t0, ts=t0 - dt.timedelta(days=40))], cols)
    target = f"{scratch}/device_id_events"
    assert inc.load_new_device_events(first, target, t0) == 2
    assert inc.load_new_device_events(later, target, t0) == 1
    assert inc.load_new_device_events(later, target, t0) == 0
    got = inc.read_device_staging(spark, target)
    assert sorted(r["id"] for r in got.collect()) == [1, 2, 4]
    assert got.where(F.col("username") != "ann").count() == 0


def _stories(spark, *ids):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, str(i), "request", None, "2", True, at + dt.timedelta(days=i)) for i in ids]
    return spark.createDataFrame(rows, "story_id long, user_id string, request_id string, request_id1 string, template_id string, success boolean, created_ts timestamp_ntz")


def _persons(spark):
    return spark.createDataFrame([(i, f"user{i}") for i in range(1, 5)], "legacy_user_id long, legacy_id string")


def test_stories_of_a_failed_run_are_merged_later(spark, scratch, monkeypatch):
    table = f"{scratch}/dates"
    inc.merge_login_stories(_stories(spark, 3), _persons(spark), table)

    def fail(*args, **kwargs):
        raise OSError("made-up failure while the dates are computed")

    with monkeypatch.context() as patch:
        patch.setattr(inc, "login_dates_delta", fail)
        try:
            inc.merge_login_stories(_stories(spark, 1, 2), _persons(spark), table)
        except OSError:
            pass
    inc.merge_login_stories(_stories(spark, 1), _persons(spark), table)
    inc.merge_login_stories(_stories(spark, 1, 2), _persons(spark), table)
    assert sorted(r.username for r in inc.read_login_dates(spark, table).collect()) == ["user1", "user2", "user3"]
    assert sorted(r.story_id for r in spark.read.parquet(f"{table}/_merged_stories").collect()) == [1, 2, 3]


def test_stream_with_a_new_checkpoint_keeps_new_rows(spark, scratch):
    for i in (1, 2):
        _stories(spark, i).write.parquet(f"{scratch}/in{i}")
        streams.login_dates_stream(spark, f"{scratch}/in{i}", _persons(spark), f"{scratch}/dates", f"{scratch}/checkpoint{i}")
    assert sorted(r.username for r in inc.read_login_dates(spark, f"{scratch}/dates").collect()) == ["user1", "user2"]


def _sighting(i, ts, arrived, country="DE"):
    return i, "ann", None, None, None, ts, None, country, None, None, 1, arrived


def test_hourly_counts_survive_a_replay_and_windows_become_final(spark, scratch, monkeypatch):
    landing, target, checkpoint = f"{scratch}/in", f"{scratch}/hours", f"{scratch}/checkpoint"
    run = lambda: streams.device_hourly_country_stream(spark, landing, target, checkpoint)
    counts = lambda rows: {(r["window_start"], r["countrycode"]): r["n_events"] for r in rows.collect()}
    first = [_sighting(1, T0, T0), _sighting(1, T0, T0 + hours(1)), _sighting(2, T0, T0 + hours(2), None), _sighting(3, T0, T0 + hours(26))]
    spark.createDataFrame(first, DEVICE_SCHEMA).coalesce(1).write.parquet(landing)

    record = streams._append_tagged

    def stop_before_the_ids(rows, path, batch):
        if path.endswith("first_arrivals"):
            raise OSError("made-up failure between the two writes")
        record(rows, path, batch)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "_append_tagged", stop_before_the_ids)
        try:
            run()
            raise AssertionError("the stream should have stopped")
        except Exception as exc:
            assert "made-up failure" in str(exc)
    run()
    # Sighting 3 came more than 24 hours after its hour; its arrival also closes that hour.
    assert counts(streams.read_hourly_counts(spark, target)) == {(T0, "DE"): 1, (T0, None): 1}
    assert counts(streams.read_final_windows(spark, target)) == {(T0, "DE"): 1, (T0, None): 1}

    later = [_sighting(1, T0, T0 + hours(27)), _sighting(4, T0 + hours(26), T0 + hours(27))]
    spark.createDataFrame(later, DEVICE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run()
    assert counts(streams.read_hourly_counts(spark, target)) == {(T0, "DE"): 1, (T0, None): 1, (T0 + hours(26), "DE"): 1}
    assert (T0 + hours(26), "DE") not in counts(streams.read_final_windows(spark, target))
