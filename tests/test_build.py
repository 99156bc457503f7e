"""The staging build writes every table once, resumes by build id and never changes earlier builds."""

import pytest

from marketplane import build, jobs
from marketplane.build import REPORTS, STAGING_TABLES, build_reports, build_staging, failed_checks, read_staging
from tests.compare import data_dir


def test_build_counts_resume_and_current_version(spark, scratch):
    root = data_dir("sf0.001")
    first = {r["table_name"]: r["n_rows"] for r in build_staging(spark, root, scratch, build_id="b1").collect()}
    assert list(first) == STAGING_TABLES
    for name in ["login_dates", "org_directory", "offer_fact", "client_quality_stage"]:
        assert first[name] == getattr(jobs, name)(spark, root).count()
    again = {r["table_name"]: r["n_rows"] for r in build_staging(spark, root, scratch, build_id="b1").collect()}
    assert again == first
    second = {r["table_name"]: r["n_rows"] for r in build_staging(spark, root, scratch).collect()}
    assert second == first
    assert read_staging(spark, scratch, "person_directory").count() == first["person_directory"]


def test_reports_are_written_and_a_stopped_build_goes_on(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")

    def stop(*args):
        raise OSError("made-up stop half way")

    with monkeypatch.context() as patch:
        patch.setitem(build.REPORTS, "ghost_post_quarantine", stop)
        with pytest.raises(OSError):
            build_reports(spark, root, scratch)
    kept = spark.read.parquet(f"{scratch}/_manifest").select("build_id", "location").collect()
    assert len(kept) == list(REPORTS).index("ghost_post_quarantine")
    counts = {r["table_name"]: r["n_rows"] for r in build_reports(spark, root, scratch).collect()}
    assert list(counts) == list(REPORTS)
    manifest = spark.read.parquet(f"{scratch}/_manifest").collect()
    assert {r["build_id"] for r in manifest} == {kept[0]["build_id"]} and len(manifest) == len(REPORTS)
    assert counts["ledger_exact_dedup"] == jobs.ledger_exact_dedup(spark, root).count()
    assert failed_checks(spark, scratch).where("violations = 0").count() == 0
