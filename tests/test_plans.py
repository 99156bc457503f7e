"""Physical plans: filters and columns reach the Parquet scan, top-1 is group-limited, nothing runs in Python."""

from marketplane import jobs
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(jobs.device_id_events(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_id), EqualTo(event_id,2)]" in plan
    assert "ingest_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_one_per_key_is_group_limited(spark):
    plan = plan_of(jobs.client_quality_best(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_or_cartesian_product(spark):
    root = data_dir("sf0.01")
    for job in [jobs.offer_fact, jobs.job_openings, jobs.org_directory, jobs.contract_service_fees, jobs.login_sessions]:
        plan = plan_of(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_openings_and_contracts_are_scanned_once(spark):
    plan = plan_of(jobs.job_openings(spark, data_dir("sf0.01")))
    assert plan.count("openings.parquet") == plan.count("contracts.parquet") == 1


def test_ranking_reads_written_predictions(spark):
    plan = plan_of(jobs.client_quality_stage(spark, data_dir("sf0.01")))
    assert "quality_scores.parquet" not in plan and "orgs.parquet" not in plan
