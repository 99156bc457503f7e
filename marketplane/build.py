"""Write the staging tables and the client-quality mart, or the data-quality reports, from one entry point.

Tables are built in dependency order and each is written as its own Parquet table in the build's folder
``<out_root>/<build id>/<table>``.  Downstream tables read their upstream table back from storage, so a table
is computed once and lineage stays short.  After each write a row (build id, table, row count, location) is
appended to a manifest in ``<out_root>/_manifest``; a build that was stopped goes on with the tables its manifest
does not list.  The current version of a table is the one the newest manifest row names (``read_staging``), so a new
build replaces every table for readers without deleting earlier builds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketplane import jobs
from marketplane.operators.quality import failing
from marketplane.plans.activity import login_dates

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("build_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("location", T.StringType()),
    ]
)

# Each builder gets the session, the folder of the raw tables and a reader of tables built before it.
Builder = Callable[[SparkSession, str, Callable[[str], DataFrame]], DataFrame]


def _from_raw(job: Callable[..., DataFrame], **options) -> Builder:
    return lambda spark, root, built: job(spark, root, **options)


def _staging(load_ts: dt.datetime | None = None) -> dict[str, Builder]:
    return {
        "stage_orgs_copy": _from_raw(jobs.stage_orgs_copy),
        "stage_hourly_limit_terms": _from_raw(jobs.stage_hourly_limit_terms),
        "device_id_events": _from_raw(jobs.device_id_events, load_ts=load_ts),
        "login_activity": _from_raw(jobs.login_activity),
        "login_dates": lambda spark, root, built: login_dates(built("login_activity")),
        "org_directory": _from_raw(jobs.org_directory),
        "person_directory": lambda spark, root, built: jobs.person_directory(spark, root, built("org_directory")),
        "contract_service_fees": _from_raw(jobs.contract_service_fees),
        "job_openings": _from_raw(jobs.job_openings),
        "offer_fact": _from_raw(jobs.offer_fact),
        "client_quality_stage": _from_raw(jobs.client_quality_stage),
    }


REPORTS = {
    "ledger_exact_dedup": _from_raw(jobs.ledger_exact_dedup),
    "ledger_orphan_quarantine": _from_raw(jobs.ledger_orphan_quarantine),
    "login_story_quarantine": _from_raw(jobs.login_story_quarantine),
    "ghost_post_quarantine": _from_raw(jobs.ghost_post_quarantine),
    "offer_terms_quarantine": _from_raw(jobs.offer_terms_quarantine),
    "table_checks": _from_raw(jobs.table_checks),
    "companies_copy": _from_raw(jobs.companies_copy),
    "offer_state_history": _from_raw(jobs.offer_state_history),
    "client_monthly_statements": _from_raw(jobs.client_monthly_statements),
}

STAGING_TABLES = list(_staging())


def _manifest(spark: SparkSession, out_root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out_root}/_manifest")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def _unfinished(manifest: DataFrame, tables: list[str]) -> str | None:
    """The newest build of ``tables``, if it was stopped before its last table."""
    ours = manifest.where(F.col("table_name").isin(tables))
    newest = ours.groupBy("build_id").agg(F.max("written_at").alias("at"), F.countDistinct("table_name").alias("n")).orderBy(F.desc("at")).first()
    return newest["build_id"] if newest and newest["n"] < len(tables) else None


def _build(spark: SparkSession, root: str, out_root: str, builders: dict[str, Builder], build_id: str | None) -> DataFrame:
    out_root = out_root.rstrip("/")
    names = list(builders)
    build_id = build_id or _unfinished(_manifest(spark, out_root), names) or uuid.uuid4().hex
    written = _manifest(spark, out_root).where((F.col("build_id") == build_id) & F.col("table_name").isin(names))
    locations = {r["table_name"]: r["location"] for r in written.select("table_name", "location").collect()}

    def built(name: str) -> DataFrame:
        return spark.read.parquet(locations[name])

    for name, builder in builders.items():
        if name in locations:
            continue
        path = f"{out_root}/{build_id}/{name}-{uuid.uuid4().hex[:12]}"
        builder(spark, root, built).write.parquet(path)
        locations[name] = path
        row = (build_id, name, built(name).count(), dt.datetime.now(dt.UTC).replace(tzinfo=None), path)
        spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_root}/_manifest")

    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("table_name"))
    m = _manifest(spark, out_root).where((F.col("build_id") == build_id) & F.col("table_name").isin(names))
    return m.orderBy(order).select("table_name", "n_rows")


def build_staging(
    spark: SparkSession,
    root: str,
    out_root: str,
    build_id: str | None = None,
    load_ts: dt.datetime | None = None,
) -> DataFrame:
    """Write every staging table under ``out_root`` and return (table_name, n_rows) per table.

    If the last build there was stopped, or ``build_id`` names one that was, the tables it already wrote are kept and
    the rest are written.  Otherwise every table is written anew.  One build at a time may write to ``out_root``.
    """
    return _build(spark, root, out_root, _staging(load_ts), build_id)


def build_reports(spark: SparkSession, root: str, out_root: str, build_id: str | None = None) -> DataFrame:
    """Write the de-duplicated ledger, the quarantined rows, the table checks, the companies, and offer and client histories, like ``build_staging``."""
    return _build(spark, root, out_root, REPORTS, build_id)


def failed_checks(spark: SparkSession, out_root: str) -> DataFrame:
    """The rules that the tables broke at the last ``build_reports``."""
    return failing(read_staging(spark, out_root, "table_checks"))


def read_staging(spark: SparkSession, out_root: str, table_name: str) -> DataFrame:
    """The current version of a staging table: the one named by the newest manifest row for it."""
    m = _manifest(spark, out_root.rstrip("/")).where(F.col("table_name") == table_name)
    newest = m.orderBy(F.col("written_at").desc()).select("location").first()
    if newest is None:
        raise ValueError(f"{table_name} has not been built under {out_root}")
    return spark.read.parquet(newest["location"])
