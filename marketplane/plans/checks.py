"""Data-quality report over the raw tables, and comparison of rebuilt tables with their legacy twins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from marketplane.operators.quality import Rule, check_table, reconcile

# Job-post statuses the raw openings table may hold.
OPENING_STATUSES = ("CANCELLED", "FILLED", "REQUESTED", "OPEN", "DRAFT", "EXPIRED")
PRED_LABEL_RANGE = (1, 7)


def table_checks(
    orgs: DataFrame,
    persons: DataFrame,
    openings: DataFrame,
    contracts: DataFrame,
    offers: DataFrame,
    ledger: DataFrame,
    device_events: DataFrame,
    memberships: DataFrame,
    quality_scores: DataFrame,
) -> DataFrame:
    """Violation counts of the raw tables' not-null, unique, accepted-value, foreign-key and range rules."""
    parts = [
        check_table(orgs, "orgs", [Rule("not_null", "uid")]),
        check_table(persons, "persons", [Rule("not_null", "uid")]),
        check_table(
            openings, "openings", [Rule("not_null", "uid"), Rule("accepted_values", "status", values=OPENING_STATUSES)]
        ),
        check_table(
            contracts,
            "contracts",
            [Rule("not_null", "id"), Rule("foreign_key", "opening_uid", parent=openings, parent_column="uid")],
        ),
        check_table(
            offers,
            "offers",
            [Rule("not_null", "instance_id"), Rule("foreign_key", "job_posting_uid", parent=openings, parent_column="uid")],
        ),
        check_table(ledger, "ledger", [Rule("unique", "entry_id")]),
        check_table(device_events, "device_events", [Rule("unique", "id")]),
        check_table(memberships, "memberships", [Rule("foreign_key", "org_uid", parent=orgs, parent_column="uid")]),
        check_table(
            quality_scores, "quality_scores", [Rule("range", "pred_label", low=PRED_LABEL_RANGE[0], high=PRED_LABEL_RANGE[1])]
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def login_dates_reconcile(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare the login dates that merges keep current with those rebuilt from all stories, user by user."""
    return reconcile(merged, rebuilt, ["username"])
