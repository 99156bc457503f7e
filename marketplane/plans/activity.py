"""User activity: logins from activity stories, sessions, email and identity verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketplane.functions.columns import is_integer_text, parse_id, ts_to_second
from marketplane.operators.ranking import top_n
from marketplane.operators.reshape import latest_per_category
from marketplane.operators.sketches import approx_distinct_by
from marketplane.operators.sessions import sessionize

LOGIN_TEMPLATE = 2
FIRST_LOGIN_SESSION_TEMPLATE = 130
SESSION_GAP_MINUTES = 30

# Identity check types and the output column holding the latest pass of each.
VERIFICATION_COLUMNS = {
    "REALNESS": "realness_verification_ts",
    "LIVENESS": "liveness_verification_ts",
    "ID_BADGE": "id_badge_verification_ts",
    "PARTIAL_BADGE": "partial_badge_verification_ts",
    "IDV_NO_BADGE": "idv_no_badge_verification_ts",
}

# Registration event types that mean the email address was verified.
EMAIL_VERIFIED_EVENT_TYPES = [1, 6]


def login_stories(stories: DataFrame) -> DataFrame:
    """Successful login and first-login-session stories that carry a request id, with parsed ids."""
    template = parse_id("template_id")
    return stories.where(
        template.isin(LOGIN_TEMPLATE, FIRST_LOGIN_SESSION_TEMPLATE)
        & (F.col("success") == F.lit(True))
        & (F.col("request_id").isNotNull() | F.col("request_id1").isNotNull())
    ).select(parse_id("user_id").alias("user_id"), template.alias("template"), F.col("created_ts"))


def _login_aggregates(stories: DataFrame, key: str) -> DataFrame:
    return stories.groupBy(key).agg(
        F.min("created_ts").alias("first_login_ts"),
        F.max(F.when(F.col("template") == LOGIN_TEMPLATE, F.col("created_ts"))).alias("last_login_ts"),
        F.max(F.col("template") == FIRST_LOGIN_SESSION_TEMPLATE).alias("is_not_fls"),
    )


def _user_names(persons: DataFrame) -> DataFrame:
    return (
        persons.where(F.col("legacy_user_id").isNotNull())
        .select(F.col("legacy_user_id").alias("__uid"), F.col("legacy_id").alias("username"))
        .distinct()
    )


def login_activity(stories: DataFrame, persons: DataFrame) -> DataFrame:
    """First and last successful login per (legacy user id, username).

    Stories are reduced to one row per user id before the join to persons (map-side partial aggregation),
    so a very busy account costs one row in the join, not millions.  Several persons with the same legacy
    user id give several rows.
    """
    per_user = _login_aggregates(login_stories(stories).where(F.col("user_id").isNotNull()), "user_id")
    names = _user_names(persons)
    return per_user.join(names, per_user["user_id"] == names["__uid"], "inner").select(
        "user_id", "username", "first_login_ts", "last_login_ts", "is_not_fls"
    )


def login_dates(activity: DataFrame) -> DataFrame:
    """Roll login activity up to the case-sensitive username."""
    return (
        activity.where(F.col("first_login_ts").isNotNull())
        .groupBy("username")
        .agg(F.min("first_login_ts").alias("first_login_ts"), F.max("last_login_ts").alias("last_login_ts"))
    )


def login_dates_delta(stories: DataFrame, persons: DataFrame) -> DataFrame:
    """Login dates of only the given stories; merging deltas with earliest/latest gives the full result.

    Min and max are idempotent, so merging the same delta twice changes nothing.
    """
    return login_dates(login_activity(stories, persons))


def login_sessions(stories: DataFrame) -> DataFrame:
    """Sessions of successful stories per user id text, split by more than 30 minutes of silence."""
    rows = stories.where(
        (F.col("success") == F.lit(True)) & F.col("user_id").isNotNull() & F.col("created_ts").isNotNull()
    )
    return sessionize(rows, "user_id", "created_ts", SESSION_GAP_MINUTES)


def daily_active_users_approx(stories: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct users with a successful login per day: a sketch estimate, recounted exactly for small days."""
    rows = stories.where(
        (F.col("success") == F.lit(True))
        & (F.col("template_id") == F.lit(str(LOGIN_TEMPLATE)))
        & F.col("created_ts").isNotNull()
        & F.col("user_id").isNotNull()
    )
    days = rows.select(F.to_date("created_ts").alias("day"), "user_id")
    return approx_distinct_by(days, ["day"], F.col("user_id"), "active_users", relative_error)


def top_login_users(stories: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` user id texts with most successful stories; ties by user id in code-point order."""
    counts = (
        stories.where((F.col("success") == F.lit(True)) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_logins"))
    )
    out = top_n(counts, n, [F.col("n_logins").desc(), F.col("user_id").asc()], "rank")
    return out.select("user_id", "n_logins", F.col("rank").cast("int"))


def email_verified_times(registrations: DataFrame, registration_events: DataFrame) -> DataFrame:
    """Earliest email verification per lower-cased username.

    Events are reduced to their earliest verification per registration before the join.
    """
    first = (
        registration_events.where(F.col("event_type").isin(EMAIL_VERIFIED_EVENT_TYPES))
        .groupBy("registration_id")
        .agg(F.min("time_stamp").alias("__ts"))
    )
    joined = registrations.join(first, registrations["id"] == first["registration_id"], "inner")
    return joined.groupBy(F.lower("username").alias("username")).agg(
        F.min("__ts").cast("timestamp_ntz").alias("email_verified_ts")
    )


def verification_status(results: DataFrame) -> DataFrame:
    """Latest passed check per ``nid`` for each check type, cut to the second; NULL when never passed."""
    out = latest_per_category(
        results,
        ["nid"],
        "verification_type",
        VERIFICATION_COLUMNS,
        F.col("verification_result_ts"),
        F.col("verification_status") == F.lit("PASSED"),
    )
    return out.select("nid", *[ts_to_second(c).alias(c) for c in VERIFICATION_COLUMNS.values()])


def login_story_reasons(stories: DataFrame) -> DataFrame:
    """Add ``reason``: why the login jobs cannot use a story, or NULL when it is usable."""
    reason = (
        F.when(F.col("user_id").isNotNull() & ~is_integer_text("user_id"), F.lit("bad_user_id"))
        .when(F.col("template_id").isNotNull() & ~is_integer_text("template_id"), F.lit("bad_template_id"))
        .when(F.col("request_id").isNull() & F.col("request_id1").isNull(), F.lit("no_request"))
    )
    return stories.withColumn("reason", reason)


def split_login_stories(stories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable stories, quarantined stories with their reason)."""
    marked = login_story_reasons(stories)
    usable = marked.where(F.col("reason").isNull()).drop("reason")
    quarantined = marked.where(F.col("reason").isNotNull()).select("story_id", "user_id", "template_id", "reason")
    return usable, quarantined


def login_story_quarantine(stories: DataFrame) -> DataFrame:
    return split_login_stories(stories)[1]


def person_activity_profile(persons: DataFrame, activity: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per person: login span of its legacy user id and the devices seen for its lower-cased username."""
    logins = activity.groupBy(F.col("user_id").alias("__uid")).agg(
        F.min("first_login_ts").alias("first_login_ts"), F.max("last_login_ts").alias("last_login_ts")
    )
    devices = sightings.groupBy(F.col("username").alias("__uname")).agg(
        F.count(F.lit(1)).alias("__n"), F.max("last_seen_ts").alias("last_device_ts")
    )
    p = persons.select(
        F.col("uid").alias("person_id"), F.lower("legacy_id").alias("username"), F.col("legacy_user_id")
    )
    out = p.join(logins, p["legacy_user_id"] == logins["__uid"], "left").join(
        devices, F.col("username") == devices["__uname"], "left"
    )
    return out.select(
        "person_id",
        "username",
        "first_login_ts",
        "last_login_ts",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_devices"),
        "last_device_ts",
    )
