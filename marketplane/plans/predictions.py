"""Models that learn from settled outcomes: how good a client a post brings, and whether an offer is accepted.

Both use only what was known when the post or offer was made.  Attributes that change later (status, contract, latest ad
price) are no features.  Words are hashed into a fixed number of features, so an unexpected value needs no new training.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.functions.columns import to_money
from marketplane.functions.json import lenient_json, offer_terms_columns
from marketplane.operators.joins import left_join_skipping_nulls
from marketplane.session import staged

N_FEATURES = 1 << 12
REGULARISATION = 0.002
SPEND_REGULARISATION = 0.1

POST_WORDS = ["type", "contractor_tier", "engagement_type", "site_source", "english_proficiency", "onsite_type", "is_premium", "is_hidden", "direct_hire"]


def _word(c: str) -> Column:
    """A value in upper case; missing ones are a value of their own."""
    return F.coalesce(F.upper(F.trim(F.col(c).cast("string"))), F.lit("-"))


def _size(c: Column | str) -> Column:
    """The logarithm of an amount; 0 for missing and negative ones."""
    return F.log1p(F.greatest(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)), F.lit(0)).cast("double"))


def _post_features(openings: DataFrame) -> DataFrame:
    amount = lambda c: _size(to_money(F.nullif(F.col(c), F.lit(""))))
    return openings.select(
        F.col("uid").alias("post"), *[_word(c).alias(f"post_{c}") for c in POST_WORDS],
        amount("amount").alias("post_amount"), amount("max_amount").alias("post_max_amount"))


def _hashed(rows: DataFrame, known: list[str]) -> DataFrame:
    """``known`` and a vector of all other columns."""
    return FeatureHasher(inputCols=[c for c in rows.columns if c not in known], outputCol="features", numFeatures=N_FEATURES).transform(rows).select(*known, "features")


def client_quality_model(openings: DataFrame, orgs: DataFrame, history: DataFrame, spend: DataFrame, segments: DataFrame) -> DataFrame:
    """The quality segment that every post's client is predicted to reach by spending in the year after the post.

    Segments are ordered, so one line through the logarithm of the spend places a client in all of them; it needs far fewer
    examples than a separate line for each segment.
    Learns from posts whose year has passed, except those of every fifth client: these are ``held_out``, so that predictions
    are judged on clients the model has never seen.  ``history`` is what each client had done before its post.  The realised
    segment is the highest whose lower bound the spend reaches; it is NULL where the spend isn't known.
    """
    bounds = segments.agg(F.sort_array(F.collect_list(F.struct("min_value", "quality_value"))).alias("bounds"))
    reached = lambda amount: F.try_element_at(F.filter("bounds", lambda b: b["min_value"] <= amount), F.lit(-1))["quality_value"]
    outcomes = spend.where("spend_12m >= 0").select(F.col("opening_uid").alias("outcome_of"), "spend_12m")
    past = history.select(
        F.col("opening_uid").alias("post"), "company_uid", F.log1p(F.col("n_prior_posts").cast("double")).alias("prior_posts"),
        F.log1p(F.col("n_prior_contracts").cast("double")).alias("prior_contracts"), _size("prior_payments").alias("prior_payments"))
    clients = orgs.select(F.col("uid").alias("client"), *[_word(c).alias(f"client_{c}") for c in ("country", "type", "legacy_type")])
    rows = _post_features(openings).join(past, "post").join(outcomes, F.col("post") == F.col("outcome_of"), "left").drop("outcome_of")
    rows = left_join_skipping_nulls(rows, clients, F.col("company_uid"), "client").drop("client")
    rows = rows.fillna("-", [c for c in clients.columns if c != "client"])
    rows = rows.withColumn("held_out", F.pmod(F.xxhash64(F.coalesce("company_uid", "post")), F.lit(5)) == 0)
    known = ["post", "company_uid", "held_out", "spend_12m"]
    rows = staged(_hashed(rows, known), "client-features")
    learned = rows.where("NOT held_out AND spend_12m IS NOT NULL").withColumn("label", F.log1p(F.col("spend_12m").cast("double")))
    model = LinearRegression(regParam=SPEND_REGULARISATION, solver="l-bfgs").fit(learned)
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(rows).join(F.broadcast(bounds)).select(
        F.col("post").alias("opening_uid"), "company_uid", "held_out", predicted.alias("predicted_spend"),
        reached(predicted).alias("predicted_quality_value"), reached(F.col("spend_12m")).alias("realised_quality_value"))


def offer_acceptance_model(offers: DataFrame, settled: DataFrame, openings: DataFrame) -> DataFrame:
    """The probability that each offer is accepted, from its terms, delivery model and post.

    Time splits the settled offers: the first three fifths train the model, the next fifth calibrates its probabilities, and
    the last fifth is ``held_out``.  ``accepted`` is the outcome of settled offers, and NULL for all others.
    """
    columns = ["instance_id", "job_posting_uid", "delivery_model", "offer_terms", "creation_timestamp"]
    both = settled.select(*columns, (F.upper("state") == "ACCEPTED").alias("accepted")).unionByName(
        offers.select(*columns, F.lit(None).cast("boolean").alias("accepted")))
    parsed = both.withColumn("terms", lenient_json("offer_terms"))
    terms = offer_terms_columns(F.col("terms"))
    job_type = F.coalesce(terms.pop("job_type_name"), F.lit("-"))
    rows = parsed.select(
        "instance_id", "creation_timestamp", "accepted", "job_posting_uid", job_type.alias("terms_type"), _word("delivery_model").alias("delivery_model"),
        *[_size(c).alias(name) for name, c in terms.items()])
    posts = _post_features(openings)
    rows = left_join_skipping_nulls(rows, posts, F.col("job_posting_uid"), "post").drop("post", "job_posting_uid")
    rows = rows.fillna("-", [f"post_{c}" for c in POST_WORDS]).fillna(0.0, ["post_amount", "post_max_amount"])
    rows = staged(_hashed(rows, ["instance_id", "creation_timestamp", "accepted"]), "offer-features")

    outcomes = rows.where("accepted IS NOT NULL").withColumn("label", F.col("accepted").cast("double"))
    trained, calibrated = outcomes.agg(F.percentile_approx("creation_timestamp", [0.6, 0.8])).first()[0]
    at = F.col("creation_timestamp")
    model = LogisticRegression(regParam=REGULARISATION, maxIter=60).fit(outcomes.where(at <= F.lit(trained)))
    odds = array_to_vector(F.array(vector_to_array("rawPrediction")[1]))

    def scored(part: DataFrame) -> DataFrame:
        return model.transform(part).withColumn("odds", odds).drop("features", "rawPrediction", "probability", "prediction")

    # A straight line through the log odds, fitted on later offers, takes back over-confidence and drift.
    line = LogisticRegression(featuresCol="odds").fit(scored(outcomes.where((at > F.lit(trained)) & (at <= F.lit(calibrated)))))
    return line.transform(scored(rows)).select(
        "instance_id", F.coalesce(F.col("accepted").isNotNull() & (at > F.lit(calibrated)), F.lit(False)).alias("held_out"), "accepted",
        vector_to_array("probability")[1].alias("accept_probability"))
