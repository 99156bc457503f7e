"""Client-quality mart: predictions from two models joined to posts, clients and quality segments.

The label model predicts a segment number directly; the value model predicts a dollar value that is placed
into every segment band containing it.  Both branches are kept whole (repeats included) and ranked per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketplane.functions.columns import parse_id
from marketplane.operators.joins import band_join
from marketplane.operators.ranking import best_per_key, rank_within
from marketplane.session import staged

# Quality segments for the client dimension: (value, name, lower bound, upper bound), bounds inclusive.
QUALITY_SEGMENTS = [
    (1, "Low", 0, 2000),
    (2, "Developing", 2000, 10000),
    (3, "Solid", 10000, 50000),
    (4, "Strong", 50000, 250000),
    (5, "Top", 250000, 100000000),
]

# Source tags written into src_table_name for each prediction model.
LABEL_MODEL_TAG = "match.fjp_ltv"
VALUE_MODEL_TAG = "cltvv2.openings"

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("quality_value", T.IntegerType()),
        T.StructField("quality_segment_name", T.StringType()),
        T.StructField("min_value", T.DecimalType(38, 2)),
        T.StructField("max_value", T.DecimalType(38, 2)),
    ]
)

def quality_segments(spark: SparkSession) -> DataFrame:
    """The segment bands as a small local relation (five rows, so always safe to broadcast)."""
    from decimal import Decimal

    rows = [(v, n, Decimal(lo), Decimal(hi)) for v, n, lo, hi in QUALITY_SEGMENTS]
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def _clients(orgs: DataFrame) -> DataFrame:
    return orgs.where((F.col("type") == 1) & (F.col("legacy_type") == 1)).select(
        F.col("uid").alias("client_key"), F.col("legacy_ref").alias("client_id")
    )


def _posts(openings: DataFrame) -> DataFrame:
    return openings.select(
        F.col("uid").alias("post_key"),
        F.col("company_uid").alias("post_company_uid"),
        F.to_date("created_ts").alias("post_date"),
        F.col("is_premium").alias("is_fjp"),
    )


def _predictions(scores: DataFrame, openings: DataFrame, orgs: DataFrame, segments: DataFrame) -> DataFrame:
    """All predictions of both models that match a post, a client and a segment."""
    clients = _clients(orgs)
    posts = _posts(openings)
    seg = F.broadcast(segments)

    label = scores.where(F.col("source") == "label_model").select(
        parse_id("opening").alias("post_id"),
        parse_id("employer").alias("employer_ref"),
        F.col("pred_label"),
    )
    label = (
        label.join(posts, label["post_id"] == posts["post_key"])
        .join(clients, F.col("employer_ref") == clients["client_id"])
        .join(seg, F.col("pred_label") == seg["quality_value"])
        .select(
            "client_id",
            F.col("client_key").alias("agora_company_id"),
            "post_id",
            F.col("post_key").alias("agora_post_id"),
            F.col("quality_value").alias("projected_client_quality_value"),
            F.col("quality_segment_name").alias("projected_client_quality_segment"),
            "client_key",
            "post_key",
            "post_date",
            "is_fjp",
            F.lit(LABEL_MODEL_TAG).alias("src_table_name"),
        )
    )

    value = scores.where(F.col("source") == "value_model").select(
        parse_id("opening").alias("post_id"),
        parse_id("opening_uid").alias("agora_post_id"),
        F.col("dollar_amount"),
    )
    value = value.join(posts, value["post_id"] == posts["post_key"]).join(
        clients, F.col("post_company_uid") == clients["client_key"]
    )
    value = band_join(value, seg, "dollar_amount", "min_value", "max_value")
    value = value.select(
        "client_id",
        F.col("client_key").alias("agora_company_id"),
        "post_id",
        "agora_post_id",
        F.col("quality_value").alias("projected_client_quality_value"),
        F.col("quality_segment_name").alias("projected_client_quality_segment"),
        "client_key",
        "post_key",
        "post_date",
        "is_fjp",
        F.lit(VALUE_MODEL_TAG).alias("src_table_name"),
    )

    return value.unionByName(label)


def _leading_order():
    """Premium posts first (NULL before true), then earlier posts (NULL last)."""
    return {"is_fjp": F.desc_nulls_first("is_fjp"), "post_date": F.asc_nulls_last("post_date")}


def _order_of_ties():
    """Source tag (value model before label model), then post, value and score post id, so that tied rows are identical."""
    return [
        F.col("src_table_name").asc(),
        F.col("post_key").asc(),
        F.col("projected_client_quality_value").asc(),
        F.col("agora_post_id").asc_nulls_last(),
    ]


def client_quality_stage(scores: DataFrame, openings: DataFrame, orgs: DataFrame, segments: DataFrame) -> DataFrame:
    """All matched predictions with ``row_rank`` 1..n per client.

    Ranking reads its input twice, so the joined predictions are written first.
    """
    return rank_within(staged(_predictions(scores, openings, orgs, segments), "predictions"), ["client_key"], _leading_order(), _order_of_ties())


def client_quality_best(scores: DataFrame, openings: DataFrame, orgs: DataFrame, segments: DataFrame) -> DataFrame:
    """The top-ranked prediction per client: a grouped top-1 that numbers no other row."""
    return best_per_key(
        _predictions(scores, openings, orgs, segments), ["client_key"], [*_leading_order().values(), *_order_of_ties()])


def client_quality_backtest(scores: DataFrame, openings: DataFrame, orgs: DataFrame, segments: DataFrame, spend: DataFrame) -> DataFrame:
    """How the predicted segments of both models compare with what the clients spent in the year after the post.

    A spend belongs to the highest segment whose lower bound it reaches, so a spend on a bound counts once.
    """
    known = spend.where("spend_12m >= 0").select(F.col("opening_uid").alias("post_key"), "spend_12m")
    bounds = segments.agg(F.sort_array(F.collect_list(F.struct("min_value", "quality_value"))).alias("bounds"))
    reached = F.element_at(F.filter("bounds", lambda b: b["min_value"] <= F.col("spend_12m")), -1)["quality_value"]
    group = ["src_table_name", "projected_client_quality_value"]
    counted = (
        _predictions(scores, openings, orgs, segments).select("post_key", *group).join(known, "post_key").join(F.broadcast(bounds))
        .groupBy(*group, reached.alias("realised_quality_value")).agg(F.count("*").alias("n_predictions")))
    return counted.withColumn("realised_share", F.col("n_predictions") / F.sum("n_predictions").over(Window.partitionBy(*group)))


def segment_band_assignment(scores: DataFrame, segments: DataFrame) -> DataFrame:
    """Every (value-model score, segment) pair whose band contains the predicted dollar amount."""
    value = scores.where((F.col("source") == "value_model") & F.col("dollar_amount").isNotNull()).select(
        "score_id", "dollar_amount"
    )
    out = band_join(value, F.broadcast(segments), "dollar_amount", "min_value", "max_value")
    return out.select(
        "score_id",
        "dollar_amount",
        F.col("quality_value"),
        F.col("quality_segment_name"),
    )
