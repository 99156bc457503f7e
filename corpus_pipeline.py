"""Turn raw documents into a training corpus: good, distinct, uncontaminated, redacted, and mixed by source.

Every stage takes the session, the documents kept so far and the folder of the tables, and returns documents.  ``run``
writes each stage's result to the shared checkpoint folder, so a restart of a task never reaches back beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketplane.llm import jobs, mixing, personal_data
from marketplane.llm.contamination import find_contamination
from marketplane.llm.near_duplicates import near_duplicates
from marketplane.llm.quality import accepted
from marketplane.session import prepare, staged
from marketplane.sources.catalog import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality rules score 0.5 or more."""
    model = jobs.quality_rules(spark, sf_dir)
    return docs.select(*COLUMNS).where(accepted(F.col("text"), model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies (four fifths of their shingles in common): the one with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), percent=80).select(F.col("doc_id").alias("row"), "component_id")
    members = staged(rows.select("row", "doc_id").join(groups, "row"), "corpus-groups")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return without(rows, members.join(first, "component_id").where("row != first.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages for a twentieth or more."""
    # Equal rows are equally contaminated, so a hash of the row does for a number, and the texts needn't be written again.
    rows = docs.select(*COLUMNS).withColumn("row", F.xxhash64(*COLUMNS))
    found = find_contamination(rows.select(F.col("row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))
    return without(rows, found.where("contaminated").select(F.col("doc_id").alias("row")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind in brackets."""
    found = personal_data.find_personal_data(docs.select(*COLUMNS), personal_data.train_span_model(spark))
    text = F.when(F.size("spans") > 0, personal_data.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents the mix uses, with ``taken``: how many of their words it takes, repeats included."""
    rows = numbered(docs)
    taken = mixing.mix_sources(rows, carried=["row"]).where("taken > 0").select("row", "size", "source_size", "target", "taken")
    return rows.join(taken, "row").drop("row")


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored ``row`` number each, since ids can be null or repeated."""
    return staged(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "corpus-rows")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number isn't among the dropped ones.

    Their numbers are written first: Spark then knows their size, and shuffles the texts only if it can't broadcast them.
    """
    return rows.join(staged(dropped.select("row"), "corpus-dropped"), "row", "left_anti").select(*COLUMNS)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(prepare(spark), sf_dir, "documents", COLUMNS)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
