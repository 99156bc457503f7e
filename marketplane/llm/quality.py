"""Score text quality with a sparse ensemble of readable rules.

Shallow trees over text statistics supply the rules: every path from a root to a node is a conjunction of bounds.  A
lasso logistic regression keeps the few rules that matter, and the result is compiled into one Spark column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketplane.session import staged
from marketplane.llm.trees import Bound, parse_trees, paths

STATISTICS = (
    "log_words", "word_length", "symbols", "capitals", "digits", "punctuation", "space", "lines", "bars", "distinct_words",
)


def text_statistics(text: Column) -> Column:
    """An array with one double per entry of ``STATISTICS``; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    split = F.split(text, r"[\x20\x09-\x0D]+")
    words = F.greatest(F.size(split), F.lit(1)).cast("double")

    def share(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")) / size

    return F.array(
        F.log1p(words), size / words, share(r"#$%&*@\^~_=+<>{}\[\]\\!"), share("A-Z"), share("0-9"),
        share(r".,;:?'\"()\-"), share(r" \t"), share(r"\n\r"), share("|"), F.size(F.array_distinct(split)) / words,
    )


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a score is the logistic function of the intercept plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Bound, ...], float], ...]

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for bounds, weight in self.rules:
            total = total + F.when(holds(statistics, bounds), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        return [
            f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {bound:.4g}" for i, above, bound in bounds)
            for bounds, weight in sorted(self.rules, key=lambda r: -abs(r[1]))
        ]


def holds(statistics: Column, bounds: Sequence[Bound]) -> Column:
    out = F.lit(True)
    for i, above, bound in bounds:
        out = out & (statistics[i] > bound if above else statistics[i] <= bound)
    return out


def train_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.003,
                seed: int = 11) -> RuleModel:
    """Learn from the texts of ``docs`` and ``labels`` (``doc_id`` and ``label``: 1 good, 0 poor).

    At most ``max_rows`` labels are used, chosen by a hash of their id; so few go to every task, and no text is
    shuffled.  Null labels are ignored.  With texts of only one label, or none, every text gets the share of label 1
    (smoothed) as its score.
    """
    chosen = (
        labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "label").limit(max_rows))
    rows = staged(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", text_statistics(F.col("text")).alias("statistics")), "training-rows")
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, count):
        return RuleModel(math.log((good + 1) / (count - good + 1)), ())
    balance = F.when(F.col("label") == 1, count / (2 * good)).otherwise(count / (2 * (count - good)))
    rows = rows.withColumn("weight", balance)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed,
        featureSubsetStrategy="onethird", minInstancesPerNode=5,
    ).fit(rows.select("label", "weight", array_to_vector("statistics").alias("features")).coalesce(1))
    rules = sorted({p for _, tree in parse_trees(forest.toDebugString) for p in paths(tree)})
    if not rules:
        return RuleModel(math.log(good / (count - good)), ())
    kept = F.array(*[holds(F.col("statistics"), r).cast("double") for r in rules])
    lasso = LogisticRegression(
        featuresCol="features", labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60,
    ).fit(rows.select("label", array_to_vector(kept).alias("features")).coalesce(1))
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((r, w) for r, w in zip(rules, weights) if abs(w) > 1e-6))


def score_quality(docs: DataFrame, model: RuleModel, text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) for every row; null texts count as empty."""
    return docs.select("doc_id", text_statistics(F.col(text_column)).alias("_s")).select("doc_id", model.score(F.col("_s")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def accepted(text: Column, model: RuleModel, least: float = 0.5) -> Column:
    """Whether a text scores at least ``least``; for filters, where the statistics are worked out once per text."""
    return F.exists(F.array(text_statistics(text)), lambda statistics: model.score(statistics) >= least)
