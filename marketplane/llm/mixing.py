"""Mix documents of several sources so that each source supplies its target share of words.

Every source is cut into shards of about equal size.  Sainte-Lague apportionment gives each shard a whole number of
equal blocks of words; a shard lays its documents end to end in seeded order and takes its first blocks, starting
over when it needs more words than it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketplane.session import staged

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from one row per source.

    The sources, by name with null last, take the weights in turn and divide ``share`` times all words by them.  A
    target ends at ``repeats`` times the source's own words, and the others share what is left over.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_reach = everything.orderBy("reach", F.col("source").asc_nulls_last())
    so_far = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_reach.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
        .withColumn("reach", F.col("most") / F.col("weight"))
        # The words per weight left for a source and all that can take more; the largest is where sharing settles.
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                              - F.coalesce(F.sum("most").over(so_far), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def apportion(groups: DataFrame, keys: Sequence[str], target: str, block: int) -> DataFrame:
    """Add ``quota``: whole blocks per group by Sainte-Lague, in total the targets' sum in blocks, rounded.

    Rounding every target to blocks is the allocation for a total that is off by a few seats; those go to the highest
    quotients next in line, or are taken back from the lowest ones held.
    """
    blocks = F.col(target) / block
    rounded = groups.withColumn("seats", F.floor(blocks + 0.5))
    total = rounded.agg(F.round(F.sum(blocks)), F.sum("seats"), F.count("*"), F.sum(target)).first()
    missing = int((total[0] or 0) - (total[1] or 0))
    if not missing:
        return rounded.withColumnRenamed("seats", "quota")
    sign = 1 if missing > 0 else -1
    reach = F.ceil(F.col(target) / total[3] * (abs(missing) + total[2])).cast("int") + 1
    if sign < 0:
        reach = F.least(reach, F.col("seats").cast("int"))
    seat = F.col("seats") + F.col("step") * sign + (0 if sign > 0 else 1)
    quotient: Column = F.col(target) / (2 * seat - 1)
    order = [F.desc("quotient") if sign > 0 else F.asc("quotient"), *keys, "step"]
    changed = (
        rounded.where((F.col(target) > 0) & (reach > 0))
        .select(*keys, target, "seats", F.explode(F.sequence(F.lit(1), reach)).alias("step"))
        .withColumn("quotient", quotient).orderBy(*order).limit(abs(missing))
        .groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count("*").alias("change"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rounded.join(changed, same, "left").select(
        *groups.columns, (F.col("seats") + sign * F.coalesce("change", F.lit(0))).alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0,
                block_words: int = 8, shard_words: int = 1_000_000, seed: int = 17, carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts the words the mix uses of the document, repeats included; it never exceeds ``repeats`` times the
    size.  A null or empty text has size 0 and gives nothing; documents without a source form a source of their own.
    Equal rows are documents of their own.  The result depends on the rows and the seed, not on their order.
    Columns named in ``carried`` are returned as well; they order documents that are otherwise equal.
    """
    # The text's hash spreads rows without an id over the shards.
    sizes = staged(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64("text").alias("tie"), *carried),
        "mix-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    dealt = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "tie", *carried, F.lit(seed)), shards))
    pools = (
        dealt.groupBy("source", "shard")
        .agg(F.sum("size").alias("pool"), F.first("source_size").alias("whole"), F.first("target").alias("goal"))
        .where("pool > 0").withColumn("goal", F.col("goal") * F.col("pool") / F.col("whole"))
    )
    quotas = apportion(pools, ["source", "shard"], "goal", block_words).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "pool",
        F.least(F.col("quota") * block_words, F.floor(F.col("pool") * F.lit(float(repeats)))).alias("words"))
    in_order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id", "tie"), "doc_id", "tie", *carried)
    before = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.pmod(F.col("words"), F.col("pool"))
    taken = F.floor(F.col("words") / F.col("pool")) * F.col("size") + F.greatest(
        F.least(rest - F.col("before"), F.col("size")), F.lit(0))
    return (
        dealt.withColumn("before", before)
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"), *carried)
    )
