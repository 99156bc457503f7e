"""Join shapes beyond a plain equi join: band joins, existence flags and guarded lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_join(
    df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str, *, bucket_width: float | None = None, how: str = "inner"
) -> DataFrame:
    """Join each row of ``df`` to every band with ``lo <= value <= hi`` (bounds inclusive).

    A value on a shared bound matches both bands.  A fixed handful of bands is best passed as ``broadcast(bands)``:
    Spark then compares every row with the local copy and doesn't shuffle ``df``.  For a band table that grows, give
    ``bucket_width``: bands are expanded into range buckets of that width and joined on the bucket id, an equi join that
    Spark can hash-partition, then filtered exactly.
    """
    cond = (F.col(value) >= F.col(lo)) & (F.col(value) <= F.col(hi))
    if bucket_width is None:
        return df.join(bands, cond, how)
    w = float(bucket_width)
    b = bands.withColumn(
        "__bucket",
        F.explode(F.sequence(F.floor(F.col(lo) / w).cast("long"), F.floor(F.col(hi) / w).cast("long"))),
    )
    d = df.withColumn("__bucket", F.floor(F.col(value) / w).cast("long"))
    return d.join(b, (d["__bucket"] == b["__bucket"]) & cond, how).drop("__bucket")


def exists_flag(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, name: str) -> DataFrame:
    """Add ``name``: whether ``df.left_key`` occurs among ``lookup.right_key``.

    The lookup is reduced to its distinct keys first, so the join cannot multiply ``df``'s rows.
    """
    keys = lookup.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    keys = keys.withColumn("__hit", F.lit(True))
    out = left_join_skipping_nulls(df, keys, F.col(left_key), "__k")
    return out.withColumn(name, F.coalesce(F.col("__hit"), F.lit(False))).drop("__k", "__hit")


def typed_lookup_key(kind: Column, expected: str, key: Column) -> Column:
    """A join key that is set only for rows of the expected kind, so other rows match nothing."""
    return F.when(kind == F.lit(expected), key)


def left_join_skipping_nulls(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: str) -> DataFrame:
    """Left join on ``left_key == lookup[right_key]`` that spreads rows with a NULL key over all tasks.

    A NULL key can never match, yet a shuffle join would send every NULL-keyed row to the same task.  A second join
    key, a hash of the row where the key is NULL and 0 elsewhere, deals them out.
    """
    left = df.withColumn("__lk", left_key)
    left = left.withColumn("__spread", F.when(F.col("__lk").isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0)))
    # Always 0, but computed: a literal would be folded away and with it the second join key.
    right = lookup.withColumn("__zero", F.pmod(F.xxhash64(right_key), F.lit(1)))
    joined = left.join(right, (left["__lk"] == right[right_key]) & (left["__spread"] == right["__zero"]), "left")
    return joined.drop("__lk", "__spread", "__zero")
