"""Allow and block rules for page addresses.

A rule names a host and a path; it fits that host and its subdomains wherever the path starts with the rule's.
Each address is expanded into the host suffixes and path prefixes a rule could name.  These expressions meet the
rules in an equi-join on a short hash; the full digest and the rest of the rule's path are compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PREFIX_HEX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _suffixes(host: Column, labels: int) -> Column:
    parts = F.split(host, r"\.", -1)
    longest = F.least(F.size(parts), F.lit(labels))
    return F.transform(F.sequence(F.lit(1), longest), lambda n: F.array_join(F.slice(parts, -n, n), "."))


def _prefixes(path: Column, depth: int) -> Column:
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(depth))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = ALLOW) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule`` that decides (null if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule decides; of equal ones the one that
    blocks.  Rules with a null in any column are ignored.  A null address, or one without ``://``, has an empty host
    and path and gets the default verdict.  Other columns of ``pages`` are not carried.
    """
    named = pages.select(F.col(id_column), F.col(url_column).alias("_url")).select(
        id_column, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
    keyed = (
        rules.select("host", "path", "verdict").dropna()
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # "block" sorts after "allow"
        .select(F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "verdict",
                F.sha2(F.concat("host", F.lit("\n"), _folder(F.col("path"))), 256).alias("digest"),
                F.size(F.split("host", r"\.", -1)).alias("labels"),
                (F.size(F.split("path", "/", -1)) - 1).alias("depth"))
        .withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    )
    # Expressions with more labels or folders than any rule has cannot match one.
    most = keyed.agg(F.max("labels"), F.max("depth")).first()
    labels, depth = (most[0] or 1), (most[1] or 0)
    # Equal addresses are judged once, which also keeps very frequent ones from piling up before the join.
    expressions = (
        named.select("host", "path").where(F.col("host") != "").distinct()
        .select("host", "path", F.explode(_suffixes(F.col("host"), labels)).alias("suffix"))
        .select("host", "path", "suffix", F.explode(_prefixes(F.col("path"), depth)).alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256).alias("found"))
        .withColumn("short", F.substring("found", 1, PREFIX_HEX_DIGITS))
    )
    judged = (
        expressions.join(keyed, "short")
        .where((F.col("found") == F.col("digest")) & F.startswith(F.col("path"), F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "verdict", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return named.join(judged, ["host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
