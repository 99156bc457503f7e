"""Table checks (not-null, unique, accepted values, foreign keys, ranges) and table reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "rule", "column_name", "violations"]


@dataclass(frozen=True)
class Rule:
    """One check on one column.  ``rule`` is not_null, unique, accepted_values, range or foreign_key."""

    rule: str
    column: str
    values: tuple = ()
    low: object = None
    high: object = None
    parent: DataFrame | None = field(default=None, compare=False)
    parent_column: str | None = None


def _violation(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return c.isNull()
    if rule.rule == "accepted_values":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.rule == "range":
        return c.isNotNull() & ~c.between(F.lit(rule.low), F.lit(rule.high))
    raise ValueError(rule.rule)


def _row(table: str, rule: Rule, violations: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        violations.cast("bigint").alias("violations"),
    ]


def check_table(df: DataFrame, table: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with the number of rows breaking it (0 when clean).

    Row-local rules share one aggregate pass over the table.  A unique rule counts every row whose value
    occurs more than once (one grouped shuffle with map-side counting); a foreign-key rule counts non-NULL
    values missing from the parent key column (an anti join).  NULL values break only not-null rules.
    """
    parts: list[DataFrame] = []
    simple = [r for r in rules if r.rule in ("not_null", "accepted_values", "range")]
    if simple:
        counts = df.agg(*[F.count_if(_violation(r)).alias(f"__v{i}") for i, r in enumerate(simple)])
        stacked = F.inline(
            F.array(*[F.struct(*_row(table, r, F.col(f"__v{i}"))) for i, r in enumerate(simple)])
        )
        parts.append(counts.select(stacked))
    for r in rules:
        if r.rule == "unique":
            dup = (
                df.where(F.col(r.column).isNotNull())
                .groupBy(r.column)
                .agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1)
            )
            parts.append(dup.agg(*_row(table, r, F.coalesce(F.sum("__n"), F.lit(0)))))
        elif r.rule == "foreign_key":
            keys = r.parent.select(F.col(r.parent_column).alias("__pk")).where(F.col("__pk").isNotNull())
            child = df.where(F.col(r.column).isNotNull()).select(F.col(r.column).alias("__fk"))
            missing = child.join(keys, child["__fk"] == keys["__pk"], "left_anti")
            parts.append(missing.agg(*_row(table, r, F.count(F.lit(1)))))
    return reduce(DataFrame.unionByName, parts)


def failing(results: DataFrame) -> DataFrame:
    """The check rows with at least one violation."""
    return results.where(F.col("violations") > 0)


def reconcile(old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Compare two versions of a keyed table row by row and column by column.

    One row per key present in either side: the key, ``status`` (only_old, only_new, changed or same) and
    ``changed_columns``, the compared columns whose values differ (NULL equal to NULL).  A full outer join on
    the key; both sides shuffle once on it.
    """
    key = list(key)
    if columns is None:
        columns = [c for c in old.columns if c in new.columns and c not in key]
    o = old.select(*key, *[F.col(c).alias(f"__o_{c}") for c in columns], F.lit(True).alias("__in_old"))
    n = new.select(*[F.col(k).alias(f"__nk_{k}") for k in key], *[F.col(c).alias(f"__n_{c}") for c in columns], F.lit(True).alias("__in_new"))
    cond = reduce(lambda a, b: a & b, [o[k].eqNullSafe(n[f"__nk_{k}"]) for k in key])
    j = o.join(n, cond, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"__o_{c}").eqNullSafe(F.col(f"__n_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("__in_new").isNull(), F.lit("only_old"))
        .when(F.col("__in_old").isNull(), F.lit("only_new"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    both = F.col("__in_old").isNotNull() & F.col("__in_new").isNotNull()
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"__nk_{k}")).alias(k) for k in key],
        status.alias("status"),
        F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
