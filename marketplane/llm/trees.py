"""Decision trees of Spark ML models as plain Python values and Spark columns."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = tuple[int, bool, float]  # feature, whether it lies above, bound


@dataclass(frozen=True)
class Split:
    feature: int
    bound: float
    low: Split | float
    high: Split | float


def parse_trees(description: str) -> list[tuple[float, Split | float]]:
    """Weight and root of every tree in an ensemble's ``toDebugString``."""
    lines = iter(description.splitlines())

    def node() -> Split | float:
        line = next(lines)
        if found := re.match(r" *Predict: ([-\d.eE]+)", line):
            return float(found[1])
        feature, bound = re.match(r" *If \(feature (\d+) <= ([-\d.eE]+)\)", line).groups()
        low = node()
        next(lines)  # Else
        return Split(int(feature), float(bound), low, node())

    return [(float(found[1]), node()) for line in lines if (found := re.match(r" *Tree \d+ \(weight ([-\d.eE]+)\)", line))]


def paths(node: Split | float, above: tuple[Bound, ...] = ()) -> Iterator[tuple[Bound, ...]]:
    """The bounds that lead to every node below the root."""
    if isinstance(node, Split):
        for side, child in ((False, node.low), (True, node.high)):
            path = (*above, (node.feature, side, node.bound))
            yield tuple(sorted(set(path)))
            yield from paths(child, path)


def tree_value(node: Split | float, features: Column) -> Column:
    if not isinstance(node, Split):
        return F.lit(node)
    return F.when(features[node.feature] <= node.bound, tree_value(node.low, features)).otherwise(tree_value(node.high, features))
