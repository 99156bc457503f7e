"""Named raw tables stored as Parquet under one root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> DataFrame:
    """Fail fast, before any data is read or written, when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet``, optionally narrowed to ``columns`` so only those reach the reader."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if columns is not None:
        columns = list(columns)
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows appended to the Parquet table at ``path`` so far; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class Tables:
    """Resolves logical table names to DataFrames under one root (one environment's location)."""

    def __init__(self, spark: SparkSession, root: str, locations: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.locations = dict(locations or {})

    def __call__(self, name: str, *columns: str) -> DataFrame:
        if name in self.locations:
            df = self.spark.read.parquet(self.locations[name])
            if columns:
                require_columns(df, columns, name)
                df = df.select(*columns)
            return df
        return read_table(self.spark, self.root, name, columns or None)
