"""Loading the replication tables from a folder of Parquet files.

Every table is read with its declared schema (``changerelay.schemas``), so
types are never inferred and filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.schemas import DIMENSION_TABLES, TABLE_SCHEMAS

# Largest lookup table that is broadcast to every task.  Lookup tables are
# fixed-size; the check keeps a mistaken large table on the shuffle path.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows, else leave it to a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Tables:
    """The replication tables stored as ``<folder>/<name>.parquet``.

    ``table(name)`` returns a lazily scanned DataFrame; ``dim(name)`` returns a
    lookup table that is broadcast once its size has been checked.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._dims: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def dim(self, name: str) -> DataFrame:
        if name not in DIMENSION_TABLES:
            raise ValueError(f"{name} is not a lookup table")
        if name not in self._dims:
            self._dims[name] = bounded_broadcast(self.table(name), BROADCAST_ROW_LIMIT)
        return self._dims[name]

    def company_count(self) -> int:
        """Number of distinct companies owning branches (a bound for per-company results)."""
        if "_companies" not in self.__dict__:
            self._companies = self.table("branches").select("company_id").distinct().count()
        return self._companies
