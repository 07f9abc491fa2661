"""Reading the change log from files with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changerelay.schemas import CHANGE_SCHEMA

FORMATS = ("parquet", "json")

# JDBC column names of the change log, in the order of CHANGE_SCHEMA.
JDBC_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]


def changelog_scan(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The 15-column change log at ``location`` (Parquet, or JSON lines).

    The schema is fixed up front, never inferred: a column absent from the
    files reads as NULL, extra columns are dropped, and values are not
    trimmed or re-cased.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported change-log format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(CHANGE_SCHEMA)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") \
            .json(location)
    return reader.parquet(location)


def changelog_scan_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """The change log read from a database table, split into ``partitions`` ranges of ``origin_seq``.

    The bounds come from one ``min``/``max`` query; every row is read exactly
    once, whatever the bounds (rows outside them fall into the first or last
    range, and rows with a NULL sequence into the first).  Columns are cast to
    the fixed schema.
    """
    from pyspark.sql import functions as F

    props = dict(properties or {})
    columns = spark.read.jdbc(url, table, properties=props).columns
    seq_column = next((c for c in columns if c.lower() == "origin_seq"), None)
    lo = hi = None
    if seq_column is not None:
        bounds_query = f'(SELECT MIN("{seq_column}") AS lo, MAX("{seq_column}") AS hi FROM {table}) b'
        row = spark.read.jdbc(url, bounds_query, properties=props).first()
        lo, hi = (row[0], row[1]) if row is not None else (None, None)
    if lo is None or hi is None or partitions <= 1 or lo == hi:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(url, table, column=seq_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                              numPartitions=partitions, properties=props)
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[
        (F.col(by_lower[f.name.lower()]) if f.name.lower() in by_lower else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in CHANGE_SCHEMA.fields])
