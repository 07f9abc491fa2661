"""Delivering envelopes into the centre's inbox folder, one partition per tick.

A tick's envelopes are written to the folder of that tick, so a retried tick
replaces exactly its own output, even by nothing, and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.sources.partitioned import overwrite_partition

INBOX_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
    T.StructField("tick", T.StringType()),
])


def deliver(envelopes: DataFrame, location: str, tick: str) -> None:
    """Write ``envelopes(batch_id, company_id, received_at, payload)`` under ``tick`` in ``location``."""
    overwrite_partition(envelopes.select("batch_id", "company_id", "received_at", "payload"), location, "tick", tick)


def received_envelopes(spark: SparkSession, location: str, tick: str) -> DataFrame:
    """The envelopes of one tick, as ingest takes them."""
    return (spark.read.schema(INBOX_SCHEMA).option("basePath", location).parquet(location)
            .where(F.col("tick") == tick).select("batch_id", "company_id", "received_at", "payload"))


def read_inbox(spark: SparkSession, location: str) -> DataFrame:
    """Every envelope delivered so far, with its tick."""
    return (spark.read.schema(INBOX_SCHEMA).option("basePath", location).parquet(location)
            .select("tick", "batch_id", "company_id", "payload"))
