"""Interface run log: open synchronization runs and each company's sync interface."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerelay.schemas import RUN_IN_PROGRESS, SYNC_INTERFACE_TYPE


def sync_interfaces(interfaces: DataFrame, type_codes) -> DataFrame:
    """Interfaces of the synchronization type."""
    return interfaces.where(type_codes.has("interface_type_uid", SYNC_INTERFACE_TYPE))


def sync_interface(interfaces: DataFrame, type_codes) -> DataFrame:
    """Per company: the lowest synchronization interface uid and how many it owns."""
    return (sync_interfaces(interfaces, type_codes)
            .groupBy("company_id")
            .agg(F.min("interface_uid").alias("interface_uid"), F.count(F.lit(1)).alias("interfaces")))


def latest_open_run(runs: DataFrame, interfaces: DataFrame, type_codes, run_codes) -> DataFrame:
    """Per company, the newest in-progress run of a synchronization interface.

    Ties on create_date go to the highest run_uid.  Aggregated with a partial
    (map-side) max, so a company with many runs is no hot spot.
    """
    open_runs = runs.where(run_codes.has("run_status_uid", RUN_IN_PROGRESS))
    sync = sync_interfaces(interfaces, type_codes).select("interface_uid", "company_id")
    j = open_runs.join(sync, "interface_uid", "inner")
    best = F.max_by(F.struct("run_uid", "create_date"), F.struct("create_date", "run_uid"))
    return (j.groupBy("company_id").agg(best.alias("r"))
            .select("company_id", F.col("r.run_uid").alias("run_uid"), F.col("r.create_date").alias("create_date")))
