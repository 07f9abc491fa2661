"""Learning from recorded transfers: which controller settings suit a link, and how long its next batches take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.operators import controller as C
from changerelay.operators.percentiles import percentiles
from changerelay.operators.running import running
from changerelay.plans.context import Job
from changerelay.plans.store import store_tick, tick_name
from changerelay.session import scratch_location
from changerelay.sources.partitioned import read_partitioned
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

#: Seconds for one change, as long as no link has any transfer to learn from.
UNKNOWN_CHANGE_S = 0.1

MODEL_SCHEMA = T.StructType([T.StructField("link_id", T.LongType()), T.StructField("change_s", T.DoubleType()), T.StructField("tick", T.StringType())])


def replay_settings(settings: DataFrame) -> DataFrame:
    """Every link with the settings of every link (``settings_of``), but always its own target time.

    One row for each pair of links, as each is to be tried on each; telemetry is not paired here.
    """
    links = settings.select("link_id", "target_s")
    tried = settings.select(F.col("link_id").alias("settings_of"), *[c for c in C.SETTING_COLUMNS if c != "target_s"])
    return links.crossJoin(tried)


def backtest(telemetry: DataFrame, settings: DataFrame, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """Replays each link's transfers with every link's settings, and measures how far its batches would have been from their target time.

    A transfer that delivered something tells how long one change took then, and so how long a batch of the size in force would
    have taken. All transfers move the controller. Pairs without such a transfer have no row.
    """
    trace = C.controller_trace(telemetry.where("kind = 'transfer'"), replay_settings(settings), span, ("link_id", "settings_of"))
    measured = F.col("change_s").isNotNull()
    size = F.when(measured, F.col("count_before"))
    found = trace.groupBy("link_id", "settings_of").agg(
        F.count("change_s").alias("measures"), F.avg(size).alias("avg_count"), F.max_by("count", "seq").alias("last_count"),
        F.avg(F.abs(F.col("count_before") * F.col("change_s") - F.col("target_s"))).alias("miss_s"))
    return found.where("measures > 0").select("link_id", "settings_of", "measures", "miss_s", "avg_count", "last_count")


def controller_backtest(spark: SparkSession, folder: str, span: int = C.DEFAULT_SPAN) -> DataFrame:
    """For each link and each link's settings: how close they would have kept its batches to the target time (smallest ``miss_s`` is best)."""
    job = Job(spark, folder)
    return backtest(job.table("link_telemetry"), C.effective_settings(job.dim("link_settings")), span)


def numbered_transfers(telemetry: DataFrame) -> DataFrame:
    """Each link's transfers with a size and a finite duration, numbered from 1 in ``seq`` order, with their number ``n``; copies count once."""
    usable = telemetry.where("kind = 'transfer' and attempted > 0 and duration_s > 0 and duration_s < double('infinity')") \
        .select("link_id", "seq", "attempted", "duration_s").dropDuplicates(["seq"])
    numbered = running(usable, ["link_id"], ["seq"], sums={"number": F.lit(1)})
    return numbered.join(bounded_broadcast(numbered.groupBy("link_id").agg(F.count(F.lit(1)).alias("n")), BROADCAST_ROW_LIMIT), "link_id")


def learn_change_time(transfers: DataFrame) -> DataFrame:
    """The median seconds that one change of a batch takes on each link (``change_s``); single slow batches don't move it."""
    nanoseconds = F.greatest(F.lit(1.0), F.least(F.lit(9e18), F.col("duration_s") / F.col("attempted") * 1e9)).cast("long")
    found = percentiles(transfers.select("link_id", nanoseconds.alias("change_ns")), "link_id", "change_ns", {"median": 50})
    return found.select("link_id", (F.col("median") / 1e9).alias("change_s"))


def forecast(transfers: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``predicted_s`` to rows with ``link_id`` and ``attempted``. A link that the model lacks is taken for the median link."""
    usual = model.agg(F.coalesce(F.median("change_s"), F.lit(UNKNOWN_CHANGE_S)).alias("usual_s")).first()["usual_s"]
    known = transfers.join(bounded_broadcast(model.select("link_id", "change_s"), BROADCAST_ROW_LIMIT), "link_id", "left")
    return known.withColumn("predicted_s", F.col("attempted") * F.coalesce("change_s", F.lit(usual))).drop("change_s")


def stored_model(job: Job) -> DataFrame:
    """The model that was learned last in ``job.state``, up to ``job.now``."""
    models = read_partitioned(job.spark, f"{job.state}/transfer_model", MODEL_SCHEMA).where(F.col("tick") <= tick_name(job.now))
    newest = models.agg(F.max("tick")).first()[0]
    return models.where(F.col("tick") == F.lit(newest)).drop("tick")


def transfer_forecast(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """How long each link's latest transfers (a fifth) would take, by what the earlier ones teach. The model is stored for later predictions."""
    job = Job(spark, folder, state or scratch_location(spark, "forecast"))
    transfers = numbered_transfers(job.table("link_telemetry"))
    late = F.col("number") * 5 > F.col("n") * 4
    store_tick({"transfer_model": learn_change_time(transfers.where(~late))}, job.state, tick_name(job.now))
    return forecast(transfers.where(late), stored_model(job)).select("link_id", "seq", "attempted", "duration_s", "predicted_s")
