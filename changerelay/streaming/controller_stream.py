"""Continuous controller: keep each link's batch size current as telemetry arrives."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changerelay.functions import controller as K
from changerelay.operators import controller as C
from changerelay.plans.context import Job
from changerelay.schemas import TELEMETRY_SCHEMA
from changerelay.session import scratch_location, ship_package
from changerelay.sources.partitioned import overwrite_partition, read_partitioned
from changerelay.streaming.common import RUN_ONCE, start, table_stream

STATE_SCHEMA = T.StructType([
    T.StructField("count", T.IntegerType()), T.StructField("ema_speed", T.DoubleType()),
    T.StructField("ema_duration", T.DoubleType()), T.StructField("last_seq", T.LongType()),
])
OUTPUT_SCHEMA = T.StructType([T.StructField("link_id", T.LongType())] + list(STATE_SCHEMA.fields))
STORED_SCHEMA = T.StructType(list(OUTPUT_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])


def update_link(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Advance one link's controller over the samples of a micro-batch.

    Samples arrive in chunks and in no particular order: they are gathered,
    ordered by ``seq``, and any sample at or below the stored ``last_seq``
    (a repeat) is ignored.
    """
    pdf = pd.concat(list(chunks), ignore_index=True)
    s = C.settings_of(pa.Table.from_pandas(pdf[C.SETTING_COLUMNS].head(1), preserve_index=False))
    if state.exists:
        count, speed, duration, last_seq = state.get
    else:
        count, speed, duration, last_seq = s.initial_count, K.FRESH, K.FRESH, None
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    for _, kind, mbps, att, suc, x in C.samples(pa.Table.from_pandas(pdf, preserve_index=False)):
        if kind == "probe":
            speed = K.speed_next(speed, mbps, s.speed_alpha)
        else:
            if (att or 0) > 0:
                duration = K.duration_next(duration, x, s.duration_alpha)
            count, _ = K.count_next(count, att, suc, duration, s)
    if len(pdf):
        top = int(pdf["seq"].max())
        last_seq = top if last_seq is None else max(last_seq, top)
    state.update((int(count), float(speed), float(duration), last_seq))
    yield pd.DataFrame([{"link_id": int(key[0]), "count": int(count), "ema_speed": float(speed),
                         "ema_duration": float(duration), "last_seq": last_seq}])


def start_controller_stream(job: Job, source: str, output: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    ship_package(job.spark)
    cfg = C.effective_settings(job.dim("link_settings")).select("link_id", *C.SETTING_COLUMNS)
    stream = table_stream(job.spark, source, TELEMETRY_SCHEMA, max_files_per_trigger)
    rows = stream.join(cfg, "link_id", "inner")
    states = rows.groupBy("link_id").applyInPandasWithState(
        update_link, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    location = os.path.join(output, "states")

    def each(df, epoch):
        overwrite_partition(df, location, "epoch", int(epoch))

    return start(states.writeStream.outputMode("update").foreachBatch(each), os.path.join(output, "_checkpoint"),
                 trigger)


def published_state(job: Job, output: str) -> DataFrame:
    """Each configured link's latest state, with the size it may send now."""
    stored = read_partitioned(job.spark, os.path.join(output, "states"), STORED_SCHEMA)
    latest = stored.groupBy("link_id").agg(
        F.max_by(F.struct("count", "ema_speed", "ema_duration", "last_seq"), "epoch").alias("s"))
    cfg = C.effective_settings(job.dim("link_settings")).select("link_id", "company_id", "initial_count")
    j = cfg.join(latest, "link_id", "left")
    count = F.coalesce(F.col("s.count"), F.col("initial_count"))
    speed = F.coalesce(F.col("s.ema_speed"), F.lit(K.FRESH))
    return j.select("link_id", "company_id", count.cast("int").alias("count"), speed.alias("ema_speed"),
                    F.coalesce(F.col("s.ema_duration"), F.lit(K.FRESH)).alias("ema_duration"),
                    F.col("s.last_seq").alias("last_seq"),
                    F.when(speed > 0, count).otherwise(F.lit(0)).cast("int").alias("batch_size"))


def stream_adaptive_batch_size(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the controller stream once over the telemetry; return each link's published state."""
    job = Job(spark, folder)
    output = output or scratch_location(spark, "stream-controller")
    q = start_controller_stream(job, os.path.join(folder, "link_telemetry.parquet"), output, RUN_ONCE)
    q.awaitTermination()
    return published_state(job, output)
