"""Adaptive batch size from link telemetry, for every link in one distributed pass.

Each link's controller is a fold over its samples in ``seq`` order.  A fold is
sequential within a link, and one link may carry a large share of all
telemetry, so the history is never gathered into one task.  Instead it is cut
into blocks of at most ``span`` consecutive sequence numbers per link, and the
scan runs in passes over bounded groups:

1. per (link, block): summarise the block's smoothing steps as composable
   affine maps (``AffineSummary``);
2. per link, over the small block summaries: the smoothed speed and duration
   on entry to each block, but for the last bits;
3. per (link, block): the block computed step by step from its entry state.
   Where it ends in another state than the next block starts from, the next
   block is corrected and computed again, until all agree.  Smoothing forgets
   such small differences soon, so few blocks need it;
4. per (link, block), for every block but a link's last: the block's
   batch-size step as a lookup table over the bounded count range;
5. per link, over those tables: the batch size on entry to each block;
6. per (link, block): the exact per-sample trace from the entry state.

A link may be tried with several settings. Its samples are then dealt and
parsed once for all of them, and every step is taken for each.

Copies of a sample share its ``seq`` and so fall into the same block, where
they are dropped.  The trace equals a plain sequential evaluation bit for bit,
however the history is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changerelay.functions import controller as K
from changerelay.session import checkpoint_dir, ship_package
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

DEFAULT_SPAN = 1 << 20
#: Blocks are not made shorter than this for the sake of many settings.
LEAST_SPAN = 1 << 14

SETTING_COLUMNS = ["target_s", "min_count", "max_count", "initial_count", "decrease", "step", "threshold",
                   "over_ratio", "under_ratio", "speed_alpha", "duration_alpha"]


def _clamp(c, lo, hi):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def effective_settings(settings: DataFrame) -> DataFrame:
    """Fill defaults, clamp the tuning values into range, and pick the starting size."""
    d = K.DEFAULTS
    target = F.when(F.col("target_s").isNull() | (F.col("target_s") <= 0), F.lit(d["target_s"])) \
        .otherwise(F.col("target_s"))
    min_count = F.greatest(F.coalesce(F.col("min_count"), F.lit(d["min_count"])), F.lit(1))
    max_count = F.greatest(F.coalesce(F.col("max_count"), F.lit(d["max_count"])), F.col("_min") + 1)
    initial = F.least(F.greatest(F.coalesce(F.col("initial_count"), F.floor(F.col("_max") / 2).cast("int")),
                                 F.col("_min")), F.col("_max"))
    return (settings
            .withColumn("_min", min_count.cast("int"))
            .withColumn("_max", max_count.cast("int"))
            .select(
                "link_id", "company_id",
                target.cast("double").alias("target_s"),
                F.col("_min").alias("min_count"),
                F.col("_max").alias("max_count"),
                initial.cast("int").alias("initial_count"),
                _clamp(F.coalesce(F.col("decrease"), F.lit(d["decrease"])), 0.1, 0.99).cast("double").alias("decrease"),
                F.greatest(F.coalesce(F.col("step"), F.lit(d["step"])), F.lit(1.0)).cast("double").alias("step"),
                _clamp(F.coalesce(F.col("threshold"), F.lit(d["threshold"])), 0.5, 1.0).cast("double").alias("threshold"),
                F.greatest(F.coalesce(F.col("over_ratio"), F.lit(d["over_ratio"])), F.lit(1.0)).cast("double")
                .alias("over_ratio"),
                _clamp(F.coalesce(F.col("under_ratio"), F.lit(d["under_ratio"])), 0.1, 1.0).cast("double")
                .alias("under_ratio"),
                _clamp(F.coalesce(F.col("speed_alpha"), F.lit(d["speed_alpha"])), 0.01, 1.0).cast("double")
                .alias("speed_alpha"),
                _clamp(F.coalesce(F.col("duration_alpha"), F.lit(d["duration_alpha"])), 0.01, 1.0).cast("double")
                .alias("duration_alpha")))


def probe_speed(telemetry: DataFrame) -> DataFrame:
    """Speed of every probe sample in Mbps, or -1 when it failed (copies counted once)."""
    probes = telemetry.where(F.col("kind") == "probe").dropDuplicates(["seq"])
    valid = (F.coalesce(F.col("ok"), F.lit(False)) & (F.col("seconds") > 0.001) & (F.col("bytes") > 0))
    mbps = F.when(valid, F.col("bytes") * F.lit(8.0) / F.lit(1048576.0) / F.col("seconds")).otherwise(F.lit(-1.0))
    return probes.select("link_id", "seq", F.coalesce(mbps, F.lit(-1.0)).alias("mbps"))


def transfer_metrics(telemetry: DataFrame) -> DataFrame:
    """Success rate and seconds per successful object of every transfer with attempts."""
    tr = telemetry.where((F.col("kind") == "transfer") & (F.col("attempted") > 0)).dropDuplicates(["seq"])
    succeeded = F.coalesce(F.col("succeeded"), F.lit(0))
    return tr.select(
        "link_id", "seq",
        (succeeded.cast("double") / F.col("attempted").cast("double")).alias("success_rate"),
        F.when((succeeded > 0) & (F.col("duration_s") > 0), F.col("duration_s") / succeeded.cast("double"))
        .alias("sec_per_object"))


# --- helpers run inside tasks --------------------------------------------------------------------

# Samples turned into Python values at a time.
_PORTION = 1 << 16

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
          "array<int>": pa.list_(pa.int32())}


def _table(key: tuple, rows: list[tuple], schema: str) -> pa.Table:
    """The rows of one group, each after the group's link (and whatever else its key holds)."""
    fields = [f.split(" ") for f in schema.split(", ")]
    link = [k.as_py() for k in key[:len(fields) - len(rows[0])]] if rows else []
    columns = [[value] * len(rows) for value in link] + [list(c) for c in zip(*rows)] if rows else [[] for _ in fields]
    return pa.table([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def settings_of(table: pa.Table) -> K.Settings:
    """The settings that every sample of a link carries."""
    return K.Settings(**table.select(SETTING_COLUMNS).slice(0, 1).to_pylist()[0])


def samples(table: pa.Table) -> Iterator[tuple]:
    """``seq, kind, mbps, attempted, succeeded, seconds per object`` of each sample in ``seq`` order, copies once."""
    names = ["seq", "kind", "ok", "seconds", "bytes", "attempted", "succeeded", "duration_s"]
    last = None
    for portion in table.select(names).sort_by("seq").to_batches(max_chunksize=_PORTION):
        for seq, kind, ok, secs, nbytes, att, suc, dur in zip(*[portion.column(i).to_pylist() for i in range(len(names))]):
            if seq == last:
                continue
            last = seq
            if kind == "probe":
                yield seq, kind, K.probe_mbps(ok, secs, nbytes), None, None, None
            elif kind == "transfer":
                yield seq, kind, None, att, suc, K.duration_sample(att, suc, dur)


class _Block:
    """The samples of one block in ``seq`` order, parsed once for all settings that are tried on them."""

    def __init__(self, table: pa.Table):
        self.probes, self.transfers = [], []
        for seq, kind, mbps, attempted, succeeded, seconds in samples(table):
            if kind == "probe":
                self.probes.append((seq, mbps))
            else:
                self.transfers.append((seq, attempted, succeeded, seconds))


def _summarise_block(block: _Block, s: K.Settings, entry: dict) -> tuple:
    sp, du = K.AffineSummary(), K.AffineSummary()
    for _, mbps in block.probes:
        sp.speed(mbps, s.speed_alpha)
    for _, _, _, x in block.transfers:
        du.duration(x, s.duration_alpha)
    return entry["block"], sp.fresh_out, sp.c, sp.d, du.fresh_out, du.c, du.d


def _exit_state(block: _Block, s: K.Settings, entry: dict) -> tuple:
    speed, duration = entry["in_speed"], entry["in_duration"]
    for _, mbps in block.probes:
        speed = K.speed_next(speed, mbps, s.speed_alpha)
    for _, _, _, x in block.transfers:
        duration = K.duration_next(duration, x, s.duration_alpha)
    return entry["block_index"] + 1, speed, duration


def _block_table(block: _Block, s: K.Settings, entry: dict) -> tuple:
    table = K.count_table([t[1:] for t in block.transfers], entry["in_duration"], s)
    return entry["block_index"], s.initial_count, s.min_count, table


def _entry_states(schema: str):
    def run(key, table):
        speed, duration = K.FRESH, K.FRESH
        rows = []
        for i, r in enumerate(table.sort_by("block").to_pylist()):
            rows.append((r["block"], i, i == table.num_rows - 1, speed, duration))
            speed = K.affine_apply(speed, r["sp_fresh"], r["sp_c"], r["sp_d"])
            duration = K.affine_apply(duration, r["du_fresh"], r["du_c"], r["du_d"])
        return _table(key, rows, schema)
    return run


def _entry_counts(schema: str):
    def run(key, table):
        rows, count = [], None
        for r in table.sort_by("block_index").to_pylist():
            count = r["table"][(r["initial_count"] if count is None else count) - r["min_count"]]
            rows.append((r["block_index"] + 1, count))
        return _table(key, rows, schema)
    return run


def _trace_block(block: _Block, s: K.Settings, entry: dict) -> list[dict]:
    """Columns of the block's probes, then of its transfers."""
    speed, ema, count = entry["in_speed"], entry["in_duration"], entry["in_count"]
    speeds, averages, sizes, actions = [], [], [count], []
    for _, mbps in block.probes:
        speed = K.speed_next(speed, mbps, s.speed_alpha)
        speeds.append(speed)
    for _, att, suc, x in block.transfers:
        ema = K.duration_next(ema, x, s.duration_alpha)
        count, action = K.count_next(count, att, suc, ema, s)
        averages.append(ema)
        sizes.append(count)
        actions.append(action)
    probes = {"seq": [p[0] for p in block.probes], "kind": "probe", "mbps": [p[1] for p in block.probes], "ema_speed": speeds}
    transfers = {"seq": [t[0] for t in block.transfers], "kind": "transfer", "change_s": [t[3] for t in block.transfers], "target_s": s.target_s,
                 "ema_duration": averages, "count_before": sizes[:-1], "count": sizes[1:], "action": actions}
    return [probes, transfers]


def _columns(parts: list[dict], fields: list[list[str]]) -> pa.Table:
    """The parts below one another; a single value stands in every row of its part, and a missing column is NULL."""
    def column(part: dict, name: str, kind: str) -> pa.Array:
        value = part.get(name)
        return pa.array(value, _ARROW[kind]) if isinstance(value, list) else pa.repeat(pa.scalar(value, _ARROW[kind]), len(part["seq"]))

    return pa.concat_tables([pa.table({name: column(part, name, kind) for name, kind in fields}) for part in parts])


def _in_groups(rows: DataFrame, by: list[str], function, link: list[str], columns: str) -> DataFrame:
    """Runs ``function`` on each group of ``rows``; it returns the link's key and ``columns``."""
    schema = ", ".join([*[f"{c} long" for c in link], columns])
    return rows.groupBy(*by).applyInArrow(function(schema), schema)


def _in_blocks(rows: DataFrame, entries: DataFrame, function, link: list[str], columns: str) -> DataFrame:
    """Runs ``function`` on each block of ``rows`` once for each of its ``entries``, which hold settings; the samples are dealt and parsed once for all.

    The function returns a row, or parts for ``_columns``.
    """
    schema = ", ".join([*[f"{c} long" for c in link], columns])
    fields = [f.split(" ") for f in schema.split(", ")]

    def run(table: pa.Table, tried: pa.Table) -> pa.Table:
        found = []
        block = _Block(table) if tried.num_rows else None
        for entry in tried.to_pylist():
            key = {c: entry[c] for c in link}
            result = function(block, K.Settings(**{c: entry[c] for c in SETTING_COLUMNS}), entry)
            if isinstance(result, list):
                found.append(_columns([key | part for part in result], fields))
            else:
                found.append(pa.table([pa.array([v], _ARROW[kind]) for v, (_, kind) in zip([*key.values(), *result], fields, strict=True)], names=[f[0] for f in fields]))
        return pa.concat_tables(found) if found else _columns([{"seq": []}], fields)

    place = ["link_id", "block"]
    return rows.groupBy(*place).cogroup(entries.groupBy(*place)).applyInArrow(run, schema)


def _agreeing_entries(rows: DataFrame, entries: DataFrame, cfg: DataFrame, link: list[str]) -> DataFrame:
    """The entry states, corrected until each block ends exactly where the next one starts."""
    place = [*link, "block_index"]
    unsure = entries.where(~F.col("is_last"))
    while not unsure.isEmpty():
        ends = _in_blocks(rows, unsure.join(cfg, link), _exit_state, link, "block_index int, out_speed double, out_duration double")
        wrong = ends.join(entries, place).where("out_speed != in_speed or out_duration != in_duration").select(*place, "out_speed", "out_duration").checkpoint(eager=True)
        entries = entries.join(wrong, place, "left").select(
            *link, "block", "block_index", "is_last", F.coalesce("out_speed", "in_speed").alias("in_speed"),
            F.coalesce("out_duration", "in_duration").alias("in_duration")).checkpoint(eager=True)
        unsure = entries.where(~F.col("is_last")).join(wrong.select(*place), place, "left_semi")
    return entries


def controller_trace(telemetry: DataFrame, settings: DataFrame, span: int = DEFAULT_SPAN, link: tuple[str, ...] = ("link_id",)) -> DataFrame:
    """Per-sample controller trace of every link present in ``settings``.

    Probe rows carry ``mbps`` and ``ema_speed``; transfer rows carry the seconds
    for each delivered change (``change_s``), ``target_s``, ``ema_duration``, the
    size before (``count_before``) and after them (``count``) and the ``action``.  ``settings`` must be effective settings
    (``effective_settings``), one row per link; they are broadcast unless there
    are too many links for that.  To try several settings on each link, give
    them another key of type long and name it in ``link`` after ``link_id``.
    Blocks are then shorter, as each is traced once for each of its settings.
    """
    if span <= 0:
        raise ValueError("span must be positive")
    ship_package(telemetry.sparkSession)
    checkpoint_dir(telemetry.sparkSession)
    link = list(link)
    if len(link) > 1:
        tried = settings.groupBy("link_id").count().agg(F.max("count")).first()[0] or 1
        span = max(min(span, LEAST_SPAN), span // tried)
    cfg = bounded_broadcast(settings.select(*link, *SETTING_COLUMNS), BROADCAST_ROW_LIMIT)
    rows = (telemetry.where(F.col("kind").isin("probe", "transfer"))
            .select("link_id", "seq", "kind", "bytes", "seconds", "ok", "duration_s", "attempted", "succeeded")
            .withColumn("block", F.floor(F.col("seq") / F.lit(span)).cast("long")))
    # Only blocks before a link's last one feed a later block's entry state, so
    # the last block gets the identity summary without a pass over its samples.
    blocks = rows.select("link_id", "block").distinct().join(cfg.select(*link), "link_id").checkpoint(eager=True)
    last = blocks.groupBy(*link).agg(F.max("block").alias("block"))
    earlier = blocks.join(last, [*link, "block"], "left_anti").checkpoint(eager=True)
    summaries = last.select(*link, "block",
                            F.lit(K.FRESH).alias("sp_fresh"), F.lit(1.0).alias("sp_c"), F.lit(0.0).alias("sp_d"),
                            F.lit(K.FRESH).alias("du_fresh"), F.lit(1.0).alias("du_c"), F.lit(0.0).alias("du_d"))
    cut = not earlier.isEmpty()
    if cut:
        summaries = summaries.unionByName(_in_blocks(
            rows, earlier.join(cfg, link), _summarise_block, link,
            "block long, sp_fresh double, sp_c double, sp_d double, du_fresh double, du_c double, du_d double"))
    entries = _in_groups(summaries, link, _entry_states, link,
                         "block long, block_index int, is_last boolean, in_speed double, in_duration double")
    # One row per (link, block).  Written once, so the branches below do
    # not repeat the summary passes.
    full = _agreeing_entries(rows, entries.checkpoint(eager=True), cfg, link).join(cfg, link)
    if cut:
        tables = _in_blocks(rows, full.where(~F.col("is_last")), _block_table, link,
                            "block_index int, initial_count int, min_count int, table array<int>")
        full = full.join(_in_groups(tables, link, _entry_counts, link, "block_index int, in_count int"), [*link, "block_index"], "left") \
            .withColumn("in_count", F.coalesce(F.col("in_count"), F.col("initial_count")))
    else:
        full = full.withColumn("in_count", F.col("initial_count"))
    return _in_blocks(rows, full, _trace_block, link,
                      "seq long, kind string, mbps double, ema_speed double, change_s double, target_s double, ema_duration double, "
                      "count_before int, count int, action string")


def link_state(trace: DataFrame, settings: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each configured link's state after all its telemetry, and the size it may send now."""
    # One pass over the trace: each value is taken at the newest sample of its kind.
    probe_seq = F.when(F.col("kind") == "probe", F.col("seq"))
    transfer_seq = F.when(F.col("kind") == "transfer", F.col("seq"))
    folded = trace.groupBy("link_id").agg(
        F.max_by("ema_speed", probe_seq).alias("ema_speed"),
        F.max_by("ema_duration", transfer_seq).alias("ema_duration"),
        F.max_by("count", transfer_seq).alias("count"))
    last = telemetry.groupBy("link_id").agg(F.max("seq").alias("last_seq"))
    base = settings.select("link_id", "company_id", "initial_count")
    j = base.join(folded, "link_id", "left").join(last, "link_id", "left")
    count = F.coalesce(F.col("count"), F.col("initial_count"))
    speed = F.coalesce(F.col("ema_speed"), F.lit(K.FRESH))
    return j.select(
        "link_id", "company_id", count.cast("int").alias("count"), speed.alias("ema_speed"),
        F.coalesce(F.col("ema_duration"), F.lit(K.FRESH)).alias("ema_duration"), "last_seq",
        F.when(speed > 0, count).otherwise(F.lit(0)).cast("int").alias("batch_size"))
