"""What happened to changes and rows: each change's way to the centre, each field's history, and blind overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.functions.json_text import members
from changerelay.functions.keys import is_blank_key, key_norm
from changerelay.operators import versions as V
from changerelay.operators import wire
from changerelay.operators.running import running
from changerelay.plans import store
from changerelay.plans.context import Job
from changerelay.schemas import PROCESSED
from changerelay.session import checkpoint_dir, ship_package


def change_journey(spark: SparkSession, folder: str) -> DataFrame:
    """How far every outbox change got: the batches that carried it, its arrival at the centre, and the handshakes about it.

    All that names a change is reduced to one row per change before it meets the outbox, of which only the ids are read.
    """
    job = Job(spark, folder)
    nothing = F.lit(None).cast("string")
    sent = wire.decode_changes(wire.dedupe_envelopes(job.table("export_envelopes")), ["received_at"]) \
        .select("change_uid", F.lit("batch").alias("kind"), "batch_id", "received_at", "pos", nothing.alias("answer"))
    asked = wire.decode_acks(job.table("ack_envelopes"), ["direction", "received_at"]) \
        .select("change_uid", F.col("direction").alias("kind"), "batch_id", "received_at", "pos", F.col("status_uid").alias("answer"))
    stored = job.table("inbox_log").select("change_uid", F.lit("log").alias("kind"), nothing.alias("batch_id"), "received_at", F.lit(0).alias("pos"), nothing.alias("answer"))
    # An id may stand in a batch many times, the nil id above all, so batches are counted in two steps.
    by_batch = sent.unionByName(asked).unionByName(stored).groupBy("change_uid", "kind", "batch_id").agg(
        F.min("received_at").alias("at"), F.max(F.struct("received_at", "batch_id", "pos", "answer")).alias("last"))

    def of(kind, value):
        return F.when(F.col("kind") == kind, value)

    known = by_batch.groupBy("change_uid").agg(
        F.count(of("batch", F.lit(1))).alias("batches"), F.min(of("batch", F.col("at"))).alias("first_sent_at"), F.min(of("log", F.col("at"))).alias("stored_at"),
        F.count(of("request", F.lit(1))).alias("requests"), F.count(of("reply", F.lit(1))).alias("replies"), F.max(of("reply", F.col("last")))["answer"].alias("last_answer"))
    out = job.table("outbox").select("change_uid").join(known, "change_uid", "left")
    held = F.col("stored_at").isNotNull()
    stage = F.when(held & (F.col("replies") > 0), "answered").when(held, "stored").when(F.col("batches") > 0, "sent").otherwise("waiting")
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("batches", "requests", "replies")}
    return out.withColumns(counts).select("change_uid", "batches", "first_sent_at", "stored_at", "requests", "replies", "last_answer", stage.alias("stage"))


def row_contents(changes: DataFrame) -> DataFrame:
    """The changes that belong to a row, with the ``fields`` of their record: none for a delete, NULL where the record is unreadable."""
    ship_package(changes.sparkSession)
    # Deletes have no fields whatever their record says, so their records aren't parsed.
    record = F.when(F.col("is_delete"), F.lit("{}")).otherwise(F.col("data_record"))
    kept = V.keyed(changes).select(*V.KEY, "origin_seq", "change_uid", "create_user_id", "create_date", record.alias("record"))
    return kept.withColumn("fields", members("record"))


def field_changes(contents: DataFrame) -> DataFrame:
    """One row per version and field whose value differs from the row's version before; unreadable versions are passed over."""
    version = F.struct("fields", "change_uid", "create_user_id", "create_date")
    rows = contents.where(F.col("fields").isNotNull()).select(*V.KEY, "origin_seq", "change_uid", version.alias("version"))
    linked = running(rows, V.KEY, ["origin_seq", "change_uid"], sums={"place": F.lit(1)}, following={"next": "version"})
    # Every version is compared with its next one, and a row's first version with a row without fields.
    no_fields = F.create_map().cast("map<string,string>")
    steps = F.array(F.when(F.col("place") == 1, F.struct(no_fields.alias("old"), F.col("version").alias("new"))),
                    F.when(F.col("next").isNotNull(), F.struct(F.col("version.fields").alias("old"), F.col("next.value").alias("new"))))
    compared = linked.select(*V.KEY, F.explode(F.array_compact(steps)).alias("step")).select(*V.KEY, "step.old", "step.new")
    names = F.array_union(F.map_keys("old"), F.map_keys("new.fields"))
    values = F.transform(names, lambda n: F.struct(n.alias("field"), F.try_element_at("old", n).alias("old_value"), F.try_element_at("new.fields", n).alias("new_value")))
    differing = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return compared.select(*V.KEY, "new.change_uid", "new.create_user_id", "new.create_date", F.inline(differing)) \
        .select("change_uid", "field", *V.KEY, "old_value", "new_value", "create_user_id", "create_date")


def run_field_history(job: Job) -> None:
    """Stores the field history in ``job.state`` (``field_changes``), and the changes with unreadable records (``unreadable``)."""
    checkpoint_dir(job.spark)
    contents = row_contents(job.table("outbox")).checkpoint(eager=True)
    unreadable = contents.where(F.col("fields").isNull()).select("change_uid", *V.KEY, "origin_seq", F.col("record").alias("data_record"))
    store.store_tick({"unreadable": unreadable, "field_changes": field_changes(contents)}, job.state, store.tick_name(job.now))


def field_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who changed what: every field that a change added, altered or removed, with old and new value, user and time."""
    return field_changes(row_contents(Job(spark, folder).table("outbox")))


def blind_changes(changes: DataFrame) -> DataFrame:
    """Adds ``unseen``: how many changes of other branches to the same row were made before, but weren't at the centre yet.

    ``changes`` hold the natural key, ``change_uid``, ``branch_uid``, ``create_date`` and ``arrived`` (NULL: never). A change is under way
    from its date to its arrival. Running totals over these moments, for the row and for the row's own branch, count what is under way
    without comparing changes in pairs, so a row with very many changes costs no more than others.
    """
    arrived_later = F.col("arrived").isNull() | (F.col("arrived") > F.col("create_date"))
    # At the same moment arrivals come first and new changes last: neither is unseen then.
    moments = F.array(F.struct(F.col("create_date").alias("at"), F.lit(1).alias("turn"), F.lit(0).alias("step")),
                      F.when(arrived_later, F.struct(F.col("create_date").alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("step"))),
                      F.when(arrived_later & F.col("arrived").isNotNull(), F.struct(F.col("arrived").alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("step"))))
    events = changes.select(*V.KEY, "branch_uid", "change_uid", "create_date", F.inline(F.array_compact(moments)))
    order = ["at", "turn", "change_uid"]
    under_way = running(events, V.KEY, order, sums={"all_branches": F.col("step")})
    both = running(under_way, [*V.KEY, "branch_uid"], order, sums={"own_branch": F.col("step")})
    return both.where("turn = 1").select("change_uid", *V.KEY, "branch_uid", "create_date", (F.col("all_branches") - F.col("own_branch")).alias("unseen"))


def write_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Blind overwrites: changes made while another branch's change to the same row hadn't reached the centre yet."""
    job = Job(spark, folder)
    arrivals = job.table("inbox_log").groupBy("change_uid").agg(F.min("received_at").alias("arrived"))
    placed = ~is_blank_key("primary_key") & F.col("table_uid").isNotNull() & F.col("create_date").isNotNull() & F.col("branch_uid").isNotNull()
    changes = job.table("outbox").where(placed).select("table_uid", key_norm("primary_key").alias("key_norm"), "change_uid", "branch_uid", "create_date", "status_uid")
    # Processed without ever arriving: replaced by a newer change before it was sent.
    replaced = F.coalesce(job.codes.has("status_uid", PROCESSED), F.lit(False)) & F.col("arrived").isNull()
    return blind_changes(changes.join(arrivals, "change_uid", "left").where(~replaced)).where("unseen > 0")
