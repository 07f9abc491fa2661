"""Mix the sources of a corpus to target weights, with DataFrame functions only.

Every source gets a target number of words. Entropy balancing finds the document rates that meet it and stray least,
in relative entropy, from taking each document once: rates of the form exp(t * size), at most 2, with one multiplier t
for each source. The multipliers solve a convex dual problem; Newton steps, kept inside a shrinking bracket, find them
for all sources at a time from counts of documents by source and size.

Rates become whole copies. All documents of one source and size have the same rate, so counts of copies are rounded
along the sizes, which leaves an error of one document at most, and a last copy is added or dropped to close the gap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changerelay.llm.text import WORD, own_names, without
from changerelay.session import checkpoint_dir

_MADE = ("size", "source_size", "target", "copies", "taken")
_SALTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table with a row for each ``_source`` and its ``source_size``.

    Sources weigh ``weights`` in turn, in the order of ``_order``, and share ``share`` times all words. A target stops at ``most`` times
    its source's size; what is over is shared again by weight until none is above.
    """
    place = F.row_number().over(Window.orderBy("_order")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ratio = most * F.col("source_size") / F.col("_weight")
    before = Window.orderBy("_ratio", "_order").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(0))
    # In order of size for weight, the sources at their limit come first. The first that isn't sets the level of the rest.
    level = (share * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))) \
        / (F.sum("_weight").over(everywhere) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    free = F.when(F.col("_level") < F.col("_ratio"), F.struct("_ratio", "_order", "_level"))
    return sizes.withColumn("_weight", weight).withColumn("_ratio", ratio).withColumn("_level", level) \
        .withColumn("_first", F.min(free).over(everywhere)) \
        .withColumn("target", F.coalesce(F.least(F.col("_weight") * F.col("_first._level"), most * F.col("source_size")), most * F.col("source_size"))) \
        .drop("_weight", "_ratio", "_level", "_first")


def balanced_rates(counts: DataFrame, most: float = 2.0, close: float = 1e-7, steps: int = 100) -> DataFrame:
    """Adds ``rate`` to counts of documents (``_source``, ``size``, ``n``) with their source's ``source_size`` and ``target``.

    In each source the rates are min(most, exp(t * size)), with t such that the words taken meet the target within
    ``close`` of it.
    """
    rate = F.least(F.lit(most), F.exp(F.least(F.col("t") * F.col("size"), F.lit(1.0))))
    words = F.col("n") * F.col("size")
    smallest = F.min(F.when(F.col("size") > 0, F.col("size")))
    target, size = F.col("target"), F.col("source_size")
    # At the upper end of the bracket all documents are at the limit; at the lower one, all rates are under target / size.
    high = F.lit(math.log(most)) / F.col("least")
    state = counts.groupBy("_source").agg(F.first("target").alias("target"), F.first("source_size").alias("source_size"), smallest.alias("least")) \
        .filter(size > 0).select("_source", "target", F.when(target >= most * size * (1 - close), high).otherwise(0.0).alias("t"), F.least(F.lit(0.0), F.log(target / size) / F.col("least")).alias("low"),
                                 high.alias("high"))
    for _ in range(steps):
        sums = counts.select("_source", "size", "n").join(state, "_source").groupBy("_source").agg(
            *[F.first(c).alias(c) for c in ("target", "t", "low", "high")], F.sum(words * rate).alias("taken"),
            F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0)).alias("slope"))
        over = F.col("taken") - target
        step = F.col("t") - over / F.col("slope")
        state = sums.withColumns({"low": F.when(over < 0, F.col("t")).otherwise(F.col("low")), "high": F.when(over > 0, F.col("t")).otherwise(F.col("high"))}) \
            .withColumn("t", F.when(F.abs(over) <= close * target, F.col("t"))
                        .when((F.col("slope") > 0) & (step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2)) \
            .select("_source", "target", "t", "low", "high", (F.abs(over) > close * target).alias("open")).checkpoint()
        if not state.agg(F.bool_or("open")).first()[0]:
            break
        state = state.drop("open")
    return counts.join(state.select("_source", "t"), "_source", "left").withColumn("rate", F.coalesce(rate, F.lit(1.0))).drop("t")


def _whole_copies(rates: DataFrame, most: int) -> DataFrame:
    """Adds ``k``, the copies that all documents of one source and size get together."""
    source = Window.partitionBy("_source")
    passed = F.floor(F.sum(F.col("n") * F.col("rate")).over(source.orderBy(F.desc("size"))) + 0.5)
    out = rates.withColumn("_passed", passed).withColumn("k", F.col("_passed") - F.coalesce(F.lag("_passed").over(source.orderBy(F.desc("size"))), F.lit(0)))
    out = out.withColumn("k", F.greatest(F.lit(0), F.least(F.col("k"), most * F.col("n"))))
    for _ in range(3):
        gap = F.col("target") - F.sum(F.col("k") * F.col("size")).over(source)
        room = F.when(F.col("_gap") > 0, F.col("k") < most * F.col("n")).otherwise(F.col("k") > 0) & (F.col("size") > 0)
        nearest = F.min(F.when(room, F.struct(F.abs(F.abs("_gap") - F.col("size")).alias("miss"), "size"))).over(source)
        moved = (F.col("size") == F.col("_nearest.size")) & (F.col("_nearest.miss") < F.abs("_gap"))
        out = out.withColumn("_gap", gap).withColumn("_nearest", nearest) \
            .withColumn("k", F.col("k") + F.when(moved, F.signum("_gap").cast("long")).otherwise(0))
    return out.drop("_passed", "_gap", "_nearest")


@own_names
def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Adds how often the mix takes each document: ``copies`` and ``taken``, its words times copies; also ``size`` (words),
    ``source_size`` and ``target`` of its source. These replace columns of the same names.

    Sources are ordered by code point, those without a name last. A NULL text has no words; documents without words take none.
    Documents are picked by a hash of the id, so reruns agree. Rows that repeat an id are documents of their own.
    """
    checkpoint_dir(docs.sparkSession)
    named = F.coalesce(F.concat(F.lit("="), F.col(source_column)), F.lit(""))
    sized = without(docs, *_MADE).withColumns({
        "_source": named, "size": F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long"),
        "_hash": F.xxhash64(id_column)}).withColumn("_salt", F.pmod("_hash", F.lit(_SALTS)))
    split = sized.groupBy("_source", "size", "_salt").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = split.groupBy("_source", "size").agg(F.sum("n").alias("n"))
    sources = counts.groupBy("_source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")) \
        .withColumn("_order", F.struct(F.col("_source") == "", F.col("_source")))
    goals = source_targets(sources, weights, share, most).drop("_order")
    rates = balanced_rates(counts.join(goals, "_source").checkpoint(), most)
    copies = _whole_copies(rates, most).select("_source", "size", "source_size", "target", F.floor(F.col("k") / F.col("n")).alias("_each"), (F.col("k") % F.col("n")).alias("_more"))
    ahead = F.sum("n").over(Window.partitionBy("_source", "size").orderBy("_salt")) - F.col("n")
    offsets = split.withColumn("_ahead", ahead).drop("n").join(copies, ["_source", "size"])
    place = F.row_number().over(Window.partitionBy("_source", "size", "_salt").orderBy("_hash", id_column))
    chosen = F.col("_each") + F.when(F.col("_ahead") + F.col("_place") <= F.col("_more"), 1).otherwise(0)
    out = sized.withColumn("_place", place).join(offsets, ["_source", "size", "_salt"]).withColumn("copies", chosen.cast("int"))
    return out.select(*without(docs, *_MADE).columns, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, in the columns given."""
    given = docs.select(F.struct(*docs.columns).alias("_given"), *[F.col(options.get(f"{c}_column", d)).alias(f"_{c}_of") for c, d in
                                                                  (("id", "doc_id"), ("text", "text"), ("source", "source"))])
    taken = mix_sources(given, **options | {"id_column": "_id_of", "text_column": "_text_of", "source_column": "_source_of"})
    return taken.filter("copies > 0").select("_given", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_given.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn and share 1.5 times all words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
