"""Near-duplicate texts by BagMinHash: texts whose bags of 5-word shingles overlap by 0.8 or more.

The similarity is the weighted Jaccard one: shingles in common over shingles in either, each as often as it occurs. Every
shingle starts Poisson processes, one for each doubling of its weight; a process drops points in time, each on one of
the signature's slots and on one unit of weight, and counts only on units that the text has. The earliest point on each
slot is the signature, and two texts agree on a slot as often as they are similar. Points come in order of time, so a
process ends once it is later than all slots: about two points a shingle are drawn, not one for each slot.

Signatures are cut into bands. Texts that agree on a band are linked to the first and the last text of the band's
bucket, and each such pair is then verified on the whole bags. That joins most groups at once. Where a bucket's other
texts are still in different groups, all of them are compared with one another, in blocks of bounded size, so that any two
texts that share a bucket and are similar end up in one group. Equal texts are one text from the start, so thousands of
copies cost as much as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.llm.components import connected_components
from changerelay.llm.text import Words, mixed, portions, window_hashes, window_starts
from changerelay.session import checkpoint_dir, ship_package
from changerelay.sources.tables import BROADCAST_ROW_LIMIT

SLOTS, ROWS = 128, 4
SHINGLE = 5
#: Texts and characters in a block of texts that are all compared with one another.
BLOCK_TEXTS, BLOCK_CHARS = 500, 4_000_000
#: Characters of text whose shingles a task holds at a time.
PORTION = 2_000_000


def shingle_bags(words: Words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text: the text, the shingle's hash and how often the text has it.

    A text with fewer words than a shingle is one shingle; a text without words has none.
    """
    hashes, document = words.hashes()[words.codes] if len(words) else np.zeros(0, np.uint64), words.documents()
    at = window_starts(words.first, length)
    every, of = [window_hashes(hashes, length)[at]] if len(at) else [np.zeros(0, np.uint64)], [document[at]]
    count = np.diff(words.first)
    for n in range(1, length):
        few = np.flatnonzero(count == n)
        every.append(window_hashes(hashes, n)[words.first[few]] if len(few) else np.zeros(0, np.uint64))
        of.append(few)
    every, of = np.concatenate(every), np.concatenate(of)
    own = every ^ mixed(of.astype(np.uint64) + np.uint64(1))
    by = np.argsort(own, kind="stable")
    new = np.flatnonzero(np.append(True, own[by][1:] != own[by][:-1])) if len(by) else by
    return of[by[new]], every[by[new]], np.diff(np.append(new, len(by)))


def bag_signatures(document: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
    """BagMinHash signatures (16 bits a slot) of bags given as (document, element, whole weight)."""
    levels = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    document, element, weight = (np.repeat(x, levels) for x in (document, element, weight))
    # Level 0 is the first unit of weight, level k the units from 2^(k-1) to 2^k - 1.
    size = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    seed = mixed(element + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.full(documents * SLOTS, np.float64(np.inf).view(np.uint64))
    time, turn = np.zeros(len(seed)), 0
    while len(seed):
        turn += 1
        draw = mixed(seed + np.uint64(turn * 0xD1B54A32D192ED03 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / size
        point = document * SLOTS + (draw & np.uint64(SLOTS - 1)).astype(np.int64)
        # The low bits of the time say which point it was.
        stamp = (time.view(np.uint64) & ~np.uint64(0xFFFF)) | (mixed(draw) >> np.uint64(48))
        wide = size > 1
        unit = np.where(level > 0, size, 0.0)
        unit[wide] += np.floor(size[wide] * ((mixed(draw[wide] + np.uint64(1)) >> np.uint64(11)).astype(np.float64) * 2.0**-53))
        counts = unit < weight
        np.minimum.at(first, point[counts], stamp[counts])
        latest = first.reshape(documents, SLOTS).max(axis=1).view(np.float64)
        going = time < latest[document]
        if not going.all():
            document, weight, level, size, seed, time = (x[going] for x in (document, weight, level, size, seed, time))
    return (first & np.uint64(0xFFFF)).astype(np.uint16).reshape(documents, SLOTS)


def bag_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts, from all their shingles. Two texts without words have 0."""
    bags = [shingle_bags(Words(c)) for c in (left, right)]
    pair, element, weight = (np.concatenate([b[i] for b in bags]) for i in range(3))
    own = element ^ mixed(pair.astype(np.uint64) + np.uint64(1))
    by = np.argsort(own, kind="stable")
    both = np.flatnonzero(own[by][1:] == own[by][:-1])
    common = np.bincount(pair[by[both]], np.minimum(weight[by[both]], weight[by[both + 1]]), len(left))
    return common / np.maximum(np.bincount(pair, weight, len(left)) - common, 1)


def all_overlaps(texts: pa.Array | pa.ChunkedArray, few: int = 16) -> np.ndarray:
    """Weighted Jaccard similarity of every text with every other one, as ``bag_overlap`` has it. The diagonal means nothing."""
    document, element, weight = shingle_bags(Words(texts))
    n, total = len(texts), np.bincount(document, weight, len(texts))
    # A shingle that a text has three times is three units, so that shared units add up to the smaller weights.
    unit = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    own, document = mixed(np.repeat(element, weight) + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.repeat(document, weight)
    by = np.argsort(own, kind="stable")
    own, document = own[by], document[by]
    start = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else by
    count = np.diff(np.append(start, len(own)))
    common = np.zeros(n * n)
    for c in np.unique(count[(count > 1) & (count <= few)]):
        holders, (i, j) = document[start[count == c][:, None] + np.arange(c)], np.triu_indices(c, 1)
        common += np.bincount((holders[:, i] * n + holders[:, j]).ravel(), minlength=n * n)
    common = common.reshape(n, n)
    common = common + common.T
    # Units that many texts share are multiplied out instead of listing their pairs.
    wide = np.flatnonzero(count > few)
    for at in range(0, len(wide), 2048):
        part = wide[at:at + 2048]
        column = np.repeat(np.arange(len(part)), count[part])
        place = np.arange(len(column)) - np.repeat(np.cumsum(count[part]) - count[part], count[part]) + start[part][column]
        has = np.zeros((n, len(part)), np.float32)
        has[document[place], column] = 1
        common += has @ has.T
    return common / np.maximum(total[:, None] + total[None, :] - common, 1)


def joining_pairs(alike: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Pairs out of ``alike`` (a symmetric matrix) that join all groups which any of its pairs joins, each of them needed."""
    group, found = group.copy(), []
    for i in range(len(group)):
        others = np.flatnonzero(alike[i] & (group != group[i]))
        if len(others):
            joined, at = np.unique(group[others], return_index=True)
            found += [(i, int(j)) for j in others[at]]
            group[np.isin(group, joined)] = group[i]
    return found


def _text_keys(text: str):
    """96 bits that tell texts apart."""
    return {"_k1": F.xxhash64(text), "_k2": F.hash(text)}


def maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` (a hash) is among those of ``wanted``, and a few others, without a shuffle of the rows.

    A table of bits, 16 for each wanted key, stands for the keys. It is broadcast, so it has no more than
    ``BROADCAST_ROW_LIMIT`` words of 64 bits; where more keys are wanted, more of the other rows stay.
    """
    words = min(wanted.count() // 4 + 1, BROADCAST_ROW_LIMIT)
    marks = {"_word": F.expr(f"pmod({key}, {words}L)"), "_bit": F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64L) as int))")}
    bits = wanted.select(key).withColumns(marks).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumns(marks).join(F.broadcast(bits), "_word").filter(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*rows.columns)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """For each row its id, ``_k1`` and ``_k2`` (hashes of its text), ``group_id``, the smallest id among texts that links
    of similarity ``least`` or more lead to, ``n_links``, its text's verified links, and ``kept``, whether the id is its group's.

    Texts that are NULL or have no words are in no group but their own row's.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumns(_text_keys("text")) \
        .withColumn("chars", F.length("text"))

    def sign(batches):
        for batch in portions(batches, "text", PORTION):
            bags = shingle_bags(Words(batch.column(1)))
            signatures = bag_signatures(*bags, batch.num_rows)
            some = np.bincount(bags[0], minlength=batch.num_rows) > 0
            column = pa.array([r.tobytes() if s else None for r, s in zip(signatures, some, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), batch.column(4), column], names=["id", "_k1", "_k2", "chars", "signature"])

    kind = docs.schema[id_column].dataType.simpleString()
    signed = rows.mapInArrow(sign, f"id {kind}, _k1 long, _k2 int, chars int, signature binary").checkpoint()
    texts = signed.filter("signature is not null").groupBy("_k1", "_k2").agg(F.min("id").alias("first"), F.first("signature").alias("signature"), F.first("chars").alias("chars")) \
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()

    width = 2 * ROWS
    bands = texts.select("node", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(SLOTS // ROWS - 1)), lambda i: F.substring("signature", i * width + 1, F.lit(width))))) \
        .select("node", F.xxhash64("pos", "col").alias("bucket"))
    ends = bands.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    # Most buckets hold one text. The others are written once: their texts are paired now, and compared further below.
    shared = bands.join(ends, "bucket").checkpoint()
    pairs = shared.select(F.explode(F.array(F.struct(F.col("node").alias("a"), F.col("first").alias("b")),
                                            F.struct(F.col("last").alias("a"), F.col("node").alias("b")))).alias("p")) \
        .select("p.*").filter("a > b").distinct()

    def alike(batches):
        """Drops pairs whose signatures are more than five standard errors below the similarity asked for."""
        floor = least - 5 * np.sqrt(least * (1 - least) / SLOTS)
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, SLOTS) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= floor))

    signs = texts.select("node", "signature")
    likely = pairs.join(signs.withColumnsRenamed({"node": "a", "signature": "sa"}), "a").join(signs.withColumnsRenamed({"node": "b", "signature": "sb"}), "b") \
        .select("a", "b", "sa", "sb").mapInArrow(alike, "a long, b long").checkpoint()

    def whole(nodes: DataFrame) -> DataFrame:
        needed = nodes.distinct().join(texts.select("node", "first", "_k1", "_k2"), "node").checkpoint()
        few = maybe_among(rows, needed, "_k1")
        return few.join(needed, (few["_k1"] == needed["_k1"]) & (few["_k2"] == needed["_k2"]) & few["id"].eqNullSafe(needed["first"])) \
            .select("node", "text").groupBy("node").agg(F.first("text").alias("text"))

    def verify(batches):
        for batch in portions(batches, "ta", PORTION):
            yield batch.select(["a", "b"]).filter(pa.array(bag_overlap(batch.column(2), batch.column(3)) >= least))

    ab = whole(likely.select(F.explode(F.array("a", "b")).alias("node")))
    links = likely.join(ab.withColumnsRenamed({"node": "a", "text": "ta"}), "a").join(ab.withColumnsRenamed({"node": "b", "text": "tb"}), "b") \
        .select("a", "b", "ta", "tb").mapInArrow(verify, "a long, b long").checkpoint()

    # The first and the last text of a bucket have met all others there; the rest have not met one another.
    rest = shared.filter("node > first and node < last").select("bucket", "node") \
        .join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rest.join(texts.select("node", "chars"), "node").groupBy("bucket") \
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars")).filter("low < high") \
        .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != block) | (F.col("blocks") == 1))
    met = rest.join(apart, "bucket").select("bucket", "node", "root", F.explode(F.transform(others, lambda i: F.struct(F.least(i, block), F.greatest(i, block)))).alias("blocks")).checkpoint()

    def join_groups(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        pairs = np.array(joining_pairs(all_overlaps(table.column("text")) >= least, table.column("root").to_numpy()), np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs].max(axis=1), "b": node[pairs].min(axis=1)})

    links = links.unionAll(met.join(whole(met.select("node")), "node").groupBy("bucket", "blocks").applyInArrow(join_groups, "a long, b long").distinct()).checkpoint()

    roots = connected_components(links)
    count = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links"))
    grouped = texts.select("node", "_k1", "_k2", "first").join(roots, "node", "left").join(count, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least_id = grouped.groupBy("root").agg(F.min("first").alias("group_id"))
    named = grouped.join(least_id, "root").select("_k1", "_k2", "group_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    out = signed.filter("signature is not null").select("id", "_k1", "_k2").join(named, ["_k1", "_k2"]) \
        .unionByName(signed.filter("signature is null").select("id", "_k1", "_k2", F.col("id").alias("group_id"), F.lit(0).cast("long").alias("n_links")))
    return out.select(F.col("id").alias(id_column), "_k1", "_k2", "group_id", "n_links", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays, once. Columns stay as given.

    Texts that are NULL or have no words all stay, but for rows that repeat an id and its text.
    """
    def name(column: str):
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))

    # One key, without NULL, for the join and for dropping repeated rows: the documents are shuffled once.
    key = ["_k1", "_k2", "_name"]
    kept = near_duplicate_groups(docs, id_column, text_column, least).filter("kept").select("_k1", "_k2", name(id_column).alias("_name"))
    keyed = docs.select(F.struct(*docs.columns).alias("_given"), name(id_column).alias("_name"), *[c.alias(k) for k, c in _text_keys(text_column).items()])
    return keyed.join(kept, key, "left_semi").dropDuplicates(key).select("_given.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of near-duplicates that it belongs to (named by its smallest doc_id) and whether it stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).drop("_k1", "_k2")
