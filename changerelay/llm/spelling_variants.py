"""Group spelling variants: words one letter apart, and the frequent word that each rare one probably stands for.

Every word's possible edits (a letter deleted, or replaced) are generated as hashes and looked up in Bloom filters of the
vocabulary, one for each word length, that are broadcast. Only edits that the filters know are written out and joined
with the vocabulary itself, which removes the filters' false positives; they have no false negatives. An inserted letter is a deletion
seen from the longer word, and a replacement is generated from the word with the smaller letter, so each pair is found once.

A vocabulary too large for filters of ``FILTER_BYTES`` is dealt into parts that are searched one after the other, so the
broadcast stays bounded and the filters sharp.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changerelay.llm.text import mixed
from changerelay.session import checkpoint_dir, ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most bytes of filters broadcast at once, and filter bits for each word.
FILTER_BYTES, WORD_BITS = 64 << 20, 24
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ENTRIES = 1 << 20


def letter_runs(text: str | Column) -> Column:
    """The longest runs of letters in a text, with A to Z in lower case. NULL has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(column, F.lit("")), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))


def word_counts(docs: DataFrame, text_column: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """How often (``n``) each ``word`` of at least ``shortest`` letters occurs in the texts, if at least ``fewest`` times."""
    long = F.filter(letter_runs(text_column), lambda w: F.length(w) >= shortest)
    return docs.select(F.explode(long).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= fewest)


def _by_length(words: pa.Array):
    """For each length of word: the length, the words' numbers and their letters as a matrix."""
    points, lengths = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), np.asarray(pc.utf8_length(words))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        rows = max(1, _ENTRIES // length)
        for a in range(0, len(at), rows):
            part = at[a:a + rows]
            yield length, part, points[starts[part][:, None] + np.arange(length)].astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length, _BASE, np.uint64)))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Five of 64 bits for each hash."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(5):
        out |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return out


class _Filters:
    """Blocked Bloom filters: for each length of word an array of 64-bit blocks; a word sets five bits in one of them."""

    def __init__(self, blocks: dict[int, int], part: int, parts: int):
        self.blocks, self.part, self.parts, self.masks = blocks, part, parts, {}

    def place(self, hashes: np.ndarray, length: int) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(self.blocks[length])).astype(np.int64)

    def known(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Where the sums of edited words may be of words in this part."""
        if length not in self.masks:
            return np.zeros(0, np.int64)
        hashes = mixed(sums)
        mine = np.flatnonzero((hashes >> np.uint64(30)) % np.uint64(self.parts) == self.part) if self.parts > 1 else np.arange(len(sums))
        bits = _bits(hashes[mine])
        return mine[(self.masks[length][self.place(hashes[mine], length)] & bits) == bits]

    def known_edits(self, words: pa.Array, alphabet: np.ndarray):
        """Pairs (number of a word, edited word) that may be in the vocabulary."""
        for length, at, letters in _by_length(words):
            powers = _powers(length)
            terms = letters * powers[:-1]
            total = terms.sum(axis=1)
            before = np.cumsum(terms, axis=1) - terms
            # Any letter of a run of equal ones can be deleted with the same result: only the last one is.
            row, i = np.nonzero(np.append(letters[:, 1:] != letters[:, :-1], np.ones((len(at), 1), bool), axis=1))
            less = before[row, i] + (total[row] - before[row, i] - terms[row, i]) * np.uint64(_INVERSE)
            for k in self.known(less, length - 1).tolist():
                yield int(at[row[k]]), int(i[k]), ""
            for letter in alphabet.tolist():
                row, i = np.nonzero(letters < letter)
                changed = total[row] + (np.uint64(letter) - letters[row, i]) * powers[i]
                for k in self.known(changed, length).tolist():
                    yield int(at[row[k]]), int(i[k]), chr(letter)


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions: ``word``, ``n``, ``near``, ``near_n``.

    ``vocabulary`` has each ``word`` once, with its count ``n``; it is read several times.
    """
    spark = vocabulary.sparkSession
    ship_package(spark)
    spread = vocabulary.select("word", "n").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    alphabet = np.array(sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), np.uint64)
    parts = -(-sum(counts.values()) * WORD_BITS // (8 * filter_bytes)) or 1
    blocks = {length: count * WORD_BITS // 64 // parts + 1 for length, count in counts.items()}

    def sign(batches):
        own = _Filters(blocks, 0, parts)
        for batch in batches:
            for length, _, letters in _by_length(batch.column(0)):
                hashes = mixed((letters * _powers(length)[:-1]).sum(axis=1))
                part = (hashes >> np.uint64(30)) % np.uint64(parts)
                columns = [np.full(len(hashes), length), part.astype(np.int64), own.place(hashes, length), _bits(hashes).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["length", "part", "block", "bits"])

    signed = vocabulary.select("word").mapInArrow(sign, "length long, part long, block long, bits long") \
        .groupBy("part", "length", "block").agg(F.bit_or("bits").alias("bits"))

    def search(part: int) -> DataFrame:
        filters = _Filters(blocks, part, parts)
        found = signed.filter(F.col("part") == part).select("length", "block", "bits").toArrow()
        length, block, bits = (c.to_numpy() for c in found.columns)
        for one in np.unique(length).tolist():
            filters.masks[one] = np.zeros(blocks[one], np.uint64)
            filters.masks[one][block[length == one]] = bits[length == one].view(np.uint64)
        shared = spark.sparkContext.broadcast(filters)

        def probe(batches):
            for batch in batches:
                edits = list(shared.value.known_edits(batch.column(0), alphabet))
                at = [e[0] for e in edits]
                words = batch.column(0).take(pa.array(at, pa.int64())).to_pylist()
                edited = [w[:i] + letter + w[i + 1:] for w, (_, i, letter) in zip(words, edits, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), batch.column(1).take(pa.array(at, pa.int64())), pa.array(edited, pa.string())], names=["a", "a_n", "b"])

        return spread.mapInArrow(probe, "a string, a_n long, b string")

    likely = search(0)
    for part in range(1, parts):
        likely = likely.unionAll(search(part))
    pairs = likely.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    ways = F.array(*[F.struct(F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")])
    return pairs.select(F.inline(ways))


def spelling_variants(docs: DataFrame, text_column: str = "text", shortest: int = 6, fewest: int = 5, times: int = 5, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """For each word of ``word_counts``: ``n_near``, the words one letter apart; ``form``, the most frequent of them (the first in order of
    code points among equals) if it occurs at least ``times`` as often, with its count ``form_n``; and ``root``, the last word that forms lead to.

    Words are runs of letters from A to Z and U+00C0 to U+00FF. NULL and empty texts have none; a table without words gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text_column, shortest, fewest).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words, filter_bytes).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")) \
        .withColumn("form", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.form"))) \
        .select("word", "n_near", "form", F.when(F.col("form").isNotNull(), -F.col("best.less")).alias("form_n")).checkpoint()
    # Each pass doubles how far a word has come on its way to its root.
    ways = near.filter("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not ways.agg(F.bool_or("moved")).first()[0]:
            break
        ways = ways.drop("moved")
    return words.join(near, "word", "left").join(ways.select("word", "root"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
