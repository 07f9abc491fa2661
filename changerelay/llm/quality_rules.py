"""Quality rules on words and lines, with DataFrame functions only.

Besides rules on one text, lines are judged across documents. A line that many documents of one host show (menus,
notices, cookie banners) is removed, and a document that loses most of its words that way is rejected.

Copies of one document are no sign of such a line: a page that was crawled a thousand times shows each of its lines a
thousand times. So equal texts count once, and a text counts only if it has enough words besides the lines that many
show: slightly edited copies of one page have not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.llm.text import SPACES, WORD, own_names, without
from changerelay.session import checkpoint_dir
from changerelay.sources.tables import BROADCAST_ROW_LIMIT, bounded_broadcast

SYMBOLS = r"[#*$%&|<>]"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


@own_names
def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds measures of each text (long), which replace columns of these names; a NULL text has no words:

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words within 5-word windows that the text has
    twice or more; and ``base_failed``: under 10 words, or over a fifth of them repeated.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    out = without(docs, *_MEASURES).withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_lines": lines})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    # Each window as its hash and its place. Sorted, equal windows are neighbours.
    n = F.size("_hashes")
    out = out.withColumn("_windows", F.sort_array(F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(n - 4, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, *[F.get("_hashes", i + j) for j in range(1, 5)]).alias("hash"), i.alias("place")))))
    same = lambda x, i: F.coalesce(F.get("_windows", i)["hash"] == x["hash"], F.lit(False))
    out = out.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_windows", lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["place"])))
    fresh = F.transform("_repeats", lambda p, i: F.least(F.lit(5), F.coalesce(F.get("_repeats", i + 1) - p, F.lit(5))))
    out = out.withColumn("n_repeat_words", F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Generated columns: a later filter on a plain one would be moved below the steps above and repeat them for every word.
    measures = F.struct(*_MEASURES[:-1], failed.alias("base_failed"))
    return out.select(*[F.col(f"`{c}`") for c in without(docs, *_MEASURES).columns], F.inline_outer(F.array(measures)))


def _normal(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACES, " "))))


def _host(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                 most_documents: int = 20, least_share: float = 0.3, most_share: float = 0.04) -> DataFrame:
    """For each document that has any: ``lines``, the hashes of its lines that over ``most_share`` of the
    different documents of its host show, and over ``most_documents`` of them, and ``words`` in them.

    Only documents count that have 10 words and ``least_share`` of their words in other lines. Lines are compared in
    lower case and with single spaces. Documents without a host are a host of their own.
    ``id`` and ``version``, a hash of the text, say which document it is.
    """
    checkpoint_dir(docs.sparkSession)
    lines = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), _host(host_column).alias("host"),
        F.transform(F.filter(F.split(text_column, "\n"), lambda x: x.rlike(WORD)),
                    lambda x, i: F.struct(x.alias("text"), F.regexp_count(x, F.lit(WORD)).alias("words"), i.alias("place"))).alias("every"))
    lines = lines.select("id", "version", "host", F.aggregate("every", F.lit(0), lambda n, x: n + x["words"]).alias("n_words"), F.inline("every")) \
        .select("id", "version", "host", "n_words", _normal(F.col("text")).alias("line"), "words", "place")
    # A share of the host, so that ordinary lines don't become common as the corpus grows.
    hosts = docs.filter(F.col(text_column).isNotNull()).select(_host(host_column).alias("host"), F.xxhash64(text_column).alias("version")) \
        .groupBy("host").agg(F.greatest(F.lit(most_documents), most_share * F.count_distinct("version")).alias("most"))
    often = lines.groupBy("host", "line").agg(F.count_distinct("version").alias("documents")).filter(F.col("documents") > most_documents) \
        .join(hosts, "host").filter("documents > most").select("host", "line", "most").checkpoint()
    # Few lines are that common; sent to all tasks, they spare the lines of a large host a shuffle into few of them.
    often = bounded_broadcast(often, BROADCAST_ROW_LIMIT)
    # Rows that repeat an id and its text show each of their lines at the same places, which count once.
    shown = lines.join(often, ["host", "line"]).dropDuplicates(["id", "version", "host", "line", "place"]) \
        .groupBy("id", "version", "host", "line").agg(F.sum("words").alias("words"), F.first("n_words").alias("n_words"), F.first("most").alias("most")).checkpoint()
    left = F.first("n_words") - F.sum("words")
    own = shown.groupBy("id", "version", "host").agg(((left >= 10) & (left >= least_share * F.first("n_words"))).alias("own")).filter("own")
    common = shown.join(own.select("version", "host").distinct(), ["version", "host"], "left_semi") \
        .groupBy("host", "line").agg(F.count_distinct("version").alias("documents"), F.first("most").alias("most")).filter("documents > most").select("host", "line").checkpoint()
    return shown.join(bounded_broadcast(common, BROADCAST_ROW_LIMIT), ["host", "line"]) \
        .groupBy("id", "version").agg(F.collect_list("line").alias("lines"), F.sum("words").alias("words"))


@own_names
def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                    most_documents: int = 20, least_share: float = 0.3, most_share: float = 0.04) -> DataFrame:
    """Adds the measures of ``text_measures`` and ``kept`` (boolean), which replace columns of these names.

    A document is kept unless it fails the base rules or, without its host's common lines, has under 10 words or under
    ``least_share`` of its words left. The text and its other columns stay as they are.
    """
    docs = without(docs, "kept")
    common = common_lines(docs, id_column, text_column, host_column, most_documents, least_share, most_share) \
        .select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("words").alias("_lost"))
    measured = text_measures(docs.withColumn("_own", F.xxhash64(text_column)), text_column)
    if text_column not in (id_column, host_column):
        measured = measured.drop(text_column)
    left = F.col("n_words") - F.coalesce("_lost", F.lit(0))
    return measured.join(common, (F.col("_own") == F.col("_version")) & F.col(id_column).eqNullSafe(F.col("_id")), "left") \
        .withColumn("kept", ~F.col("base_failed") & (left >= 10) & (left >= least_share * F.col("n_words"))) \
        .drop("_own", "_version", "_id", "_lost")


def clean_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                    most_documents: int = 20, least_share: float = 0.3, most_share: float = 0.04) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their hosts' common lines, in the columns given."""
    common = common_lines(docs, id_column, text_column, host_column, most_documents, least_share, most_share) \
        .select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("words").alias("_lost"), F.col("lines").alias("_common"))
    measured = text_measures(docs.select(F.struct(*docs.columns).alias("_given"), F.col(id_column).alias("_own_id"), F.col(text_column).alias("_text"),
                                         F.xxhash64(text_column).alias("_own")), "_text")
    left = F.col("n_words") - F.coalesce("_lost", F.lit(0))
    kept = measured.filter(~F.col("base_failed")).select("_given", "_own_id", "_own", "n_words") \
        .join(common, (F.col("_own") == F.col("_version")) & F.col("_own_id").eqNullSafe(F.col("_id")), "left") \
        .filter((left >= 10) & (left >= least_share * F.col("n_words")))
    text = F.col(f"_given.`{text_column}`")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_common", _normal(x))), "\n")
    return kept.select(*[F.when(F.col("_common").isNull(), text).otherwise(rest).alias(c) if c == text_column else F.col(f"_given.`{c}`").alias(c)
                         for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether the rules on single texts and on hosts' common lines keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return judge_documents(docs).select("doc_id", *_MEASURES, "kept")
