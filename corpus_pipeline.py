"""Raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the table that the one before it has written and works on all of it. ``run`` applies them to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changerelay.llm.byte_pairs import encode_and_decode, vocabulary
from changerelay.llm.near_duplicates import drop_near_duplicates
from changerelay.llm.quality_rules import clean_documents
from changerelay.llm.repeated_passages import remove_repeated_passages
from changerelay.llm.source_mixing import mixed_corpus
from changerelay.session import scratch_location


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with ``n_chars`` true to their new text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents by the quality rules, and removes lines common to many documents of a source from the others."""
    return _measured(clean_documents(docs), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 13 words or more that an earlier document holds."""
    return _measured(remove_repeated_passages(docs), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out or repeats documents until the sources meet their target weights."""
    return mixed_corpus(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, their number, and whether they decode to the text again."""
    coded = encode_and_decode(docs.select("doc_id", "source", "text"), vocabulary())
    return coded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the finished corpus. Each stage's table is written to the shared checkpoint folder."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), scratch_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
