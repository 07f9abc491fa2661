"""Quality scores learned from trusted texts and unlabelled ones.

Positive-unlabelled learning needs no examples of bad text. With the share of good texts among all (the class prior),
the loss on bad texts is the loss on unlabelled texts minus the part that good ones among them cause. A flexible model
can drive that difference below zero by learning its positives by heart; the non-negative risk stops there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.llm.features import byte_grams, id_remainder, text_shape
from changerelay.llm.text import portions, without
from changerelay.session import ship_package

_BUCKETS = 256


def text_features(column: pa.Array) -> np.ndarray:
    return np.hstack([text_shape(column), byte_grams(column, _BUCKETS, 2)])


class QualityModel:
    """A network with one hidden layer, fitted by the non-negative risk for positive and unlabelled rows."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 1500, batch: int = 512):
        rng = np.random.default_rng(7)
        every = np.vstack([positive, unlabelled])
        self.middle, self.spread = every.mean(axis=0), every.std(axis=0) + 1e-3
        positive, unlabelled = self._scaled(positive), self._scaled(unlabelled)
        self.layers = [rng.normal(0, 0.5 / np.sqrt(every.shape[1]), (every.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32),
                       rng.normal(0, 1 / np.sqrt(hidden), hidden).astype(np.float32), np.float32(0)]
        mean, square = [0.0] * 4, [0.0] * 4
        average = [x * 0 for x in self.layers]
        for step in range(1, steps + 1):
            p, u = (x[rng.integers(0, len(x), batch)] for x in (positive, unlabelled))
            rows = np.vstack([p, u])
            inner = np.tanh(rows @ self.layers[0] + self.layers[1])
            score = inner @ self.layers[2] + self.layers[3]
            chance = 1 / (1 + np.exp(-score))
            as_bad = np.logaddexp(0, score)
            bad = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
            # Loss on good rows, and on bad ones; where the latter has turned negative, step back from it instead.
            on_bad = np.concatenate([-prior * chance[:batch], chance[batch:]]) / batch
            slope = np.concatenate([-prior * (1 - chance[:batch]), np.zeros(batch)]) / batch + on_bad if bad >= 0 else -on_bad
            slope = slope.astype(np.float32)
            back = slope[:, None] * self.layers[2] * (1 - inner * inner)
            slopes = [rows.T @ back + 1e-4 * self.layers[0], back.sum(axis=0), inner.T @ slope + 1e-4 * self.layers[2], slope.sum()]
            for i, g in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                self.layers[i] = self.layers[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
                if step > steps // 2:
                    average[i] = average[i] + self.layers[i] / (steps - steps // 2)
        self.layers = average

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -8, 8).astype(np.float32)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability (0 to 1) that each text is good."""
        inner = np.tanh(self._scaled(rows) @ self.layers[0] + self.layers[1])
        return 1 / (1 + np.exp(-(inner @ self.layers[2] + self.layers[3]).astype(float)))


def _sample(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of the documents of ``most`` ids, those with the smallest hash; rows that repeat an id count once."""
    picked = ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most)

    def run(batches):
        for batch in portions(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in text_features(batch.column(1))], pa.binary())], names=["id", "row"])

    # At most ``most`` ids of 8 bytes are broadcast.
    rows = docs.join(F.broadcast(picked), "id").select("id", "text").mapInArrow(run, "id long, row binary") \
        .groupBy("id").agg(F.min("row").alias("row")).orderBy("id").collect()
    return np.array([np.frombuffer(r["row"], np.float32) for r in rows], dtype=np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                      positives: int = 4000, unlabelled: int = 8000) -> QualityModel | None:
    """A model from up to ``positives`` documents labelled 1 and ``unlabelled`` others; None if there are none of either.

    The class prior is the share of 1 among all labels. A document whose labels disagree counts as 0.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marks = labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id")) \
        .agg(F.min(label_column).alias("good"))
    prior = marks.agg(F.avg("good")).first()[0]
    if not prior:
        return None
    good = _sample(texts, marks.filter("good = 1"), positives)
    every = _sample(texts, texts.filter("id is not null"), unlabelled)
    return QualityModel(good, every, min(prior, 0.99)) if len(good) and len(every) else None


def score_quality(docs: DataFrame, model: QualityModel | None, text_column: str = "text", least: float = 0.7) -> DataFrame:
    """Adds ``score`` (double, 0 to 1, higher for better texts) and ``predicted`` (int, 1 from ``least`` up), which replace
    columns of these names. A NULL text is scored as an empty one; without a model, every score is 0.5."""
    ship_package(docs.sparkSession)
    docs = without(docs, "score", "predicted")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def run(batches):
        for batch in portions(batches, text_column):
            texts = batch.column(batch.schema.get_field_index(text_column))
            score = np.full(batch.num_rows, 0.5) if model is None else model.score(text_features(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= least).astype(np.int32))], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").withColumn("held_out", id_remainder("doc_id", 4) == 2)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").filter(id_remainder("doc_id", 4) != 2)
    model = fit_quality_model(docs.filter("not held_out"), labels)
    return score_quality(docs, model).drop("text")
