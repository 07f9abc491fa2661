"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit, a logistic classifier on hashed byte n-grams tells the languages
that have it from those that don't. A text gets the language whose codeword fits best, weighing each bit by its
classifier's loss, so that a few wrong or unsure bits are outvoted. A text that fits two codewords about equally is
flagged as ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.llm.features import byte_grams, id_remainder
from changerelay.llm.text import own_names, portions, without
from changerelay.session import ship_package

UNKNOWN = "und"
_BUCKETS = 2048


def codewords(classes: int) -> np.ndarray:
    """A row of +1 and -1 for each class, far from all other rows.

    Up to five classes have every possible split of the classes as a bit; more have the best of many random codes.
    """
    if classes <= 5:
        splits = np.arange(1, max(2, 2 ** (classes - 1)))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(classes)))
    codes = [rng.choice([-1, 1], (classes, bits)) for _ in range(200)]
    return max(codes, key=lambda c: bits - (c @ c.T - 2 * bits * np.eye(classes)).max())


class LanguageModel:
    """Classifiers for the bits of the codewords, fitted to rows of ``byte_grams`` and their languages."""

    def __init__(self, features: np.ndarray, languages: list[str], steps: int = 300):
        self.languages = sorted(set(languages))
        self.codes = codewords(len(self.languages))
        place = np.array([self.languages.index(x) for x in languages])
        wanted = self.codes[place]
        # Each language counts alike, however many texts it has.
        weight = (1 / np.bincount(place) / len(self.languages))[place][:, None]
        self.weights = np.zeros((features.shape[1] + 1, wanted.shape[1]), dtype=np.float32)
        rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
        ahead, rate = self.weights, 4.0
        for step in range(steps):
            slope = -wanted * weight / (1 + np.exp(wanted * (rows @ ahead)))
            new = ahead - rate * (rows.T @ slope + 1e-5 * ahead)
            ahead, self.weights = new + step / (step + 3) * (new - self.weights), new
        self.weights = self.weights.astype(np.float32)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row the place of its language, how sure that is (0 to 1), and whether a second one fits about as well."""
        margin = features @ self.weights[:-1] + self.weights[-1]
        fit = -np.logaddexp(0, -margin[:, None, :] * self.codes[None]).sum(axis=2)
        best = fit.argmax(axis=1)
        share = np.exp(fit - fit.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        top = share[np.arange(len(best)), best]
        return best, top, top < 0.6


def fit_language_model(docs: DataFrame, text_column: str, language_column: str, each: int = 500) -> LanguageModel | None:
    """A model from about ``each`` texts of every language, those whose hash is smallest; None if no text has one."""
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).filter(
        "language is not null and text is not null")
    # Copies are picked or left together, so a language's share follows from its different texts.
    count = {r["language"]: r["n"] for r in labelled.groupBy("language").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not count:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in count.items() for x in (k, each / n)]), F.col("language"))
    picked = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches):
        for batch in portions(batches, "text"):
            rows = [r.tobytes() for r in byte_grams(batch.column(0), _BUCKETS).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], names=["language", "row"])

    # Copies have one hash and count once: a text that a third of all rows repeat doesn't fill the sample.
    rows = picked.mapInArrow(run, "language string, row binary").groupBy("language", "row").agg(F.lit(1)).limit(4 * each * len(count)).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["language"], bytes(r["row"])))
    return LanguageModel(np.array([np.frombuffer(r["row"], np.float16) for r in rows], dtype=np.float32), [r["language"] for r in rows])


@own_names
def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred`` (string), ``score`` (double, 0 to 1) and ``ambiguous`` (boolean), which replace columns of these names.

    A text that is NULL or has no letter gets ``und`` with score 0, as does every text when there is no model.
    """
    ship_package(docs.sparkSession)
    docs = without(docs, "lang_pred", "score", "ambiguous")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())])

    def run(batches):
        for batch in portions(batches, text_column):
            letter = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            names, score, unsure = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=bool)
            if model is not None:
                best, top, close = model.predict(byte_grams(batch.column(batch.schema.get_field_index(text_column)), _BUCKETS))
                names[letter] = np.array(model.languages, dtype=object)[best[letter]]
                score[letter], unsure[letter] = top[letter], close[letter]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(unsure)], names=schema.names)

    return docs.withColumn("_letter", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    model = fit_language_model(docs.filter("not held_out"), "text", "lang")
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")
