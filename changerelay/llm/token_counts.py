"""Count the tokens of whole texts under a unigram tokenizer, without writing tokens.

A unigram tokenizer splits a word into the pieces whose log-probabilities add up to most. The best score of each
beginning of a word follows from those of shorter beginnings, so words that begin alike share that work: a batch's
distinct words are walked in sorted order, a depth-first walk of their trie, and every node is scored once. Where a
word ends, its number of pieces is stored; a text's count is a sum over its words.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changerelay.llm.text import Words, portions, shared_prefix, without
from changerelay.session import ship_package

#: Stands before every word, in place of the spaces.
SPACE_MARK = "▁"
#: Words whose counts a task remembers before it starts anew.
MOST_WORDS = 500_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's pieces.

    The vocabulary lists its pieces by falling frequency and has no probabilities, so they follow Zipf's law by rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    return {p: -math.log(r + 1) - total for r, p in enumerate(pieces)}


class UnigramCounter:
    """Counts pieces of words. A character in no piece costs 10 more than the rarest piece and counts as its bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores))
        self.unknown = min(scores.values()) - 10

    def count(self, words: list[str]) -> np.ndarray:
        scores, longest, unknown = self.scores, self.longest, self.unknown
        out = np.zeros(len(words), dtype=np.int64)
        before, best, pieces = "", [0.0], [0]
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = words[k]
            same = shared_prefix(before, word)
            del best[same + 1:], pieces[same + 1:]
            for end in range(same + 1, len(word) + 1):
                top, number = best[end - 1] + unknown, -1
                for begin in range(end - longest if end > longest else 0, end):
                    piece = word[begin:end]
                    if piece in scores and (score := best[begin] + scores[piece]) > top:
                        top, number = score, pieces[begin] + 1
                best.append(top)
                pieces.append(number if number > 0 else pieces[end - 1] + len(word[end - 1].encode()))
            before, out[k] = word, pieces[len(word)]
        return out


def count_tokens(docs: DataFrame, scores: dict[str, float], text_column: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``n_tokens`` (long) of each whole text, which replace columns of these names. A NULL text has none."""
    ship_package(docs.sparkSession)
    docs = without(docs, "n_words", "n_tokens")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches):
        counter, known = UnigramCounter(scores), {}
        for batch in portions(batches, text_column):
            words = Words(batch.column(batch.schema.get_field_index(text_column)))
            distinct = words.distinct.to_pylist()
            if len(known) > MOST_WORDS:
                known = {}
            new = [w for w in distinct if w not in known]
            known.update(zip(new, counter.count([SPACE_MARK + w.decode() for w in new]).tolist(), strict=True))
            each = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))[words.codes]
            total = np.diff(np.append(0, np.cumsum(each))[words.first])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(words.first), pa.int64()), pa.array(total, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and tokens every document has, with the 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), scores).drop("text")
