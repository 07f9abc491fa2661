"""Byte-level BPE encoding and decoding of whole texts.

BPE has a property that lets words share work: the encoding of any beginning of a word is the encoding of a shorter
beginning and one last token. So the distinct words of a batch are walked in sorted order, which is a depth-first walk
of their trie, and each node gets its last token once: the token that ends there and that BPE would keep apart from the
last token of the node it starts at. A word's encoding is read back from its end.

Two neighbouring tokens stay apart when no merge across their border comes before the merges that build them. Merges
were learned in order, so this is decided by comparing merge ranks along the right edge of the first token's merge tree
and the left edge of the second one's.
"""

from __future__ import annotations

import json
import os
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.llm.text import portions, shared_prefix, without
from changerelay.session import ship_package

#: How byte-level BPE cuts a text into words before merging: the pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose tokens a task remembers before it starts anew: a bound on memory, not on what is encoded.
MOST_WORDS = 200_000
#: Characters of text that are encoded at a time.
PORTION = 2_000_000

_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the letters from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level BPE vocabulary, from the text of its tokenizer file."""

    def __init__(self, tokenizer_json: str):
        given, letters = json.loads(tokenizer_json), _byte_letters()
        model = given["model"]
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        self._special_words = {k.encode(): v for k, v in self.special.items()}
        in_bytes = {w: bytes(letters[c] for c in w) for w in model["vocab"] if w not in self.special}
        self.tokens = {in_bytes[w]: i for w, i in model["vocab"].items() if w in in_bytes}
        self.spelling = [b""] * (1 + max([*self.tokens.values(), *self.special.values()]))
        for table in (self.tokens, self._special_words):
            for word, i in table.items():
                self.spelling[i] = word
        self.rank, made = {}, {}
        for r, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = model["vocab"][a], model["vocab"][b]
            self.rank[pair] = r
            made.setdefault(model["vocab"][a + b], (r, *pair))
        self.longest = max(map(len, self.tokens))
        self._left = {t: self._edge(t, made, 1) for t in self.tokens.values()}
        self._right = {t: self._edge(t, made, 2) for t in self.tokens.values()}
        self._apart: dict[int, bool] = {}
        self._cut = regex.compile(SPLIT)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @staticmethod
    def _edge(token: int, made: dict, side: int) -> list[tuple[int, int]]:
        """The tokens along one edge of a merge tree, each with the rank of the merge that takes it up."""
        out, taken = [], _NEVER
        while True:
            out.append((token, taken))
            if token not in made:
                return out
            taken, token = made[token][0], made[token][side]

    def apart(self, a: int, b: int) -> bool:
        """Whether BPE leaves the neighbours a and b as they are."""
        rank = self.rank.get
        known = self._apart[a << 20 | b] = not any(
            r is not None and r < up_x and r <= up_y
            for x, up_x in self._right[a] for y, up_y in self._left[b] for r in (rank((x, y)),))
        return known

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens end to end, and how many each has. Beginnings that words share are worked out once."""
        tokens, longest, known, apart = self.tokens, self.longest, self._apart, self.apart
        flat, count = array("i"), np.zeros(len(words), np.int64)
        order = sorted(range(len(words)), key=words.__getitem__)
        before, last, start = b"", [-1], [0]
        for k in order:
            word = words[k]
            if word in self._special_words:
                flat.append(self._special_words[word])
                count[k] = 1
                continue
            same = shared_prefix(before, word)
            del last[same + 1:], start[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for begin in range(end - longest if end > longest else 0, end):
                    piece = word[begin:end]
                    if piece in tokens:
                        token = tokens[piece]
                        if not begin or (known[pair] if (pair := last[begin] << 20 | token) in known else apart(last[begin], token)):
                            last.append(token)
                            start.append(begin)
                            break
                else:
                    raise ValueError(f"the vocabulary lacks bytes of {word[:end]!r}")
            before, at, had = word, len(word), len(flat)
            while at:
                flat.append(last[at])
                at = start[at]
            count[k] = len(flat) - had
        # Each word was read from its end, and words in sorted order.
        ends = np.cumsum(count[order])
        begin = np.zeros(len(words), np.int64)
        begin[order] = len(flat) - ends
        return gathered(np.frombuffer(flat, np.int32)[::-1] if flat else np.zeros(0, np.int32), begin, count), count

    def pieces(self, text: str) -> list[str]:
        """The text cut into the words that are encoded on their own; special tokens are pieces of their own."""
        if self._specials is None or not any(s in text for s in self.special):
            return self._cut.findall(text)
        return [p for part in self._specials.split(text) for p in ([part] if part in self.special else self._cut.findall(part))]


class _Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def gathered(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs values[start:start + count], end to end."""
    ends = np.cumsum(count)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)]


def _encoded(batches, model: BytePairs, text_column: str):
    index = None
    for batch in portions(batches, text_column, PORTION):
        if index is None or len(index) > MOST_WORDS:
            index, flat, count = _Numbered(), np.zeros(0, np.int32), np.zeros(0, np.int64)
        codes, known = [], len(index)
        for text in batch.column(batch.schema.get_field_index(text_column)):
            pieces = model.pieces(text.as_py() or "")
            codes.append(np.fromiter(map(index.__getitem__, pieces), np.int32, len(pieces)))
        new = model.encode_words([w.encode() for w in islice(index, known, None)])
        flat, count = np.concatenate([flat, new[0]]), np.concatenate([count, new[1]])
        begin = np.cumsum(count) - count
        sizes = [int(count[c].sum()) for c in codes]
        every = np.concatenate(codes)
        ids = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), pa.array(gathered(flat, begin[every], count[every])))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])


def _decoded(batches, model: BytePairs, ids_column: str):
    spelling = pa.array(model.spelling, pa.large_binary())
    for batch in batches:
        ids = batch.column(batch.schema.get_field_index(ids_column))
        letters = spelling.take(ids.flatten())
        ends = np.frombuffer(letters.buffers()[1], np.int64)[:len(letters) + 1] if len(letters) else np.zeros(1, np.int64)
        count = np.array([0 if x is None else x for x in ids.value_lengths().to_pylist()], dtype=np.int64)
        data = letters.buffers()[2] if len(letters) else None
        whole = data.to_pybytes() if data is not None else b""
        cuts = ends[np.append(0, np.cumsum(count))].tolist()
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])


def _added(docs: DataFrame, columns: dict[str, T.DataType], run) -> DataFrame:
    """The documents with columns that ``run`` adds to each batch."""
    ship_package(docs.sparkSession)
    docs = without(docs, *columns)
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *[T.StructField(n, k) for n, k in columns.items()]]))


def encode(docs: DataFrame, tokenizer_json: str, text_column: str = "text") -> DataFrame:
    """Adds ``ids`` (array of int): the tokens of the whole text, special tokens included where they are spelled out.

    ``tokenizer_json`` is the content of a tokenizer file. A NULL or empty text has no tokens. ``ids`` replaces a
    column of that name. Documents stay in their partitions; a batch's distinct words are all that is held.
    """
    return _added(docs, {"ids": T.ArrayType(T.IntegerType())}, lambda batches: _encoded(batches, BytePairs(tokenizer_json), text_column))


def decode(docs: DataFrame, tokenizer_json: str, ids_column: str = "ids") -> DataFrame:
    """Adds ``decoded`` (string): the text that the tokens spell, special tokens included.

    Bytes that aren't UTF-8, as from a cut sequence of tokens, become U+FFFD. NULL ids give an empty text.
    ``decoded`` replaces a column of that name.
    """
    return _added(docs, {"decoded": T.StringType()}, lambda batches: _decoded(batches, BytePairs(tokenizer_json), ids_column))


def encode_and_decode(docs: DataFrame, tokenizer_json: str, text_column: str = "text") -> DataFrame:
    """Adds ``ids`` and ``decoded`` as ``encode`` and ``decode`` do, in one pass."""
    def run(batches):
        pa.default_memory_pool().release_unused()  # a reused worker still holds what earlier tasks freed
        model = BytePairs(tokenizer_json)
        return _decoded(_encoded(batches, model, text_column), model, "ids")

    return _added(docs, {"ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}, run)


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its number of tokens, and SHA-256 of its token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
