"""Remove passages that an earlier document already holds.

A window is a run of consecutive words of one document. A word is removed when it lies in a window whose words
also stand, in the same order, in a document with a smaller id. Windows are judged on the input, not on what is left.

Documents are cut into blocks by id, so that "an earlier document" means an earlier block or an earlier place in the
same block, which a task sees whole. Between blocks, windows are compared in two passes:

1. Each block sends a sketch of its windows: the cells of one very wide count-min row that it fills, as compressed
   differences of about two bytes a window. Parts of the row are merged in parallel. The merged counts can only be too
   high, so a window whose cell is filled by one block is in no other. (For sketches this sparse, one wide row errs
   less than the minimum over several narrow ones of the same size.)
2. Only windows in cells filled by several blocks are grouped exactly, by a 96-bit hash. Each block learns which of its
   windows an earlier block holds.

A passage that a third of all documents share costs one entry in each block, in either pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.llm.text import (SPACES, Words, block_count, mixed, ordered_block, own_names, packed, sorted_distinct, unpacked,
                                  window_hashes, window_starts)
from changerelay.session import ship_package

_PIECE = "part int, block int, n int, cells binary"
_ANSWER = "block int, part int, pass int, n int, found binary"


def _cut(values: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of ``bits``-bit numbers begins in ascending ``values``."""
    edges = [math.ceil(i * 2**bits / parts) for i in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(values, np.array(edges, dtype=np.uint64)), [len(values)]])


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


class _Windows:
    """The windows of a block of documents, by hash."""

    def __init__(self, table: pa.Table, text: str, length: int):
        self.words = Words(table.column(text))
        self.starts = window_starts(self.words.first, length)
        self.known = self.words.hashes()
        self.hash = window_hashes(self.known[self.words.codes], length)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)

    def check(self, at: np.ndarray, length: int) -> np.ndarray:
        """A second hash of some windows, of 32 bits."""
        other = window_hashes(mixed(self.known + np.uint64(1))[self.words.codes], length)[self.starts[at]]
        return (other >> np.uint64(32)).astype(np.uint32)


def _among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which of the ascending ``values`` are in the ascending ``some``."""
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values


def _repeats_before(windows: np.ndarray, document: np.ndarray, order: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Windows that stand in a document of smaller ``order`` in the same block, or are among ``held``."""
    by = np.argsort(windows)
    same = windows[by]
    new = np.append(True, same[1:] != same[:-1]) if len(same) else np.zeros(0, bool)
    rank = order[document[by]]
    least = np.minimum.reduceat(rank, np.flatnonzero(new))[np.cumsum(new) - 1] if len(same) else rank
    out = np.zeros(len(windows), dtype=bool)
    out[by] = (rank > least) | _among(same, held) if len(held) else rank > least
    return out


def _kept(data: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """The text without its removed words and the spaces after them. ``starts`` and ``gone`` are by word."""
    edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    at = [*starts.tolist(), len(data)]
    out, since = [], 0
    for a, b in edge.reshape(-1, 2).tolist():
        out.append(data[since:at[a]])
        since = at[b]
    return b"".join([*out, data[since:]])


@own_names
def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 13,
                             block_chars: int = 16_000_000) -> DataFrame:
    """Documents without the words of passages that a document with a smaller id holds.

    Returns the given columns with the shortened text, and ``n_words`` and ``n_removed`` (long), which replace columns
    of these names. Spaces around kept words stay as they were. A NULL text has no words and stays NULL. A NULL id
    counts as larger than all others; rows with equal ids, and those without one, don't remove each other's words.
    ``block_chars`` bounds what a task holds at a time, except for a single longer text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "n_removed")])
    blocks = block_count(docs, text_column, block_chars)
    dealt = docs.withColumn("_block", ordered_block(docs, id_column, blocks))
    texts = dealt.select("_block", id_column, text_column) if len(docs.columns) > 2 else dealt
    # Two cells in a hundred hold different windows by chance: a word has six characters or so, and begins a window.
    bits = min(60, 26 + max(0, math.ceil(math.log2(blocks * block_chars / 2**22))))

    def sketch(table: pa.Table) -> pa.Table:
        cells = sorted_distinct(_Windows(table, text_column, window).hash >> np.uint64(64 - bits))
        at = _cut(cells, bits, blocks)
        block = table.column("_block")[0].as_py()
        return pa.Table.from_pylist([{"part": i, "block": block, "n": int(b - a), "cells": packed(cells[a:b])}
                                     for i, (a, b) in enumerate(zip(at, at[1:], strict=False)) if b > a], pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("cells", pa.binary())]))

    answer = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("pass", pa.int32()), ("n", pa.int32()), ("found", pa.binary())])

    def merge(table: pa.Table) -> pa.Table:
        """Which cells of each block's sketch another block fills as well."""
        rows = table.to_pylist()
        cells = [unpacked(r["cells"], r["n"]) for r in rows]
        every = np.sort(np.concatenate(cells))
        shared = sorted_distinct(every[1:][every[1:] == every[:-1]])
        return pa.Table.from_pylist([{"block": r["block"], "part": r["part"], "pass": 1, "n": len(found), "found": packed(found)}
                                     for r, c in zip(rows, cells, strict=True) if len(found := c[np.isin(c, shared, assume_unique=True)])], answer)

    def candidates(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        """The block's windows in shared cells, with a longer hash."""
        empty = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hash", pa.binary()), ("check", pa.binary())])
        if not table.num_rows or not answers.num_rows:
            return empty.empty_table()
        windows = _Windows(table, text_column, window)
        shared = np.concatenate([unpacked(r["found"], r["n"]) for r in sorted(answers.to_pylist(), key=lambda r: r["part"])])
        by = np.argsort(windows.hash)
        by = by[_among(windows.hash[by] >> np.uint64(64 - bits), shared)]
        hashes, checks = windows.hash[by], windows.check(by, window)
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1]))
        hashes, checks = hashes[new], checks[new]
        at = _cut(hashes, 64, blocks)
        block = table.column("_block")[0].as_py()
        return pa.Table.from_pylist([{"part": i, "block": block, "hash": hashes[a:b].tobytes(), "check": checks[a:b].tobytes()}
                                     for i, (a, b) in enumerate(zip(at, at[1:], strict=False)) if b > a], empty)

    def settle(table: pa.Table) -> pa.Table:
        """Which of each block's windows an earlier block holds."""
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        hashes = [np.frombuffer(r["hash"], np.uint64) for r in rows]
        every, checks = np.concatenate(hashes), np.concatenate([np.frombuffer(r["check"], np.uint32) for r in rows])
        by = np.lexsort((checks, every))
        later = np.zeros(len(every), dtype=bool)
        later[by[1:]] = (every[by[1:]] == every[by[:-1]]) & (checks[by[1:]] == checks[by[:-1]])
        cuts = np.cumsum([0, *map(len, hashes)])
        return pa.Table.from_pylist([{"block": r["block"], "part": r["part"], "pass": 2, "n": len(found), "found": packed(found)}
                                     for r, h, a in zip(rows, hashes, cuts, strict=False) if len(found := h[later[a:a + len(h)]])], answer)

    fields = [f for f in dealt.schema.fields if f.name != "_block"]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(table, text_column, window)
        words = windows.words
        ids = table.column(id_column)
        order = np.unique(ids.fill_null(2**63 - 1).to_numpy(), return_inverse=True)[1]
        held = np.concatenate([np.zeros(0, np.uint64), *(unpacked(r["found"], r["n"]) for r in sorted(answers.to_pylist(), key=lambda r: r["part"]))])
        gone = _repeats_before(windows.hash, words.documents()[windows.starts], order, held)
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        at = windows.starts[gone]
        cover[at] += 1
        cover[at + window] -= 1
        covered = np.cumsum(cover[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(covered))[words.first]) if len(words) else np.zeros(table.num_rows, np.int64)
        texts = table.column(text_column).to_pylist()
        for d in np.flatnonzero(removed).tolist():
            a, b, since = words.first[d], words.first[d + 1], words.offsets[d]
            texts[d] = _kept(words.data[since:words.offsets[d + 1]].tobytes(), words.starts[a:b] - since, covered[a:b]).decode()
        place = table.column_names.index(text_column)
        table = table.set_column(place, table.field(place), pa.chunked_array([pa.array(texts, table.field(place).type)]))
        return table.drop_columns(["_block"]).append_column("n_words", pa.array(np.diff(words.first), pa.int64())) \
            .append_column("n_removed", pa.array(removed, pa.int64()))

    shared = texts.groupBy("_block").applyInArrow(sketch, _PIECE).groupBy("part").applyInArrow(merge, _ANSWER)
    asked = texts.groupBy("_block").cogroup(shared.groupBy("block")).applyInArrow(
        candidates, "part int, block int, hash binary, check binary")
    held = asked.groupBy("part").applyInArrow(settle, _ANSWER)
    return dealt.groupBy("_block").cogroup(held.groupBy("block")).applyInArrow(remove, schema)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many words it has, how many stand in a passage of 13 words that an earlier document
    holds, and the SHA-256 of the words that stay, joined by one space."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    joined = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "), r"^ | \z", "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
