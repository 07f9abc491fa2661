"""Words of whole texts as numpy arrays, and documents dealt into blocks of bounded size."""

from __future__ import annotations

import math
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a longest run of characters other than space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, end to end, and where each text begins (one entry more than texts). NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _slices(offsets: np.ndarray, size: int = 1 << 19) -> list[tuple[int, int]]:
    """Runs of whole texts of about ``size`` bytes: arrays that stay in the processor's cache."""
    cuts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)) if len(offsets) > 1 else np.zeros(0, np.int64)
    return list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(offsets) - 1], strict=True)) if len(cuts) else []


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Words:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text d are those from ``first[d]`` to
    ``first[d + 1]``; ``codes`` numbers equal words alike, and ``distinct`` lists the different words by code.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        self.data, self.offsets = text_bytes(column)
        parts = [self._split(a, b, lower) for a, b in _slices(self.offsets)]
        self.starts, self.ends = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in (0, 1))
        letters = np.concatenate([p[2] for p in parts]) if parts else np.zeros(0, np.uint8)
        self.first = np.searchsorted(self.starts, self.offsets)
        cuts = np.zeros(len(self.starts) + 1, dtype=np.int64)
        np.cumsum(self.ends - self.starts, out=cuts[1:])
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        self.codes, self.distinct = np.asarray(coded.indices), coded.dictionary

    def _split(self, a: int, b: int, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words of texts a to b - 1, and their letters without the spaces."""
        base, data = self.offsets[a], self.data[self.offsets[a]:self.offsets[b]]
        inside = ~_IS_SPACE[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        bounds = self.offsets[a + 1:b] - base
        at = bounds[bounds < len(inside)]
        begins[at] |= inside[at]
        at = bounds[bounds > 0] - 1
        stops[at] |= inside[at]
        letters = data[inside]
        if lower:
            letters += ((letters >= 65) & (letters <= 90)).view(np.uint8) * np.uint8(32)
        return np.flatnonzero(begins) + base, np.flatnonzero(stops) + 1 + base, letters

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, key: str = "corpus words one") -> np.ndarray:
        """64-bit hash of each distinct word, by code; ``key`` (16 characters) selects the hash function."""
        words = np.asarray(self.distinct.to_pylist(), dtype=object)
        return pd.util.hash_array(words, hash_key=key, categorize=False) if len(words) else np.zeros(0, dtype=np.uint64)

    def documents(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive entries; entry i covers i to i + length - 1."""
    n = len(word_hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(length):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += word_hashes[j:j + n]
    return mixed(out)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a window of ``length`` words lies within one text, given where each text's words begin."""
    n = int(first[-1])
    whole = np.zeros(n + 1, dtype=np.int64)
    last = np.maximum(first[1:] - length + 1, first[:-1])
    np.add.at(whole, first[:-1], 1)
    np.add.at(whole, last, -1)
    return np.flatnonzero(np.cumsum(whole[:-1]) > 0)


def block_count(docs: DataFrame, text: str, chars: int) -> int:
    """How many blocks of about ``chars`` characters the texts fill."""
    total = docs.agg(F.sum(F.length(text))).first()[0] or 0
    return max(1, math.ceil(total / chars))


def ordered_block(docs: DataFrame, key: str, blocks: int) -> Column:
    """Number of the block that a row falls into when rows are cut into ``blocks`` ranges of about equal count by ``key``.

    A smaller key never has a larger block, and equal keys share one. NULL goes to the last block. The cut points
    are approximate quantiles of the whole table, found by a comparison on two levels.
    """
    cuts = docs.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] if blocks > 1 else None
    cuts = sorted(set(cuts or []))
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    groups = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    value = F.col(key)

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut <= value))

    group = F.greatest(passed(F.lit([g[0] for g in groups])) - 1, F.lit(0))
    within = passed(F.get(F.array(*[F.lit(g) for g in groups]), group))
    return F.when(value.isNull(), F.lit(len(cuts))).otherwise(group * step + within).cast("int")


def packed(values: np.ndarray) -> bytes:
    """Ascending unsigned integers, as compressed differences."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    """The integers that packed() was given."""
    raw = pa.decompress(data, decompressed_size=8 * count, codec="zstd", asbytes=True)
    steps = np.frombuffer(raw, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def portions(batches, text: str, size: int = 8_000_000):
    """The batches cut so that each holds about ``size`` characters of text at most, or a single longer text."""
    for batch in batches:
        filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(filled // size)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def shared_prefix(a, b) -> int:
    """Length of the longest common beginning of two sequences."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    for i in range(n):
        if a[i] != b[i]:
            return i
    return n


def without(docs: DataFrame, *names: str) -> DataFrame:
    """The table without columns of these names, whatever their case: an operator's results replace them."""
    return docs.drop(*[c for c in docs.columns if c.lower() in names])


def own_names(operator):
    """Frees column names that begin with ``_`` for an operator's own use: given columns of such names are set aside under others meanwhile."""
    @wraps(operator)
    def run(docs: DataFrame, *values, **options) -> DataFrame:
        free = "given "
        while any(c.startswith(free) for c in docs.columns):
            free += "given "
        aside = {c: free + c for c in docs.columns if c.startswith("_")}
        if not aside:
            return operator(docs, *values, **options)
        renamed = lambda value: aside.get(value, value) if isinstance(value, str) else value
        out = operator(docs.withColumnsRenamed(aside), *map(renamed, values), **{k: renamed(v) for k, v in options.items()})
        return out.withColumnsRenamed({new: old for old, new in aside.items()})
    return run
