"""Numeric features of whole texts for small classifiers, computed in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from changerelay.llm.text import Words, text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[48:58] = 48


def id_remainder(id_column: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a fixed split of the documents. A NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % parts


def byte_grams(column: pa.Array, buckets: int, longest: int = 3) -> np.ndarray:
    """For each text, square roots of the shares of its byte sequences of up to ``longest`` bytes, hashed to ``buckets``.

    Case and digits are ignored. Each row has length 1; that of an empty text is zero.
    """
    data, offsets = text_bytes(column)
    out = np.zeros((len(offsets) - 1, buckets), dtype=np.float32)
    first = 0
    while first < len(out):
        last = max(first + 1, min(first + 256, int(np.searchsorted(offsets, offsets[first] + (1 << 19), "right")) - 1))
        rows = _LOWER[data[offsets[first]:offsets[last]]].astype(np.uint32)
        text = np.repeat(np.arange(last - first, dtype=np.int64), np.diff(offsets[first:last + 1]))
        count = np.zeros((last - first) * buckets)
        code = np.zeros(len(rows), dtype=np.uint32)
        for n in range(1, min(longest, len(rows)) + 1):
            code = (code[:len(rows) - n + 1] if n > 1 else code) * np.uint32(0x01000193) + rows[n - 1:] + np.uint32(n * 977)
            spread = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            at = (spread >> np.uint32(8)) % np.uint32(buckets) + text[:len(code)] * buckets
            whole = text[:len(code)] == text[n - 1:]
            count += np.bincount(at if whole.all() else at[whole], minlength=len(count))
        part = np.sqrt(count.reshape(last - first, buckets))
        out[first:last] = part / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
        first = last
    return out


#: What text_shape() measures, in order.
SHAPE = ("log words", "letters a word", "upper case", "digits", "marks", "symbols", "bytes beyond ASCII", "distinct words for length",
         "commonest word", "words equal to the one before", "sentence ends", "words of one letter")


def text_shape(column: pa.Array) -> np.ndarray:
    """For each text, the figures that SHAPE names, most of them shares of its letters or words."""
    words = Words(column)
    n, each, document = len(words.offsets) - 1, np.diff(words.first).astype(float), words.documents()
    kinds = np.zeros(256, dtype=np.int64)
    kinds[65:91], kinds[48:58], kinds[128:] = 1, 2, 5
    kinds[[ord(c) for c in "!?:;\"'()-/"]] = 3
    kinds[[ord(c) for c in "#*$%&|<>@^~_={}[]\\+"]] = 4
    kinds[[ord(c) for c in ".!?"]] += 6
    share = np.zeros((n, 12))
    for d in range(n):
        share[d] = np.bincount(kinds[words.data[words.offsets[d]:words.offsets[d + 1]]], minlength=12)[:12]
    letters = np.maximum(np.bincount(document, (words.ends - words.starts), n), 1)
    pair = np.sort(document * np.int64(len(words.distinct) + 1) + words.codes)
    new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
    times, of = np.diff(np.append(new, len(pair))), pair[new] // (len(words.distinct) + 1)
    most = np.zeros(n)
    np.maximum.at(most, of, times)
    again = np.append(False, (words.codes[1:] == words.codes[:-1]) & (document[1:] == document[:-1])) if len(words) else np.zeros(0, bool)
    some = np.maximum(each, 1)
    return np.column_stack([
        np.log1p(each), letters / some, share[:, 1] / letters, share[:, 2] / letters, (share[:, 3] + share[:, 9]) / letters, share[:, 4] / letters,
        share[:, 5] / letters, np.bincount(of, minlength=n) / some ** 0.8, most / some, np.bincount(document, again, n) / some,
        (share[:, 6] + share[:, 9]) / some, np.bincount(document, (words.ends - words.starts) == 1, n) / some]).astype(np.float32)
