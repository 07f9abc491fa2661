"""Parts of JSON texts exactly as they are written.

Spark's parser writes numbers and nested values anew (``1.50`` becomes ``1.5``) and gives up on a text that breaks off. Where that
matters, these functions cut the text instead; Python's own parser finds where each value ends.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"[ \t\r\n]*")


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=str, parse_float=str)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def object_members(text: str | None) -> dict[str, str] | None:
    """The members of a JSON object: strings decoded, other values as written, null left out; a repeated name keeps its last value.

    None if ``text`` is not exactly one valid object.
    """
    if text is None:
        return None
    found = {}
    try:
        at = _skip(text, 0)
        if text[at] != "{":
            return None
        at = _skip(text, at + 1)
        while text[at] != "}":
            if text[at] != '"':
                return None
            name, at = _DECODER.raw_decode(text, at)
            at = _skip(text, at)
            if text[at] != ":":
                return None
            start = _skip(text, at + 1)
            value, end = _DECODER.raw_decode(text, start)
            found[name] = None if value is None else value if text[start] == '"' else text[start:end]
            at = _skip(text, end)
            if text[at] == ",":
                at = _skip(text, at + 1)
                if text[at] == "}":
                    return None
            elif text[at] != "}":
                return None
        if _skip(text, at + 1) != len(text):
            return None
    except (ValueError, IndexError, RecursionError):
        return None
    return {name: value for name, value in found.items() if value is not None}


def intact_objects(text: str | None) -> str | None:
    """A JSON array of the complete objects with which the array ``text`` starts, up to the first thing that is none.

    None if ``text`` doesn't start as an array.
    """
    if text is None:
        return None
    start = at = _skip(text, 0)
    if text[at:at + 1] != "[":
        return None
    end = start + 1
    try:
        at = _skip(text, at + 1)
        while text[at] == "{":
            _, end = _DECODER.raw_decode(text, at)
            at = _skip(text, end)
            if text[at] != ",":
                break
            at = _skip(text, at + 1)
    except (ValueError, IndexError, RecursionError):
        pass
    return text[start:end] + "]"


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def members(texts: pd.Series) -> pd.Series:
    """``object_members`` of a column."""
    return texts.map(object_members)


@F.pandas_udf(T.StringType())
def intact_part(texts: pd.Series) -> pd.Series:
    """``intact_objects`` of a column."""
    return texts.map(intact_objects)
