"""JSON wire format: strict payload validation and typed field conversion.

Everything here is built from Spark's own JSON functions, so parsing runs in
the JVM inside whole-stage code generation.

Validation.  ``from_json`` reads the first JSON value and ignores what follows
it, so a payload is parsed twice more inside wrappers: inside ``[...]`` it
must give exactly one element (this rejects trailing text, and ``[1],[2]``),
and inside ``{"v": ...}`` it must parse too (this rejects a stray ``]`` after
a complete value, which the array wrapper accepts).  Between them every text
that is not exactly one JSON object or array is rejected.  Parsing is strict:
no single quotes, no NaN or Infinity, no leading zeros, no comments.

Nearly all change batches are arrays of objects.  ``marked_objects`` validates
and decodes these in a single parse; only other payloads take the way above.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.functions.keys import GUID_PATTERN

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

WHITE_SPACE = " \t\r\n"
# Made anew in every process, so no received payload holds it.
END_MARK = uuid.uuid4().hex
INTEGER_PATTERN = r"^-?[0-9]+\z"
# YYYY-MM-DDTHH:MM:SS with up to 7 fraction digits.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?\z"
# Where a JSON string starts with "{" or an escape, as a key or an element of an array.
SUSPECT_STRING = r'[\[,]\s*"\s*[{\\]'
JSON_STRING = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _strip_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def _starts_with(c: Column, text: str) -> Column:
    """Whether ``c`` starts with ``text`` after white space."""
    return F.ltrim(c, F.lit(WHITE_SPACE)).startswith(text)


def payload_is_valid(payload: Column) -> Column:
    """True when the whole text, ignoring surrounding white space, is one JSON object or array."""
    starts = _starts_with(payload, "[") | _starts_with(payload, "{")
    in_array = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")),
                            T.MapType(T.StringType(), T.StringType()), STRICT_JSON)
    return F.coalesce(
        payload.isNotNull() & starts & in_array.isNotNull() & (F.size(in_array) == 1) & in_object.isNotNull(),
        F.lit(False))


def payload_elements(payload: Column) -> Column:
    """The elements of a valid payload as raw JSON texts; a lone object is one element.

    A JSON string comes out without its quotes, so one that starts with ``{`` would look like an object.  Payloads that
    may hold such strings are read a second time with all their strings emptied: what still starts with ``{`` is an
    object, whatever its keys, and other elements become NULL.
    """
    texts = F.from_json(payload, T.ArrayType(T.StringType()), STRICT_JSON)
    emptied = F.from_json(F.regexp_replace(payload, JSON_STRING, '""'), T.ArrayType(T.StringType()), STRICT_JSON)
    objects = F.zip_with(texts, emptied, lambda t, e: F.when(e.startswith("{"), t))
    return (F.when(_starts_with(payload, "{"), F.array(_strip_ws(payload)))
            .when(payload.rlike(SUSPECT_STRING), objects)
            .otherwise(texts))


def marked_objects(payload: Column, keys: list[str]) -> Column:
    """The payload parsed as an array of objects (structs of raw texts, one per key), with ``END_MARK`` after it.

    ``whole_objects`` finds the mark in its place only if the payload is exactly one value, so one parse both validates
    and decodes.
    """
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    marked = F.concat(F.lit("["), payload, F.lit(f',[{{"{keys[0]}":"{END_MARK}"}}]]'))
    return F.from_json(marked, T.ArrayType(T.ArrayType(schema)), STRICT_JSON)


def whole_objects(marked: Column, keys: list[str]) -> Column:
    """The elements in ``marked_objects`` of a valid array of objects and nulls; NULL for any other payload."""
    mark = F.get(F.get(marked, F.lit(1)), F.lit(0))[keys[0]]
    return F.when((F.size(marked) == 2) & (mark == END_MARK), F.get(marked, F.lit(0)))


def element_is_object(element: Column) -> Column:
    return F.coalesce(_starts_with(element, "{"), F.lit(False))


def element_fields(element: Column, keys: list[str]) -> Column:
    """Parse an object element into a struct of raw texts, one per key (case-sensitive)."""
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    return F.from_json(element, schema, STRICT_JSON)


def to_guid(raw: Column) -> Column:
    """A GUID in lower case, or NULL when the text is not 8-4-4-4-12 hex."""
    return F.when(raw.rlike(GUID_PATTERN), F.lower(raw))


def to_long(raw: Column) -> Column:
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))


def to_int(raw: Column) -> Column:
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))


def to_bool(raw: Column) -> Column:
    return F.when(raw == F.lit("true"), F.lit(True)).when(raw == F.lit("false"), F.lit(False))


def to_datetime(raw: Column) -> Column:
    """A calendar-checked timestamp_ntz, truncated to microseconds; NULL when invalid."""
    return F.when(raw.rlike(DATETIME_PATTERN), raw.try_cast("timestamp_ntz"))


def format_datetime(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` of a timestamp_ntz, the same in every session time zone."""
    text = c.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 6), 6, "0"))
