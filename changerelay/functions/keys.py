"""Natural keys, GUID checks and deterministic identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changerelay.schemas import NIL_UID

GUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_norm(c: str | Column, case_sensitive: bool = False) -> Column:
    """Comparable form of a business key: trailing spaces removed, lower case.

    Leading spaces count.  With ``case_sensitive`` only trailing spaces are ignored.
    """
    trimmed = F.rtrim(_col(c))
    return trimmed if case_sensitive else F.lower(trimmed)


def is_blank_key(c: str | Column) -> Column:
    """True for a NULL, empty or all-space key; such keys never take part in compaction."""
    col = _col(c)
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def is_guid(c: str | Column) -> Column:
    return _col(c).rlike(GUID_PATTERN)


def is_nil(c: str | Column) -> Column:
    """True when the value is the nil GUID, in any letter case."""
    return F.lower(_col(c)) == F.lit(NIL_UID)


def nil_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(is_nil(col), F.lit(None).cast("string")).otherwise(col)


def stable_uid(*parts: str | Column) -> Column:
    """A GUID-shaped identifier derived from ``parts`` (md5), the same on every rerun."""
    text = F.concat_ws("|", *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
