"""Status, run-status and interface-type lookups, hoisted into constants.

The lookup tables hold a handful of rows.  Each is read once (after a size
check) and turned into literal values, so that status predicates become
literal ``IN`` filters that Spark pushes into the Parquet scan, instead of a
join per query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup table larger than this is not a lookup table; refuse to hoist it.
LOOKUP_ROW_LIMIT = 10_000


def _collect_pairs(df: DataFrame, uid_col: str, code_col: str) -> list[tuple[str, int | None]]:
    rows = df.select(uid_col, code_col).limit(LOOKUP_ROW_LIMIT + 1).collect()
    if len(rows) > LOOKUP_ROW_LIMIT:
        raise ValueError(f"lookup table with {uid_col} has more than {LOOKUP_ROW_LIMIT} rows")
    return [(r[0], r[1]) for r in rows]


@dataclass(frozen=True)
class CodeMap:
    """Both directions of a uid <-> integer code lookup."""

    pairs: tuple[tuple[str, int | None], ...]

    @classmethod
    def from_table(cls, df: DataFrame, uid_col: str, code_col: str) -> "CodeMap":
        return cls(tuple(sorted(_collect_pairs(df, uid_col, code_col), key=lambda p: (p[0] is None, p[0] or ""))))

    def uids(self, code: int) -> list[str]:
        """All uids carrying ``code`` (a code may in principle be spelled by several uids)."""
        return sorted(u for u, c in self.pairs if c == code and u is not None)

    def uid(self, code: int) -> str | None:
        """The canonical uid of ``code``: the lowest one, or None when the code is missing."""
        found = self.uids(code)
        return found[0] if found else None

    def uid_lit(self, code: int) -> Column:
        return F.lit(self.uid(code)).cast("string")

    def has(self, code_col: str | Column, code: int) -> Column:
        """Predicate: the uid column maps to ``code``.  Unknown and NULL uids never match."""
        col = F.col(code_col) if isinstance(code_col, str) else code_col
        found = self.uids(code)
        if not found:
            return F.lit(False)
        return col.isin(found)

    def code_of(self, uid_col: str | Column) -> Column:
        """The code of a uid column; NULL for unknown or NULL uids."""
        col = F.col(uid_col) if isinstance(uid_col, str) else uid_col
        mapping = {u: c for u, c in self.pairs if u is not None}
        if not mapping:
            return F.lit(None).cast("int")
        expr = None
        for u, c in mapping.items():
            lit_c = F.lit(c).cast("int")
            expr = F.when(col == F.lit(u), lit_c) if expr is None else expr.when(col == F.lit(u), lit_c)
        return expr.otherwise(F.lit(None).cast("int"))


def status_codes(tables) -> CodeMap:
    return CodeMap.from_table(tables.table("replication_status"), "status_uid", "status")


def run_status_codes(tables) -> CodeMap:
    return CodeMap.from_table(tables.table("tracking_status"), "run_status_uid", "run_status")


def interface_type_codes(tables) -> CodeMap:
    return CodeMap.from_table(tables.table("interface_types"), "interface_type_uid", "type_code")
