"""Code normalisation.

Ledger extracts carry store, type and cause codes in mixed case and with
trailing spaces.  The reports compare codes upper-cased with trailing spaces
removed; empty stays empty and null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_code(col: str | Column) -> Column:
    """Upper-case a code and drop its trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.upper(c))


def starts_with_any(col: Column, prefixes: tuple[str, ...]) -> Column:
    """True when the code starts with one of the prefixes (false for no prefixes)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond
