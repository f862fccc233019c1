"""Code decoding and value standardization as single CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import code_key, col, trim_spaces
from layercake.schemas import UNKNOWN


def decode_codes(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Closed code list: trim and upper-case the value, look it up, else ``default``.

    NULL and any value not in the list, spelled-out words included, become ``default``.
    """
    key = code_key(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when if expr is None else expr.when)(key == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_values(c: str | Column, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Open value list: known aliases map to their name, blank or NULL to ``blank``,
    and anything else passes through with its spaces trimmed and its case kept."""
    trimmed = trim_spaces(c)
    key = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for alias, name in aliases.items():
        expr = expr.when(key == F.lit(alias), F.lit(name))
    return expr.otherwise(trimmed)


def prefer_source(primary: str | Column, fallback: str | Column, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then ``unknown``."""
    return F.coalesce(F.nullif(col(primary), F.lit(unknown)), col(fallback), F.lit(unknown))
