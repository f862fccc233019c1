"""Text expressions: space trimming, join-key normalization and key surgery.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Spark's ``trim``/``rtrim`` remove only U+0020, which is exactly the "spaces" the
warehouse rules speak of; tabs and carriage returns are kept as data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces; NULL stays NULL."""
    return F.trim(col(c))


def is_untrimmed(c: str | Column) -> Column:
    """True when the value carries a leading or trailing space; NULL is never flagged."""
    c = col(c)
    return F.coalesce(c != F.trim(c), F.lit(False))


def match_key(c: str | Column) -> Column:
    """Join key for text business keys: trailing spaces removed, case ignored.

    Leading spaces still count, so a key padded on the left does not match.
    """
    return F.upper(F.rtrim(col(c)))


def code_key(c: str | Column) -> Column:
    """Lookup form of a code: spaces removed at both ends and upper-cased."""
    return F.upper(F.trim(col(c)))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, compared without regard to case; other values unchanged."""
    c = col(c)
    return F.when(
        F.upper(F.substring(c, 1, len(prefix))) == F.lit(prefix.upper()),
        c.substr(F.lit(len(prefix) + 1), F.lit(2**31 - 1)),
    ).otherwise(c)


def remove_chars(c: str | Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def category_id(product_key: str | Column) -> Column:
    """Category id carried by a product key: characters 1-5 with '-' turned into '_'."""
    return F.translate(F.substring(col(product_key), 1, 5), "-", "_")


def product_number(product_key: str | Column) -> Column:
    """Product number carried by a product key: characters 7 onward ('' when shorter)."""
    return col(product_key).substr(F.lit(7), F.lit(2**31 - 1))


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points, spaces included."""
    return F.length(col(c))
