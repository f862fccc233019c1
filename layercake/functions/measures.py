"""Measure rules for order lines: amount = quantity * price, all positive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import col

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def repaired_measures(amount: str | Column, qty: str | Column, price: str | Column) -> tuple[Column, Column]:
    """Repaired (amount, price), both computed from the raw row in one projection.

    Amount becomes ``qty * abs(price)`` when it is NULL, not positive, or differs from that
    product; with a NULL quantity or price the comparison is unknown, so a positive amount
    stays. Price becomes the raw amount divided by quantity, truncated toward zero, when it
    is NULL or not positive (NULL for a zero or NULL quantity). The quantity is never
    repaired. Arithmetic runs in 64 bits; a result outside the 32-bit range becomes NULL.
    """
    a = col(amount).cast("bigint")
    q = col(qty).cast("bigint")
    p = col(price).cast("bigint")
    expected = q * F.abs(p)
    new_amount = F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)
    derived_price = F.call_function("div", a, F.nullif(q, F.lit(0)))
    new_price = F.when(p.isNull() | (p <= 0), derived_price).otherwise(p)
    return to_int(new_amount), to_int(new_price)


def breaks_amount_rule(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """True when any member is NULL, zero or negative, or amount differs from qty * price."""
    a, q, p = (col(x).cast("bigint") for x in (amount, qty, price))
    return (
        a.isNull() | q.isNull() | p.isNull()
        | (a <= 0) | (q <= 0) | (p <= 0)
        | (a != q * p)
    )


def to_int(c: Column) -> Column:
    """Narrow a 64-bit value to INT, NULL when it does not fit."""
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))
