"""Amount and price repair for sales lines.

Both rules read the raw amount, quantity and price of the same row, so they
must be evaluated side by side in one projection, never one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """``quantity * abs(price)`` when the amount is NULL, not positive or inconsistent.

    The consistency test only counts when quantity and price are both present,
    so a positive amount survives a missing price or quantity.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, expected).otherwise(a)


def derived_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Raw amount divided by quantity when the price is NULL or not positive.

    Integral ``div`` truncates toward zero (-7 over 2 gives -3); a zero or
    missing quantity gives NULL instead of an error.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    derived = F.call_function("div", a, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)
