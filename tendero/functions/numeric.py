"""Exact decimal arithmetic.

Money never goes through floating point.  Spark divides decimals exactly to
38 digits and then rounds half away from zero to the result scale.  The
result scale follows from the operand types, so the helpers cast operands to
types whose quotient has exactly the wanted scale; the division then rounds
once, half away from zero, which is what every printed value requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(num: Column, den: Column, *, num_scale: int, den_type: tuple[int, int]) -> Column:
    """``num / den`` rounded half away from zero to 6 places.

    ``num_scale`` is the exact scale of ``num``; ``den_type`` the
    (precision, scale) that holds ``den`` exactly.  A zero divisor gives
    NULL.  The numerator is widened to precision 38, which makes Spark's
    precision-loss rule settle on scale 6 itself, so the exact quotient is
    rounded once.
    """
    p2, s2 = den_type
    return F.try_divide(num.cast(f"decimal(38,{num_scale})"), den.cast(f"decimal({p2},{s2})"))


def divided(num: Column, den: Column) -> tuple[Column, Column]:
    """``num / den`` in two parts that can be summed: the quotient at 6 places, and what it lacks at 32.

    ``num`` has up to 5 places, ``den`` is a decimal(6,2).  A single type
    can't hold a large quotient with enough places to round a sum of several
    as the exact fractions would; two parts can.  ``total`` puts sums of both
    together.
    """
    whole = quotient(num, den, num_scale=5, den_type=(6, 2))
    lacking = num.cast("decimal(37,8)") - whole.cast("decimal(30,6)") * den.cast("decimal(6,2)")
    return whole, F.try_divide(lacking.cast("decimal(32,28)"), den.cast("decimal(6,2)"))


def total(whole: Column, rest: Column) -> Column:
    """The value of two summed parts at 16 places, to be rounded once; exact for values below 10^21."""
    return whole.cast("decimal(27,6)") + F.round(rest, 16).cast("decimal(18,16)")


def round_to(c: Column, scale: int, precision: int = 38) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def money_text(c: Column) -> Column:
    """Two-decimal text: point as decimal mark, no grouping, leading minus.

    ``-12.5`` prints ``-12.50`` and ``0.5`` prints ``0.50``; NULL stays NULL.
    """
    return F.round(c, 2).cast("decimal(38,2)").cast("string")


def trunc_div(num: Column, den: Column) -> Column:
    """Exact quotient truncated toward zero, as a long; NULL on a zero divisor.

    SQL ``div`` divides the exact decimals and truncates, so no rounding of
    an intermediate quotient can push a value over an integer boundary.
    """
    return F.when(den != 0, F.call_function("div", num, den))
