"""Typed-number repair: amounts to pennies, quantities to whole units.

Only plain decimal text counts as a number: an optional sign, digits with an optional point (or
a point and digits) and an optional exponent. Thousand separators, currency signs, letters,
``inf`` and ``NaN`` are bad input. Spark's own cast accepts ``5d`` and ``inf``, so the text is
checked against the pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from promoflow.functions.text import strip

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Doubles in [-2^63, 2^63) round-trip into a bigint.
_LONG_LOW = -9.223372036854775808e18
_LONG_HIGH = 9.223372036854775808e18


def parse_number(text: Column) -> Column:
    """Finite double read from plain decimal text, else NULL."""
    t = strip(text)
    x = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties to even, on the double value (as ``x·10^p`` then rint)."""
    if places == 0:
        return F.rint(x)
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def coerce_amount(text: Column) -> Column:
    """Unit support amount in pennies precision; bad or missing input gives NULL."""
    return round_half_even(parse_number(text), 2)


def whole_units(text: Column) -> Column:
    """Whole units; bad, missing, non-finite or out-of-range input gives NULL."""
    r = F.rint(parse_number(text))
    in_range = (r >= F.lit(_LONG_LOW)) & (r < F.lit(_LONG_HIGH))
    return F.when(in_range, r.cast("long"))


def coerce_quantity(text: Column) -> Column:
    """Whole units, with 0 for what cannot be read."""
    return F.coalesce(whole_units(text), F.lit(0).cast("long"))


def to_cents(amount: Column) -> Column:
    """Money amount as an integer number of cents (exact for values already in pennies).

    An amount whose cents fit no bigint gives NULL, so sums leave it out.
    """
    cents = F.rint(amount * F.lit(100.0))
    return F.when((cents >= F.lit(_LONG_LOW)) & (cents < F.lit(_LONG_HIGH)), cents.cast("long"))
