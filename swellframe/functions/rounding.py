"""Deterministic rounding that does not depend on floating-point summation order.

A sum of doubles differs in its least significant bits between runs, which is enough to change a
rank, a label or a final digit. Values are therefore rounded to six decimals before they are
compared or rounded for display. This uses plain double arithmetic, because Spark's ``round``
first converts every value to a string and then to a ``BigDecimal``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 6

# ``rint`` rounds ties to even. Scaling up by a few ULPs makes them round away from zero.
_HALF_UP_FACTOR = 1 + 5e-16


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimals for stable comparison and ranking."""
    return _from_scaled_units(_to_millionths(value), COMPARISON_DECIMALS)


def half_up(value: Column | str, places: int) -> Column:
    """Round to six decimals, then to ``places`` with ties away from zero: 71.55 gives 71.6."""
    scaled = _to_millionths(value) / 10.0 ** (COMPARISON_DECIMALS - places)
    return _from_scaled_units(F.rint(scaled * _HALF_UP_FACTOR), places)


def half_even(value: Column | str, places: int) -> Column:
    """Round to six decimals, then to ``places`` with ties to even: 71.25 gives 71.2."""
    return _from_scaled_units(
        F.rint(_to_millionths(value) / 10.0 ** (COMPARISON_DECIMALS - places)), places
    )


def round_for_display(places: Mapping[str, int]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that rounds each named column half up."""
    return {name: half_up(name, digits) for name, digits in places.items()}


def _to_millionths(value: Column | str) -> Column:
    column = F.expr(value) if isinstance(value, str) else value
    return F.rint(column * (10.0**COMPARISON_DECIMALS * _HALF_UP_FACTOR))


def _from_scaled_units(scaled: Column, places: int) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return scaled / 10.0**places + 0.0
