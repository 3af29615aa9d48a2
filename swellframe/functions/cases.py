"""Helpers for defining rules as mappings from conditions to outcomes.

Conditions are Spark SQL predicates. A predicate that evaluates to null does not match, so null
measures get the default value unless a rule handles them explicitly.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Outcome = str | int | float | None


class BandSpec(NamedTuple):
    """Arguments to ``band``, for rules whose outcomes also need to be enumerated."""

    bands: Mapping[str, Outcome]
    otherwise: Outcome

    def outcomes(self) -> list[Outcome]:
        """Return all possible outcomes, including the default."""
        return [*self.bands.values(), self.otherwise]


def _to_sql_literal(value: Outcome) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def case_when(cases: Mapping[str, Outcome], otherwise: Outcome = None) -> Column:
    """Build a CASE expression that returns the outcome of the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {_to_sql_literal(outcome)}"
        for condition, outcome in cases.items()
    )
    return F.expr(f"CASE {branches} ELSE {_to_sql_literal(otherwise)} END")


def band(
    measure: str, bands: Mapping[str, Outcome], otherwise: Outcome = None
) -> Column:
    """Apply ``case_when`` to one measure, with conditions such as ``"< 8"`` or ``"IN (1, 2)"``."""
    return case_when(
        {f"{measure} {condition}": outcome for condition, outcome in bands.items()},
        otherwise,
    )


def band_if_not_null(
    measure: str, bands: Mapping[str, Outcome], otherwise: Outcome
) -> Column:
    """Apply ``band``, returning null when the measure is null."""
    return band(measure, {"IS NULL": None, **bands}, otherwise)


def map_labels(column: str, mapping: Mapping[str, Outcome]) -> Column:
    """Map a string column's values by exact match; unmapped values become null."""
    branches = " ".join(
        f"WHEN {_to_sql_literal(key)} THEN {_to_sql_literal(value)}"
        for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {branches} END")


def flag(condition: str) -> Column:
    """Evaluate a condition as a boolean column, treating null as false."""
    return F.expr(f"coalesce({condition}, false)")


def weighted_term(measure: str, weight: float) -> Column:
    """Multiply a measure by its weight, treating null as zero."""
    return F.expr(f"coalesce({_to_sql_literal(float(weight))} * {measure}, 0D)")


def capped_score(*terms: Column, cap: int = 100) -> Column:
    """Return the sum of the score terms, capped at ``cap``."""
    return F.least(reduce(operator.add, terms), F.lit(cap))
