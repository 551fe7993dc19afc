"""Helpers for building conditional and struct expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct, when


def first_matching_label(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality: null equals null and differs from every non-null value."""
    return ~left.eqNullSafe(right)


def record(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Build a generator expression that explodes each input row into one row per record."""
    return inline(array(*records))
