"""CASE WHEN expressions that label each row with its first matching rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_matching_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first condition that is true."""
    (first_name, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def first_failed_check(
    checks: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first failing check. As in a filter, both false and null fail."""
    return first_matching_condition(
        {name: ~check.eqNullSafe(True) for name, check in checks.items()}, otherwise
    )
