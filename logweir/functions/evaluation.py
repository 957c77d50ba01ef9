"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how many downstream filters and columns reference it.

    Catalyst inlines a regular column's expression into every pushed-down filter, but it never
    pushes a filter through the generator that produces the column. Use at most one per ``select``.
    """
    return F.explode(F.array(expr))


def evaluate_each_once(columns: Mapping[str, Column]) -> Column:
    """Evaluate multiple named columns once per row, like ``evaluate_once``."""
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
