"""Column expressions and storage helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkrecipes.sources.interim import stored, stored_narrow

__all__ = ["let", "stored", "stored_narrow"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once per row.

    Catalyst inlines a projected column into the expressions above it, which
    would repeat the work for every use, and for every element in a lambda.
    """
    return F.transform(F.array(value), body)[0]
