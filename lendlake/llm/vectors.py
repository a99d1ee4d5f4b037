"""Shared helpers for embedding operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(column: str, scale: float = 1.0) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite when multiplied by ``scale``.

    Avoids higher-order functions, which Spark interprets one element at a time.
    """
    vector = F.col(column).cast("array<double>")
    # With no match, array_contains returns null instead of false if the vector or any component is null.
    has_no_nan_or_null = F.array_contains(vector, float("nan")).eqNullSafe(False)
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
    return has_no_nan_or_null & (max_abs * abs(scale) < float("inf"))
