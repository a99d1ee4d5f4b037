"""Join rows to their per-key aggregates without sending a skewed key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_per_key(
    rows: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``aggregates``, which has one row per join key and was already grouped or joined on that key.

    Spark splits a skewed join only if both sides read directly from a shuffle. It would otherwise reuse
    the existing partitioning of ``aggregates`` and send all rows of a skewed key to one task.
    Rebalancing ``aggregates`` first forces the join to reshuffle it.
    """
    return rows.join(aggregates.hint("rebalance"), list(on), how)
