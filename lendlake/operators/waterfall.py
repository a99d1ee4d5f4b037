"""Payment waterfall: allocate an amount across claims in priority order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendlake.functions.columns import exprs
from lendlake.functions.money import as_money


def allocate_waterfall(
    df: DataFrame, funds: str, claims: Mapping[str, str], rest: str
) -> DataFrame:
    """Allocate ``funds`` to ``claims`` in priority order and store the remainder in the ``rest`` column.

    Each claim becomes a column holding its allocated amount. A claim may reference earlier
    allocations, e.g. VAT on a fee. Negative claims are treated as zero, so for positive
    funds the allocations and remainder are non-negative and sum exactly to the funds.
    """
    remaining = funds
    for name, claim in claims.items():
        df = df.withColumns(
            exprs(**{name: as_money(f"least({remaining}, greatest({claim}, 0))")})
        )
        remaining = f"{remaining} - {name}"
    return df.withColumns(exprs(**{rest: as_money(remaining)}))
