"""Drill-down queries that return the status log rows behind a reported metric."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.columns import literal, is_in, select_report_columns
from lendlake.functions.months import MonthRange
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.status.flows import FIRST_LEG, SECOND_LEG, get_status_transitions

_COLUMNS_BY_DIRECTION = {
    "entered": ("status_in",),
    "left": ("status_out",),
    "either": ("status_in", "status_out"),
}
_PAIR_PARTS = 16


@dataclass(frozen=True)
class StatusLogQuery:
    """Filter criteria for the status log. Unset criteria match all rows."""

    statuses: str | Sequence[str] | None = None
    side: str = "either"
    months: MonthRange | None = None
    loan_id: int | None = None

    def __post_init__(self) -> None:
        if self.side not in _COLUMNS_BY_DIRECTION:
            raise ValueError(
                f"unknown side {self.side!r}; choose from {tuple(_COLUMNS_BY_DIRECTION)}"
            )

    @property
    def condition(self) -> str:
        """SQL predicate that selects the decoded log rows matching this query."""
        predicates = ["true"]
        if self.statuses is not None:
            statuses = (
                [self.statuses] if isinstance(self.statuses, str) else self.statuses
            )
            predicates.append(
                " OR ".join(
                    is_in(column, statuses)
                    for column in _COLUMNS_BY_DIRECTION[self.side]
                )
            )
        if self.months:
            predicates.append(self.months.holds("recorded_at"))
        if self.loan_id is not None:
            predicates.append(f"loan_id = {literal(self.loan_id)}")
        return " AND ".join(f"({predicate})" for predicate in predicates)


def status_log_lookup(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    lookups: Mapping[str, StatusLogQuery] | None = None,
) -> DataFrame:
    """Run named lookups in a single scan of the log.

    Defaults to the two lookups that are reviewed every month: exits from write-off, and
    all transitions into or out of the loss reserve.
    """
    lookups = lookups or {
        "imp_exits": StatusLogQuery("IMP", side="left", months=policy.status_months),
        "llr_either_side": StatusLogQuery("LLR"),
    }
    label_exprs = ", ".join(
        f"IF({lookup.condition}, {literal(name)}, NULL)"
        for name, lookup in lookups.items()
    )
    matched_df = (
        Ledger(spark, source, policy)
        .status_log.filter(" OR ".join(lookup.condition for lookup in lookups.values()))
        .selectExpr("*", f"explode(array({label_exprs})) AS lookup")
        .filter("lookup IS NOT NULL")
    )
    return select_report_columns(get_status_transitions(matched_df, "lookup"))


def llr_exception_detail(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return both legs of each same-month transfer from write-off via non-performing to the loss reserve.

    The log does not link the legs, so a loan-month with several returns every combination.
    The join key is salted to spread a single loan-month's combinations across multiple tasks.
    """
    log_df = Ledger(spark, source, policy).status_log.filter(
        f"recorded_at >= {literal(policy.start)}"
    )
    first_legs_df = get_status_transitions(log_df.filter(FIRST_LEG)).selectExpr(
        "log_id AS first_log_id", "loan_id", "ym", "capital"
    )
    second_legs_df = get_status_transitions(log_df.filter(SECOND_LEG)).selectExpr(
        "log_id AS second_log_id", "loan_id", "ym"
    )
    first_legs_df = first_legs_df.selectExpr(
        "*", f"pmod(hash(first_log_id), {_PAIR_PARTS}) AS part"
    )
    second_legs_df = second_legs_df.selectExpr(
        "*", f"explode(sequence(0, {_PAIR_PARTS - 1})) AS part"
    )
    return select_report_columns(
        first_legs_df.join(second_legs_df, ["loan_id", "ym", "part"]),
        "first_log_id",
        "second_log_id",
        "loan_id",
        "ym",
        "'IMP' AS status_1",
        "'NPL' AS status_2",
        "'LLR' AS status_3",
        "capital",
    )
