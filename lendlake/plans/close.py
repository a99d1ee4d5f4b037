"""Month-end close: publish the collections tape, then build the status reports from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    array_of,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import safe_divide, rounded_ratio, total
from lendlake.functions.months import MonthRange
from lendlake.operators.panel import pad_with_null_rows
from lendlake.plans.finance import finance_run
from lendlake.plans.status_pack import (
    compute_pack_figures,
    publish_status_pack,
    read_book_from_tape,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.status.flows import TROUBLED_STATUSES
from lendlake.status.stock import STATUS_SETS
from lendlake.storage.workspace import materialize, resolve_output_folder

CLOSING_GROUPS = ("APL", "NPL", "CPR", "CPS", "LLR", "IMP")


def build_closing_sheet(figures_df: DataFrame, months: MonthRange) -> DataFrame:
    """Return each status group's monthly stock and share of active capital, plus flow shares for troubled statuses."""
    group_structs = [
        f"('{name}' AS status_group, {array_of(STATUS_SETS[name])} AS members)"
        for name in CLOSING_GROUPS
    ]
    in_group = "array_contains(members, status)"
    active_capital = total("balance", is_in("status", codes.ACTIVE_STATUSES))

    def flow_share_expr(direction: str) -> str:
        share = rounded_ratio(
            total("capital", f"status_{direction} = status_group"), active_capital
        )
        return f"IF({is_in('status_group', TROUBLED_STATUSES)}, {share}, NULL)"

    return (
        pad_with_null_rows(figures_df, ym=months.all)
        .selectExpr("*", f"inline(array({', '.join(group_structs)}))")
        .groupBy("ym", "status_group")
        .agg(
            *aliased_columns(
                loans=total("loans", in_group),
                capital=total("balance", in_group),
                total_capital=active_capital,
                capital_share=safe_divide(total("balance", in_group), active_capital),
                in_capital_share=flow_share_expr("in"),
                out_capital_share=flow_share_expr("out"),
            )
        )
    )


def month_end_close(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the collections tape, then the status pack derived from it, so that the two are consistent.

    The pack covers months through the cut-off month. A tape already completed by this job or the finance
    run for the same data and policy is reused. Returns the loan book by month and status group.
    """
    root = resolve_output_folder(spark, out_dir)
    ledger = Ledger(spark, source, replace(policy, status_to=policy.book_months.last))
    months = ledger.policy.status_months
    finance_run(spark, source, policy, root, reports=["collections_tape"])
    figures_df = materialize(
        compute_pack_figures(ledger, read_book_from_tape(ledger, root)), "pack"
    )
    publish_status_pack(figures_df, months, root)
    return select_report_columns(build_closing_sheet(figures_df, months))
