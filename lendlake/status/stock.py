"""Month-end stock: loan counts and outstanding capital by status."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import build_month_end_positions
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import safe_divide, sum_money, total
from lendlake.functions.months import (
    MonthRange,
    month_to_index,
    quarter_label,
    shift_month,
)
from lendlake.operators.panel import pad_with_null_rows
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source

STATUS_SETS: Mapping[str, Sequence[str]] = {
    **{status: (status,) for status in ("PL", "NPL", "CPR", "CPS", "IMP", "CS", "LLR")},
    "APL": codes.PERFORMING_STATUSES,
    "TOTAL": codes.ACTIVE_STATUSES,
    "MASTER": (*codes.ACTIVE_STATUSES, "IMP"),
}

# Statuses whose duration is monitored, and the cap on reported streak length.
WATCHED_STATUSES = ("NPL", "CPR")
MAX_STREAK_MONTHS = 7


def aggregate_stock_by_status(positions_df: DataFrame) -> DataFrame:
    """Aggregate ``loans`` and ``balance`` by month and status. All stock metrics derive from this small table."""
    return positions_df.groupBy("ym", "status").agg(
        *aliased_columns(loans="count(*)", balance=sum_money("balance"))
    )


def stock_total_exprs(prefix: str, statuses: Sequence[str]) -> dict[str, str]:
    """Return ``<prefix>_cases`` and ``<prefix>_capital`` expressions that total ``statuses`` over :func:`aggregate_stock_by_status`."""
    status_filter = is_in("status", statuses)
    return {
        f"{prefix}_cases": total("loans", status_filter),
        f"{prefix}_capital": total("balance", status_filter),
    }


def build_stock_sheet(stock_df: DataFrame, months: MonthRange) -> DataFrame:
    """Return one row per month with the five active status groups, their capital shares and the non-performing ratios."""
    agg_exprs = {"quarter": quarter_label("ym")}
    active_capital = total("balance", is_in("status", codes.ACTIVE_STATUSES))

    def capital_share_expr(*statuses: str) -> str:
        return safe_divide(total("balance", is_in("status", statuses)), active_capital)

    for group in ("APL", "NPL", "CPR", "CPS", "LLR"):
        agg_exprs |= stock_total_exprs(group.lower(), STATUS_SETS[group])
        agg_exprs[f"{group.lower()}_share"] = capital_share_expr(*STATUS_SETS[group])
    agg_exprs |= stock_total_exprs("total", codes.ACTIVE_STATUSES)
    agg_exprs |= {
        "npl_cpr_share": capital_share_expr("NPL", "CPR"),
        "npl_cpr_llr_share": capital_share_expr("NPL", "CPR", "LLR"),
    }
    return (
        pad_with_null_rows(stock_df, ym=months.all)
        .groupBy("ym")
        .agg(*aliased_columns(**agg_exprs))
    )


def compute_status_streaks(ledger: Ledger, statuses: Sequence[str]) -> DataFrame:
    """Return the loan-months in any of ``statuses``, with the number of consecutive month ends in that status.

    The lookback is limited to the months needed to detect a streak of ``MAX_STREAK_MONTHS``.
    """
    months = ledger.policy.status_months
    positions_df = build_month_end_positions(
        ledger,
        MonthRange.of(shift_month(months.first, 1 - MAX_STREAK_MONTHS), months.last),
    )
    status_window = "OVER (PARTITION BY loan_id, status ORDER BY ym)"
    return (
        positions_df.filter(is_in("status", statuses))
        .selectExpr(
            "loan_id", "ym", "status", "balance", f"{month_to_index('ym')} AS n"
        )
        .selectExpr("*", f"IF(lag(n) {status_window} = n - 1, NULL, n) AS entered")
        .selectExpr(
            "*",
            f"least(n - max(entered) {status_window} + 1, {MAX_STREAK_MONTHS}) AS streak",
        )
        .filter(f"ym >= {months.first}")
        .select("loan_id", "ym", "status", "streak", "balance")
    )


def status_stock(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    status_sets: Mapping[str, Sequence[str]] = STATUS_SETS,
) -> DataFrame:
    """Report monthly loan counts and capital for each named set of statuses. Sets may overlap."""
    stock_df = aggregate_stock_by_status(
        build_month_end_positions(Ledger(spark, source, policy), policy.history_months)
    )
    membership_exprs = ", ".join(
        f"IF({is_in('status', statuses)}, {literal(name)}, NULL)"
        for name, statuses in status_sets.items()
    )
    return select_report_columns(
        stock_df.selectExpr(
            "*", f"explode(array_compact(array({membership_exprs}))) AS status_set"
        )
        .groupBy("status_set", "ym")
        .agg(*aliased_columns(loans="sum(loans)", capital="sum(balance)"))
    )


def status_stock_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the active book's monthly stock by status group, with the non-performing ratios tracked by management."""
    months = policy.status_months
    return select_report_columns(
        build_stock_sheet(
            aggregate_stock_by_status(
                build_month_end_positions(Ledger(spark, source, policy), months)
            ),
            months,
        )
    )


def status_streak_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report non-performing and car-recovery loans by consecutive month ends in that status; 7 means 7 or more."""
    streaks_df = compute_status_streaks(Ledger(spark, source, policy), WATCHED_STATUSES)
    return select_report_columns(
        streaks_df.groupBy("status", "ym", "streak").agg(
            *aliased_columns(loans="count(*)", capital="sum(balance)")
        )
    )


def status_streak_detail(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the loan-level detail behind the streak report, for follow-up by the collections team."""
    return select_report_columns(
        compute_status_streaks(Ledger(spark, source, policy), WATCHED_STATUSES)
    )
