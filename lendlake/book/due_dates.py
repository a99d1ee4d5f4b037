"""Each loan's next due date by month, used to calculate days past due."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendlake.functions.columns import exprs, aliased_columns, union_by_name
from lendlake.functions.months import MonthRange
from lendlake.operators.panel import MonthlyChanges, running_max_exprs

# SQL for the next due date. Requires a monthly panel that includes ``due_date_changes``.
NEXT_DUE = "progress.next_due"


def due_date_changes(installments: DataFrame, months: MonthRange) -> MonthlyChanges:
    """Return the monthly changes in each loan's repayment ``progress`` across its schedules.

    The next due date is the one after the latest-due installment paid so far, in the same schedule.
    Before any payment it is the loan's earliest due date. Each schedule's distinct due dates are collected
    into a sorted array, whose size is bounded by the calendar, and looked up only for months with payments.
    """
    schedules = installments.groupBy("loan_id", "segment").agg(
        *aliased_columns(dues="sort_array(collect_set(due_on))")
    )
    # Taking the max of a plain date per schedule avoids a sort aggregate. The panel then selects across schedules.
    payments = (
        installments.filter(months.reached("effective_on"))
        .groupBy(
            "loan_id",
            "segment",
            *aliased_columns(ym=months.visible_from("effective_on")),
        )
        .agg(*aliased_columns(lowest="min(balance)", due_on="max(due_on)"))
    )
    # Use a window because a join would shuffle even when the rows are already partitioned by loan.
    due_dates_expr = "first(dues) OVER (PARTITION BY loan_id, segment ORDER BY ym ROWS UNBOUNDED PRECEDING)"
    next_due_df = (
        union_by_name(schedules, payments)
        .withColumns(exprs(dues=due_dates_expr))
        .selectExpr(
            "*", "get(dues, coalesce(int(array_position(dues, due_on)), 0)) AS next_due"
        )
    )
    # Schedule rows rank below all payment rows. Among schedule rows, the earliest start ranks highest.
    progress_expr = "(due_on, IF(ym IS NULL, -unix_date(next_due), segment) AS rank, next_due) AS progress"
    progress_df = next_due_df.selectExpr(
        "loan_id", f"coalesce(ym, {months.first}) AS ym", "lowest", progress_expr
    )
    return MonthlyChanges(progress_df, running_max_exprs("progress"))
