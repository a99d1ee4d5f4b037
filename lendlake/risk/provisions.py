"""Credit loss provisions: 12-month expected losses estimated from point-in-time data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import build_month_end_positions
from lendlake.functions.columns import (
    aliased_columns,
    is_in,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import safe_divide, total
from lendlake.functions.months import MonthRange, month_to_index, shift_month, ym
from lendlake.operators.panel import LOAN_MONTH_WINDOW, pad_with_null_rows
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.risk.defaults import compute_daily_recoveries, get_first_write_offs
from lendlake.sources import Ledger, Source

HORIZON_MONTHS = 12


def compute_default_rates(positions: DataFrame) -> DataFrame:
    """Compute at-risk loans, write-offs within the horizon and the ``default_rate`` per month and status.

    A loan is at risk while it has a positive balance and is not written off. The rate is the share of the status's
    at-risk loan-months that defaulted, counting only those whose horizon had elapsed by that month.
    """
    is_written_off = is_in("status", codes.WRITTEN_OFF_STATUSES)
    horizon_window = f"OVER ({LOAN_MONTH_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {HORIZON_MONTHS} FOLLOWING)"
    history_window = f"""OVER (PARTITION BY status ORDER BY {month_to_index("ym")}
                      RANGE BETWEEN UNBOUNDED PRECEDING AND {HORIZON_MONTHS} PRECEDING)"""
    return (
        positions.selectExpr(
            "ym",
            "status",
            "balance",
            f"bool_or({is_written_off}) {horizon_window} AS defaults",
        )
        .filter(f"balance > 0 AND NOT {is_written_off}")
        .groupBy("ym", "status")
        .agg(
            *aliased_columns(
                loans="count(*)",
                exposure=total("balance"),
                defaulted="count_if(defaults)",
                defaulted_exposure=total("balance", "defaults"),
            )
        )
        .selectExpr(
            "*",
            f"{safe_divide(f'sum(defaulted) {history_window}', f'sum(loans) {history_window}')} AS default_rate",
        )
    )


def compute_loss_rates(ledger: Ledger, months: MonthRange) -> DataFrame:
    """Compute ``loss_rate``, the unrecovered share of cumulative write-offs as of each month end.

    The rate is clamped to [0, 1] and defaults to 1 while nothing has been written off.
    """
    write_offs = ledger.booked(get_first_write_offs(ledger))
    recoveries = (
        compute_daily_recoveries(ledger)
        .join(write_offs, "loan_id")
        .filter("effective_on > default_date")
    )
    loss_entries = union_by_name(
        write_offs.selectExpr(
            f"{ym('default_date')} AS ym", "exposure", "exposure AS loss"
        ),
        recoveries.selectExpr(
            f"{ym('effective_on')} AS ym",
            "sale_costs - cash_recovered - sale_recovered AS loss",
        ),
    )
    cumulative_loss, cumulative_exposure = (
        f"double(sum({name}) OVER (ORDER BY ym))" for name in ("loss", "exposure")
    )
    return (
        pad_with_null_rows(loss_entries, ym=months.all)
        .groupBy("ym")
        .agg(*aliased_columns(loss=total("loss"), exposure=total("exposure")))
        .selectExpr(
            "ym",
            f"greatest(least(try_divide({cumulative_loss}, {cumulative_exposure}), 1), 0) AS loss_rate",
        )
    )


def loss_provision(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the 12-month expected loss per month end and status, alongside actual subsequent write-offs.

    The provision is exposure times default rate times loss rate, and neither rate uses data from later months.
    ``defaulted_exposure`` is for backtesting and is null if the horizon has not elapsed by the cut-off.
    """
    ledger = Ledger(spark, source, policy)
    months = policy.book_months
    default_rates = compute_default_rates(
        build_month_end_positions(ledger, months)
    ).filter(f"ym >= {policy.status_from}")
    return select_report_columns(
        default_rates.join(compute_loss_rates(ledger, months), "ym"),
        *("ym", "status", "loans", "exposure", "default_rate", "loss_rate"),
        "double(exposure) * default_rate * loss_rate AS provision",
        f"IF(ym <= {shift_month(months.last, -HORIZON_MONTHS)}, defaulted_exposure, NULL) AS defaulted_exposure",
    )
