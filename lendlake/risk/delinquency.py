"""Delinquency metrics: roll rates, collection efficiency and payment delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import logged_months
from lendlake.functions.buckets import delinquency_bucket
from lendlake.functions.columns import aliased_columns, is_in, select_report_columns
from lendlake.functions.money import safe_divide, sum_money
from lendlake.functions.months import MonthRange, month_end, shift_month, ym
from lendlake.operators.panel import LOAN_MONTH_WINDOW, MonthlyChanges, held
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source

# Collection horizons in days after the due date, and the months needed for the longest to elapse.
COLLECTION_HORIZONS = (5, 30, 90)
_MONTHS_TO_MATURE = 3

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def track_oldest_unpaid(installments: DataFrame, months: MonthRange) -> MonthlyChanges:
    """Track changes in each loan's earliest unpaid due date at month end (``unpaid.due_on``).

    With instalments grouped by payment month, that date is the minimum over all later groups. It changes
    only in months with payments, so it is computed for those months rather than for every month end.
    """
    sentinel_month = shift_month(months.last, 1)
    payment_month = f"IF({months.reached('effective_on')}, {months.visible_from('effective_on')}, {sentinel_month})"
    latest_first_window = "PARTITION BY loan_id ORDER BY ym DESC"
    monthly_due_dates = (
        installments.groupBy("loan_id", *aliased_columns(ym=payment_month))
        .agg(*aliased_columns(due_on="min(due_on)"))
        .selectExpr(
            "*",
            f"min(due_on) OVER ({latest_first_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_month",
            f"lead(ym) OVER ({latest_first_window}) IS NULL AS is_first",
        )
    )
    month_end_state = "(ym, named_struct('due_on', after_month) AS unpaid)"
    initial_state = f"({shift_month(months.first, -1)} AS ym, named_struct('due_on', least(due_on, after_month)) AS unpaid)"
    changes = monthly_due_dates.selectExpr(
        "loan_id",
        f"inline(IF(is_first, array({initial_state}, {month_end_state}), array({month_end_state})))",
    )
    return MonthlyChanges(changes, held("unpaid"))


def delinquency_roll_rates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute month-over-month transition rates between delinquency buckets, by loan count."""
    ledger = Ledger(spark, source, policy)
    months = policy.history_months
    bucket = f"""CASE
        WHEN {is_in("logged", codes.CLOSED_STATUSES)} THEN 'Closed'
        WHEN {is_in("logged", codes.WRITTEN_OFF_STATUSES)} THEN 'Written off'
        WHEN {is_in("logged", codes.AGREEMENT_STATUSES)} THEN 'Restructured'
        ELSE {delinquency_bucket("days_late")} END"""
    return (
        logged_months(
            ledger, months, track_oldest_unpaid(ledger.original_installments, months)
        )
        .selectExpr(
            "*",
            f"datediff({month_end('ym')}, unpaid.due_on) AS days_late",
            f"{bucket} AS to_bucket",
        )
        .selectExpr(
            "ym",
            f"lag(to_bucket) OVER ({LOAN_MONTH_WINDOW}) AS from_bucket",
            "to_bucket",
        )
        .filter("from_bucket IS NOT NULL")
        .groupBy("ym", "from_bucket", "to_bucket")
        .agg(*aliased_columns(loans="count(*)"))
        .selectExpr(
            "*",
            f"{safe_divide('loans', 'sum(loans) OVER (PARTITION BY ym, from_bucket)')} AS roll_rate",
        )
    )


def collection_efficiency(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the amounts collected within 5, 30 and 90 days of the due date, by product and due month.

    Month 0 is a product's subtotal and product 0 the grand total. The latest three closed months
    are excluded because their 90-day horizon has not elapsed.
    """
    ledger = Ledger(spark, source, policy)
    matured_months = MonthRange.up_to(
        shift_month(policy.last_closed_month, -_MONTHS_TO_MATURE)
    )
    due_installments = ledger.original_installments.filter(
        f"{matured_months.reached('due_on')} AND state != '{codes.CANCELLED}'"
        " AND amount_due > 0 AND coalesce(amount_paid, 0) >= 0"
    )
    capped_payment = "least(coalesce(amount_paid, 0), amount_due)"
    horizon_aggregations = {
        f"collected_{days}": sum_money(
            capped_payment, f"datediff(effective_on, due_on) <= {days}"
        )
        for days in COLLECTION_HORIZONS
    }
    aggregations = {
        "installments": "count(*)",
        "due": sum_money("amount_due"),
        **horizon_aggregations,
    }
    rollup_totals = (
        ledger.booked(due_installments, "product")
        .groupBy("product", *aliased_columns(ym=ym("due_on")))
        .agg(*aliased_columns(**aggregations))
        .rollup("product", "ym")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in aggregations}))
    )
    return select_report_columns(
        rollup_totals,
        "coalesce(product, 0) AS product",
        "coalesce(ym, 0) AS ym",
        *aggregations,
        f"{safe_divide(f'collected_{COLLECTION_HORIZONS[-1]}', 'due')} AS efficiency",
    )


def approx_days_late_quantiles(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the p50, p90 and p99 payment delay per product and due year using mergeable sketches."""
    ledger = Ledger(spark, source, policy)
    delays = ledger.original_installments.filter(
        f"state = '{codes.PAID}' AND amount_paid > 0 AND effective_on IS NOT NULL"
    ).selectExpr(
        "loan_id", "year(due_on) AS due_year", "datediff(effective_on, due_on) AS delay"
    )
    return (
        ledger.booked(delays, "product")
        .groupBy("product", "due_year")
        .agg(
            *aliased_columns(
                payments="count(*)",
                at=f"approx_percentile(delay, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "product",
            "due_year",
            "payments",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )
