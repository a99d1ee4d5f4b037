"""Forecast scheduled revenue, loan status mix and vintage collections from portfolio history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake import codes
from lendlake.book.month_end import logged_status_changes
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import sum_null_as_zero, sum_money, total
from lendlake.functions.months import MonthRange, months_since, shift_month, ym
from lendlake.operators.panel import LOAN_MONTH_WINDOW, build_monthly_panel
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import CASH


def revenue_runoff_forecast(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the remaining scheduled principal and revenue on performing loans, by product and month.

    Expected revenue is scheduled revenue times the product's installment pay rate over the trailing 12 months.
    """
    ledger = Ledger(spark, source, policy)
    review_month = MonthRange.at(policy.review_date)
    review_date = literal(policy.review_date)
    performing = (
        logged_status_changes(ledger.status_entries, review_month)
        .rows.filter("logged = 'PL'")
        .select("loan_id")
    )
    revenue = sum_null_as_zero("interest", "origination_fee", "service_fee")
    scheduled = (
        ledger.original_installments.filter(
            f"due_on > {review_date} AND (effective_on IS NULL OR effective_on > {review_date})"
        )
        .groupBy("loan_id", *aliased_columns(ym=ym("due_on")))
        .agg(
            *aliased_columns(
                principal=sum_money("principal"), revenue=sum_money(revenue)
            )
        )
        .join(
            ledger.booked(performing, "product", "paid_out_on").filter(
                f"paid_out_on <= {review_date}"
            ),
            "loan_id",
        )
        .groupBy("product", "ym")
        .agg(
            *aliased_columns(
                loans="count(*)", principal="sum(principal)", revenue="sum(revenue)"
            )
        )
    )
    trailing_year = MonthRange(
        shift_month(review_month.last, -11), review_month.ends_on
    )
    billed = ledger.original_installments.filter(
        f"{trailing_year.holds('due_on')} AND state != '{codes.CANCELLED}'"
    )
    pay_rates = (
        ledger.booked(billed, "product")
        .groupBy("product")
        .agg(
            *aliased_columns(paid=f"count_if(effective_on <= {review_date}) / count(*)")
        )
    )
    return select_report_columns(
        scheduled.join(pay_rates, "product", "left"),
        *scheduled.columns,
        "coalesce(paid, 0) AS pay_rate",
        "revenue * pay_rate AS expected_revenue",
    )


def status_mix_projection(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    steps: int = 24,
) -> DataFrame:
    """Project monthly loan counts per status with a Markov chain fitted on the last 12 months of transitions.

    Only counting the transitions is distributed. The transition matrix has at most one entry per
    pair of statuses, so it is iterated in a single SQL expression.
    """
    ledger = Ledger(spark, source, policy)
    last_month = policy.last_closed_month
    months = MonthRange.of(shift_month(last_month, -12), last_month)
    status_changes = logged_status_changes(ledger.status_entries, months)
    # Rows in the last month have no next status and form the initial distribution.
    transitions = (
        build_monthly_panel(
            months, replace(status_changes, rows=ledger.booked(status_changes.rows))
        )
        .selectExpr(
            "logged AS status",
            f"lead(logged) OVER ({LOAN_MONTH_WINDOW}) AS next_status",
        )
        .groupBy("status", "next_status")
        .agg(*aliased_columns(loans="count(*)"))
    )
    markov_chain = (
        transitions.groupBy("status")
        .agg(
            *aliased_columns(
                start=total("double(loans)", "next_status IS NULL"),
                moved=total("loans", "next_status IS NOT NULL"),
                moved_to="map_from_entries(collect_list((next_status, loans)) FILTER (WHERE next_status IS NOT NULL))",
            )
        )
        .selectExpr("collect_list((status, start, moved, moved_to)) AS states")
    )
    transition_prob = "IF(a.moved = 0, int(a.status = b.status), coalesce(a.moved_to[b.status], 0) / a.moved)"
    next_mix = f"""transform(states, b ->
        aggregate(zip_with(states, element_at(mixes, -1), (a, n) -> n * {transition_prob}), 0D, (s, inflow) -> s + inflow))"""
    projection = f"""aggregate(array_repeat(0, {steps}), array(transform(states, a -> a.start)),
        (mixes, i) -> array_append(mixes, {next_mix}))"""
    return markov_chain.selectExpr(
        "states.status AS statuses", f"posexplode({projection}) AS (step, mix)"
    ).selectExpr(
        "step", "inline(arrays_zip(statuses, mix)) AS (status, expected_loans)"
    )


def vintage_completion_forecast(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    horizon: int = 60,
) -> DataFrame:
    """Forecast each vintage's cumulative collections up to ``horizon`` months on book using the chain-ladder method.

    Each future period is projected with its volume-weighted development factor, computed over all
    vintages for which that period has been observed.
    """
    ledger = Ledger(spark, source, policy)
    last_month = policy.last_closed_month
    paid_installments = ledger.original_installments.filter(
        policy.history_months.reached("effective_on")
    )
    cash_by_period = (
        ledger.booked(paid_installments, "vintage_ym")
        .groupBy(
            "vintage_ym",
            *aliased_columns(
                period=f"greatest({months_since('vintage_ym', ym('effective_on'))}, 0)"
            ),
        )
        .agg(*aliased_columns(cash=sum_money(CASH)))
    )
    vintages = ledger.booked_loans.select("vintage_ym").distinct()
    periods = vintages.selectExpr("*", f"explode(sequence(0, {horizon})) AS period")
    vintage_window = "OVER (PARTITION BY vintage_ym ORDER BY period)"
    period_window = "OVER (PARTITION BY period)"
    development_triangle = (
        union_by_name(cash_by_period, periods)
        .filter(f"vintage_ym <= {last_month} AND period <= {horizon}")
        .repartition("vintage_ym")
        .groupBy("vintage_ym", "period")
        .agg(*aliased_columns(cash=total("cash")))
        .selectExpr(
            "*", f"period <= {months_since('vintage_ym', str(last_month))} AS observed"
        )
        .selectExpr("*", f"sum(cash) {vintage_window} AS so_far")
        .selectExpr(
            "*",
            f"sum(IF(observed, so_far, 0)) {period_window} AS reached",
            f"sum(IF(observed, so_far - cash, 0)) {period_window} AS started",
        )
    )
    development_factor = F.expr(
        "IF(observed OR started <= 0, 1D, double(reached) / double(started))"
    )
    cumulative_factor = F.product(development_factor).over(
        Window.partitionBy("vintage_ym").orderBy("period")
    )
    return development_triangle.withColumn("growth", cumulative_factor).selectExpr(
        "vintage_ym", "period", "observed", "so_far * growth AS cumulative_cash"
    )
