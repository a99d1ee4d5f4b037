"""Write-offs and restructurings: default rates, loss given default and agreement performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    aliased_columns,
    is_in,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import safe_divide, sum_money, total
from lendlake.functions.months import months_since, ym
from lendlake.operators.ordered import running_sum, scan, next_non_null
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import CASH

RELAPSE_DAYS = 365

_RECOVERY_COLUMNS = ("cash_recovered", "sale_recovered", "sale_costs")


def get_first_write_offs(ledger: Ledger) -> DataFrame:
    """Return the ``default_date`` and ``exposure`` of each loan's first write-off, regardless of later recoveries."""
    return (
        ledger.status_entries.filter("status_in = 'IMP' AND logged_on IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            *aliased_columns(
                default_date="min(logged_on)",
                exposure="coalesce(min_by(capital, (logged_on, log_id)), 0)",
            )
        )
    )


def compute_daily_recoveries(ledger: Ledger) -> DataFrame:
    """Aggregate instalment cash, car sale proceeds and sale costs per loan and day."""
    costs = (
        ledger.sale_costs.filter(
            f"NOT {is_in('cost_type', (codes.INTERNAL_HANDLING_COST, codes.SALE_VAT_COST))}"
        )
        .groupBy("sale_id")
        .agg(*aliased_columns(sale_costs="sum(cost)"))
    )
    inflows = union_by_name(
        ledger.installments.selectExpr(
            "loan_id", "effective_on", f"{CASH} AS cash_recovered"
        ),
        ledger.sales.join(costs, "sale_id", "left").selectExpr(
            "loan_id",
            "cashed_on AS effective_on",
            "net_paid AS sale_recovered",
            "sale_costs",
        ),
    )
    return (
        inflows.filter("effective_on IS NOT NULL")
        .groupBy("loan_id", "effective_on")
        .agg(*aliased_columns(**{name: sum_money(name) for name in _RECOVERY_COLUMNS}))
    )


def default_vintage_curves(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute cumulative defaults by origination month and months on book, as a share of loans and of principal."""
    ledger = Ledger(spark, source, policy)
    last_month = policy.last_closed_month
    default_period = f"IF(default_date IS NULL, NULL, greatest({months_since('vintage_ym', ym('default_date'))}, 0))"
    outcomes = (
        ledger.booked_loans.filter(f"vintage_ym <= {last_month}")
        .join(get_first_write_offs(ledger), "loan_id", "left")
        .groupBy("vintage_ym", *aliased_columns(defaulted_in=default_period))
        .agg(
            *aliased_columns(
                loans="count(*)", granted=total("amount"), exposure=total("exposure")
            )
        )
    )
    curves = (
        outcomes.selectExpr(
            "*",
            f"explode(sequence(0, {months_since('vintage_ym', str(last_month))})) AS period",
        )
        .groupBy("vintage_ym", "period")
        .agg(
            *aliased_columns(
                loans="sum(loans)",
                granted="sum(granted)",
                defaults=total("loans", "defaulted_in <= period"),
                default_capital=total("exposure", "defaulted_in <= period"),
            )
        )
    )
    return select_report_columns(
        curves,
        "*",
        f"{safe_divide('defaults', 'loans')} AS default_rate",
        f"{safe_divide('default_capital', 'granted')} AS capital_rate",
    )


def loss_given_default(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute post-default cash and car sale recoveries and the net loss for each written-off loan."""
    ledger = Ledger(spark, source, policy)
    recoveries = (
        ledger.booked(get_first_write_offs(ledger))
        .join(compute_daily_recoveries(ledger), "loan_id", "left")
        .groupBy("loan_id", "default_date", "exposure")
        .agg(
            *aliased_columns(
                **{
                    name: total(name, "effective_on > default_date")
                    for name in _RECOVERY_COLUMNS
                }
            )
        )
    )
    return select_report_columns(
        recoveries,
        "*",
        "exposure - cash_recovered - sale_recovered + sale_costs AS loss",
        f"{safe_divide('loss', 'exposure')} AS loss_rate",
    )


def agreement_performance(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute collection rates and re-defaults within a year, by signing year and restructuring attempt."""
    ledger = Ledger(spark, source, policy)
    closed_months = policy.history_months
    signings = ledger.agreements.filter(
        "NOT is_void AND signed_on IS NOT NULL"
    ).selectExpr("loan_id", "signed_on AS day", "segment", "amount")
    npl_events = ledger.status_entries.filter(
        "status_in = 'NPL' AND logged_on IS NOT NULL"
    )
    # An NPL event sorts before an agreement signed on the same day, so only later events count as re-defaults.
    agreements = scan(
        union_by_name(
            signings, npl_events.selectExpr("loan_id", "logged_on AS day").distinct()
        ),
        ["loan_id"],
        ["day", "segment"],
        {
            "attempt": running_sum("int(segment IS NOT NULL)"),
            "next_lapse": next_non_null("IF(segment IS NULL, day, NULL)"),
        },
    ).filter("segment IS NOT NULL")
    collection_totals = ledger.agreement_schedules.groupBy("segment").agg(
        *aliased_columns(
            due=total(
                "amount_due",
                f"{closed_months.reached('due_on')} AND coalesce(amount_paid, 0) >= 0",
            ),
            collected=total(CASH, closed_months.reached("effective_on")),
        )
    )
    return select_report_columns(
        agreements.join(collection_totals, "segment", "left")
        .groupBy(*aliased_columns(signed_year="year(day)", attempt="int(attempt)"))
        .agg(
            *aliased_columns(
                agreements="count(*)",
                amount=total("amount"),
                due=total("due"),
                collected=total("collected"),
                collection_rate=safe_divide("sum(collected)", "sum(due)"),
                relapsed=f"count_if(datediff(next_lapse, day) <= {RELAPSE_DAYS})",
            )
        )
    )
