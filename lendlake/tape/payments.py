"""Regular payments: daily cash allocation by component and cumulative principal recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession

from lendlake.functions.columns import exprs, aliased_columns, select_report_columns
from lendlake.functions.money import net_of_vat, sum_null_as_zero, sum_money
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import (
    IS_PAYMENT,
    VAT,
    signed_component,
    add_installment_facts,
)

# The components that a payment is expected to cover.
CHARGED_COMPONENTS = (
    "principal",
    "origination_fee",
    "fee_vat",
    "interest",
    "service_fee",
    "service_vat",
)

# The scheduled components reported on the collections tape, and the full set that cash is allocated to.
COMPONENTS = (
    "principal",
    "origination_fee",
    "fee_vat",
    "interest",
    "interest_vat",
    "service_fee",
    "service_vat",
)
CASH_PARTS = (*COMPONENTS, "insurance", "late_fee", "late_fee_vat")


def aggregate_daily_payments(facts: DataFrame) -> DataFrame:
    """Sum each payment component by loan and effective date.

    A day counts as a reversal if its first payment is a reversal; all its components are then negative.
    """
    component_exprs = {
        **{
            name: name
            for name in ("amount_paid", "principal", "origination_fee", "service_fee")
        },
        "interest": sum_null_as_zero("interest", "plus_fee"),
        "vat": VAT,
    }
    daily_payments = _group_by_payment_day(facts).agg(
        *aliased_columns(
            payments="count(*)",
            reversal="min_by(amount_paid < 0, (segment, due_on, installment_id))",
            late_fee=sum_money("late_fee"),
            **{name: sum_money(expr) for name, expr in component_exprs.items()},
        )
    )
    return daily_payments.withColumns(
        exprs(
            **{
                name: f"IF(reversal, -abs({name}), abs({name}))"
                for name in component_exprs
            },
            late_fee="greatest(IF(reversal, -late_fee, late_fee), 0)",
        )
    )


def compute_net_payments(
    facts: DataFrame, policy: Policy, **extra_aggs: str
) -> DataFrame:
    """Compute net payment components by loan and effective date, plus any ``extra_aggs``.

    Amounts are signed per row, so a payment and its reversal cancel out. An on-time overpayment counts as
    interest. If a day's payments do not cover its components, the shortfall is deducted from the service fee.
    """
    component_exprs = {
        **{name: signed_component(name) for name in COMPONENTS},
        "interest": sum_null_as_zero(signed_component("interest"), "plus_fee"),
        "insurance": signed_component(
            sum_null_as_zero("insurance", "insurance_capital")
        ),
        **{name: name for name in ("amount_paid", "plus_fee")},
    }
    late_fee_aggs = {
        name: f"greatest({sum_money(name)}, 0)" for name in ("late_fee", "late_fee_vat")
    }
    agg_columns = aliased_columns(
        **{name: sum_money(expr) for name, expr in component_exprs.items()},
        **late_fee_aggs,
        **extra_aggs,
    )
    return rebalance_shortfalls(
        _group_by_payment_day(facts).agg(*agg_columns), " + ".join(CASH_PARTS), policy
    )


def find_shortfall_days(installments: DataFrame, policy: Policy) -> DataFrame:
    """Return rebalanced totals for the days on which a loan's positive payments did not cover the charged components."""
    daily_payments = _group_by_payment_day(installments.filter("amount_paid > 0")).agg(
        *aliased_columns(
            amount_paid=sum_money("amount_paid"),
            components=sum_money(sum_null_as_zero(*CHARGED_COMPONENTS)),
            service_fee=sum_money("service_fee"),
            service_vat=sum_money("service_vat"),
        )
    )
    return rebalance_shortfalls(daily_payments, "components", policy).filter(
        "shortfall > 0"
    )


def rebalance_shortfalls(
    daily_payments: DataFrame, component_total: str, policy: Policy
) -> DataFrame:
    """Where ``component_total`` exceeds a positive payment, deduct the ``shortfall`` from the service fee and its VAT."""
    difference = f"{component_total} - amount_paid"
    shortfall = (
        f"IF(amount_paid > 0 AND {difference} > {policy.tolerance}, {difference}, 0)"
    )
    net_shortfall = f"IF(shortfall = 0, 0, {net_of_vat('shortfall', policy.vat_rate)})"
    return daily_payments.selectExpr("*", f"{shortfall} AS shortfall").withColumns(
        exprs(
            service_fee=f"service_fee - {net_shortfall}",
            service_vat=f"service_vat - (shortfall - {net_shortfall})",
        )
    )


def recovery_exprs(
    cumulative_principal: str, cumulative_fee: str, policy: Policy
) -> dict[str, str]:
    """Return SQL for a loan's recovered and outstanding amounts, given the cumulative principal and fee paid.

    Principal recovered is capped at the principal lent.
    """
    loan_amount = "coalesce(amount, 0)"
    opening_fee = "coalesce(opening_fee, 0)"
    recovered = f"least({cumulative_principal}, {loan_amount} - IF({policy.is_old_style}, 0, {opening_fee}))"
    return {
        "principal_recovered": recovered,
        "pending_fee": f"{opening_fee} - {cumulative_fee}",
        "principal_outstanding": f"{loan_amount} - {recovered} - IF({policy.is_old_style}, 0, {cumulative_fee})",
    }


def payment_buckets(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each booked loan's payments per effective date, split into principal, fees, interest and VAT."""
    ledger = Ledger(spark, source, policy)
    return select_report_columns(
        ledger.booked(
            aggregate_daily_payments(add_installment_facts(ledger.installments, policy))
        ),
        "loan_id",
        "effective_on AS pay_date",
        "payments",
        "reversal",
        "amount_paid AS amount",
        "principal",
        "origination_fee",
        "service_fee",
        "vat",
        "interest",
        "late_fee",
    )


def short_payment_rebalance(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each loan's underpaid days, with the service fee and its VAT reduced to absorb the shortfall."""
    ledger = Ledger(spark, source, policy)
    return select_report_columns(
        ledger.booked(find_shortfall_days(ledger.original_installments, policy)),
        "loan_id",
        "effective_on AS pay_date",
        "amount_paid AS paid",
        "components",
        "shortfall",
        "service_fee",
        "service_vat AS service_fee_vat",
    )


def principal_recovered_running(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the principal recovered, pending origination fee and principal outstanding after each payment date."""
    ledger = Ledger(spark, source, policy)
    daily_payments = _group_by_payment_day(ledger.installments).agg(
        *aliased_columns(
            principal=sum_money(signed_component("principal")),
            fee=sum_money(signed_component("origination_fee")),
        )
    )
    window_clause = "OVER (PARTITION BY loan_id ORDER BY effective_on)"
    running_totals = ledger.booked(daily_payments, "amount", "opening_fee").selectExpr(
        "*",
        f"sum(principal) {window_clause} AS principal_so_far",
        f"sum(fee) {window_clause} AS fee_so_far",
    )
    recovery = recovery_exprs("principal_so_far", "fee_so_far", policy)
    return select_report_columns(
        running_totals.select(
            "loan_id", *aliased_columns(pay_date="effective_on", **recovery)
        )
    )


def _group_by_payment_day(installments: DataFrame) -> GroupedData:
    return installments.filter(f"{IS_PAYMENT} AND effective_on IS NOT NULL").groupBy(
        "loan_id", "effective_on"
    )
