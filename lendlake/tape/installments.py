"""Row-level instalment facts: transaction type, days late and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import exprs, is_in, select_report_columns
from lendlake.functions.money import net_of_vat, sum_null_as_zero, included_vat
from lendlake.functions.months import ym
from lendlake.operators.ordered import (
    WindowMeasure,
    latest,
    nulls_last,
    previous_non_null,
    row_number,
    scan,
)
from lendlake.policy import DEFAULT_POLICY, MEXICAN_POLICY, Policy
from lendlake.sources import Ledger, Source

# A regular payment or its reversal, as opposed to an early payoff or a rejected debit.
IS_PAYMENT = f"({is_in('state', (codes.OPEN, codes.PAID))} AND amount_paid != 0)"

INSTALLMENT_MONTHS = (
    f"{ym('due_on')} AS due_ym",
    f"{ym('effective_on')} AS effective_ym",
)

EXCESS = "(coalesce(amount_paid, 0) - coalesce(amount_due, 0))"
VAT = sum_null_as_zero("interest_vat", "service_vat", "fee_vat")
CASH = sum_null_as_zero("amount_paid", "payoff")

# Payoffs and underpayments count in their entirety; a full payment contributes its principal and origination fee.
PRINCIPAL_RECOVERED = f"""CASE
    WHEN payoff > 0 THEN payoff
    WHEN {EXCESS} >= 0 THEN {sum_null_as_zero("principal", "origination_fee")}
    ELSE coalesce(amount_paid, 0) END"""


def signed_component(component: str) -> str:
    """Return SQL that gives a component the sign of its payment. The source stores reversal components as positive."""
    return f"IF(amount_paid < 0, -{component}, {component})"


def is_paid_late(policy: Policy) -> str:
    """Return a SQL predicate that is true if the customer paid after the grace period, and null if unpaid."""
    return f"(datediff(paid_on, due_on) > {policy.grace_days})"


def add_installment_facts(installments: DataFrame, policy: Policy) -> DataFrame:
    """Add the transaction type, principal recovered, days late and fees of each instalment.

    The difference between a late payment and the amount due is its ``late_fee``; an overpayment made
    on time is a ``plus_fee``. In Mexico both include VAT, which is moved to separate columns.
    """
    facts = installments.withColumns(
        exprs(
            transaction_type="IF(amount_paid < 0, 'Reversal', 'Payment')",
            principal_recovered=f"IF(payoff < 0, NULL, {PRINCIPAL_RECOVERED})",
            days_late=f"""CASE
                WHEN state = '{codes.CANCELLED}' AND payoff IS NULL THEN 0
                WHEN {is_in("state", (codes.PAID, codes.CANCELLED))} THEN datediff(effective_on, due_on) END""",
            late_fee=f"IF({is_paid_late(policy)} AND amount_paid > 0, {EXCESS}, 0)",
            plus_fee=f"IF(NOT {is_paid_late(policy)} AND {EXCESS} > 0 AND amount_due != 0, {EXCESS}, 0)",
            late_fee_vat="0.00",
        )
    )
    if not policy.is_mexican:
        return facts
    return facts.withColumns(
        exprs(
            late_fee=net_of_vat("late_fee", policy.vat_rate),
            late_fee_vat=included_vat("late_fee", policy.vat_rate),
            plus_fee=net_of_vat("plus_fee", policy.vat_rate),
            interest_vat=f"coalesce(interest_vat, 0) + {included_vat('plus_fee', policy.vat_rate)}",
        )
    )


def installment_facts(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the transaction type, principal recovered, days late and fees for every instalment of the booked loans."""
    ledger = Ledger(spark, source, policy)
    return select_report_columns(
        ledger.booked(add_installment_facts(ledger.installments, policy)),
        "segment",
        "installment_id",
        "loan_id",
        "transaction_type",
        "principal_recovered",
        "days_late",
        "late_fee",
        "plus_fee",
    )


def vat_carve_out(
    spark: SparkSession, source: Source, policy: Policy = MEXICAN_POLICY
) -> DataFrame:
    """Split each late or extra fee into its net amount and its VAT, as Mexico requires.

    An extra fee is booked as interest, so its VAT is added to the VAT on interest.
    """
    ledger = Ledger(spark, source, policy)
    fees = ledger.installments.selectExpr(
        "*",
        "amount_paid - amount_due AS gross",
        f"""CASE WHEN {is_paid_late(policy)} AND amount_paid > 0 AND gross != 0 THEN 'late'
                 WHEN NOT {is_paid_late(policy)} AND gross > 0 AND amount_due != 0 THEN 'extra' END AS kind""",
    ).filter("kind IS NOT NULL")
    return select_report_columns(
        ledger.booked(fees),
        "segment",
        "installment_id",
        "loan_id",
        "kind",
        "gross",
        f"{net_of_vat('gross', policy.vat_rate)} AS net",
        "gross - net AS vat",
        "coalesce(interest_vat, 0) + IF(kind = 'extra', vat, 0) AS interest_vat",
    )


def balance_resequencing(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Order each original schedule by descending balance and forward-fill the balance excluding the fee.

    Loans paid by post keep their due date order, because their payments do arrive out of order.
    """
    ledger = Ledger(spark, source, policy)
    installments = ledger.original_installments.select(
        "loan_id", "installment_id", "due_on", "balance", "net_balance"
    )
    date_order = ["due_on", "installment_id"]
    balance_order = [*nulls_last("-balance"), *date_order]

    def build_window_measures(prefix: str) -> dict[str, WindowMeasure]:
        return {
            f"{prefix}_place": row_number(),
            f"{prefix}_before": previous_non_null("struct(balance)"),
            f"{prefix}_net": latest("net_balance"),
        }

    def select_by_pay_method(measure: str) -> str:
        return (
            f"IF(pay_method = {codes.PAID_BY_POST}, dated_{measure}, falling_{measure})"
        )

    with_date_measures = scan(
        installments, ["loan_id"], date_order, build_window_measures("dated")
    )
    loans = ledger.booked_loans.select("loan_id", "pay_method")
    return select_report_columns(
        scan(
            with_date_measures,
            ["loan_id"],
            balance_order,
            build_window_measures("falling"),
            spread_like=installments,
            join=loans,
        ),
        "installment_id",
        "loan_id",
        f"int({select_by_pay_method('place')}) AS position",
        "position != dated_place AS moved",
        f"{select_by_pay_method('before')}.balance AS previous_balance",
        f"coalesce({select_by_pay_method('net')}, balance) AS balance_without_fee",
    )
