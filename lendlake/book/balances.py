"""Finance rules for monthly loan balances: credit payments in the month they are made and cap balance increases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.book.month_end import build_loan_month_panel
from lendlake.functions.columns import exprs, aliased_columns, select_report_columns
from lendlake.functions.money import as_money
from lendlake.operators.panel import (
    LOAN_MONTH_WINDOW,
    MonthlyChanges,
    running_max_exprs,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import INSTALLMENT_MONTHS


def payment_balance_agg(condition: str = "true") -> str:
    """Return a SQL aggregate for the balance reading per loan and ``ym``, from payments matching ``condition``.

    Uses the lowest balance among the month's on-time or early payments, falling back to the last late
    payment, or null if there are no payments. If the selected row is a reversal, ``reversed_in`` identifies
    its schedule. The input must include the ``INSTALLMENT_MONTHS`` columns.
    """
    paid_in_month = f"effective_ym = ym AND {condition}"
    balance_struct = f"({as_money('balance')} AS balance, IF(amount_paid < 0, segment, NULL) AS reversed_in)"
    on_time = f"min({balance_struct}) FILTER (WHERE {paid_in_month} AND due_ym >= ym)"
    last_payment = f"max_by({balance_struct}, (segment, due_on, installment_id)) FILTER (WHERE {paid_in_month})"
    basis = f"IF({on_time} IS NULL, 'late', 'on_time')"
    selected = f"coalesce({on_time}, {last_payment})"
    return f"IF({last_payment} IS NULL, NULL, {_balance_reading_struct(True, basis, f'{selected}.balance', f'{selected}.reversed_in')})"


def opening_balance_changes(loans: DataFrame) -> MonthlyChanges:
    """Return the loan amount as each loan's initial balance ``reading``.

    Readings are carried forward with a running max, so payments in the first month take precedence.
    """
    opening_reading = _balance_reading_struct(
        False, "'carried'", as_money("coalesce(amount, 0)"), "bigint(NULL)"
    )
    loan_amounts = loans.selectExpr("loan_id", "vintage_ym AS ym", "amount")
    return MonthlyChanges(
        loan_amounts.selectExpr("loan_id", "ym", f"{opening_reading} AS reading"),
        running_max_exprs("reading"),
    )


def latest_schedule_balance_agg(condition: str) -> str:
    """Return a loan-month SQL aggregate whose running max gives the latest paid schedule and its lowest balance."""
    paid_in_month = f"effective_ym = ym AND {condition} AND amount_paid >= 0"
    return f"max((segment, -balance AS depth, balance)) FILTER (WHERE {paid_in_month})"


def cap_balance_increases(
    balance: str, strict: bool = False, prev_balance_col: str | None = None
) -> str:
    """Return SQL that caps ``balance`` at the previous month's uncapped value in a monthly panel.

    With ``strict``, the cap is the minimum over all earlier months.
    ``prev_balance_col`` names the column with the previous month's balance, if the panel has one.
    """
    if prev_balance_col and not strict:
        return f"least({balance}, {prev_balance_col})"
    lookback = "UNBOUNDED" if strict else "1"
    return f"min({balance}) OVER ({LOAN_MONTH_WINDOW} ROWS BETWEEN {lookback} PRECEDING AND CURRENT ROW)"


def repair_reversed_balances(book: DataFrame) -> DataFrame:
    """Correct ``balance`` in months where a payment reversal set it. Adds ``balance_before`` and ``corrected``.

    A reversal carries an older, higher balance, which the cap suppresses for only one month. Until the
    next payment, use the lowest balance among that schedule's paid rows, provided it is the active schedule.
    """
    corrected_balance = "IF(is_reversed, least(balance, lowest_paid), balance)"
    return book.withColumns(
        exprs(
            balance_before="balance",
            corrected=f"{corrected_balance} != balance",
            balance=corrected_balance,
        )
    )


def payment_timing_balance(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute monthly balances, crediting early and late payments in the month they were made.

    ``rose`` flags the months in which a balance increase was capped.
    """
    ledger = Ledger(spark, source, policy)
    months = policy.book_months
    payment_balances = (
        ledger.installments.filter(
            f"balance IS NOT NULL AND {months.reached('effective_on')}"
        )
        .selectExpr("*", *INSTALLMENT_MONTHS, "effective_ym AS ym")
        .groupBy("loan_id", "ym")
        .agg(*aliased_columns(reading=payment_balance_agg()))
    )
    panel = build_loan_month_panel(
        ledger.booked_loans,
        months,
        opening_balance_changes(ledger.booked_loans),
        MonthlyChanges(payment_balances),
    ).selectExpr(
        "loan_id",
        "ym",
        "IF(reading.ym = ym, reading.basis, 'carried') AS basis",
        "reading.balance AS raw_balance",
        f"{cap_balance_increases('reading.balance')} AS balance",
    )
    return select_report_columns(panel, "*", "balance < raw_balance AS rose")


def _balance_reading_struct(
    from_payments: bool, basis: str, balance: str, reversed_in: str
) -> str:
    sort_fields = f"ym, {from_payments} AS from_payments"
    return f"({sort_fields}, {basis} AS basis, {balance} AS balance, {reversed_in} AS reversed_in)"
