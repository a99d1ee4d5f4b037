"""Finance's rules for inferring a loan's monthly status and overriding the logged status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import (
    build_loan_month_panel,
    logged_status_changes,
    logged_months,
)
from lendlake.functions.columns import literal, aliased_columns, union_by_name
from lendlake.functions.months import MonthRange, ym
from lendlake.operators.ordered import row_number, scan
from lendlake.operators.panel import MonthlyChanges, running_max_exprs
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import INSTALLMENT_MONTHS

# Status inference rules in ascending priority. Within a month, the highest-priority rule applies.
STATUS_RULES = ("paid", "cancelled", "logged", "repaid")


def status_changes(ledger: Ledger) -> DataFrame:
    """Return the latest status event per loan and month, with the loan's occurrence number for that status."""
    logged_df = ledger.status_entries.filter("logged_on IS NOT NULL").selectExpr(
        "loan_id",
        f"{ym('logged_on')} AS ym",
        "status_in AS status",
        f"code_in <=> '{codes.EXTENSION_CODE}' AS extension",
        "false AS is_repayment",
        "recorded_at",
        "log_id",
    )
    repaid_df = _get_repayment_months(ledger).selectExpr(
        "*", "'Amortized' AS status", "false AS extension", "true AS is_repayment"
    )
    order_cols = ["is_repayment", "recorded_at", "log_id"]
    events_df = scan(
        union_by_name(logged_df.distinct(), repaid_df),
        ["loan_id", "status"],
        order_cols,
        {"occurrence": row_number()},
        spread_like=logged_df,
    )
    latest_status_agg = f"max_by((status, occurrence), ({', '.join(order_cols)})) FILTER (WHERE status IS NOT NULL)"
    return (
        events_df.groupBy("loan_id", "ym")
        .agg(
            *aliased_columns(
                closing=latest_status_agg,
                extension="bool_or(extension)",
                events="count(*)",
            )
        )
        .selectExpr(
            "loan_id",
            "ym",
            "closing.status",
            "int(closing.occurrence) AS occurrence",
            "extension",
            "events",
        )
    )


def settlement_evidence_agg() -> str:
    """Return a SQL aggregate for status evidence from instalments due in a month and settled by month end.

    The input must be grouped by loan and ``ym`` and include the ``INSTALLMENT_MONTHS`` columns.
    """
    any_cancelled = (
        f"bool_or(due_ym = ym AND state = '{codes.CANCELLED}' AND effective_ym <= ym)"
    )
    is_paid = f"due_ym = ym AND state = '{codes.PAID}' AND segment = {codes.ORIGINAL_SEGMENT} AND effective_ym = ym"
    return f"""CASE WHEN {any_cancelled} THEN {_evidence("cancelled", "'Amortized'")}
                    WHEN bool_or({is_paid}) THEN {_evidence("paid", "'PL'")} END"""


def status_evidence(ledger: Ledger, months: MonthRange) -> MonthlyChanges:
    """Return monthly status ``evidence`` from each loan's disbursement, log and repayment, resolved by running max."""

    def select_evidence(df: DataFrame, rule: str, status: str) -> DataFrame:
        return df.selectExpr("loan_id", "ym", f"{_evidence(rule, status)} AS evidence")

    logged_df = logged_status_changes(
        ledger.status_entries.filter(months.holds("logged_on")), months
    ).rows
    evidence_df = union_by_name(
        select_evidence(
            ledger.booked_loans.selectExpr("loan_id", "vintage_ym AS ym"),
            "paid",
            "'PL'",
        ),
        select_evidence(logged_df, "logged", "logged"),
        select_evidence(_get_repayment_months(ledger), "repaid", "'Amortized'"),
    )
    return MonthlyChanges(evidence_df, running_max_exprs("evidence"))


def finished_on(policy: Policy) -> str:
    """Return a SQL aggregate for the payment date of a schedule's highest-numbered instalment, if paid by the cut-off."""
    last_paid_agg = _last_paid_installment_agg(policy)
    return (
        f"IF(max(number) = {last_paid_agg}.number, {last_paid_agg}.effective_on, NULL)"
    )


def override_rule(status: str, policy: Policy) -> str:
    """Return SQL for the name of the finance override that applies to a loan-month with this status, if any."""
    return f"""CASE
        WHEN {policy.is_closed_legacy} THEN 'legacy'
        WHEN {status} = 'CPL' AND coalesce({ym("title_transferred_on")} > ym, true) THEN 'title_not_transferred'
        END"""


def overridden_status(status: str, rule: str) -> str:
    """Return SQL for the status after applying the override named by ``rule``."""
    return f"CASE {rule} WHEN 'legacy' THEN 'Amortized' WHEN 'title_not_transferred' THEN 'RPL' ELSE {status} END"


def monthly_status_changes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each booked loan's latest status change per month, with its occurrence number and extension flag.

    A recorded repayment date is treated as a final change to Amortized in its month.
    """
    ledger = Ledger(spark, source, policy)
    return ledger.booked(status_changes(ledger))


def inferred_loan_status(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the inferred status for every loan-month and the rule that determined it.

    Precedence, highest first: the repayment date, the status log, a cancelled instalment, then an
    instalment paid in its due month. Months without evidence are forward-filled from the previous status.
    """
    ledger = Ledger(spark, source, policy)
    months = policy.book_months
    settled_df = ledger.installments.filter(
        f"{months.reached('due_on')} AND effective_on <= last_day(due_on)"
    )
    by_due_month = settled_df.selectExpr(
        "*", *INSTALLMENT_MONTHS, "due_ym AS ym"
    ).groupBy("loan_id", "ym")
    evidence_df = by_due_month.agg(*aliased_columns(evidence=settlement_evidence_agg()))
    return build_loan_month_panel(
        ledger.booked_loans,
        months,
        status_evidence(ledger, months),
        MonthlyChanges(evidence_df),
    ).selectExpr(
        "loan_id",
        "ym",
        "evidence.status",
        "IF(evidence.ym = ym, evidence.rule, 'carried') AS rule",
    )


def fully_paid_loans(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return loans that have paid the final instalment of their original schedule or of an agreement."""
    ledger = Ledger(spark, source, policy)
    return (
        ledger.installments.groupBy("loan_id", "segment")
        .agg(
            *aliased_columns(
                last_number="max(number)",
                last_paid=f"{_last_paid_installment_agg(policy)}.number",
            )
        )
        .filter("last_number = coalesce(last_paid, 0)")
        .groupBy("loan_id")
        .agg(
            *aliased_columns(
                by_original=f"bool_or(segment = {codes.ORIGINAL_SEGMENT})",
                by_agreement=f"bool_or(segment != {codes.ORIGINAL_SEGMENT})",
                last_number="max(last_number)",
            )
        )
        .join(ledger.loans.select("loan_id"), "loan_id")
    )


def book_status_overrides(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the loan-months whose status is changed by a finance override.

    Legacy loans are reported as repaid, and an agreement is treated as RPL until the car's title is transferred.
    """
    logged_df = logged_months(
        Ledger(spark, source, policy),
        policy.book_months,
        attributes=["title_transferred_on"],
    )
    return (
        logged_df.selectExpr(
            "loan_id",
            "ym",
            "coalesce(logged, 'PL') AS status_before",
            f"{override_rule('status_before', policy)} AS rule",
            f"{overridden_status('status_before', 'rule')} AS status_after",
        )
        .filter("status_after != status_before")
        .select("loan_id", "ym", "status_before", "status_after", "rule")
    )


def _evidence(rule: str, status: str) -> str:
    return f"(ym, {STATUS_RULES.index(rule)} AS strength, '{rule}' AS rule, {status} AS status)"


def _last_paid_installment_agg(policy: Policy) -> str:
    return f"max((number, effective_on)) FILTER (WHERE number IS NOT NULL AND effective_on <= {literal(policy.cutoff)})"


def _get_repayment_months(ledger: Ledger) -> DataFrame:
    repaid_df = ledger.booked_loans.filter(
        f"repaid_on <= {literal(ledger.policy.cutoff)}"
    )
    return repaid_df.selectExpr("loan_id", f"{ym('repaid_on')} AS ym")
