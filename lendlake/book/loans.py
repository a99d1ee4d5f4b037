"""Reporting eligibility, attributes and risk flags, with one row per loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import format_percent
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source

# Underwriting's loan-to-value cap, and the day-count convention finance uses for customer age.
MAX_LTV = 0.75
DAYS_PER_YEAR = 360


def enrich_loans(loans: DataFrame, ledger: Ledger) -> DataFrame:
    """Join ``loans`` to their customer and recorded owner, and add derived attributes."""
    return (
        loans.join(ledger.owners, "owner_id", "left")
        .join(ledger.customers, "customer_id", "left")
        .selectExpr(
            "*",
            "amount - opening_fee AS net_amount",
            f"int(floor(datediff({literal(ledger.policy.cutoff)}, born_on) / {DAYS_PER_YEAR})) AS customer_age",
            "appraisal AS collateral",
            f"least(try_divide(double(amount), double(appraisal)), {MAX_LTV}) AS initial_ltv",
            f"{format_percent('rate')} AS interest_rate",
        )
    )


def with_risk_flags(loans: DataFrame, ledger: Ledger) -> DataFrame:
    """Add lifetime risk flags to each loan, such as ``restructured``, ``sold`` and ``npl_once``."""
    valid_agreements = ledger.agreements.filter("NOT is_void").join(
        ledger.agreement_schedules.select("segment").distinct(), "segment"
    )
    status_events = ledger.status_entries.selectExpr(
        "loan_id",
        "status_in = 'NPL' AS npl",
        "IF(status_in = 'IMP', logged_on, NULL) AS written_off_on",
        f"code_in = '{codes.EXTENSION_CODE}' AS extended",
    ).filter("npl OR extended OR written_off_on IS NOT NULL")
    events = union_by_name(
        valid_agreements.selectExpr("loan_id", "true AS restructured"),
        ledger.sales.selectExpr("loan_id", "true AS sold"),
        status_events,
    )
    flag_cols = ("restructured", "sold", "npl", "extended")
    history = events.groupBy("loan_id").agg(
        *aliased_columns(
            default_date="min(written_off_on)",
            **{flag: f"bool_or({flag})" for flag in flag_cols},
        )
    )
    return (
        loans.join(history, "loan_id", "left")
        .fillna(False, flag_cols)
        .selectExpr(
            "* EXCEPT (npl)",
            "int(npl) AS npl_once",
            """CASE WHEN restructured AND sold THEN 'Restructured & Car Sold'
                    WHEN restructured THEN 'Restructured'
                    WHEN sold THEN 'Car Sold'
                    ELSE 'Not Restructured' END AS flag""",
        )
    )


def loan_eligibility(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return whether each loan is included in the finance reports, with the first matching reason.

    Forced loans bypass all other checks, including the date range.
    """
    reason = f"""CASE
        WHEN {is_in("loan_id", policy.forced_loans)} THEN 'forced'
        WHEN {is_in("loan_id", policy.excluded_loans)} THEN 'excluded'
        WHEN NOT {is_in("product", policy.products)} THEN 'other_product'
        WHEN loan_state = {codes.VOID} THEN 'void'
        WHEN paid_out_on IS NULL THEN 'not_paid_out'
        WHEN paid_out_on NOT BETWEEN {literal(policy.start)} AND {literal(policy.cutoff)} THEN 'out_of_range'
        ELSE 'eligible' END"""
    return Ledger(spark, source, policy).loans.selectExpr(
        "loan_id",
        f"{reason} AS reason",
        "reason IN ('forced', 'eligible') AS included",
        "vintage_ym",
    )


def loan_attributes(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the loan tape's descriptive columns. Loan-to-value defaults to the cap if it cannot be computed."""
    ledger = Ledger(spark, source, policy)
    return select_report_columns(
        enrich_loans(ledger.booked_loans, ledger),
        "loan_id",
        "customer_id",
        "net_amount",
        "customer_age",
        "salary",
        "collateral",
        "owner",
        "initial_ltv",
        "interest_rate",
    )


def loan_risk_flags(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each booked loan's restructuring, car sale, NPL and extension flags, and its first write-off date."""
    ledger = Ledger(spark, source, policy)
    flagged = with_risk_flags(ledger.booked_loans.select("loan_id"), ledger)
    return flagged.select("loan_id", "flag", "npl_once", "default_date", "extended")
