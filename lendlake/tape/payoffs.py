"""Early payoff allocation. The source records one lump sum, which accounting needs split into components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    exprs,
    literal,
    aliased_columns,
    select_report_columns,
)
from lendlake.functions.money import (
    as_money,
    net_of_vat,
    safe_divide,
    sum_money,
    round_to_cents,
    total,
    included_vat,
)
from lendlake.operators.joins import join_per_key
from lendlake.operators.ordered import previous_non_null, scan
from lendlake.operators.waterfall import allocate_waterfall
from lendlake.policy import DEFAULT_POLICY, MEXICAN_POLICY, Policy
from lendlake.sources import Ledger, Source, mexican_book
from lendlake.tape.installments import IS_PAYMENT, signed_component
from lendlake.tape.payments import COMPONENTS

# An extension settles the pending origination fee; the remainder is principal.
_EXTENSION_PARTS = {"origination_fee": "fee_owed", "principal": "payoff - fee_owed"}


def repaid_per_loan(installments: DataFrame) -> DataFrame:
    """Sum the principal and origination fee repaid through each loan's regular payments."""
    sum_exprs = {
        "principal_paid": sum_money(signed_component("principal")),
        "fee_paid": sum_money(signed_component("origination_fee")),
    }
    return (
        installments.filter(IS_PAYMENT)
        .groupBy("loan_id")
        .agg(*aliased_columns(**sum_exprs))
    )


def get_payoffs_with_debt(
    ledger: Ledger, installments: DataFrame, repaid_totals: DataFrame | None = None
) -> DataFrame:
    """Return the payoff rows of booked loans, with the principal and fee outstanding after regular payments.

    ``extended`` distinguishes loans paid off by a new loan from those paid off by the customer. Callers that can
    compute :func:`repaid_per_loan` more cheaply can pass the result as ``repaid_totals``.
    """
    is_old_style = ledger.policy.is_old_style
    repaid_totals = (
        repaid_per_loan(installments) if repaid_totals is None else repaid_totals
    )
    debts = (
        ledger.booked_loans.join(repaid_totals, "loan_id", "left")
        .join(ledger.extended_loans, "loan_id", "left")
        .selectExpr(
            "loan_id",
            "opening_fee",
            "early_fee_percent",
            "coalesce(extended, false) AS extended",
            f"""coalesce(amount, 0) - IF({is_old_style}, 0, coalesce(opening_fee, 0))
                - coalesce(principal_paid, 0) AS principal_owed""",
            f"IF({is_old_style}, 0, coalesce(opening_fee, 0) - coalesce(fee_paid, 0)) AS fee_owed",
        )
    )
    return join_per_key(installments.filter("payoff > 0"), debts, ["loan_id"])


def split_payoffs(
    ledger: Ledger, installments: DataFrame, repaid_totals: DataFrame | None = None
) -> DataFrame:
    """Return the payoff rows, replacing the scheduled components with the allocation for the policy's geography.

    ``warning`` flags a Mexican payoff that did not cover the debt.
    """
    policy = ledger.policy
    payoffs = get_payoffs_with_debt(ledger, installments, repaid_totals).drop(
        *COMPONENTS
    )
    if policy.is_mexican:
        accrued_fees = compute_accrued_service_fees(ledger, installments)
        allocated, has_shortfall = (
            split_mexican_payoffs(payoffs, accrued_fees, policy),
            "shortfall > 0",
        )
    else:
        allocated, has_shortfall = split_spanish_payoffs(payoffs, policy), "false"
    component_exprs = {
        name: as_money(
            f"IF(extended, {_EXTENSION_PARTS.get(name, 0)}, {name if name in allocated.columns else 0})"
        )
        for name in COMPONENTS
    }
    return allocated.withColumns(
        exprs(**component_exprs, warning=f"NOT extended AND {has_shortfall}")
    )


def split_spanish_payoffs(payoffs: DataFrame, policy: Policy) -> DataFrame:
    """Allocate each payoff to principal, fee and VAT on the fee, in that order; the remainder is VAT-exempt interest."""
    is_vat_exempt = f"loan_id < {policy.fee_vat_from_loan} OR effective_on < {literal(policy.fee_vat_from_date)}"
    claims = _debt_claim_exprs(policy)
    claims["fee_vat"] = f"IF({is_vat_exempt}, 0, {claims['fee_vat']})"
    return allocate_waterfall(payoffs, "payoff", claims, rest="interest")


def split_mexican_payoffs(
    payoffs: DataFrame, accrued_fees: DataFrame, policy: Policy
) -> DataFrame:
    """Allocate each payoff as in Spain, then to the accrued service fee and its VAT; the remainder is interest and its VAT.

    ``shortfall`` is the amount of principal, fee and VAT on the fee that the payoff did not cover.
    """
    vat_rate = policy.vat_rate
    claims = {
        **_debt_claim_exprs(policy),
        "services_gross": round_to_cents(
            f"coalesce(service_accrued, 0) * {1 + vat_rate}"
        ),
    }
    fee_owed = "greatest(fee_owed, 0)"
    debt = f"greatest(principal_owed, 0) + {fee_owed} + {round_to_cents(f'{fee_owed} * {vat_rate}')}"
    with_service_fees = join_per_key(
        payoffs, accrued_fees, ["loan_id", "segment", "effective_on"], "left"
    )
    return allocate_waterfall(
        with_service_fees, "payoff", claims, rest="interest_gross"
    ).withColumns(
        exprs(
            service_fee=net_of_vat("services_gross", vat_rate),
            service_vat=included_vat("services_gross", vat_rate),
            interest=net_of_vat("interest_gross", vat_rate),
            interest_vat=included_vat("interest_gross", vat_rate),
            shortfall=f"greatest({debt} - payoff, 0)",
        )
    )


def compute_accrued_service_fees(ledger: Ledger, installments: DataFrame) -> DataFrame:
    """Sum the service fees accrued on the instalments closed by a payoff, per schedule and payoff date.

    An instalment's fee accrues daily from the previous due date, or from disbursement, to its
    own due date. Completed periods count in full and the current period is prorated.
    """
    is_closed = f"(state = '{codes.CANCELLED}' OR payoff > 0) AND service_fee > 0"
    due_dates = (
        installments.groupBy("loan_id", "segment", "due_on")
        .agg(*aliased_columns(is_closed=f"bool_or({is_closed})"))
        .selectExpr(
            "*",
            "lag(due_on) OVER (PARTITION BY loan_id, segment ORDER BY due_on) AS due_before",
        )
    )
    accrual_periods = ledger.booked(
        due_dates.filter("is_closed"), "paid_out_on"
    ).selectExpr(
        "loan_id", "segment", "due_on", "coalesce(due_before, paid_out_on) AS starts_on"
    )
    accrued_fee = """CASE
        WHEN effective_on >= due_on THEN service_fee
        WHEN effective_on > starts_on THEN service_fee * datediff(effective_on, starts_on) / datediff(due_on, starts_on)
        END"""
    return (
        installments.filter(is_closed)
        .join(accrual_periods, ["loan_id", "segment", "due_on"])
        .groupBy("loan_id", "segment", "effective_on")
        .agg(*aliased_columns(service_accrued=total(round_to_cents(accrued_fee))))
    )


def cancellation_context(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the state of the schedule just before each early payoff, and the early repayment fee on its principal."""
    ledger = Ledger(spark, source, policy)
    with_previous = scan(
        ledger.original_installments,
        ["loan_id"],
        ["due_on", "installment_id"],
        {
            "before": previous_non_null(
                "(due_on, balance, coalesce(origination_fee, balance - net_balance, 0) AS fee)"
            ),
            "net_before": previous_non_null("net_balance"),
        },
        join=ledger.booked_loans,
    )
    loan_amount = "coalesce(amount, 0)"
    opening_fee = "coalesce(opening_fee, 0)"
    principal = f"coalesce(net_before, before.balance, {loan_amount} - {opening_fee})"
    return select_report_columns(
        with_previous.filter("payoff > 0"),
        "installment_id",
        "loan_id",
        "payoff AS prepayment",
        "coalesce(before.due_on, paid_out_on) AS previous_due",
        f"IF(datediff(paid_on, previous_due) <= {policy.grace_days}, 1, 0) AS within_grace",
        "abs(datediff(paid_on, previous_due)) AS days_apart",
        f"coalesce(before.balance, {loan_amount}) AS previous_balance",
        f"{principal} AS principal",
        f"coalesce(before.fee, {opening_fee}) AS origination_fee",
        f"{principal} * early_fee_percent / 100 AS early_fee",
    )


def cancellation_waterfall(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Split each payoff made by the customer into principal, origination fee, VAT on the fee and interest."""
    if policy.is_mexican:
        raise ValueError(
            "these are the Spanish rules; a Mexican policy needs cancellation_waterfall_mx"
        )
    ledger = Ledger(spark, source, policy)
    payoffs = get_payoffs_with_debt(ledger, ledger.original_installments).filter(
        "NOT extended"
    )
    return select_report_columns(
        split_spanish_payoffs(payoffs, policy),
        "installment_id",
        "loan_id",
        "payoff AS prepayment",
        "principal",
        "origination_fee",
        "fee_vat",
        "interest",
    )


def cancellation_waterfall_mx(
    spark: SparkSession, source: Source, policy: Policy = MEXICAN_POLICY
) -> DataFrame:
    """Split each customer payoff in the Mexican book, accruing the service fee from the payoff row's due date.

    ``accrual`` is the days from that date to the payoff divided by the days to the loan's next due date. That fraction
    of the row's service fee is owed, plus one full fee once the next due date has passed. ``warning`` flags
    a payoff that does not exceed the principal plus the origination fee and its VAT.
    """
    ledger = _build_mexican_ledger(spark, source, policy)
    vat_rate = policy.vat_rate
    payoffs = get_payoffs_with_debt(ledger, ledger.original_installments).filter(
        "NOT extended"
    )
    accrual_periods = (
        ledger.original_installments.groupBy("loan_id", "due_on")
        .agg(*aliased_columns(has_payoff="bool_or(payoff > 0)"))
        .selectExpr(
            "*",
            "datediff(lead(due_on) OVER (PARTITION BY loan_id ORDER BY due_on), due_on) AS period",
        )
        .filter("has_payoff")
    )
    with_service_fees = join_per_key(
        payoffs, accrual_periods, ["loan_id", "due_on"]
    ).selectExpr(
        "*",
        "greatest(datediff(effective_on, due_on), 0) AS elapsed",
        "greatest(service_fee, 0) * (elapsed + IF(elapsed > period, period, 0)) / period AS services_owed",
    )
    service_claims = {
        "service_fee": round_to_cents("services_owed"),
        "service_fee_vat": round_to_cents(f"service_fee * {vat_rate}"),
    }
    claims = {**_debt_claim_exprs(policy), **service_claims}
    return select_report_columns(
        allocate_waterfall(with_service_fees, "payoff", claims, rest="interest_gross"),
        "installment_id",
        "loan_id",
        "payoff AS prepayment",
        f"{safe_divide('elapsed', 'period')} AS accrual",
        *claims,
        f"{net_of_vat('interest_gross', vat_rate)} AS interest",
        f"{included_vat('interest_gross', vat_rate)} AS interest_vat",
        f"payoff <= greatest(principal_owed, 0) + {1 + vat_rate} * greatest(fee_owed, 0) AS warning",
    )


def mexican_book_payoffs(
    spark: SparkSession, source: Source, policy: Policy = MEXICAN_POLICY
) -> DataFrame:
    """Split the Mexican book's payoffs as its collections tape does, including service fees on every closed instalment.

    ``warning`` flags payoffs that did not cover the debt; ``shortfall`` is the uncovered amount.
    """
    ledger = _build_mexican_ledger(spark, source, policy)
    payoffs = get_payoffs_with_debt(ledger, ledger.original_installments).filter(
        "NOT extended"
    )
    return select_report_columns(
        split_mexican_payoffs(
            payoffs,
            compute_accrued_service_fees(ledger, ledger.original_installments),
            policy,
        ),
        "installment_id",
        "loan_id",
        "effective_on AS pay_date",
        "payoff AS prepayment",
        "principal",
        "origination_fee",
        "fee_vat",
        "service_fee",
        "service_vat",
        "interest",
        "interest_vat",
        "shortfall",
        "shortfall > 0 AS warning",
    )


def extension_allocation(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Split each payoff made by extending the loan into the pending origination fee and principal."""
    ledger = Ledger(spark, source, policy)
    extensions = get_payoffs_with_debt(ledger, ledger.original_installments).filter(
        "extended"
    )
    return select_report_columns(
        extensions.withColumns(exprs(**_EXTENSION_PARTS)),
        "installment_id",
        "loan_id",
        "effective_on AS pay_date",
        "payoff AS prepayment",
        "origination_fee",
        "principal",
    )


def _build_mexican_ledger(
    spark: SparkSession, source: Source, policy: Policy
) -> Ledger:
    if not policy.is_mexican:
        raise ValueError(
            "these are the Mexican rules; a Spanish policy needs cancellation_waterfall"
        )
    return Ledger(spark, mexican_book(spark, source), policy)


def _debt_claim_exprs(policy: Policy) -> dict[str, str]:
    return {
        "principal": "principal_owed",
        "origination_fee": "fee_owed",
        "fee_vat": round_to_cents(f"origination_fee * {policy.vat_rate}"),
    }
