"""The portfolio: the month-end book built from the live loan tape with all finance rules applied.

The month-end book uses the status log as is. The portfolio also ignores superseded
schedules, applies car sales, infers statuses missing from the log, credits payments in the
month they were made and carries principal from one schedule into the next.

The tape and the monthly events from the other tables are bucketed identically by loan. One task processes
each bucket from file scan to monthly output; only the partial aggregates of large loans are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.balances import (
    cap_balance_increases,
    opening_balance_changes,
    latest_schedule_balance_agg,
    payment_balance_agg,
    repair_reversed_balances,
)
from lendlake.book.due_dates import NEXT_DUE, due_date_changes
from lendlake.book.loans import enrich_loans, with_risk_flags
from lendlake.book.month_end import ACCOUNTING_LABEL, IS_DISBURSED, disbursement_changes
from lendlake.book.statuses import (
    overridden_status,
    override_rule,
    settlement_evidence_agg,
    status_changes,
    status_evidence,
)
from lendlake.functions.buckets import delinquency_bucket
from lendlake.functions.columns import (
    exprs,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import as_money, sum_money
from lendlake.functions.months import month_end, months_since, ym
from lendlake.funding.owners import owner_changes
from lendlake.operators.panel import (
    MonthlyChanges,
    running_max_exprs,
    merge_changes,
    build_monthly_panel,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.buckets import BucketedTable, BucketLayout
from lendlake.storage.workspace import run_concurrently, materialize
from lendlake.tape.installments import INSTALLMENT_MONTHS
from lendlake.tape.rows import IS_INSTALLMENT, materialize_live_tape

PROFILE_COLUMNS = (
    "customer_id",
    "product",
    "paid_out_on",
    "vintage_ym",
    "amount",
    "opening_fee",
    "net_amount",
    "term",
    "matures_on",
    "interest_rate",
    "customer_age",
    "salary",
    "collateral",
    "initial_ltv",
    "owner",
    "flag",
    "restructured",
    "sold",
    "npl_once",
    "default_date",
)

_OPENING_BALANCE = "coalesce(balance_before, balance)"


@dataclass(frozen=True)
class TapeMetric:
    """A SQL ``aggregate`` over the tape rows of a loan-month.

    The value applies to that month only, unless ``carried_by`` names a function for a running aggregate across months.
    """

    aggregate: str
    carried_by: str | None = None


def loan_profiles(ledger: Ledger) -> DataFrame:
    """Return the attributes and risk flags of the loans included in the tapes."""
    enriched_loans = enrich_loans(ledger.tape_loans, ledger)
    return with_risk_flags(enriched_loans, ledger).selectExpr(
        "loan_id", *PROFILE_COLUMNS
    )


def build_loan_events(ledger: Ledger, *changes: MonthlyChanges) -> MonthlyChanges:
    """Materialize the monthly status and balance events from the loans and status log, plus any extra ``changes``."""
    months = ledger.policy.book_months
    loans = ledger.tape_loans
    layout = BucketLayout.of(ledger.spark, "loan_id")
    disbursements = disbursement_changes(loans, months, ["title_transferred_on"])
    events = merge_changes(
        disbursements,
        opening_balance_changes(loans),
        status_evidence(ledger, months),
        *changes,
    )
    return replace(
        events,
        rows=layout.materialize(
            layout.deal(events.rows), "loan-events", order=["ym"]
        ).whole,
    )


def build_loan_events_with_owners(ledger: Ledger) -> MonthlyChanges:
    """Build loan events with ownership transfers and the occurrence and extension flag of each month's last log row."""
    status_updates = status_changes(ledger).selectExpr(
        "loan_id", "ym", "occurrence", "extension", "ym AS status_ym"
    )
    return build_loan_events(
        ledger,
        MonthlyChanges(status_updates, own=["occurrence", "extension", "status_ym"]),
        owner_changes(ledger),
    )


def build_tape_and_events(ledger: Ledger) -> list:
    """Concurrently build the live tape and loan events, the two inputs to :func:`build_loan_book`."""
    return run_concurrently(
        ledger.spark,
        lambda: materialize_live_tape(ledger),
        lambda: build_loan_events(ledger),
    )


def build_loan_book(
    ledger: Ledger,
    tape: BucketedTable,
    events: MonthlyChanges,
    strict_balances: bool = False,
    **metrics: TapeMetric,
) -> DataFrame:
    """Compute each loan's monthly ``status`` and ``balance``, with the rule applied and the other ``events`` columns.

    A loan is Amortized from the month it pays a schedule's final installment. Closed loans have a zero
    balance. Each balance is capped at the previous month's, or at the lowest earlier balance with
    ``strict_balances``. Performing loans with a zero balance are marked Amortized.

    The tape is scanned once. Each row is exploded into its due, effective, booking (``book_ym``) and
    completion months, and every aggregate, including any extra ``metrics``, filters for the rows it needs.
    """
    months = ledger.policy.book_months
    metrics = {
        "evidence": TapeMetric(settlement_evidence_agg(), "max"),
        "reading": TapeMetric(payment_balance_agg("kind != 'origination'"), "max"),
        "paid_down": TapeMetric(latest_schedule_balance_agg(IS_INSTALLMENT), "max"),
        "finished": TapeMetric("bool_or(finished_ym = ym)", "max"),
        "tape_rows": TapeMetric("count_if(book_ym = ym)"),
        **metrics,
    }

    def aggregate_by_month(tape_df: DataFrame) -> DataFrame:
        return (
            tape_df.withColumnRenamed("ym", "book_ym")
            .selectExpr("*", *INSTALLMENT_MONTHS, f"{ym('finished_on')} AS finished_ym")
            .selectExpr(
                "*",
                "explode(array_distinct(array(book_ym, due_ym, effective_ym, finished_ym))) AS ym",
            )
            .filter(f"ym <= {months.last}")
            .groupBy("loan_id", "ym")
            .agg(
                *aliased_columns(
                    **{name: metric.aggregate for name, metric in metrics.items()}
                )
            )
        )

    running_aggs = {
        name: f"{metric.carried_by}({name})"
        for name, metric in metrics.items()
        if metric.carried_by
    }
    activity = MonthlyChanges(
        tape.reduce(aggregate_by_month),
        running_aggs,
        own=[name for name in metrics if name not in running_aggs],
    )
    status = "IF(finished, 'Amortized', evidence.status)"
    outstanding_balance = (
        f"IF({is_in(status, codes.CLOSED_STATUSES)}, 0, reading.balance)"
    )
    lag_exprs = {
        "owed_before": outstanding_balance,
        "raw_balance_before": "reading.balance",
    }
    panel = build_monthly_panel(
        months, events, activity, opened=IS_DISBURSED, month_before=lag_exprs
    )
    return panel.withColumns(
        exprs(
            balance=cap_balance_increases(
                outstanding_balance, strict_balances, "owed_before"
            )
        )
    ).selectExpr(
        "* EXCEPT (vintage_ym, evidence, finished, reading, paid_down, tape_rows, owed_before)",
        "coalesce(tape_rows, 0) AS tape_rows",
        "reading.balance AS raw_balance",
        "IF(reading.ym = ym, reading.basis, 'carried') AS balance_basis",
        f"""CASE WHEN {status} = 'PL' AND balance = 0 THEN 'nothing_owed'
                 WHEN {status} != evidence.status THEN 'fully_paid'
                 WHEN evidence.ym = ym THEN evidence.rule
                 ELSE 'carried' END AS status_rule""",
        f"IF(status_rule = 'nothing_owed', 'Amortized', {status}) AS status",
        f"{months_since('vintage_ym', 'ym')} AS period",
        "reading.ym = ym AS has_payment",
        "reading.reversed_in IS NOT NULL AS is_reversed",
        "IF(paid_down.segment = reading.reversed_in, paid_down.balance, NULL) AS lowest_paid",
    )


def build_loan_book_with_owners(
    ledger: Ledger,
    tape: BucketedTable,
    events: MonthlyChanges,
    strict_balances: bool = False,
    **metrics: TapeMetric,
) -> DataFrame:
    """Build the loan book from :func:`build_loan_events_with_owners`, adding each month's funding owner name.

    ``status_ym`` equals ``ym`` in months with a status event from the log or the repayment date.
    """
    return (
        build_loan_book(ledger, tape, events, strict_balances, **metrics)
        .withColumns(
            exprs(holder="holder.owner_id", extension="coalesce(extension, false)")
        )
        .join(ledger.owners.toDF("holder", "month_end_owner"), "holder", "left")
        .drop("holder")
    )


def build_portfolio(
    ledger: Ledger,
    tape: BucketedTable,
    events: MonthlyChanges,
    profiles: DataFrame,
    strict_balances: bool = False,
) -> DataFrame:
    """Build the loan book with owners, adding monthly collections, delinquency, active schedule and loan profile.

    ``sale_fee`` is the amount by which the first car sale's proceeds exceed the previous month's balance.
    """
    months = ledger.policy.book_months
    progress = tape.reduce(
        lambda df: due_date_changes(df.filter(IS_INSTALLMENT), months).rows
    )
    agreements = tape.reduce(
        lambda df: _monthly_agreement_balances(
            df.filter(f"kind = 'agreement' AND ym <= {months.last}")
        )
    )
    events = merge_changes(
        events,
        MonthlyChanges(progress, running_max_exprs("progress")),
        MonthlyChanges(agreements, running_max_exprs("agreement")),
    )
    tape_metrics = {
        "cash": _monthly_cash_metric(),
        "first_sale": _first_sale_metric(),
        **_original_schedule_metrics(),
    }
    sale_proceeds = "IF(first_sale.ym = ym, first_sale.amount_paid, NULL)"
    opening_balance = "coalesce(agreement.opening, original.opening)"
    principal_recovered = as_money("coalesce(agreement.recovered, original_recovered)")
    bucket = delinquency_bucket("days_overdue")
    derived_columns = {
        "label": ACCOUNTING_LABEL,
        "next_due": NEXT_DUE,
        "bucket": f"IF({is_in('status', codes.CLOSED_STATUSES + codes.WRITTEN_OFF_STATUSES)}, NULL, {bucket})",
        "days_late": "cash.days_late",
        "paid": "coalesce(cash.paid, 0)",
        "late_fee": "coalesce(cash.late_fee, 0)",
        "sale_fee": as_money(f"greatest({sale_proceeds} - raw_balance_before, 0)"),
        "segment": f"coalesce(agreement.segment, {codes.ORIGINAL_SEGMENT})",
        "segment_opening": opening_balance,
        "segment_recovered": principal_recovered,
        "segment_remaining": as_money(
            f"greatest({opening_balance} - {principal_recovered}, 0)"
        ),
    }
    return (
        build_loan_book_with_owners(
            ledger, tape, events, strict_balances, **tape_metrics
        )
        .selectExpr("*", f"datediff({month_end('ym')}, {NEXT_DUE}) AS days_overdue")
        .select("*", *aliased_columns(**derived_columns))
        .drop(
            "progress", "agreement", "days_overdue", "raw_balance_before", *tape_metrics
        )
        .join(profiles.hint("shuffle_hash"), "loan_id")
    )


def build_investor_book(portfolio: DataFrame, policy: Policy) -> DataFrame:
    """Build the investor view of the portfolio by correcting reversals and applying finance overrides."""
    corrected_book = repair_reversed_balances(portfolio).selectExpr(
        "*", f"{override_rule('status', policy)} AS override"
    )
    return corrected_book.withColumns(
        exprs(
            status=overridden_status("status", "override"),
            balance="IF(override <=> 'legacy', 0, balance)",
        )
    ).withColumns(exprs(label=ACCOUNTING_LABEL))


def portfolio_build(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    strict_balances: bool = False,
) -> DataFrame:
    """Build the live loan tape and return the loan-by-month portfolio, with the rule that produced each value."""
    ledger = Ledger(spark, source, policy)
    inputs = run_concurrently(
        spark,
        lambda: materialize_live_tape(ledger),
        lambda: build_loan_events_with_owners(ledger),
        lambda: materialize(select_report_columns(loan_profiles(ledger)), "profiles"),
    )
    return select_report_columns(build_portfolio(ledger, *inputs, strict_balances))


def reversal_balance_correction(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the portfolio's month-end balances before and after correcting for payment reversals."""
    ledger = Ledger(spark, source, policy)
    corrected_book = repair_reversed_balances(
        build_loan_book(ledger, *build_tape_and_events(ledger))
    )
    return select_report_columns(
        corrected_book,
        "loan_id",
        "ym",
        "status",
        "has_payment",
        "balance_before",
        "balance",
        "corrected",
    )


def _monthly_cash_metric() -> TapeMetric:
    """Return a metric for the total paid, late fees and maximum days late of payments effective in the month."""
    effective_in_month = "effective_ym = ym"
    paid = sum_money("amount_paid + payoff", effective_in_month)
    late_fee = sum_money("late_fee", effective_in_month)
    return TapeMetric(
        f"({paid} AS paid, {late_fee} AS late_fee, max(days_late) FILTER (WHERE {effective_in_month}) AS days_late)"
    )


def _first_sale_metric() -> TapeMetric:
    """Return a metric for the month and amount of the first car sale to date with positive proceeds."""
    sold_in_month = "kind = 'sale' AND amount_paid > 0 AND book_ym = ym"
    return TapeMetric(
        f"min((row_seq, ym, amount_paid)) FILTER (WHERE {sold_in_month})", "min"
    )


def _original_schedule_metrics() -> dict[str, TapeMetric]:
    """Return metrics for the ``original`` schedule's opening balance and cumulative principal recovered.

    Each loan has only one original schedule, so these rows (most of the tape) need no separate aggregation by schedule.
    """
    original_in_month = f"segment = {codes.ORIGINAL_SEGMENT} AND book_ym = ym"
    return {
        "original": TapeMetric(
            f"min((ym, row_seq, {_OPENING_BALANCE} AS opening)) FILTER (WHERE {original_in_month})",
            "min",
        ),
        "original_recovered": TapeMetric(
            sum_money("principal_recovered", original_in_month), "sum"
        ),
    }


def _monthly_agreement_balances(agreement_rows: DataFrame) -> DataFrame:
    """Return each agreement's opening balance and cumulative principal recovered by month.

    The maximum ``agreement`` struct identifies the active agreement.
    """
    running_window = (
        "OVER (PARTITION BY loan_id, segment ORDER BY ym ROWS UNBOUNDED PRECEDING)"
    )
    return (
        agreement_rows.groupBy("loan_id", "segment", "ym")
        .agg(
            *aliased_columns(
                opening=f"min_by({_OPENING_BALANCE}, row_seq)",
                recovered=sum_money("principal_recovered"),
            )
        )
        .withColumns(
            exprs(
                opening=f"first(opening) {running_window}",
                recovered=as_money(f"sum(recovered) {running_window}"),
            )
        )
        .selectExpr("loan_id", "ym", "(segment, ym, opening, recovered) AS agreement")
    )
