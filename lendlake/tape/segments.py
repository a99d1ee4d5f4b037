"""Restructured loans: each schedule's live interval and the balance carried over from the previous schedule.

An agreement replaces a loan's schedule, but the superseded installments remain in the source and
are sometimes still paid. Each schedule is a segment of the loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.columns import aliased_columns, select_report_columns
from lendlake.functions.money import sum_money
from lendlake.operators.ordered import (
    WindowMeasure,
    partition_aggregate,
    previous_non_null,
    row_number,
    scan,
    next_non_null,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.workspace import materialize
from lendlake.tape.installments import PRINCIPAL_RECOVERED

_DUE_DATE_ORDER = ("due_on", "segment", "installment_id")
_SORT_KEY_SQL = f"({', '.join(_DUE_DATE_ORDER)})"


def scan_schedules(
    schedules: DataFrame, ledger: Ledger, **measures: WindowMeasure
) -> DataFrame:
    """Add window measures partitioned by loan and ordered by segment. Expects one row per schedule."""
    return scan(
        schedules, ["loan_id"], ["segment"], measures, spread_like=ledger.agreements
    )


def compute_live_intervals(ledger: Ledger, **aggregates: str) -> DataFrame:
    """Return one row per schedule with its live interval (``stretch``, null if unbounded) and any extra ``aggregates``.

    A schedule normally ends at the next schedule's first installment. If it was paid beyond that
    point, it overruns and ends at its last paid installment instead. The final schedule starts after
    the previous schedule's last paid installment. So does an overrunning schedule whose predecessor
    also overran, but its own end is not extended.
    """
    schedules = ledger.installments.groupBy("loan_id", "segment").agg(
        *aliased_columns(
            starts=f"min({_SORT_KEY_SQL})",
            paid_to=f"max({_SORT_KEY_SQL}) FILTER (WHERE effective_on IS NOT NULL)",
            **aggregates,
        )
    )
    with_neighbors = scan_schedules(
        schedules,
        ledger,
        replaced_at=next_non_null("starts"),
        earlier=previous_non_null("struct(paid_to)"),
    )
    overruns = "paid_to > replaced_at"
    follows_overrun = "coalesce(earlier.paid_to > starts, false)"
    return with_neighbors.selectExpr(
        "loan_id",
        "segment",
        f"IF(replaced_at IS NULL OR {overruns} AND {follows_overrun}, earlier.paid_to, NULL) AS live_after",
        f"IF({overruns} AND NOT {follows_overrun}, paid_to, replaced_at) AS live_until",
        "IF(coalesce(live_after, live_until) IS NULL, NULL, (live_after, live_until)) AS stretch",
        *aggregates,
    ).drop("live_after", "live_until")


def materialize_schedules(ledger: Ledger) -> DataFrame:
    """Materialize the live intervals so that Spark has size statistics when choosing a join strategy."""
    return materialize(compute_live_intervals(ledger), "schedules")


def mark_live(installments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add an ``is_live`` flag indicating whether each installment falls within its schedule's live interval."""
    with_interval = installments.join(
        schedules.filter("stretch IS NOT NULL"), ["loan_id", "segment"], "left"
    )
    return with_interval.selectExpr(
        "* EXCEPT (stretch)", f"{is_within('stretch')} AS is_live"
    )


def is_within(interval: str) -> str:
    """Return a SQL predicate for whether an installment falls within ``interval``. A null interval is unbounded."""
    return f"(coalesce({_SORT_KEY_SQL} > {interval}.live_after, true) AND coalesce({_SORT_KEY_SQL} <= {interval}.live_until, true))"


def live_segment_slicing(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the live installments, with per-loan row numbers assigned before superseded rows are filtered out."""
    ledger = Ledger(spark, source, policy)
    installments = ledger.installments.select("loan_id", *_DUE_DATE_ORDER)
    booked_loan_ids = ledger.booked_loans.select("loan_id")
    numbered = scan(
        installments,
        ["loan_id"],
        _DUE_DATE_ORDER,
        {"row_no": row_number()},
        join=booked_loan_ids,
    )
    live_installments = mark_live(numbered, materialize_schedules(ledger)).filter(
        "is_live"
    )
    return live_installments.selectExpr(
        "loan_id", "int(row_no) AS row_no", "segment", "installment_id"
    )


def segment_principal_rollforward(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the opening balance, recovered principal and remaining balance for each schedule.

    An agreement's opening balance is its predecessor's scheduled balance as of the agreement's start.
    """
    ledger = Ledger(spark, source, policy)
    totals = ledger.installments.groupBy("loan_id", "segment").agg(
        *aliased_columns(
            starts_on="min(due_on)", recovered=sum_money(PRINCIPAL_RECOVERED)
        )
    )
    numbered = scan_schedules(
        totals,
        ledger,
        segment_no=row_number(),
        segments=partition_aggregate("sum", "1"),
        replaces=previous_non_null("segment"),
    )
    schedules = materialize(numbered, "schedules")
    successors = schedules.selectExpr(
        "loan_id", "replaces AS segment", "segment AS successor", "starts_on"
    )
    carryover_balances = (
        ledger.installments.join(successors, ["loan_id", "segment"])
        .filter("balance IS NOT NULL AND due_on <= starts_on")
        .groupBy("loan_id", *aliased_columns(segment="successor"))
        .agg(*aliased_columns(taken_over="max_by(balance, (due_on, installment_id))"))
    )
    return select_report_columns(
        ledger.booked(schedules, "amount").join(
            carryover_balances, ["loan_id", "segment"], "left"
        ),
        "loan_id",
        "segment",
        "int(segment_no) AS segment_no",
        "int(segments) AS segments",
        "IF(segment_no = 1, amount, taken_over) AS opening",
        "recovered",
        "greatest(opening - recovered, 0) AS remaining",
    )
