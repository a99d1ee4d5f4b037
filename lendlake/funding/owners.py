"""Loan ownership over time, and the attribution of cash and exposure to funding owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import build_month_end_positions
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import sum_money, total
from lendlake.functions.months import MonthRange, ym
from lendlake.operators.ordered import as_of, row_number, scan, next_non_null
from lendlake.operators.panel import (
    LOAN_MONTH_WINDOW,
    MonthlyChanges,
    held,
    build_monthly_panel,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import CASH

# Sort key for transfers. Timestamp ties are broken by owner id, nulls last.
OWNERSHIP_TRANSFER = "(handed_at, owner_id IS NULL AS is_unknown, owner_id)"

NO_OWNER = -1

# Look up the latest of a loan's ``windows`` starting on or before a row's effective date. ``starts`` is in half days,
# so the search key (noon) sorts just after a same-day start. This avoids a lambda, which Spark runs without codegen.
_EFFECTIVE_DATE_SEARCH_KEY = "2 * unix_date(effective_on) + 1"
EFFECTIVE_OWNERSHIP_WINDOW = f"get(windows, int(array_position(sort_array(concat(starts, array({_EFFECTIVE_DATE_SEARCH_KEY}))), {_EFFECTIVE_DATE_SEARCH_KEY})) - 2)"


def build_ownership_windows(ledger: Ledger) -> DataFrame:
    """Return the owner entitled to each loan's cash from ``effective_on`` until the loan's next window.

    Ownership runs from a transfer (``owner_in``) to the next transfer or the run date
    (``owner_out``). Cash on a transfer date belongs to the outgoing owner, so every window except
    the loan's first takes effect the following day. Only the first and last transfers of a day
    can receive cash, so there is at most one row per loan and day.
    """
    over_clause = "OVER (PARTITION BY loan_id ORDER BY owner_in)"
    daily_transfers = (
        ledger.hand_overs.filter("handed_at IS NOT NULL")
        .groupBy("loan_id", *aliased_columns(owner_in="date(handed_at)"))
        .agg(
            *aliased_columns(
                opening=f"min({OWNERSHIP_TRANSFER})",
                closing=f"max({OWNERSHIP_TRANSFER})",
            )
        )
        .selectExpr(
            "*",
            f"lead(owner_in, 1, {literal(ledger.policy.run_date)}) {over_clause} AS next_day",
            f"row_number() {over_clause} = 1 AS is_first_day",
        )
    )
    next_day_window = "(owner_in + 1 AS effective_on, closing.owner_id AS owner_id, next_day AS owner_out)"
    same_day_window = """(owner_in AS effective_on, opening.owner_id AS owner_id,
                     IF(opening = closing, next_day, owner_in) AS owner_out)"""
    return daily_transfers.selectExpr(
        "loan_id",
        "owner_in",
        f"inline(IF(is_first_day, array({same_day_window}, {next_day_window}), array({next_day_window})))",
    )


def join_owner_as_of(
    df: DataFrame, ledger: Ledger, id_cols: Sequence[str]
) -> DataFrame:
    """As-of join booked loans' rows to ownership windows on ``effective_on``; null before the first window."""
    booked_loan_ids = ledger.booked_loans.select("loan_id")
    return as_of(
        df,
        build_ownership_windows(ledger),
        ["loan_id"],
        "effective_on",
        id_cols,
        join=booked_loan_ids,
    )


def build_ownership_arrays(ledger: Ledger) -> DataFrame:
    """Collect each loan's sorted ``windows`` (at most one per day) for ``EFFECTIVE_OWNERSHIP_WINDOW`` lookups."""
    windows_by_loan = (
        build_ownership_windows(ledger)
        .join(ledger.owners, "owner_id", "left")
        .groupBy("loan_id")
    )
    element_exprs = {
        "starts": "2 * unix_date(effective_on)",
        "windows": "(effective_on, owner, owner_in, owner_out)",
    }
    return windows_by_loan.agg(
        *aliased_columns(
            **{
                name: f"sort_array(collect_list({expr}))"
                for name, expr in element_exprs.items()
            }
        )
    )


def owner_changes(ledger: Ledger, **aggregations: str) -> MonthlyChanges:
    """Return each loan's latest transfer to date (``holder``), plus any ``aggregations`` of each month's transfers.

    A transfer on the 1st counts towards the previous month.
    """
    monthly_transfers = (
        ledger.hand_overs.filter("handed_at IS NOT NULL")
        .groupBy("loan_id", *aliased_columns(ym=ym("date(handed_at) - 1")))
        .agg(*aliased_columns(holder=f"max({OWNERSHIP_TRANSFER})", **aggregations))
    )
    return MonthlyChanges(monthly_transfers, held("holder"), own=list(aggregations))


def ownership_history(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one ownership window per transfer, ending at the next transfer or, if current, the run date."""
    ledger = Ledger(spark, source, policy)
    transfers = ledger.hand_overs.filter("handed_at IS NOT NULL")
    measures = {"turn": row_number(), "handed_on_at": next_non_null("handed_at")}
    return (
        scan(
            transfers.distinct(),
            ["loan_id"],
            [OWNERSHIP_TRANSFER],
            measures,
            spread_like=transfers,
        )
        .join(ledger.owners, "owner_id", "left")
        .selectExpr(
            "loan_id",
            "turn",
            "owner_id",
            "owner",
            "date(handed_at) AS owner_in",
            f"coalesce(date(handed_on_at), {literal(policy.run_date)}) AS owner_out",
            "greatest(datediff(owner_out, owner_in), 0) AS days_held",
            "handed_on_at IS NULL AS is_current",
        )
    )


def owner_on_payment_date(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each paid installment of the booked loans with the loan's owner on the payment date, if any."""
    ledger = Ledger(spark, source, policy)
    paid_installments = ledger.installments.filter("effective_on IS NOT NULL").select(
        "segment", "installment_id", "loan_id", "effective_on"
    )
    return (
        join_owner_as_of(paid_installments, ledger, ["segment", "installment_id"])
        .join(ledger.owners, "owner_id", "left")
        .selectExpr(
            "segment",
            "installment_id",
            "loan_id",
            "effective_on AS pay_date",
            *(
                f"IF(effective_on <= owner_out, {name}, NULL) AS {name}"
                for name in ("owner", "owner_in", "owner_out")
            ),
        )
    )


def owner_at_month_end(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each loan's funding owner at every month end, from its first transfer to the last closed month."""
    ledger = Ledger(spark, source, policy)
    months = MonthRange.up_to(policy.last_closed_month)
    return (
        build_monthly_panel(
            months,
            owner_changes(ledger, hand_overs=f"count(DISTINCT {OWNERSHIP_TRANSFER})"),
        )
        .selectExpr(
            "loan_id", "ym", "holder.owner_id", "coalesce(hand_overs, 0) AS hand_overs"
        )
        .join(ledger.owners, "owner_id", "left")
        .select("loan_id", "ym", "owner_id", "owner", "hand_overs")
    )


def owner_remittance(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the cash owed to each funding owner per month. Unattributed cash is reported under owner -1."""
    ledger = Ledger(spark, source, policy)
    cash_flows = ledger.installments.filter(
        f"effective_on IS NOT NULL AND {CASH} != 0"
    ).select(
        "segment", "installment_id", "loan_id", "effective_on", "amount_paid", "payoff"
    )
    aggregations = {
        "payments": sum_money("amount_paid", "amount_paid > 0"),
        "reversals": sum_money("amount_paid", "amount_paid < 0"),
        "cancellations": sum_money("payoff"),
    }
    remittances = (
        join_owner_as_of(cash_flows, ledger, ["segment", "installment_id"])
        .groupBy(
            "loan_id",
            *aliased_columns(
                owner_id=f"coalesce(owner_id, {NO_OWNER})", ym=ym("effective_on")
            ),
        )
        .agg(*aliased_columns(**aggregations))
        .groupBy("owner_id", "ym")
        .agg(
            *aliased_columns(
                loans="count(*)", **{name: f"sum({name})" for name in aggregations}
            )
        )
        .join(ledger.owners, "owner_id", "left")
    )
    return select_report_columns(
        remittances,
        "owner_id",
        "ym",
        "owner",
        "loans",
        *aggregations,
        f"{' + '.join(aggregations)} AS net_cash",
    )


def owner_book_rollforward(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a monthly exposure roll-forward per funding owner. Loans with no owner are reported under owner -1.

    Written-off loans have zero exposure. Transfers are valued at the previous month end, so they net to
    zero across owners. ``repaid`` is the residual after originations, transfers, write-offs and reinstatements.
    """
    ledger = Ledger(spark, source, policy)
    positions = build_month_end_positions(
        ledger, policy.book_months, owner_changes(ledger)
    ).selectExpr(
        "*",
        f"coalesce(holder.owner_id, {NO_OWNER}) AS held_by",
        f"{is_in('status', codes.WRITTEN_OFF_STATUSES)} AS impaired",
        "IF(impaired, 0, balance) AS exposure",
    )
    movements = (
        positions.selectExpr(
            "*",
            f"lag((held_by, impaired, exposure, balance)) OVER ({LOAN_MONTH_WINDOW}) AS before",
        )
        .groupBy("ym", "held_by", *aliased_columns(held_before="before.held_by"))
        .agg(
            *aliased_columns(
                carried=sum_money("before.exposure"),
                originated=sum_money("amount", "before IS NULL"),
                written_off=sum_money(
                    "balance", "impaired AND before.impaired IS NOT TRUE"
                ),
                reinstated=sum_money(
                    "before.balance", "before.impaired AND NOT impaired"
                ),
                closing=sum_money("exposure"),
            )
        )
    )
    is_current_owner = "owner_id = held_by"
    is_previous_owner = "owner_id = held_before"
    aggregations = {
        "opening": total("carried", is_previous_owner),
        "originated": total("originated", is_current_owner),
        "transferred_in": total(
            "carried", f"{is_current_owner} AND NOT {is_previous_owner}"
        ),
        "transferred_out": total(
            "carried", f"{is_previous_owner} AND NOT {is_current_owner}"
        ),
        "written_off": total("written_off", is_current_owner),
        "reinstated": total("reinstated", is_current_owner),
    }
    owner_totals = (
        movements.selectExpr(
            "*",
            "explode(array_distinct(array(held_by, coalesce(held_before, held_by)))) AS owner_id",
        )
        .groupBy("owner_id", "ym")
        .agg(
            *aliased_columns(**aggregations, closing=total("closing", is_current_owner))
        )
        .join(ledger.owners, "owner_id", "left")
    )
    repaid = "opening + originated + transferred_in + reinstated - transferred_out - written_off - closing"
    return select_report_columns(
        owner_totals,
        "owner_id",
        "ym",
        "owner",
        *aggregations,
        f"{repaid} AS repaid",
        "closing",
    )
