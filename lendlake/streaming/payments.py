"""Streaming views of installments as they are booked.

Rows arrive out of order and must not be dropped, so there is no watermark. Each view stores
its checkpoint next to its table and resumes from it on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendlake.functions.columns import (
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import MONEY, sum_money
from lendlake.sources.ledger import Ledger, rename_installment_columns
from lendlake.storage.keyed_table import KeyedTable
from lendlake.streaming.runner import LiveView, add_to_totals, start
from lendlake.tape.installments import is_paid_late

# Late payments at least this many days apart belong to different episodes.
EPISODE_GAP_DAYS = 45

_CASH_SCHEMA = f"""
    pay_date DATE, product INT, cash_rows BIGINT, payments {MONEY}, reversals {MONEY}, cancellations {MONEY}
"""
_QUARANTINE_SCHEMA = """
    installment_id BIGINT, loan_id BIGINT, due_on DATE, effective_on DATE,
    amount_paid DECIMAL(12, 2), payoff DECIMAL(12, 2), reason STRING
"""
_EPISODES_SCHEMA = f"""
    loan_id BIGINT,
    episodes ARRAY<STRUCT<first_paid DATE, last_paid DATE, payments BIGINT, amount {MONEY}, worst_days INT>>
"""


def track_daily_cash(
    installment_stream: DataFrame, ledger: Ledger, root: str, every: str | None = None
) -> LiveView:
    """Maintain cash totals per day and product, quarantining rows with no effective date or an unknown loan."""
    folder = f"{root}/live_daily_cash"
    totals_table = KeyedTable(
        ledger.spark, f"{folder}/days", _CASH_SCHEMA, ["pay_date", "product"]
    )
    quarantine_table = KeyedTable(
        ledger.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["installment_id"]
    )
    products_df = ledger.loans.select("loan_id", "product")
    aggregations = {
        "cash_rows": "count(*)",
        "payments": sum_money("amount_paid", "amount_paid > 0"),
        "reversals": sum_money("amount_paid", "amount_paid < 0"),
        "cancellations": sum_money("payoff"),
    }
    reason_expr = "CASE WHEN effective_on IS NULL THEN 'no_effective_date' WHEN product IS NULL THEN 'unknown_loan' END"

    # Join the loans inside foreachBatch, because only there can Spark split a partition skewed by one loan.
    # Each quarantined row forms its own group, so one pass yields both the totals and the quarantined rows.
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_key = (
            f"IF(reason IS NULL, NULL, struct({', '.join(batch_df.columns)}, reason))"
        )
        aggregated_df = (
            batch_df.join(products_df, "loan_id", "left")
            .selectExpr("*", f"{reason_expr} AS reason")
            .groupBy(
                "product",
                *aliased_columns(pay_date="effective_on", set_aside=quarantine_key),
            )
            .agg(*aliased_columns(**aggregations))
            .persist()
        )
        try:
            quarantine_table.upsert(
                batch_id,
                aggregated_df.filter("set_aside IS NOT NULL")
                .select("set_aside.*")
                .hint("rebalance"),
            )
            add_to_totals(
                totals_table,
                batch_id,
                aggregated_df.filter("set_aside IS NULL").drop("set_aside"),
            )
        finally:
            aggregated_df.unpersist()

    installments_df = rename_installment_columns(installment_stream).filter(
        "amount_paid != 0 OR payoff != 0"
    )
    cash_df = installments_df.select(
        "installment_id", "loan_id", "due_on", "effective_on", "amount_paid", "payoff"
    )
    query = start(
        cash_df.writeStream.foreachBatch(process_batch), f"{folder}/progress", every
    )
    return LiveView(
        [query],
        lambda: select_report_columns(
            totals_table.read(), "*", "payments + reversals + cancellations AS net_cash"
        ),
    )


def merge_episodes(intervals_df: DataFrame) -> DataFrame:
    """Merge late-payment intervals less than ``EPISODE_GAP_DAYS`` apart into one ``episodes`` array per loan.

    An interval is one day's payments or a stored episode, so the date range bounds the row count per loan.
    """
    window_spec = "PARTITION BY loan_id ORDER BY first_paid, last_paid"
    previous_end = f"max(last_paid) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    episode_start = f"IF(datediff(first_paid, {previous_end}) < {EPISODE_GAP_DAYS}, NULL, first_paid)"
    aggregations = aliased_columns(
        last_paid="max(last_paid)",
        payments="sum(payments)",
        amount="sum(amount)",
        worst_days="max(worst_days)",
    )
    return (
        intervals_df.selectExpr("*", f"{episode_start} AS opens")
        .selectExpr(
            "* EXCEPT (first_paid)", f"max(opens) OVER ({window_spec}) AS first_paid"
        )
        .groupBy("loan_id", "first_paid")
        .agg(*aggregations)
        .groupBy("loan_id")
        .agg(
            *aliased_columns(
                episodes="sort_array(collect_list((first_paid, last_paid, payments, amount, worst_days)))"
            )
        )
    )


def track_arrears(
    installment_stream: DataFrame, ledger: Ledger, root: str, every: str | None = None
) -> LiveView:
    """Maintain each loan's arrears episodes. A late-arriving record may merge two existing episodes."""
    folder = f"{root}/live_arrears"
    table = KeyedTable(
        ledger.spark,
        f"{folder}/episodes",
        _EPISODES_SCHEMA,
        ["loan_id"],
        by_loan_range=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(
            "loan_id", *aliased_columns(first_paid="paid_on")
        ).agg(
            *aliased_columns(
                last_paid="paid_on",
                payments="count(*)",
                amount="sum(amount_paid)",
                worst_days="max(days_late)",
            )
        )
        stored_df = table.rows_of_loans(batch_df)
        table.upsert(
            batch_id,
            merge_episodes(
                union_by_name(
                    daily_df, stored_df.selectExpr("loan_id", "inline(episodes)")
                )
            ),
        )

    late_payments_df = (
        rename_installment_columns(installment_stream)
        .filter(f"amount_paid > 0 AND {is_paid_late(ledger.policy)}")
        .selectExpr(
            "loan_id",
            "paid_on",
            "amount_paid",
            "datediff(paid_on, due_on) AS days_late",
        )
    )
    query = start(
        late_payments_df.writeStream.foreachBatch(process_batch),
        f"{folder}/progress",
        every,
    )
    return LiveView(
        [query],
        lambda: select_report_columns(table.read(), "loan_id", "inline(episodes)"),
    )
