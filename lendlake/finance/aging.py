"""Loan book aging reports: balances by delinquency bucket, over time and by origination month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.due_dates import NEXT_DUE, due_date_changes
from lendlake.book.month_end import build_month_end_positions
from lendlake.functions.buckets import DELINQUENCY_BUCKETS, delinquency_bucket
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import sum_money, total
from lendlake.functions.months import MonthRange, last_day, month_end
from lendlake.operators.panel import matrix, pad_with_null_rows
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.publish import (
    get_dated_folder,
    publish_pack,
    add_publish_metadata,
)
from lendlake.storage.workspace import materialize, resolve_output_folder

AGING_LABELS = (*DELINQUENCY_BUCKETS, "Total", "New loans", "Write offs", "Amz", "CS")
VINTAGE_LABELS = ("Granted", "Recovery", *DELINQUENCY_BUCKETS, "Written down")


def build_aging_positions(ledger: Ledger, months: MonthRange) -> DataFrame:
    """Build month-end positions with each loan's ``next_due`` date."""
    positions_df = build_month_end_positions(
        ledger, months, payments=due_date_changes(ledger.installments, months)
    )
    return positions_df.selectExpr("* EXCEPT (progress)", f"{NEXT_DUE} AS next_due")


def publish_aging(
    positions_df: DataFrame, policy: Policy, output_root: str
) -> DataFrame:
    """Publish the aging matrix (label by cut-off) from positions with due dates, and return it in long format.

    All cut-offs are computed in a single pass over the positions, so they succeed or fail together.
    """
    months = policy.book_months
    label_expr = f"""CASE
        WHEN {is_in("status", codes.WRITTEN_OFF_STATUSES)} THEN 'Write offs'
        WHEN status = 'Amortized' THEN 'Amz'
        WHEN status = 'CS' THEN 'CS'
        ELSE {delinquency_bucket(f"datediff({month_end('ym')}, next_due)")} END"""
    label_totals_df = positions_df.groupBy(
        "ym", *aliased_columns(label=label_expr)
    ).agg(
        *aliased_columns(
            balance=sum_money("balance"), granted=sum_money("amount", "ym = vintage_ym")
        )
    )
    amount_aggs = {name: total("balance", f"label = '{name}'") for name in AGING_LABELS}
    amount_aggs["Total"] = total("balance", is_in("label", DELINQUENCY_BUCKETS))
    amount_aggs["New loans"] = total("granted")
    cell_structs = ", ".join(
        f"('{name}' AS label, {amount} AS amount)"
        for name, amount in amount_aggs.items()
    )
    report_df = materialize(
        pad_with_null_rows(label_totals_df, ym=months.all)
        .groupBy("ym")
        .agg(*aliased_columns(cells=f"array({cell_structs})"))
        .selectExpr("ym", "posexplode(cells) AS (position, cell)")
        .selectExpr("ym", "position + 1 AS position", "cell.*"),
        "aging",
    )
    month_headers = {month: last_day(month).isoformat() for month in months.all}
    wide_df = add_publish_metadata(
        matrix(report_df, ["position", "label"], "ym", month_headers, "amount"), policy
    )
    publish_pack(
        positions_df.sparkSession,
        {"AGING": wide_df},
        get_dated_folder(output_root, "aging_report", policy),
        ["position"],
    )
    return report_df.selectExpr(f"{month_end('ym')} AS cutoff", "label", "amount")


def publish_vintage_snapshot(
    positions_df: DataFrame, policy: Policy, output_root: str
) -> DataFrame:
    """Publish each vintage's amounts and loan counts as of the cut-off, and return them in long format.

    Recovery is the amount granted minus the outstanding and written-down balances.
    """
    label_expr = f"""CASE
        WHEN {is_in("status", codes.WRITTEN_OFF_STATUSES)} THEN 'Written down'
        WHEN balance != 0 THEN {delinquency_bucket(f"datediff({literal(policy.cutoff)}, next_due)")} END"""
    label_totals_df = (
        positions_df.filter(f"ym = {policy.book_months.last}")
        .groupBy("vintage_ym", *aliased_columns(label=label_expr))
        .agg(
            *aliased_columns(
                balance="sum(balance)", granted=total("amount"), loans="count(*)"
            )
        )
    )
    metric_aggs = {
        name: (
            total("balance", f"label = '{name}'"),
            total("loans", f"label = '{name}'"),
        )
        for name in VINTAGE_LABELS
    }
    metric_aggs["Granted"] = (total("granted"), total("loans"))
    metric_aggs["Recovery"] = (
        f"{total('granted')} - {total('balance', 'label IS NOT NULL')}",
        "bigint(NULL)",
    )
    cell_structs = ", ".join(
        f"('{name}' AS label, {amount} AS amount, {loan_count} AS loans)"
        for name, (amount, loan_count) in metric_aggs.items()
    )
    vintages_df = label_totals_df.groupBy("vintage_ym").agg(
        *aliased_columns(cells=f"array({cell_structs})")
    )
    report_df = materialize(
        vintages_df.selectExpr("vintage_ym", "inline(cells)"), "vintages"
    )

    pivot_by_label = partial(matrix, report_df, ["vintage_ym"], "label")
    matrices = {
        "VINTAGE P+I MONEY": pivot_by_label(
            {name: name for name in VINTAGE_LABELS}, "amount"
        ),
        "VINTAGE P+I LOANS": pivot_by_label(
            {name: name for name in VINTAGE_LABELS if name != "Recovery"}, "loans"
        ),
    }
    publish_pack(
        positions_df.sparkSession,
        {
            title: add_publish_metadata(wide_df, policy)
            for title, wide_df in matrices.items()
        },
        get_dated_folder(output_root, "vintage_pi_report", policy),
        ["vintage_ym"],
    )
    return report_df


def aging_report(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the outstanding balance by delinquency bucket at every month end, with new loans and write-offs."""
    positions_df = build_aging_positions(
        Ledger(spark, source, policy), policy.book_months
    )
    return select_report_columns(
        publish_aging(positions_df, policy, resolve_output_folder(spark, out_dir))
    )


def vintage_pi_report(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish granted, recovered, delinquent and written-down totals by origination month as of the cut-off date."""
    positions_df = build_aging_positions(
        Ledger(spark, source, policy), MonthRange.at(policy.cutoff)
    )
    return select_report_columns(
        publish_vintage_snapshot(
            positions_df, policy, resolve_output_folder(spark, out_dir)
        )
    )
