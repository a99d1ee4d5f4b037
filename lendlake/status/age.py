"""Status aging: the number of days loans have been in a status. History before the first reporting month is ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.buckets import STATUS_AGE_BUCKETS, status_age_bucket
from lendlake.functions.columns import (
    last_non_null,
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import total
from lendlake.functions.months import MonthRange, month_end, ym
from lendlake.operators.panel import (
    LOAN_MONTH_WINDOW,
    MonthlyChanges,
    held,
    build_monthly_panel,
    pad_with_null_rows,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.status.stock import WATCHED_STATUSES
from lendlake.storage.publish import publish_pack
from lendlake.storage.workspace import materialize, resolve_output_folder

_AGE_DAYS = f"(datediff({month_end('ym')}, since) + 1)"


def track_status_changes(ledger: Ledger, months: MonthRange) -> MonthlyChanges:
    """Return monthly changes to each loan's ``status``, ``capital`` and status start date (``since``), forward-filled independently.

    Any month with a logged status resets ``since`` to its last log date, even if the status is unchanged.
    """
    sort_key = "(logged_on, log_id)"
    changes_df = (
        ledger.status_entries.filter(months.holds("logged_on"))
        .groupBy("loan_id", *aliased_columns(ym=ym("logged_on")))
        .agg(
            *aliased_columns(
                status=last_non_null("status_in", sort_key),
                own_capital=last_non_null("capital", sort_key),
                since="IF(count(status_in) > 0, max(logged_on), NULL)",
            )
        )
    )
    return MonthlyChanges(
        changes_df,
        {**held("status", "since"), "capital": "last(own_capital, true)"},
        own=["own_capital"],
    )


def status_age_records(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    status: str = "NPL",
    since: int = 202401,
) -> DataFrame:
    """Return monthly rows from ``since`` onward for loans in ``status`` at any month end, with their age while in it."""
    months = MonthRange.of(since, policy.last_closed_month)
    status_changes = track_status_changes(Ledger(spark, source, policy), months)
    tracked_loans_df = (
        status_changes.rows.filter(f"status = {literal(status)}")
        .select("loan_id")
        .distinct()
        .selectExpr("loan_id", f"{months.first} AS ym", "true AS tracked")
    )
    panel_df = build_monthly_panel(
        months,
        status_changes,
        MonthlyChanges(tracked_loans_df, held("tracked")),
        opened="tracked",
    )
    in_status = f"status = {literal(status)}"
    return select_report_columns(
        panel_df,
        "loan_id",
        "ym",
        "status AS status_in",
        f"lag(status) OVER ({LOAN_MONTH_WINDOW}) AS status_out",
        f"IF({in_status}, capital, own_capital) AS capital",
        f"IF({in_status}, since, NULL) AS since",
        f"IF({in_status}, {_AGE_DAYS}, NULL) AS age_days",
        f"IF({in_status}, {status_age_bucket(_AGE_DAYS)}, NULL) AS bucket",
    )


def status_age_pack(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish cases and capital by month and age bucket, one report for NPL and one for CPR."""
    months = policy.status_months
    aging_df = (
        build_monthly_panel(
            months, track_status_changes(Ledger(spark, source, policy), months)
        )
        .filter(is_in("status", WATCHED_STATUSES))
        .selectExpr(
            "*", f"{_AGE_DAYS} AS days", f"{status_age_bucket('days')} AS bucket"
        )
    )
    report_df = materialize(
        pad_with_null_rows(
            aging_df, status=WATCHED_STATUSES, ym=months.all, bucket=STATUS_AGE_BUCKETS
        )
        .groupBy("status", "ym", "bucket")
        .agg(*aliased_columns(cases="count(loan_id)", capital=total("capital"))),
        "ages",
    )
    pivoted_df = (
        report_df.groupBy("status", "ym")
        .pivot("bucket", list(STATUS_AGE_BUCKETS))
        .agg(*aliased_columns(cases="sum(cases)", capital="sum(capital)"))
    )
    sheets = {
        f"{status} AGE": pivoted_df.filter(f"status = '{status}'").drop("status")
        for status in WATCHED_STATUSES
    }
    publish_pack(
        spark,
        sheets,
        f"{resolve_output_folder(spark, out_dir)}/status_age_pack",
        order_by=["ym"],
    )
    return select_report_columns(report_df)
