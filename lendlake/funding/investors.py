"""Reports for the funds and special-purpose vehicles (SPVs) that hold the loans."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.loans import DAYS_PER_YEAR, MAX_LTV
from lendlake.book.month_end import logged_status_changes, build_month_end_positions
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import safe_divide, total
from lendlake.functions.months import MonthRange, month_start, short_label
from lendlake.funding.owners import OWNERSHIP_TRANSFER
from lendlake.operators.panel import matrix
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.publish import get_dated_folder, export_csv
from lendlake.storage.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

BUYBACK_DAYS_PAST_DUE = 90


def get_spv_cohort(ledger: Ledger, cohort_file: str | None = None) -> DataFrame:
    """Return the ids of loans ever held by an SPV, or those listed in ``cohort_file`` if given.

    The file is a CSV with loan ids in the first column and an optional header. Any other line without
    a valid id raises ``ValueError``, since its loan would otherwise be silently dropped from the report.
    """
    if cohort_file:
        all_rows, rows_after_header = (
            ledger.spark.read.csv(
                str(cohort_file), "listed STRING", header=header
            ).selectExpr("listed", "try_cast(listed AS BIGINT) AS loan_id")
            for header in (False, True)
        )
        if invalid_ids := [
            row.listed for row in rows_after_header.filter("loan_id IS NULL").take(5)
        ]:
            raise ValueError(
                f"{cohort_file} has lines without a loan id, such as {invalid_ids}"
            )
        return all_rows.filter("loan_id IS NOT NULL").select("loan_id").distinct()
    spv_owners = ledger.owners.filter(f"startswith(owner, '{codes.SPV_PREFIX}')")
    return ledger.hand_overs.join(spv_owners, "owner_id").select("loan_id").distinct()


def publish_spv(positions: DataFrame, policy: Policy, output_root: str) -> DataFrame:
    """Export a cohort's balances and statuses as loan-by-month CSVs and return the report in long format.

    The balance of a loan under an agreement is reported as 0.
    """
    report = materialize(
        positions.selectExpr(
            "loan_id",
            "ym",
            "paid_out_on AS origination_date",
            "status",
            f"IF({is_in('status', codes.AGREEMENT_STATUSES)}, 0, bround(balance, 0)) AS balance",
        ),
        "spv",
    )
    month_headers = {month: short_label(month) for month in policy.book_months.all}
    folder = get_dated_folder(output_root, "spv_report", policy)

    def export_pivot(value_col: str, fill_value: str) -> None:
        export_csv(
            matrix(
                report,
                ["loan_id", "origination_date"],
                "ym",
                month_headers,
                value_col,
                fill_value,
            ),
            f"{folder}/{value_col}",
        )

    run_concurrently(
        positions.sparkSession,
        partial(export_pivot, "balance", "0"),
        partial(export_pivot, "status", "'0'"),
    )
    month_label = f"date_format({month_start('ym')}, 'MMM-yy') AS month_label"
    return report.selectExpr(
        "loan_id", "ym", "origination_date", month_label, "status", "balance"
    )


def spv_report(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    cohort_file: str | None = None,
) -> DataFrame:
    """Publish the monthly balance and status of every loan ever held by an SPV."""
    ledger = Ledger(spark, source, policy)
    cohort = ledger.booked_loans.join(get_spv_cohort(ledger, cohort_file), "loan_id")
    positions = build_month_end_positions(
        ledger, policy.book_months, attributes=["paid_out_on"], loans=cohort
    )
    return select_report_columns(
        publish_spv(positions, policy, resolve_output_folder(spark, out_dir))
    )


def buy_back_candidates(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return open, externally owned loans over 90 days past due at the last month end before the cut-off."""
    ledger = Ledger(spark, source, policy)
    review_month = MonthRange.at(policy.review_date)
    review_date = literal(policy.review_date)
    overdue = (
        ledger.original_installments.filter(
            f"due_on <= {review_date} AND state != '{codes.CANCELLED}' AND (effective_on IS NULL OR effective_on > {review_date})"
        )
        .groupBy("loan_id")
        .agg(
            *aliased_columns(
                days_late=f"datediff({review_date}, min(due_on))",
                overdue_installments="count(*)",
                arrears=total("amount_due"),
            )
        )
        .filter(f"days_late > {BUYBACK_DAYS_PAST_DUE}")
    )
    external_owners = (
        ledger.hand_overs.filter(review_month.reached("handed_at"))
        .groupBy("loan_id")
        .agg(*aliased_columns(owner_id=f"max({OWNERSHIP_TRANSFER}).owner_id"))
        .join(ledger.owners.filter(f"owner != {literal(codes.OWN_BOOK)}"), "owner_id")
    )
    candidates = (
        ledger.booked(overdue)
        .join(external_owners, "loan_id")
        .join(
            logged_status_changes(ledger.status_entries, review_month).rows,
            "loan_id",
            "left",
        )
        .selectExpr(
            "loan_id",
            "owner",
            "coalesce(logged, 'PL') AS status",
            *overdue.drop("loan_id").columns,
        )
    )
    return select_report_columns(
        candidates.filter(f"NOT {is_in('status', codes.CLOSED_STATUSES)}")
    )


def portfolio_stratification(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stratify active loans by LTV, age, salary, term and province at the last month end before the cut-off."""
    ledger = Ledger(spark, source, policy)
    positions = build_month_end_positions(
        ledger,
        MonthRange.at(policy.review_date),
        attributes=["customer_id", "appraisal", "term", "rate"],
    )
    active_loans = positions.filter(
        f"balance > 0 AND NOT {is_in('status', codes.WRITTEN_OFF_STATUSES)}"
    )

    def bucketize(expr: str, width: int) -> str:
        return f"bigint(floor(({expr}) / {width})) * {width}"

    ltv_percent = f"least(100 * amount / appraisal, {round(100 * MAX_LTV)})"
    dimensions = {
        "ltv": f"IF(appraisal > 0 AND amount IS NOT NULL, {bucketize(ltv_percent, 10)}, NULL)",
        "age": bucketize(
            f"datediff({literal(policy.cutoff)}, born_on) / {DAYS_PER_YEAR}", 10
        ),
        "salary": bucketize("salary", 500),
        "term": "term",
        "province": "province",
    }
    stack_args = ", ".join(
        f"'{name}', coalesce(string({expr}), 'unknown')"
        for name, expr in dimensions.items()
    )
    strata = (
        active_loans.join(ledger.customers, "customer_id", "left")
        .selectExpr(
            "balance",
            "rate",
            f"stack({len(dimensions)}, {stack_args}) AS (dimension, band)",
        )
        .groupBy("dimension", "band")
        .agg(
            *aliased_columns(
                loans="count(*)",
                balance="sum(balance)",
                rate="double(sum(balance * rate)) / double(sum(balance) FILTER (WHERE rate IS NOT NULL))",
            )
        )
    )
    share = safe_divide("balance", "sum(balance) OVER (PARTITION BY dimension)")
    return select_report_columns(
        strata, "dimension", "band", "loans", "balance", f"{share} AS share", "rate"
    )
