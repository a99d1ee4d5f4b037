"""The month-end book: every booked loan's status and balance in every month."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    exprs,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.months import MonthRange, is_valid_month, months_since, ym
from lendlake.operators.panel import MonthlyChanges, held, build_monthly_panel
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.sources.tables import digest
from lendlake.storage import files
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import resolve_output_folder, store_version

# Order log rows by business month, even when back-dated, then by recording order within the month.
STATUS_LOG_ORDER = f"({ym('logged_on')}, recorded_at, log_id)"

IS_DISBURSED = "vintage_ym IS NOT NULL"

ACCOUNTING_LABEL = "CASE status {} ELSE status END".format(
    " ".join(
        f"WHEN '{status}' THEN '{label}'"
        for status, label in codes.ACCOUNTING_LABELS.items()
    )
)

# Read ``ym`` as a string because partition folder names may contain invalid values.
STORED_BOOK_SCHEMA = "loan_id BIGINT, period INT, status STRING, label STRING, balance DECIMAL(12, 2), ym STRING"


def logged_status_changes(
    status_entries: DataFrame, months: MonthRange
) -> MonthlyChanges:
    """Return each loan's latest status (``logged``) for every month that has log entries."""
    latest_statuses = (
        status_entries.filter(
            f"status_in IS NOT NULL AND {months.reached('logged_on')}"
        )
        .groupBy("loan_id", *aliased_columns(ym=months.visible_from("logged_on")))
        .agg(*aliased_columns(logged=f"max_by(status_in, {STATUS_LOG_ORDER})"))
    )
    return MonthlyChanges(latest_statuses, held("logged"))


def aggregate_monthly_payments(
    installments: DataFrame, months: MonthRange, **metrics: str
) -> DataFrame:
    """Aggregate paid installments by loan and month into the ``lowest`` balance and any extra ``metrics``.

    Payments made before the range are assigned to its first month.
    """
    return (
        installments.filter(months.reached("effective_on"))
        .groupBy("loan_id", *aliased_columns(ym=months.visible_from("effective_on")))
        .agg(*aliased_columns(lowest="min(balance)", **metrics))
    )


def disbursement_changes(
    loans: DataFrame, months: MonthRange, attributes: Sequence[str] = ()
) -> MonthlyChanges:
    """Return each loan's disbursement event, which forward-fills ``vintage_ym`` and ``attributes`` from that month."""
    disbursed_loans = loans.filter(months.reached("paid_out_on"))
    attribute_cols = ("vintage_ym", *attributes)
    return MonthlyChanges(
        disbursed_loans.selectExpr("loan_id", "vintage_ym AS ym", *attribute_cols),
        held(*attribute_cols),
    )


def build_loan_month_panel(
    loans: DataFrame,
    months: MonthRange,
    *changes: MonthlyChanges,
    attributes: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build a monthly panel of ``loans`` and their ``attributes``, starting at each loan's disbursement month.

    The loans are passed in as another set of changes, so filtering and adding attributes need no join.
    """
    return build_monthly_panel(
        months,
        disbursement_changes(loans, months, attributes),
        *changes,
        opened=IS_DISBURSED,
        tasks=tasks,
    )


def logged_months(
    ledger: Ledger,
    months: MonthRange,
    *changes: MonthlyChanges,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return each booked loan's latest ``logged`` status as of each month, or null before its first logged status."""
    status_updates = logged_status_changes(ledger.status_entries, months)
    return build_loan_month_panel(
        ledger.booked_loans, months, status_updates, *changes, attributes=attributes
    )


def build_month_end_positions(
    ledger: Ledger,
    months: MonthRange,
    *changes: MonthlyChanges,
    attributes: Sequence[str] = (),
    loans: DataFrame | None = None,
    payments: MonthlyChanges | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute month-end ``status`` and ``balance`` for ``loans``, which defaults to the booked loans.

    The status is the latest one logged, defaulting to PL. The balance is the lowest scheduled balance
    among the installments paid to date, defaulting to the loan amount. Closed loans have a zero balance,
    and performing loans with a zero balance are marked Amortized.

    Reports that need extra loan-month columns can pass ``changes``, which share the same shuffle. Pass
    changes built on :func:`aggregate_monthly_payments` as ``payments`` to avoid scanning the installments twice.
    """
    payments = payments or MonthlyChanges(
        aggregate_monthly_payments(ledger.installments, months)
    )
    panel = build_loan_month_panel(
        ledger.booked_loans if loans is None else loans,
        months,
        replace(payments, running={**payments.running, "lowest": "min(lowest)"}),
        logged_status_changes(ledger.status_entries, months),
        *changes,
        attributes=["amount", *attributes],
        tasks=tasks,
    )
    return panel.selectExpr(
        "* EXCEPT (lowest, logged)",
        f"IF({is_in('logged', codes.CLOSED_STATUSES)}, 0, coalesce(lowest, amount, 0)) AS balance",
        "IF(coalesce(logged, 'PL') = 'PL', IF(balance = 0, 'Amortized', 'PL'), logged) AS status",
    )


def write_book(ledger: Ledger, months: MonthRange, out_dir: str) -> DataFrame:
    """Write the book under ``out_dir``, partitioned by month, and return the stored rows."""
    book = build_month_end_positions(ledger, months).selectExpr(
        "loan_id",
        "ym",
        f"{months_since('vintage_ym', 'ym')} AS period",
        "status",
        f"{ACCOUNTING_LABEL} AS label",
        "balance",
    )
    return store_version(
        book,
        f"{_book_base_path(ledger, out_dir)}/{months.first}_{months.last}",
        partition_by=["ym"],
    )


def read_book(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored book, dropping rows with an invalid month. Filters on ``ym`` use partition pruning."""
    book = spark.read.schema(STORED_BOOK_SCHEMA).parquet(
        *VersionedFolder(spark, path).paths()
    )
    return book.withColumns(exprs(ym="try_cast(ym AS INT)")).filter(
        is_valid_month("ym")
    )


def get_or_build_book(ledger: Ledger, months: MonthRange, out_dir: str) -> DataFrame:
    """Read ``months`` from a book stored under ``out_dir``, building one if no committed book covers them.

    Reuse requires the same loan selection and source data, so a source without an id always triggers a rebuild.
    """
    for entry in reversed(
        files.entries(ledger.spark, _book_base_path(ledger, out_dir))
        if ledger.source_id
        else []
    ):
        path = f"{_book_base_path(ledger, out_dir)}/{entry.name}"
        range_match = re.fullmatch(r"(\d{6})_(\d{6})", entry.name)
        covers_range = (
            range_match
            and int(range_match[1]) <= months.first
            and months.last <= int(range_match[2])
        )
        if covers_range and VersionedFolder(ledger.spark, path).current():
            return read_book(ledger.spark, path).filter(
                f"ym BETWEEN {months.first} AND {months.last}"
            )
    return write_book(ledger, months, out_dir)


def month_end_book(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and store the book through the cutoff month, so downstream jobs can read individual months."""
    return select_report_columns(
        write_book(
            Ledger(spark, source, policy),
            policy.book_months,
            resolve_output_folder(spark, out_dir),
        )
    )


def _book_base_path(ledger: Ledger, out_dir: str) -> str:
    policy = ledger.policy
    return f"{out_dir}/month_end_book/{policy.geography}_{digest(policy.loan_selection, ledger.source_id)}"
