"""Publish payment rows to the reporting database and to dated files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import literal, aliased_columns, select_report_columns
from lendlake.functions.money import total
from lendlake.functions.months import ym
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.publish import AlreadyPublishedError, Destination
from lendlake.storage.workspace import run_concurrently, resolve_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """A single load into the payments table: a write mode and an inclusive range of effective dates."""

    mode: str
    since: date = date.min
    until: date = date.max


def get_standard_loads(policy: Policy) -> list[LoadSpec]:
    """Return the default loads: two year-end overwrites followed by a year-to-date append.

    The final full load takes effect only if the table still does not exist.
    """
    year = policy.cutoff.year
    return [
        LoadSpec("replace", until=date(year - 2, 12, 31)),
        LoadSpec("replace", until=date(year - 1, 12, 31)),
        LoadSpec("append", since=date(year, 1, 1), until=policy.cutoff),
        LoadSpec("fail"),
    ]


def get_paid_installments(ledger: Ledger) -> DataFrame:
    """Return the paid installments of booked loans."""
    return ledger.booked(
        ledger.installments.filter("effective_on IS NOT NULL")
    ).selectExpr(
        "loan_id",
        f"IF(segment = {codes.ORIGINAL_SEGMENT}, 'original', 'agreement') AS source",
        "segment",
        "installment_id",
        "due_on",
        "effective_on",
        "amount_due",
        "amount_paid",
        "payoff",
    )


def load_table(
    payments_df: DataFrame,
    table: Destination,
    loads: Sequence[LoadSpec],
    policy: Policy,
) -> DataFrame:
    """Apply ``loads`` in order and return the table. All write modes are validated first; a rejected load is a no-op."""
    destinations = [replace(table, mode=load.mode) for load in loads]
    for load, destination in zip(loads, destinations):
        batch_df = payments_df.filter(
            f"effective_on BETWEEN {literal(load.since)} AND {literal(load.until)}"
        )
        try:
            destination.write(batch_df, "payments", policy)
        except AlreadyPublishedError as exc:
            logger.info("load skipped: %s", exc)
    return table.read(payments_df, "payments", policy)


def tape_publish(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    table: str | None = None,
    loads: Sequence[LoadSpec] | None = None,
) -> DataFrame:
    """Load the payments table, export it to dated Parquet and CSV files, and return its totals by month and source.

    If ``table`` is omitted, a unique name is generated to avoid accidentally overwriting an existing table.
    """
    root = resolve_output_folder(spark, out_dir)
    destination = Destination(
        "table", root, table or f"payments_{uuid.uuid4().hex[:12]}"
    )
    payments_df = get_paid_installments(Ledger(spark, source, policy))
    loaded_df = load_table(
        payments_df, destination, loads or get_standard_loads(policy), policy
    )
    run_concurrently(
        spark,
        lambda: Destination("parquet", root).write(loaded_df, "payments", policy),
        lambda: Destination("csv", root).write(loaded_df, "payments_csv", policy),
    )
    totals_df = loaded_df.groupBy(
        *aliased_columns(ym=ym("effective_on")), "source"
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            loans="count(DISTINCT loan_id)",
            paid=total("amount_paid"),
            cancelled=total("payoff"),
        )
    )
    return select_report_columns(totals_df)
