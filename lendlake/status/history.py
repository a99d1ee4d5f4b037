"""Persisted views of the status log that handle late-arriving, backdated and duplicate rows."""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lendlake.book.month_end import STATUS_LOG_ORDER, logged_status_changes
from lendlake.functions.columns import (
    array_of,
    first_non_null,
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.months import MonthRange
from lendlake.operators.ordered import (
    previous_non_null,
    row_number,
    running_sum,
    scan,
    next_non_null,
)
from lendlake.operators.panel import (
    MonthlyChanges,
    running_max_exprs,
    build_monthly_panel,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.sources.tables import digest
from lendlake.storage.keyed_table import KeyedTable
from lendlake.storage.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    store_version,
)

CURRENT_STATUS_SCHEMA = """
    loan_id BIGINT, recorded_at TIMESTAMP_NTZ, log_id BIGINT, status STRING, capital DECIMAL(12, 2),
    first_seen DATE, ever_imp BOOLEAN
"""
STATUS_BOOK_SCHEMA = "loan_id BIGINT, status STRING, ym INT"


def status_spell_history(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return an SCD Type 2 history with one row per continuous spell in a status; a loan's last is open-ended."""
    entries_df = (
        Ledger(spark, source, policy)
        .status_entries.filter("status_in IS NOT NULL")
        .selectExpr(
            "loan_id", "recorded_at", "log_id", "status_in AS status", "capital"
        )
    )
    numbered_df = scan(
        entries_df.distinct(),
        ["loan_id"],
        ["recorded_at", "log_id"],
        {
            "place": row_number(),
            "before": previous_non_null("status"),
            "after": next_non_null("(status, recorded_at)"),
        },
        {"spell_no": running_sum("int(NOT status <=> before)")},
        spread_like=entries_df,
    )
    spells_df = (
        numbered_df.groupBy("loan_id", "spell_no", "status")
        .agg(
            *aliased_columns(
                valid_from="date(min(recorded_at))",
                successor="max_by(after, place)",
                changes="count(*)",
                opening_capital=first_non_null("capital", "place"),
            )
        )
        .selectExpr(
            "loan_id",
            "int(spell_no) AS spell_no",
            "status",
            "valid_from",
            "date(successor.recorded_at) AS valid_to",
            "successor.status AS next_status",
            "datediff(valid_to, valid_from) AS days",
            "changes",
            "opening_capital",
        )
    )
    return select_report_columns(
        store_version(
            spells_df, f"{resolve_output_folder(spark, out_dir)}/status_spell_history"
        )
    )


def get_current_status_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the current loan status table under the output directory ``root``."""
    return KeyedTable(
        spark,
        f"{root}/loan_status",
        CURRENT_STATUS_SCHEMA,
        ["loan_id"],
        by_loan_range=True,
    )


def merge_status_batch(table: KeyedTable, batch_id: str, entries_df: DataFrame) -> bool:
    """Upsert a batch of decoded log rows into the current status table.

    Existing and incoming rows are merged with ``max``, ``min`` and ``bool_or``, so the result is
    unaffected by out-of-order or overlapping batches.
    """
    incoming_df = entries_df.filter("status_in IS NOT NULL").selectExpr(
        "loan_id",
        "recorded_at",
        "log_id",
        "status_in AS status",
        "capital",
        "date(recorded_at) AS first_seen",
        "status_in = 'IMP' AS ever_imp",
    )
    merged_df = (
        union_by_name(incoming_df, table.rows_of_loans(incoming_df))
        .groupBy("loan_id")
        .agg(
            *aliased_columns(
                newest="max((recorded_at, log_id, status, capital))",
                first_seen="min(first_seen)",
                ever_imp="bool_or(ever_imp)",
            )
        )
    )
    return table.upsert(
        batch_id, merged_df.selectExpr("loan_id", "newest.*", "first_seen", "ever_imp")
    )


def loan_status_upsert(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally upsert each loan's current status, in batches of log IDs, and return the table.

    Each batch is identified by its ID range and a checksum of its rows. A later or resumed run
    merges the IDs outside all committed ranges and reprocesses any range whose checksum has changed,
    for example because of a late-arriving row with a low ID.
    """
    if batches < 1:
        raise ValueError(f"at least one batch is needed, not {batches}")
    ledger = Ledger(spark, source, policy)
    table = get_current_status_table(spark, resolve_output_folder(spark, out_dir))
    applied_batches = table.applied_batches()
    boundaries = _get_batch_boundaries(ledger.log, applied_batches, batches)
    for (start_id, stop_id), checksum in sorted(
        _compute_range_checksums(ledger.status_entries, boundaries).items()
    ):
        if (batch_id := f"ids_{start_id}_{stop_id}_{checksum}") not in applied_batches:
            merge_status_batch(
                table,
                batch_id,
                ledger.status_entries.filter(
                    f"log_id BETWEEN {start_id} AND {stop_id - 1}"
                ),
            )
    changed_on = "date(recorded_at) AS changed_on"
    return select_report_columns(
        table.read(),
        "loan_id",
        "log_id",
        "status",
        "capital",
        changed_on,
        "first_seen",
        "ever_imp",
    )


def get_status_book_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the monthly status book table under the output directory ``root``."""
    return KeyedTable(
        spark,
        f"{root}/status_book",
        STATUS_BOOK_SCHEMA,
        ["loan_id", "ym"],
        partition_by=["ym"],
    )


def get_original_and_restated_statuses(
    entries_df: DataFrame, months: MonthRange
) -> DataFrame:
    """Return each loan's monthly status, both as known at month close and as restated from the full log."""
    first_visible_month = months.visible_from("greatest(logged_on, date(recorded_at))")
    as_of_close_df = (
        entries_df.filter("status_in IS NOT NULL AND logged_on IS NOT NULL")
        .groupBy("loan_id", *aliased_columns(ym=first_visible_month))
        .agg(*aliased_columns(known=f"max(({STATUS_LOG_ORDER} AS place, status_in))"))
    )
    return build_monthly_panel(
        months,
        MonthlyChanges(as_of_close_df, running_max_exprs("known")),
        logged_status_changes(entries_df, months),
    ).selectExpr(
        "loan_id", "ym", "known.status_in AS status_closed", "logged AS status_now"
    )


def closed_month_restatement(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply backdated log rows to the stored status book and report the closed loan-months that changed.

    Missing months are first loaded with their status as of month close. Only stale rows are then
    upserted, so other monthly partitions are untouched and a rerun writes nothing.
    """
    months = policy.history_months
    statuses_df = get_original_and_restated_statuses(
        Ledger(spark, source, policy).status_entries, months
    )
    book_table = get_status_book_table(spark, resolve_output_folder(spark, out_dir))
    last_stored_month = _get_max_batch_number(book_table, "closed") or 0

    def upsert_new_months() -> None:
        as_of_close_df = statuses_df.selectExpr(
            "loan_id", "ym", "status_closed AS status"
        )
        if last_stored_month < months.last:
            book_table.upsert(
                f"closed_{months.last}",
                as_of_close_df.filter(
                    f"status IS NOT NULL AND ym > {last_stored_month}"
                ),
            )

    changed_df = statuses_df.filter("NOT status_closed <=> status_now")
    _, restated_df = run_concurrently(
        spark, upsert_new_months, lambda: materialize(changed_df, "restated")
    )

    # A table from a previous run may have other stale rows, because a later correction can revert an earlier one.
    current_status_exprs = ("loan_id", "ym", "status_now AS status")
    corrections_df = restated_df.selectExpr(*current_status_exprs)
    if last_stored_month:
        updates_df = statuses_df.selectExpr(*current_status_exprs).join(
            book_table.read(), corrections_df.columns, "left_anti"
        )
        corrections_df = materialize(updates_df, "corrections")
    if not corrections_df.isEmpty():
        book_table.upsert(
            f"corrections_{len(book_table.applied_batches())}", corrections_df
        )
    return restated_df.selectExpr(
        "*", "IF(status_closed IS NULL, 'added', 'changed') AS change"
    )


def _get_batch_boundaries(
    log_df: DataFrame, applied_batches: list[str], batches: int
) -> list[int]:
    """Return the ID range boundaries of ``applied_batches``, extended to cover the full log."""
    matches = filter(
        None,
        (
            re.fullmatch(r"ids_(-?\d+)_(-?\d+)_\w+", batch_id)
            for batch_id in applied_batches
        ),
    )
    boundaries = {int(boundary) for match in matches for boundary in match.groups()}
    min_id, max_id = log_df.selectExpr("min(log_id)", "max(log_id)").first()
    if min_id is None:
        return []
    first_new_id = max(boundaries, default=min_id)
    new_id_span = max(max_id + 1 - first_new_id, 0)
    return sorted(
        {
            min([min_id, *boundaries]),
            *boundaries,
            *(first_new_id + new_id_span * n // batches for n in range(batches + 1)),
        }
    )


def _compute_range_checksums(
    entries_df: DataFrame, boundaries: list[int]
) -> dict[tuple[int, int], str]:
    """Compute a checksum of the log rows in each non-empty ID range between consecutive ``boundaries``."""
    ranges = list(pairwise(boundaries))
    if not ranges:
        return {}
    range_index_expr = (
        f"size(filter({array_of(boundaries[:-1])}, edge -> edge <= log_id)) - 1"
    )
    checksum_expr = "sum(CAST(xxhash64(log_id, loan_id, recorded_at, status_in, capital) AS DECIMAL(28, 0)))"
    checksums_df = entries_df.groupBy(*aliased_columns(place=range_index_expr)).agg(
        *aliased_columns(checksum=checksum_expr)
    )
    return {ranges[row.place]: digest(row.checksum) for row in checksums_df.collect()}


def _get_max_batch_number(table: KeyedTable, prefix: str) -> int | None:
    """Return the highest number among applied batches named ``<prefix>_<number>``, or None if there are none."""
    matches = (
        re.fullmatch(rf"{prefix}_(-?\d+)", batch_id)
        for batch_id in table.applied_batches()
    )
    return max((int(match[1]) for match in matches if match), default=None)
