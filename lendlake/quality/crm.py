"""Ingest the CRM's monthly status listings and reconcile them with the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import logged_months
from lendlake.functions.columns import (
    ascii_upper,
    aliased_columns,
    is_in,
    union_by_name,
)
from lendlake.functions.money import total
from lendlake.functions.months import MonthRange, shift_month, ym
from lendlake.operators.panel import pad_with_null_rows
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.workspace import (
    run_concurrently,
    resolve_output_folder,
    store_version,
)

# The statuses that the CRM lists, and the subset that is reconciled. APL covers all performing loans.
LISTED_STATUSES = ("APL", "CPL", "NPL", "CPR", "CPS", "CS", "LLR")
RECONCILED_STATUSES = ("APL", "NPL", "CPR", "CPS", "CS", "LLR")
RECONCILED_MONTHS = 4

_STATUS_PATTERN = (
    rf"(?i)(?<![\p{{L}}\p{{N}}_])({'|'.join(LISTED_STATUSES)})(?![\p{{L}}\p{{N}}_])"
)
_PERIOD_PATTERN = r"\A([0-9]{4}(?:0[1-9]|1[0-2]))(?:\.0)?\z"
_LEADING_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"

# ID lists are sorted and concatenated in range buckets of 2 ** 20 IDs, so that no task sorts an entire list.
_ID_RUN_BITS = 20


def parse_listings(raw_df: DataFrame) -> DataFrame:
    """Add ``status``, ``ym``, ``loan_id``, ``entered_on`` and ``outcome`` to each raw row. Malformed values become null."""
    status_expr = ascii_upper(f"regexp_substr(archivo, r'{_STATUS_PATTERN}')")
    return raw_df.selectExpr(
        "*",
        f"{status_expr} AS status",
        f"try_cast(regexp_extract(periodo, r'{_PERIOD_PATTERN}') AS INT) AS ym",
        "IF(numero < 0, try_subtract(0, numero), numero) AS loan_id",
        f"try_cast(regexp_extract(entra, r'{_LEADING_DATE_PATTERN}') AS DATE) AS entered_on",
        f"""CASE WHEN status IS NULL THEN 'no_status'
                 WHEN ym IS NULL THEN 'bad_period'
                 WHEN loan_id IS NULL THEN 'no_loan_id'
                 WHEN entered_on IS NULL THEN 'bad_date'
                 WHEN {ym("entered_on")} > ym THEN 'after_period'
                 ELSE 'accepted' END AS outcome""",
    )


def match_with_book(ledger: Ledger, months: MonthRange) -> DataFrame:
    """Return one row per month, status and loan in the CRM or the book, with ``in_crm`` and ``in_book`` flags."""
    crm_df = (
        parse_listings(ledger.table("crm_listados"))
        .filter(f"outcome = 'accepted' AND ym BETWEEN {months.first} AND {months.last}")
        .selectExpr("ym", "status", "loan_id", "true AS from_crm")
    )
    book_df = logged_months(ledger, months).selectExpr(
        "ym",
        f"IF({is_in('logged', codes.PERFORMING_STATUSES)}, 'APL', logged) AS status",
        "loan_id",
        "false AS from_crm",
    )
    return (
        union_by_name(crm_df, book_df)
        .filter(is_in("status", RECONCILED_STATUSES))
        .groupBy("ym", "status", "loan_id")
        .agg(
            *aliased_columns(
                in_crm="bool_or(from_crm)", in_book="bool_or(NOT from_crm)"
            )
        )
    )


def crm_listing_ingest(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse the raw listings, write valid rows partitioned by month and status, quarantine the rest, and return both."""
    raw_df = Ledger(spark, source, policy).table("crm_listados")
    parsed_df = parse_listings(
        raw_df.groupBy("archivo", "periodo", "numero", "entra").agg(
            *aliased_columns(copies="count(*)")
        )
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/crm_listings"
    accepted_df, quarantined_df = run_concurrently(
        spark,
        lambda: store_version(
            parsed_df.filter("outcome = 'accepted'"),
            f"{folder}/accepted",
            partition_by=["ym", "status"],
        ),
        lambda: store_version(
            parsed_df.filter("outcome != 'accepted'"), f"{folder}/quarantine"
        ),
    )
    return accepted_df.unionByName(quarantined_df)


def crm_discrepancies(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per month, status and loan found only in the CRM or only in the book, for the latest closed months."""
    comparison_df = match_with_book(
        Ledger(spark, source, policy), _reconciled_months(policy)
    )
    unmatched_df = comparison_df.filter("in_crm != in_book")
    return unmatched_df.selectExpr(
        "ym", "status", "loan_id", "IF(in_crm, 'crm', 'book') AS only_in"
    )


def crm_reconciliation(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return CRM and book loan counts per month and status, along with the unmatched loans on each side.

    Unmatched IDs are concatenated into one string per side. For millions of mismatches, use :func:`crm_discrepancies`.
    """
    months = _reconciled_months(policy)
    unmatched_conditions = {"only_crm": "NOT in_book", "only_book": "NOT in_crm"}
    count_conditions = {
        "crm_total": "in_crm",
        "book_total": "in_book",
        **unmatched_conditions,
    }
    id_buckets_df = (
        match_with_book(Ledger(spark, source, policy), months)
        .groupBy(
            "ym", "status", *aliased_columns(run=f"shiftright(loan_id, {_ID_RUN_BITS})")
        )
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                },
                **{
                    f"{name}_ids": f"array_join(sort_array(collect_list(loan_id) FILTER (WHERE {condition})), ', ')"
                    for name, condition in unmatched_conditions.items()
                },
            )
        )
    )
    id_list_exprs = {
        ids_col: f"array_join(sort_array(collect_list((run, {ids_col})) FILTER (WHERE {ids_col} != '')).{ids_col}, ', ')"
        for ids_col in ("only_crm_ids", "only_book_ids")
    }
    return (
        pad_with_null_rows(id_buckets_df, ym=months.all, status=RECONCILED_STATUSES)
        .groupBy("ym", "status")
        .agg(
            *aliased_columns(
                **{name: total(name) for name in count_conditions}, **id_list_exprs
            )
        )
        .selectExpr("*", "crm_total - book_total AS difference")
        .select(
            "ym",
            "status",
            "crm_total",
            "book_total",
            "difference",
            *unmatched_conditions,
            *id_list_exprs,
        )
    )


def _reconciled_months(policy: Policy) -> MonthRange:
    return MonthRange.of(
        shift_month(policy.last_closed_month, 1 - RECONCILED_MONTHS),
        policy.last_closed_month,
    )
