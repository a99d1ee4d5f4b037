"""The monthly status pack: the stock report and the five flow reports, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.book.month_end import get_or_build_book
from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.functions.money import rounded_ratio
from lendlake.functions.months import MonthRange, is_valid_month, quarter_label
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.status import flows
from lendlake.status.stock import aggregate_stock_by_status, build_stock_sheet
from lendlake.storage.publish import publish_pack
from lendlake.storage.workspace import materialize, resolve_output_folder
from lendlake.tape.collections import read_published_collections

STOCK_TITLE = "TOTAL ACCUMULATED BY STATUS"


def compute_pack_figures(ledger: Ledger, book_df: DataFrame) -> DataFrame:
    """Aggregate all pack metrics by month and status or status transition. Yields a few thousand rows at any scale."""
    figures_df = union_by_name(
        aggregate_stock_by_status(book_df),
        flows.compute_monthly_flows(ledger, "CS", *flows.TROUBLED_STATUSES),
        flows.find_reserve_exceptions(ledger),
        flows.compute_sale_proceeds(ledger),
    )
    sum_exprs = {
        name: f"sum({name})"
        for name in ("loans", "balance", "cases", "capital", "proceeds")
    }
    return figures_df.groupBy(
        "ym", "status", "status_out", "status_in", "is_exception"
    ).agg(*aliased_columns(**sum_exprs))


def build_pack_reports(
    figures_df: DataFrame, months: MonthRange
) -> dict[str, DataFrame]:
    """Build the six reports, keyed by title in pack order. All shares use the same denominators."""
    shares_df = flows.compute_flow_shares(figures_df, months)

    def with_shares(status: str, sheet_df: DataFrame) -> DataFrame:
        return sheet_df.join(
            shares_df.filter(f"status = '{status}'").drop("status"), "ym"
        )

    new_npl_shares = [
        f"{rounded_ratio(f'new_npl_{unit}', f'total_{unit}')} AS new_npl_{unit}_share"
        for unit in flows.UNITS
    ]
    master_book_totals = [
        f"total_{unit} + stock_{unit} AS master_{unit}" for unit in flows.UNITS
    ]
    reports = {
        STOCK_TITLE: build_stock_sheet(figures_df, months).drop("quarter"),
        "NPL": with_shares("NPL", flows.npl_sheet(figures_df, months)).selectExpr(
            "*", *new_npl_shares
        ),
        "CPR": with_shares("CPR", flows.build_cpr_sheet(figures_df, months)),
        "IMP": with_shares("IMP", flows.imp_sheet(figures_df, months)).selectExpr(
            "*", *master_book_totals
        ),
        "CS": flows.build_cs_sheet(figures_df, months),
        "LLR": with_shares("LLR", flows.llr_sheet(figures_df, months)),
    }
    calendar_cols = (
        "ym",
        "int(ym div 100) AS year",
        f"{quarter_label('ym')} AS quarter",
    )
    return {
        title: report_df.selectExpr(*calendar_cols, "* EXCEPT (ym)")
        for title, report_df in reports.items()
    }


def read_book_from_tape(ledger: Ledger, root: str) -> DataFrame:
    """Read month-end status and balance for the status months from the collections tape published under ``root``."""
    months = ledger.policy.status_months
    if months.last > ledger.policy.book_months.last:
        raise ValueError(
            f"the tape has no month ends after {ledger.policy.book_months.last}; set status_to"
        )
    collections_df = read_published_collections(
        ledger.spark, root, ledger.policy
    ).filter(is_valid_month("ym"))
    month_ends_df = collections_df.filter(
        f"eom_status IS NOT NULL AND ym BETWEEN {months.first} AND {months.last}"
    )
    return month_ends_df.selectExpr(
        "loan_id", "ym", "eom_status AS status", "eom_balance AS balance"
    )


def publish_status_pack(
    figures_df: DataFrame, months: MonthRange, root: str
) -> dict[str, DataFrame]:
    """Overwrite the pack using materialized :func:`compute_pack_figures` output, and return its six reports by title."""
    return publish_pack(
        figures_df.sparkSession,
        build_pack_reports(figures_df, months),
        f"{root}/status_pack",
        order_by=["ym"],
    )


def status_report_pack(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    book_dir: str | None = None,
    tape_dir: str | None = None,
) -> DataFrame:
    """Publish the status pack, replacing the previous one, and return a control sheet read back from it.

    The stock is read from the month-end book stored under ``book_dir`` (by default ``out_dir``),
    which is built first if it does not exist. If ``tape_dir`` is set, it is read instead from the
    collections tape that finance published there, including overrides.
    """
    ledger = Ledger(spark, source, policy)
    months = policy.status_months
    root = resolve_output_folder(spark, out_dir)
    book_df = (
        read_book_from_tape(ledger, str(tape_dir))
        if tape_dir
        else get_or_build_book(ledger, months, str(book_dir or root))
    )
    published_reports = publish_status_pack(
        materialize(compute_pack_figures(ledger, book_df), "pack"), months, root
    )
    return union_by_name(
        *(
            report_df.selectExpr(
                "title",
                "ym",
                f"{position} AS position",
                *(() if title == STOCK_TITLE else ("in_cases", "out_cases")),
            )
            for position, (title, report_df) in enumerate(
                published_reports.items(), start=1
            )
        )
    )
