"""The loan tape: each loan's disbursement, installments and vehicle sales as one ordered sequence of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.statuses import finished_on
from lendlake.functions.columns import (
    pack_struct,
    exprs,
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import as_money
from lendlake.functions.months import month_to_index, index_to_month, ym
from lendlake.operators.joins import join_per_key
from lendlake.operators.ordered import (
    LargeKeys,
    large_keys,
    latest,
    nulls_last,
    partition_aggregate,
    previous_non_null,
    previous_max,
    row_number,
    running_sum,
    scan,
    scan_into_buckets,
    next_non_null,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.buckets import BucketedTable, BucketLayout, read_buckets
from lendlake.storage.workspace import run_concurrently, materialize, new_folder_path
from lendlake.tape.installments import add_installment_facts
from lendlake.tape.segments import is_within, compute_live_intervals

IS_INSTALLMENT = "kind IN ('original', 'agreement')"

# A row is booked in its due month, or in its payment month if paid on or after the loan's last due date.
BOOK_MONTH = ym(
    f"IF(state = '{codes.PAID}' AND effective_on >= last_due, effective_on, due_on)"
)

_KIND = f"IF(segment = {codes.ORIGINAL_SEGMENT}, 'original', 'agreement') AS kind"
_KIND_ORDER = "CASE kind WHEN 'origination' THEN 0 WHEN 'original' THEN 1 WHEN 'agreement' THEN 2 ELSE 3 END"
_BY_DUE_DATE = (*nulls_last("due_on"), "installment_id")
_TAPE_ORDER = (_KIND_ORDER, *_BY_DUE_DATE)
_WORKING_COLUMNS = ("number", "net_balance", "stretch", "loan_stretch", "last_due")

# Installment-only columns that the tape's ordered scan never reads.
_DETAIL_COLUMNS = (
    *(
        "principal",
        "interest",
        "payoff",
        "origination_fee",
        "service_fee",
        "insurance",
        "insurance_capital",
    ),
    *("interest_vat", "service_vat", "fee_vat"),
    *("principal_recovered", "days_late", "late_fee", "plus_fee", "late_fee_vat"),
)


def find_large_loans(ledger: Ledger) -> LargeKeys | None:
    """Return the skewed loans that have too many tape rows for one task, along with their split points."""
    return large_keys(
        union_by_name(
            ledger.installments.selectExpr("*", _KIND), _build_sale_rows(ledger)
        ),
        ["loan_id"],
        _TAPE_ORDER,
    )


def get_sales_with_running_totals(ledger: Ledger) -> DataFrame:
    """Return vehicle sales as tape rows, with each loan's running total of prior proceeds and its running maximum.

    The balance after prior sales, floored at 0, is the greater of the opening balance and that
    maximum, minus the total. This avoids iterating over successive sales row by row.
    """
    sales = _build_sale_rows(ledger)
    totals = scan(
        sales,
        ["loan_id"],
        _BY_DUE_DATE,
        {"so_far": running_sum("amount_paid")},
        {"peak": previous_max("so_far")},
    )
    return totals.selectExpr(
        *sales.columns,
        f"{as_money('so_far - amount_paid')} AS proceeds_before",
        f"{as_money('peak')} AS proceeds_peak",
    )


def assemble_tape(
    loans: DataFrame,
    installments: Sequence[DataFrame],
    sales: DataFrame,
    large_loans: LargeKeys | None,
    *origination_columns: str,
) -> tuple[DataFrame, BucketLayout]:
    """Return the tape of ``loans``, ``installments`` and ``sales``, numbered by ``row_seq``, and its bucket layout.

    Each row has an opening and a closing balance. A sale reduces the remaining balance, floored
    at 0; on sale rows, ``installment_id`` holds the sale ID. ``terms`` comes from the agreement on
    agreement rows and from the loan otherwise. ``origination_columns`` lists the columns of
    ``loans`` to include on the origination row.

    If these include ``stretch``, original installments are filtered to that live interval. The interval is
    forward-filled from the origination row within the tape's single shuffle; a join would need another shuffle.
    """
    originations = loans.selectExpr(
        "loan_id",
        "'origination' AS kind",
        f"bigint({codes.ORIGINAL_SEGMENT}) AS segment",
        f"'{codes.PAID}' AS state",
        *(
            f"paid_out_on AS {date_column}"
            for date_column in ("due_on", "paid_on", "effective_on")
        ),
        "coalesce(amount, 0) AS balance",
        "(paid_out_on AS signed_on, amount, opening_fee AS origination_fee, term, matures_on) AS terms",
        *origination_columns,
    )
    loan_measures = {"loan_terms": latest("IF(kind = 'origination', terms, NULL)")}
    measures = {
        "place": row_number(),
        "scheduled_before": previous_non_null("balance"),
        "net_balance_before": previous_non_null("net_balance"),
        "last_due": partition_aggregate("max", "due_on"),
    }
    if "stretch" in origination_columns:
        live_filter = f"loan_terms IS NOT NULL AND (kind != 'original' OR {is_within('loan_stretch')})"
        passes = [
            ({**loan_measures, "loan_stretch": latest("stretch")}, live_filter),
            (measures, "true"),
        ]
    else:
        passes = [({**loan_measures, **measures}, "loan_terms IS NOT NULL")]
    inputs = [
        *(df.selectExpr("*", _KIND) for df in installments),
        union_by_name(originations, sales),
    ]
    ordered, layout = scan_into_buckets(
        inputs, "loan_id", _TAPE_ORDER, large_loans, *passes
    )
    balance_before = (
        "greatest(scheduled_before, proceeds_peak) - coalesce(proceeds_before, 0)"
    )
    tape = (
        ordered.selectExpr(
            "*", "place - 1 AS row_seq", f"{as_money(balance_before)} AS balance_before"
        )
        .withColumns(
            exprs(
                terms="coalesce(terms, loan_terms)",
                amount_due="IF(kind = 'sale', balance_before, coalesce(amount_due, 0))",
                amount_paid="coalesce(amount_paid, 0)",
                balance=as_money(
                    "IF(kind = 'sale', greatest(balance_before - amount_paid, 0), coalesce(balance, balance_before))"
                ),
            )
        )
        .drop(
            "place",
            "loan_terms",
            "scheduled_before",
            "proceeds_before",
            "proceeds_peak",
        )
    )
    return tape, layout


def write_live_tape(ledger: Ledger, path: str) -> None:
    """Write the finance reporting tape, bucketed by loan, with each row's facts and book month ``ym``.

    Covers loans disbursed by the cutoff date and restricts each schedule to its live interval.
    Agreements often omit the closing balance, so a null balance on a paid row is treated as 0.
    On the origination row, ``finished_on`` is the earliest date on which any of the loan's schedules was paid off.
    """
    schedules, sales, large_loans = run_concurrently(
        ledger.spark,
        lambda: compute_live_intervals(ledger, finished_on=finished_on(ledger.policy)),
        lambda: get_sales_with_running_totals(ledger),
        lambda: find_large_loans(ledger),
    )
    if large_loans:
        # Materialize the schedules because the per-slice summaries read them again.
        schedules = materialize(schedules, "schedules")
    is_original = f"segment = {codes.ORIGINAL_SEGMENT}"
    origination_aggregates = {
        "finished_on": "min(finished_on)",
        "stretch": f"max(stretch) FILTER (WHERE {is_original})",
    }
    loans = ledger.tape_loans.join(
        schedules.groupBy("loan_id").agg(*aliased_columns(**origination_aggregates)),
        "loan_id",
        "left",
    )
    agreement_intervals = schedules.filter(
        f"stretch IS NOT NULL AND NOT {is_original}"
    ).select("segment", "stretch")
    live_agreement_installments = (
        ledger.agreement_installments.join(agreement_intervals, "segment", "left")
        .filter(f"NOT is_void AND {is_within('stretch')}")
        .withColumns(
            exprs(balance="IF(paid_on IS NULL, balance, coalesce(balance, 0))")
        )
        .drop("is_void", "stretch")
    )
    installments = [
        add_installment_facts(df, ledger.policy)
        for df in (ledger.original_installments, live_agreement_installments)
    ]
    packed_installments = [
        pack_struct(df, "details", _DETAIL_COLUMNS) for df in installments
    ]
    tape, layout = assemble_tape(
        loans, packed_installments, sales, large_loans, *origination_aggregates
    )
    installment_columns = installments[0].columns
    other_columns = tape.drop("details", *installment_columns).columns
    tape = tape.selectExpr(
        *(
            f"details.{name}" if name in _DETAIL_COLUMNS else name
            for name in installment_columns
        ),
        *other_columns,
    )
    booked = tape.withColumns(exprs(ym=BOOK_MONTH, payoff="coalesce(payoff, 0)"))
    layout.write(booked.drop(*_WORKING_COLUMNS), path, order=["row_seq"])


def materialize_live_tape(ledger: Ledger) -> BucketedTable:
    """Materialize the live tape in the shared workspace so that multiple consumers can reuse it."""
    path = new_folder_path(ledger.spark, "tape")
    write_live_tape(ledger, path)
    return read_buckets(ledger.spark, path)


def loan_tape_rows(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each booked loan's disbursement, original installments, agreement installments and vehicle sales, in order."""
    ledger = Ledger(spark, source, policy)
    sales, large_loans = run_concurrently(
        spark,
        lambda: get_sales_with_running_totals(ledger),
        lambda: find_large_loans(ledger),
    )
    tape, _ = assemble_tape(
        ledger.booked_loans, [ledger.installments], sales, large_loans
    )
    return select_report_columns(
        tape,
        "loan_id",
        "int(row_seq) AS row_seq",
        "kind",
        "segment",
        "due_on AS due_date",
        "effective_on AS effective_date",
        "amount_due",
        "amount_paid",
        "balance",
    )


def tape_book_months(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return installments by book month, with a placeholder row for each month that has none.

    ``is_month_end`` flags the one row per loan and month that carries month-end figures, so that
    summing them over the tape counts each loan once.
    """
    ledger = Ledger(spark, source, policy)
    last_due = ledger.booked(
        ledger.installments.groupBy("loan_id").agg(
            *aliased_columns(last_due="max(due_on)")
        )
    )
    installment_months = join_per_key(
        ledger.installments, last_due, ["loan_id"]
    ).selectExpr(
        "loan_id",
        f"{BOOK_MONTH} AS ym",
        "segment",
        "due_on",
        "installment_id",
        "1 AS is_real",
    )
    last_month = policy.book_months.last
    month_spine = (
        ledger.booked_loans.filter(f"vintage_ym <= {last_month}")
        .selectExpr(
            "loan_id",
            f"explode(sequence({month_to_index('vintage_ym')}, {month_to_index(str(last_month))})) AS n",
        )
        .selectExpr("loan_id", f"{index_to_month('n')} AS ym", "0 AS is_real")
    )
    # Every month gets a placeholder row, which sorts first and is kept only if the month has no installments.
    is_first_in_month = "NOT ym <=> ym_before"
    ordered = scan(
        union_by_name(installment_months, month_spine),
        ["loan_id"],
        ["ym", "segment", "due_on", "installment_id"],
        {
            "real_so_far": running_sum("is_real"),
            "ym_before": previous_non_null("ym"),
            "ym_after": next_non_null("ym"),
        },
        {
            "months_so_far": running_sum(f"int({is_first_in_month})"),
            "real_before_month": latest(
                f"IF({is_first_in_month}, real_so_far - is_real, NULL)"
            ),
        },
        spread_like=ledger.installments.selectExpr("*", f"{ym('due_on')} AS ym"),
    )
    return ordered.filter("is_real = 1 OR NOT ym <=> ym_after").selectExpr(
        "loan_id",
        "ym",
        "int(greatest(real_so_far - real_before_month, 1)) AS row_in_month",
        "segment",
        "installment_id",
        "NOT ym <=> ym_after AS is_month_end",
        "int(months_so_far - 1) AS period",
    )


def _build_sale_rows(ledger: Ledger) -> DataFrame:
    return ledger.sales.selectExpr(
        "loan_id",
        "'sale' AS kind",
        "sale_id AS installment_id",
        f"'{codes.OPEN}' AS state",
        *(
            f"cashed_on AS {date_column}"
            for date_column in ("due_on", "paid_on", "effective_on")
        ),
        "net_paid AS amount_paid",
        "'Payment' AS transaction_type",
    )
