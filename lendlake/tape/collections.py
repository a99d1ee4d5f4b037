"""The stratification and collections tape: the dataset delivered to investors and auditors.

It has one row per live tape row, plus a filler row for each month that has none. Each row holds
the loan attributes, the scheduled amounts, the cash actually received and its allocation,
the funding owner and, on the last row of a month, the month-end balance and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake import codes
from lendlake.book.portfolio import (
    loan_profiles,
    build_loan_book_with_owners,
    build_loan_events_with_owners,
    build_investor_book,
    build_loan_book,
    build_tape_and_events,
)
from lendlake.collateral.allocation import sales_net_of_vat
from lendlake.functions.columns import (
    pack_struct,
    exprs,
    literal,
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import (
    MONEY,
    as_money,
    sum_null_as_zero,
    sum_money,
    round_to_cents,
)
from lendlake.functions.months import ym
from lendlake.funding.owners import EFFECTIVE_OWNERSHIP_WINDOW, build_ownership_arrays
from lendlake.operators.ordered import (
    latest,
    nulls_last,
    running_sum,
    scan_buckets,
    next_non_null,
)
from lendlake.policy import DEFAULT_POLICY, MEXICAN_POLICY, Policy
from lendlake.session import wide_rows
from lendlake.sources import Ledger, Source, mexican_book
from lendlake.storage.buckets import SLICE, BucketedTable
from lendlake.storage.publish import Destination, get_dated_folder
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)
from lendlake.tape.payments import (
    CASH_PARTS,
    COMPONENTS,
    compute_net_payments,
    recovery_exprs,
)
from lendlake.tape.payoffs import repaid_per_loan, split_payoffs
from lendlake.tape.rows import IS_INSTALLMENT, materialize_live_tape

ACTUALS = ("payment", *CASH_PARTS, "unallocated", "other_fees", "early_fee", "car_sale")
TERMS = ("segment", "signed_on", "amount", "origination_fee", "term", "matures_on")

# The columns that downstream jobs read from a published tape.
PUBLISHED_SCHEMA = f"""
    loan_id BIGINT, ym INT, kind STRING, effective_on DATE, prepayment DECIMAL(12, 2),
    {", ".join(f"actual_{name} {MONEY}" for name in ACTUALS)}, eom_status STRING, eom_balance {MONEY}
"""

_ROW_KEY = ("loan_id", SLICE, "ym", "row_seq")
_DAY_AMOUNTS = ("payment", *CASH_PARTS, "unallocated", "other_fees")
_LUMP_AMOUNTS = (
    "payment",
    *COMPONENTS,
    "unallocated",
    "early_fee",
    "car_sale",
    "prepayment",
)
_MONTH_END_FIGURES = ("status", "balance", "occurrence", "owner")
_PASSTHROUGH_COLUMNS = (
    "installment_id",
    "state",
    "transaction_type",
    "due_on",
    "paid_on",
)
_SCHEDULED_COLUMNS = (
    *_PASSTHROUGH_COLUMNS,
    "days_late",
    "amount_due",
    "balance",
    *COMPONENTS,
)


def allocate_cash(ledger: Ledger, tape: BucketedTable) -> BucketedTable:
    """Allocate the tape's cash to components, keyed and bucketed to match the tape row that reports it.

    Each row has either a ``day`` struct (one day's regular payments, assigned to the first of their rows) or a
    ``lump`` struct (a payoff or a car sale). The components and ``unallocated`` sum to the cash received.
    """
    policy = ledger.policy
    first_row_aggs = {
        "row_seq": "min(row_seq)",
        SLICE: f"min({SLICE})",
        "ym": "min_by(ym, row_seq)",
    }
    sales = sales_net_of_vat(ledger).selectExpr(
        "sale_id AS installment_id",
        "net_paid AS payment",
        "principal",
        "net_paid - principal AS unallocated",
        "price AS car_sale",
    )
    sale_rows = tape.rows.filter("kind = 'sale'").select(
        *_ROW_KEY, "effective_on", "installment_id"
    )

    def pack_amounts(
        df: DataFrame, name: str, amount_columns: tuple[str, ...], *flag_columns: str
    ) -> DataFrame:
        fields = ", ".join(
            [
                *(f"{as_money(column)} AS {column}" for column in amount_columns),
                *flag_columns,
            ]
        )
        return df.selectExpr(*_ROW_KEY, "effective_on", f"({fields}) AS {name}")

    def allocate_daily_payments(df: DataFrame) -> DataFrame:
        net_payments = compute_net_payments(
            df.filter(IS_INSTALLMENT), policy, **first_row_aggs
        ).selectExpr(
            "*",
            "amount_paid AS payment",
            f"amount_paid - ({' + '.join(CASH_PARTS)}) AS unallocated",
            f"IF(plus_fee <= {policy.small_excess}, plus_fee, 0) AS other_fees",
        )
        return pack_amounts(net_payments, "day", _DAY_AMOUNTS)

    layout = tape.layout
    payoffs_and_sales = union_by_name(
        _get_payoffs_with_early_fee(ledger, tape),
        sale_rows.join(sales, "installment_id"),
    )
    lump_sums = layout.split(
        pack_amounts(payoffs_and_sales, "lump", _LUMP_AMOUNTS, "extended", "warning")
    )
    unsliced_cash = union_by_name(
        allocate_daily_payments(tape.whole),
        lump_sums.whole.repartition(layout.buckets, layout.key),
    )
    return BucketedTable(
        layout,
        unsliced_cash,
        (
            layout.deal(
                union_by_name(allocate_daily_payments(tape.sliced), lump_sums.sliced)
            )
            if layout.large_keys
            else None
        ),
    )


def build_month_end_figures(book: DataFrame, policy: Policy) -> DataFrame:
    """Select month-end figures from the loan book with owners or the portfolio, marking months without rows as fillers.

    The calendar columns stay outside ``figures`` because Spark computes the entire struct when any one field is read.
    """
    figures_expr = "(status, balance, occurrence, month_end_owner AS owner) AS figures"
    kind_expr = "IF(tape_rows = 0, 'filler', NULL) AS kind"
    calendar_columns = ("ym AS book_ym", "period", "status_ym")
    return build_investor_book(book, policy).selectExpr(
        "loan_id", "ym", kind_expr, *calendar_columns, figures_expr
    )


def build_loan_attributes(ledger: Ledger, profiles: DataFrame) -> DataFrame:
    """Build the loan-level attributes needed by every collections tape row: the profile and the ownership windows."""
    loans = profiles.withColumnRenamed("amount", "original_amount").drop(*TERMS)
    return loans.join(build_ownership_arrays(ledger), "loan_id", "left")


def build_collections(
    tape: BucketedTable,
    cash: BucketedTable,
    month_ends: BucketedTable,
    loans: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Merge the tape with its cash and month-end figures. Each loan's rows are ordered by ``ym``, then ``row_seq``.

    Cash and month-end records sort just before the row or month they belong to and are forward-filled. All three
    tables share the same bucketing, so the wide rows are never reshuffled, even for a large loan.
    """
    term_exprs = {name: f"IF(kind = 'sale', NULL, terms.{name})" for name in TERMS}
    term_exprs |= {"segment": "segment", "matures_on": "terms.matures_on"}
    profile_columns = loans.drop("loan_id", "starts", "windows").columns
    merged = scan_buckets(
        [
            tape.map(lambda df: pack_struct(df, "scheduled", _SCHEDULED_COLUMNS)),
            cash,
            month_ends,
        ],
        nulls_last("ym"),
        ["row_seq", "kind"],
        {
            "row_no": running_sum("int(kind IS NOT NULL)"),
            "book": latest("figures"),
            **{
                f"last_{name}": latest(name)
                for name in ("book_ym", "period", "status_ym")
            },
            "last_day": latest("IF(day IS NULL, NULL, (row_seq, day))"),
            "last_lump": latest("IF(lump IS NULL, NULL, (row_seq, lump))"),
            "ym_after": next_non_null("ym"),
            "principal_cents": running_sum(
                "bigint(coalesce(day.principal, lump.principal) * 100)"
            ),
            "fee_cents": running_sum(
                "bigint(coalesce(day.origination_fee, lump.origination_fee) * 100)"
            ),
            **{f"current_{name}": latest(expr) for name, expr in term_exprs.items()},
        },
        join=pack_struct(loans, "profile", profile_columns),
    )
    tape_rows = merged.filter("kind IS NOT NULL").withColumns(
        exprs(
            day="IF(last_day.row_seq = row_seq, last_day.day, NULL)",
            lump="IF(last_lump.row_seq = row_seq, last_lump.lump, NULL)",
            held=f"IF(effective_on IS NULL, NULL, {EFFECTIVE_OWNERSHIP_WINDOW})",
            amount="profile.original_amount",
            opening_fee="profile.opening_fee",
            principal_so_far=as_money("principal_cents * 0.01"),
            fee_so_far=as_money("fee_cents * 0.01"),
            is_month_end="coalesce(ym = last_book_ym AND NOT ym <=> ym_after, false)",
        )
    )
    non_filler_exprs = {
        **{
            f"scheduled_{name}": f"coalesce(scheduled.{name}, 0)" for name in COMPONENTS
        },
        **{f"actual_{name}": _actual_amount_sql(name) for name in ACTUALS},
        "prepayment": "greatest(payoff, 0)",
        "is_extension": "coalesce(lump.extended, false)",
        "warning": "coalesce(lump.warning, false)",
    }
    owner_exprs = {
        "payment_owner": "held.owner",
        "owner_in": "held.owner_in",
        "owner_out": "held.owner_out",
    }
    recovery = recovery_exprs("principal_so_far", "fee_so_far", policy)
    recovery["principal_outstanding"] = (
        f"IF({policy.is_closed_legacy}, 0, {recovery['principal_outstanding']})"
    )
    return tape_rows.selectExpr(
        "loan_id",
        "profile.*",
        f"{literal(codes.PRODUCT_TYPE)} AS product_type",
        *(f"current_{name} AS {name}" for name in TERMS),
        f"nullif(current_segment, {codes.ORIGINAL_SEGMENT}) AS agreement_id",
        *("row_no", "row_seq", "ym", "kind"),
        *(f"scheduled.{name}" for name in _PASSTHROUGH_COLUMNS),
        *("effective_on", "scheduled.days_late"),
        "scheduled.amount_due AS scheduled_installment",
        "scheduled.balance AS scheduled_balance",
        *(
            f"IF(kind = 'filler', NULL, {expr}) AS {name}"
            for name, expr in non_filler_exprs.items()
        ),
        *(
            f"IF(effective_on <= held.owner_out, {expr}, NULL) AS {name}"
            for name, expr in owner_exprs.items()
        ),
        *(f"{as_money(expr)} AS {name}" for name, expr in recovery.items()),
        "IF(ym = last_book_ym, last_period, NULL) AS period",
        "is_month_end",
        *(
            f"IF(is_month_end, book.{name}, NULL) AS eom_{name}"
            for name in _MONTH_END_FIGURES
        ),
        "IF(is_month_end AND ym = last_status_ym, ym, NULL) AS status_ym",
    )


def collections_of(ledger: Ledger) -> DataFrame:
    """Build the collections tape, materializing the live tape, loan events and loans once each in the shared folder."""
    spark, policy = ledger.spark, ledger.policy
    tape, events, loans = run_concurrently(
        spark,
        lambda: materialize_live_tape(ledger),
        lambda: build_loan_events_with_owners(ledger),
        lambda: materialize(
            build_loan_attributes(ledger, loan_profiles(ledger)), "loans"
        ),
    )
    layout = tape.layout
    book = build_loan_book_with_owners(ledger, tape, events)
    cash, month_ends = run_concurrently(
        spark,
        lambda: allocate_cash(ledger, tape).held("cash", order=["row_seq"]),
        lambda: layout.hold(
            layout.deal(build_month_end_figures(book, policy)),
            "month-ends",
            order=["ym"],
        ),
    )
    return build_collections(tape, cash, month_ends, loans, policy)


def read_published_collections(
    spark: SparkSession, root: str, policy: Policy
) -> DataFrame:
    """Read the Parquet tape published under ``root`` for the policy's run date and geography."""
    folder = get_dated_folder(root, "collections_tape", policy)
    if not (paths := VersionedFolder(spark, folder).paths()):
        raise FileNotFoundError(f"no complete collections tape in {folder}")
    # If several runs were appended, the latest one is authoritative.
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(paths[0])


def compute_monthly_actuals(
    cash: BucketedTable, book: DataFrame, ledger: Ledger
) -> DataFrame:
    """Aggregate the allocated ``cash`` by loan and effective month, reporting extensions separately."""
    sum_exprs = {
        **{
            name: sum_money(_actual_amount_sql(name), "lump.extended IS NOT TRUE")
            for name in (*ACTUALS, "prepayment")
        },
        "extension_prepayment": sum_money("lump.prepayment", "lump.extended"),
        "extension_principal": sum_money("lump.principal", "lump.extended"),
        "extension_fee": sum_money("lump.origination_fee", "lump.extended"),
    }
    monthly_totals = cash.reduce(
        lambda df: df.groupBy(
            "loan_id", *aliased_columns(month=ym("effective_on"))
        ).agg(*aliased_columns(**sum_exprs))
    )
    loans = ledger.booked_loans.join(ledger.customers, "customer_id", "left")
    # An equality predicate would make the month a second join key, and Spark would shuffle both sides despite
    # their bucketing. The calendar limits the number of months compared per loan.
    join_condition = F.expr("paying_loan = loan_id AND month >= ym AND month <= ym")
    return (
        build_investor_book(book, ledger.policy)
        .select("loan_id", "ym", "period", "status", "balance")
        .join(
            loans.select("loan_id", "amount", "opening_fee", "plate", "tax_id").hint(
                "shuffle_hash"
            ),
            "loan_id",
        )
        .join(
            monthly_totals.withColumnRenamed("loan_id", "paying_loan").hint("merge"),
            join_condition,
            "left",
        )
        .drop("paying_loan", "month")
        # Most amounts are 0. Written this way, the zeros need no conversion when formatted for the report.
        .withColumns(
            exprs(
                **{
                    name: f"IF({name} != 0, {sum_null_as_zero(name)}, 0)"
                    for name in sum_exprs
                }
            )
        )
    )


def collections_tape(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
    destination: Destination | None = None,
) -> DataFrame:
    """Build the collections tape, publish it (by default as dated Parquet under ``out_dir``) and return it."""
    destination = destination or Destination(
        "parquet", resolve_output_folder(spark, out_dir)
    )
    with wide_rows(spark):
        return select_report_columns(
            destination.write(
                collections_of(Ledger(spark, source, policy)),
                "collections_tape",
                policy,
            )
        )


def mexican_collections_tape(
    spark: SparkSession,
    source: Source,
    policy: Policy = MEXICAN_POLICY,
    out_dir: str | None = None,
    destination: Destination | None = None,
) -> DataFrame:
    """Build and publish the collections tape for loans in the Mexican book, with VAT on fees and interest."""
    return collections_tape(
        spark, mexican_book(spark, source), policy, out_dir, destination
    )


def tape_agreement_terms(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each collections tape row with the terms of its loan or agreement and the month of its logged status.

    Sale rows use the loan's maturity date. Any other missing term is forward-filled from the last non-null value.
    """
    collections = collections_of(Ledger(spark, source, policy))
    return select_report_columns(
        collections,
        "loan_id",
        "int(row_no) AS row_no",
        "kind",
        "ym",
        *TERMS,
        "product_type",
        "status_ym",
    )


def allocated_monthly_actuals(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return cash per loan and month after all allocation rules, with payoffs and extensions split into components."""
    ledger = Ledger(spark, source, policy)
    tape, events = build_tape_and_events(ledger)
    return select_report_columns(
        compute_monthly_actuals(
            allocate_cash(ledger, tape), build_loan_book(ledger, tape, events), ledger
        )
    )


def _actual_amount_sql(name: str) -> str:
    """Return SQL that sums the named amount across a row's ``day`` and ``lump`` structs."""
    struct_names = (
        struct_name
        for struct_name, fields in (("day", _DAY_AMOUNTS), ("lump", _LUMP_AMOUNTS))
        if name in fields
    )
    return as_money(
        sum_null_as_zero(*(f"{struct_name}.{name}" for struct_name in struct_names))
    )


def _get_payoffs_with_early_fee(ledger: Ledger, tape: BucketedTable) -> DataFrame:
    """Return the allocated payoffs with their early repayment fee.

    ``early_fee`` is the fee the contract allows on the scheduled principal; it is not a component of the payoff.
    """
    scheduled_principal = """CASE WHEN kind = 'agreement' THEN balance_before
                                  WHEN row_seq = 1 THEN balance_before - coalesce(opening_fee, 0)
                                  ELSE coalesce(net_balance_before, balance_before) END"""
    early_fee = round_to_cents(f"{scheduled_principal} * early_fee_percent / 100")
    amount_columns = (*COMPONENTS, f"{early_fee} AS early_fee", "payoff AS prepayment")
    payoffs = split_payoffs(
        ledger, tape.rows.filter(IS_INSTALLMENT), tape.reduce(repaid_per_loan)
    )
    return payoffs.selectExpr(
        *_ROW_KEY, "effective_on", *amount_columns, "extended", "warning"
    )
