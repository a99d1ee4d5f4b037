"""Borrower analytics: concentration, connected customers and loan extension chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.book.month_end import build_month_end_positions
from lendlake.functions.columns import (
    ascii_upper,
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import as_money, safe_divide, sum_money, total
from lendlake.functions.months import month_to_index, index_to_month, ym
from lendlake.operators.graph import connected_components, find_roots
from lendlake.operators.joins import join_per_key
from lendlake.operators.ordered import previous_non_null, scan
from lendlake.operators.panel import pad_with_null_rows
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count under 1%.
SKETCH_PRECISION = 14


def borrower_concentration(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY, top: int = 20
) -> DataFrame:
    """Return the top borrowers at each quarter end and their share of total exposure to known borrowers."""
    # Also count each balance under a null customer_id to produce the quarter's total row, with rank 0.
    exposures = (
        build_month_end_positions(
            Ledger(spark, source, policy),
            policy.history_months,
            attributes=["customer_id"],
        )
        .filter("ym % 100 IN (3, 6, 9, 12) AND balance > 0 AND customer_id IS NOT NULL")
        .selectExpr("ym", "balance", "explode(array(customer_id, NULL)) AS customer_id")
        .groupBy("ym", "customer_id")
        .agg(*aliased_columns(loans="count(*)", exposure=sum_money("balance")))
    )
    # Spark applies the rank limit before the shuffle, so no single task receives all of a quarter's customers.
    rank_window = "OVER (PARTITION BY ym ORDER BY exposure DESC, customer_id)"
    top_borrowers = (
        exposures.selectExpr("*", f"row_number() {rank_window} AS place")
        .filter(f"place <= {top + 1}")
        .select(
            "*",
            *aliased_columns(
                rank="place - 1",
                book=f"first(exposure) {rank_window}",
                so_far=f"sum(exposure) {rank_window}",
            ),
        )
    )
    return select_report_columns(
        top_borrowers.filter("customer_id IS NOT NULL"),
        "ym",
        "rank",
        "customer_id",
        "loans",
        "exposure",
        f"{safe_divide('exposure', 'book')} AS share",
        f"{safe_divide('so_far - book', 'book')} AS cumulative_share",
    )


def connected_borrowers(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group customers linked directly or transitively by a tax id or pledged car, with loan totals per group.

    Customers who share an identifier are linked to the lowest customer id rather than pairwise, so a
    widely shared identifier adds only one edge per customer.
    """
    ledger = Ledger(spark, source, policy)
    customers = ledger.customers.select("customer_id")

    def extract_identifiers(df: DataFrame, column: str) -> DataFrame:
        normalized = ascii_upper(f"trim({column})")
        return df.selectExpr(
            "customer_id", f"'{column}' AS kind", f"{normalized} AS value"
        ).filter("value != ''")

    identifiers = union_by_name(
        extract_identifiers(ledger.customers, "tax_id"),
        extract_identifiers(ledger.loans.join(customers, "customer_id"), "plate"),
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(*aliased_columns(lowest="min(customer_id)", highest="max(customer_id)"))
        .filter("lowest < highest")
    )
    edges = join_per_key(identifiers, shared_identifiers, ["kind", "value"]).selectExpr(
        "customer_id AS a", "lowest AS b"
    )
    customer_totals = ledger.loans.groupBy("customer_id").agg(
        *aliased_columns(loans="count(*)", amount="sum(amount)")
    )
    components = connected_components(edges).toDF("customer_id", "component")
    members = customers.join(components, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(component, customer_id) AS group_id"
    )
    group_totals = (
        members.join(customer_totals, "customer_id", "left")
        .groupBy("group_id")
        .agg(
            *aliased_columns(
                group_customers="count(*)",
                group_loans=total("loans"),
                group_amount=total("amount"),
            )
        )
    )
    return select_report_columns(
        join_per_key(members, group_totals, ["group_id"]),
        "customer_id",
        *group_totals.columns,
    )


def extension_chains(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Trace each loan through the loans it refinanced to the root of its extension chain.

    A loan's parent is the customer's most recent prior loan that was extended and paid off on
    this loan's disbursement date. Scanning disbursements and payoffs in loan id order per
    customer and day finds the parent without a many-to-many join.
    """
    ledger = Ledger(spark, source, policy)
    payoffs = (
        ledger.original_installments.filter("payoff > 0 AND effective_on IS NOT NULL")
        .selectExpr("loan_id", "effective_on AS day")
        .distinct()
        .join(ledger.extended_loans, "loan_id")
        .join(
            ledger.loans.filter("customer_id IS NOT NULL").select(
                "loan_id", "customer_id"
            ),
            "loan_id",
        )
    )
    disbursements = ledger.loans.selectExpr(
        "loan_id", "customer_id", "paid_out_on AS day", "amount", "false AS extended"
    )
    nodes = (
        scan(
            union_by_name(disbursements, payoffs),
            ["customer_id", "day"],
            ["loan_id", "extended"],
            {"parent": previous_non_null("IF(extended, loan_id, NULL)")},
        )
        .filter("NOT extended")
        .selectExpr(
            "loan_id AS node",
            "parent",
            "int(parent IS NOT NULL) AS depth",
            f"{as_money('coalesce(amount, 0)')} AS chain_amount",
        )
    )
    chains = find_roots(nodes, totals=["depth", "chain_amount"])
    return select_report_columns(
        chains,
        "node AS loan_id",
        "parent AS parent_id",
        "root AS root_id",
        "depth",
        "chain_amount",
    )


def approx_paying_customers(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct paying customers per month and over the trailing twelve months, with about 1% error.

    One HyperLogLog sketch is built per month; the trailing count uses the union of twelve sketches.
    """
    ledger = Ledger(spark, source, policy)
    months = policy.history_months
    payments = ledger.installments.filter(
        f"amount_paid > 0 AND {months.holds('effective_on')}"
    )
    sketches = (
        ledger.booked(payments, "customer_id")
        .filter("customer_id IS NOT NULL")
        .groupBy(*aliased_columns(paid_in=month_to_index(ym("effective_on"))))
        .agg(
            *aliased_columns(
                payments="count(*)",
                payers=f"hll_sketch_agg(customer_id, {SKETCH_PRECISION})",
            )
        )
        .selectExpr("*", "explode(sequence(0, 11)) AS months_ago")
        .selectExpr("*", f"{index_to_month('paid_in + months_ago')} AS ym")
        .filter(f"ym <= {months.last}")
    )
    return (
        pad_with_null_rows(sketches, ym=months.all)
        .groupBy("ym")
        .agg(
            *aliased_columns(
                payments=total("payments", "months_ago = 0"),
                customers=total("hll_sketch_estimate(payers)", "months_ago = 0"),
                customers_t12m="hll_sketch_estimate(hll_union_agg(payers))",
            )
        )
    )
