"""Allocation of repossessed car sale proceeds to loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source


def sales_net_of_vat(ledger: Ledger) -> DataFrame:
    """Return settled sales with a ``principal`` column containing the lender's proceeds net of VAT."""
    vat_df = (
        ledger.sale_costs.filter(f"cost_type = {codes.SALE_VAT_COST}")
        .groupBy("sale_id")
        .agg(*aliased_columns(vat="sum(cost)"))
    )
    settled_sales_df = ledger.sales.filter("cashed_on IS NOT NULL")
    return settled_sales_df.join(vat_df, "sale_id", "left").selectExpr(
        "* EXCEPT (vat)", "net_paid - coalesce(vat, 0) AS principal"
    )


def allocate_sales(ledger: Ledger, installments_df: DataFrame) -> DataFrame:
    """Allocate settled sales to booked loans, using the balance in ``installments_df`` as of the settlement date.

    Payments and sales are each aggregated to one row per loan and day, then unioned and windowed by
    date. This avoids joining each sale to every instalment of its loan.
    """
    daily_balances_df = (
        installments_df.filter("effective_on IS NOT NULL AND balance IS NOT NULL")
        .groupBy("loan_id", *aliased_columns(cashed_on="effective_on"))
        .agg(*aliased_columns(lowest="min(balance)"))
        .join(ledger.sales.select("loan_id").distinct(), "loan_id", "left_semi")
    )
    daily_sales_df = (
        ledger.sales.filter("cashed_on IS NOT NULL")
        .groupBy("loan_id", "cashed_on")
        .agg(
            *aliased_columns(
                paying_sale="min(sale_id) FILTER (WHERE net_paid > 0)", has_sale="true"
            )
        )
    )
    running_window = "OVER (PARTITION BY loan_id ORDER BY cashed_on)"
    balances_at_sale_df = (
        union_by_name(daily_balances_df, daily_sales_df)
        .selectExpr(
            "loan_id",
            "cashed_on",
            "has_sale",
            f"min(lowest) {running_window} AS paid_down_to",
            f"first(paying_sale, true) {running_window} AS first_paying_sale",
        )
        .filter("has_sale")
    )
    return (
        sales_net_of_vat(ledger)
        .join(ledger.booked(balances_at_sale_df, "amount"), ["loan_id", "cashed_on"])
        .selectExpr(
            "sale_id",
            "loan_id",
            "cashed_on",
            "price",
            "net_paid",
            "principal",
            "coalesce(paid_down_to, amount, 0) AS balance_before",
            "greatest(balance_before - net_paid, 0) AS balance_after",
            "IF(sale_id = first_paying_sale, greatest(net_paid - balance_before, 0), 0) AS sale_fee",
        )
    )


def collateral_sale_allocation(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each car sale with the loan balance before and after it. A surplus on the first sale is booked as a fee."""
    ledger = Ledger(spark, source, policy)
    allocated_df = allocate_sales(ledger, ledger.installments)
    return select_report_columns(
        allocated_df.drop("price").withColumnRenamed("cashed_on", "sale_date")
    )
