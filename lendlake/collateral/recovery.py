"""Recovery reports for repossessed car sales: proceeds, selling expenses and loan counts by province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    first_non_null,
    aliased_columns,
    is_in,
    select_report_columns,
)
from lendlake.functions.money import total
from lendlake.functions.months import MonthRange, ym
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.publish import publish_pack
from lendlake.storage.workspace import resolve_output_folder

IS_EXPENSE = f"cost_name IS NOT NULL AND NOT {is_in('cost_type', (codes.INTERNAL_HANDLING_COST, codes.SALE_VAT_COST))}"


def aggregate_monthly_sales(ledger: Ledger, sales_df: DataFrame) -> DataFrame:
    """Aggregate sales that have a matching customer and a selling expense to one row per loan and month.

    Costs are pre-aggregated per sale so the join does not fan out and duplicate sale prices.
    """
    expenses_df = (
        ledger.sale_costs.filter(IS_EXPENSE)
        .groupBy("sale_id")
        .agg(
            *aliased_columns(
                expenses=total("cost"),
                cost_types="collect_set(string(cost_type))",
                category="min(category)",
            )
        )
    )
    # Explode to one row per sale and cost type so the collected set stays small however many sales a loan has.
    exploded_df = (
        _join_customer_province(ledger, sales_df)
        .join(expenses_df, "sale_id")
        .selectExpr(
            "* EXCEPT (cost_types)", "posexplode(cost_types) AS (type_no, cost_type)"
        )
    )
    return exploded_df.groupBy("loan_id", *aliased_columns(ym=ym("sold_on"))).agg(
        *aliased_columns(
            customer_id=first_non_null("customer_id", "sale_id"),
            car_sales=first_non_null("price", "sale_id"),
            pending_capital=first_non_null("debt", "sale_id"),
            capital_returned=first_non_null("returned", "sale_id"),
            expenses=total("expenses", "type_no = 0"),
            cost_types="array_join(sort_array(collect_set(cost_type)), ',')",
            category="min(category)",
        )
    )


def sale_cost_collapse(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per loan and sale month with the sale price, selling expenses and their cost types."""
    ledger = Ledger(spark, source, policy)
    return select_report_columns(
        aggregate_monthly_sales(ledger, ledger.sales.filter("sold_on IS NOT NULL"))
    )


def recovery_rate_report(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly margin on car sales: proceeds minus returned capital, outstanding debt and expenses."""
    ledger = Ledger(spark, source, policy)
    amount_cols = ("car_sales", "capital_returned", "pending_capital", "expenses")
    report_df = (
        aggregate_monthly_sales(
            ledger, ledger.sales.filter(policy.status_months.holds("sold_on"))
        )
        .groupBy("ym")
        .agg(*aliased_columns(**{name: total(name) for name in amount_cols}))
        .selectExpr(
            "*",
            "car_sales AS net_sale_amount",
            f"{' - '.join(amount_cols)} AS sale_margin",
        )
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/recovery_pack"
    (published_df,) = publish_pack(
        spark, {"RECOVERY RATE": report_df}, folder, order_by=["ym"]
    ).values()
    return select_report_columns(published_df.drop("title"))


def sold_cars_by_province(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    since: int = 202301,
) -> DataFrame:
    """Count loans with a car sale from month ``since`` onward, grouped by the customer's raw province value."""
    ledger = Ledger(spark, source, policy)
    sales_df = ledger.sales.filter(
        MonthRange.of(since, policy.last_closed_month).holds("sold_on")
    )
    sales_with_costs_df = (
        ledger.sale_costs.filter("cost_name IS NOT NULL").select("sale_id").distinct()
    )
    province_counts_df = (
        _join_customer_province(ledger, sales_df)
        .filter("province IS NOT NULL")
        .join(sales_with_costs_df, "sale_id")
        .groupBy("province")
        .agg(*aliased_columns(loans="count(DISTINCT loan_id)"))
    )
    total_loans = province_counts_df.selectExpr("sum(loans)").scalar()
    return province_counts_df.withColumn(
        "percent", 100 * province_counts_df["loans"] / total_loans
    )


def _join_customer_province(ledger: Ledger, sales_df: DataFrame) -> DataFrame:
    return sales_df.join(
        ledger.customers.select("customer_id", "province"), "customer_id"
    )
