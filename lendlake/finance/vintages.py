"""Vintage repayment curves by origination month and months on book, with and without car sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.functions.columns import (
    literal,
    aliased_columns,
    is_in,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import sum_null_as_zero, sum_money, total
from lendlake.functions.months import months_since, ym
from lendlake.operators.panel import matrix
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.publish import (
    get_dated_folder,
    publish_pack,
    add_publish_metadata,
)
from lendlake.storage.workspace import materialize, resolve_output_folder
from lendlake.tape.installments import VAT

_IS_SETTLED = is_in("state", (codes.PAID, codes.PAID_SHORT))


def build_vintage_curves(ledger: Ledger) -> DataFrame:
    """Aggregate principal ``collected`` and cash ``received`` by variant, vintage and period, with vintage totals.

    Every period from 0 to the cut-off has a row. Payments dated before the loan's disbursement month
    have negative periods; they count as cash received but not as principal.
    """
    loans_df = ledger.loans_at_cutoff
    cash_flows_df = (
        _build_cash_flows(ledger)
        .join(loans_df.select("loan_id", "vintage_ym"), "loan_id")
        .groupBy(
            "vintage_ym",
            "is_sale",
            *aliased_columns(period=months_since("vintage_ym", ym("effective_on"))),
        )
        .agg(
            *aliased_columns(
                collected=sum_money("collected"), received=sum_money("received")
            )
        )
    )
    last_period = months_since("vintage_ym", str(ledger.policy.book_months.last))
    period_spine_df = (
        loans_df.groupBy("vintage_ym")
        .agg(*aliased_columns(granted=total("amount")))
        .selectExpr(
            "*", "false AS is_sale", f"explode(sequence(0, {last_period})) AS period"
        )
    )
    vintage_window = "PARTITION BY with_sales, vintage_ym"
    return (
        union_by_name(cash_flows_df, period_spine_df)
        .selectExpr(
            "*", "explode(IF(is_sale, array(true), array(false, true))) AS with_sales"
        )
        .repartition("with_sales", "vintage_ym")
        .groupBy("with_sales", "vintage_ym", "period")
        .agg(
            *aliased_columns(
                collected=total("collected", "period >= 0"),
                received=total("received"),
                granted="max(granted)",
            )
        )
        .selectExpr(
            "* EXCEPT (granted)",
            f"max(granted) OVER ({vintage_window}) AS granted",
            f"max(granted) OVER ({vintage_window}) - sum(collected) OVER ({vintage_window}) AS unpaid",
            f"sum(received) OVER ({vintage_window}) AS total_received",
            f"sum(received) OVER ({vintage_window} ORDER BY period) AS cumulative",
        )
    )


def principal_vintage(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the principal collected by origination month and months on book, alongside the amount granted."""
    curves_df = build_vintage_curves(Ledger(spark, source, policy)).filter(
        "period >= 0"
    )
    report_df = materialize(
        curves_df.drop("received", "total_received", "cumulative"), "vintage"
    )
    folder = get_dated_folder(
        resolve_output_folder(spark, out_dir), "principal_vintage", policy
    )
    _publish_matrices(
        report_df, "PRINCIPAL", ["granted", "unpaid"], "collected", policy, folder
    )
    return select_report_columns(report_df)


def payoff_vintage(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the cumulative cash received, net of VAT, by origination month and months on book.

    Cash dated before the loan's disbursement month has a negative period; each such period also gets a column.
    """
    curves_df = build_vintage_curves(Ledger(spark, source, policy)).filter(
        "period >= 0 OR received != 0"
    )
    report_df = materialize(curves_df, "vintage")
    folder = get_dated_folder(
        resolve_output_folder(spark, out_dir), "payoff_vintage", policy
    )
    negative_periods = sorted(
        row.period
        for row in report_df.filter("period < 0").select("period").distinct().collect()
    )
    _publish_matrices(
        report_df,
        "PAYOFF",
        ["granted", "unpaid", "total_received"],
        "cumulative",
        policy,
        folder,
        negative_periods,
    )
    return select_report_columns(
        report_df,
        "with_sales",
        "vintage_ym",
        "period",
        "received",
        "cumulative",
        "total_received",
        "granted",
    )


def _build_cash_flows(ledger: Ledger) -> DataFrame:
    """Return every inflow between the start date and the cut-off, with its principal and cash net of VAT."""
    in_range = f"effective_on BETWEEN {literal(ledger.policy.start)} AND {literal(ledger.policy.cutoff)}"
    original_installments_df = ledger.original_installments.filter(in_range)
    principal = sum_null_as_zero("principal", "origination_fee")
    payments_df = original_installments_df.filter(
        f"{_IS_SETTLED} OR payoff != 0"
    ).selectExpr(
        "loan_id",
        "effective_on",
        f"IF({_IS_SETTLED}, {principal}, 0) AS collected",
        f"IF({_IS_SETTLED}, coalesce(amount_paid, 0) - {VAT}, 0) + coalesce(payoff, 0) AS received",
    )
    # Cap the principal collected from a payoff at the total principal of the instalments it cancelled.
    payoffs_df = (
        original_installments_df.filter(f"state = '{codes.CANCELLED}'")
        .groupBy("loan_id")
        .agg(
            *aliased_columns(
                effective_on="min(effective_on)",
                collected=f"least(max(coalesce(payoff, 0)), sum({principal}))",
            )
        )
    )
    agreement_payments_df = ledger.agreement_installments.filter(
        f"{in_range} AND ({_IS_SETTLED} OR state = '{codes.CANCELLED}')"
    ).selectExpr(
        "loan_id",
        "effective_on",
        f"IF({_IS_SETTLED} AND NOT is_void, principal, 0) AS collected",
        f"{sum_null_as_zero('interest', 'principal')} AS received",
    )
    sales_df = ledger.sales.selectExpr(
        "loan_id",
        "cashed_on AS effective_on",
        "least(coalesce(price, 0), coalesce(debt, 0)) AS collected",
        "net_paid AS received",
        "true AS is_sale",
    ).filter(in_range)
    return union_by_name(
        union_by_name(payments_df, payoffs_df, agreement_payments_df).selectExpr(
            "*", "false AS is_sale"
        ),
        sales_df,
    )


def _publish_matrices(
    report_df: DataFrame,
    title: str,
    total_cols: Sequence[str],
    value_col: str,
    policy: Policy,
    folder: str,
    negative_periods: Sequence[int] = (),
) -> None:
    period_headers = {
        period: str(period)
        for period in (*negative_periods, *range(len(policy.book_months.all)))
    }
    wide_df = matrix(
        report_df,
        ["with_sales", "vintage_ym", *total_cols],
        "period",
        period_headers,
        value_col,
    )
    variant_filters = {
        f"{title} WITH CAR SALES": "with_sales",
        f"{title} WITHOUT CAR SALES": "NOT with_sales",
    }
    matrices = {
        name: add_publish_metadata(wide_df.filter(predicate).drop("with_sales"), policy)
        for name, predicate in variant_filters.items()
    }
    publish_pack(report_df.sparkSession, matrices, folder, ["vintage_ym"])
