"""Actual cash collections, by day for accounting and by loan and month for investors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.book.month_end import (
    aggregate_monthly_payments,
    build_month_end_positions,
)
from lendlake.collateral.allocation import sales_net_of_vat
from lendlake.functions.columns import (
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import as_money, net_of_vat, sum_money, included_vat
from lendlake.functions.months import ym
from lendlake.operators.panel import MonthlyChanges, estimate_panel_tasks
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.storage.publish import get_dated_folder, export_csv
from lendlake.storage.workspace import materialize, resolve_output_folder
from lendlake.tape.installments import IS_PAYMENT, VAT, is_paid_late, signed_component
from lendlake.tape.payments import find_shortfall_days
from lendlake.tape.payoffs import split_payoffs
from lendlake.tape.segments import mark_live, materialize_schedules


def build_cash_entries(ledger: Ledger, installments: DataFrame) -> DataFrame:
    """Return each payment, payoff and car sale with its ``pay_date``, split into the daily reports' accounts.

    Overpayments are classified as interest. ``full_interest`` counts small on-time overpayments
    a second time, because accounting also books them as other fees.
    """
    policy = ledger.policy
    overpayment = "IF(amount_due > 0, greatest(amount_paid - amount_due, 0), 0)"
    interest = f"coalesce({signed_component('interest')}, 0) + {overpayment}"
    other_fees = f"IF({overpayment} <= {policy.small_excess} AND NOT {is_paid_late(policy)}, {overpayment}, 0)"
    components = {
        "amortized": signed_component("principal"),
        "origination": signed_component("origination_fee"),
        "services": signed_component("service_fee"),
        "interest": interest,
        "full_interest": f"{interest} + {other_fees}",
        "vat": signed_component(VAT),
        "paid": "amount_paid",
    }
    payments_df = installments.filter(
        f"effective_on IS NOT NULL AND ({IS_PAYMENT} OR payoff > 0)"
    ).selectExpr(
        "loan_id",
        "effective_on AS pay_date",
        *(
            f"IF({IS_PAYMENT}, {amount}, 0) AS {name}"
            for name, amount in components.items()
        ),
        "greatest(payoff, 0) AS cancellations",
    )
    sales_df = sales_net_of_vat(ledger).selectExpr(
        "loan_id", "cashed_on AS pay_date", "principal AS car_sale_revenue"
    )
    return union_by_name(payments_df, sales_df)


def daily_collections(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily collections on booked loans by component, for reconciliation with accounting."""
    ledger = Ledger(spark, source, policy)
    return select_report_columns(
        _aggregate_daily(
            ledger.booked(build_cash_entries(ledger, ledger.installments))
        ).drop("paid")
    )


def daily_allocated_collections(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily cash totals for the collections tape, with payoffs and extensions allocated to components.

    ``cancellations`` still reports the payoff total. Shortfalls are deducted from the service fee
    and its VAT. Amounts not mapped to an account, such as insurance, are reported as ``unallocated``.
    The totals do not depend on the tape's row order, so the per-loan sort is skipped.
    """
    ledger = Ledger(spark, source, policy)
    live_df = mark_live(ledger.installments, materialize_schedules(ledger)).filter(
        "is_live"
    )
    payoffs_df = split_payoffs(ledger, live_df).selectExpr(
        "loan_id",
        "effective_on AS pay_date",
        "principal AS amortized",
        "origination_fee AS origination",
        "service_fee AS services",
        "interest",
        "interest AS full_interest",
        f"{VAT} AS vat",
    )
    shortfalls_df = find_shortfall_days(live_df, policy).selectExpr(
        "loan_id",
        "effective_on AS pay_date",
        f"-{net_of_vat('shortfall', policy.vat_rate)} AS services",
        f"-{included_vat('shortfall', policy.vat_rate)} AS vat",
    )
    entries_df = union_by_name(
        build_cash_entries(ledger, live_df),
        payoffs_df.filter("pay_date IS NOT NULL"),
        shortfalls_df,
    )
    return select_report_columns(
        _aggregate_daily(
            entries_df.join(ledger.tape_loans.select("loan_id"), "loan_id")
        ),
        "* EXCEPT (paid)",
        "paid + cancellations + car_sale_revenue AS cash",
        "paid + cancellations - amortized - origination - services - interest - vat AS unallocated",
    )


def full_installment_actuals(
    spark: SparkSession,
    source: Source,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each loan's monthly payments by component, with its status, balance, licence plate and tax ID."""
    ledger = Ledger(spark, source, policy)
    months = policy.book_months
    components = {
        "installment": "amount_paid",
        "principal": signed_component("principal"),
        "origination_fee": signed_component("origination_fee"),
        "interest": signed_component("interest"),
        "service_fee": signed_component("service_fee"),
        "vat": signed_component(VAT),
    }
    in_range = months.holds("effective_on")
    amount_aggs = {
        name: sum_money(amount, f"{in_range} AND {IS_PAYMENT}")
        for name, amount in components.items()
    }
    amount_aggs["payoff"] = sum_money("payoff", in_range)
    struct_fields = ", ".join(
        f"{amount} AS {name}" for name, amount in amount_aggs.items()
    )
    payments_df = aggregate_monthly_payments(
        ledger.installments, months, paid=f"({struct_fields})"
    )
    settled_sales_df = ledger.sales.filter(months.holds("cashed_on"))
    monthly_sales_df = settled_sales_df.groupBy(
        "loan_id", *aliased_columns(ym=ym("cashed_on"))
    ).agg(*aliased_columns(car_sale=as_money("sum(price)")))
    loan_attributes_df = (
        ledger.booked_loans.join(ledger.customers, "customer_id", "left")
        .join(ledger.extended_loans, "loan_id", "left")
        .select("loan_id", "extended", "plate", "tax_id")
    )
    num_partitions = estimate_panel_tasks(ledger.booked_loans, months)
    # Each partition's loans fit in a hash table, so use a shuffle hash join to avoid sorting the loan-month rows.
    actuals_df = (
        build_month_end_positions(
            ledger,
            months,
            MonthlyChanges(monthly_sales_df, own=["car_sale"]),
            payments=MonthlyChanges(payments_df, own=["paid"]),
            tasks=num_partitions,
        )
        .join(
            loan_attributes_df.repartition(num_partitions, "loan_id").hint(
                "shuffle_hash"
            ),
            "loan_id",
        )
        .selectExpr(
            "loan_id",
            "ym",
            "status",
            "balance",
            *(f"coalesce(paid.{name}, 0) AS {name}" for name in components),
            "coalesce(IF(extended, paid.payoff, 0), 0) AS extension_prepayment",
            "coalesce(car_sale, 0) AS car_sale",
            "plate",
            "tax_id",
        )
    )
    report_df = materialize(actuals_df, "actuals")
    export_csv(
        report_df,
        get_dated_folder(
            resolve_output_folder(spark, out_dir), "full_installment_actuals", policy
        ),
    )
    return select_report_columns(report_df)


def _aggregate_daily(entries: DataFrame) -> DataFrame:
    amount_aggs = {
        name: sum_money(name) for name in entries.drop("loan_id", "pay_date").columns
    }
    return entries.groupBy("pay_date").agg(
        *aliased_columns(ym=ym("pay_date"), **amount_aggs)
    )
