"""Loan returns: prepayment speed and realised yield on actual cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.columns import (
    aliased_columns,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import sum_money, total
from lendlake.functions.months import month_to_index, index_to_month, ym
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.tape.installments import CASH

_NEWTON_STEPS = 60
_CONVERGENCE_TOLERANCE = 1e-13
_MAX_RESIDUAL = 1e-9


def prepayment_speed(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the monthly and annualised prepayment rates per product, as a share of active loans.

    Extensions are counted separately because the debt stays on the book under a new loan.
    """
    ledger = Ledger(spark, source, policy)
    end_dates = ledger.original_installments.groupBy("loan_id").agg(
        *aliased_columns(
            paid_off_on="min(effective_on) FILTER (WHERE payoff > 0)",
            last_due="max(due_on)",
        )
    )
    cohorts = (
        ledger.booked(end_dates, "product", "vintage_ym")
        .join(ledger.extended_loans, "loan_id", "left")
        .groupBy(
            "product",
            *aliased_columns(
                starts=month_to_index("vintage_ym"),
                ends=month_to_index(ym("coalesce(paid_off_on, last_due)")),
                ending="IF(paid_off_on IS NULL, 'maturity', IF(extended, 'extension', 'payoff'))",
            ),
        )
        .agg(*aliased_columns(loans="count(*)"))
    )
    last_month_index = f"least(ends, {month_to_index(str(policy.last_closed_month))})"
    return (
        cohorts.filter(f"starts <= {last_month_index}")
        .selectExpr("*", f"explode(sequence(starts, {last_month_index})) AS n")
        .groupBy("product", *aliased_columns(ym=index_to_month("n")))
        .agg(
            *aliased_columns(
                exposed="sum(loans)",
                payoffs=total("loans", "n = ends AND ending = 'payoff'"),
                extensions=total("loans", "n = ends AND ending = 'extension'"),
            )
        )
        .selectExpr(
            "*",
            "payoffs / exposed AS monthly_rate",
            "1 - pow(1 - monthly_rate, 12) AS annual_rate",
        )
    )


def growth_factor_sql(flows: str) -> str:
    """Build SQL for the per-period growth factor at which the present value of ``flows`` equals 1.

    ``flows`` is an array of structs with a period ``t`` (1 or more) and a positive ``value``. The log
    present value is convex and decreasing in the log factor. Newton's method starts at the greater
    of two lower bounds: the highest solution for any single cash flow, and the solution if all cash
    flows were paid at their weighted mean time. From there it converges from below without
    overshooting or overflowing. The query fails if it has not converged after the last iteration.
    """
    discounted_value = "f.value * exp(-f.t * at.x)"
    newton_step = f"""aggregate({flows}, named_struct('worth', 0D, 'slope', 0D),
        (s, f) -> named_struct('worth', s.worth + {discounted_value}, 'slope', s.slope + f.t * {discounted_value}),
        s -> named_struct('x', at.x + ln(s.worth) * s.worth / s.slope, 'done', abs(s.worth - 1) < {_CONVERGENCE_TOLERANCE}))"""
    bound_numerator = f"aggregate({flows}, 0D, (s, f) -> s + f.value, s -> s * ln(s))"
    mean_time_bound = (
        f"{bound_numerator} / aggregate({flows}, 0D, (s, f) -> s + f.t * f.value)"
    )
    single_flow_bound = f"array_max(transform({flows}, f -> ln(f.value) / f.t))"
    initial_state = f"named_struct('x', greatest({single_flow_bound}, {mean_time_bound}), 'done', false)"
    residual = f"abs(aggregate({flows}, -1D, (s, f) -> s + {discounted_value}))"
    validated_factor = f"IF({residual} < {_MAX_RESIDUAL}, exp(at.x), raise_error('a yield did not converge'))"
    return f"aggregate(sequence(1, {_NEWTON_STEPS}), {initial_state}, (at, i) -> IF(at.done, at, {newton_step}), at -> {validated_factor})"


def loan_realised_yield(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each booked loan's internal rate of return (IRR) to date, as one plus the monthly yield.

    Cash flows are netted per month on book; those in or before the disbursement month count as month 1.
    Negative monthly totals are treated as 0, which makes the IRR unique.
    """
    ledger = Ledger(spark, source, policy)
    monthly_cash = (
        union_by_name(
            ledger.installments.selectExpr(
                "loan_id", "effective_on", f"{CASH} AS cash"
            ),
            ledger.sales.selectExpr(
                "loan_id", "cashed_on AS effective_on", "net_paid AS cash"
            ),
        )
        .filter("effective_on IS NOT NULL AND cash != 0")
        .groupBy("loan_id", *aliased_columns(n=month_to_index(ym("effective_on"))))
        .agg(*aliased_columns(cash=sum_money("cash")))
    )
    loans = ledger.booked_loans.selectExpr(
        "loan_id",
        f"{month_to_index('vintage_ym')} AS starts",
        "coalesce(amount, 0) - coalesce(opening_fee, 0) AS outlay",
    )
    cash_flows = (
        loans.join(monthly_cash, "loan_id", "left")
        .groupBy("loan_id", "outlay", *aliased_columns(t="greatest(n - starts, 1)"))
        .agg(*aliased_columns(cash="sum(cash)"))
        .groupBy("loan_id", "outlay")
        .agg(
            *aliased_columns(
                received=total("cash", "cash > 0"),
                flows="""sort_array(collect_list((t, try_divide(double(cash), double(outlay)) AS value))
                         FILTER (WHERE cash > 0))""",
            )
        )
    )
    growth_factor = (
        f"IF(outlay > 0 AND received > 0, {growth_factor_sql('flows')}, NULL)"
    )
    return select_report_columns(
        cash_flows,
        "loan_id",
        "outlay",
        "received",
        f"{growth_factor} AS monthly_factor",
    )
