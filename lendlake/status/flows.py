"""Monthly status transitions, attributed to the month in which they were recorded in the log.

The log is aggregated once into a small table of flows by month and status pair. Each report is a set of
conditional aggregates over that table. A transition to the same status counts as both an inflow and an outflow.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lendlake import codes
from lendlake.book.month_end import build_month_end_positions
from lendlake.functions.columns import (
    array_of,
    ascii_upper,
    aliased_columns,
    is_in,
    select_report_columns,
    union_by_name,
)
from lendlake.functions.money import safe_divide, rounded_ratio, total
from lendlake.functions.months import MonthRange, month_start, ym
from lendlake.operators.joins import join_per_key
from lendlake.operators.panel import pad_with_null_rows, trailing_year_sum
from lendlake.policy import DEFAULT_POLICY, Policy
from lendlake.sources import Ledger, Source
from lendlake.status.stock import (
    STATUS_SETS,
    aggregate_stock_by_status,
    stock_total_exprs,
)

UNITS = ("cases", "capital")
TROUBLED_STATUSES = ("NPL", "CPR", "IMP", "LLR")

# The lending system cannot move a written-off loan directly to the loss reserve. It records two
# transitions (legs) via NPL, which would otherwise count as a recovery and a new non-performing loan.
FIRST_LEG = "(status_out = 'IMP' AND status_in = 'NPL')"
SECOND_LEG = "(status_out = 'NPL' AND status_in = 'LLR')"

_LEFT_WRITE_OFF = "(status_out = 'IMP' AND NOT status_in <=> 'IMP')"


def get_status_transitions(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate decoded log rows and return them with their recorded month and any ``extra_columns``."""
    return log_df.selectExpr(
        *extra_columns,
        "log_id",
        "loan_id",
        f"{ym('recorded_at')} AS ym",
        "status_out",
        "status_in",
        "capital",
    ).distinct()


def compute_monthly_flows(ledger: Ledger, *statuses: str) -> DataFrame:
    """Aggregate ``cases`` and ``capital`` by month and status pair for transitions into or out of ``statuses``."""
    status_filter = (
        f"({is_in('status_in', statuses)} OR {is_in('status_out', statuses)})"
    )
    return (
        _get_reported_transitions(ledger, status_filter)
        .groupBy("ym", "status_out", "status_in")
        .agg(*aliased_columns(cases="count(*)", capital="sum(capital)"))
    )


def find_reserve_exceptions(ledger: Ledger) -> DataFrame:
    """Return a row flagged ``is_exception`` for each loan-month with both legs of a write-off to reserve transfer.

    First-leg capital counts once per second leg. Multiplying by the second-leg count avoids a self-join.
    """
    return (
        _get_reported_transitions(ledger, f"({FIRST_LEG} OR {SECOND_LEG})")
        .groupBy("loan_id", "ym")
        .agg(
            *aliased_columns(
                firsts=f"count_if{FIRST_LEG}",
                seconds=f"count_if{SECOND_LEG}",
                moved=total("capital", FIRST_LEG),
            )
        )
        .filter("firsts > 0 AND seconds > 0")
        .selectExpr(
            "ym",
            "true AS is_exception",
            "1L AS cases",
            "moved * CAST(seconds AS DECIMAL(13, 0)) AS capital",
        )
    )


def compute_sale_proceeds(ledger: Ledger) -> DataFrame:
    """Return the month and the loan's total sale ``proceeds`` for each transition into car-sold status."""
    proceeds_df = ledger.sales.groupBy("loan_id").agg(
        *aliased_columns(proceeds="sum(price)")
    )
    return join_per_key(
        _get_reported_transitions(ledger, "status_in = 'CS'"), proceeds_df, ["loan_id"]
    ).select("ym", "proceeds")


def npl_sheet(flows: DataFrame, months: MonthRange) -> DataFrame:
    """Build the non-performing flow sheet. New NPL figures exclude loans returning from write-off or the reserve."""
    metric_conditions = {
        "in": "status_in = 'NPL'",
        **{
            f"from_{status.lower()}": _transition_predicate(status, "NPL")
            for status in ("PL", "CPL", "IMP", "LLR")
        },
        "out": "status_out = 'NPL'",
        **{
            f"to_{status.lower()}": _transition_predicate("NPL", status)
            for status in ("CPL", "CPR", "IMP", "LLR")
        },
        "exception": "is_exception",
        "left_imp": _LEFT_WRITE_OFF,
    }
    return _aggregate_flows_by_month(flows, months, metric_conditions).selectExpr(
        "* EXCEPT (left_imp_cases, left_imp_capital)",
        *(
            f"left_imp_{unit} - exception_{unit} AS recovered_imp_{unit}"
            for unit in UNITS
        ),
        *(
            f"in_{unit} - left_imp_{unit} - from_llr_{unit} AS new_npl_{unit}"
            for unit in UNITS
        ),
    )


def build_cpr_sheet(flows: DataFrame, months: MonthRange) -> DataFrame:
    """Build the car recovery flow sheet."""
    metric_conditions = {
        "in": "status_in = 'CPR'",
        "from_cpl": _transition_predicate("CPL", "CPR"),
        "out": "status_out = 'CPR'",
        "to_cpl": _transition_predicate("CPR", "CPL"),
        "to_cps": _transition_predicate("CPR", "CPS"),
    }
    return _aggregate_flows_by_month(flows, months, metric_conditions)


def imp_sheet(flows: DataFrame, months: MonthRange) -> DataFrame:
    """Build the write-off flow sheet. Transfers to the reserve are added back because they are not recoveries."""
    metric_conditions = {
        "in": "status_in = 'IMP'",
        "out": "status_out = 'IMP'",
        "to_cpl": _transition_predicate("IMP", "CPL"),
        "new": _transition_predicate("NPL", "IMP"),
        "recovered": _LEFT_WRITE_OFF,
        "exception": "is_exception",
    }
    return (
        _aggregate_flows_by_month(flows, months, metric_conditions)
        .selectExpr(
            "*",
            *(
                f"new_{unit} - recovered_{unit} + exception_{unit} AS net_{unit}"
                for unit in UNITS
            ),
            *(
                f"{trailing_year_sum(f'{name}_capital')} AS {name}_t12m"
                for name in ("in", "out", "exception")
            ),
        )
        .selectExpr("*", "in_t12m - out_t12m + exception_t12m AS imp_t12m")
    )


def llr_sheet(flows: DataFrame, months: MonthRange) -> DataFrame:
    """Build the loss reserve flow sheet."""
    metric_conditions = {
        "in": "status_in = 'LLR'",
        "out": "status_out = 'LLR'",
        "exception": "is_exception",
    }
    return (
        _aggregate_flows_by_month(flows, months, metric_conditions)
        .selectExpr(
            "*",
            *(
                f"{trailing_year_sum(f'{name}_capital')} AS {name}_t12m"
                for name in ("in", "out")
            ),
        )
        .selectExpr("*", "in_t12m - out_t12m AS llr_t12m")
    )


def build_cs_sheet(combined_df: DataFrame, months: MonthRange) -> DataFrame:
    """Build the car-sold flow sheet from the union of flows, sale proceeds and stock."""
    return (
        pad_with_null_rows(combined_df, ym=months.all)
        .groupBy("ym")
        .agg(
            *aliased_columns(
                in_cases=total("cases", "status_in = 'CS'"),
                out_cases=total("cases", "status_out = 'CS'"),
                in_capital=total("proceeds"),
                in_capital_share=rounded_ratio(
                    total("proceeds"),
                    total("balance", is_in("status", codes.ACTIVE_STATUSES)),
                ),
            )
        )
    )


def compute_flow_shares(combined_df: DataFrame, months: MonthRange) -> DataFrame:
    """Compute each troubled status's stock and flows as shares of the book, from the union of flows and stock.

    The denominator is the active book for flows, and the master book (active plus written-off loans) for stock.
    """
    agg_exprs = {
        "stock_cases": total("loans", "status = reported"),
        "stock_capital": total("balance", "status = reported"),
        **stock_total_exprs("total", codes.ACTIVE_STATUSES),
        **stock_total_exprs("master", STATUS_SETS["MASTER"]),
        **{
            f"{direction}_{unit}": total(unit, f"status_{direction} = reported")
            for direction in ("in", "out")
            for unit in UNITS
        },
    }
    ratios = {
        "in": ("in", "total"),
        "out": ("out", "total"),
        "master": ("stock", "master"),
    }
    return (
        pad_with_null_rows(combined_df, ym=months.all)
        .selectExpr("*", f"explode({array_of(TROUBLED_STATUSES)}) AS reported")
        .groupBy("reported", "ym")
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr(
            "reported AS status",
            "ym",
            *(f"{name}_{unit}" for name in ("stock", "total") for unit in UNITS),
            *(
                f"{rounded_ratio(f'{numerator}_{unit}', f'{denominator}_{unit}')} AS {name}_{unit}_share"
                for name, (numerator, denominator) in ratios.items()
                for unit in UNITS
            ),
        )
    )


def npl_flow_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report monthly non-performing inflows and outflows by origin and destination status."""
    return _build_sheet_with_exceptions(
        npl_sheet, Ledger(spark, source, policy), "NPL", "IMP"
    )


def cpr_flow_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report monthly car recovery inflows and outflows, breaking out transitions from and to agreements, and to sale."""
    return select_report_columns(
        build_cpr_sheet(
            compute_monthly_flows(Ledger(spark, source, policy), "CPR"),
            policy.status_months,
        )
    )


def imp_flow_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report monthly new, recovered and net write-offs, with trailing twelve-month totals."""
    return _build_sheet_with_exceptions(imp_sheet, Ledger(spark, source, policy), "IMP")


def llr_flow_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report monthly loss reserve inflows and outflows, with trailing twelve-month totals."""
    return _build_sheet_with_exceptions(llr_sheet, Ledger(spark, source, policy), "LLR")


def cs_flow_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report monthly car-sold inflows and outflows, with inflows valued at sale price and as a share of the active book."""
    ledger = Ledger(spark, source, policy)
    months = policy.status_months
    combined_df = union_by_name(
        compute_monthly_flows(ledger, "CS"),
        compute_sale_proceeds(ledger),
        aggregate_stock_by_status(build_month_end_positions(ledger, months)),
    )
    return select_report_columns(build_cs_sheet(combined_df, months))


def status_flow_shares(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the monthly stock, inflow and outflow of NPL, CPR, IMP and LLR as shares of the book."""
    ledger = Ledger(spark, source, policy)
    months = policy.status_months
    combined_df = union_by_name(
        compute_monthly_flows(ledger, *TROUBLED_STATUSES),
        aggregate_stock_by_status(build_month_end_positions(ledger, months)),
    )
    return select_report_columns(compute_flow_shares(combined_df, months))


def imp_exit_report(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the cases and capital leaving written-off status each month, regardless of destination status."""
    flows = compute_monthly_flows(Ledger(spark, source, policy), "IMP")
    exits_df = _aggregate_flows_by_month(
        flows, policy.status_months, {"out": "status_out = 'IMP'"}
    )
    month_name = ascii_upper(f"date_format({month_start('ym')}, 'MMMM')")
    return select_report_columns(
        exits_df, "ym", f"{month_name} AS month_name", "out_cases", "out_capital"
    )


def status_transition_matrix(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report monthly transitions by status pair, with each pair's share of the transitions out of its origin status."""
    status_exprs = {
        name: f"coalesce({name}, 'unknown')" for name in ("status_out", "status_in")
    }
    matrix_df = (
        get_status_transitions(Ledger(spark, source, policy).status_log)
        .groupBy("ym", *aliased_columns(**status_exprs))
        .agg(
            *aliased_columns(
                cases="count(*)",
                loans="count(DISTINCT loan_id)",
                capital=total("capital"),
            )
        )
    )
    return select_report_columns(
        matrix_df,
        "*",
        f"{safe_divide('cases', 'sum(cases) OVER (PARTITION BY ym, status_out)')} AS share",
    )


def _transition_predicate(from_status: str, to_status: str) -> str:
    return f"status_out = '{from_status}' AND status_in = '{to_status}'"


def _get_reported_transitions(ledger: Ledger, condition: str) -> DataFrame:
    return get_status_transitions(
        ledger.status_log.filter(
            f"{ledger.policy.status_months.holds('recorded_at')} AND {condition}"
        )
    )


def _aggregate_flows_by_month(
    flows: DataFrame, months: MonthRange, metric_conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per month with the total cases and capital of the flows matching each metric's condition."""
    agg_exprs = {
        f"{name}_{unit}": total(unit, condition)
        for name, condition in metric_conditions.items()
        for unit in UNITS
    }
    return (
        pad_with_null_rows(flows, ym=months.all)
        .groupBy("ym")
        .agg(*aliased_columns(**agg_exprs))
    )


def _build_sheet_with_exceptions(
    build_sheet: Callable[[DataFrame, MonthRange], DataFrame],
    ledger: Ledger,
    *statuses: str,
) -> DataFrame:
    flows = union_by_name(
        compute_monthly_flows(ledger, *statuses), find_reserve_exceptions(ledger)
    )
    return select_report_columns(build_sheet(flows, ledger.policy.status_months))
