"""Monthly panels and report grids with one row per month, including months with no activity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lendlake.functions.columns import array_of, aliased_columns, union_by_name
from lendlake.functions.months import (
    MonthRange,
    month_to_index,
    months_since,
    index_to_month,
)

# Per-loan window ordered by month. Safe on panels and monthly aggregates, where the month count bounds partition size.
LOAN_MONTH_WINDOW = "PARTITION BY loan_id ORDER BY ym"

# Target number of loan-months per task, for jobs that size their tasks with ``estimate_panel_tasks``.
TASK_MONTHS_SETTING = "spark.lendlake.monthsPerTask"
_MONTHS_PER_TASK = 500_000


@dataclass(frozen=True)
class MonthlyChanges:
    """A set of monthly loan changes and the rules for carrying them forward to later months.

    ``rows`` has at most a few rows per ``loan_id`` and ``ym``, which is never null. ``running``
    maps panel columns to cumulative aggregates over each loan's rows. ``own`` lists columns
    that are not forward-filled: they are set in the month of the change and null otherwise.
    """

    rows: DataFrame
    running: Mapping[str, str] = field(default_factory=dict)
    own: Sequence[str] = ()


def merge_changes(*changes: MonthlyChanges) -> MonthlyChanges:
    """Merge several change sets by unioning their rows and combining their column definitions."""
    running = {
        name: aggregate
        for change in changes
        for name, aggregate in change.running.items()
    }
    return MonthlyChanges(
        union_by_name(*(change.rows for change in changes)),
        running,
        [name for change in changes for name in change.own],
    )


def held(*columns: str) -> dict[str, str]:
    """Return running aggregates that forward-fill each column with its last non-null value."""
    return {name: f"last({name}, true)" for name in columns}


def running_max_exprs(*columns: str) -> dict[str, str]:
    """Return aggregate expressions for the running maximum of each column."""
    return {name: f"max({name})" for name in columns}


def estimate_panel_tasks(loans_df: DataFrame, months: MonthRange) -> int:
    """Estimate the task count needed to bound the loan-months per task. Eagerly runs one narrow Spark job."""
    spark = loans_df.sparkSession
    months_on_book = months_since(
        f"greatest(vintage_ym, {months.first})", str(months.last)
    )
    row_count = loans_df.selectExpr(
        f"coalesce(sum(greatest({months_on_book} + 1, 0)), 0)"
    ).first()[0]
    rows_per_task = int(spark.conf.get(TASK_MONTHS_SETTING, None) or _MONTHS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def build_monthly_panel(
    months: MonthRange,
    *changes: MonthlyChanges,
    opened: str = "true",
    tasks: int | None = None,
    month_before: Mapping[str, str] | None = None,
) -> DataFrame:
    """Expand sparse changes into one row per ``loan_id`` and ``ym``, through the end of ``months``.

    A loan's rows start at the first change after which ``opened`` is true. The change sets are unioned
    and shuffled once rather than joined individually. Only the changes are shuffled and sorted; the
    months between them are generated afterwards. If ``tasks`` is not set, Spark sizes partitions from
    the compressed changes, which is a poor estimate of the memory needed once they are expanded.

    ``month_before`` maps lag columns to expressions over the running columns. Each holds the previous
    month's value (null in a loan's first month) and avoids the sort that a window over the panel would need.
    """
    merged = merge_changes(*changes)
    changes_df = merged.rows
    running_aggs = merged.running
    current_month_cols = merged.own
    if tasks:
        changes_df = changes_df.repartition(tasks, "loan_id")
    first_index = month_to_index(str(months.first))
    last_index = month_to_index(str(months.last))
    current_month_window = (
        f"OVER ({LOAN_MONTH_WINDOW} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    states_df = changes_df.selectExpr(
        "loan_id",
        "ym",
        f"{month_to_index('ym')} AS _changed",
        f"greatest({month_to_index('ym')}, {first_index}) AS _from",
        f"least(lead({month_to_index('ym')} - 1) OVER ({LOAN_MONTH_WINDOW}), {last_index}) AS _to",
        *(
            f"{aggregate} OVER ({LOAN_MONTH_WINDOW}) AS {name}"
            for name, aggregate in running_aggs.items()
        ),
        *(
            f"max({name}) {current_month_window} AS {name}"
            for name in current_month_cols
        ),
    )
    lag_exprs = (month_before or {}).items()
    return (
        states_df.filter(f"_from <= _to AND {opened}")
        .selectExpr(
            "*",
            *(
                f"lag({expr}) OVER ({LOAN_MONTH_WINDOW}) AS {name}"
                for name, expr in lag_exprs
            ),
        )
        .selectExpr("*", "explode(sequence(_from, _to)) AS _month")
        .selectExpr(
            "loan_id",
            f"{index_to_month('_month')} AS ym",
            *running_aggs,
            *(
                f"IF(_month = _changed, {name}, NULL) AS {name}"
                for name in current_month_cols
            ),
            *(
                f"IF(_month = _from, {name}, {expr}) AS {name}"
                for name, expr in lag_exprs
            ),
        )
    )


def pad_with_null_rows(rows: DataFrame, **dimensions: Iterable[str | int]) -> DataFrame:
    """Add an otherwise null row for every combination of ``dimensions``, so grouping by them leaves no gaps."""
    grid_df = rows.sparkSession.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid_df = grid_df.selectExpr("*", f"explode({array_of(values)}) AS {name}")
    return union_by_name(rows, grid_df.drop("id"))


def trailing_year_sum(amount: str) -> str:
    """Return SQL for a rolling 12-month sum including the current month. Requires exactly one row per month."""
    return f"sum({amount}) OVER (ORDER BY ym ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"


def matrix(
    cells: DataFrame,
    rows: Sequence[str],
    across: str,
    headings: Mapping[str | int, str],
    value: str,
    empty: str = "NULL",
) -> DataFrame:
    """Pivot ``cells``, which must be unique per ``rows`` and ``across``, into one column per entry in ``headings``.

    The pivot columns are explicit rather than inferred, so they keep their order and exist even without data.
    Each row's values are collected into a single map, which costs the same for strings as for numbers.
    """
    # Pass the map as an argument; inside the lambda it would be rebuilt for every column.
    value_maps_expr = f"array_repeat(map_from_entries(collect_list(({across}, {value}))), {len(headings)})"
    row_expr = f"zip_with({array_of(headings)}, {value_maps_expr}, (key, cells) -> coalesce(cells[key], {empty}))"
    grouped_df = cells.groupBy(*rows).agg(*aliased_columns(_row=row_expr))
    pivot_cols = (
        f"get(_row, {i}) AS `{heading}`" for i, heading in enumerate(headings.values())
    )
    return grouped_df.selectExpr(*rows, *pivot_cols)
