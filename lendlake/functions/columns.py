"""Helpers for building named columns from Spark SQL expression strings.

Business rules in this library are Spark SQL expressions. They stay close to finance's own definitions,
and each takes a single JVM call to build, whereas the equivalent ``Column`` tree takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def exprs(**expressions: str) -> dict[str, Column]:
    """Build a column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def literal(value: str | int | date) -> str:
    """Format ``value`` as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def array_of(values: Iterable[str | int | date]) -> str:
    """Format ``values`` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    value_list = ", ".join(map(literal, values))
    return f"({expression} IN ({value_list}))" if value_list else "false"


def ascii_upper(expression: str) -> str:
    """Return SQL that uppercases ASCII letters and leaves all other characters unchanged."""
    return f"translate({expression}, '{ascii_lowercase}', '{ascii_uppercase}')"


def first_non_null(expression: str, order_by: str) -> str:
    """Return a SQL aggregate for the first non-null value by ``order_by``, without sorting the group."""
    return f"min_by({expression}, {order_by}) FILTER (WHERE {expression} IS NOT NULL)"


def last_non_null(expression: str, order_by: str) -> str:
    """Return a SQL aggregate for the last non-null value by ``order_by``, without sorting the group."""
    return f"max_by({expression}, {order_by}) FILTER (WHERE {expression} IS NOT NULL)"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pack_struct(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Pack ``columns`` into a struct so sorts, windows and joins copy one value instead of each field."""
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"struct({column_list}) AS {name}"
    )


def select_report_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select a report's ``columns`` (all by default) and cast decimal columns to double."""
    selected_df = df.selectExpr(*columns) if columns else df
    return selected_df.selectExpr(
        *(
            (
                f"double(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in selected_df.schema
        )
    )
