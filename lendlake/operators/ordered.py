"""Skew-tolerant window functions: row numbers, running totals and lag/lead values per key.

A window partitioned by loan sends all of a loan's rows to one task, and a single revolving fleet
credit line can account for a third of all installments. :func:`scan` computes the same result
as that window using a parallel prefix scan:

1. Split points (cuts) are sampled from the data to divide each skewed key into consecutive
   slices of roughly equal size. Other keys are not split.
2. The window is evaluated on each slice independently.
3. A per-key window over one summary row per slice gives each slice's carry-in from the other slices.
   The summaries filter on the skewed keys, so their table scans skip data for other keys.

The rows are shuffled once, and without skewed keys this reduces to a plain window. Every row is
processed: split points affect only the partitioning, never the result.

:func:`scan_into_buckets` preserves the partitioning from that shuffle for a bucketed write, and
:func:`scan_buckets` scans the bucketed rows in a different order without shuffling them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.storage.buckets import SLICE, BucketedTable, BucketLayout

# If unset, the slice size scales with the number of tasks, which keeps the sample small on large clusters.
SLICE_ROWS_SETTING = "spark.lendlake.sliceRows"
_MIN_SLICE_ROWS = 10_000
_SLICE_ROWS_PER_TASK = 50

# Maximum number of split points across all keys, regardless of input size. This bounds
# the broadcasts below; larger inputs get larger slices instead.
MAX_CUTS = 8192
_MIN_SPLIT_POINTS = 4
_SAMPLES_PER_SPLIT_POINT = 8

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over ``value``, defined by a SQL template for each step of the sliced computation."""

    value: str
    within_slice: str
    summary: str
    across_slices: str
    combine: str = "coalesce({within}, {carried})"


@dataclass(frozen=True)
class LargeKeys:
    """Sorted split points per skewed key, their maximum count per key, and those keys' ``leading`` column values."""

    cuts: DataFrame
    most_cuts: int
    leading: list

    def condition(self, column: str) -> Column:
        """Return a predicate that matches all rows of the skewed keys and can be pushed down to table scans."""
        matches_key = F.col(column).isin(
            [value for value in self.leading if value is not None]
        )
        return matches_key | F.isnull(column) if None in self.leading else matches_key


def running_sum(value: str) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    return WindowMeasure(
        value,
        within_slice=_over_template("sum({value})", _CUMULATIVE_FRAME),
        summary="sum({value})",
        across_slices=_over_template("sum({value})", _PRECEDING_FRAME),
        combine="coalesce({within}, 0) + coalesce({carried}, 0)",
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number."""
    return running_sum("1")


def latest(value: str) -> WindowMeasure:
    """Forward-fill with the last non-null value up to and including the current row."""
    return _last_non_null(value, _CUMULATIVE_FRAME)


def previous_non_null(value: str) -> WindowMeasure:
    """Get the last non-null value before the current row. Wrap ``value`` in a struct for plain ``lag`` semantics."""
    return _last_non_null(value, _PRECEDING_FRAME)


def next_non_null(value: str) -> WindowMeasure:
    """Get the first non-null value after the current row, for use in a backward fill."""
    lead_template = _over_template("lead({value}) IGNORE NULLS")
    return WindowMeasure(
        value,
        lead_template,
        "min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        lead_template,
    )


def previous_max(value: str) -> WindowMeasure:
    """Compute the maximum value before the current row."""
    max_template = _over_template("max({value})", _PRECEDING_FRAME)
    return WindowMeasure(
        value,
        max_template,
        "max({value})",
        max_template,
        "greatest({within}, {carried})",
    )


def partition_aggregate(agg_func: str, value: str) -> WindowMeasure:
    """Compute the ``sum``, ``min`` or ``max`` over all rows with the same key."""
    agg_template = f"{agg_func}({{value}})"
    return WindowMeasure(
        value,
        _over_template(agg_template, _UNBOUNDED_FRAME),
        agg_template,
        _over_template(agg_template, _UNBOUNDED_FRAME),
        "coalesce({carried}, {within})",
    )


def nulls_last(value: str) -> tuple[str, str]:
    """Return sort expressions that order ``value`` ascending with nulls last."""
    return f"({value} IS NULL)", value


def scan(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, WindowMeasure],
    spread_like: DataFrame | None = None,
    join: DataFrame | None = None,
) -> DataFrame:
    """Add window measures partitioned by ``key`` and sorted by ``order``.

    ``order`` holds SQL expressions, sorted ascending with nulls first, that uniquely identify a row within a key.
    Each pass maps new column names to measures and may reference columns from earlier passes.
    ``join`` has one row per key and is inner-joined to the result without reshuffling the result.

    Skew detection eagerly runs one narrow job. If ``rows`` is expensive to compute, pass
    ``spread_like``: a cheaper DataFrame with a similar distribution of key and order values.
    """
    skewed_keys = large_keys(rows if spread_like is None else spread_like, key, order)
    if skewed_keys is None:
        for measures in passes:
            rows = _apply_window_measures(rows, key, order, measures)
        return rows if join is None else rows.join(join, list(key))

    sliced = _assign_slices(rows, skewed_keys, key, order)
    slice_cols = ["_slice", "_is_cut"]
    # Repartition explicitly: input already partitioned by key alone would satisfy the window and stay skewed.
    result = sliced.repartition(*key, "_slice")
    for measures in passes:
        carried = _compute_carry_in(
            sliced.filter(skewed_keys.condition(key[0])).filter("_is_cut"),
            key,
            slice_cols,
            order,
            measures,
        )
        result = sliced = _apply_measures_with_carry(
            result, [*key, *slice_cols], order, measures, F.broadcast(carried)
        )
    if join is not None:
        explode_slices = "explode(sequence(0, coalesce(_last_slice, 0))) AS _slice"
        with_last_slice = _join_split_points(
            join,
            skewed_keys.cuts.selectExpr("_of_key", "size(_cuts) AS _last_slice"),
            key,
        )
        result = result.join(
            with_last_slice.selectExpr(*join.columns, explode_slices), [*key, "_slice"]
        )
    return result.drop("_slice", "_is_cut")


def scan_into_buckets(
    inputs: Sequence[DataFrame],
    key: str,
    order: Sequence[str],
    skewed_keys: LargeKeys | None,
    *passes: tuple[Mapping[str, WindowMeasure], str],
) -> tuple[DataFrame, BucketLayout]:
    """Run :func:`scan` on a non-null key, returning the result with a ``slice`` column and its bucket layout.

    The ``inputs`` are scanned together but shuffled independently, so none blocks another. Each pass is a
    pair of measures and a SQL filter condition that is applied after they are computed.
    """
    layout = BucketLayout.of(
        inputs[0].sparkSession, key, skewed_keys.leading if skewed_keys else ()
    )
    # Spark reuses a sort across passes only if they order by the same columns, not merely the same expressions.
    order_cols = [
        expr if expr.isidentifier() else f"_order_{i}" for i, expr in enumerate(order)
    ]
    derived_cols = {name: expr for name, expr in zip(order_cols, order) if name != expr}
    if skewed_keys is None:
        result = union_by_name(*map(layout.deal, inputs)).select(
            "*", *aliased_columns(**derived_cols)
        )
        for measures, condition in passes:
            result = _apply_window_measures(result, [key], order_cols, measures).filter(
                condition
            )
        return (
            result.drop(*derived_cols).selectExpr("*", f"int(NULL) AS {SLICE}"),
            layout,
        )

    slice_expr = f"IF(_is_cut, _slice, NULL) AS {SLICE}"
    inputs = [
        _assign_slices(rows, skewed_keys, [key], order).selectExpr(
            *rows.columns, slice_expr
        )
        for rows in inputs
    ]
    sliced, result = (
        union_by_name(*dfs).select("*", *aliased_columns(**derived_cols))
        for dfs in (inputs, map(layout.deal, inputs))
    )
    for measures, condition in passes:
        carried = _compute_carry_in(
            sliced.filter(layout.is_large), [key], [SLICE], order_cols, measures
        )
        result = sliced = _apply_measures_with_carry(
            result, [key, SLICE], order_cols, measures, F.broadcast(carried)
        ).filter(condition)
    return result.drop(*derived_cols), layout


def scan_buckets(
    tables: Sequence[BucketedTable],
    period: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    join: DataFrame,
) -> DataFrame:
    """Run :func:`scan` on the union of co-bucketed ``tables``, by ``period`` then ``order``, without shuffling the rows.

    Within a period, ``order`` must be consistent with a skewed key's slice order. Periods may span slices:
    the window is evaluated on each (period, slice) pair independently, and only their summaries are shuffled.
    """
    layout = tables[0].layout
    order = [*period, *order]
    if any(table.layout != layout for table in tables):
        raise ValueError("the tables must have one layout")
    key = layout.key
    unskewed_result = _apply_window_measures(
        union_by_name(*(table.whole for table in tables)), [key], order, measures
    ).join(join, key)
    if not layout.large_keys:
        return unskewed_result.drop(SLICE)

    sliced = union_by_name(*(table.sliced for table in tables))
    slice_cols = [*period, SLICE]
    carried = _compute_carry_in(sliced, [key], slice_cols, order, measures)
    partition_struct = _struct_sql([key, *slice_cols])
    # An equality predicate would make the period a third join key, and Spark would shuffle both sides by all three.
    join_condition = f"_of_part.f0 = {key} AND _of_part.f{len(slice_cols)} = {SLICE} AND _of_part >= {partition_struct} AND _of_part <= {partition_struct}"
    skewed_result = _apply_measures_with_carry(
        sliced, [key, SLICE, *period], order, measures, carried, join_condition
    )
    # Safe to broadcast: there are no more skewed keys than split points, and ``join`` has one row per key.
    return union_by_name(
        unskewed_result,
        skewed_result.join(F.broadcast(join.filter(layout.is_large)), key),
    ).drop(SLICE)


def as_of(
    rows: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    at: str,
    row_id: Sequence[str],
    join: DataFrame | None = None,
) -> DataFrame:
    """As-of join each row to the latest ``history`` record for its key on or before the row's ``at``.

    ``history`` has one row per key and ``at`` date. ``row_id`` breaks ties between rows with the same key and date.
    Both inputs are unioned and scanned in order, so the cost scales with the sum of their sizes, not the product.
    See :func:`scan` for ``join``.
    """
    value_cols = [name for name in history.columns if name not in (*key, at)]
    probe_rows = rows.selectExpr("*", "true AS _is_row")
    history_rows = history.selectExpr(
        *key, at, f"struct({', '.join(value_cols)}) AS _fact", "false AS _is_row"
    )
    order = [at, "_is_row", *row_id]
    measures = {"_match": latest("_fact")}
    merged = scan(
        union_by_name(probe_rows, history_rows),
        key,
        order,
        measures,
        spread_like=probe_rows,
        join=join,
    )
    return merged.filter("_is_row").selectExpr(
        "* EXCEPT (_is_row, _fact, _match)", "_match.*"
    )


def large_keys(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> LargeKeys | None:
    """Detect skewed keys that exceed both a few slices and the average rows per task. Return None if there are none.

    Split points are collected once, like range partition bounds, so all consumers and retried
    tasks see the same values. Taking several samples per split point evens out the slice sizes.
    """
    spark = rows.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    rows_per_slice = int(
        spark.conf.get(SLICE_ROWS_SETTING, None)
        or max(_MIN_SLICE_ROWS, _SLICE_ROWS_PER_TASK * num_tasks)
    )
    samples_per_split = min(_SAMPLES_PER_SPLIT_POINT, rows_per_slice)
    hash_threshold = 2**64 * samples_per_split // rows_per_slice - 2**63 - 1
    split_points_expr = f"filter(sort_array(collect_list(_position)), (p, i) -> (i + 1) % {samples_per_split} = 0)"
    sampled_keys = (
        rows.select(
            *aliased_columns(
                _of_key=_struct_sql(key),
                _position=_struct_sql(order),
                _draw="xxhash64(_of_key, _position)",
            )
        )
        .filter(f"_draw <= {hash_threshold}")
        .orderBy("_draw")
        .limit(samples_per_split * MAX_CUTS)
        .groupBy("_of_key")
        .agg(*aliased_columns(_cuts=split_points_expr, _draws="count(*)"))
    )
    key_stats = sampled_keys.toArrow()
    samples_per_task = pc.sum(key_stats["_draws"], min_count=0).as_py() // num_tasks
    skewed_keys = key_stats.filter(
        pc.greater_equal(
            key_stats["_draws"],
            max(samples_per_split * _MIN_SPLIT_POINTS, samples_per_task),
        )
    )
    if not skewed_keys.num_rows:
        return None
    split_points = spark.createDataFrame(skewed_keys, sampled_keys.schema).drop(
        "_draws"
    )
    return LargeKeys(
        split_points,
        max(map(len, skewed_keys["_cuts"])),
        pc.struct_field(skewed_keys["_of_key"], 0).unique().to_pylist(),
    )


def _over_template(function: str, frame: str = "") -> str:
    return f"{function} OVER ({{window}} {frame})"


def _within_slice_sql(measure: WindowMeasure, window: str) -> str:
    return measure.within_slice.format(value=measure.value, window=window)


def _apply_window_measures(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}"
    measure_exprs = {
        name: m.combine.format(within=_within_slice_sql(m, window), carried="NULL")
        for name, m in measures.items()
    }
    return rows.select("*", *aliased_columns(**measure_exprs))


def _apply_measures_with_carry(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    carried: DataFrame,
    join_condition: str | None = None,
) -> DataFrame:
    """Compute the measures within each window partition and combine them with its carry-in from ``carried``."""
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
    within_exprs = {
        f"_within_{name}": _within_slice_sql(m, window) for name, m in measures.items()
    }
    combined_exprs = {
        name: m.combine.format(within=f"_within_{name}", carried=f"_carried_{name}")
        for name, m in measures.items()
    }
    return (
        rows.select("*", *aliased_columns(**within_exprs))
        .join(
            carried,
            F.expr(join_condition or f"_of_part = {_struct_sql(partition_cols)}"),
            "left",
        )
        .select("*", *aliased_columns(**combined_exprs))
        .drop(*within_exprs, *carried.columns)
    )


def _last_non_null(value: str, frame: str) -> WindowMeasure:
    summary = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowMeasure(
        value,
        _over_template("last({value}, true)", frame),
        summary,
        _over_template("last({value}, true)", _PRECEDING_FRAME),
    )


def _struct_sql(terms: Sequence[str]) -> str:
    """Wrap SQL expressions in a struct. Struct comparison is field by field and null-safe."""
    fields = (f"{term} AS f{i}" for i, term in enumerate(terms))
    return f"struct({', '.join(fields)})"


def _join_split_points(
    rows: DataFrame, split_points: DataFrame, key: Sequence[str]
) -> DataFrame:
    return rows.join(
        F.broadcast(split_points), F.expr(f"_of_key = {_struct_sql(key)}"), "left"
    )


def _assign_slices(
    rows: DataFrame, skewed_keys: LargeKeys, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index (the number of its key's split points before it) using binary search."""
    search_steps, slice_index = {}, "0"
    for depth in reversed(range(skewed_keys.most_cuts.bit_length())):
        search_steps[f"_past_{depth}"] = (
            f"{slice_index} + IF(get(_cuts, {slice_index} + {2**depth - 1}) < _position, {2**depth}, 0)"
        )
        slice_index = f"_past_{depth}"
    return (
        _join_split_points(rows, skewed_keys.cuts, key)
        .selectExpr(
            "*",
            "_cuts IS NOT NULL AS _is_cut",
            f"IF(_cuts IS NULL, NULL, {_struct_sql(order)}) AS _position",
        )
        .select("*", *aliased_columns(**search_steps))
        # Each step references the previous one twice. explode() stops the optimizer from inlining them into a join key.
        .selectExpr(
            *rows.columns, "_is_cut", f"explode(array({slice_index})) AS _slice"
        )
    )


def _compute_carry_in(
    sliced: DataFrame,
    key: Sequence[str],
    slice_cols: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """For each consecutive slice of a skewed key, compute the other slices' contribution to each measure."""
    window = f"PARTITION BY {', '.join(key)} ORDER BY _of_part"
    summary_exprs = {
        f"_all_{name}": m.summary.format(value=m.value, order=_struct_sql(order))
        for name, m in measures.items()
    }
    carry_exprs = {
        f"_carried_{name}": m.across_slices.format(value=f"_all_{name}", window=window)
        for name, m in measures.items()
    }
    group_exprs = {f"_term_{i}": expr for i, expr in enumerate(slice_cols)}
    slice_summaries = sliced.groupBy(*key, *aliased_columns(**group_exprs)).agg(
        *aliased_columns(**summary_exprs)
    )
    return slice_summaries.selectExpr(
        "*", f"{_struct_sql([*key, *group_exprs])} AS _of_part"
    ).select("_of_part", *aliased_columns(**carry_exprs))
