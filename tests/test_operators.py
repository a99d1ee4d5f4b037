"""Tests for the generic operators: correctness against plain Python, and handling of skewed keys."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from lendlake.functions.months import MonthRange
from lendlake.operators import graph, ordered
from lendlake.operators.graph import connected_components, find_roots
from lendlake.operators.joins import join_per_key
from lendlake.operators.panel import (
    MonthlyChanges,
    held,
    matrix,
    build_monthly_panel,
    pad_with_null_rows,
)
from lendlake.operators.waterfall import allocate_waterfall
from tests.support import (
    SMALL_CLUSTER_CONF,
    get_largest_task_share,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("slice_rows", [1, 7, 10**6])
def test_scan_matches_python_reference_for_any_slice_size(spark, settings, slice_rows):
    settings({ordered.SLICE_ROWS_SETTING: str(slice_rows)})
    choice = random.Random(1).choice
    rows = [
        (
            choice([None, 1, 1, choice(range(30))]),
            choice([None, 1, 2, 3]),
            n,
            choice([None] * 6 + [n, -n]),
        )
        for n in range(400)
    ]
    result_df = ordered.scan(
        spark.createDataFrame(rows, "key INT, day INT, id INT, value INT"),
        ["key"],
        [*ordered.nulls_last("day"), "id"],
        {
            "place": ordered.row_number(),
            "so_far": ordered.running_sum("value"),
            "filled": ordered.latest("value"),
            "before": ordered.previous_non_null("value"),
            "after": ordered.next_non_null("value"),
            "lowest": ordered.partition_aggregate("min", "value"),
        },
        {"peak": ordered.previous_max("so_far")},
    )

    groups, expected = defaultdict(list), []
    for key, _, row_id, value in sorted(rows, key=lambda row: (row[1] or 9, row[2])):
        groups[key].append((row_id, value))
    for group in groups.values():
        non_nulls = [
            (n, value) for n, (_, value) in enumerate(group) if value is not None
        ]
        running_sums = []
        for n, (row_id, value) in enumerate(group):
            prev_value = next((v for i, v in reversed(non_nulls) if i < n), None)
            next_value = next((v for i, v in non_nulls if i > n), None)
            min_value = min((v for _, v in non_nulls), default=None)
            prev_max = max(running_sums, default=None)
            running_sums.append(sum(v for i, v in non_nulls if i <= n))
            expected.append(
                (
                    row_id,
                    n + 1,
                    running_sums[-1],
                    prev_value if value is None else value,
                    prev_value,
                    next_value,
                    min_value,
                    prev_max,
                )
            )
    assert ("_slice" in get_query_plan(result_df)) == (slice_rows < len(rows))
    assert collect_sorted_rows(result_df.drop("key", "day", "value")) == sorted(
        expected
    )


def test_scan_splits_skewed_key_with_tied_days(spark, settings):
    settings({**SMALL_CLUSTER_CONF, ordered.SLICE_ROWS_SETTING: "500"})
    df = (
        spark.range(60_000)
        .selectExpr("IF(id % 2 = 0, 0, id) AS key", "1 AS day", "id")
        .repartition("key")
    )
    numbered_df = ordered.scan(
        df, ["key"], ["day", "id"], {"place": ordered.row_number()}
    )
    assert get_largest_task_share(numbered_df, "place") < 0.2
    assert numbered_df.filter("key = 0 AND place != id / 2 + 1").isEmpty()


def test_scan_joins_lookup_without_extra_shuffle(spark, settings):
    settings({**SMALL_CLUSTER_CONF, ordered.SLICE_ROWS_SETTING: "500"})
    df = spark.range(60_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    names_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = ordered.scan(
        df, ["key"], ["id"], {"place": ordered.row_number()}, join=names_df
    )
    assert (
        len(re.findall(r"hashpartitioning\(key#\w+, \d+\)", get_query_plan(joined_df)))
        == 1
    ), "only the slice summaries"
    assert get_largest_task_share(joined_df, "place") < 0.2
    assert joined_df.filter("name = string(key)").count() == 45_000


def test_scan_is_exact_when_slice_boundary_limit_is_reached(
    spark, settings, monkeypatch
):
    settings({ordered.SLICE_ROWS_SETTING: "8"})
    monkeypatch.setattr(ordered, "MAX_CUTS", 12)
    df = spark.range(2000).selectExpr("id % 2 AS key", "id")
    numbered_df = ordered.scan(df, ["key"], ["id"], {"n": ordered.row_number()})
    assert "_slice" in get_query_plan(numbered_df)
    assert collect_sorted_rows(numbered_df, "id", "n") == [
        (n, n // 2 + 1) for n in range(2000)
    ]


def test_as_of_join_matches_latest_fact_at_or_before_row(spark):
    df = spark.createDataFrame(
        [(1, 4, 1), (1, 5, 2), (1, 9, 3), (2, 9, 4)], "key INT, day INT, id INT"
    )
    facts_df = spark.createDataFrame(
        [(1, 5, "a"), (1, 8, None), (3, 1, "c")], "key INT, day INT, owner STRING"
    )
    joined_df = ordered.as_of(df, facts_df, ["key"], "day", ["id"])
    assert collect_sorted_rows(joined_df, "id", "owner") == [
        (1, None),
        (2, "a"),
        (3, None),
        (4, None),
    ]


def test_join_per_key_enables_skew_join_splitting(spark, settings):
    settings(SMALL_CLUSTER_CONF)
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 5000) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    assert get_largest_task_share(df.join(counts_df, "key"), "id + count") >= 0.5
    assert (
        get_largest_task_share(join_per_key(df, counts_df, ["key"]), "id + count") < 0.2
    )


def test_monthly_panel_forward_fills_across_gaps_and_year_boundaries(spark):
    changes_df = spark.createDataFrame(
        [
            (1, 202301, "a", 1),
            (1, 202412, None, 2),
            (1, 202412, "b", None),
            (2, 202501, "c", 3),
            (3, 202503, "d", 4),
        ],
        "loan_id INT, ym INT, status STRING, paid INT",
    )
    panel_df = build_monthly_panel(
        MonthRange.of(202411, 202502),
        MonthlyChanges(changes_df, held("status"), own=["paid"]),
    )
    assert collect_sorted_rows(panel_df) == [
        (1, 202411, "a", None),
        (1, 202412, "b", 2),
        (1, 202501, "b", None),
        (1, 202502, "b", None),
        (2, 202501, "c", 3),
        (2, 202502, "c", None),
    ]


def test_padding_creates_group_for_every_key_combination(spark):
    padded_df = pad_with_null_rows(
        spark.createDataFrame([(1, "a", 5)], "ym INT, status STRING, n INT"),
        ym=[1, 2],
        status=["a", "it's"],
    )
    sums_df = padded_df.groupBy("ym", "status").sum("n")
    assert collect_sorted_rows(sums_df) == [
        (1, "a", 5),
        (1, "it's", None),
        (2, "a", None),
        (2, "it's", None),
    ]


def test_matrix_pivots_requested_columns_in_order(spark):
    df = spark.createDataFrame(
        [(1, 3, "x"), (1, 1, "y"), (2, 9, "z")], "id INT, ym INT, status STRING"
    )
    pivoted_df = matrix(
        df, ["id"], "ym", {3: "Mar.", 2: "Feb.", 1: "Jan."}, "status", "'0'"
    )
    assert pivoted_df.columns == ["id", "Mar.", "Feb.", "Jan."]
    assert collect_sorted_rows(pivoted_df) == [(1, "x", "0", "y"), (2, "0", "0", "0")]


def test_waterfall_allocations_sum_to_funds_and_skip_negative_claims(spark):
    funds_df = spark.createDataFrame(
        [(Decimal(n),) for n in ("4.00", "10.50", "20.00")], "funds DECIMAL(12, 2)"
    )
    allocations_df = allocate_waterfall(
        funds_df, "funds", {"fee": "10", "refund": "-3", "tax": "fee / 10"}, rest="rest"
    )
    assert collect_sorted_rows(allocations_df) == [
        (4, 4, 0, 0, 0),
        (10.5, 10, 0, 0.5, 0),
        (20, 10, 0, 1, 9),
    ]


def test_find_roots_sums_weights_along_long_chain(spark):
    nodes = [(n, n - 1 if n else None, n) for n in range(70)] + [
        (100, None, 5),
        (101, 3, 1),
    ]
    roots_df = find_roots(
        spark.createDataFrame(nodes, "node INT, parent INT, weight BIGINT"),
        totals=["weight"],
    )
    expected = [(n, 0, n * (n + 1) // 2) for n in range(70)] + [
        (100, 100, 5),
        (101, 0, 7),
    ]
    assert collect_sorted_rows(roots_df, "node", "root", "weight") == expected


@pytest.mark.parametrize("broadcast_nodes", [0, 1000])
def test_connected_components_handles_paths_stars_and_cycles(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", broadcast_nodes)
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((300, n) for n in range(100, 140)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in (*range(101, 140), 300)),
        (601, 600),
    ]
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a INT, b INT"))
        )
        == expected
    )
