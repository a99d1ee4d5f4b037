"""Tests for bucketed intermediate tables and their use in the tapes: identical results without reshuffling."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from lendlake.book.portfolio import portfolio_build
from lendlake.functions.columns import union_by_name
from lendlake.operators import ordered
from lendlake.quality.audits import tape_cash_tie_out
from lendlake.sources import Ledger
from lendlake.storage.buckets import BucketLayout, read_buckets
from lendlake.tape.collections import (
    allocated_monthly_actuals,
    collections_of,
    tape_agreement_terms,
)
from lendlake.tape.rows import write_live_tape
from tests.support import get_max_codegen_method_size, collect_sorted_rows, write_source

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SLICING_CONF = {**NO_BROADCASTS, ordered.SLICE_ROWS_SETTING: "16"}
NON_ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.maxFields": "100",
}
MEASURES = {
    "place": ordered.row_number(),
    "so_far": ordered.running_sum("value"),
    "filled": ordered.latest("rate"),
    "after": ordered.next_non_null("value"),
}


def iter_operator_paths(df: DataFrame, column: str) -> Iterator[list[str]]:
    """Yield the downstream operators, in execution order, of each file scan that reads ``column``."""
    ancestors: list[tuple[int, str]] = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = re.search(r"[A-Z]\w+", line)
        ancestors = [
            (depth, name) for depth, name in ancestors if depth < operator.start()
        ]
        if operator[0] == "FileScan" and re.search(rf"[\[,]{column}#", line):
            yield [name for _, name in reversed(ancestors)]
        ancestors.append((operator.start(), operator[0]))


def count_shuffles_before_aggregation(df: DataFrame, column: str) -> list[int]:
    """Count the shuffles before the first aggregation for each file scan that reads ``column``."""
    return [
        " ".join(path).split("Aggregate")[0].count("Exchange")
        for path in iter_operator_paths(df, column)
    ]


@pytest.fixture
def rows(spark, settings) -> DataFrame:
    """Return rows with two skewed keys among small ones, and months uncorrelated with id order."""
    settings({**SLICING_CONF, "spark.sql.debug.maxToStringFields": "100"})
    choice = random.Random(2).choice
    values = [
        (
            choice([1, -7, choice(range(40))]),
            n,
            choice([None, 1, 2, 3]),
            choice([None, None, n]),
        )
        for n in range(600)
    ]
    return spark.createDataFrame(values, "key BIGINT, id INT, month INT, value INT")


def bucket_rows(df: DataFrame) -> tuple[DataFrame, BucketLayout]:
    skewed_keys = ordered.large_keys(df, ["key"], ["id"])
    return ordered.scan_into_buckets(
        [df], "key", ["id"], skewed_keys, ({"seq": ordered.row_number()}, "true")
    )


def test_bucket_layout_round_trips_across_sessions(spark, rows, tmp_path):
    numbered_df, layout = bucket_rows(rows)
    layout.write(numbered_df, str(tmp_path / "it's here"), order=["seq"])
    table = read_buckets(spark.newSession(), str(tmp_path / "it's here"))
    assert table.layout == layout == BucketLayout("key", 8, (-7, 1))
    assert (
        collect_sorted_rows(table.rows, *rows.columns) == collect_sorted_rows(rows)
        and len(set(collect_sorted_rows(table.sliced, "slice"))) > 8
    )
    task_ids, bucket_ids = zip(
        *(
            re.match(r"part-(\d+)-.*_(\d+)", path.name).groups()
            for path in tmp_path.rglob("part-*")
        )
    )
    assert (
        task_ids == bucket_ids and len(set(bucket_ids)) == 8
    ), "each task wrote its own bucket only"
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("lendlake_")
    ]


def test_reduce_shuffles_only_skewed_keys(rows):
    numbered_df, layout = bucket_rows(rows)
    monthly_df = layout.materialize(numbered_df, "test").reduce(
        lambda df: df.groupBy("key", "month").sum("value")
    )
    running_sum = "sum(`sum(value)`) OVER (PARTITION BY key ORDER BY month)"
    assert collect_sorted_rows(
        monthly_df.selectExpr("*", running_sum)
    ) == collect_sorted_rows(
        rows.groupBy("key", "month").sum("value").selectExpr("*", running_sum)
    )
    assert [
        path.count("Exchange")
        for path in iter_operator_paths(monthly_df.selectExpr(running_sum), "value")
    ] == [0, 2]


def test_scan_buckets_changes_sort_order_without_shuffle(spark, rows):
    numbered_df, layout = bucket_rows(rows)
    rates_df = (
        rows.select("key", "month")
        .distinct()
        .selectExpr("*", "IF(month = 2, NULL, key * month) AS rate")
    )
    tables = [
        layout.materialize(numbered_df, "test"),
        layout.hold(layout.deal(rates_df), "test"),
    ]
    names_df = spark.range(-10, 30).selectExpr("id AS key", "string(id) AS name")
    result_df = ordered.scan_buckets(
        tables, ordered.nulls_last("month"), ["seq"], MEASURES, names_df
    ).drop("seq")
    expected_df = ordered.scan(
        union_by_name(rows, rates_df),
        ["key"],
        [*ordered.nulls_last("month"), "id"],
        MEASURES,
        join=names_df,
    )
    assert count_shuffles_before_aggregation(result_df, "value") == [0, 0, 0]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_df, *result_df.columns
    )


def test_scan_buckets_rejects_mismatched_layouts(spark, rows):
    tables = [
        BucketLayout("key", num_buckets).hold(rows, "test") for num_buckets in (4, 8)
    ]
    with pytest.raises(ValueError, match="one layout"):
        ordered.scan_buckets(tables, [], ["id"], MEASURES, rows)


@pytest.mark.parametrize(
    "session", [NO_BROADCASTS, SLICING_CONF], ids=["whole loans", "a large loan"]
)
def test_wide_rows_are_shuffled_once_from_source_to_tapes(
    spark, settings, awkward, monkeypatch, session
):
    settings({**session, "spark.sql.debug.maxToStringFields": "100"})
    collections_df = collections_of(Ledger(spark, awkward))
    portfolio_df = portfolio_build(spark, awkward)
    num_scans = 2 if session is SLICING_CONF else 1
    assert [
        path.count("Exchange")
        for path in iter_operator_paths(collections_df, "transaction_type")
    ] == [0] * num_scans
    assert session is SLICING_CONF or [
        path.count("Exchange")
        for path in iter_operator_paths(collections_df, "finished_on")
    ] == [0]
    assert set(count_shuffles_before_aggregation(portfolio_df, "segment")) == {0}
    assert (
        sum(
            "Exchange" not in path
            for path in iter_operator_paths(portfolio_df, "segment")
        )
        == 4
    ), "each scan of the whole loans"

    written_dfs = []
    monkeypatch.setattr(
        BucketLayout,
        "write",
        lambda layout, tape, path, order: written_dfs.append(tape),
    )
    write_live_tape(Ledger(spark, awkward), "unused")
    assert count_shuffles_before_aggregation(written_dfs[0], "cuotaseguro") == [1]


def test_empty_source_produces_empty_tapes(spark, tmp_path):
    source = write_source(tmp_path)
    assert (
        collections_of(Ledger(spark, source)).isEmpty()
        and portfolio_build(spark, source).isEmpty()
    )


def test_single_consumer_table_materializes_only_skewed_keys(spark, rows):
    layout = BucketLayout("key", 8, (-7, 1))
    rows = union_by_name(rows, spark.sql("SELECT bigint(NULL) AS key, 600 AS id"))
    table = layout.hold(layout.deal(rows), "test")
    assert not table.whole.inputFiles() and table.sliced.inputFiles()
    assert set(collect_sorted_rows(table.sliced, "key")) == {(-7,), (1,)}
    assert collect_sorted_rows(table.rows, *rows.columns) == collect_sorted_rows(rows)


@pytest.mark.parametrize(
    "session", [NO_BROADCASTS, SLICING_CONF], ids=["whole loans", "a large loan"]
)
def test_tape_windows_share_one_sort(spark, settings, awkward, monkeypatch, session):
    settings({**session, "spark.sql.debug.maxToStringFields": "100"})
    written_dfs = []
    monkeypatch.setattr(
        BucketLayout,
        "write",
        lambda layout, tape, path, order: written_dfs.append(tape),
    )
    write_live_tape(Ledger(spark, awkward), "unused")
    assert [
        (path.count("Window"), path.count("Sort"))
        for path in iter_operator_paths(written_dfs[0], "cuotaseguro")
    ] == [(2, 1)]


def test_agreement_terms_do_not_scan_balances(spark, settings, awkward):
    settings({**NO_BROADCASTS, "spark.sql.debug.maxToStringFields": "100"})
    terms_df = tape_agreement_terms(spark, awkward)
    assert list(iter_operator_paths(terms_df, "status_ym")) and not list(
        iter_operator_paths(terms_df, "reading")
    )


def test_monthly_actuals_use_bucketed_join_without_shuffle(spark, settings, awkward):
    settings({**NO_BROADCASTS, "spark.sql.debug.maxToStringFields": "100"})
    actuals_df = allocated_monthly_actuals(spark, awkward)
    for column in ("finished_on", "plus_fee"):
        assert [
            path.count("Exchange") for path in iter_operator_paths(actuals_df, column)
        ] == [0]
    settings(NON_ADAPTIVE_CONF)
    assert get_max_codegen_method_size(actuals_df.select("*")) < 8000


def test_tie_out_codegen_stays_below_jit_limit(spark, settings, awkward):
    settings(NON_ADAPTIVE_CONF)
    assert get_max_codegen_method_size(tape_cash_tie_out(spark, awkward)) < 8000


def test_portfolio_has_no_sort_or_window_after_exploding_months(
    spark, settings, awkward
):
    settings({**NO_BROADCASTS, "spark.sql.debug.maxToStringFields": "100"})
    portfolio_df = portfolio_build(spark, awkward)
    (path,) = iter_operator_paths(portfolio_df, "evidence")
    assert not {"Sort", "Window"} & set(path[path.index("Generate") :])
    settings(NON_ADAPTIVE_CONF)
    assert get_max_codegen_method_size(portfolio_df.select("*")) < 8000
