"""Tests for destinations, report packs, keyed tables and the shared scratch directory."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from lendlake.policy import DEFAULT_POLICY
from lendlake.storage import files
from lendlake.storage.keyed_table import LOANS_PER_RANGE, KeyedTable
from lendlake.storage.publish import (
    AlreadyPublishedError,
    Destination,
    export_csv,
    publish_pack,
    round_amounts,
)
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import run_concurrently, materialize, get_shared_root
from tests.support import read_csv_rows, get_modified_times, collect_sorted_rows

FAILING_EXPR = "string(raise_error('stopped'))"


@pytest.mark.parametrize("kind", ["parquet", "csv", "table"])
def test_write_modes(spark, tmp_path, kind):
    destination = Destination(kind, str(tmp_path), "write_modes", mode="fail")

    def write_range(mode: str, start: int, end: int) -> list[int]:
        stored_df = replace(destination, mode=mode).write(
            spark.range(start, end), "rows", DEFAULT_POLICY
        )
        return [n for (n,) in collect_sorted_rows(stored_df)]

    assert write_range("fail", 0, 2) == [0, 1]
    initial_mtimes = get_modified_times(tmp_path)
    assert write_range("replace", 5, 7) == [5, 6]
    files_after_replace = {
        (path.name, mtime) for path, mtime in get_modified_times(tmp_path).items()
    }
    assert (
        initial_mtimes
        and {(path.name, mtime) for path, mtime in initial_mtimes.items()}
        <= files_after_replace
    ), "nothing is deleted"
    assert write_range("append", 7, 8) == [5, 6, 7]
    with pytest.raises(AlreadyPublishedError):
        write_range("fail", 0, 9)
    assert destination.read(spark.range(0), "rows", DEFAULT_POLICY).count() == 3


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_direct_read_returns_current_rows_without_duplicates(
    spark, tmp_path, monkeypatch, kind
):
    def write(df, mode: str = "replace") -> None:
        Destination(kind, str(tmp_path), mode=mode).write(df, "rows", DEFAULT_POLICY)

    def read_ids() -> list[int]:
        stored_df = (
            spark.read.format(kind)
            .option("header", True)
            .load(str(tmp_path / "rows" / "2025-08-05_ESP"))
        )
        return sorted(int(row.id) for row in stored_df.collect())

    write(spark.range(3))
    write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        write(
            spark.range(9).selectExpr(f"IF(id < 8, string(id), {FAILING_EXPR}) AS id")
        )
    assert read_ids() == [0, 1]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *args: 1 / 0)
        write(spark.range(2, 3), "append")
    write(spark.range(2, 3), "append")
    assert read_ids() == [0, 1, 2]


def test_none_destination_writes_nothing(spark, tmp_path):
    df = spark.range(3)
    assert Destination("none", str(tmp_path)).write(df, "rows", DEFAULT_POLICY) is df
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "mistake",
    [
        {"mode": "merge"},
        {"kind": "xlsx"},
        {"kind": "table", "table": "../x"},
        {"folder": None},
    ],
    ids=str,
)
def test_invalid_destination_is_rejected_before_writing(mistake):
    with pytest.raises(ValueError):
        Destination(**{"folder": "out", **mistake})


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [(1, ' a,"b"\nc '), (2, ""), (3, None), (4, "ñ\\")]
    df = spark.createDataFrame(rows, "id INT, text STRING")
    stored_df = Destination("csv", str(tmp_path)).write(df, "texts", DEFAULT_POLICY)
    assert collect_sorted_rows(stored_df) == rows


def test_amounts_are_exported_with_fixed_decimals(spark, tmp_path):
    export_csv(
        round_amounts(
            spark.sql("SELECT 12345678.5D AS big, 0.125D AS tie, 7 AS loans")
        ),
        str(tmp_path / "x"),
    )
    assert read_csv_rows(tmp_path / "x") == [
        {"big": "12345678.50", "tie": "0.12", "loans": "7"}
    ]


def test_report_pack_is_replaced_atomically(spark, tmp_path):
    months_df = spark.range(5).selectExpr("4 - id AS ym")
    publish_pack(spark, {"A B": months_df, "C": months_df}, str(tmp_path), ["ym"])
    initial_rows = [{"title": "A B", "ym": str(n)} for n in range(5)]
    assert read_csv_rows(tmp_path, "a_b") == initial_rows

    subset_df = months_df.filter("ym < 2")
    with pytest.raises(Exception, match="stopped"):
        publish_pack(
            spark,
            {"A B": subset_df, "C": subset_df.selectExpr("ym", FAILING_EXPR)},
            str(tmp_path),
            ["ym"],
        )
    assert read_csv_rows(tmp_path, "a_b") == initial_rows

    publish_pack(spark, {"A B": subset_df, "C": subset_df}, str(tmp_path), ["ym"])
    assert read_csv_rows(tmp_path, "a_b") == initial_rows[:2]
    assert [
        version.number for version in VersionedFolder(spark, str(tmp_path)).current()
    ] == [2]
    assert len(list(tmp_path.rglob("_COMPLETE"))) == 1


def test_keyed_table_upsert_is_idempotent_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "t"), "id BIGINT, value STRING", ["id"], snapshot_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for n, batch_id in enumerate("zyxw"):
        assert table.upsert(
            batch_id, spark.range(n, n + 2).selectExpr("id", f"'{batch_id}' AS value")
        )
    assert not table.upsert("y", spark.range(9).selectExpr("id", "'again' AS value"))
    assert table.applied_batches() == list("zyxw")
    assert collect_sorted_rows(table.read()) == [
        (0, "z"),
        (1, "y"),
        (2, "x"),
        (3, "w"),
        (4, "w"),
    ]


def test_keyed_table_ignores_partially_written_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value STRING", ["id"])
    table.upsert(0, spark.range(2).selectExpr("id", "'old' AS value"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            1,
            spark.range(2).selectExpr(
                "id", f"IF(id = 0, 'new', {FAILING_EXPR}) AS value"
            ),
        )
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "old")]
    assert table.upsert(1, spark.range(2).selectExpr("id", "'new' AS value"))
    assert collect_sorted_rows(table.read()) == [(0, "new"), (1, "new")]


def test_keyed_table_prunes_partitions_by_loan_range(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "loan_id BIGINT, value INT",
        ["loan_id"],
        by_loan_range=True,
    )
    loans_df = spark.range(3).selectExpr(f"id * {LOANS_PER_RANGE} AS loan_id")
    for batch_id, predicate in enumerate(["true", "false", "loan_id > 0"]):
        table.upsert(
            batch_id, loans_df.filter(predicate).selectExpr("*", f"{batch_id} AS value")
        )
    # Deliberately corrupt the other partitions' files so the test fails if any of them is read.
    for part_file in tmp_path.glob("*/loan_range=[02]/part-*"):
        part_file.write_text("not parquet")
    assert collect_sorted_rows(
        table.rows_of_loans(loans_df.filter(f"loan_id = {LOANS_PER_RANGE}"))
    ) == [(LOANS_PER_RANGE, 2)]


def test_materialize_writes_to_shared_root(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        Path(get_shared_root(spark)).name in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///a/"}, sparkContext=spark_context
    )
    assert get_shared_root(configured_session) == "hdfs:///a"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
