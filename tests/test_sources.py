"""Tests for reading the source tables and the delimited extract."""

from __future__ import annotations

import os
import re
from pathlib import Path

from lendlake.policy import Policy
from lendlake.sources import Ledger, catalog_source, tables
from lendlake.sources.extract import load_extract
from lendlake.status.stock import status_stock
from lendlake.storage import files
from lendlake.storage.publish import export_csv
from tests.support import (
    make_installment,
    make_loan,
    get_modified_times,
    get_query_plan,
    collect_sorted_rows,
    write_source,
)


def test_scans_prune_columns_and_push_down_filters(spark, awkward):
    plan = get_query_plan(status_stock(spark, awkward))
    assert (
        "struct<idcontratos:bigint,fechapagoefectiva:date,capitalpendiente:decimal(12,2)>"
        in plan
    )
    assert re.search(r"PushedFilters: .*LessThan\(fechapagoefectiva,2025-08-01\)", plan)
    assert re.search(r"PushedFilters: .*In\(idproductos", plan)


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, awkward, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastHashJoin" in get_query_plan(Ledger(spark, awkward).status_entries)
    monkeypatch.setattr(tables, "LOOKUP_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_query_plan(Ledger(spark, awkward).status_entries)


def test_catalog_tables_are_cast_to_declared_schema(spark, awkward):
    file_ledger = Ledger(spark, awkward)
    loosely_typed_df = file_ledger.table("contratos").selectExpr(
        "string(id) AS id", "* EXCEPT (id)", "1 AS unused"
    )
    loosely_typed_df.createOrReplaceGlobalTempView("contratos")
    catalog_loans_df = Ledger(spark, catalog_source(spark, "global_temp")).loans
    assert catalog_loans_df.dtypes == file_ledger.loans.dtypes
    assert collect_sorted_rows(catalog_loans_df) == collect_sorted_rows(
        file_ledger.loans
    )


def test_loan_lists_apply_only_when_enabled(spark, tmp_path):
    loans = [
        make_loan(1),
        make_loan(322),
        make_loan(108, "2016-05-01", estado=2),
        make_loan(277, None),
    ]
    source = write_source(tmp_path / "with space", contratos=loans)
    assert collect_sorted_rows(Ledger(spark, source).booked_loans, "loan_id") == [
        (1,),
        (322,),
    ]
    ledger_with_lists = Ledger(spark, source, Policy(apply_loan_lists=True))
    assert collect_sorted_rows(ledger_with_lists.booked_loans, "loan_id") == [
        (1,),
        (108,),
    ]
    assert ledger_with_lists.owners.count() > 0


def test_extract_round_trips_and_is_parsed_once(spark, awkward, tmp_path):
    ledger = Ledger(spark, awkward)
    csv_path = export_csv(ledger.table("cuotas"), str(tmp_path / "text"))
    loaded_df = load_extract(ledger, csv_path, str(tmp_path / "out"))
    assert collect_sorted_rows(
        loaded_df.drop("raw_line", "outcome")
    ) == collect_sorted_rows(ledger.table("cuotas"))

    initial_mtimes = get_modified_times(tmp_path / "out")
    assert (
        load_extract(ledger, csv_path, str(tmp_path / "out")).count()
        == loaded_df.count()
    )
    assert get_modified_times(tmp_path / "out") == initial_mtimes


def test_extract_supports_multiline_fields(spark, tmp_path):
    rows = [
        make_installment(1, 1, "2024-11-10", estado="a\nb"),
        make_installment(2, 1, "2024-11-10", estado=""),
    ]
    ledger = Ledger(spark, write_source(tmp_path / "source", cuotas=rows))
    csv_path = export_csv(ledger.table("cuotas"), str(tmp_path / "text"))
    loaded_df = load_extract(
        ledger, csv_path, str(tmp_path / "out"), quoted_line_breaks=True
    )
    assert collect_sorted_rows(loaded_df, "id", "estado") == [(1, "a\nb"), (2, "")]


def test_invalid_extract_rows_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_installment(1, 1, "2024-11-10", importecuota=10),
        make_installment(2, 1, "2024-11-10", importecuota=10),
        make_installment(3, 9, "2024-11-10"),
        make_installment(4, 1, "2024-12-10"),
        make_installment(5, 1, "2024-12-10", importecuota=10, estado="4"),
        make_installment(6, 1, "2024-12-10", "2023-12-10", importecuota=10),
    ]
    ledger = Ledger(
        spark, write_source(tmp_path / "source", contratos=[make_loan(1)], cuotas=rows)
    )
    csv_path = export_csv(ledger.table("cuotas"), str(tmp_path / "text"))
    out_dir = str(tmp_path / "out")
    outcomes = [
        "accepted",
        "booked_twice",
        "unknown_loan",
        "no_amount_due",
        "no_effective_date",
        "before_payout",
    ]
    assert collect_sorted_rows(
        load_extract(ledger, csv_path, out_dir), "id", "outcome"
    ) == list(enumerate(outcomes, start=1))

    # Add a synthetic, deliberately malformed CSV record.
    Path(csv_path, "late.csv").write_text(
        ",".join(ledger.table("cuotas").columns) + "\n7,one,two\n"
    )
    reloaded_df = load_extract(ledger, csv_path, out_dir)
    assert collect_sorted_rows(reloaded_df.filter("id = 7"), "outcome", "raw_line") == [
        ("malformed", "7,one,two")
    ]


def test_fingerprinting_many_files_uses_bounded_py4j_calls(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "cuotas.parquet"
    client = spark.sparkContext._gateway._gateway_client
    for i in range(20_000):
        (table_dir / f"day={i % 20}").mkdir(parents=True, exist_ok=True)
        (table_dir / f"day={i % 20}" / f"part-{i}").write_bytes(b"never opened")
    calls, original_send = [], client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, *args, **kwargs: calls.append(command)
        or original_send(command, *args, **kwargs),
    )
    assert files.fingerprint_files(spark, [str(table_dir)]).startswith("20000-")
    assert (
        0 < sum(not command.startswith("m\n") for command in calls) < 200
    ), "all but the releases of old objects"


def test_source_id_changes_when_data_file_is_added_renamed_resized_or_touched(
    spark, tmp_path
):
    part_file = tmp_path / "cuotas.parquet" / "nested" / "part-1"
    part_file.parent.mkdir(parents=True)

    def write_and_get_source_id(path: Path, content: bytes, mtime: int = 1) -> str:
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
        return tables.source_id(spark, tmp_path)

    empty_id = tables.source_id(spark, tmp_path)
    initial_id = write_and_get_source_id(part_file, b"a")
    assert (
        write_and_get_source_id(part_file.with_name("_SUCCESS"), b"a")
        == write_and_get_source_id(tmp_path / "notes.txt", b"a")
        == initial_id
    )
    resized_id = write_and_get_source_id(part_file, b"ab")
    touched_id = write_and_get_source_id(part_file, b"a", mtime=2)
    renamed_id = write_and_get_source_id(
        part_file.rename(part_file.with_name("part-2")), b"a"
    )
    added_id = write_and_get_source_id(part_file, b"a")
    assert (
        len({empty_id, initial_id, resized_id, touched_id, renamed_id, added_id}) == 6
    )
    assert tables.source_id(spark, tmp_path / "missing") == empty_id
