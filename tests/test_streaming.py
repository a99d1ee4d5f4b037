"""Tests for streaming views: late and duplicate rows, restarts, and micro-batch replay after a failure."""

from __future__ import annotations

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendlake.sources import Ledger
from lendlake.storage.keyed_table import KeyedTable
from lendlake.storage.workspace import get_shared_root
from lendlake.streaming.payments import track_arrears, track_daily_cash
from lendlake.streaming.runner import STATE_STORE_SETTING, read_table_stream
from lendlake.streaming.statuses import track_relapses, track_status_flows
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    collect_sorted_rows,
    write_source,
    write_table,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes rows to the input directory, restarts the query and returns its result once caught up."""
    ledger = Ledger(spark, write_source(tmp_path / "source", contratos=[make_loan(1)]))
    file_counter = count()

    def run(start_view, table: str, rows: list[dict]):
        write_table(tmp_path / "inbox" / f"{next(file_counter)}.parquet", table, rows)
        return start_view(
            read_table_stream(spark, table, str(tmp_path / "inbox")),
            ledger,
            str(tmp_path / "out"),
        ).wait()

    return run


@pytest.fixture
def feed_and_stop(feed, monkeypatch):
    """Like ``feed``, but fail after the batch is upserted into a table and before Spark commits it to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def run(fail_after_table: str, *args) -> None:
        def upsert_and_fail(table: KeyedTable, batch_id, df) -> bool:
            applied = original_upsert(table, batch_id, df)
            if table.folder.endswith(fail_after_table):
                raise RuntimeError("stopped")
            return applied

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_fail)
            feed(*args)

    return run


def test_status_flows_count_each_row_once(spark, feed, feed_and_stop, tmp_path):
    npl_transition = make_log_row(
        2, 1, "2025-03-01 10:00", "PL", "NPL", capitalpendiente=70
    )
    feed_and_stop(
        "totals", track_status_flows, "logs_contratos", [npl_transition, npl_transition]
    )
    late_transition = make_log_row(1, 1, "2019-05-31 23:59:59", "unknown code", "PL")
    self_transition = make_log_row(
        3, 1, "2025-03-02 10:00", "NPL", "NPL", capitalpendiente=5
    )
    assert collect_sorted_rows(
        feed(
            track_status_flows,
            "logs_contratos",
            [npl_transition, late_transition, self_transition],
        )
    ) == [
        (201905, "PL", 1, 0, 0, 0, 1),
        (202503, "NPL", 2, 1, 75, 5, 1),
        (202503, "PL", 0, 1, 0, 70, -1),
    ]
    assert (
        "RocksDB"
        in (
            tmp_path / "out" / "live_status_flows" / "progress" / "offsets" / "0"
        ).read_text()
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_late_arriving_cures_create_then_update_relapse_alert(feed, feed_and_stop):
    def feed_and_get_alerts(*rows: dict) -> list[tuple]:
        return collect_sorted_rows(
            feed(track_relapses, "logs_contratos", list(rows)),
            "relapse_log_id",
            "cure_log_id",
            "days",
        )

    relapse = make_log_row(9, 1, "2025-04-01 10:00", "PL", "NPL")
    out_of_window_cure = make_log_row(1, 1, "2024-12-31 10:00", "NPL", "PL")
    same_timestamp_cure = make_log_row(2, 1, "2025-04-01 10:00", "NPL", "PL")
    assert (
        feed_and_get_alerts(relapse, relapse, out_of_window_cure, same_timestamp_cure)
        == []
    )
    feed_and_stop(
        "turns",
        track_relapses,
        "logs_contratos",
        [make_log_row(3, 1, "2025-01-01 10:00", "NPL", "CPL")],
    )
    assert feed_and_get_alerts(relapse) == [(9, 3, 90)]
    assert feed_and_get_alerts(
        make_log_row(4, 1, "2025-03-30 10:00", "NPL", "RPL")
    ) == [(9, 4, 2)]


def test_daily_cash_includes_late_rows_and_quarantines_invalid_rows(
    spark, feed, feed_and_stop, tmp_path
):
    first_batch = [
        make_installment(1, 1, "2025-03-01", "2025-03-01", importepago=100),
        make_installment(2, 1, "2025-03-01", importepago=5),
        make_installment(3, 7, "2025-03-01", "2025-03-01", importepago=5),
        make_installment(4, 7, "2025-03-01"),
    ]
    scratch_dir = Path(get_shared_root(spark).removeprefix("file:"))
    initial_scratch_paths = set(scratch_dir.glob("*/*"))
    feed_and_stop("days", track_daily_cash, "cuotas", first_batch)
    second_batch = [
        make_installment(5, 1, "2025-03-01", "2025-03-01", importepago=-30),
        make_installment(6, 1, "2020-01-01", "2020-01-01", pagocancelacion=400),
    ]
    assert collect_sorted_rows(feed(track_daily_cash, "cuotas", second_batch)) == [
        (date(2020, 1, 1), 3, 1, 0, 0, 400, 400),
        (date(2025, 3, 1), 3, 2, 100, -30, 0, 70),
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "live_daily_cash" / "quarantine")
    )
    assert collect_sorted_rows(quarantine_df, "installment_id", "reason") == [
        (2, "no_effective_date"),
        (3, "unknown_loan"),
    ]
    assert set(scratch_dir.glob("*/*")) == initial_scratch_paths


def test_late_arriving_payment_merges_two_arrears_episodes(feed, feed_and_stop):
    def make_overdue_payment(row_id: int, paid_on: str) -> dict:
        return make_installment(row_id, 1, "2024-12-20", paid_on, importepago=10)

    on_time_payment = make_installment(9, 1, "2025-01-20", "2025-01-25", importepago=10)
    first_batch = [
        make_overdue_payment(1, "2025-01-01"),
        make_overdue_payment(2, "2025-02-15"),
        make_overdue_payment(3, "2025-04-01"),
        on_time_payment,
    ]
    assert feed(track_arrears, "cuotas", first_batch).count() == 3
    feed_and_stop(
        "episodes", track_arrears, "cuotas", [make_overdue_payment(4, "2025-02-14")]
    )
    assert collect_sorted_rows(
        feed(track_arrears, "cuotas", [make_overdue_payment(5, "2025-01-10")])
    ) == [
        (1, date(2025, 1, 1), date(2025, 2, 15), 4, 40, 57),
        (1, date(2025, 4, 1), date(2025, 4, 1), 1, 10, 102),
    ]
