"""Tests for the finance run: report selection, failure recovery and idempotent reruns."""

from __future__ import annotations

from collections import Counter

import pytest

from lendlake.codes import ACTIVE_STATUSES
from lendlake.plans import finance
from lendlake.plans.close import month_end_close
from lendlake.policy import DEFAULT_POLICY
from lendlake.sources import Ledger, Snapshot
from lendlake.specs import load_spec_sql, with_shared_terms
from lendlake.status.stock import STATUS_SETS
from lendlake.storage.publish import AlreadyPublishedError, Destination
from tests.support import (
    assert_same_table,
    read_csv_rows,
    make_installment,
    make_loan,
    get_modified_times,
    run_sql,
    write_source,
)


def test_failed_run_resumes_from_failed_step(spark, awkward, tmp_path, monkeypatch):
    destination = Destination("table", str(tmp_path), "resumed_tape", mode="append")

    def run():
        return finance.finance_run(
            spark, awkward, DEFAULT_POLICY, str(tmp_path), finance.REPORTS, destination
        )

    with monkeypatch.context() as patch:
        patch.setattr(finance, "publish_aging", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    mtimes_before = get_modified_times(tmp_path)
    tape_row_count = spark.table("resumed_tape").count()
    assert not (tmp_path / "aging_report").exists()

    totals = run().toArrow()
    assert_same_table(totals, run_sql(awkward, load_spec_sql(finance.finance_run)))
    mtimes_after = get_modified_times(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        path.relative_to(tmp_path).parts[0]
        for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"aging_report"}
    assert spark.table("resumed_tape").count() == tape_row_count

    run_folder = "2025-08-05_ESP"
    assert len(
        read_csv_rows(tmp_path / "allocated_monthly_actuals" / run_folder)
    ) == sum(totals["book_rows"].to_pylist())
    assert (
        len(
            read_csv_rows(
                tmp_path / "vintage_pi_report" / run_folder, "vintage_p_i_money"
            )
        )
        == totals.num_rows
    )
    assert read_csv_rows(tmp_path / "spv_report" / run_folder / "status")
    assert read_csv_rows(
        tmp_path / "payoff_vintage" / run_folder, "payoff_with_car_sales"
    )


def test_rerun_rebuilds_changed_source_and_rejects_unversioned_source(spark, tmp_path):
    def run_and_count_loans(source) -> int:
        return (
            finance.finance_run(
                spark, source, out_dir=str(tmp_path / "out"), reports=["portfolio"]
            )
            .first()
            .loans
        )

    source_dir = write_source(
        tmp_path / "source", contratos=[make_loan(1), make_loan(322)]
    )
    assert run_and_count_loans(source_dir) == 1
    write_source(
        tmp_path / "source", contratos=[make_loan(1), make_loan(2), make_loan(3)]
    )
    with pytest.raises(ValueError, match="Snapshot"):
        run_and_count_loans(Ledger(spark, source_dir).table)
    assert run_and_count_loans(source_dir) == 3
    assert (
        Ledger(spark, Snapshot(Ledger(spark, source_dir).table, "monday")).source_id
        == "monday"
    )


def test_vintage_report_ignores_payments_after_cutoff_and_is_rebuilt_when_missing(
    spark, tmp_path
):
    paid_after_cutoff = make_installment(
        1, 1, "2025-01-10", "2025-02-15", importepago=100, capitalpendiente=900
    )
    source = write_source(
        tmp_path, contratos=[make_loan(1)], cuotas=[paid_after_cutoff]
    )
    report_dir = tmp_path / "vintage_pi_report"
    for archive_name in ("first", "second"):
        finance.finance_run(
            spark, source, out_dir=str(tmp_path), reports=["vintage_pi"]
        )
        (amounts,) = read_csv_rows(report_dir / "2025-08-05_ESP", "vintage_p_i_money")
        assert (amounts["1-30d"], amounts["Recovery"]) == ("1000.00", "0.00")
        report_dir.rename(tmp_path / archive_name)


def test_month_end_close_matches_published_tape_and_builds_it_once(
    spark, awkward, tmp_path
):
    month_end_close(spark, awkward, out_dir=str(tmp_path))
    tape_mtimes = get_modified_times(tmp_path / "collections_tape")
    report_rows = month_end_close(spark, awkward, out_dir=str(tmp_path)).collect()
    assert get_modified_times(tmp_path / "collections_tape") == tape_mtimes

    tape_df = spark.read.parquet(str(tmp_path / "collections_tape" / "2025-08-05_ESP"))
    book_rows = (
        tape_df.filter("eom_status IS NOT NULL")
        .select("ym", "eom_status", "eom_balance")
        .collect()
    )
    capital_flows = Counter()
    for move in run_sql(
        awkward, with_shared_terms("SELECT * FROM monthly_moves")
    ).to_pylist():
        capital_flows.update(
            {
                (move["ym"], direction, move[f"status_{direction}"]): move["capital"]
                for direction in ("in", "out")
            }
        )
    stock_by_month = {
        int(row["ym"]): row
        for row in read_csv_rows(
            tmp_path / "status_pack", "total_accumulated_by_status"
        )
    }
    assert (
        len(report_rows)
        == len({(row.ym, row.status_group) for row in report_rows})
        == 6 * len(stock_by_month)
        == 6 * 50
    )
    for row in report_rows:
        balances = [
            balance
            for ym, status, balance in book_rows
            if ym == row.ym and status in STATUS_SETS[row.status_group]
        ]
        active_total = sum(
            balance
            for ym, status, balance in book_rows
            if ym == row.ym and status in ACTIVE_STATUSES
        )
        assert (row.loans, row.capital, row.total_capital) == (
            len(balances),
            float(sum(balances)),
            float(active_total),
        )
        assert float(stock_by_month[row.ym]["total_capital"]) == row.total_capital
        assert row.capital_share == pytest.approx(
            float(active_total and sum(balances) / active_total)
        )
        shares = [
            float(
                active_total
                and round(
                    capital_flows[row.ym, direction, row.status_group] / active_total, 4
                )
            )
            for direction in ("in", "out")
        ]
        expected = [None, None] if row.status_group in ("APL", "CPS") else shares
        assert [row.in_capital_share, row.out_capital_share] == expected


def test_payoff_only_run_skips_portfolio_build(spark, awkward, tmp_path):
    assert finance.finance_run(
        spark, awkward, out_dir=str(tmp_path), reports=["payoff"]
    ).isEmpty()
    assert {path.name for path in tmp_path.iterdir()} == {
        "finance_run",
        "payoff_vintage",
    }


@pytest.mark.parametrize("reports", [[], ["portfolio", "horoscope"]], ids=str)
def test_invalid_reports_are_rejected_before_writing_output(
    spark, awkward, tmp_path, reports
):
    with pytest.raises(ValueError, match="reports must be"):
        finance.finance_run(spark, awkward, out_dir=str(tmp_path), reports=reports)
    assert not list(tmp_path.iterdir())


def test_steps_rerun_when_parameters_change(spark, awkward, tmp_path):
    calls = []
    for parameters in ("a", "a", "b", "a"):
        finance.RunLog(Ledger(spark, awkward), str(tmp_path), (parameters,)).once(
            "step", lambda: calls.append(1)
        )
    assert len(calls) == 3


@pytest.mark.parametrize("mode", ["append", "fail"])
def test_delivery_is_idempotent_when_completion_marker_is_missing(
    spark, awkward, tmp_path, mode
):
    destination = Destination("parquet", str(tmp_path / "out"), mode=mode)

    def deliver(marker_dir: str, parameters: str) -> int:
        run_log = finance.RunLog(
            Ledger(spark, awkward), str(tmp_path / marker_dir), (parameters,)
        )
        finance.deliver_idempotently(spark.range(3), "rows", destination, run_log)
        return destination.read(spark.range(0), "rows", DEFAULT_POLICY).count()

    assert deliver("first", "run") == deliver("markers lost", "run") == 3
    if mode == "append":
        assert deliver("first", "another run") == 6
    else:
        with pytest.raises(AlreadyPublishedError):
            deliver("first", "another run")


def test_table_overwritten_by_another_run_is_redelivered(spark, awkward, tmp_path):
    destination = Destination("table", str(tmp_path), "shared_tape")
    for run_name, row_count in (("january", 1), ("february", 2), ("january", 1)):
        run_log = finance.RunLog(
            Ledger(spark, awkward), str(tmp_path / run_name), (run_name,)
        )
        assert (
            finance.deliver_idempotently(
                spark.range(row_count), "rows", destination, run_log
            ).count()
            == row_count
        )
