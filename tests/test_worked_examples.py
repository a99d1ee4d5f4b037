"""Test business rules against values calculated by hand, independently of the jobs and their SQL."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from lendlake import jobs
from lendlake.risk import returns
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


def test_live_segment_slicing_handles_all_five_cases(spark, tmp_path):
    """Each schedule is encoded as a list of due days in March; negative values mark unpaid installments."""
    schedules_by_case = {
        "only": [[1, -5, -9]],
        "clean, then last": [[1, -5, -9], [-4, -8]],
        "overrun, then last": [[1, 6, -9], [-4, -8]],
        "overrun after clean": [[1, -20], [3, 12, -15], [-10, -14]],
        "overrun after overrun": [[1, 6, -20], [-3, -8, 12, -15], [-10, -14]],
    }
    expected_days = {
        "only": [1, 5, 9],
        "clean, then last": [1, 4, 8],
        "overrun, then last": [1, 6, 8],
        "overrun after clean": [1, 3, 12, 14],
        "overrun after overrun": [1, 6, 8, 14],
    }
    tables = defaultdict(
        list, contratos=[make_loan(n) for n in range(len(schedules_by_case))]
    )
    for loan_id, schedules in enumerate(schedules_by_case.values()):
        for schedule_index, days in enumerate(schedules):
            parent_id = 10 * loan_id + schedule_index if schedule_index else loan_id
            tables["contratos_acuerdos"] += (
                [{"id": parent_id, "idcontratos": loan_id, "estado": 1}]
                if schedule_index
                else []
            )
            for day in days:
                due_date = date(2025, 3, abs(day))
                row = make_installment(
                    100 * loan_id + abs(day),
                    parent_id,
                    due_date,
                    due_date if day > 0 else None,
                )
                tables["cuotas_acuerdos" if schedule_index else "cuotas"].append(row)
    actual = collect_sorted_rows(
        jobs.live_segment_slicing(spark, write_source(tmp_path, **tables)),
        "installment_id",
    )
    assert actual == [
        (100 * loan_id + day,)
        for loan_id, days in enumerate(expected_days.values())
        for day in days
    ]


def test_transition_to_loss_reserve_is_not_recovery_or_new_default(spark, tmp_path):
    transitions = [
        (1, "IMP", "NPL", 100),
        (1, "NPL", "LLR", 90),
        (2, "IMP", "NPL", 20),
        (3, "PL", "NPL", 7),
        (4, "LLR", "NPL", 3),
        (5, "NPL", "IMP", 500),
    ]
    log_rows = [
        make_log_row(
            n,
            loan_id,
            f"2025-01-1{n} 09:00",
            from_status,
            to_status,
            capitalpendiente=balance,
        )
        for n, (loan_id, from_status, to_status, balance) in enumerate(transitions)
    ]
    source = write_source(tmp_path, logs_contratos=log_rows)

    def get_january_metrics(job, *metrics: str) -> list[tuple]:
        row = job(spark, source).filter("ym = 202501").first()
        return [(row[f"{name}_cases"], row[f"{name}_capital"]) for name in metrics]

    npl_metrics = get_january_metrics(
        jobs.npl_flow_report, "in", "exception", "recovered_imp", "new_npl"
    )
    assert npl_metrics == [(4, 130), (1, 100), (1, 20), (1, 7)]
    assert get_january_metrics(jobs.imp_flow_report, "new", "recovered", "net") == [
        (1, 500),
        (2, 120),
        (0, 480),
    ]
    assert (
        jobs.imp_flow_report(spark, source).filter("ym = 202506").first().imp_t12m
        == 480
    )


def test_cancellation_context_uses_previous_installment_or_falls_back_to_loan(
    spark, tmp_path
):
    terms = {"comisionapertura": 50, "comision_amortizacion": 0.5}
    payoff = {"estado": "5", "pagocancelacion": 990}
    source = write_source(
        tmp_path,
        contratos=[
            make_loan(1, "2024-10-10", **terms),
            make_loan(2, "2024-10-10", **terms),
        ],
        cuotas=[
            make_installment(1, 1, "2024-11-10", "2024-10-15", **payoff),
            make_installment(
                2, 2, "2024-11-10", capitalpendiente=900, capitalpendiente_sga=860
            ),
            make_installment(3, 2, "2024-12-10", "2024-11-16", **payoff),
        ],
    )
    assert collect_sorted_rows(jobs.cancellation_context(spark, source)) == [
        (1, 1, 990, date(2024, 10, 10), 1, 5, 1000, 950, 50, 4.75),
        (3, 2, 990, date(2024, 11, 10), 0, 6, 900, 860, 40, 4.3),
    ]


@pytest.fixture
def handed_over(tmp_path) -> str:
    """Create a loan of 1000 transferred to owner 1 in October and owner 2 on 5 December, written off for January."""
    pay_dates = ["2024-10-11", "2024-11-12", "2024-12-05", "2024-12-06"]
    return write_source(
        tmp_path,
        contratos=[make_loan(1, "2024-09-10")],
        cuotas=[
            make_installment(n, 1, day, day, capitalpendiente=900 - 100 * n)
            for n, day in enumerate(pay_dates)
        ],
        logs_p2p=[
            {"id_contrato": 1, "fecha_entrada": "2024-10-12 23:00", "p2p_nuevo": 1},
            {"id_contrato": 1, "fecha_entrada": "2024-12-05 00:00", "p2p_nuevo": 2},
        ],
        logs_contratos=[
            make_log_row(1, 1, "2025-01-09", "PL", "IMP"),
            make_log_row(2, 1, "2025-02-09", "IMP", "NPL"),
        ],
    )


def test_payment_on_transfer_date_is_attributed_to_previous_owner(spark, handed_over):
    owners = collect_sorted_rows(
        jobs.owner_on_payment_date(spark, handed_over), "installment_id", "owner"
    )
    assert owners == [
        (0, None),
        (1, "Cartera propia"),
        (2, "Cartera propia"),
        (3, "SPV One"),
    ]


def test_owner_book_rollforward(spark, handed_over):
    """Amount columns are opening, originated, transfers in and out, written off, reinstated, repaid and closing."""
    assert collect_sorted_rows(
        jobs.owner_book_rollforward(spark, handed_over).drop("owner")
    ) == [
        (-1, 202409, 0, 1000, 0, 0, 0, 0, 0, 1000),
        (-1, 202410, 1000, 0, 0, 1000, 0, 0, 0, 0),
        (1, 202410, 0, 0, 1000, 0, 0, 0, 100, 900),
        (1, 202411, 900, 0, 0, 0, 0, 0, 100, 800),
        (1, 202412, 800, 0, 0, 800, 0, 0, 0, 0),
        (2, 202412, 0, 0, 800, 0, 0, 0, 200, 600),
        (2, 202501, 600, 0, 0, 0, 600, 0, 0, 0),
        (2, 202502, 0, 0, 0, 0, 0, 600, 0, 600),
    ]


def test_yield_solver_raises_when_not_converged(spark, monkeypatch):
    cash_flows = "array((1 AS t, 0.5D AS value), (30 AS t, 0.9D AS value))"
    (factor,) = spark.sql(f"SELECT {returns.growth_factor_sql(cash_flows)}").first()
    assert 0.5 / factor + 0.9 / factor**30 == pytest.approx(1)
    monkeypatch.setattr(returns, "_NEWTON_STEPS", 1)
    with pytest.raises(Exception, match="did not converge"):
        spark.sql(f"SELECT {returns.growth_factor_sql(cash_flows)}").first()
