"""Edge-case tests for the risk, funding, audit and forecast reports, with hand-calculated expected values.

All customers and provinces are synthetic test data.
"""

from __future__ import annotations

from datetime import date

import pytest

from lendlake import jobs
from lendlake.policy import DEFAULT_POLICY
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


def make_ownership_transfer(
    loan_id: int, transferred_at: str | None, owner_id: int | None
) -> dict:
    return {
        "id_contrato": loan_id,
        "fecha_entrada": transferred_at,
        "p2p_nuevo": owner_id,
    }


def test_loss_provision_uses_only_past_data_and_backtests_next_12_months(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        contratos=[make_loan(1, "2023-01-10"), make_loan(2, "2023-01-10", amount=3000)],
        logs_contratos=[
            make_log_row(1, 1, "2024-02-10", "PL", "IMP", capitalpendiente=800)
        ],
        cuotas=[
            make_installment(n, 1, day, day, importepago=200)
            for n, day in enumerate(("2024-02-10", "2024-03-31"))
        ],
        coches_vendidos=[
            {
                "id": 1,
                "idcontratos": 1,
                "fechapagoefectivo": "2024-04-01",
                "importe": 900,
            }
        ],
    )
    assert collect_sorted_rows(
        jobs.loss_provision(spark, source).filter(
            "ym <= 202302 OR ym BETWEEN 202401 AND 202404"
        )
    ) == [
        (202301, "PL", 2, 4000, 0, 1, 0, 0),
        (202302, "PL", 2, 4000, 0, 1, 0, 1000),
        (202401, "PL", 2, 4000, 0, 1, 0, 1000),
        (202402, "PL", 1, 3000, 0.25, 1, 750, 0),
        (202403, "PL", 1, 3000, 2 / 6, 0.75, 750, None),
        (202404, "PL", 1, 3000, 3 / 8, 0, 0, None),
    ]


def test_mx_cancellation_waterfall_allocates_to_debt_then_accrued_service_fees(
    spark, tmp_path
):
    payoffs = {
        1: ("2024-11-16", 1100),
        2: ("2024-12-16", 1100),
        3: ("2024-10-20", 1008),
        4: ("2024-12-01", 1010),
    }
    installments = [
        make_installment(
            n,
            7,
            "2024-11-01",
            day,
            estado="5",
            pagocancelacion=amount,
            cuotaservicios=20.01,
        )
        for n, (day, amount) in payoffs.items()
    ]
    installments.append(
        make_installment(
            5,
            7,
            "2024-12-01",
            "2024-12-20",
            estado="5",
            pagocancelacion=960,
            cuotaservicios=20,
        )
    )
    source = write_source(
        tmp_path,
        contratos_mx=[make_loan(7, comisionapertura=50)],
        cuotas_mx=installments,
    )
    assert collect_sorted_rows(
        jobs.cancellation_waterfall_mx(spark, source).drop("loan_id")
    ) == [
        (1, 1100, 0.5, 950, 50, 8, 10, 1.6, 69.31, 11.09, False),
        (2, 1100, 1.5, 950, 50, 8, 50.02, 8, 29.29, 4.69, False),
        (3, 1008, 0, 950, 50, 8, 0, 0, 0, 0, True),
        (4, 1010, 1, 950, 50, 8, 2, 0, 0, 0, False),
        (5, 960, 0, 950, 10, 0, 0, 0, 0, 0, True),
    ]
    with pytest.raises(ValueError, match="Mexican rules"):
        jobs.cancellation_waterfall_mx(spark, source, DEFAULT_POLICY)


def test_buy_back_selects_only_open_externally_funded_loans_over_90_days_past_due(
    spark, tmp_path
):
    installments = [
        make_installment(
            n, n, "2024-11-02" if n == 2 else "2024-11-01", importecuota=100
        )
        for n in range(1, 6)
    ]
    installments += [
        make_installment(6, 1, "2025-01-31", "2025-02-01", importecuota=20),
        make_installment(7, 1, "2024-10-15", "2025-01-31", importecuota=3),
        make_installment(8, 1, "2024-10-15", estado="5", importecuota=3),
    ]
    transfers = [
        make_ownership_transfer(n, "2025-01-31 12:00", owner_id)
        for n, owner_id in {1: 2, 2: 2, 3: 1, 4: 2, 5: 4}.items()
    ]
    source = write_source(
        tmp_path,
        contratos=[make_loan(n) for n in range(1, 6)],
        cuotas=installments,
        logs_p2p=[*transfers, make_ownership_transfer(1, "2025-02-01", 1)],
        logs_contratos=[
            make_log_row(1, 4, "2025-01-31", "PL", "CS"),
            make_log_row(2, 1, "2025-02-01", "PL", "CS"),
        ],
    )
    assert collect_sorted_rows(jobs.buy_back_candidates(spark, source)) == [
        (1, "SPV One", "PL", 91, 2, 120)
    ]


def test_stratification_floors_buckets_and_excludes_null_rates_from_weighted_average(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        contratos=[
            make_loan(
                1,
                amount=100,
                idclientes=1,
                coche_tasacion=50,
                numcuotas=12,
                tipo_interes=10,
            ),
            make_loan(
                2,
                amount=300,
                idclientes=1,
                coche_tasacion=1001,
                numcuotas=12,
                tipo_interes=20,
            ),
            make_loan(3, amount=600, coche_tasacion=0, numcuotas=12),
            make_loan(4, idclientes=1),
        ],
        clientes=[
            {
                "id": 1,
                "def_fechanacimiento": "1995-07-09",
                "sueldo_neto": 999.99,
                "def_provincia": "Norte ",
            }
        ],
        logs_contratos=[make_log_row(1, 4, "2025-01-31", "PL", "Impairment")],
    )
    known_metrics = (2, 400, 0.4, 17.5)
    unknown_bucket = ("unknown", 1, 600, 0.6, None)
    assert collect_sorted_rows(jobs.portfolio_stratification(spark, source)) == [
        ("age", "30", *known_metrics),
        ("age", *unknown_bucket),
        ("ltv", "20", 1, 300, 0.3, 20),
        ("ltv", "70", 1, 100, 0.1, 10),
        ("ltv", *unknown_bucket),
        ("province", "Norte ", *known_metrics),
        ("province", *unknown_bucket),
        ("salary", "500", *known_metrics),
        ("salary", *unknown_bucket),
        ("term", "12", 3, 1000, 1, 17.5),
    ]


def test_ownership_history_orders_by_timestamp_then_owner_and_ends_on_run_date(
    spark, tmp_path
):
    tied_transfers = [
        make_ownership_transfer(1, "2025-07-01 10:00", owner_id)
        for owner_id in (None, 2, 2)
    ]
    source = write_source(
        tmp_path,
        logs_p2p=[
            make_ownership_transfer(1, "2025-07-31", 1),
            *tied_transfers,
            make_ownership_transfer(1, None, 3),
        ],
    )
    assert collect_sorted_rows(jobs.ownership_history(spark, source)) == [
        (1, 1, 2, "SPV One", date(2025, 7, 1), date(2025, 7, 1), 0, False),
        (1, 2, None, None, date(2025, 7, 1), date(2025, 7, 31), 30, False),
        (1, 3, 1, "Cartera propia", date(2025, 7, 31), date(2025, 8, 5), 5, True),
    ]


def test_concentration_reports_top_20_as_share_of_all_borrowers(spark, tmp_path):
    loans = [make_loan(n, amount=100, idclientes=n) for n in range(1, 23)]
    source = write_source(
        tmp_path,
        contratos=[
            *loans,
            make_loan(30, amount=300, idclientes=22),
            make_loan(31, amount=9000),
        ],
    )
    top_borrowers = collect_sorted_rows(jobs.borrower_concentration(spark, source))
    assert [row[0] for row in top_borrowers] == [202412] * 20 + [202503] * 20 + [
        202506
    ] * 20
    assert top_borrowers[:2] == [
        (202412, 1, 22, 2, 400, 0.16, 0.16),
        (202412, 2, 1, 1, 100, 0.04, 0.2),
    ]
    assert top_borrowers[19] == (202412, 20, 19, 1, 100, 0.04, pytest.approx(0.92))


def test_agreement_performance_counts_redefaults_1_to_365_days_after_signing(
    spark, tmp_path
):
    agreements = [
        (1, "2023-01-01", 2),
        (1, "2023-06-01", 1),
        (1, "2023-03-01", 3),
        (2, "2023-03-01", 1),
        (3, None, 1),
    ]
    default_events = [(1, "2024-02-29"), (2, "2023-03-01"), (2, "2024-03-01")]
    source = write_source(
        tmp_path,
        contratos_acuerdos=[
            {
                "id": n,
                "idcontratos": loan_id,
                "fechaalta": day,
                "estado": state,
                "importe": 10**n,
            }
            for n, (loan_id, day, state) in enumerate(agreements)
        ],
        cuotas_acuerdos=[
            make_installment(
                1, 2, "2025-07-31", "2025-07-31", importecuota=100, importepago=100
            ),
            make_installment(
                2, 2, "2025-07-01", "2025-07-02", importecuota=100, importepago=-30
            ),
            make_installment(
                3, 3, "2025-07-01", "2025-08-01", importecuota=100, importepago=100
            ),
            make_installment(
                4, 3, "2025-08-01", "2025-07-01", importecuota=100, pagocancelacion=80
            ),
        ],
        logs_contratos=[
            make_log_row(n, loan_id, day, "RPL", "NPL")
            for n, (loan_id, day) in enumerate(default_events)
        ],
    )
    assert collect_sorted_rows(jobs.agreement_performance(spark, source)) == [
        (2023, 1, 2, 1100, 200, 150, 0.75, 1),
        (2023, 2, 1, 10, 0, 0, 0, 1),
    ]


def test_roll_rates_bucket_by_oldest_unpaid_installment_unless_status_overrides(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        contratos=[make_loan(n, "2025-05-10") for n in (1, 2, 3, 4)],
        cuotas=[
            make_installment(1, 1, "2025-06-24"),
            make_installment(2, 2, "2025-06-24", "2025-07-31"),
            make_installment(3, 3, "2025-06-25", "2025-08-01"),
        ],
        logs_contratos=[
            make_log_row(1, 4, "2025-06-30", "PL", "CPL"),
            make_log_row(2, 4, "2025-07-01", "CPL", "IMP"),
        ],
    )
    assert collect_sorted_rows(jobs.delinquency_roll_rates(spark, source)) == [
        (202506, "Current", "1-30d", 2, 0.5),
        (202506, "Current", "Current", 1, 0.25),
        (202506, "Current", "Restructured", 1, 0.25),
        (202507, "1-30d", "31-60d", 1, 0.5),
        (202507, "1-30d", "Current", 1, 0.5),
        (202507, "Current", "31-60d", 1, 1),
        (202507, "Restructured", "Written off", 1, 1),
    ]


def test_integrity_audit_distinguishes_null_from_orphaned_foreign_keys(spark, tmp_path):
    transfers = [
        make_ownership_transfer(loan_id, None, owner_id)
        for loan_id, owner_id in [(1, None)] * 4 + [(8, 1), (8, 1), (9, 77)]
    ]
    status_log = [make_log_row(1, 1, "2025-01-01", None, "npl")] * 2
    source = write_source(
        tmp_path,
        contratos=[make_loan(1)],
        logs_p2p=transfers,
        logs_contratos=status_log,
    )
    audit_rows = collect_sorted_rows(jobs.source_integrity_audit(spark, source))
    assert len(audit_rows) == 10 and [row for row in audit_rows if any(row[1:])] == [
        ("contratos.idclientes", 1, 1, 0, 0, 0),
        ("logs_contratos.id_contrato", 2, 0, 0, 0, 2),
        ("logs_contratos.nuevo_estadov2", 2, 0, 2, 1, 2),
        ("logs_p2p.id_contrato", 7, 0, 3, 2, 4),
        ("logs_p2p.p2p_nuevo", 7, 4, 1, 1, 2),
    ]


def test_payment_audit_allows_two_cent_tolerance_and_requires_payment_before_reversal(
    spark, tmp_path
):
    amounts_due = {"importecuota": 100, "cuotacapital": 90}
    installments = [
        make_installment(
            1,
            1,
            "2024-11-01",
            "2024-11-01",
            **amounts_due,
            cuotaseguro=10.02,
            importepago=99.98,
            capitalpendiente=9,
        ),
        make_installment(
            2,
            1,
            "2024-12-01",
            "2024-12-01",
            **amounts_due,
            cuotaseguro=10.03,
            importepago=99.97,
        ),
        make_installment(
            3, 1, "2025-01-01", "2024-11-01", importepago=-99.98, capitalpendiente=9.01
        ),
        make_installment(
            4, 1, "2025-01-01", "2024-11-30", importepago=-99.97, capitalpendiente=9.01
        ),
    ]
    assert collect_sorted_rows(
        jobs.payment_audit(spark, write_source(tmp_path, cuotas=installments))
    ) == [
        (2, "components_differ", 1, 0.03),
        (2, "paid_short", 1, 0.03),
        (3, "balance_rises", 1, 0.01),
        (4, "unmatched_reversal", 1, -99.97),
    ]


def test_runoff_forecast_applies_product_level_payment_rate_to_performing_loans(
    spark, tmp_path
):
    components = {
        "cuotacapital": 100,
        "cuotainteres": 30,
        "gastoapertura": 6,
        "cuotaservicios": 4,
    }
    payment_history = [
        ("2024-02-01", "2025-01-31"),
        ("2025-01-31", "2025-02-01"),
        ("2024-06-01", None),
        ("2024-07-01", None),
    ]
    installments = [
        make_installment(n, 2, due_date, paid_date)
        for n, (due_date, paid_date) in enumerate(
            [*payment_history, ("2024-01-31", "2024-01-31")]
        )
    ]
    installments += [
        make_installment(5, 1, "2024-12-01", "2024-12-01", estado="5"),
        make_installment(6, 1, "2025-02-01", "2025-02-01", **components),
        make_installment(7, 1, "2025-02-15", **components),
        make_installment(8, 1, "2025-03-01", "2025-01-31", **components),
        make_installment(9, 2, "2025-02-01", **components),
    ]
    status_log = [make_log_row(1, 2, "2025-01-31", "PL", "NPL")]
    source = write_source(
        tmp_path,
        contratos=[make_loan(1), make_loan(2, "2024-01-01")],
        cuotas=installments,
        logs_contratos=status_log,
    )
    assert jobs.revenue_runoff_forecast(
        spark, source
    ).isEmpty(), "a loan that was never logged is not known to perform"
    status_log.append(make_log_row(2, 1, "2024-10-10", None, "PL"))
    source = write_source(
        tmp_path,
        contratos=[make_loan(1), make_loan(2, "2024-01-01")],
        cuotas=installments,
        logs_contratos=status_log,
    )
    assert collect_sorted_rows(jobs.revenue_runoff_forecast(spark, source)) == [
        (3, 202502, 1, 200, 80, 0.25, 20)
    ]


def test_vintage_forecast_applies_development_factors_from_older_vintages(
    spark, tmp_path
):
    payments = [
        (5, "2025-04-01", 100),
        (5, "2025-06-30", 100),
        (5, "2025-07-01", 50),
        (6, "2025-06-15", 300),
    ]
    payments += [(6, "2025-07-31", 100), (7, "2025-07-15", 40), (7, "2025-08-01", 999)]
    source = write_source(
        tmp_path,
        contratos=[make_loan(month, f"2025-0{month}-10") for month in (5, 6, 7)],
        cuotas=[
            make_installment(n, loan_id, day, day, importepago=amount)
            for n, (loan_id, day, amount) in enumerate(payments)
        ],
    )
    assert collect_sorted_rows(
        jobs.vintage_completion_forecast(spark, source).filter("period IN (1, 2, 60)")
    ) == [
        (202505, 1, True, 200),
        (202505, 2, True, 250),
        (202505, 60, False, 250),
        (202506, 1, True, 400),
        (202506, 2, False, 500),
        (202506, 60, False, 500),
        (202507, 1, False, 60),
        (202507, 2, False, 75),
        (202507, 60, False, 75),
    ]
