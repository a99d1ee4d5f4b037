"""Boundary tests for reports on small datasets, with hand-calculated expected values.

Tax IDs, license plates and provinces are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from lendlake import jobs
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


def make_sale(sale_id: int, loan_id: int, sale_date: str, price, **columns) -> dict:
    dates = {"fechaalta": sale_date, "fechapagoefectivo": sale_date}
    return {
        "id": sale_id,
        "idcontratos": loan_id,
        "idclientes": 1,
        "importe": price,
        **dates,
        **columns,
    }


def make_sale_cost(
    sale_id: int, cost_type: int, amount, name: str | None = "known"
) -> dict:
    return {
        "idcoches_vendidos": sale_id,
        "idtipo": cost_type,
        "tipo": name,
        "importe": amount,
    }


def make_payoff(row_id: int, loan_id: int, pay_date: str, amount=700) -> dict:
    return make_installment(
        row_id, loan_id, pay_date, pay_date, estado="5", pagocancelacion=amount
    )


def test_collection_efficiency_caps_at_amount_due_and_includes_window_end_date(
    spark, tmp_path
):
    payments = {
        "2025-01-15": 120,
        "2025-01-16": 80,
        "2025-04-10": 100,
        "2025-04-11": 100,
        "2025-01-17": -100,
    }
    rows = [
        make_installment(n, 1, "2025-01-10", day, importecuota=100, importepago=amount)
        for n, (day, amount) in enumerate(payments.items())
    ]
    rows += [
        make_installment(7, 1, "2025-01-10", importecuota=100, estado="5"),
        make_installment(8, 1, "2025-05-01", importecuota=100),
        make_installment(9, 2, "2025-02-10", importecuota=100),
    ]
    source = write_source(
        tmp_path, contratos=[make_loan(1), make_loan(2, idproductos=13)], cuotas=rows
    )
    assert collect_sorted_rows(jobs.collection_efficiency(spark, source)) == [
        (0, 0, 5, 500, 100, 180, 280, 0.56),
        (3, 0, 4, 400, 100, 180, 280, 0.7),
        (3, 202501, 4, 400, 100, 180, 280, 0.7),
        (13, 0, 1, 100, 0, 0, 0, 0),
        (13, 202502, 1, 100, 0, 0, 0, 0),
    ]


def test_extension_ends_exposure_without_counting_as_prepayment(spark, tmp_path):
    source = write_source(
        tmp_path,
        contratos=[make_loan(n) for n in (1, 2, 3, 4)],
        cuotas=[
            make_payoff(1, 1, "2024-11-05"),
            make_payoff(2, 2, "2024-11-20"),
            make_installment(3, 3, "2024-12-10"),
        ],
        logs_contratos=[make_log_row(1, 2, "2024-11-20", "PL", "C33")],
    )
    speeds = collect_sorted_rows(
        jobs.prepayment_speed(spark, source),
        "ym",
        "exposed",
        "payoffs",
        "extensions",
        "annual_rate",
    )
    assert speeds == [
        (202410, 3, 0, 0, 0),
        (202411, 3, 1, 1, pytest.approx(0.992293)),
        (202412, 1, 0, 0, 0),
    ]


def test_owner_remittance_includes_first_day_payments_and_deducts_reversals(
    spark, tmp_path
):
    payments = {"2024-10-11": 100, "2024-10-12": 110, "2024-12-05": -40}
    rows = [
        make_installment(n, 1, day, day, importepago=amount)
        for n, (day, amount) in enumerate(payments.items())
    ]
    source = write_source(
        tmp_path,
        contratos=[make_loan(1)],
        cuotas=[*rows, make_payoff(9, 1, "2024-12-06")],
        logs_p2p=[
            {"id_contrato": 1, "fecha_entrada": "2024-10-12 23:00", "p2p_nuevo": 1},
            {"id_contrato": 1, "fecha_entrada": "2024-12-05 00:00", "p2p_nuevo": 2},
        ],
    )
    assert collect_sorted_rows(jobs.owner_remittance(spark, source)) == [
        (-1, 202410, None, 1, 100, 0, 0, 100),
        (1, 202410, "Cartera propia", 1, 110, 0, 0, 110),
        (1, 202412, "Cartera propia", 1, 0, -40, 0, -40),
        (2, 202412, "SPV One", 1, 0, 0, 700, 700),
    ]


def test_transition_matrix_deduplicates_rows_and_keeps_unknown_codes(spark, tmp_path):
    transitions = [
        (1, 1, "NPL", 10),
        (1, 1, "NPL", 10),
        (2, 1, "NPL", 20),
        (3, 2, "npl", None),
        (4, 3, "PL", 5),
    ]
    log_rows = [
        make_log_row(
            n, loan_id, "2025-01-09", "PL", to_status, capitalpendiente=balance
        )
        for n, loan_id, to_status, balance in transitions
    ]
    assert collect_sorted_rows(
        jobs.status_transition_matrix(
            spark, write_source(tmp_path, logs_contratos=log_rows)
        )
    ) == [
        (202501, "PL", "NPL", 2, 1, 30, 0.5),
        (202501, "PL", "PL", 1, 1, 5, 0.25),
        (202501, "PL", "unknown", 1, 1, 0, 0.25),
    ]


def test_write_off_exits_group_by_recorded_month_and_ignore_legacy_label(
    spark, tmp_path
):
    log_rows = [
        make_log_row(
            1, 1, "2025-03-01", "IMP", "NPL", capitalpendiente=10, fecha="2025-02-27"
        ),
        make_log_row(2, 2, "2025-03-31 23:59", "IMP", "IMP", capitalpendiente=5),
        make_log_row(3, 3, "2025-03-09", "Impairment", "NPL", capitalpendiente=99),
    ]
    report = collect_sorted_rows(
        jobs.imp_exit_report(spark, write_source(tmp_path, logs_contratos=log_rows))
    )
    assert len(report) == 55
    assert [row for row in report if row[2]] == [(202503, "MARCH", 2, 15)]


@pytest.fixture
def relapsed(tmp_path) -> str:
    """Create a loan that becomes non-performing in September, cures in November and returns to NPL in December."""
    log_rows = [
        make_log_row(1, 1, "2024-09-05", "PL", "NPL"),
        make_log_row(2, 1, "2024-09-20", "NPL", "C01", capitalpendiente=1),
        make_log_row(3, 1, "2024-10-05", "C01", "NPL", capitalpendiente=900),
        make_log_row(4, 1, "2024-11-05", "NPL", "PL", capitalpendiente=800),
        make_log_row(5, 1, "2024-12-05", "PL", "NPL"),
    ]
    return write_source(
        tmp_path, contratos=[make_loan(1, "2024-08-10")], logs_contratos=log_rows
    )


def test_status_streak_resets_after_cure_and_is_capped_at_seven(spark, relapsed):
    months = [202409, 202410, 202412, *range(202501, 202508)]
    streaks = [1, 2, 1, 2, 3, 4, 5, 6, 7, 7]
    assert collect_sorted_rows(
        jobs.status_streak_report(spark, relapsed), "ym", "streak"
    ) == list(zip(months, streaks))


def test_non_book_status_code_does_not_split_spell(spark, relapsed):
    assert collect_sorted_rows(jobs.status_spell_history(spark, relapsed)) == [
        (1, 1, "NPL", date(2024, 9, 5), date(2024, 11, 5), "PL", 61, 2, 900),
        (1, 2, "PL", date(2024, 11, 5), date(2024, 12, 5), "NPL", 30, 1, 800),
        (1, 3, "NPL", date(2024, 12, 5), None, None, None, 1, None),
    ]


@pytest.fixture
def sold_cars(tmp_path) -> str:
    """Create January car sales: two for loan 1, one for loan 2 (VAT cost only) and one for loan 3 (unknown cost)."""
    return write_source(
        tmp_path,
        clientes=[
            {"id": 1, "def_provincia": "Norte"},
            {"id": 2, "def_provincia": "norte"},
        ],
        coches_vendidos=[
            make_sale(1, 1, "2025-01-20", None, capitalpendiente=800),
            make_sale(2, 1, "2025-01-05", 500, capitalpendiente=300),
            make_sale(3, 2, "2025-01-05", 400, idclientes=2),
            make_sale(4, 3, "2025-01-05", 400),
        ],
        coches_vendidos_costes=[
            *(
                make_sale_cost(1, 2, 30),
                make_sale_cost(1, 2, 30),
                make_sale_cost(1, 9, 99),
                make_sale_cost(2, 11, -5),
            ),
            *(make_sale_cost(3, 10, 70), make_sale_cost(4, 1, 10, name=None)),
        ],
    )


def test_sale_costs_exclude_handling_and_vat_and_keep_duplicates(spark, sold_cars):
    assert collect_sorted_rows(jobs.sale_cost_collapse(spark, sold_cars)) == [
        (1, 202501, 1, 500, 800, None, 55, "11,2", None)
    ]


def test_province_report_counts_distinct_loans_without_normalizing_names(
    spark, sold_cars
):
    assert collect_sorted_rows(jobs.sold_cars_by_province(spark, sold_cars)) == [
        ("Norte", 1, 50),
        ("norte", 1, 50),
    ]


def test_vat_is_split_from_fees_within_and_after_grace_period(spark, tmp_path):
    payments = [
        ("2024-11-16", 111.6),
        ("2024-11-15", 105.8),
        ("2024-11-15", 90),
        ("2024-11-16", 88.4),
    ]
    rows = [
        make_installment(
            n,
            1,
            "2024-11-10",
            day,
            importecuota=100,
            importepago=amount,
            cuota_intereses_iva=2,
        )
        for n, (day, amount) in enumerate(payments)
    ]
    assert collect_sorted_rows(
        jobs.vat_carve_out(
            spark, write_source(tmp_path, contratos=[make_loan(1)], cuotas=rows)
        )
    ) == [
        (-1, 0, 1, "late", 11.6, 10, 1.6, 2),
        (-1, 1, 1, "extra", 5.8, 5, 0.8, 2.8),
        (-1, 3, 1, "late", -11.6, -10, -1.6, 2),
    ]


def test_shortfall_above_two_cents_is_deducted_from_service_fee_and_vat(
    spark, tmp_path
):
    components = {
        "cuotacapital": 60,
        "cuotainteres": 20,
        "cuotaservicios": 30,
        "cuotaserviciosiva": 6.3,
    }
    rows = [
        make_installment(
            1, 1, "2024-11-10", "2024-11-10", importepago=104.2, **components
        ),
        make_installment(
            2, 1, "2024-12-10", "2024-12-10", importepago=116.28, **components
        ),
    ]
    rebalanced_df = jobs.short_payment_rebalance(
        spark, write_source(tmp_path, contratos=[make_loan(1)], cuotas=rows)
    )
    assert collect_sorted_rows(rebalanced_df) == [
        (1, date(2024, 11, 10), 104.2, 116.3, 12.1, 20, 4.2)
    ]


@pytest.fixture
def written_off(tmp_path) -> str:
    """Create loan 1 (written off at 800 on 10 December, then one payment and two car sales) and performing loan 2."""
    return write_source(
        tmp_path,
        contratos=[make_loan(1), make_loan(2, amount=3000)],
        cuotas=[
            make_installment(
                1, 1, "2024-11-10", "2024-12-10", importepago=100, capitalpendiente=800
            ),
            make_installment(
                2, 1, "2024-12-10", "2025-01-20", importepago=50, capitalpendiente=300
            ),
        ],
        logs_contratos=[
            make_log_row(1, 1, "2025-01-02", "NPL", "IMP", capitalpendiente=750),
            make_log_row(
                2,
                1,
                "2025-01-03",
                "NPL",
                "IMP",
                capitalpendiente=800,
                fecha="2024-12-10",
            ),
        ],
        coches_vendidos=[
            make_sale(1, 1, "2025-01-25", 310),
            make_sale(2, 1, "2025-01-20", 400, devolucion_exceso_venta=40),
        ],
        coches_vendidos_costes=[
            make_sale_cost(2, 1, 20),
            make_sale_cost(2, 9, 99),
            make_sale_cost(2, 10, 60),
        ],
    )


def test_loss_given_default_counts_only_recoveries_after_first_write_off(
    spark, written_off
):
    losses = collect_sorted_rows(jobs.loss_given_default(spark, written_off))
    assert losses == [(1, date(2024, 12, 10), 800, 50, 670, 20, 100, 0.125)]


def test_default_vintage_curve_is_cumulative(spark, written_off):
    curve = collect_sorted_rows(
        jobs.default_vintage_curves(spark, written_off),
        "period",
        "default_rate",
        "capital_rate",
    )
    assert curve == [
        (0, 0, 0),
        (1, 0, 0),
        *((period, 0.5, 0.2) for period in range(2, 10)),
    ]


def test_surplus_is_allocated_to_fee_only_for_first_sale(spark, written_off):
    assert collect_sorted_rows(jobs.collateral_sale_allocation(spark, written_off)) == [
        (1, 1, date(2025, 1, 25), 310, 310, 300, 0, 0),
        (2, 1, date(2025, 1, 20), 360, 300, 300, 0, 60),
    ]


def test_fully_paid_status_depends_only_on_last_installment(spark, tmp_path):
    source = write_source(
        tmp_path,
        contratos=[make_loan(n) for n in (1, 2, 3, 4)],
        cuotas=[
            make_installment(1, 1, "2024-11-10", numdelacuota=1),
            make_installment(2, 1, "2024-12-10", "2025-02-01", numdelacuota=2),
            make_installment(3, 2, "2024-12-10", "2025-02-02", numdelacuota=1),
        ],
        contratos_acuerdos=[
            {"id": 30, "idcontratos": 3, "estado": 1},
            {"id": 40, "idcontratos": 4, "estado": 2},
        ],
        cuotas_acuerdos=[
            make_installment(n, n, "2025-01-10", "2025-01-10", numdelacuota=6)
            for n in (30, 40)
        ],
    )
    assert collect_sorted_rows(jobs.fully_paid_loans(spark, source)) == [
        (1, True, False, 2),
        (3, False, True, 6),
    ]


def test_daily_collections_net_reversals_and_allocate_overpayment_to_interest(
    spark, tmp_path
):
    components = {
        "importecuota": 100,
        "cuotacapital": 60,
        "gastoapertura": 5,
        "cuotainteres": 23,
    }
    components |= {"cuotaservicios": 10, "cuotaserviciosiva": 2}
    source = write_source(
        tmp_path,
        contratos=[make_loan(1)],
        cuotas=[
            make_installment(
                1, 1, "2024-11-10", "2024-11-11", importepago=103, **components
            ),
            make_installment(
                2, 1, "2024-11-10", "2024-11-12", importepago=-100, **components
            ),
            make_payoff(3, 1, "2024-11-12"),
        ],
        coches_vendidos=[
            make_sale(1, 1, "2024-11-12", 400, devolucion_exceso_venta=40)
        ],
        coches_vendidos_costes=[make_sale_cost(1, 10, 60), make_sale_cost(1, 1, 20)],
    )
    assert collect_sorted_rows(jobs.daily_collections(spark, source)) == [
        (date(2024, 11, 11), 202411, 60, 5, 10, 26, 29, 2, 0, 0),
        (date(2024, 11, 12), 202411, -60, -5, -10, -23, -23, -2, 700, 300),
    ]


def test_extension_chains_link_only_extensions_for_same_customer(spark, tmp_path):
    origination_dates = {
        1: "2022-01-10",
        2: "2023-01-10",
        3: "2024-01-10",
        4: "2025-01-10",
    }
    loans = [
        make_loan(n, day, 100 * n, idclientes=7) for n, day in origination_dates.items()
    ]
    source = write_source(
        tmp_path,
        contratos=[*loans, make_loan(5, origination_dates[2], 500, idclientes=8)],
        cuotas=[make_payoff(n, n, origination_dates[n + 1]) for n in (1, 2, 3)],
        logs_contratos=[
            make_log_row(n, n, origination_dates[n + 1], "PL", "C33") for n in (1, 2)
        ],
    )
    assert collect_sorted_rows(jobs.extension_chains(spark, source)) == [
        (1, None, 1, 0, 100),
        (2, 1, 1, 1, 300),
        (3, 2, 1, 2, 600),
        (4, None, 4, 0, 400),
        (5, None, 5, 0, 500),
    ]


def test_borrowers_link_transitively_by_tax_id_and_plate_ignoring_blanks(
    spark, tmp_path
):
    tax_ids = {1: "x1", 2: " X1 ", 3: " ", 4: "", 5: "CAR9"}
    plates = {2: "car9", 3: "CAR9 ", 4: " ", 5: ""}
    source = write_source(
        tmp_path,
        clientes=[
            {"id": customer_id, "def_nifcif": tax_id}
            for customer_id, tax_id in tax_ids.items()
        ],
        contratos=[
            make_loan(customer_id, idclientes=customer_id, coche_matricula=plate)
            for customer_id, plate in plates.items()
        ],
    )
    assert collect_sorted_rows(jobs.connected_borrowers(spark, source)) == [
        *((customer_id, 1, 3, 2, 2000) for customer_id in (1, 2, 3)),
        (4, 4, 1, 1, 1000),
        (5, 5, 1, 1, 1000),
    ]


def test_portfolio_tracks_original_schedule_then_agreement_then_sale(spark, tmp_path):
    def make_principal_payment(
        row_id: int, parent_id: int, pay_date: str, principal: int, balance: int
    ) -> dict:
        amounts = dict.fromkeys(
            ("importecuota", "importepago", "cuotacapital"), principal
        )
        return make_installment(
            row_id, parent_id, pay_date, pay_date, capitalpendiente=balance, **amounts
        )

    source = write_source(
        tmp_path,
        contratos=[make_loan(1, "2024-08-10")],
        cuotas=[
            make_principal_payment(1, 1, "2024-09-10", 100, 900),
            make_principal_payment(2, 1, "2024-10-10", 100, 800),
        ],
        contratos_acuerdos=[{"id": 30, "idcontratos": 1, "estado": 1}],
        cuotas_acuerdos=[make_principal_payment(1, 30, "2024-12-10", 50, 750)],
        coches_vendidos=[
            make_sale(1, 1, "2025-02-01", 990),
            make_sale(2, 1, "2025-01-20", 780),
        ],
    )
    columns = (
        "ym",
        "segment",
        "segment_opening",
        "segment_recovered",
        "segment_remaining",
        "sale_fee",
    )
    assert collect_sorted_rows(jobs.portfolio_build(spark, source), *columns) == [
        (202408, -1, 1000, 0, 1000, 0),
        (202409, -1, 1000, 100, 900, 0),
        (202410, -1, 1000, 200, 800, 0),
        (202411, -1, 1000, 200, 800, 0),
        (202412, 30, 800, 50, 750, 0),
        (202501, 30, 800, 50, 750, 30),
        (202502, 30, 800, 50, 750, 0),
    ]
