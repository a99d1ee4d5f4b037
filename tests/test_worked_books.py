"""Boundary tests for loan book and tape business rules, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

from lendlake import jobs
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


def make_payment(
    row_id: int, loan_id: int, due_date: str, pay_date: str, amount_paid, **columns
) -> dict:
    """Build a payment row for an installment of 100: 70 principal, 10 origination fee and 20 interest."""
    components = {
        "importecuota": 100,
        "cuotacapital": 70,
        "gastoapertura": 10,
        "cuotainteres": 20,
    }
    return make_installment(
        row_id,
        loan_id,
        due_date,
        pay_date,
        importepago=amount_paid,
        **components | columns,
    )


def make_agreement(agreement_id: int, loan_id: int, state: int = 1) -> dict:
    return {"id": agreement_id, "idcontratos": loan_id, "estado": state}


def test_overpayment_is_interest_within_five_day_grace_period_then_late_fee(
    spark, tmp_path
):
    rows = [
        make_payment(1, 1, "2024-11-10", "2024-11-15", 107),
        make_payment(2, 1, "2024-12-10", "2024-12-16", 107),
        make_payment(3, 1, "2024-12-10", "2024-12-20", -107),
        make_payment(4, 1, "2025-01-10", "2025-01-10", 60, estado="4"),
        make_payment(5, 1, "2025-01-10", "2025-01-11", 0),
    ]
    buckets_df = jobs.payment_buckets(
        spark, write_source(tmp_path, contratos=[make_loan(1)], cuotas=rows)
    )
    assert collect_sorted_rows(
        buckets_df,
        "pay_date",
        "reversal",
        "amount",
        "principal",
        "interest",
        "late_fee",
    ) == [
        (date(2024, 11, 15), False, 107, 70, 27, 0),
        (date(2024, 12, 16), False, 107, 70, 20, 7),
        (date(2024, 12, 20), True, -107, -70, -20, 0),
    ]


def test_recovered_principal_cap_excludes_fee_only_for_new_style_loans(spark, tmp_path):
    payments = {"2024-11-10": 100, "2024-12-10": 100, "2024-12-20": -100}
    source = write_source(
        tmp_path,
        contratos=[make_loan(n, amount=130, comisionapertura=15) for n in (3318, 3319)],
        cuotas=[
            make_payment(10 * n + i, n, day, day, payments[day])
            for n in (3318, 3319)
            for i, day in enumerate(payments)
        ],
    )
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_rows(jobs.principal_recovered_running(spark, source))
    ] == [
        (3318, 70, 5, 60),
        (3318, 130, -5, 0),
        (3318, 70, 5, 60),
        (3319, 70, 5, 50),
        (3319, 115, -5, -5),
        (3319, 70, 5, 50),
    ]


def test_prepayment_applies_immediately_and_balance_increase_is_deferred_one_month(
    spark, tmp_path
):
    rows = [
        make_installment(1, 1, "2024-10-20", "2024-11-03", capitalpendiente=500),
        make_installment(2, 1, "2025-01-20", "2024-11-04", capitalpendiente=600),
        make_installment(3, 1, "2024-11-20", "2025-01-05", capitalpendiente=650),
        make_installment(4, 1, "2024-12-20", "2025-01-04", capitalpendiente=700),
    ]
    assert collect_sorted_rows(
        jobs.payment_timing_balance(
            spark, write_source(tmp_path, contratos=[make_loan(1)], cuotas=rows)
        )
    ) == [
        (1, 202410, "carried", 1000, 1000, False),
        (1, 202411, "on_time", 600, 600, False),
        (1, 202412, "carried", 600, 600, False),
        (1, 202501, "late", 700, 600, True),
        (1, 202502, "carried", 700, 700, False),
    ]


def test_rollforward_opens_agreement_at_start_date_balance_and_skips_void_agreements(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        contratos=[make_loan(1)],
        cuotas=[
            make_payment(1, 1, "2024-11-10", "2024-11-10", 100, capitalpendiente=920),
            make_payment(2, 1, "2024-12-10", "2024-12-10", 99, capitalpendiente=840),
            make_installment(3, 1, "2024-12-11", capitalpendiente=760),
        ],
        contratos_acuerdos=[make_agreement(5, 1, state=2), make_agreement(6, 1)],
        cuotas_acuerdos=[
            make_installment(1, 5, "2024-11-15"),
            make_installment(2, 6, "2024-12-10", pagocancelacion=900),
        ],
    )
    assert collect_sorted_rows(jobs.segment_principal_rollforward(spark, source)) == [
        (1, -1, 1, 2, 1000, 179, 821),
        (1, 6, 2, 2, 840, 900, 0),
    ]


def test_eligibility_reports_first_exclusion_reason_unless_loan_is_force_included(
    spark, tmp_path
):
    loans = [
        make_loan(1, "2017-01-01"),
        make_loan(2, "2025-02-01"),
        make_loan(3, "2025-02-02"),
        make_loan(4, None),
        make_loan(5, None, estado=2),
        make_loan(6, None, estado=2, idproductos=40),
        make_loan(108, None, estado=2, idproductos=40),
        make_loan(322),
    ]
    assert collect_sorted_rows(
        jobs.loan_eligibility(spark, write_source(tmp_path, contratos=loans))
    ) == [
        (1, "eligible", True, 201701),
        (2, "eligible", True, 202502),
        (3, "out_of_range", False, 202502),
        (4, "not_paid_out", False, None),
        (5, "void", False, None),
        (6, "other_product", False, None),
        (108, "forced", True, None),
        (322, "excluded", False, 202410),
    ]


def test_risk_flags_ignore_agreements_without_installments_and_legacy_impairment_label(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        contratos=[make_loan(1), make_loan(2)],
        contratos_acuerdos=[
            make_agreement(5, 1),
            make_agreement(6, 2),
            make_agreement(7, 2, state=2),
        ],
        cuotas_acuerdos=[
            make_installment(1, 5, "2025-01-10"),
            make_installment(2, 7, "2025-01-10"),
        ],
        coches_vendidos=[{"id": 1, "idcontratos": 1}],
        logs_contratos=[
            make_log_row(1, 1, "2024-11-01", "NPL", "Impairment"),
            make_log_row(2, 1, "2025-07-01", "LLR", "IMP"),
            make_log_row(3, 1, "2025-06-01", "PL", "IMP"),
            make_log_row(4, 2, "2024-11-01", "PL", "NPL"),
            make_log_row(5, 2, "2024-12-01", "NPL", "C33"),
        ],
    )
    assert collect_sorted_rows(jobs.loan_risk_flags(spark, source)) == [
        (1, "Restructured & Car Sold", 0, date(2025, 6, 1), False),
        (2, "Not Restructured", 1, None, True),
    ]


def test_transfer_on_first_of_month_sets_previous_month_end_owner(spark, tmp_path):
    transfers = [
        ("2025-04-10 09:00", 1),
        ("2025-05-01 23:59", 2),
        ("2025-05-01 23:59", 2),
        ("2025-07-02 00:00", 99),
    ]
    rows = [
        {"id_contrato": 1, "fecha_entrada": timestamp, "p2p_nuevo": owner}
        for timestamp, owner in [*transfers, (None, 3)]
    ]
    assert collect_sorted_rows(
        jobs.owner_at_month_end(spark, write_source(tmp_path, logs_p2p=rows))
    ) == [
        (1, 202504, 2, "SPV One", 2),
        (1, 202505, 2, "SPV One", 0),
        (1, 202506, 2, "SPV One", 0),
        (1, 202507, 99, None, 1),
    ]


def test_logged_status_takes_precedence_and_only_payment_in_due_month_cures(
    spark, tmp_path
):
    pay_dates = {
        "2024-11-10": "2024-11-28",
        "2024-11-11": "2024-12-05",
        "2025-01-10": "2025-01-31",
    }
    source = write_source(
        tmp_path,
        contratos=[make_loan(1, fechafinreal="2025-02-01")],
        cuotas=[
            make_installment(n, 1, due_date, pay_date)
            for n, (due_date, pay_date) in enumerate(pay_dates.items())
        ],
        logs_contratos=[
            make_log_row(1, 1, "2024-11-20", "PL", "NPL"),
            make_log_row(2, 1, "2025-02-01", "PL", "CPR"),
        ],
    )
    assert collect_sorted_rows(
        jobs.inferred_loan_status(spark, source), "ym", "status", "rule"
    ) == [
        (202410, "PL", "paid"),
        (202411, "NPL", "logged"),
        (202412, "NPL", "carried"),
        (202501, "PL", "paid"),
        (202502, "Amortized", "repaid"),
    ]


def test_status_changes_deduplicate_log_rows_and_order_repayment_last(spark, tmp_path):
    duplicate_row = make_log_row(1, 1, "2024-11-02", "PL", "NPL")
    log_rows = [
        duplicate_row,
        duplicate_row,
        make_log_row(2, 1, "2024-11-10", "NPL", "PL"),
        make_log_row(3, 1, "2024-11-20", "PL", "NPL"),
        make_log_row(4, 1, "2024-11-25", "NPL", "C01"),
        make_log_row(5, 1, "2024-12-05", "C01", "C01"),
        make_log_row(6, 1, "2025-01-20", "NPL", "C33"),
    ]
    source = write_source(
        tmp_path,
        contratos=[make_loan(1, fechafinreal="2025-01-03")],
        logs_contratos=log_rows,
    )
    assert collect_sorted_rows(jobs.monthly_status_changes(spark, source)) == [
        (1, 202411, "NPL", 2, False, 4),
        (1, 202412, None, None, False, 1),
        (1, 202501, "Amortized", 2, True, 2),
    ]


def test_vintage_caps_payoff_and_sale_collections_at_outstanding_principal(
    spark, tmp_path
):
    sale = {
        "id": 1,
        "idcontratos": 2,
        "fechapagoefectivo": "2025-02-01",
        "importe": 900,
        "capitalpendiente": 600,
    }
    source = write_source(
        tmp_path,
        contratos=[make_loan(1, "2025-01-05"), make_loan(2, "2025-01-06")],
        cuotas=[
            make_payment(1, 1, "2025-01-20", "2025-01-20", 60, estado="4"),
            make_payment(
                2, 1, "2025-02-20", "2025-02-01", 0, estado="5", pagocancelacion=500
            ),
            make_payment(3, 1, "2025-03-20", "2025-02-01", 0, estado="5"),
            make_payment(4, 2, "2025-01-20", "2024-01-20", 100),
            make_payment(5, 2, "2025-02-01", "2025-02-02", 100),
        ],
        coches_vendidos=[sale],
    )
    assert collect_sorted_rows(jobs.principal_vintage(spark, source)) == [
        (False, 202501, 0, 80, 2000, 1760),
        (False, 202501, 1, 160, 2000, 1760),
        (True, 202501, 0, 80, 2000, 1160),
        (True, 202501, 1, 760, 2000, 1160),
    ]


def test_extension_pays_origination_fee_outstanding_after_reversals(spark, tmp_path):
    def make_payment_history(loan_id: int) -> list[dict]:
        payments = [
            make_payment(10 * loan_id + i, loan_id, "2024-11-10", "2024-11-10", amount)
            for i, amount in enumerate((100, 100, -100))
        ]
        return [
            *payments,
            make_payment(
                10 * loan_id + 9,
                loan_id,
                "2024-12-10",
                "2024-12-01",
                0,
                estado="5",
                pagocancelacion=30,
            ),
        ]

    source = write_source(
        tmp_path,
        contratos=[make_loan(n, comisionapertura=50) for n in (3318, 3319, 3320)],
        cuotas=make_payment_history(3318)
        + make_payment_history(3319)
        + make_payment_history(3320),
        logs_contratos=[
            make_log_row(i, n, "2025-03-01", "PL", "C33")
            for i, n in enumerate((3318, 3319, 3319))
        ],
    )
    allocations = collect_sorted_rows(
        jobs.extension_allocation(spark, source),
        "loan_id",
        "prepayment",
        "origination_fee",
        "principal",
    )
    assert allocations == [(3318, 30, 0, 30), (3319, 30, 40, -10)]


def test_status_overrides_close_legacy_loans_and_defer_cpl_until_title_transfer_month(
    spark, tmp_path
):
    loans = [make_loan(n, "2025-02-01") for n in (8, 9, 577, 700, 701)] + [
        make_loan(900, coche_cambio_trafico="2025-01-31")
    ]
    log_rows = [
        make_log_row(1, 900, "2024-11-20", "NPL", "CPL"),
        make_log_row(2, 700, "2025-02-01", "PL", "CPL"),
    ]
    assert collect_sorted_rows(
        jobs.book_status_overrides(
            spark, write_source(tmp_path, contratos=loans, logs_contratos=log_rows)
        )
    ) == [
        (9, 202502, "PL", "Amortized", "legacy"),
        (700, 202502, "CPL", "Amortized", "legacy"),
        (900, 202411, "CPL", "RPL", "title_not_transferred"),
        (900, 202412, "CPL", "RPL", "title_not_transferred"),
    ]
