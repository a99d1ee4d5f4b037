"""Edge-case tests for the status reports, with hand-calculated expected values."""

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


def make_status_transition(
    row_id: int,
    loan_id: int,
    changed_at: str,
    from_status: str | None,
    to_status: str | None,
    principal=None,
    **columns,
) -> dict:
    return make_log_row(
        row_id,
        loan_id,
        changed_at,
        from_status,
        to_status,
        capitalpendiente=principal,
        **columns,
    )


def test_status_age_accumulates_over_months_without_events_and_resets_on_reentry(
    spark, tmp_path
):
    status_log = [
        make_status_transition(1, 1, "2023-12-31", "PL", "NPL", 999),
        make_status_transition(2, 1, "2024-02-01", "PL", "NPL", 500),
        make_status_transition(3, 1, "2024-04-10", "NPL", "PL", 450),
        make_status_transition(4, 1, "2024-06-01", "PL", "NPL"),
        make_status_transition(5, 1, "2024-07-05", "NPL", "NPL", 400),
        make_status_transition(6, 1, "2024-07-20", "NPL", "unknown code"),
        make_status_transition(7, 2, "2024-03-01", "PL", "NPL", 70),
        make_status_transition(8, 2, "2024-03-02", "NPL", "PL", 70),
    ]
    records = collect_sorted_rows(
        jobs.status_age_records(
            spark, write_source(tmp_path, logs_contratos=status_log + status_log[:3])
        )
    )
    assert len(records) == 19, "loan 2 never ended a month in the status"
    assert records[:7] == [
        (1, 202401, None, None, None, None, None, None),
        (1, 202402, "NPL", None, 500, date(2024, 2, 1), 29, "0-29"),
        (1, 202403, "NPL", "NPL", 500, date(2024, 2, 1), 60, "60-89"),
        (1, 202404, "PL", "NPL", 450, None, None, None),
        (1, 202405, "PL", "PL", None, None, None, None),
        (1, 202406, "NPL", "PL", 450, date(2024, 6, 1), 30, "30-59"),
        (1, 202407, "NPL", "NPL", 400, date(2024, 7, 20), 12, "0-29"),
    ]
    assert records[-1] == (1, 202507, "NPL", "NPL", 400, date(2024, 7, 20), 377, "180+")


@pytest.fixture(scope="module")
def reserve_moves(tmp_path_factory) -> str:
    """Write a source with transitions into and out of the loan loss reserve (LLR) status.

    Loan 1 has two IMP -> NPL and three NPL -> LLR transitions in January 2022.
    Loan 2's two transitions fall in different months.
    """
    status_log = [
        make_status_transition(1, 1, "2022-01-20", "IMP", "NPL", 100),
        make_status_transition(2, 1, "2022-01-21", "IMP", "NPL"),
        make_status_transition(3, 1, "2022-01-01", "NPL", "LLR", 10),
        make_status_transition(4, 1, "2022-01-25", "NPL", "LLR", 20),
        make_status_transition(
            5, 1, "2022-01-31 23:59:59", "NPL", "LLR", 30, fecha="2021-06-01"
        ),
        make_status_transition(6, 2, "2022-01-31", "IMP", "NPL", 7000),
        make_status_transition(7, 2, "2022-02-01", "NPL", "LLR", 5),
        make_status_transition(8, 3, "2022-12-15", "LLR", "LLR", 2),
        make_status_transition(9, 3, "2023-01-15", "LLR", "PL", 40),
        make_status_transition(10, 4, "2020-12-31", "NPL", "LLR", 900),
    ]
    return write_source(
        tmp_path_factory.mktemp("reserve"), logs_contratos=status_log + status_log[:4]
    )


def test_llr_flow_counts_each_transition_pair_and_uses_12_month_rolling_window(
    spark, reserve_moves
):
    report_df = jobs.llr_flow_report(spark, reserve_moves).filter(
        "ym IN (202101, 202201, 202202, 202212, 202301, 202302)"
    )
    assert collect_sorted_rows(report_df) == [
        (202101, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (202201, 3, 60, 0, 0, 1, 300, 60, 0, 60),
        (202202, 1, 5, 0, 0, 0, 0, 65, 0, 65),
        (202212, 1, 2, 1, 2, 0, 0, 67, 2, 65),
        (202301, 0, 0, 1, 40, 0, 0, 7, 42, -35),
        (202302, 0, 0, 0, 0, 0, 0, 2, 42, -40),
    ]


def test_llr_exception_detail_returns_all_transition_pairs_per_loan_and_month(
    spark, reserve_moves
):
    pairs = [
        (first_id, second_id, principal)
        for first_id, principal in ((1, 100), (2, None))
        for second_id in (3, 4, 5)
    ]
    expected = [
        (first_id, second_id, 1, 202201, "IMP", "NPL", "LLR", principal)
        for first_id, second_id, principal in pairs
    ]
    assert (
        collect_sorted_rows(jobs.llr_exception_detail(spark, reserve_moves)) == expected
    )


def test_cs_flow_attributes_total_sale_proceeds_of_loan_to_each_inflow(spark, tmp_path):
    inflows = [
        make_status_transition(1, 1, "2024-09-05", "CPS", "CS", 1),
        make_status_transition(2, 1, "2024-10-05", "CPS", "CS"),
    ]
    source = write_source(
        tmp_path,
        contratos=[
            make_loan(2, amount=7000),
            make_loan(3, amount=500),
            make_loan(4, amount=500),
        ],
        coches_vendidos=[
            {"id": n, "idcontratos": 1, "importe": price}
            for n, price in enumerate((300, 200, None))
        ],
        logs_contratos=[
            *inflows * 2,
            make_status_transition(3, 1, "2024-10-06", "CS", "CS"),
            make_status_transition(4, 3, "2024-10-20", "PL", "CS"),
            make_status_transition(5, 4, "2024-10-20", "CS", "IMP"),
        ],
    )
    assert collect_sorted_rows(
        jobs.cs_flow_report(spark, source).filter("ym BETWEEN 202409 AND 202411")
    ) == [
        (202409, 1, 0, 500, 0),
        (202410, 3, 2, 1000, 0.1429),
        (202411, 0, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def one_of_each(tmp_path_factory) -> str:
    """Write a source with one loan per status, starting in October 2024.

    Seven active loans have a total balance of 1,000. The other three are written off (IMP), car sold (CS) and repaid.
    """
    amount_by_status = {
        "PL": 100,
        "RPL": 150,
        "CPL": 250,
        "NPL": 200,
        "CPR": 125,
        "CPS": 100,
        "LLR": 75,
        "IMP": 600,
        "CS": 900,
    }
    return write_source(
        tmp_path_factory.mktemp("stock"),
        contratos=[
            *(
                make_loan(n, amount=amount)
                for n, amount in enumerate(amount_by_status.values())
            ),
            make_loan(20),
        ],
        cuotas=[
            make_installment(1, 20, "2024-11-10", "2024-10-31", capitalpendiente=0)
        ],
        logs_contratos=[
            *(
                make_status_transition(n, n, "2024-10-15", None, status, 50)
                for n, status in enumerate(amount_by_status)
            ),
            make_status_transition(30, 99, "2024-10-15", "NPL", "PL", 0.25),
        ],
    )


def test_status_stock_total_excludes_written_off_and_car_sold_loans(spark, one_of_each):
    group_metrics = (3, 500, 0.5, 1, 200, 0.2, 1, 125, 0.125, 1, 100, 0.1, 1, 75, 0.075)
    assert collect_sorted_rows(
        jobs.status_stock_report(spark, one_of_each).filter("ym IN (202409, 202410)")
    ) == [
        (202409, "Q3", *[0] * 19),
        (202410, "Q4", *group_metrics, 7, 1000, 0.325, 0.4),
    ]


def test_flow_shares_round_half_even_and_include_write_offs_only_in_master_book(
    spark, one_of_each
):
    shares_df = jobs.status_flow_shares(spark, one_of_each).filter(
        "ym IN (202409, 202410) AND status IN ('IMP', 'NPL')"
    )
    assert collect_sorted_rows(shares_df) == [
        ("IMP", 202409, *[0] * 10),
        ("IMP", 202410, 1, 600, 7, 1000, 0.1429, 0.05, 0, 0, 0.125, 0.375),
        ("NPL", 202409, *[0] * 10),
        ("NPL", 202410, 1, 200, 7, 1000, 0.1429, 0.05, 0.1429, 0.0002, 0.125, 0.125),
    ]


def test_cpr_flow_deduplicates_rows_and_counts_self_transition_as_inflow_and_outflow(
    spark, tmp_path
):
    status_log = [
        *[make_status_transition(1, 1, "2024-03-01", "CPL", "CPR", 1)] * 3,
        make_status_transition(2, 1, "2024-03-02", "CPR", "CPR", 10),
        make_status_transition(3, 1, "2024-03-03", "CPR", "CPL", 100),
        make_status_transition(4, 2, "2024-03-04", "cpl", "CPR", 1000),
        make_status_transition(5, 2, "2024-03-05", "CPR", "unknown code", 10_000),
        make_status_transition(6, 3, "2024-03-31 23:59:59", "CPR", "CPS"),
        make_status_transition(7, 4, "2024-04-01", "CPR", "CPS", 5, fecha="2024-03-15"),
    ]
    report_df = jobs.cpr_flow_report(
        spark, write_source(tmp_path, logs_contratos=status_log)
    )
    assert collect_sorted_rows(report_df.filter("ym BETWEEN 202402 AND 202404")) == [
        (202402, *[0] * 10),
        (202403, 3, 1011, 1, 1, 4, 10_110, 1, 100, 1, 0),
        (202404, 0, 0, 0, 0, 1, 5, 0, 0, 1, 5),
    ]


def test_crm_reconciliation_sorts_unmatched_loans_numerically_across_id_buckets(
    spark, tmp_path
):
    crm_only_ids = [9, 10, 2**20 - 1, 2**20, 2**20 + 1, 10_000_000]
    book_only_ids = [99, 100, 2**20 + 2]
    crm_row = {
        "archivo": "list npl.csv",
        "periodo": "202504.0",
        "entra": "2025-04-30 18:00",
    }
    source = write_source(
        tmp_path,
        contratos=[make_loan(n) for n in (5, *book_only_ids)],
        logs_contratos=[
            make_status_transition(n, n, "2025-04-01", "PL", "NPL")
            for n in (5, *book_only_ids)
        ],
        crm_listados=[
            *({**crm_row, "numero": n} for n in (*crm_only_ids[::-1], -5, -9)),
            {**crm_row, "numero": 99, "entra": "2025-05-01"},
        ],
    )
    april_by_status = {
        row[1]: row[2:]
        for row in collect_sorted_rows(
            jobs.crm_reconciliation(spark, source).filter("ym = 202504")
        )
    }
    assert april_by_status.pop("NPL") == (
        7,
        4,
        3,
        6,
        3,
        "9, 10, 1048575, 1048576, 1048577, 10000000",
        "99, 100, 1048578",
    )
    assert april_by_status == dict.fromkeys(
        ("APL", "CPR", "CPS", "CS", "LLR"), (0, 0, 0, 0, 0, "", "")
    )
    expected = sorted(
        [*((n, "crm") for n in crm_only_ids), *((n, "book") for n in book_only_ids)]
    )
    assert (
        collect_sorted_rows(
            jobs.crm_discrepancies(spark, source).filter("ym = 202504"),
            "loan_id",
            "only_in",
        )
        == expected
    )


def test_status_streak_includes_prior_months_caps_at_seven_and_resets_on_status_change(
    spark, tmp_path
):
    status_by_date = {
        "2020-08-31": "NPL",
        "2021-04-01": "CPR",
        "2021-05-01": "NPL",
        "2021-07-01": "PL",
    }
    status_log = [
        make_status_transition(n, 1, day, None, status)
        for n, (day, status) in enumerate(status_by_date.items())
    ]
    source = write_source(
        tmp_path, contratos=[make_loan(1, "2020-01-10")], logs_contratos=status_log
    )
    assert collect_sorted_rows(
        jobs.status_streak_detail(spark, source), "ym", "status", "streak", "balance"
    ) == [
        (202101, "NPL", 6, 1000),
        (202102, "NPL", 7, 1000),
        (202103, "NPL", 7, 1000),
        (202104, "CPR", 1, 1000),
        (202105, "NPL", 1, 1000),
        (202106, "NPL", 2, 1000),
    ]


def test_status_mix_projection_applies_observed_transition_rate_each_month(
    spark, tmp_path
):
    status_log = [
        make_status_transition(n, n, "2025-05-10", None, "PL") for n in (1, 2)
    ] + [make_status_transition(3, 2, "2025-07-31", "PL", "NPL")]
    source = write_source(
        tmp_path,
        contratos=[make_loan(1), make_loan(2), make_loan(3)],
        logs_contratos=status_log,
    )
    projected = collect_sorted_rows(jobs.status_mix_projection(spark, source))
    assert len(projected) == 50 and projected[-1] == (24, "PL", pytest.approx(0.75**24))
    assert [row[2] for row in projected[:6]] == [1, 1, 1.25, 0.75, 1.4375, 0.5625]
