"""Test the portfolio and collections tape against a per-loan reference implementation and worked examples."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lendlake.book.portfolio import portfolio_build, reversal_balance_correction
from lendlake.finance.cash import daily_allocated_collections
from lendlake.functions.columns import exprs
from lendlake.operators.ordered import SLICE_ROWS_SETTING
from lendlake.policy import DEFAULT_POLICY, MEXICAN_POLICY
from lendlake.quality.audits import tape_cash_tie_out, reconcile_cash
from lendlake.sources import Ledger
from lendlake.tape.collections import (
    allocated_monthly_actuals,
    collections_tape,
    mexican_collections_tape,
    read_published_collections,
    tape_agreement_terms,
)
from lendlake.tape.payoffs import cancellation_waterfall, mexican_book_payoffs
from lendlake.tape.rows import loan_tape_rows
from tests import loan_by_loan
from tests.support import (
    make_installment,
    make_loan,
    make_log_row,
    collect_sorted_rows,
    get_sample_data_path,
    write_source,
)

PAYMENT_COMPONENTS = (*loan_by_loan.COMPONENTS, "insurance", "late_fee", "unallocated")
CASH_COLUMNS = ("payment", *PAYMENT_COMPONENTS, "other_fees", "early_fee", "car_sale")


def assert_same_rows(
    actual: list[dict], expected: list[dict], columns: list[str]
) -> None:
    def count_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                float(row[c]) if isinstance(row[c], Decimal) else row[c]
                for c in columns
            )
            for row in rows
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    assert expected
    assert actual_counts == expected_counts, (
        columns,
        sorted(actual_counts - expected_counts, key=str)[:2],
        sorted(expected_counts - actual_counts, key=str)[:2],
    )


@pytest.mark.parametrize(
    "strict",
    [False, True],
    ids=["one-step guard on awkward rows", "strict guard on the sample"],
)
def test_portfolio_matches_reference(spark, awkward, strict):
    source = get_sample_data_path("sf0.001") if strict else awkward
    expected = [
        row
        for loan in loan_by_loan.booked_loans(source)
        for row in loan.portfolio(strict)
    ]
    actual = (
        portfolio_build(spark, source, strict_balances=strict).toArrow().to_pylist()
    )
    assert_same_rows(actual, expected, list(expected[0]))


def test_reversal_correction_matches_reference(spark, awkward):
    expected = [
        row for loan in loan_by_loan.booked_loans(awkward) for row in loan.repaired()
    ]
    actual = reversal_balance_correction(spark, awkward).toArrow()
    assert_same_rows(actual.to_pylist(), expected, actual.column_names)


def test_reversed_last_payment_does_not_increase_balance(spark, tmp_path):
    source = write_source(
        tmp_path,
        contratos=[make_loan(5000, "2024-08-10")],
        cuotas=[
            make_installment(
                1,
                5000,
                "2024-09-05",
                "2024-09-05",
                importepago=100,
                capitalpendiente=900,
            ),
            make_installment(
                2,
                5000,
                "2024-10-05",
                "2024-10-05",
                importepago=100,
                capitalpendiente=800,
            ),
            make_installment(
                3,
                5000,
                "2024-10-05",
                "2024-11-20",
                importepago=-100,
                capitalpendiente=900,
            ),
        ],
    )
    balances = collect_sorted_rows(
        reversal_balance_correction(spark, source),
        "ym",
        "balance_before",
        "balance",
        "corrected",
    )
    assert balances[2:6] == [
        (202410, 800, 800, False),
        (202411, 800, 800, False),
        (202412, 900, 800, True),
        (202501, 900, 800, True),
    ]


def test_higher_balance_on_second_agreement_is_not_treated_as_reversal(spark, tmp_path):
    payment = {"importepago": 100}
    source = write_source(
        tmp_path,
        contratos=[make_loan(5000, "2024-05-10"), make_loan(5001, "2024-05-10")],
        contratos_acuerdos=[
            {"id": n, "idcontratos": 5000 + n // 3, "estado": 1} for n in (1, 2, 3, 4)
        ],
        cuotas_acuerdos=[
            *(
                make_installment(
                    n, n, "2024-07-05", "2024-07-05", capitalpendiente=400, **payment
                )
                for n in (1, 3)
            ),
            *(
                make_installment(
                    n, n, "2024-09-05", "2024-09-05", capitalpendiente=700, **payment
                )
                for n in (2, 4)
            ),
            make_installment(
                5, 4, "2024-09-05", "2024-11-05", capitalpendiente=800, importepago=-100
            ),
        ],
    )
    closing_df = reversal_balance_correction(spark, source).filter("ym = 202502")
    assert collect_sorted_rows(closing_df, "loan_id", "balance", "corrected") == [
        (5000, 700, False),
        (5001, 700, True),
    ]


@pytest.fixture(scope="module")
def awkward_tape(spark, awkward, tmp_path_factory) -> str:
    """Write the edge-case dataset's collections tape, slicing its large loan, and return the output directory."""
    session = spark.newSession()
    out_dir = str(tmp_path_factory.mktemp("tape"))
    session.conf.set(SLICE_ROWS_SETTING, "16")
    collections_tape(session, awkward, out_dir=out_dir)
    return out_dir


def test_collections_tape_matches_reference(spark, awkward, awkward_tape):
    actual = (
        spark.read.parquet(f"{awkward_tape}/collections_tape/2025-08-05_ESP")
        .toArrow()
        .to_pylist()
    )
    expected = [
        row for loan in loan_by_loan.booked_loans(awkward) for row in loan.collections()
    ]
    for row in expected:
        cash = row.pop("cash")
        row |= {
            f"actual_{name}": None if row["kind"] == "filler" else cash[name]
            for name in CASH_COLUMNS
        }
        row["prepayment"] = None if row["kind"] == "filler" else row["prepayment"]

    assert_same_rows(actual, expected, list(expected[0]))
    assert len({(row["loan_id"], row["ym"], row["row_seq"]) for row in actual}) == len(
        actual
    )
    for row in (row for row in actual if row["kind"] != "filler"):
        assert (
            sum(row[f"actual_{name}"] for name in PAYMENT_COMPONENTS)
            == row["actual_payment"] + row["prepayment"]
        )


def test_same_day_payment_and_reversal_record_no_principal(spark, tmp_path):
    components = {
        "importecuota": 135,
        "cuotacapital": 100,
        "cuotainteres": 10,
        "cuotaservicios": 20,
        "cuotaseguro": 5,
    }
    source = write_source(
        tmp_path,
        contratos=[make_loan(5000, "2024-08-10")],
        cuotas=[
            make_installment(
                1, 5000, "2024-09-05", "2024-09-05", importepago=135, **components
            ),
            make_installment(
                2, 5000, "2024-09-05", "2024-09-05", importepago=-135, **components
            ),
            make_installment(
                3, 5000, "2024-10-05", "2024-10-05", importepago=122.9, **components
            ),
            make_installment(
                4, 5000, "2024-10-05", "2024-10-09", importepago=-60, **components
            ),
        ],
    )
    amount_columns = [
        f"actual_{name}"
        for name in (
            "payment",
            "principal",
            "service_fee",
            "service_vat",
            "unallocated",
        )
    ]
    tape_df = collections_tape(spark, source).filter("row_seq > 0")
    assert collect_sorted_rows(
        tape_df, "row_seq", *amount_columns, "principal_recovered"
    ) == [
        (1, 0, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 122.9, 100, 10, -2.1, 0, 100),
        (4, -60, -100, -20, 0, 75, 0),
    ]


def test_tape_reports_terms_per_agreement(spark, tmp_path):
    first_agreement = {
        "id": 1,
        "fechaalta": "2024-10-20",
        "importe": 900,
        "numcuotas": 24,
        "fechafin": "2026-10-05",
    }
    second_agreement = {
        "id": 2,
        "fechaalta": "2024-12-20",
        "importe": 950,
        "fechafin": "2027-12-05",
    }
    source = write_source(
        tmp_path,
        contratos=[
            make_loan(
                7,
                "2024-09-10",
                comisionapertura=50,
                numcuotas=12,
                fechafin="2025-09-05",
            )
        ],
        contratos_acuerdos=[
            {"idcontratos": 7, "estado": 1, **terms}
            for terms in (first_agreement, second_agreement)
        ],
        cuotas=[make_installment(1, 7, "2024-10-05")],
        cuotas_acuerdos=[
            make_installment(1, 1, "2024-11-05"),
            make_installment(2, 2, "2025-01-05"),
        ],
        coches_vendidos=[
            {"id": 1, "idcontratos": 7, "fechapagoefectivo": "2025-02-10"}
        ],
        logs_contratos=[make_log_row(1, 7, "2024-12-20 10:00", None, "unknown code")]
        * 2,
    )
    original_terms = (-1, date(2024, 9, 10), 1000, 50, 12, date(2025, 9, 5))
    agreement_terms = (1, date(2024, 10, 20), 900, 0, 24, date(2026, 10, 5))
    assert collect_sorted_rows(
        tape_agreement_terms(spark, source).drop("loan_id", "product_type")
    ) == [
        (1, "origination", 202409, *original_terms, None),
        (2, "original", 202410, *original_terms, None),
        (3, "agreement", 202411, *agreement_terms, None),
        (4, "filler", 202412, *agreement_terms, 202412),
        (
            5,
            "agreement",
            202501,
            2,
            date(2024, 12, 20),
            950,
            0,
            24,
            date(2027, 12, 5),
            None,
        ),
        (6, "sale", 202502, 2, date(2024, 12, 20), 950, 0, 24, date(2025, 9, 5), None),
    ]


def test_daily_principal_matches_tape(spark, awkward, awkward_tape):
    tape_df = read_published_collections(spark, awkward_tape, DEFAULT_POLICY).filter(
        "effective_on IS NOT NULL"
    )
    totals_df = tape_df.groupBy("effective_on").sum("actual_principal")
    expected = {day: float(total) for day, total in totals_df.collect() if total}
    daily_df = daily_allocated_collections(spark, awkward).selectExpr(
        "pay_date", "round(amortized + car_sale_revenue, 2)"
    )
    assert {day: total for day, total in daily_df.collect() if total} == expected


def test_monthly_actuals_report_extensions_separately(spark, awkward):
    expected = []
    for loan in loan_by_loan.booked_loans(awkward):
        totals_by_month = defaultdict(Counter)
        for row_seq, allocation in loan.cash_splits():
            row = loan.tape[row_seq]
            totals = totals_by_month[loan_by_loan.month(row["fechapagoefectiva"])]
            prepayment = row["pagocancelacion"] if "early_fee" in allocation else 0
            if loan.extended and prepayment:
                totals.update(
                    extension_prepayment=prepayment,
                    extension_principal=allocation["principal"],
                    extension_fee=allocation["origination_fee"],
                )
            else:
                totals.update(allocation, prepayment=prepayment)
        amount_columns = (
            *CASH_COLUMNS,
            "prepayment",
            "extension_prepayment",
            "extension_principal",
            "extension_fee",
        )
        expected += [
            {**row, **{name: totals_by_month[ym][name] for name in amount_columns}}
            for ym, row in loan.reported().items()
        ]

    actual = allocated_monthly_actuals(spark, awkward).toArrow().to_pylist()
    assert_same_rows(
        actual,
        expected,
        ["loan_id", "ym", "period", "status", "balance", *amount_columns],
    )


def test_reconciliation_accounts_for_all_cash_missing_from_tape(
    spark, awkward, awkward_tape
):
    totals_by_month = defaultdict(Counter)
    for loan in loan_by_loan.booked_loans(awkward):
        live_keys = {
            (row["segment"], row["id"])
            for row in loan.tape
            if row["kind"] in ("original", "agreement")
        }
        for row in loan.installments:
            payment, payoff = (
                loan_by_loan.get_amount(row, column)
                for column in ("importepago", "pagocancelacion")
            )
            if not (row["fechapagoefectiva"] and (payment or payoff)):
                continue
            totals = totals_by_month[loan_by_loan.month(row["fechapagoefectiva"])]
            totals["source_cash"] += payment + payoff
            if (row["segment"], row["id"]) in live_keys:
                totals[
                    "payments" if row["estado"] in "01" else "in_other_states"
                ] += payment
                totals["prepayments" if payoff > 0 else "in_other_states"] += payoff
            else:
                totals["on_replaced_schedules"] += payment + payoff

    actual = (
        tape_cash_tie_out(spark, awkward, tape_dir=awkward_tape)
        .drop("allocated", "unallocated")
        .toArrow()
    )
    assert_same_rows(
        actual.to_pylist(),
        [Counter(totals, ym=ym) for ym, totals in totals_by_month.items()],
        actual.column_names,
    )


@pytest.mark.parametrize(
    "column, gaps", [("actual_principal", (0, -7)), ("actual_payment", (-7, 7))]
)
def test_reconciliation_detects_corrupted_tape(
    spark, awkward, awkward_tape, column, gaps
):
    tape_df = read_published_collections(spark, awkward_tape, DEFAULT_POLICY)
    zero_amounts = {
        name: "0"
        for name in tape_df.columns
        if name.startswith("actual_") or name == "prepayment"
    }
    # Inject a synthetic row that overstates one column by 7.
    corrupt_df = (
        tape_df.filter("kind = 'original' AND actual_payment > 0")
        .limit(1)
        .withColumns(exprs(**zero_amounts | {column: "7"}))
    )
    reconciliation_df = reconcile_cash(
        Ledger(spark, awkward), tape_df.union(corrupt_df)
    )
    assert collect_sorted_rows(
        reconciliation_df.filter("cash_gap != 0 OR allocation_gap != 0"),
        "cash_gap",
        "allocation_gap",
    ) == [gaps]


def test_mexican_tape_reads_mexican_source_tables(spark):
    source = get_sample_data_path("sf0.001")
    installments_by_id = {
        row["id"]: row
        for row in pq.read_table(f"{source}/cuotas_mx.parquet").to_pylist()
    }
    payoffs = {
        row.installment_id: row for row in mexican_book_payoffs(spark, source).collect()
    }
    tape_rows = (
        mexican_collections_tape(spark, source)
        .filter("prepayment > 0 AND NOT is_extension")
        .collect()
    )
    assert tape_rows
    for tape_row in tape_rows:
        installment = installments_by_id[tape_row.installment_id]
        components = [tape_row[f"actual_{name}"] for name in loan_by_loan.COMPONENTS]
        assert (tape_row.loan_id, tape_row.payment_owner) == (
            installment["idcontratos"],
            None,
        )
        assert components == [
            payoffs[tape_row.installment_id][name] for name in loan_by_loan.COMPONENTS
        ]
        assert sum(components) == pytest.approx(float(installment["pagocancelacion"]))


def test_spanish_waterfall_rejects_mexican_policy(spark, awkward):
    with pytest.raises(ValueError, match="Spanish rules"):
        cancellation_waterfall(spark, awkward, MEXICAN_POLICY)


def test_mexican_tape_allocates_late_fee_and_payoff(spark, tmp_path):
    components = {
        "importecuota": 200,
        "cuotacapital": 100,
        "gastoapertura": 10,
        "cuotainteres": 60,
        "cuotaservicios": 30,
    }
    source = write_source(
        tmp_path,
        contratos=[make_loan(50, "2024-08-05", comisionapertura=60)],
        cuotas=[
            make_installment(
                1,
                50,
                "2024-09-05",
                "2024-09-20",
                importepago=211.6,
                capitalpendiente=890,
                **components,
            ),
            make_installment(
                2,
                50,
                "2024-10-05",
                "2024-09-25",
                estado="5",
                pagocancelacion=979.2,
                **components,
            ),
            make_installment(
                3,
                50,
                "2024-11-05",
                "2024-09-25",
                estado="5",
                capitalpendiente=0,
                **components,
            ),
        ],
    )
    rows_by_seq = {
        row["row_seq"]: row
        for row in collections_tape(spark, source, MEXICAN_POLICY).collect()
    }

    assert (
        rows_by_seq[1]["actual_late_fee"],
        rows_by_seq[1]["actual_late_fee_vat"],
    ) == (10, 1.6)
    payoff = [rows_by_seq[2][f"actual_{name}"] for name in loan_by_loan.COMPONENTS]
    assert payoff == [840, 50, 8, 50, 8, 20, 3.2]
    assert not rows_by_seq[2]["warning"]
    assert [rows_by_seq[row_seq]["principal_outstanding"] for row_seq in range(3)] == [
        1000,
        890,
        0,
    ]


def test_payoff_is_allocated_to_principal_then_fee_then_vat(spark, tmp_path):
    payoffs = [900, 960, 1005, 1100]
    source = write_source(
        tmp_path,
        contratos=[make_loan(13000, comisionapertura=50.5), make_loan(13001)],
        cuotas=[
            *(
                make_installment(
                    n, 13000, "2024-11-10", "2024-11-01", estado="5", pagocancelacion=n
                )
                for n in payoffs
            ),
            make_installment(
                1, 13001, "2024-11-10", "2024-11-01", estado="5", pagocancelacion=1000
            ),
        ],
        logs_contratos=[make_log_row(1, 13001, "2024-11-01 10:00", "PL", "C33")],
    )
    assert collect_sorted_rows(
        cancellation_waterfall(spark, source).drop("installment_id", "loan_id")
    ) == [
        (900, 900, 0, 0, 0),
        (960, 949.5, 10.5, 0, 0),
        (1005, 949.5, 50.5, 5, 0),
        (1100, 949.5, 50.5, 10.6, 89.4),
    ]


def test_successive_sales_floor_balance_at_zero(spark, tmp_path):
    base_sale = {"idcontratos": 1, "fechapagoefectivo": "2024-12-01"}
    sales = [
        {**base_sale, "id": 1, "importe": 600},
        {**base_sale, "id": 2, "importe": 700},
        {**base_sale, "id": 3, "devolucion_exceso_venta": 50},
        {**base_sale, "id": 4, "importe": 20},
    ]
    tape_df = loan_tape_rows(
        spark, write_source(tmp_path, contratos=[make_loan(1)], coches_vendidos=sales)
    )
    sale_rows = collect_sorted_rows(
        tape_df.filter("kind = 'sale'"), "row_seq", "amount_due", "balance"
    )
    assert sale_rows == [(1, 1000, 400), (2, 400, 0), (3, 0, 50), (4, 50, 30)]
