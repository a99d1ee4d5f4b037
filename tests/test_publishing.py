"""Tests for published job outputs and rerun behavior."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pytest

from lendlake.__main__ import main
from lendlake.book.month_end import month_end_book, read_book
from lendlake.collateral.recovery import recovery_rate_report
from lendlake.finance.aging import AGING_LABELS, aging_report, vintage_pi_report
from lendlake.finance.cash import full_installment_actuals
from lendlake.finance.vintages import payoff_vintage
from lendlake.functions.months import MonthRange
from lendlake.funding.investors import spv_report
from lendlake.plans.payments import LoadSpec, tape_publish
from lendlake.plans.status_pack import status_report_pack
from lendlake.policy import Policy
from lendlake.quality.crm import crm_listing_ingest
from lendlake.sources import Ledger
from lendlake.status import history
from lendlake.status.age import status_age_pack
from lendlake.status.lookups import StatusLogQuery, status_log_lookup
from tests.support import (
    read_csv_rows,
    make_installment,
    make_loan,
    make_log_row,
    get_modified_times,
    get_query_plan,
    get_latest_version_path,
    collect_sorted_rows,
    write_source,
    write_table,
)

POLICY = Policy(start=date(2024, 10, 1), run_date=date(2025, 3, 4), status_from=202411)
RUN_NAME = "2025-03-04_ESP"

LOG_ROWS = [
    make_log_row(1, 1, "2024-10-10 09:00", None, "PL", capitalpendiente=1000),
    make_log_row(2, 2, "2024-10-20 09:00", None, "PL", capitalpendiente=500),
    make_log_row(3, 1, "2025-01-15 09:00", "PL", "NPL", capitalpendiente=900),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write source tables: loan 1 pays once and goes into arrears; loan 2 has nothing due and its car is sold."""
    payment = {
        "importecuota": 130,
        "importepago": 130,
        "cuotacapital": 100,
        "cuotaserviciosiva": 10,
    }
    sale = {
        "id": 1,
        "idclientes": 1,
        "idcontratos": 2,
        "importe": 400,
        "capitalpendiente": 300,
    }
    return write_source(
        tmp_path_factory.mktemp("source"),
        contratos=[
            make_loan(1, coche_matricula=' a,"b" '),
            make_loan(2, "2024-10-20", 500),
        ],
        clientes=[{"id": 1}],
        cuotas=[
            make_installment(
                1, 1, "2024-11-10", "2024-11-10", capitalpendiente=900, **payment
            ),
            make_installment(
                2, 1, "2024-12-10", importecuota=130, capitalpendiente=800
            ),
        ],
        coches_vendidos=[
            {**sale, "fechaalta": "2024-12-01", "fechapagoefectivo": "2024-12-02"}
        ],
        coches_vendidos_costes=[
            {"idcoches_vendidos": 1, "idtipo": 1, "tipo": "tow", "importe": 25}
        ]
        * 2,
        logs_contratos=LOG_ROWS,
        logs_p2p=[{"id_contrato": 1, "p2p_nuevo": 2}],
    )


def test_read_book_prunes_partitions_and_skips_invalid_months(spark, source, tmp_path):
    month_end_book(spark, source, POLICY, str(tmp_path))
    (book_dir,) = (tmp_path / "month_end_book").glob("ESP_*/202410_202502")
    for invalid_ym in ("202513", "soon"):
        spark.read.parquet(
            str(get_latest_version_path(book_dir) / "ym=202411")
        ).write.parquet(str(get_latest_version_path(book_dir) / f"ym={invalid_ym}"))
    book_df = read_book(spark, str(book_dir))
    assert book_df.count() == 10
    assert collect_sorted_rows(
        book_df.filter("ym = 202501"), "loan_id", "status", "balance"
    ) == [(1, "NPL", 900), (2, "PL", 500)]
    assert (
        "202501"
        in get_query_plan(book_df.filter("ym = 202501"))
        .split("PartitionFilters")[1]
        .splitlines()[0]
    )


def test_aging_report_publishes_matrix(spark, source, tmp_path):
    aging_report(spark, source, POLICY, str(tmp_path))
    matrix = {
        row["label"]: row
        for row in read_csv_rows(tmp_path / "aging_report" / RUN_NAME, "aging")
    }
    assert tuple(matrix) == AGING_LABELS
    assert list(matrix["Total"])[-5:] == [
        "2024-10-31",
        "2024-11-30",
        "2024-12-31",
        "2025-01-31",
        "2025-02-28",
    ]
    assert (matrix["31-60d"]["2025-01-31"], matrix["New loans"]["2024-10-31"]) == (
        "900.00",
        "1500.00",
    )
    assert (
        matrix["Total"]["run_date"] == "2025-03-04" and matrix["Total"]["published_at"]
    )


def test_vintage_pi_report_publishes_amount_and_count_matrices(spark, source, tmp_path):
    vintage_pi_report(spark, source, POLICY, str(tmp_path))
    (amounts,) = read_csv_rows(
        tmp_path / "vintage_pi_report" / RUN_NAME, "vintage_p_i_money"
    )
    (loan_counts,) = read_csv_rows(
        tmp_path / "vintage_pi_report" / RUN_NAME, "vintage_p_i_loans"
    )
    expected = {
        "Granted": "1500.00",
        "Recovery": "100.00",
        "Current": "500.00",
        "31-60d": "900.00",
    }
    assert expected.items() <= amounts.items()
    assert (loan_counts["Granted"], loan_counts["31-60d"]) == (
        "2",
        "1",
    ) and "Recovery" not in loan_counts


def test_payoff_matrices_are_cumulative_and_show_unpaid_principal(
    spark, source, tmp_path
):
    payoff_vintage(spark, source, POLICY, str(tmp_path))
    (without_sales,) = read_csv_rows(
        tmp_path / "payoff_vintage" / RUN_NAME, "payoff_without_car_sales"
    )
    (with_sales,) = read_csv_rows(
        tmp_path / "payoff_vintage" / RUN_NAME, "payoff_with_car_sales"
    )
    assert [without_sales[column] for column in ("unpaid", "0", "1", "4")] == [
        "1400.00",
        "0.00",
        "120.00",
        "120.00",
    ]
    assert [with_sales[column] for column in ("unpaid", "1", "2", "4")] == [
        "1100.00",
        "120.00",
        "520.00",
        "520.00",
    ]


def test_payoff_matrices_include_payments_before_disbursement(spark, tmp_path):
    installments = [make_installment(1, 1, "2024-12-10", "2024-10-03", importepago=80)]
    payoff_vintage(
        spark,
        write_source(
            tmp_path, contratos=[make_loan(1, "2024-12-01")], cuotas=installments
        ),
        POLICY,
        str(tmp_path),
    )
    (row,) = read_csv_rows(
        tmp_path / "payoff_vintage" / RUN_NAME, "payoff_with_car_sales"
    )
    assert (row["-2"], row["0"]) == ("80.00", "80.00")


def test_spv_report_rejects_cohort_file_with_malformed_id(spark, source, tmp_path):
    (tmp_path / "cohort.csv").write_text("Loan ID\n2\n1O\n")
    with pytest.raises(ValueError, match="1O"):
        spv_report(spark, source, POLICY, str(tmp_path), str(tmp_path / "cohort.csv"))


def test_spv_report_reads_cohort_from_file(spark, source, tmp_path):
    (tmp_path / "cohort.csv").write_text("Loan ID,note\n2,first\n2\n77,unknown\n")
    policy = Policy(start=date(2024, 9, 1), run_date=POLICY.run_date)
    spv_report(spark, source, policy, str(tmp_path), str(tmp_path / "cohort.csv"))
    (balance,) = read_csv_rows(tmp_path / "spv_report" / RUN_NAME / "balance")
    (status,) = read_csv_rows(tmp_path / "spv_report" / RUN_NAME / "status")
    assert list(balance) == [
        "loan_id",
        "origination_date",
        "Sep-24",
        "Oct-24",
        "Nov-24",
        "Dec-24",
        "Jan-25",
        "Feb-25",
    ]
    assert list(balance.values())[:4] == ["2", "2024-10-20", "0", "500"]
    assert (status["Sep-24"], status["Oct-24"]) == ("0", "PL")


def test_actuals_export(spark, source, tmp_path):
    full_installment_actuals(spark, source, POLICY, str(tmp_path))
    rows_by_key = {
        (row["loan_id"], row["ym"]): row
        for row in read_csv_rows(tmp_path / "full_installment_actuals" / RUN_NAME)
    }
    assert len(rows_by_key) == 10
    assert (
        rows_by_key["1", "202411"]["installment"],
        rows_by_key["1", "202411"]["plate"],
    ) == ("130.00", ' a,"b" ')


def test_rerun_replaces_recovery_report(spark, source, awkward, tmp_path):
    recovery_rate_report(spark, awkward, out_dir=str(tmp_path))
    months = [
        row["ym"] for row in read_csv_rows(tmp_path / "recovery_pack", "recovery_rate")
    ]
    assert len(months) > 3 and months == sorted(months)

    recovery_rate_report(spark, source, POLICY, str(tmp_path))
    (row,) = read_csv_rows(tmp_path / "recovery_pack", "recovery_rate")
    assert (row["title"], row["car_sales"], row["sale_margin"]) == (
        "RECOVERY RATE",
        "400.00",
        "50.00",
    )


def test_status_age_pack_publishes_npl_and_cpr_reports(spark, source, tmp_path):
    status_age_pack(spark, source, POLICY, str(tmp_path))
    npl_rows = read_csv_rows(tmp_path / "status_age_pack", "npl_age")
    assert [(row["0-29_cases"], row["30-59_capital"]) for row in npl_rows[-2:]] == [
        ("1", "0.00"),
        ("0", "900.00"),
    ]
    assert [
        row["title"] for row in read_csv_rows(tmp_path / "status_age_pack", "cpr_age")
    ] == ["CPR AGE"] * 4


def test_status_pack_reuses_stored_book(spark, source, tmp_path):
    month_end_book(spark, source, POLICY, str(tmp_path))
    book_mtimes = get_modified_times(tmp_path / "month_end_book")
    assert status_report_pack(spark, source, POLICY, str(tmp_path)).count() == 6 * 4
    assert get_modified_times(tmp_path / "month_end_book") == book_mtimes

    manifest = json.loads(
        (get_latest_version_path(tmp_path / "status_pack") / "_pack.json").read_text()
    )
    reports = {
        title: read_csv_rows(tmp_path / "status_pack", name)
        for title, name in manifest.items()
    }
    assert list(reports) == [
        "TOTAL ACCUMULATED BY STATUS",
        "NPL",
        "CPR",
        "IMP",
        "CS",
        "LLR",
    ]
    assert {
        report[2]["total_capital"] for title, report in reports.items() if title != "CS"
    } == {"1400.00"}
    january_row = reports["NPL"][2]
    assert {
        "quarter": "Q1",
        "in_capital_share": "0.6429",
        "new_npl_cases_share": "0.5000",
    }.items() <= january_row.items()


def test_status_pack_rebuilds_book_when_products_or_source_change(spark, tmp_path):
    source = write_source(
        tmp_path / "source", contratos=[make_loan(1), make_loan(2, idproductos=13)]
    )
    out_dir = tmp_path / "out"

    def publish_and_get_loan_counts(policy: Policy) -> list[str]:
        status_report_pack(spark, source, policy, str(out_dir))
        assert len(list((out_dir / "status_pack").rglob("_COMPLETE"))) == 1
        stock_df = spark.read.csv(
            f"{out_dir}/status_pack/version=*/total_accumulated_by_status", header=True
        )
        return [row.total_cases for row in stock_df.filter("ym = 202502").collect()]

    assert publish_and_get_loan_counts(POLICY) == ["2"]
    assert publish_and_get_loan_counts(replace(POLICY, products=(3,))) == ["1"]
    write_table(
        tmp_path / "source" / "contratos.parquet",
        "contratos",
        [make_loan(n) for n in range(5)],
    )
    assert publish_and_get_loan_counts(POLICY) == ["5"]


def test_payments_are_published_to_named_table_and_dated_files(spark, source, tmp_path):
    with pytest.raises(ValueError, match="write mode"):
        tape_publish(
            spark,
            source,
            POLICY,
            str(tmp_path),
            "paid_rows",
            [LoadSpec("replace"), LoadSpec("merge")],
        )
    assert not spark.catalog.tableExists("paid_rows")

    for _ in range(2):
        tape_publish(spark, source, POLICY, str(tmp_path), "paid_rows")
    parquet_df = spark.read.parquet(str(tmp_path / "payments" / RUN_NAME))
    assert spark.table("paid_rows").count() == parquet_df.count() == 1
    assert [
        row["amount_paid"]
        for row in read_csv_rows(tmp_path / "payments_csv" / RUN_NAME)
    ] == ["130.00"]


def test_listings_are_partitioned_by_month_and_status(spark, awkward, tmp_path):
    crm_listing_ingest(spark, awkward, out_dir=str(tmp_path))
    assert (
        get_latest_version_path(tmp_path / "crm_listings" / "accepted")
        / "ym=202505"
        / "status=NPL"
    ).is_dir()
    quarantine_df = spark.read.parquet(
        str(get_latest_version_path(tmp_path / "crm_listings" / "quarantine"))
    )
    outcomes = {outcome for (outcome,) in collect_sorted_rows(quarantine_df, "outcome")}
    assert outcomes == {
        "no_status",
        "bad_period",
        "no_loan_id",
        "bad_date",
        "after_period",
    }


def test_status_log_lookup_filters_by_status_side_month_and_loan(spark, source):
    lookups = {
        "left": StatusLogQuery(["PL", "CPL"], side="left"),
        "entered": StatusLogQuery("PL", side="entered", loan_id=2),
        "october": StatusLogQuery(months=MonthRange.of(202410, 202410)),
    }
    result_df = status_log_lookup(spark, source, lookups=lookups)
    assert collect_sorted_rows(result_df, "lookup", "log_id") == [
        ("entered", 2),
        ("left", 3),
        ("october", 1),
        ("october", 2),
    ]


def test_status_merge_handles_late_and_duplicate_batches(spark, source, tmp_path):
    entries_df = Ledger(spark, source).status_entries
    table = history.get_current_status_table(spark, str(tmp_path))
    assert history.merge_status_batch(table, "new", entries_df.filter("log_id = 3"))
    assert history.merge_status_batch(table, "old", entries_df.filter("log_id < 3"))
    assert not history.merge_status_batch(table, "old", entries_df.filter("log_id < 3"))
    expected = [(1, "NPL", date(2024, 10, 10)), (2, "PL", date(2024, 10, 20))]
    assert (
        collect_sorted_rows(table.read(), "loan_id", "status", "first_seen") == expected
    )
    upserted_df = history.loan_status_upsert(
        spark, source, out_dir=str(tmp_path), batches=2
    )
    assert (
        collect_sorted_rows(upserted_df, "loan_id", "status", "first_seen") == expected
    )


def test_incremental_upsert_merges_only_new_and_changed_id_ranges(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    log_rows = [*LOG_ROWS, make_log_row(9, 2, "2024-11-01 09:00", "PL", "PL")]

    def upsert(*extra_rows: dict) -> tuple[list[tuple], list[str]]:
        table = history.get_current_status_table(spark, out_dir)
        prior_batch_count = len(table.applied_batches())
        current_df = history.loan_status_upsert(
            spark,
            write_source(tmp_path, logs_contratos=[*log_rows, *extra_rows]),
            out_dir=out_dir,
        )
        id_ranges = [
            batch_id.rpartition("_")[0]
            for batch_id in table.applied_batches()[prior_batch_count:]
        ]
        return (
            collect_sorted_rows(current_df, "loan_id", "status", "ever_imp"),
            id_ranges,
        )

    assert upsert()[1] == ["ids_1_4", "ids_7_10"]
    assert upsert()[1] == []
    late_rows = [
        make_log_row(8, 1, "2024-12-01 09:00", "PL", "IMP"),
        make_log_row(0, 3, "2024-12-01 09:00", None, "PL"),
        make_log_row(10, 2, "2025-02-01 09:00", "PL", "CS"),
    ]
    statuses, merged_ranges = upsert(*late_rows)
    assert statuses == [(1, "NPL", True), (2, "CS", False), (3, "PL", False)]
    assert merged_ranges == ["ids_0_1", "ids_7_10", "ids_10_11"]


def test_restatement_writes_only_changed_month_partitions(spark, source, tmp_path):
    out_dir = tmp_path / "out"
    assert history.closed_month_restatement(
        spark, source, POLICY, str(out_dir)
    ).isEmpty()
    initial_mtimes = get_modified_times(out_dir)

    backdated_row = make_log_row(
        4, 2, "2025-03-02 09:00", "PL", "CS", fecha="2025-01-31"
    )
    backdated_source = write_source(
        tmp_path / "later", logs_contratos=[*LOG_ROWS, backdated_row]
    )
    changes_df = history.closed_month_restatement(
        spark, backdated_source, POLICY, str(out_dir)
    )
    assert collect_sorted_rows(changes_df) == [
        (2, 202501, "PL", "CS", "changed"),
        (2, 202502, "PL", "CS", "changed"),
    ]
    restated_mtimes = get_modified_times(out_dir)
    assert initial_mtimes.items() <= restated_mtimes.items()
    assert {
        path.parent.name for path in restated_mtimes.keys() - initial_mtimes.keys()
    } == {"ym=202501", "ym=202502"}
    book_df = (
        history.get_status_book_table(spark, str(out_dir))
        .read()
        .filter("loan_id = 2 AND ym >= 202412")
    )
    assert collect_sorted_rows(book_df, "ym", "status") == [
        (202412, "PL"),
        (202501, "CS"),
        (202502, "CS"),
    ]

    history.closed_month_restatement(spark, backdated_source, POLICY, str(out_dir))
    assert get_modified_times(out_dir) == restated_mtimes

    reversal_row = make_log_row(
        5, 2, "2025-03-03 09:00", "CS", "PL", fecha="2025-01-31"
    )
    reverted_source = write_source(
        tmp_path / "latest", logs_contratos=[*LOG_ROWS, backdated_row, reversal_row]
    )
    assert history.closed_month_restatement(
        spark, reverted_source, POLICY, str(out_dir)
    ).isEmpty()
    assert (
        history.get_status_book_table(spark, str(out_dir))
        .read()
        .filter("status = 'CS'")
        .isEmpty()
    )


def test_cli_exports_csv_and_validates_date_order(spark, source, tmp_path, capsys):
    args = [
        "loan_attributes",
        "--source",
        source,
        "--out",
        str(tmp_path),
        "--run-date",
        "2025-03-04",
    ]
    main([*args, "--geography", "MX", "--to", "csv", "--decimals", "3"])
    rows = read_csv_rows(tmp_path / "results" / "loan_attributes" / "2025-03-04_MX")
    assert [row["initial_ltv"] for row in rows] == ["0.750"] * 2
    with pytest.raises(SystemExit):
        main([*args, "--cutoff", "2026-01-01"])
    assert "must be in that order" in capsys.readouterr().err
