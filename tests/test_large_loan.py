"""Data skew tests: instalment-level jobs distribute a loan with half of all instalments across many tasks."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from lendlake import jobs
from lendlake.operators.ordered import SLICE_ROWS_SETTING
from lendlake.sources import Ledger
from lendlake.tape.collections import collections_of
from tests.support import (
    SMALL_CLUSTER_CONF,
    make_installment,
    get_largest_task_share,
    make_loan,
    write_source,
    write_table,
)

LOANS, ROWS, FILES = 500, 80_000, 8


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("large-loan")
    write_source(
        source_dir, contratos=[make_loan(n, "2025-01-01") for n in range(LOANS)]
    )
    dates = [date(2025, 1, 1) + timedelta(days=n) for n in range(37)]
    rows = [
        make_installment(
            n, n % 2 and n % LOANS, dates[n % 37], dates[n % 31], capitalpendiente=n
        )
        for n in range(ROWS)
    ]
    for part in range(FILES):
        write_table(
            source_dir / "parts" / f"{part}.parquet",
            "cuotas",
            rows[part * ROWS // FILES :][: ROWS // FILES],
        )
    return lambda table: spark.read.parquet(
        str(source_dir / ("parts" if table == "cuotas" else f"{table}.parquet"))
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.installment_facts,
        jobs.loan_tape_rows,
        jobs.tape_book_months,
        jobs.balance_resequencing,
        jobs.live_segment_slicing,
        jobs.owner_on_payment_date,
        jobs.portfolio_build,
    ],
    ids=lambda job: job.__name__,
)
def test_job_splits_skewed_loan_across_tasks(spark, settings, source, job):
    settings(
        {
            **SMALL_CLUSTER_CONF,
            SLICE_ROWS_SETTING: "500",
            "spark.sql.files.minPartitionNum": str(FILES),
        }
    )
    assert get_largest_task_share(job(spark, source), "hash(*)") < 0.25


def test_collections_tape_splits_skewed_loan_across_tasks(spark, settings, source):
    settings(
        {
            **SMALL_CLUSTER_CONF,
            SLICE_ROWS_SETTING: "500",
            "spark.sql.files.minPartitionNum": str(FILES),
        }
    )
    assert (
        get_largest_task_share(collections_of(Ledger(spark, source)), "hash(*)") < 0.25
    )
