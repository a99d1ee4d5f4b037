"""Test that task size stays bounded as the loan book grows."""

from __future__ import annotations

import pytest

from lendlake.finance import cash
from tests.support import make_loan, write_source
from tests.test_buckets import NO_BROADCASTS, iter_operator_paths


@pytest.mark.parametrize("loans_per_core", [150, 450])
def test_monthly_export_limits_exploded_months_per_task(
    spark, settings, monkeypatch, tmp_path, loans_per_core
):
    settings({**NO_BROADCASTS, "spark.lendlake.monthsPerTask": "250"})
    num_loans = loans_per_core * spark.sparkContext.defaultParallelism
    captured_dfs = []
    materialize = cash.materialize
    source = write_source(
        tmp_path, contratos=[make_loan(n, "2024-10-10") for n in range(num_loans)]
    )
    monkeypatch.setattr(
        cash,
        "materialize",
        lambda df, label: captured_dfs.append(df) or materialize(df, label),
    )
    report_df = cash.full_installment_actuals(spark, source)
    rows_per_task = [
        row[1]
        for row in report_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 5 * num_loans and max(rows_per_task) <= 2 * 250
    for operator_path in iter_operator_paths(captured_dfs[0], "cuotacapital"):
        assert not {"Sort", "Exchange"} & set(
            operator_path[operator_path.index("Generate") :]
        )
