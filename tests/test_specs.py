"""Tests that every job with a SQL specification returns exactly the same result as that SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest

from lendlake.jobs import JOBS
from lendlake.operators.ordered import SLICE_ROWS_SETTING
from lendlake.specs import get_spec_path, load_spec_sql
from tests.support import (
    assert_meets_spec,
    assert_same_table,
    run_sql,
    get_sample_data_path,
)

JOBS_WITH_SPECS = [job for job in JOBS if get_spec_path(job).exists()]

# Policy overrides, and the matching replacements for the default policy's literals in the SQL specs.
ALTERNATE_POLICY = {
    "products": (13, 40),
    "start": date(2024, 1, 1),
    "cutoff": date(2024, 11, 15),
    "run_date": date(2025, 3, 5),
    "status_from": 202405,
    "legacy_closed_from": 202405,
    "last_old_style_loan": 12795,
}
ALTERNATE_POLICY_REPLACEMENTS = {
    "(3, 13, 14)": "(13, 40)",
    "3318": "12795",
    **{"2021-01-01": "2024-05-01", "202101": "202405"},
    **{"2017-01-01": "2024-01-01", "2017-01-31": "2024-01-31", "201701": "202401"},
    **{"2025-02-01": "2024-11-15", "2025-02-28": "2024-11-30", "202502": "202411"},
    **{"2025-01-31": "2024-10-31", "202501": "202410", "2024-02-01": "2023-11-01"},
    **{
        "2025-08-05": "2025-03-05",
        "2025-07-01": "2025-02-01",
        "2025-07-31": "2025-02-28",
        "202507": "202502",
    },
    **{"2025-04-30": "2024-11-30", "202504": "202411", "202407": "202402"},
}


def assert_meets_spec_under_alternate_policy(spark, job: Callable, source: str) -> int:
    policy = replace(
        inspect.signature(job).parameters["policy"].default, **ALTERNATE_POLICY
    )
    sql = re.sub(
        "|".join(map(re.escape, ALTERNATE_POLICY_REPLACEMENTS)),
        lambda match: ALTERNATE_POLICY_REPLACEMENTS[match[0]],
        load_spec_sql(job),
    )
    result = job(spark, source, policy).toArrow()
    assert_same_table(result, run_sql(source, sql))
    return result.num_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected comparisons by test ID, run concurrently because each leaves most cores idle."""
    small_slice_session = spark.newSession()
    small_slice_session.conf.set(SLICE_ROWS_SETTING, "4")
    checks_by_case = {
        "sample": lambda job: assert_meets_spec(
            spark, job, get_sample_data_path("sf0.001")
        ),
        "awkward": lambda job: assert_meets_spec(small_slice_session, job, awkward),
        "other policy": lambda job: assert_meets_spec_under_alternate_policy(
            spark, job, awkward
        ),
    }

    def compare(job: Callable, case: str) -> int:
        return checks_by_case[case](job)

    pool = ThreadPoolExecutor(max_workers=4)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "awkward", "other policy"])
@pytest.mark.parametrize("job", JOBS_WITH_SPECS, ids=lambda job: job.__name__)
def test_job_meets_spec(request, comparisons, job, case):
    """The ``awkward`` edge-case run also splits large loans into slices and requires a non-empty result."""
    row_count = comparisons[request.node.nodeid].result()
    assert row_count > 0 or case != "awkward"
