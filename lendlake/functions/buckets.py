"""Day-count buckets used by the aging and status reports."""

from __future__ import annotations

from collections.abc import Mapping

# Delinquency buckets mapped to their inclusive upper bound in days past due.
DELINQUENCY_BUCKETS: Mapping[str, int | None] = {
    "Current": 5,
    "1-30d": 30,
    "31-60d": 60,
    "61-90d": 90,
    "91-120d": 120,
    "121-150d": 150,
    "151-180d": 180,
    ">180d": None,
}

# Time-in-status buckets mapped to their inclusive upper bound in days.
STATUS_AGE_BUCKETS: Mapping[str, int | None] = {
    "0-29": 29,
    "30-59": 59,
    "60-89": 89,
    "90-119": 119,
    "120-149": 149,
    "150-179": 179,
    "180+": None,
}


def delinquency_bucket(days_late: str) -> str:
    """Return SQL for the delinquency bucket. Null ``days_late`` (nothing due) is treated as current."""
    return _bucket_case_expr(f"coalesce({days_late}, 0)", DELINQUENCY_BUCKETS)


def status_age_bucket(days: str) -> str:
    """Return SQL for the time-in-status bucket, preserving nulls."""
    return _bucket_case_expr(days, STATUS_AGE_BUCKETS)


def _bucket_case_expr(days: str, buckets: Mapping[str, int | None]) -> str:
    when_clauses = (
        f"WHEN {days} {'IS NOT NULL' if upper_bound is None else f'<= {upper_bound}'} THEN '{label}'"
        for label, upper_bound in buckets.items()
    )
    return f"CASE {' '.join(when_clauses)} END"
