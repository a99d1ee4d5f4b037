"""Reference queries, in DuckDB SQL, that specify each job's expected output from the raw source tables.

A job's spec is the ``<job name>.sql`` file next to its module. It is written for
readability, shares no code with the job, and is used by the tests to validate the job's output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TERMS_PATH = Path(__file__).parent / "sources" / "shared_terms.sql"


def get_spec_path(job: Callable) -> Path:
    """Return the path to a job's SQL spec. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def with_shared_terms(query: str) -> str:
    """Wrap ``query`` in a single statement that defines the shared CTEs, such as ``booked`` and ``installments``."""
    return f"{_SHARED_TERMS_PATH.read_text()}SELECT * FROM (\n{query})"


def load_spec_sql(job: Callable) -> str:
    """Load a job's spec as an executable SQL statement."""
    return with_shared_terms(get_spec_path(job).read_text())
