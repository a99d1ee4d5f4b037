"""Loan-book analytics on Apache Spark for installment loans secured on cars.

The jobs are listed in :mod:`lendlake.jobs`; this module exports the classes and helpers needed to run them.
"""

from lendlake.policy import Policy
from lendlake.session import build_session
from lendlake.sources import Ledger, Snapshot, catalog_source, mexican_book
from lendlake.storage.publish import Destination
from lendlake.storage.versions import VersionedFolder

__all__ = [
    "Destination",
    "Ledger",
    "Policy",
    "Snapshot",
    "VersionedFolder",
    "build_session",
    "catalog_source",
    "mexican_book",
]
