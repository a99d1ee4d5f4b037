"""Readers for the lender's source tables."""

from lendlake.sources.ledger import Ledger
from lendlake.sources.tables import Snapshot, Source, catalog_source, mexican_book

__all__ = ["Ledger", "Snapshot", "Source", "catalog_source", "mexican_book"]
