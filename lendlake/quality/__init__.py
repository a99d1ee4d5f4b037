"""Audits and reconciliations of the source data."""
