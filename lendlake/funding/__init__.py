"""Funding owners and their reports."""
