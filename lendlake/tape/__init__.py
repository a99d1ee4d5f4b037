"""Loan-level data: the loan tape and cash allocation."""
