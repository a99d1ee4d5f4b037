"""Credit risk metrics for the loan book."""
