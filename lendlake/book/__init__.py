"""Monthly loan book: loan attributes, statuses and balances."""
