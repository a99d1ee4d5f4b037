"""Constants for loan statuses and the codes used in the lender's source tables."""

from __future__ import annotations

# Loan statuses.
#   PL         performing
#   RPL, CPL   performing under an agreement, before and after the car's title is transferred
#   NPL        non-performing
#   CPR        car pending repossession
#   CPS        car pending sale
#   CS         car sold
#   LLR        in the loan loss reserve
#   IMP        written off ("Impairment" is the legacy label)
#   Amortized  repaid
PERFORMING_STATUSES = ("PL", "RPL", "CPL")
AGREEMENT_STATUSES = ("RPL", "CPL")
ACTIVE_STATUSES = (*PERFORMING_STATUSES, "NPL", "CPR", "CPS", "LLR")
WRITTEN_OFF_STATUSES = ("IMP", "Impairment")
CLOSED_STATUSES = ("Amortized", "CS")

# Statuses that have a different label in accounting's reports.
ACCOUNTING_LABELS = {"Amortized": "Amortizado", "IMP": "Impairments"}

# Status log code for a loan that was paid off with a new loan to the same customer.
EXTENSION_CODE = "C33"

# State code for a voided loan or agreement.
VOID = 2

# Product type reported to investors on the collections tape; the lender has only one.
PRODUCT_TYPE = "Individual"

# Payment method code for customers who pay by post.
PAID_BY_POST = 6

# Instalment states.
OPEN = "0"
PAID = "1"
PAID_SHORT = "4"
CANCELLED = "5"

# Segment ID of a loan's original schedule; agreements use the agreement ID as their segment.
ORIGINAL_SEGMENT = -1

# Car sale cost types excluded from selling expenses.
INTERNAL_HANDLING_COST = 9
SALE_VAT_COST = 10

# Funding owners: the lender's own book, and the name prefix for special-purpose vehicles.
OWN_BOOK = "Cartera propia"
SPV_PREFIX = "SPV"
