"""Reporting run parameters: loan selection, date ranges and country-specific rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from lendlake.functions.columns import is_in
from lendlake.functions.months import MonthRange, month_of, shift_month

# VAT rate of each geography the lender reports on.
VAT_RATES = {"ESP": Decimal("0.21"), "MX": Decimal("0.16")}


@dataclass(frozen=True)
class Policy:
    """Validated run parameters. Results never depend on the system clock, so runs are reproducible."""

    geography: str = "ESP"
    products: tuple[int, ...] = (3, 13, 14)
    start: date = date(2017, 1, 1)
    cutoff: date = date(2025, 2, 1)
    run_date: date = date(2025, 8, 5)

    # Month range of the status reports. The end defaults to the month before the run date.
    status_from: int = 202101
    status_to: int | None = None

    # Loans that finance manually includes or excludes. The eligibility report always shows their effect,
    # and the tapes always omit excluded loans. Set ``apply_loan_lists`` to apply both lists in all jobs.
    forced_loans: tuple[int, ...] = (108, 277, 430, 546, 770)
    excluded_loans: tuple[int, ...] = (322,)
    apply_loan_lists: bool = False

    # Grace period in which a payment after the due date is still on time, rounding tolerance
    # between a payment and its components, and the maximum overpayment retained as a fee.
    grace_days: int = 5
    tolerance: Decimal = Decimal("0.02")
    small_excess: Decimal = Decimal("3")

    # Spanish loans up to this ID include the origination fee in the principal.
    last_old_style_loan: int = 3318

    # ID range of Spanish legacy loans that finance reports as repaid from a given month, and the exceptions.
    legacy_loans: tuple[int, int] = (9, 700)
    legacy_exceptions: tuple[int, ...] = (108, 277, 430, 546, 577, 600)
    legacy_closed_from: int = 202101

    # Spanish payoffs incur VAT on the origination fee only from this loan ID and this date onwards.
    fee_vat_from_loan: int = 12801
    fee_vat_from_date: date = date(2024, 10, 1)

    def __post_init__(self) -> None:
        if self.geography not in VAT_RATES:
            raise ValueError(
                f"unknown geography {self.geography!r}; choose from {sorted(VAT_RATES)}"
            )
        if not self.products or not all(
            isinstance(product, int) for product in self.products
        ):
            raise ValueError(
                f"products must be one or more integers, not {self.products!r}"
            )
        if not self.start <= self.cutoff <= self.run_date:
            raise ValueError(
                f"start {self.start}, cut-off {self.cutoff} and run date {self.run_date} must be in that order"
            )
        for month in (self.status_from, self.last_closed_month):
            if not (100001 <= month <= 999912 and 1 <= month % 100 <= 12):
                raise ValueError(f"{month} is not a month of the form yyyymm")

    @property
    def vat_rate(self) -> Decimal:
        return VAT_RATES[self.geography]

    @property
    def is_mexican(self) -> bool:
        return self.geography == "MX"

    @property
    def loan_selection(self) -> tuple:
        """The parameters that determine which loans are booked."""
        loan_lists = (
            (sorted(self.forced_loans), sorted(self.excluded_loans))
            if self.apply_loan_lists
            else None
        )
        return sorted(self.products), self.start, loan_lists

    @property
    def last_closed_month(self) -> int:
        """The last month of the status reports."""
        return self.status_to or shift_month(month_of(self.run_date), -1)

    @property
    def review_date(self) -> date:
        """The last month end on or before the cut-off."""
        return (self.cutoff + timedelta(days=1)).replace(day=1) - timedelta(days=1)

    @property
    def book_months(self) -> MonthRange:
        """The month range of the finance reports, from the start month through the cut-off month."""
        return MonthRange.of(month_of(self.start), month_of(self.cutoff))

    @property
    def status_months(self) -> MonthRange:
        """The month range of the status reports."""
        return MonthRange.of(self.status_from, self.last_closed_month)

    @property
    def history_months(self) -> MonthRange:
        """The month range from the start month through the last closed month."""
        return MonthRange.of(month_of(self.start), self.last_closed_month)

    @property
    def is_old_style(self) -> str:
        """SQL predicate matching loans whose origination fee is included in the principal."""
        return (
            "false" if self.is_mexican else f"(loan_id <= {self.last_old_style_loan})"
        )

    @property
    def is_closed_legacy(self) -> str:
        """SQL predicate matching loan-months in which a legacy loan is reported as repaid."""
        if self.is_mexican:
            return "false"
        first_id, last_id = self.legacy_loans
        is_exception = is_in("loan_id", self.legacy_exceptions)
        return f"(loan_id BETWEEN {first_id} AND {last_id} AND NOT {is_exception} AND ym >= {self.legacy_closed_from})"


DEFAULT_POLICY = Policy()
MEXICAN_POLICY = Policy(geography="MX")
