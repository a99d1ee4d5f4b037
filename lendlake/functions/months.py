"""Calendar month helpers. Months are ``yyyymm`` integers, named ``ym`` throughout the library."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from lendlake.functions.columns import literal

_MONTH_ABBREVIATIONS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def ym(date_expr: str) -> str:
    """Return SQL for the ``yyyymm`` month of a date or timestamp."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def month_to_index(month: str) -> str:
    """Return SQL for a sequential month index, where consecutive months differ by one even across years."""
    return f"int({month} div 100 * 12 + {month} % 100 - 1)"


def index_to_month(index: str) -> str:
    """Return SQL that converts a month index to ``yyyymm``; the inverse of :func:`month_to_index`."""
    return f"int(({index}) div 12 * 100 + ({index}) % 12 + 1)"


def months_since(start: str, end: str) -> str:
    """Return SQL for the number of calendar months from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"({month_to_index(end)} - {month_to_index(start)})"


def month_start(month: str) -> str:
    """Return SQL for the first day of a month."""
    return f"make_date(int({month} div 100), {month} % 100, 1)"


def month_end(month: str) -> str:
    """Return SQL for the last day of a month."""
    return f"last_day({month_start(month)})"


def quarter_label(month: str) -> str:
    """Return SQL for a month's quarter label, 'Q1' to 'Q4'."""
    return f"concat('Q', quarter({month_start(month)}))"


def is_valid_month(month: str) -> str:
    """Return a SQL predicate checking that an integer has six digits and ends in 01 to 12."""
    return f"({month} BETWEEN 100001 AND 999912 AND {month} % 100 BETWEEN 1 AND 12)"


def month_of(day: date) -> int:
    """Return the ``yyyymm`` month of a date."""
    return day.year * 100 + day.month


def shift_month(month: int, num_months: int) -> int:
    """Add ``num_months`` to ``month``; negative values shift it earlier."""
    year, offset = divmod(month // 100 * 12 + month % 100 - 1 + num_months, 12)
    return year * 100 + offset + 1


def first_day(month: int) -> date:
    """Return the first day of a month. Raises ``ValueError`` if the month is invalid."""
    return date(month // 100, month % 100, 1)


def last_day(month: int) -> date:
    """Return the last day of a month. Raises ``ValueError`` if the month is invalid."""
    return (first_day(month) + timedelta(days=31)).replace(day=1) - timedelta(days=1)


def short_label(month: int) -> str:
    """Format a month in English, e.g. 'Mar-24', regardless of the system locale."""
    return f"{_MONTH_ABBREVIATIONS[month % 100 - 1]}-{month // 100 % 100:02d}"


@dataclass(frozen=True)
class MonthRange:
    """A reporting range from the month ``first`` through the date ``ends_on``, inclusive."""

    first: int
    ends_on: date

    def __post_init__(self) -> None:
        if first_day(self.first) > self.ends_on:
            raise ValueError(
                f"the range starts in {self.first}, after its end {self.ends_on}"
            )

    @classmethod
    def of(cls, first: int, last: int) -> MonthRange:
        """Create a range of full months from ``first`` through ``last``."""
        return cls(first, last_day(last))

    @classmethod
    def up_to(cls, last: int) -> MonthRange:
        """Create a range covering all history through the month ``last``."""
        return cls.of(month_of(date.min), last)

    @classmethod
    def at(cls, day: date) -> MonthRange:
        """Create a month-to-date range ending on ``day``."""
        return cls(month_of(day), day)

    @property
    def last(self) -> int:
        return month_of(self.ends_on)

    @property
    def all(self) -> list[int]:
        """All months in the range, in ascending order."""
        months = [self.first]
        while months[-1] < self.last:
            months.append(shift_month(months[-1], 1))
        return months

    def reached(self, date_expr: str) -> str:
        """Return a pushdown-friendly SQL predicate checking that a date or timestamp is on or before ``ends_on``."""
        return f"{date_expr} < {literal(self.ends_on + timedelta(days=1))}"

    def holds(self, date_expr: str) -> str:
        """Return a pushdown-friendly SQL predicate checking that a date or timestamp is within the range."""
        return f"({date_expr} >= {literal(first_day(self.first))} AND {self.reached(date_expr)})"

    def visible_from(self, date_expr: str) -> str:
        """Return SQL for the month of ``date_expr``, with earlier months clamped to the start of the range.

        Grouping by it aggregates all earlier history into the first month before the shuffle.
        """
        return f"greatest({ym(date_expr)}, {self.first})"
