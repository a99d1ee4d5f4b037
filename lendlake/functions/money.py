"""SQL expressions for monetary amounts. Amounts remain exact decimals until report output."""

from __future__ import annotations

from decimal import Decimal

# The highest decimal precision that Spark stores as a 64-bit integer, both in rows and in Parquet.
MONEY = "DECIMAL(18, 2)"


def as_money(amount: str) -> str:
    """Return SQL that casts to ``MONEY``, narrowing decimal arithmetic results before a shuffle or write."""
    return f"CAST({amount} AS {MONEY})"


def sum_null_as_zero(*amounts: str) -> str:
    """Return SQL for the row-wise sum of ``amounts``, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({amount}, 0)" for amount in amounts) + ")"


def total(amount: str, where: str | None = None) -> str:
    """Return a SQL aggregate that sums ``amount`` over rows matching ``where``, or 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def sum_money(amount: str, where: str | None = None) -> str:
    """Return a SQL aggregate like :func:`total` that sums row-level amounts as integer cents, at half the cost.

    The conversion is exact for amounts with two decimals below 10 ** 13, so use ``total`` for pre-aggregated amounts.
    """
    return as_money(f"{total(f'bigint(rint(double({amount}) * 100))', where)} * 0.01")


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds ``amount`` to cents using half-even rounding."""
    return as_money(f"bround({amount}, 2)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded quotient, or 0 when the denominator is 0 or null."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded half-even to four decimals, or 0 when the denominator is 0 or null."""
    return f"coalesce(bround(try_divide({as_money(numerator)}, {as_money(denominator)}), 4), 0)"


def net_of_vat(gross: str, vat_rate: Decimal) -> str:
    """Return SQL for the net portion of a VAT-inclusive amount, rounded to cents."""
    return round_to_cents(f"{as_money(gross)} / {1 + vat_rate}")


def included_vat(gross: str, vat_rate: Decimal) -> str:
    """Return SQL for the VAT included in ``gross``. This and :func:`net_of_vat` sum to ``gross``."""
    return f"({gross} - {net_of_vat(gross, vat_rate)})"


def format_percent(percent: str) -> str:
    """Return SQL that formats a percentage with two decimals, e.g. '23.90%', preserving nulls."""
    return f"concat(string({round_to_cents(percent)}), '%')"
