"""Tests for SQL expression builders and run parameters."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from lendlake.functions import buckets, money, months
from lendlake.functions.columns import literal, aliased_columns, is_in
from lendlake.policy import Policy


def evaluate(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


@settings(database=None, deadline=None)
@given(
    strategies.dates(date(1900, 1, 1), date(2200, 1, 1)), strategies.integers(-500, 500)
)
def test_month_arithmetic_round_trips(day, offset):
    month = months.month_of(day)
    assert (
        months.first_day(month)
        <= day
        <= months.last_day(month)
        < months.first_day(months.shift_month(month, 1))
    )
    assert months.shift_month(months.shift_month(month, offset), -offset) == month


def test_month_expressions_handle_year_boundaries(spark):
    assert evaluate(
        spark,
        months.months_since("202411", "202502"),
        months.index_to_month(f"{months.month_to_index('202412')} + 1"),
        months.month_end("202402"),
        months.quarter_label("202410"),
        months.is_valid_month("202513"),
    ) == [3, 202501, date(2024, 2, 29), "Q4", False]


def test_month_range_lists_months_and_rejects_reversed_bounds():
    assert months.MonthRange.of(202411, 202502).all == [202411, 202412, 202501, 202502]
    with pytest.raises(ValueError, match="after its end"):
        months.MonthRange.of(202503, 202502)


def test_rounding_is_half_even_on_exact_values(spark):
    rounded = evaluate(
        spark,
        money.round_to_cents("0.125"),
        money.round_to_cents("0.135"),
        money.rounded_ratio("1", "160"),
    )
    assert rounded == [Decimal("0.12"), Decimal("0.14"), Decimal("0.0062")]


def test_sum_money_is_exact_up_to_precision_limit(spark):
    cents_expr = "xxhash64(id) % bigint(pow(10, 1 + id % 15))"
    amounts_df = spark.range(300_000).selectExpr(
        "id div 3 AS key", f"CAST({cents_expr} * 0.01 AS DECIMAL(15, 2)) AS amount"
    )
    sums_df = amounts_df.groupBy("key").agg(
        *aliased_columns(fast=money.sum_money("amount"), exact="sum(amount)")
    )
    assert sums_df.filter("NOT fast <=> exact").isEmpty()
    assert evaluate(
        spark,
        money.sum_money("CAST(NULL AS DECIMAL(12, 2))"),
        money.sum_money("1.5", "false"),
    ) == [0, 0]


def test_division_by_zero_or_null_returns_zero(spark):
    assert evaluate(
        spark,
        money.safe_divide("5", "0"),
        money.safe_divide("5", "NULL"),
        money.rounded_ratio("5", "0"),
    ) == [0, 0, 0]


def test_net_and_vat_sum_to_gross(spark):
    rate = Decimal("0.21")
    amounts_df = spark.range(-3000, 3000).selectExpr(
        "CAST(id / 100 AS DECIMAL(12, 2)) AS gross"
    )
    net = money.net_of_vat("gross", rate)
    vat = money.included_vat("gross", rate)
    assert amounts_df.filter(
        f"{vat} != bround(gross * 0.21 / 1.21, 2) OR {net} + {vat} != gross"
    ).isEmpty()


def test_bucket_boundaries(spark):
    delinquency_buckets = evaluate(
        spark,
        *map(
            buckets.delinquency_bucket,
            ["NULL", "-9", "5", "6", "30", "31", "180", "181"],
        ),
    )
    assert delinquency_buckets == [
        "Current",
        "Current",
        "Current",
        "1-30d",
        "1-30d",
        "31-60d",
        "151-180d",
        ">180d",
    ]
    age_buckets = evaluate(
        spark, *map(buckets.status_age_bucket, ["NULL", "29", "30", "180"])
    )
    assert age_buckets == [None, "0-29", "30-59", "180+"]


def test_literals_handle_quotes_and_empty_lists(spark):
    assert evaluate(spark, literal("it's a \\ b"), is_in("1", [])) == [
        "it's a \\ b",
        False,
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"geography": "FR"},
        {"products": ()},
        {"products": ("3",)},
        {"start": date(2025, 3, 1)},
        {"run_date": date(2025, 1, 1)},
        {"status_from": 202113},
        {"status_to": 2025},
    ],
    ids=str,
)
def test_policy_rejects_invalid_parameters(mistake):
    with pytest.raises(ValueError):
        Policy(**mistake)


def test_policy_derives_reporting_dates():
    policy = Policy(cutoff=date(2024, 3, 15), run_date=date(2025, 1, 2))
    assert (policy.last_closed_month, policy.review_date) == (202412, date(2024, 2, 29))
    assert Policy(cutoff=date(2024, 3, 31)).review_date == date(2024, 3, 31)
