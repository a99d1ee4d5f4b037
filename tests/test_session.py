"""Tests that wide-table writes apply a JIT-friendly codegen method limit and preserve the session config."""

from __future__ import annotations

import pytest

from lendlake.plans import finance
from lendlake.sources import Ledger
from lendlake.storage.publish import Destination
from lendlake.tape import collections

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture
def limits(spark, settings, monkeypatch) -> list[str]:
    """Unset the session's ``hugeMethodLimit`` and record the value in effect during each write."""
    settings({HUGE_METHOD_LIMIT_SETTING: "65535"})
    spark.conf.unset(HUGE_METHOD_LIMIT_SETTING)
    recorded_limits = []
    original_write = Destination.write
    monkeypatch.setattr(
        Destination,
        "write",
        lambda *args: recorded_limits.append(spark.conf.get(HUGE_METHOD_LIMIT_SETTING))
        or original_write(*args),
    )
    return recorded_limits


def test_collections_tape_applies_huge_method_limit_unless_configured(
    spark, limits, monkeypatch, tmp_path
):
    monkeypatch.setattr(collections, "collections_of", lambda ledger: spark.range(3))
    assert (
        collections.collections_tape(spark, "unused", out_dir=str(tmp_path)).count()
        == 3
    )
    assert (
        limits == ["8000"] and spark.conf.get(HUGE_METHOD_LIMIT_SETTING, None) is None
    )

    spark.conf.set(HUGE_METHOD_LIMIT_SETTING, "4000")
    collections.collections_tape(spark, "unused", out_dir=str(tmp_path))
    assert (
        limits == ["8000", "4000"]
        and spark.conf.get(HUGE_METHOD_LIMIT_SETTING) == "4000"
    )


def test_resumable_run_applies_huge_method_limit_during_write(spark, limits, tmp_path):
    run_log = finance.RunLog(Ledger(spark, "unused"), str(tmp_path), ("run",))
    assert (
        finance.deliver_idempotently(
            spark.range(3), "rows", Destination("parquet", str(tmp_path)), run_log
        ).count()
        == 3
    )
    assert (
        limits == ["8000"] and spark.conf.get(HUGE_METHOD_LIMIT_SETTING, None) is None
    )
