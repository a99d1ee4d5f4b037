"""Streaming views of the status log.

Log rows can be duplicated or arrive months late and must not be lost, so there is no watermark.
Each view stores its checkpoint next to its table and resumes from it on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendlake import codes
from lendlake.functions.columns import is_in, select_report_columns
from lendlake.functions.money import MONEY
from lendlake.functions.months import ym
from lendlake.operators.ordered import previous_non_null, scan
from lendlake.sources.ledger import Ledger, decode_statuses, rename_log_columns
from lendlake.storage.keyed_table import KeyedTable
from lendlake.streaming.runner import LiveView, add_to_totals, start, state_on_disk

RELAPSE_ALERT_DAYS = 90

_FLOWS_SCHEMA = f"ym INT, status STRING, in_cases BIGINT, out_cases BIGINT, in_capital {MONEY}, out_capital {MONEY}"
_CURE_RELAPSE_EVENTS_SCHEMA = "log_id BIGINT, loan_id BIGINT, recorded_at TIMESTAMP_NTZ, capital DECIMAL(12, 2), is_cure BOOLEAN"
_ALERTS_SCHEMA = """
    relapse_log_id BIGINT, cure_log_id BIGINT, loan_id BIGINT, cured_on DATE, relapsed_on DATE, days INT,
    capital DECIMAL(12, 2)
"""


def track_status_flows(
    log_stream: DataFrame, ledger: Ledger, root: str, every: str | None = None
) -> LiveView:
    """Maintain monthly inflows and outflows of cases and capital for each status.

    Deduplication state (the log ids seen so far) is distributed evenly across executors and stored in RocksDB.
    """
    folder = f"{root}/live_status_flows"
    table = KeyedTable(
        ledger.spark, f"{folder}/totals", _FLOWS_SCHEMA, ["ym", "status"]
    )
    flows_df = (
        decode_statuses(rename_log_columns(log_stream), ledger.status_codes)
        .selectExpr(
            "log_id", f"{ym('recorded_at')} AS ym", "status_in", "status_out", "capital"
        )
        .dropDuplicates(["log_id"])
        .selectExpr(
            "ym",
            "capital",
            "stack(2, 1, status_in, 0, status_out) AS (in_cases, status)",
        )
        .filter("status IS NOT NULL")
        .selectExpr(
            "* EXCEPT (capital)",
            "1 - in_cases AS out_cases",
            "IF(in_cases = 1, capital, 0) AS in_capital",
            "IF(in_cases = 0, capital, 0) AS out_capital",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not add_to_totals(table, batch_id, batch_df):
            # A replayed batch is already counted, but must be fully consumed for Spark to commit its deduplication state.
            batch_df.write.format("noop").mode("append").save()

    with state_on_disk(log_stream.sparkSession):
        query = start(
            flows_df.writeStream.foreachBatch(process_batch),
            f"{folder}/progress",
            every,
        )
    return LiveView(
        [query],
        lambda: select_report_columns(
            table.read(), "*", "in_cases - out_cases AS net_cases"
        ),
    )


def detect_relapses(events_df: DataFrame) -> DataFrame:
    """Given cure and relapse events, return relapses within ``RELAPSE_ALERT_DAYS`` of the loan's previous cure."""
    # Relapses sort first on timestamp ties, so they only match strictly earlier cures.
    with_previous_cure_df = scan(
        events_df,
        ["loan_id"],
        ["recorded_at", "is_cure", "log_id"],
        {"cure": previous_non_null("IF(is_cure, (log_id, recorded_at), NULL)")},
    )
    relapses_df = with_previous_cure_df.filter("NOT is_cure").selectExpr(
        "log_id AS relapse_log_id",
        "cure.log_id AS cure_log_id",
        "loan_id",
        "date(cure.recorded_at) AS cured_on",
        "date(recorded_at) AS relapsed_on",
        "datediff(relapsed_on, cured_on) AS days",
        "capital",
    )
    return relapses_df.filter(f"days <= {RELAPSE_ALERT_DAYS}")


def track_relapses(
    log_stream: DataFrame, ledger: Ledger, root: str, every: str | None = None
) -> LiveView:
    """Maintain one alert for each relapse into NPL within 90 days of a cure.

    Cure and relapse events are stored on arrival, and each loan in a batch is re-evaluated against
    its full history. A late-arriving cure can only shorten the gap to a relapse, so alerts are
    inserted or updated but never deleted.
    """
    folder = f"{root}/live_relapse_alerts"
    history_table = KeyedTable(
        ledger.spark,
        f"{folder}/turns",
        _CURE_RELAPSE_EVENTS_SCHEMA,
        ["loan_id", "log_id"],
        by_loan_range=True,
    )
    alerts_table = KeyedTable(
        ledger.spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["relapse_log_id"]
    )
    is_cure = (
        f"(status_out = 'NPL' AND {is_in('status_in', codes.PERFORMING_STATUSES)})"
    )
    is_relapse = (
        f"(status_in = 'NPL' AND {is_in('status_out', codes.PERFORMING_STATUSES)})"
    )
    events_df = (
        decode_statuses(rename_log_columns(log_stream), ledger.status_codes)
        .filter(f"{is_cure} OR {is_relapse}")
        .selectExpr(
            "log_id", "loan_id", "recorded_at", "capital", f"{is_cure} AS is_cure"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.upsert(batch_id, batch_df.distinct())
        alerts_table.upsert(
            batch_id, detect_relapses(history_table.rows_of_loans(batch_df))
        )

    query = start(
        events_df.writeStream.foreachBatch(process_batch), f"{folder}/progress", every
    )
    return LiveView([query], lambda: select_report_columns(alerts_table.read()))
