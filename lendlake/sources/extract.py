"""Ingest and validate a CSV extract of instalments, and cache it as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake import codes
from lendlake.functions.columns import aliased_columns, is_in, select_report_columns
from lendlake.functions.money import total
from lendlake.sources.ledger import Ledger
from lendlake.sources.schemas import SCHEMAS
from lendlake.sources.tables import digest
from lendlake.storage import files
from lendlake.storage.publish import CSV_READ_OPTIONS
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import materialize

_PARSED_SCHEMA = f"{SCHEMAS['cuotas']}, raw_line STRING"


def classify_rows(parsed: DataFrame, ledger: Ledger) -> DataFrame:
    """Add an ``outcome`` to each parsed row: 'accepted' or the first matching rejection reason.

    A row is a duplicate if a row with a lower id matches it on every other column. Duplicates are
    found by aggregating and joining back, so even a large duplicate group is distributed across tasks.
    """
    dedup_columns = [name for name in parsed.columns if name not in ("id", "raw_line")]
    dedup_key = f"struct({', '.join(dedup_columns)})"
    duplicates = (
        parsed.filter("raw_line IS NULL")
        .groupBy(*dedup_columns)
        .agg(*aliased_columns(first_id="min(id)", last_id="max(id)"))
        .filter("first_id < last_id")
        .selectExpr(f"{dedup_key} AS content", "first_id")
    )
    loans = ledger.loans.selectExpr(
        "loan_id AS idcontratos", "paid_out_on", "true AS is_known"
    )
    is_settled = is_in("estado", (codes.PAID, codes.PAID_SHORT, codes.CANCELLED))
    outcome = f"""CASE
        WHEN raw_line IS NOT NULL THEN 'malformed'
        WHEN is_known IS NULL THEN 'unknown_loan'
        WHEN importecuota IS NULL THEN 'no_amount_due'
        WHEN {is_settled} AND fechapagoefectiva IS NULL THEN 'no_effective_date'
        WHEN fechapagoefectiva < paid_out_on THEN 'before_payout'
        WHEN id > first_id THEN 'booked_twice'
        ELSE 'accepted' END"""
    joined = parsed.join(duplicates, F.expr(f"content = {dedup_key}"), "left").join(
        loans, "idcontratos", "left"
    )
    return joined.selectExpr(*parsed.columns, f"{outcome} AS outcome")


def load_extract(
    ledger: Ledger, extract_path: str, root: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Load the classified rows of a CSV extract (a file or directory, with headers) through a Parquet cache.

    The cache is partitioned by outcome: accepted rows, plus a quarantine partition per rejection reason. It
    is keyed by a fingerprint of the extract's files, so an extract is parsed again only when it changes.
    Set ``quoted_line_breaks`` only if fields can span lines: each file is then read by a single task.
    """
    spark = ledger.spark
    cache_key = digest(
        str(extract_path),
        quoted_line_breaks,
        files.fingerprint_files(spark, [str(extract_path)]),
    )
    cache = VersionedFolder(spark, f"{root}/installment_extract/{cache_key}")
    if not cache.current():
        reader = spark.read.schema(_PARSED_SCHEMA).options(
            **CSV_READ_OPTIONS,
            columnNameOfCorruptRecord="raw_line",
            enforceSchema=False,
            multiLine=quoted_line_breaks,
        )
        parsed = materialize(reader.csv(str(extract_path)), "extract")
        with cache.writing() as path:
            classify_rows(parsed, ledger).write.partitionBy("outcome").parquet(path)
    return spark.read.schema(f"{_PARSED_SCHEMA}, outcome STRING").parquet(
        *cache.paths()
    )


def summarize_load(df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts per outcome and due year, to reconcile a load with its source."""
    grouped = df.groupBy("outcome", *aliased_columns(due_year="year(fecha)"))
    return select_report_columns(
        grouped.agg(
            *aliased_columns(
                row_count="count(*)",
                due=total("importecuota"),
                paid=total("importepago"),
            )
        )
    )
