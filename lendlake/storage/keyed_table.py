"""Upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.columns import is_in, union_by_name
from lendlake.operators.joins import join_per_key
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import write_parquet

# Ranges of consecutive loan ids share a partition. The modulo caps the number of partitions.
LOANS_PER_RANGE = 100_000
LOAN_RANGES = 1024
_LOAN_RANGE = f"int(pmod(loan_id DIV {LOANS_PER_RANGE}, {LOAN_RANGES})) AS loan_range"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated by idempotent batch upserts.

    Each batch commits only its changed rows as a new version, so an interrupted write is never
    partially applied. Reads return the latest row per key. A full snapshot is written every
    ``snapshot_every`` batches, which bounds the number of versions a read has to merge.

    If the key includes ``loan_id``, set ``by_loan_range`` to enable partition pruning in :meth:`rows_of_loans`.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    snapshot_every: int = 16
    by_loan_range: bool = False

    def applied_batches(self) -> list[str]:
        """Return the batch ids in the order they were applied."""
        return self._versions.labels()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = self._versions.paths()
        if not paths:
            return self._no_rows
        stored_df = self._read(paths)
        return (self._newest(stored_df) if len(paths) > 1 else stored_df).select(
            self._no_rows.columns
        )

    def rows_of_loans(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the loans in ``batch_df``, pruning partitions if ``by_loan_range`` is set."""
        paths = self._versions.paths()
        if not paths:
            return self._no_rows
        stored_df = self._read(paths)
        if self.by_loan_range:
            loan_ranges = [
                row.loan_range
                for row in batch_df.selectExpr(_LOAN_RANGE).distinct().collect()
            ]
            stored_df = stored_df.filter(is_in("loan_range", loan_ranges))
        matched_df = join_per_key(
            stored_df, batch_df.select("loan_id").distinct(), ["loan_id"], "left_semi"
        )
        return (self._newest(matched_df) if len(paths) > 1 else matched_df).select(
            self._no_rows.columns
        )

    def upsert(self, batch_id: str | int, df: DataFrame) -> bool:
        """Upsert ``df``, which must have one row per key. Skip an already applied batch and return False."""
        if self._versions.has(str(batch_id)):
            return False
        df = df.to(self._no_rows.schema)
        paths = self._versions.paths()
        snapshot_due = len(paths) >= self.snapshot_every
        if snapshot_due:
            df = self._newest(union_by_name(df, self._read(paths))).select(df.columns)
        with self._versions.writing(
            str(batch_id), full=snapshot_due or not paths
        ) as path:
            if self.by_loan_range:
                write_parquet(
                    df.selectExpr("*", _LOAN_RANGE),
                    path,
                    [*self.partition_by, "loan_range"],
                )
            else:
                write_parquet(df, path, self.partition_by)
        return True

    @cached_property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder)

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{self.schema}>) AS row) WHERE false"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, version STRING" + (
            ", loan_range INT" if self.by_loan_range else ""
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version. Incoming rows have a null version and take precedence."""
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC NULLS FIRST)"
        return df.selectExpr("*", f"{version_rank} AS _age").filter("_age = 1")
