"""Publish results as dated files, catalog tables and report packs.

Every output is a versioned folder: a new version replaces the previous one only once it is complete,
and reading the folder directly returns only the current rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from lendlake.functions.columns import exprs, literal
from lendlake.policy import Policy
from lendlake.storage import files
from lendlake.storage.versions import VersionedFolder
from lendlake.storage.workspace import run_concurrently

# Maps the write mode names used by finance to Spark save modes.
WRITE_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
DESTINATION_KINDS = ("parquet", "csv", "table", "none")
PACK_MANIFEST = "_pack.json"

# Standard CSV quoting, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With a null marker that never occurs, an empty field reads as null and a quoted one as an empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}


class AlreadyPublishedError(Exception):
    """Raised when the destination already exists and the write mode is ``fail``."""


@dataclass(frozen=True)
class Destination:
    """The output format, location and write mode for a dataset.

    ``folder`` is the root folder for dated files or a table's data files. Omit it for a table
    whose storage is managed by its catalog, such as a database table.
    """

    kind: str = "parquet"
    folder: str | None = None
    table: str | None = None
    mode: str = "replace"

    def __post_init__(self) -> None:
        if self.kind not in DESTINATION_KINDS:
            raise ValueError(
                f"unknown destination {self.kind!r}; choose from {DESTINATION_KINDS}"
            )
        if self.mode not in WRITE_MODES:
            raise ValueError(
                f"unknown write mode {self.mode!r}; choose from {tuple(WRITE_MODES)}"
            )
        if self.kind == "table" and not re.fullmatch(
            r"\w+(\.\w+){0,2}", self.table or ""
        ):
            raise ValueError(
                f"a table destination needs a table name, not {self.table!r}"
            )
        if self.kind in ("parquet", "csv") and not self.folder:
            raise ValueError(f"a {self.kind} destination needs a folder")

    def exists(self, spark: SparkSession, name: str, policy: Policy) -> bool:
        """Return whether output has already been published to this destination."""
        if self.kind == "table":
            return spark.catalog.tableExists(self.table)
        return self.kind != "none" and bool(self._files(spark, name, policy).current())

    def write(self, df: DataFrame, name: str, policy: Policy) -> DataFrame:
        """Write ``df`` and return the destination's resulting contents."""
        spark = df.sparkSession
        keep_existing = self.mode != "replace" and self.exists(spark, name, policy)
        if keep_existing and self.mode == "fail":
            raise AlreadyPublishedError(
                f"{self.table or name} exists and the write mode is 'fail'"
            )
        if self.kind in ("parquet", "csv"):
            writer = df.write.format(self.kind).options(
                **(CSV_OPTIONS if self.kind == "csv" else {})
            )
            self._files(spark, name, policy).publish(
                writer.save, full=not keep_existing
            )
        elif self.kind == "table" and self.folder and not keep_existing:
            with VersionedFolder(
                spark, f"{self.folder}/tables/{self.table}"
            ).writing() as path:
                df.write.saveAsTable(self.table, mode=WRITE_MODES[self.mode], path=path)
        elif self.kind == "table":
            df.write.saveAsTable(self.table, mode=WRITE_MODES[self.mode])
        return self.read(df, name, policy)

    def read(self, source_df: DataFrame, name: str, policy: Policy) -> DataFrame:
        """Read the published data, using ``source_df``'s schema for files. Return ``source_df`` for kind ``none``."""
        spark = source_df.sparkSession
        if self.kind == "none":
            return source_df
        if self.kind == "table":
            return spark.table(self.table)
        paths = self._files(spark, name, policy).paths()
        return (
            _read_csv(source_df, paths)
            if self.kind == "csv"
            else spark.read.schema(source_df.schema).parquet(*paths)
        )

    def _files(self, spark: SparkSession, name: str, policy: Policy) -> VersionedFolder:
        return VersionedFolder(spark, get_dated_folder(self.folder, name, policy))


def get_dated_folder(root: str, name: str, policy: Policy) -> str:
    """Return a dataset's folder for the policy's run date and geography."""
    return f"{root}/{name}/{policy.run_date.isoformat()}_{policy.geography}"


def export_csv(df: DataFrame, folder: str) -> str:
    """Write CSV with a header, one file per task, as a new version of ``folder`` and return its path."""
    return VersionedFolder(df.sparkSession, folder).publish(
        df.write.options(**CSV_OPTIONS).csv
    )


def round_amounts(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every double column half-even and cast it to a fixed-scale decimal for text export."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        exprs(
            **{
                name: f"CAST(bround(`{name}`, {decimals}) AS DECIMAL(38, {decimals}))"
                for name in double_columns
            }
        )
    )


def add_publish_metadata(report_df: DataFrame, policy: Policy) -> DataFrame:
    """Prepend ``run_date`` and ``published_at`` columns to a report."""
    return report_df.selectExpr(
        f"{literal(policy.run_date)} AS run_date",
        "current_timestamp() AS published_at",
        "*",
    )


def publish_pack(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    order_by: Sequence[str],
) -> dict[str, DataFrame]:
    """Write summary reports, keyed by title, as one sorted CSV file each, and return them as stored.

    Only use this for reports whose size depends on the date range, not the number of loans. The reports
    and a manifest of their titles form one version of ``folder``, so they replace the previous pack together.
    """
    subfolders = {
        title: re.sub(r"\W+", "_", title.lower()).strip("_") for title in reports
    }
    titled_reports = {
        title: df.selectExpr(f"{literal(title)} AS title", "*")
        for title, df in reports.items()
    }

    def write_report(title: str, path: str) -> None:
        titled_reports[title].coalesce(1).sortWithinPartitions(*order_by).write.options(
            **CSV_OPTIONS
        ).csv(path)

    def write_pack(path: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(write_report, title, f"{path}/{name}")
                for title, name in subfolders.items()
            ),
        )
        files.write_text(
            spark, f"{path}/{PACK_MANIFEST}", json.dumps(subfolders, indent=2)
        )

    pack_path = VersionedFolder(spark, folder).publish(write_pack)
    return {
        title: _read_csv(titled_reports[title], [f"{pack_path}/{name}"])
        for title, name in subfolders.items()
    }


def _read_csv(source_df: DataFrame, paths: list[str]) -> DataFrame:
    """Read a CSV export using the schema of the DataFrame it was written from."""
    return (
        source_df.sparkSession.read.schema(source_df.schema)
        .options(**CSV_READ_OPTIONS, multiLine="true")
        .csv(paths)
    )
