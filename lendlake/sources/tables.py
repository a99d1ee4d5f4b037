"""Read source tables from a Parquet directory, a catalog, or a callable that takes a table name."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.sources.schemas import MEXICAN_TABLES, SCHEMAS
from lendlake.storage import files

Source = str | PathLike | Callable[[str], DataFrame]

LOOKUP_BROADCAST_BYTES = 1024 * 1024
LOOKUP_BROADCAST_FILES = 256


@dataclass(frozen=True)
class Snapshot:
    """A table reader with a version ``id`` that the caller must change whenever the underlying data changes.

    Jobs reuse the output of a previous run only if they can verify that it came from the same data.
    """

    read: Callable[[str], DataFrame]
    id: str | None

    def __call__(self, name: str) -> DataFrame:
        return self.read(name)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    A path source is a directory containing ``<table>.parquet``. A callable source takes the table name
    and returns a DataFrame, for example from ``spark.read.jdbc``, which is then cast to the schema.
    """
    if not callable(source):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    schema = StructType.fromDDL(SCHEMAS[name])
    return source(name).selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def catalog_source(
    spark: SparkSession, namespace: str, snapshot_id: str | None = None
) -> Source:
    """Return a source for a catalog database, such as a JDBC catalog over the lending system. See :class:`Snapshot`."""
    return Snapshot(
        lambda name: spark.table(f"{namespace}.{name}"),
        snapshot_id and f"{namespace}@{snapshot_id}",
    )


def mexican_book(spark: SparkSession, source: Source) -> Source:
    """Return the Mexican loan book, which has its own ID space, as a separate source.

    Status codes are shared with the main source. Missing tables are read as empty and missing columns as null.
    """

    def read_mexican_table(name: str) -> DataFrame:
        physical_name = MEXICAN_TABLES.get(name)
        schema = StructType.fromDDL(SCHEMAS[name])
        if not physical_name:
            return spark.sql(
                f"SELECT {', '.join(f'NULL AS {column}' for column in schema.names)} WHERE false"
            )
        if not callable(source):
            return spark.read.schema(schema).parquet(
                f"{source}/{physical_name}.parquet"
            )
        df = source(physical_name)
        return df.withColumns(
            {column: F.lit(None) for column in schema.names if column not in df.columns}
        )

    parent_id = source_id(spark, source)
    return Snapshot(read_mexican_table, parent_id and f"{parent_id}-MX")


def source_id(spark: SparkSession, source: Source) -> str | None:
    """Return the source's version ID: a directory's file fingerprint, a snapshot's ID, or None for a plain callable."""
    if callable(source):
        return source.id if isinstance(source, Snapshot) else None
    tables = sorted({*SCHEMAS, *MEXICAN_TABLES.values()})
    return digest(
        files.fingerprint_files(spark, [f"{source}/{name}.parquet" for name in tables])
    )


def digest(*values: object) -> str:
    """Return a short, deterministic hash of ``values``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table's input files are small enough; otherwise Spark picks the join strategy."""
    paths = lookup_df.inputFiles()
    if not 0 < len(paths) <= LOOKUP_BROADCAST_FILES:
        return lookup_df
    total_bytes = sum(files.size(lookup_df.sparkSession, path) for path in paths)
    return (
        F.broadcast(lookup_df) if total_bytes <= LOOKUP_BROADCAST_BYTES else lookup_df
    )
