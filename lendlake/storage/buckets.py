"""Intermediate tables that preserve their partitioning, so downstream reads avoid another shuffle.

These are native Spark bucketed tables, with one sorted Parquet file per hash bucket of a key. Aggregations,
windows and joins on that key run without a shuffle, even over a union of several such tables.

Skewed keys that are too large for one bucket are stored separately, in numbered slices bucketed by key and slice.
A single write handles both cases: Spark's hash ignores nulls, so a row with a null slice is bucketed by key alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.columns import exprs, literal, is_in, union_by_name
from lendlake.storage import files
from lendlake.storage.workspace import new_folder_path

SLICE = "slice"

# Default slice for rows of a skewed key that have no slice of their own, such as monthly aggregates.
SUMMARY_SLICE = -1

_METADATA_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec: rows are hashed by ``key`` into ``buckets`` buckets, and the skewed ``large_keys`` also by slice."""

    key: str
    buckets: int
    large_keys: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, spark: SparkSession, key: str, large_keys: Sequence[int] = ()
    ) -> BucketLayout:
        """Create a layout with one bucket per shuffle partition of the session."""
        return cls(
            key,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            tuple(sorted(large_keys)),
        )

    @property
    def is_large(self) -> str:
        """SQL predicate that matches rows with a skewed key."""
        return is_in(self.key, self.large_keys)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by key, and also by slice if it has a slice column and the layout has skewed keys.

        Spark skips the shuffle if it knows the data is already partitioned this way.
        """
        slice_columns = [SLICE] if self.large_keys and SLICE in df.columns else []
        return df.repartition(self.buckets, self.key, *slice_columns)

    def write(
        self, partitioned_df: DataFrame, path: str, order: Sequence[str] = ()
    ) -> None:
        """Write data already partitioned by this layout, sorted by key and ``order``. ``path`` must not exist yet."""
        spark = partitioned_df.sparkSession
        slice_expr = SLICE if SLICE in partitioned_df.columns else "NULL"
        output_df = partitioned_df.withColumns(
            exprs(
                **{
                    SLICE: f"IF({self.is_large}, coalesce({slice_expr}, {SUMMARY_SLICE}), NULL)"
                }
            )
        )
        writer = (
            output_df.selectExpr("*", f"{SLICE} IS NOT NULL AS sliced")
            .write.format("parquet")
            .partitionBy("sliced")
        )
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(self.buckets, self.key, SLICE).sortBy(
                self.key, *order
            ).saveAsTable(table_name, path=path)
        files.write_text(
            spark,
            f"{path}/{_METADATA_FILE}",
            json.dumps({**vars(self), "schema": output_df.schema.toDDL()}),
        )

    def materialize(
        self, partitioned_df: DataFrame, label: str, order: Sequence[str] = ()
    ) -> BucketedTable:
        """Write the data to the shared workspace with :meth:`write` and read it back as a bucketed table."""
        path = new_folder_path(partitioned_df.sparkSession, label)
        self.write(partitioned_df, path, order)
        return read_buckets(partitioned_df.sparkSession, path)

    def hold(
        self, partitioned_df: DataFrame, label: str, order: Sequence[str] = ()
    ) -> BucketedTable:
        """Return a table for a single consumer, materializing only skewed keys. See :meth:`BucketedTable.held`."""
        return self.split(partitioned_df).held(label, order)

    def split(self, df: DataFrame) -> BucketedTable:
        """Split ``df`` into rows with non-skewed and skewed keys, without a shuffle."""
        if not self.large_keys:
            return BucketedTable(self, df, None)
        return BucketedTable(
            self,
            df.filter(f"NOT {self.is_large} OR {self.key} IS NULL"),
            df.filter(self.is_large),
        )


@dataclass(frozen=True)
class BucketedTable:
    """A table split into keys that fit in a single bucket (``whole``) and skewed keys (``sliced``), if any."""

    layout: BucketLayout
    whole: DataFrame
    sliced: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame, intended for selective reads."""
        return (
            self.whole
            if self.sliced is None
            else union_by_name(self.whole, self.sliced)
        )

    def held(self, label: str, order: Sequence[str] = ()) -> BucketedTable:
        """Prepare the table for a single consumer. Only skewed keys are read twice, so only their rows are materialized."""
        if self.sliced is None:
            return self
        return replace(
            self, sliced=self.layout.materialize(self.sliced, label, order).sliced
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> BucketedTable:
        """Apply ``transform``, which must preserve partitioning, to the non-skewed and skewed rows."""
        return BucketedTable(
            self.layout,
            transform(self.whole),
            None if self.sliced is None else transform(self.sliced),
        )

    def reduce(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``aggregate``, whose output per key must be bounded, and return the result partitioned by key.

        Non-skewed keys are aggregated without a shuffle. Only the partial aggregates of skewed keys are shuffled.
        """
        if self.sliced is None:
            return aggregate(self.whole)
        return union_by_name(
            aggregate(self.whole),
            aggregate(self.sliced).repartition(self.layout.buckets, self.layout.key),
        )


def read_buckets(spark: SparkSession, path: str) -> BucketedTable:
    """Read the table written to ``path`` by :meth:`BucketLayout.write`, in this session or an earlier one."""
    metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
    layout = BucketLayout(
        metadata["key"], metadata["buckets"], tuple(metadata["large_keys"])
    )

    def read_partition(partition_dir: str, bucket_columns: str) -> DataFrame:
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({metadata['schema']}) USING parquet"
                f" CLUSTERED BY ({bucket_columns}) INTO {layout.buckets} BUCKETS LOCATION {literal(f'{path}/{partition_dir}')}"
            )
            df = spark.table(table_name)
        # Drop the table qualifier from the columns, or Spark won't detect that a union's inputs share the same bucketing.
        return df.toDF(*df.columns)

    sliced_df = (
        read_partition("sliced=true", f"{layout.key}, {SLICE}")
        if layout.large_keys
        else None
    )
    return BucketedTable(layout, read_partition("sliced=false", layout.key), sliced_df)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing requires a catalog entry. The files remain after it is dropped."""
    table_name = f"spark_catalog.default.lendlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
