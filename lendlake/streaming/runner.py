"""Helpers for streaming source tables and incrementally updating stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendlake.functions.columns import aliased_columns, union_by_name
from lendlake.functions.money import total
from lendlake.sources.schemas import SCHEMAS
from lendlake.storage.keyed_table import KeyedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LiveView:
    """Running streaming queries and a function that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the stored result. If one fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def read_table_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query with a trigger ``interval`` such as '1 minute', or ``availableNow`` if None."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this block, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def add_to_totals(table: KeyedTable, batch_id: int, batch_df: DataFrame) -> bool:
    """Add a batch to the stored totals, upserting only the affected keys. Return False if it was already applied."""
    aggregations = {
        name: total(name) for name in batch_df.columns if name not in table.key
    }
    updated_df = (
        union_by_name(batch_df.selectExpr("*", "true AS is_new"), table.read())
        .groupBy(*table.key)
        .agg(*aliased_columns(touched="bool_or(is_new)", **aggregations))
        .filter("touched")
    )
    return table.upsert(batch_id, updated_df)
