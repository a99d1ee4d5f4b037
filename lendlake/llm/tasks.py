"""Helpers for running Arrow and NumPy code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.storage import files
from lendlake.storage.workspace import new_folder_path

SLICE_SIZE = 4 * 1024 * 1024

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per session."""
    context = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_folder_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` text bytes or list items, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).fill_null(0).to_numpy())
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_size, prepend=-1))
    for start, stop in pairwise([*slice_starts, len(values)]):
        yield values[start:stop]


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each slice from :func:`iter_slices`."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` to ``df`` as columns, replacing existing columns of the same name."""
    nested = df.select(F.struct("*").alias("row"), struct_column.alias("result"))
    added_names = {name.lower() for name in nested.schema["result"].dataType.names}
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_names
    ]
    return nested.select(*passthrough_columns, "result.*")


def broadcast_if_within_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a narrow, materialized DataFrame for broadcast if within ``max_rows``; larger ones use a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` with an explicit shuffle partition count so that AQE cannot coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each batch and the row offsets of its groups.

    The caller must ensure non-null keys and bounded group sizes. When most groups have two or three rows,
    this is much cheaper than ``applyInArrow``, which makes one round trip to Python per group.
    """
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows_per_slice = max(1, len(batch) * SLICE_SIZE // batch.nbytes)
            for start in range(0, len(batch), rows_per_slice):
                chunk = pa.concat_batches(
                    [*pending, batch[start : start + rows_per_slice]]
                )
                offsets = find_run_offsets(chunk[key])
                pending = [chunk[offsets[-2] :]]
                if offsets[-2]:
                    yield func(chunk[: offsets[-2]], offsets[:-1])
        for chunk in pending:
            yield func(chunk, np.array([0, len(chunk)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order_by)
        .mapInArrow(apply, schema)
    )


def find_run_offsets(keys: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal, non-null ``keys``, followed by the total row count."""
    change_indices = (
        pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1]))
        .to_numpy()
        .astype(np.int64)
    )
    return np.concatenate([[0], change_indices + 1, [len(keys)]])
