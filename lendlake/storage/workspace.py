"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendlake.storage.versions import VersionedFolder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_root(spark)}/lendlake/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new output path under the shared folder."""
    return str(out_dir).rstrip("/") if out_dir else new_folder_path(spark, "output")


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``frame`` as Parquet to a path that must not already exist.

    Partitioned output is rebalanced first, so that large partitions are written by many tasks
    and small partitions are not split into many small files.
    """
    output_df = frame.hint("rebalance", *partition_by) if partition_by else frame
    output_df.write.partitionBy(*partition_by).parquet(path)


def store_version(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = (), label: str = "run"
) -> DataFrame:
    """Write ``frame`` as the new version of ``folder``, and return the stored rows."""
    versions = VersionedFolder(frame.sparkSession, folder)
    path = versions.publish(
        lambda staging_path: write_parquet(frame, staging_path, partition_by), label
    )
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, to avoid recomputation or truncate lineage in iterative jobs."""
    path = new_folder_path(frame.sparkSession, label)
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results, propagating any failure."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
