"""Weighted source mixing using Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
follows a Poisson distribution with that mean, drawn by inverse transform sampling on a hash of
its id. Sampling is stateless, so task retries are deterministic and increasing a source's weight
never removes its copies. The copies are then shuffled by sorting on a second hash, and
:func:`with_positions` assigns row positions once they have been written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns
from lendlake.llm.tasks import (
    broadcast_if_within_limit,
    ship_package,
    force_repartition,
    expand_struct,
)
from lendlake.operators.ordered import running_sum, scan
from lendlake.storage.workspace import materialize

MAX_BROADCAST_STEPS = 4_000_000
MAX_BROADCAST_FILES = 1_000_000
COPIES_PER_ROW = 256

_DISTRIBUTION_SCHEMA = "struct<fewest: long, steps: array<double>>"


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """Resample and shuffle ``docs`` so that each ``source``'s expected share of ``size`` matches its weight.

    The result has the same columns as ``docs`` and is ``epochs`` times as large. If set, ``copy_column`` holds
    a zero-based copy index and overwrites any column of that name. See :func:`repetition_rates` for
    the weights. Null and empty texts have size 0 but are sampled at their source's rate.
    Rows with the same source and ``doc_id`` get the same copy count, with the text as the fallback
    key for null ids. Empty input gives empty output.
    """
    return replicate(
        docs,
        repetition_rates(docs, weights, temperature, epochs, size),
        seed,
        copy_column,
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "length(text)",
) -> DataFrame:
    """Return the ``size``, target ``share`` and required repetition ``rate`` for each ``source``.

    ``size`` is a SQL expression, such as ``"1"`` to count documents. Weights are relative, and sources
    missing from ``weights`` get weight 0. If ``weights`` is None, each source is weighted by
    ``size ** (1 / temperature)``, which balances large and small sources. Null is treated as a regular
    source. A source of size 0 cannot contribute and gets rate 0.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    source_sizes = docs.groupBy("source").agg(
        F.expr(f"coalesce(sum(double({size})), 0)").alias("size")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = docs.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        weighted = source_sizes.join(source_weights, F.expr("source <=> named"), "left")
    weighted = materialize(
        weighted.selectExpr("source", "size", "if(size > 0, weight, NULL) AS weight"),
        "sources",
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.coalesce(F.try_divide("weight", F.lit(total_weight or 0.0)), F.lit(0.0))
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_size or 0.0), "size"), F.lit(0.0)
    )
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy_column: str | None = None
) -> DataFrame:
    """Replicate and shuffle documents, drawing Poisson copy counts with each ``source``'s ``rate`` as the mean."""
    ship_package(docs.sparkSession)
    distribution = F.arrow_udf(_poisson_distributions, _DISTRIBUTION_SCHEMA)(
        F.col("rate").cast("double")
    )
    cdf_lookup = materialize(
        expand_struct(rates.select("source", "rate"), distribution), "poisson"
    )
    total_steps, max_rate = cdf_lookup.agg(
        F.sum(F.size("steps") + 1), F.max("rate")
    ).first()
    if (total_steps or 0) <= MAX_BROADCAST_STEPS:
        cdf_lookup = F.broadcast(cdf_lookup)

    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    copy_columns = [copy_column] if copy_column else []
    rows = docs.drop(*copy_columns).select(
        F.struct("*").alias("doc"), doc_hash.alias("identity")
    )
    uniform = F.shiftrightunsigned("identity", 11) / 2.0**53
    n_copies = F.col("fewest") + F.size(F.filter("steps", lambda step: step <= uniform))
    sampled = rows.join(cdf_lookup, F.expr("doc.source <=> source")).select(
        "doc", "identity", n_copies.alias("copies")
    )

    batches = sampled.filter("copies > 0").withColumn(
        "first", _explode_range(F.lit(0), F.col("copies"), COPIES_PER_ROW)
    )
    if (max_rate or 0) > COPIES_PER_ROW:
        # Repartition to avoid skew: a small, heavily weighted source would otherwise be exploded in a single task.
        batches = force_repartition(batches, "identity", "first")
    copies = batches.withColumn(
        "copy",
        _explode_range(
            F.col("first"), F.least("copies", F.col("first") + COPIES_PER_ROW)
        ),
    )
    shuffled = copies.withColumn("place", F.xxhash64("identity", "copy")).select(
        "doc", "copy", "place"
    )
    return shuffled.orderBy("place").select(
        "doc.*", *(F.col("copy").alias(name) for name in copy_columns)
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` column following the order in which a single job wrote ``df``'s Parquet files.

    Spark does not guarantee file read order, so trainers use this column to replay or resume an epoch. Only per-file
    row counts are shuffled. Input not read directly from files is first materialized in its current order.
    Filtered rows leave gaps. Empty input gives empty output, and an existing ``position`` column is overwritten.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        rows = df.select(
            F.struct("*").alias("doc"),
            metadata.file_path.alias("file"),
            metadata.row_index.alias("row"),
        )
    except AnalysisException:
        return with_positions(materialize(df, "epoch"))
    row_counts = materialize(
        rows.groupBy("file").agg(*aliased_columns(count="max(row) + 1", epoch="0")),
        "epoch-files",
    )
    # File names start with the task number, which exceeds its zero padding after 99,999, so sort by length first.
    end_offsets = scan(
        row_counts, ["epoch"], ["length(file)", "file"], {"end": running_sum("count")}
    )
    offsets = broadcast_if_within_limit(
        end_offsets.selectExpr("file", "end - count AS start"), MAX_BROADCAST_FILES
    )
    indexed = rows.join(offsets, "file").select(
        F.col("doc").withField("position", F.expr("start + row")).alias("doc")
    )
    return indexed.select("doc.*")


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the CDF thresholds at which the count increments.

    Tails beyond ten standard deviations are truncated, as their probability is below the resolution of a 53-bit draw.
    """
    if mean <= 0:
        return 0, np.empty(0)
    half_width = 10 * math.sqrt(mean) + 15
    min_count = max(0, math.floor(mean - half_width))
    counts = np.arange(min_count + 1, math.ceil(mean + half_width))
    log_mass = np.concatenate([[0], np.cumsum(np.log(mean / counts))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return min_count, cumulative[:-1] / cumulative[-1]


def _poisson_distributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rates in batches:
        min_counts, cdf_steps = zip(
            *map(poisson_steps, rates.fill_null(0).to_pylist()), strict=True
        )
        yield pa.StructArray.from_arrays(
            [pa.array(min_counts), pa.array(cdf_steps)], ["fewest", "steps"]
        )


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return F.explode(F.sequence(start, stop - 1, F.lit(step)))
