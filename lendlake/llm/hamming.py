"""Multi-index hashing for Hamming-distance search over signatures, with buckets compared in bounded tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.minhash import SYMBOL_DTYPE, mix64
from lendlake.llm.ragged import lengths_to_offsets, flatten_bytes, concat_ranges
from lendlake.llm.tasks import make_sliced_udf
from lendlake.storage.workspace import materialize

# Number of signatures sampled to detect hot keys, and the count in that sample at which a key is hot.
PROBES = 16_384
LARGE_BUCKET_THRESHOLD = 16

_MAX_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class MultiIndex:
    """An index that splits signatures into chunks and tolerates one mismatch per chunk.

    Each chunk has one key per position, formed by omitting the symbol at that position. Two signatures
    share no key in a chunk only if they have at least two mismatches there, so by the pigeonhole principle
    signatures within Hamming distance ``radius`` share at least ``2 * chunks - radius`` keys. Candidate
    pairs beyond the radius are still kept up to a distance of ``radius + margin``.
    """

    chunks: int
    chunk_symbols: int
    radius: int
    margin: int

    def __post_init__(self) -> None:
        if self.chunk_symbols < 2 or not 0 <= self.radius < 2 * self.chunks:
            raise ValueError(
                "chunks need two symbols, and the radius must be below two errors per chunk"
            )

    @classmethod
    def for_similarity(cls, threshold: float, symbols: int = 120) -> MultiIndex:
        """Build an index for MinHash signatures with an expected symbol mismatch rate of ``1 - threshold``.

        The radius is 2.5 standard deviations above the mean distance and the margin adds another 2.5, so a
        pair at the threshold is missed a few times in a million. Uses the longest chunks that allow this.
        """
        tolerance = 2.5 * math.sqrt(symbols * threshold * (1 - threshold))
        radius = math.ceil(symbols * (1 - threshold) + tolerance)
        chunk_sizes = [
            n
            for n in range(2, 9)
            if symbols % n == 0 and radius + tolerance / 2 <= 2 * symbols / n
        ]
        if not chunk_sizes:
            raise ValueError(
                f"a similarity of {threshold} is too low for a multi-index"
            )
        return cls(
            symbols // chunk_sizes[-1], chunk_sizes[-1], radius, math.ceil(tolerance)
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def keys_in_common(self) -> int:
        """Minimum number of keys shared by two signatures within the radius."""
        return 2 * self.chunks - self.radius

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        return flatten_bytes(signatures)[0].view(SYMBOL_DTYPE).reshape(-1, self.symbols)

    def keys(self, signatures: pa.Array) -> pa.ListArray:
        """Return each signature's 64-bit hash keys, one per omitted symbol."""
        positions = np.arange(1, self.symbols + 1, dtype=np.uint64) << np.uint64(
            8 * SYMBOL_DTYPE.itemsize
        )
        symbol_hashes = mix64(mix64(positions | self.matrix(signatures))).reshape(
            -1, self.chunk_symbols
        )
        keys = (
            (symbol_hashes.sum(axis=1, keepdims=True) - symbol_hashes)
            .view(np.int64)
            .ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, self.symbols, dtype=np.int32), keys
        )

    def bucket_sizes(
        self, signatures_df: DataFrame, sample_size: int = PROBES
    ) -> DataFrame:
        """Return each ``doc_id`` and ``key`` with its bucket ``size``, using one shuffle.

        Buckets are counted with a window over the key. Hot keys are salted to avoid skew, and their sizes are
        estimated from a hash-based sample of about ``sample_size`` signatures. Sizes only order the keys, so
        estimates never lose a pair. The hot key list is capped for broadcast; any excess keys are counted exactly.
        """
        step = max(1, math.ceil(signatures_df.count() / sample_size))
        sample_counts = (
            self._entries(signatures_df.filter(f"pmod(xxhash64(doc_id), {step}) = 0"))
            .groupBy("key")
            .count()
        )
        hot_keys = sample_counts.filter(
            f"count >= {LARGE_BUCKET_THRESHOLD}"
        ).selectExpr("key", f"count * {step} AS estimate")
        hot_keys = materialize(
            hot_keys.limit(sample_size * self.symbols // LARGE_BUCKET_THRESHOLD),
            "crowded-keys",
        )
        entries = self._entries(signatures_df).join(
            F.broadcast(hot_keys), "key", "left"
        )
        count_expr = "count(*) OVER (PARTITION BY key, if(estimate IS NULL, 0, doc_id))"
        return entries.selectExpr(
            "doc_id", "key", f"coalesce(estimate, {count_expr}) AS size"
        )

    def shared_keys(
        self, signatures_df: DataFrame, sample_size: int = PROBES
    ) -> DataFrame:
        """Return the ``doc_id`` and lookup ``keys`` of each ``signature`` that may have a match within the radius.

        ``weight`` is the sum of its bucket sizes and is highest at the centre of a cluster. Prefix filtering
        drops each signature's ``keys_in_common - 1`` most frequent keys, which tend to come from boilerplate;
        both sides of a close pair still keep their rarest shared key.
        """
        buckets = (
            self.bucket_sizes(signatures_df, sample_size)
            .filter("size > 1")
            .groupBy("doc_id")
        )
        buckets = buckets.agg(
            F.sum("size").alias("weight"),
            F.expr("sort_array(collect_list((size, key))) AS buckets"),
        )
        prefix_expr = (
            f"slice(buckets.key, 1, size(buckets) - {self.keys_in_common - 1}) AS keys"
        )
        return buckets.filter(f"size(buckets) >= {self.keys_in_common}").selectExpr(
            "doc_id", "weight", prefix_expr
        )

    def close_pairs(
        self, signatures: np.ndarray, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of same-tile ``guest``/``host`` pairs within Hamming distance ``radius + margin``.

        ``tile_offsets`` splits ``batch`` into tiles. Two rows that each have both roles are paired only once.
        """
        is_host, is_guest = (
            batch[role].to_numpy(zero_copy_only=False) for role in ("host", "guest")
        )
        hosts = np.flatnonzero(is_host)
        guests = np.flatnonzero(is_guest)
        host_offsets = np.searchsorted(hosts, tile_offsets)
        tile_ids = np.searchsorted(tile_offsets, guests, "right") - 1
        starts = host_offsets[tile_ids]
        counts = np.diff(host_offsets)[tile_ids]
        split_points = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(counts)[:-1] // _MAX_PAIRS_PER_BATCH)
            )
            + 1
        )
        for idx in np.split(np.arange(len(guests)), split_points):
            left = np.repeat(guests[idx], counts[idx])
            right = hosts[concat_ranges(starts[idx], counts[idx])]
            dedup_mask = (left < right) | ~(is_host[left] & is_guest[right])
            left, right = left[dedup_mask], right[dedup_mask]
            is_close = (
                np.count_nonzero(signatures[left] != signatures[right], axis=1)
                <= self.radius + self.margin
            )
            yield left[is_close], right[is_close]

    def _entries(self, signatures_df: DataFrame) -> DataFrame:
        keys_udf = make_sliced_udf(signatures_df.sparkSession, self.keys, "array<long>")
        return signatures_df.select(
            "doc_id", keys_udf("signature").alias("keys")
        ).selectExpr("doc_id", "explode(keys) AS key")


def salt_expr(group_col: str, num_salts: str) -> str:
    """Return a SQL expression that hashes ``doc_id`` to one of its group's ``num_salts`` salt values."""
    return f"pmod(xxhash64(doc_id, {group_col}), {num_salts})"


def assign_tiles(df: DataFrame, group_col: str) -> DataFrame:
    """Replicate rows across tiles so that each ``guest``/``host`` pair in a group shares exactly one ``tile``.

    Within a group, hosts are salted by ``doc_id`` into ``host_parts`` parts and guests into ``guest_parts``.
    Each combination of a host part and a guest part is one tile. A row can have both roles.
    """
    salt_exprs = (
        f"{salt_expr(group_col, f'{role}_parts')} AS {role}_part"
        for role in ("host", "guest")
    )
    salted_df = df.selectExpr("*", *salt_exprs)
    host_tiles = "sequence(host_part * guest_parts, (host_part + 1) * guest_parts - 1)"
    guest_tiles = "sequence(guest_part, host_parts * guest_parts - 1, guest_parts)"
    tiles_expr = f"array_union(if(host, {host_tiles}, array()), if(guest, {guest_tiles}, array()))"
    return salted_df.selectExpr("*", f"explode({tiles_expr}) AS place").withColumns(
        {
            "tile": F.xxhash64(group_col, "place"),
            "host": F.expr("host AND place DIV guest_parts = host_part"),
            "guest": F.expr("guest AND place % guest_parts = guest_part"),
        }
    )
