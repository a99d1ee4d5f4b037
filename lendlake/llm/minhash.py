"""Word shingling and b-bit MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendlake.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

SYMBOL_DTYPE = np.dtype("<u2")
SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: binary>"

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Text is lower-cased (ASCII only) and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    lengths = np.diff(word_offsets)
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = vocab_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts[:-1], counts, strict=True)
    ]


def compute_signatures(sets: list[np.ndarray], symbols: int) -> np.ndarray:
    """Return the low 16 bits of each set's minimum under each of ``symbols`` permutations; zeros for empty sets."""
    signatures = np.zeros((len(sets), symbols), SYMBOL_DTYPE)
    sizes = np.array([len(shingles) for shingles in sets])
    if not sizes.any():
        return signatures
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    # The values are already hashed, so multiplying by an odd number is an adequate permutation.
    multipliers = (
        mix64(mix64(np.arange(1, symbols + 1, dtype=np.uint64))).astype(np.uint32) | 1
    )
    permuted = np.empty_like(hashes)
    minima = [
        np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    signatures[sizes > 0] = np.transpose(minima).astype(SYMBOL_DTYPE)
    return signatures


def sketch(texts: pa.Array, width: int, symbols: int) -> pa.StructArray:
    """Return each text's shingle count, 128-bit shingle set digest and MinHash signature."""
    sets = shingle_sets(texts, width)
    packed = to_binary_array(
        compute_signatures(sets, symbols).ravel(),
        np.arange(len(sets) + 1) * symbols * SYMBOL_DTYPE.itemsize,
    )
    sizes = pa.array(map(len, sets), pa.int64())
    digests = pa.array(
        (xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets), pa.binary()
    )
    return pa.StructArray.from_arrays(
        [sizes, digests, packed], ["n_shingles", "digest", "signature"]
    )


def count_shared_shingles(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sets from :func:`shingle_sets`. Both must be non-empty."""
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def shared_shingle_upper_bounds(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles each non-empty set shares with any other set, an upper bound on its intersection sizes."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return np.add.reduceat(
        counts[inverse] > 1,
        lengths_to_offsets([len(shingles) for shingles in sets])[:-1],
        dtype=np.int64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
