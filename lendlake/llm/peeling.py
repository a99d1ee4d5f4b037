"""Truncation peeling: build the trie nodes and per-node aggregates for a block of paths in one pass.

A path is an anchor followed by turn digests. A block is a sorted run of distinct paths, so the members
of any node are contiguous. A block also carries the paths immediately before and after it. A node on
either of those paths spans multiple blocks; each block emits partial aggregates for that node, which
sum to its totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.ragged import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
)
from lendlake.llm.tasks import SLICE_SIZE

DIGEST_BYTES = 16
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# ``key`` and ``parent_key`` identify a node and its parent if they span multiple blocks, and are null otherwise.
NODES_SCHEMA = f"""conv_id long, depth long, parent_conv_id long, {", ".join(f"{name} long" for name in SUM_COLUMNS)},
            ends_sha256 string, key binary, parent_key binary"""

_CONVS, _CHILDREN, _LEAVES, _SAVED = range(len(SUM_COLUMNS))


def peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks and yield the trie nodes of each.

    Each row has a ``path``, its neighbours ``before`` and ``after``, and the aggregates of conversations ending there.
    A block ends at a size limit, or wherever a row is not the successor of the previous row.
    """
    for batch in batches:
        paths = batch["path"]
        is_contiguous = (
            pc.equal(batch["before"][1:], paths[:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_full = np.diff(flatten_bytes(paths)[1][1:] // SLICE_SIZE) > 0
        for start, stop in pairwise(
            [0, *np.flatnonzero(~is_contiguous | is_full) + 1, len(batch)]
        ):
            yield build_trie_nodes(batch[start:stop])


def build_trie_nodes(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build the trie nodes on the block's paths as ``NODES_SCHEMA`` rows, with depths counted from the anchor.

    Levels are processed bottom-up. At each depth, the paths that end there are merged with the nodes from
    the level below. Those are truncated by one turn, so neighbours that differed only in that turn are
    grouped together. A node is identified by the first row that passes through it.
    """
    tokens, turn_offsets = flatten_lists(block["tokens"])
    tokens = tokens.to_numpy().astype(np.int64)
    depths = np.diff(turn_offsets)
    prefix_lengths = _common_prefix_lengths(block["path"], block["before"])
    next_prefix_length = _common_prefix_lengths(
        block["path"][-1:], block["after"][-1:]
    )[0]
    terminal_ids = block["conv_id"].to_numpy()
    terminal_sums = np.column_stack([block[name] for name in SUM_COLUMNS])
    by_depth = np.argsort(depths, kind="stable")
    depth_offsets = lengths_to_offsets(np.bincount(depths))

    levels, parents, n_nodes = [], [], 0
    rows = by_depth[:0]
    ids = terminal_ids[:0]
    sums = terminal_sums[:0]
    for depth in range(depths.max(), -1, -1):
        terminal_rows = by_depth[depth_offsets[depth] : depth_offsets[depth + 1]]
        n_children = len(rows)
        sums = np.concatenate([sums, terminal_sums[terminal_rows]])
        # A child shared with an earlier block was already counted there.
        sums[:n_children, _CHILDREN] = prefix_lengths[rows] <= depth
        rows = np.concatenate([rows, terminal_rows])
        ids = np.concatenate([ids, terminal_ids[terminal_rows]])
        order = np.argsort(rows, kind="stable")
        is_node_start = prefix_lengths[rows[order]] < depth
        is_node_start[0] = True
        starts = np.flatnonzero(is_node_start)
        children = rows[:n_children]
        rows = rows[order[starts]]
        ids = np.minimum.reduceat(ids[order], starts)
        sums = np.add.reduceat(sums[order], starts)

        starts_in_block = prefix_lengths[rows] < depth
        in_next_block = np.zeros(len(rows), bool)
        in_next_block[-1] = depth <= next_prefix_length
        sums[(sums[:, _LEAVES] == 0) & ~in_next_block, _LEAVES] = 1
        if depth:
            sums[:, _SAVED] += (sums[:, _CONVS] - starts_in_block) * tokens[
                turn_offsets[rows] + depth - 1
            ]
        parents.append(n_nodes + np.searchsorted(rows, children, "right") - 1)
        levels.append(
            (
                rows,
                np.full(len(rows), depth),
                ids,
                sums,
                ~starts_in_block,
                in_next_block,
            )
        )
        n_nodes += len(rows)

    parent = np.concatenate([*parents, np.full(len(rows), -1)])
    parent = pa.array(parent, mask=parent < 0)
    rows, depth, ids, sums, in_prev_block, in_next_block = map(
        np.concatenate, zip(*levels, strict=True)
    )
    keys = np.full(n_nodes, None, object)
    keys[in_prev_block] = _node_keys(block["path"][0].as_py(), prefix_lengths[0])[
        depth[in_prev_block]
    ]
    keys[in_next_block] = _node_keys(block["path"][-1].as_py(), next_prefix_length)[
        depth[in_next_block]
    ]
    ids = pa.array(ids)
    keys = pa.array(keys, pa.binary())
    return pa.record_batch(
        {
            "conv_id": ids,
            "depth": depth,
            "parent_conv_id": ids.take(parent),
            **dict(zip(SUM_COLUMNS, sums.T, strict=True)),
            "ends_sha256": block["ends_sha256"].take(
                pa.array(rows, mask=depths[rows] != depth)
            ),
            "key": keys,
            "parent_key": keys.take(parent),
        }
    )


def _common_prefix_lengths(paths: pa.Array, other_paths: pa.Array) -> np.ndarray:
    """Return each pair's common prefix length in turns, or -1 if the anchors differ or the other path is null."""
    (left, left_offsets), (right, right_offsets) = flatten_bytes(paths), flatten_bytes(
        other_paths.fill_null(b"")
    )
    sizes = np.minimum(np.diff(left_offsets), np.diff(right_offsets)) // DIGEST_BYTES

    def extract_digests(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return data.view(f"S{DIGEST_BYTES}")[
            concat_ranges(offsets[:-1] // DIGEST_BYTES, sizes)
        ]

    mismatches = np.flatnonzero(
        np.append(
            extract_digests(left, left_offsets)
            != extract_digests(right, right_offsets),
            True,
        )
    )
    starts = lengths_to_offsets(sizes)[:-1]
    return (
        np.minimum(mismatches[np.searchsorted(mismatches, starts)] - starts, sizes) - 1
    )


def _node_keys(path: bytes, max_depth: int) -> np.ndarray:
    """Return a hash key for each node on ``path`` down to ``max_depth``. Keys are stable across blocks."""
    keys = np.empty(max_depth + 1, object)
    hasher = hashlib.sha256()
    for depth in range(max_depth + 1):
        hasher.update(path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES])
        keys[depth] = hasher.digest()
    return keys
