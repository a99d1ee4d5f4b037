"""Ragged array helpers for variable-length sequences (words, token ids, bytes) stored in one flat array.

``offsets`` always has one more entry than there are sequences; sequence ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_ID_DTYPE = np.dtype("<i4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive sequences with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items and the list offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def pack_token_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian 32-bit integers."""
    ids, offsets = flatten_lists(token_ids)
    return to_binary_array(
        ids.to_numpy().astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the non-empty words with each text's offsets into them."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


class CachedWordEncoder:
    """Encodes texts to token ids word by word, calling ``encode`` only on cache misses.

    ``encode`` returns each word's ids packed as ``TOKEN_ID_DTYPE``. To stay within ``max_bytes``, the
    cache evicts the most recently added words, since frequent words tend to be seen first. It is
    stored in pages so that growing it never requires a second full copy.
    """

    _SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
    _PAGES = 32

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.BinaryArray],
        max_bytes: int = 64 * 1024 * 1024,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pages: list[pa.RecordBatch] = []

    def token_ids(self, words: pa.Array, word_offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, given the flattened words and each text's offsets into them."""
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            byte_offsets[word_offsets] // TOKEN_ID_DTYPE.itemsize,
            data.view(TOKEN_ID_DTYPE),
        )

    def _recall(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        cached = pa.Table.from_batches(self._pages, self._SCHEMA)
        match_indices = pc.index_in(cached["word"], value_set=distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        id_chunks = cached["ids"].filter(match_indices.is_valid()).chunks
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_indices] = False
        if len(uncached_words := distinct_words.filter(is_miss)):
            id_chunks.append(self._encode(uncached_words))
            self._remember(
                pa.record_batch([uncached_words, id_chunks[-1]], schema=self._SCHEMA)
            )
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return pa.chunked_array(id_chunks, pa.binary()).combine_chunks().take(order)

    def _remember(self, page: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < self._max_bytes / self._PAGES:
            page = pa.concat_batches([self._pages.pop(), page])
        if page.nbytes > self._max_bytes:
            return
        while (
            sum(cached_page.nbytes for cached_page in self._pages) + page.nbytes
            > self._max_bytes
        ):
            self._pages.pop()
        self._pages.append(page)
