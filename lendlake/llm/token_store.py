"""Token ids stored as ORC files, sorted by document id.

``tokens/`` has one file (shard) per range of document ids. ORC run-length encodes the token ids and
splits each file into stripes that can be read in parallel. Each row group has min/max statistics and
a Bloom filter on the document id, so lookups skip most unrelated data. Each row stores its offset
within its shard and ``shards/`` stores each shard's start offset, so a row's global offset in the
token stream does not depend on which other rows are read.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.ragged import (
    TOKEN_ID_DTYPE,
    CachedWordEncoder,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    split_words,
)
from lendlake.llm.tasks import (
    broadcast_if_within_limit,
    ship_package,
    iter_slices,
    sanitize_text,
)

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start long"

MAX_BROADCAST_SHARDS = 4_000_000
_WORDS_PER_LINE = 256

# Normalizers and pre-tokenizers that never operate across whitespace, as serialized in a tokenizer file.
_LOWERCASE = {"type": "Lowercase"}
_REGEX_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    _LOWERCASE,
    _COLLAPSE_WHITESPACE,
)
_WORD_LEVEL_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _REGEX_SPLIT,
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of parallel reads, and row groups the unit of data skipping."""

    stripe_bytes: int = 32 * 1024 * 1024
    row_group_rows: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.row_group_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.row_group_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str | PathLike,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new store, sorted by ``doc_id``.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file. No special tokens are added, and any that
    appear in the input are encoded as plain text. Null or empty text is stored as just ``end_id``. All
    rows are kept: null ids sort first, and duplicate ids are ordered by text. Other columns are
    ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(
            batches,
            _get_cached_encoder(definition.value),
            end_id,
            TaskContext.get().partitionId(),
        )

    # Range partitioning samples its input, so tokenizing before the shuffle would run the tokenizer twice.
    partitioned = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    texts = partitioned.sortWithinPartitions("doc_id", "text").select(
        "doc_id", sanitize_text().alias("text")
    )
    texts.mapInArrow(encode_shard, TOKENS_SCHEMA).write.options(**layout.options()).orc(
        f"{store_dir}/tokens"
    )

    shard_sizes = (
        _read_token_rows(spark, store_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start"
    ).write.orc(f"{store_dir}/shards")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``token_ids``.

    ``doc_ids``, like any downstream filter on ``doc_id``, is pushed down to the ORC statistics and Bloom
    filters before rows are decoded. A partially written store has no ``shards/``, so reading it fails.
    """
    shards = broadcast_if_within_limit(
        spark.read.schema(SHARDS_SCHEMA).orc(f"{store_dir}/shards"),
        MAX_BROADCAST_SHARDS,
    )
    rows = _read_token_rows(spark, store_dir)
    if doc_ids is not None:
        rows = rows.filter(F.col("doc_id").isin(list(doc_ids)))
    with_shard_start = rows.join(shards, "shard")
    return with_shard_start.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "token_ids"
    )


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word when the tokenizer definition guarantees identical output."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        normalizers = _get_pipeline_steps(config.get("normalizer"), "normalizers")
        splitter, *remaining_steps = _get_pipeline_steps(
            config.get("pre_tokenizer"), "pretokenizers"
        ) or [None]
        self._wordwise = (
            splitter in _WORD_LEVEL_PRE_TOKENIZERS
            and all(step["type"] == "ByteLevel" for step in remaining_steps)
            and all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        self._folds = splitter == _REGEX_SPLIT and _LOWERCASE in normalizers
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._wordwise:
            return self._memo.token_ids(
                *split_words(_pre_normalize_ascii(texts) if self._folds else texts)
            )
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words in space-joined batches (twice as fast as individually), then split the ids by word offset."""
        token_ids, token_counts = [], []
        for batch in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_LINE
        ):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            token_to_word = np.searchsorted(
                word_ends, [start for start, _ in encoding.offsets], "right"
            )
            token_ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            token_counts.append(np.bincount(token_to_word, minlength=len(batch)))
        return to_binary_array(
            np.concatenate(token_ids),
            lengths_to_offsets(np.concatenate(token_counts)) * TOKEN_ID_DTYPE.itemsize,
        )


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _pre_normalize_ascii(texts: pa.Array) -> pa.Array:
    """Rewrite ``Word,`` as ``word ,``, as the tokenizer would, to greatly reduce the number of distinct words.

    Only ASCII followed by ASCII is modified, since a combining accent could change how a character is normalized.
    """
    data, offsets = flatten_bytes(texts)
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_letter_before_ascii = is_letter[:-1] & (data[1:] < 0x80)
    casefolded = data.copy()
    casefolded[:-1] |= is_letter_before_ascii.view(np.uint8) * 0x20
    split_positions = (
        np.flatnonzero(is_letter_before_ascii & ~is_letter[1:] & (data[1:] > ord(" ")))
        + 1
    )
    return to_binary_array(
        np.insert(casefolded, split_positions, ord(" ")),
        offsets + np.searchsorted(split_positions, offsets),
    ).view(pa.string())


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, shard_id: int
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"]):
            token_ids, offsets = flatten_lists(encoder.encode(texts))
            ids_with_eos = np.insert(token_ids.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[: len(texts)],
                    "shard": np.full(len(texts), shard_id, np.int32),
                    "shard_offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids_with_eos
                    ),
                }
            )
            doc_ids = doc_ids[len(texts) :]
            shard_offset = shard_offset + len(ids_with_eos)


def _read_token_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{store_dir}/tokens")
