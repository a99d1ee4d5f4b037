"""Queries that run each operator on a full corpus table with its production parameters.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``embeddings.parquet``
(vec_id, embedding, label), ``pages.parquet`` (page_id, url, html) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

import logging
import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.block_search import build_block_index, quantize, search_top_k
from lendlake.llm.bpe import round_trip_texts
from lendlake.llm.embedding_duplicates import find_embedding_duplicates
from lendlake.llm.language import identify_language, train_language_model
from lendlake.llm.lexical_search import rank_documents
from lendlake.llm.licenses import scan_licenses
from lendlake.llm.main_text import extract_main_text
from lendlake.llm.mixing import mix_sources, with_positions
from lendlake.llm.near_duplicates import find_near_duplicates
from lendlake.llm.pii import replace_personal_data
from lendlake.llm.ragged import TOKEN_ID_DTYPE, pack_token_ids
from lendlake.llm.tasks import make_sliced_udf
from lendlake.llm.token_counts import count_tokens
from lendlake.llm.token_store import read_token_store, write_token_store
from lendlake.storage.workspace import materialize, new_folder_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 1024
SURROGATE_KEY_SETTING = "spark.lendlake.surrogateSecret"

_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"
_PUBLIC_SURROGATE_KEY = "lendlake"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret or, if unset, a public default that lets anyone verify a guessed value."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set; surrogates are made with a public key", SURROGATE_KEY_SETTING
    )
    return _PUBLIC_SURROGATE_KEY


def stored_token_checksums(
    spark: SparkSession,
    corpus_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read them back and return each document's start offset and CRC-32."""
    store_dir = out_dir or new_folder_path(spark, "token-store")
    docs = read_corpus_table(spark, corpus_dir, "documents")
    write_token_store(
        docs,
        store_dir,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = make_sliced_udf(spark, _crc32_of_ids, "long")("token_ids")
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def documents_with_surrogates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, and report how much was replaced and of which kinds."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents"), width=5, threshold=0.75
    )


def byte_pair_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return round_trip_texts(
        docs, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        f"octet_length(packed_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def balanced_source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a shuffled epoch where each source's share of characters is proportional to the square root of its size.

    Each row has its ``position`` in the epoch and the ``copy`` number of its document.
    """
    epoch = mix_sources(
        read_corpus_table(spark, corpus_dir, "documents"), copy_column="copy"
    )
    return with_positions(materialize(epoch, "epoch"))


def embedding_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's duplicate links and group within its label, at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(
        read_corpus_table(spark, corpus_dir, "embeddings"), threshold=0.93
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "held_out", F.expr(_HELD_OUT)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 vectors by integer inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_corpus_table(spark, corpus_dir, "embeddings"), scale=1024)
    return search_top_k(
        build_block_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and highest confidence score."""
    return scan_licenses(
        read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, detections.label)), ',') AS labels",
        "coalesce(array_max(concat(phrases.confidence, detections.confidence)), 0D) AS score",
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 10 highest-scoring documents for each benchmark item to find possible benchmark contamination."""
    docs, items = (
        read_corpus_table(spark, corpus_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, k=10)


def document_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    token_counts = count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return token_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def _crc32_of_ids(token_ids: pa.ListArray) -> pa.Array:
    return pa.array(map(zlib.crc32, pack_token_ids(token_ids).to_pylist()), pa.int64())
