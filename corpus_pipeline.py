"""Preprocess a document corpus into one shuffled epoch of token ids.

Each stage consumes the full output of the previous one. All but the last preserve their input columns, regardless
of column names. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.bpe import encode_texts
from lendlake.llm.language import identify_language, train_language_model
from lendlake.llm.mixing import mix_sources, with_positions
from lendlake.llm.near_duplicates import drop_near_duplicates
from lendlake.llm.pii import replace_personal_data
from lendlake.llm.queries import (
    BYTE_RANKS,
    read_corpus_table,
    get_surrogate_key,
    resolve_tokenizer_path,
)
from lendlake.storage.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a language identification model trained on the corpus's own labels.

    Drops texts that are null, contain no letters, or are in a language unknown to the model. A null ``lang`` alone
    does not drop a document, and rows with a duplicate ``doc_id`` are evaluated independently. If there are no
    labels to train on, logs a warning and keeps every text that contains a letter.
    """
    model = train_language_model(docs)
    if not model.languages:
        logging.getLogger(__name__).warning(
            "no document has a language label, so none is dropped for its language"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _unpack_other_columns(
        identify_language(_pack_other_columns(docs), model).filter("NOT rejected"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Null texts and texts without words are never duplicates. Rows that share a ``doc_id`` are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts.

    All rows are kept, including those with a null text or a duplicate ``doc_id``.
    """
    masked = replace_personal_data(_pack_other_columns(docs), get_surrogate_key(spark))
    n_chars = F.expr("if(n_replaced > 0, length(text), other.n_chars)")
    return _unpack_other_columns(
        masked.withColumn("other", F.col("other").withField("n_chars", n_chars)), docs
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch that rebalances the sources, treating null as its own source.

    Upsampled copies keep their ``doc_id``. Rows that share a source and ``doc_id`` are sampled equally often,
    and null texts are sampled like any other.
    """
    return mix_sources(docs)


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``token_ids`` and ``position``.

    ``position`` is the zero-based index in the stored order of ``docs``. It distinguishes copies of a
    document and lets a trainer replay or resume the epoch. A null text produces no tokens.
    """
    encoded = encode_texts(with_positions(docs), resolve_tokenizer_path(BYTE_RANKS))
    n_tokens = "bigint(size(token_ids)) AS n_tokens"
    return encoded.selectExpr(
        "doc_id", "lang", "source", n_tokens, "token_ids", "position"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_to_token_ids),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into an ``other`` struct so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").dropFields("text").alias("other"))


def _unpack_other_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse :func:`_pack_other_columns`, restoring the columns of ``docs`` in their original order."""
    return packed_df.select(
        [
            name if name == "text" else F.col("other")[name].alias(name)
            for name in docs.columns
        ]
    )
