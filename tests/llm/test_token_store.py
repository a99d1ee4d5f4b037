from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.queries import (
    WORD_TOKENIZER,
    stored_token_checksums,
    resolve_tokenizer_path,
)
from lendlake.llm.token_store import (
    OrcLayout,
    TextEncoder,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows, get_sample_data_path


def get_reference_token_ids(
    texts: list[str | None], tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def count_decoded_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by the token file scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_checksums_and_start_offsets_across_multiple_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    sample_texts = pq.read_table(
        f"{get_sample_data_path('sf0.001')}/documents.parquet"
    )["text"].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        generate_text(1, 100_000, "cc"),
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [7 * n - 50 for n in range(len(texts))]
    table = make_document_table(texts, doc_id=doc_ids).take(
        random.Random(0).sample(range(len(texts)), len(texts))
    )
    result_df = stored_token_checksums(
        spark, write_corpus(tmp_path, documents=table), str(tmp_path / "store")
    )

    token_ids = get_reference_token_ids(texts)
    checksums = [zlib.crc32(struct.pack(f"<{len(row)}I", *row)) for row in token_ids]
    assert collect_sorted_rows(result_df) == list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            checksums,
        )
    )
    files = sorted((tmp_path / "store" / "tokens").glob("*.orc"))
    assert len(files) > 4
    assert [
        row for file in files for row in orc.read_table(file)["token_ids"].to_pylist()
    ] == token_ids


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    alphabet = "aAJIsStT '.,<=@[`{1\n\x1c\x7f\x85\u00a0\u0301\u0307\u030c\u0338\u0130\u03a3\u1100\u1161"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    encoder = TextEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    assert [
        [*ids, 1] for ids in encoder.encode(pa.array(texts)).to_pylist()
    ] == get_reference_token_ids(texts)
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


def test_whitespace_preserving_tokenizer_with_null_and_duplicate_doc_ids(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark, ["b  b", "a\n a", "c", "b  b"], doc_id=[5, 5, None, 5]
    ).withColumn("shard", F.lit("mine"))
    write_token_store(
        docs_df,
        str(tmp_path / "store"),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=1,
    )
    stored_rows = collect_sorted_rows(
        read_token_store(spark, str(tmp_path / "store")), "start", "doc_id", "token_ids"
    )
    token_ids = get_reference_token_ids(
        ["c", "a\n a", "b  b", "b  b"], "byte_bpe_50k.json"
    )
    assert stored_rows == list(
        zip(accumulate(map(len, token_ids), initial=0), [None, 5, 5, 5], token_ids)
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, []),
        store_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    assert read_token_store(spark, store_dir).count() == 0
    with pytest.raises(AnalysisException):
        write_token_store(
            make_documents_df(spark, ["late"]),
            store_dir,
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        )


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, settings, tmp_path
):
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    store_dir = str(tmp_path / "store")
    docs_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "repeat(string(xxhash64(id)), 3) AS text"
    )
    write_token_store(
        docs_df,
        store_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        OrcLayout(stripe_bytes=64 * 1024),
    )
    (file,) = (tmp_path / "store" / "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 3 and orc.ORCFile(file).row_index_stride == 1000

    settings({"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 4)})
    assert (
        read_token_store(spark, store_dir)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )
    assert collect_sorted_rows(
        read_token_store(spark, store_dir, [20_002]), "doc_id"
    ) == [(20_002,)]
    assert 0 < count_decoded_rows(read_token_store(spark, store_dir, [20_002])) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_decoded_rows(read_token_store(spark, store_dir, [20_003])) == 0
