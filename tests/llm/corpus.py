"""Small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

SYLLABLES = {
    "aa": "ka ki ku ta ti na ni mo ro su ha yo".split(),
    "bb": "sch ein ung ber ach keit zu ver lich öst äu en".split(),
    "cc": "ción que ado os ar lla ue ez bo mi ña es".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  a   test,\n\n\n isn't it?  ''s 'LL we'll \n",
    "naïve ÉCOLE İstanbul ΟΔΟΣ straße é J̌ ́x",
    "日本語のテキスト 한국어 текст \U0001f600\U0001f3f3️‍",
    "no break    em 　 wide line \x85 a\x1cb \x1f c\x00d",
    "<|endoftext|> <|startoftext|> 12345 3.14 ½²",
    "x" * 5000 + " " * 300 + "ab" * 3000,
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0. ``lang`` and ``source`` are null unless provided."""
    return spark.createDataFrame(make_document_table(texts, **columns))


def make_document_table(texts: Iterable[str | None], **columns: Sequence) -> pa.Table:
    texts = list(texts)
    data = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [len(text or "") for text in texts],
        **columns,
    }
    return pa.table(
        {
            name: list(data.get(name, [None] * len(texts)))
            for name in DOCUMENTS_SCHEMA.names
        },
        DOCUMENTS_SCHEMA,
    )


def make_embedding_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row, strict=True)) for row in rows],
        EMBEDDINGS_SCHEMA,
    )


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=50)
    return str(folder)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
