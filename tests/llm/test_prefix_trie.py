"""Tests for the prefix trie. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lendlake.llm.prefix_trie import EMPTY_SHA256, build_prefix_trie
from lendlake.operators.ordered import SLICE_ROWS_SETTING
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SMALL_BATCH_CONF = {
    SLICE_ROWS_SETTING: "8",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def digest(*ids: int) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build the expected trie nodes recursively from the root."""
    nodes = []

    def build_subtree(
        conv_ids: list[int], depth: int, parent: int | None
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[
                chats[conv_id][depth] if len(chats[conv_id]) > depth else None
            ].append(conv_id)
        terminal_ids = children.pop(None, [])
        child_totals = [
            build_subtree(child, depth + 1, min(conv_ids))
            for child in children.values()
        ]
        node_savings = (
            (len(conv_ids) - 1) * len(chats[conv_ids[0]][depth - 1][1]) if depth else 0
        )
        totals = sum(leaves for leaves, _ in child_totals) or 1, node_savings + sum(
            saved for _, saved in child_totals
        )
        nodes.append(
            (
                min(conv_ids),
                depth,
                parent,
                len(conv_ids),
                len(children),
                *totals,
                digest(*terminal_ids),
            )
        )
        return totals

    build_subtree(list(chats), 0, None)
    return sorted(nodes)


def generate_random_chats(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("user", "héllo \U0001f600"),
        ("bot", "hi"),
        ("userh", "i"),
    ]
    ids = rng.sample(range(-9000, 9000), count)
    return {
        conv_id: rng.choices(turns, [12, 3, 1, 1], k=rng.randint(0, 7))
        for conv_id in ids
    }


def run_prefix_trie(
    spark, chats: dict[int, list[tuple[str, str]]], **options
) -> list[tuple]:
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in chats], "conv_id long"
    )
    return collect_sorted_rows(
        build_prefix_trie(
            spark.createDataFrame(rows[::-1], TURNS_SCHEMA), conv_ids_df, **options
        )
    )


def test_matches_hand_computed_trie(spark):
    hello = ("user", "hello")
    yes = ("bot", "yes")
    no = ("bot", "no")
    assert run_prefix_trie(
        spark, {10: [hello, yes], 9: [hello, yes], 3: [hello, no], 4: [hello], 2: []}
    ) == [
        (2, 0, None, 5, 1, 2, 18, digest(2)),
        (3, 1, 2, 4, 2, 2, 18, digest(4)),
        (3, 2, 3, 1, 0, 1, 0, digest(3)),
        (9, 2, 3, 2, 0, 1, 3, hashlib.sha256(b"9,10").hexdigest()),
    ]


@pytest.mark.parametrize(
    "session, options",
    [({}, {}), (SMALL_BATCH_CONF, {}), (SMALL_BATCH_CONF, {"band_turns": 3})],
)
def test_matches_reference_across_batch_and_band_sizes(
    spark, settings, session, options
):
    settings(session)
    chats = generate_random_chats(seed=len(session) + len(options), count=400)
    assert run_prefix_trie(spark, chats, **options) == build_reference_trie(chats)


def test_handles_log_containing_every_conversation_prefix(spark, settings):
    settings(SMALL_BATCH_CONF)
    chats = {200 - n: [("user", "x" * turn) for turn in range(n)] for n in range(120)}
    assert run_prefix_trie(spark, chats) == build_reference_trie(chats)


def test_handles_deep_and_heavily_duplicated_conversations(spark):
    deep_df = spark.range(60_000).selectExpr(
        "id % 2 - 2 AS conv_id", "id DIV 2 AS turn", "'u' AS role", "'abc' AS text"
    )
    duplicates_df = spark.range(100_000).selectExpr(
        "id AS conv_id", "0L AS turn", "'u' AS role", "'hi' AS text"
    )
    trie_df = build_prefix_trie(deep_df.union(duplicates_df))
    assert trie_df.count() == 30_002
    assert collect_sorted_rows(trie_df.filter("depth IN (0, 1, 16384, 30000)")) == [
        (-2, 0, None, 100_002, 2, 2, 90_000 + 199_998, EMPTY_SHA256),
        (-2, 1, -2, 2, 1, 1, 90_000, EMPTY_SHA256),
        (-2, 16_384, -2, 2, 1, 1, 3 * (30_001 - 16_384), EMPTY_SHA256),
        (-2, 30_000, -2, 2, 0, 1, 3, digest(-2, -1)),
        (0, 1, -2, 100_000, 0, 1, 199_998, digest(*range(100_000))),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    long_text = "y" * 10_000_000
    rows = [
        (1, None, None, "a"),
        (1, 0, "u", None),
        (2, 5, "", "a"),
        (2, 6, "u", ""),
        (None, 0, "u", "lost"),
    ]
    rows += [
        (3, 0, "u", long_text + "1"),
        (4, 0, "u", long_text + "2"),
        (5, 0, "u", "b"),
        (5, 0, "u", "b"),
    ]
    rows += [(6, 1, "u", "c"), (6, 1, "u", "d"), (7, 1, "u", "d"), (7, 1, "u", "c")]
    colliding_columns = {
        name: F.lit("old")
        for name in (
            "depth",
            "path",
            "place",
            "digest",
            "tokens",
            "row",
            "band",
            "_slice",
        )
    }
    chats = {
        3: [("u", long_text + "1")],
        4: [("u", long_text + "2")],
        5: [("u", "b")] * 2,
    }
    chats |= dict.fromkeys((1, 2), [("", "a"), ("u", "")]) | dict.fromkeys(
        (6, 7), [("u", "c"), ("u", "d")]
    )
    assert collect_sorted_rows(
        build_prefix_trie(
            spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(colliding_columns)
        )
    ) == build_reference_trie(chats)


def test_supports_custom_token_count_expression(spark):
    turns_df = spark.createDataFrame(
        [(n, 0, "user", "three small words") for n in range(3)], TURNS_SCHEMA
    )
    assert collect_sorted_rows(
        build_prefix_trie(turns_df, tokens="size(split(text, ' '))"), "saved_tokens"
    ) == [(6,), (6,)]


def test_handles_empty_input_and_empty_conversation(spark):
    assert run_prefix_trie(spark, {}) == []
    assert run_prefix_trie(spark, {5: []}) == [(5, 0, None, 1, 0, 1, 0, digest(5))]
