from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm.license_rules import RULES, Rule
from lendlake.llm.licenses import (
    BASE_PHRASES,
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from lendlake.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

SCANNER = LicenseScanner(RULES, BASE_PHRASES.items())

STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public\n * License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception": [
        "gpl-2.0-or-later",
        "classpath-exception",
    ],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version": ["gpl-2.0-or-later"],
    "GPLv3, LGPL and the BSD 3-Clause Licence": ["gpl-3.0", "lgpl", "bsd-3-clause"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "cc-by-nc-4.0",
        "all-rights-reserved",
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": [
        "mit"
    ],
    "This is not licensed under the MIT License but released into the public domain.": [
        "public-domain"
    ],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "Er kam mit dem Apache zur Lizenzfeier, and a general public library has rights.": [],
}


def labels(text: str) -> list[str]:
    return [
        detection["label"]
        for detection in SCANNER.scan(pa.array([text]))[0]["detections"].as_py()
    ]


@pytest.mark.parametrize("text", STATEMENTS)
def test_detects_licenses_in_statement(text):
    assert labels(text) == STATEMENTS[text]


def can_match_without_keyword(signature: str) -> bool:
    """Return whether the signature can match text that contains none of its keywords.

    Groups are reduced innermost first. A group requires a keyword if it is not optional and every branch requires one.
    """
    while group := re.search(r"\(\?[:!]([^()]*)\)([?*]|\{0)?", signature):
        requires_keyword = not group[2] and all(
            re.search("[A-Z]", branch) for branch in group[1].split("|")
        )
        signature = (
            signature[: group.start()]
            + ("K" if requires_keyword else "")
            + signature[group.end() :]
        )
    return not all(re.search("[A-Z]", branch) for branch in signature.split("|"))


def test_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    assert can_match_without_keyword("(?:GNU )?license") and can_match_without_keyword(
        "a (?:B|c)"
    )
    assert [
        rule.signature for rule in RULES if can_match_without_keyword(rule.signature)
    ] == []


def test_overlaps_resolve_by_containment_then_priority():
    def get_resolved_labels(*spans: tuple[int, int]) -> list[str]:
        detections = [
            Detection(*span, str(priority), "name", 1)
            for priority, span in enumerate(spans)
        ]
        return [detection.label for detection in resolve_overlaps(detections)]

    assert get_resolved_labels((2, 4), (0, 6)) == ["1"]
    assert get_resolved_labels((2, 6), (0, 4), (5, 9), (9, 10)) == ["0", "3"]
    assert get_resolved_labels((0, 3), (0, 3)) == ["0"]


def brute_force_labels(words: list[str]) -> set[str]:
    """Return the labels found by applying every rule without a prefilter and resolving overlaps pairwise."""
    text = " ".join(words)
    matches = [
        (*match.span(), rule)
        for rule in RULES
        for match in re.finditer(rule.pattern, text)
    ]
    resolved = []
    for start, end, rule in matches:
        is_contained = any(
            a <= start and end <= b and (a, b) != (start, end) for a, b, _ in matches
        )
        if not is_contained and all(end <= a or b <= start for a, b, _ in resolved):
            resolved.append((start, end, rule))
    return {rule.label for _, _, rule in resolved if rule.kind != "denial"}


def test_counts_base_phrases_at_any_position(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *STATEMENTS,
        "cc by cc_BY CC\n\nby écc by cc byé mit licenses",
        "mit",
        "license",
    ]
    texts += [
        " ".join(STATEMENTS),
        f"MIT license {generate_text(1, 300_000)} apache-license",
    ]
    filler_words = set(texts[-1].split()[3:-1])
    result = collect_by_id(
        license_findings(
            spark, write_corpus(tmp_path, documents=make_document_table(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        base_labels = {label for _, label in matches}
        row = result[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(base_labels))
        rule_labels = brute_force_labels(
            words
            if len(words) < 1000
            else [word for word in words if word not in filler_words]
        )
        assert row["labels"] == ",".join(sorted(base_labels | rule_labels))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_handles_custom_rules_duplicate_rows_and_column_name_collisions(spark):
    docs = make_documents_df(
        spark, ["House terms apply"] * 2, doc_id=[None, None]
    ).withColumn("n_words", F.lit("old"))
    result = scan_licenses(docs, [Rule("house", "HOUSE terms")], {})
    assert (
        collect_sorted_rows(result, "n_words", "detections.label")
        == [(3, ["house"])] * 2
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        LicenseScanner([Rule("house", "house terms")], ())
