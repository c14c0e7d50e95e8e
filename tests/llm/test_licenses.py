"""Tests for license detection. All license statements are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from firstlight.llm import queries
from firstlight.llm.license_rules import BASE_PHRASES, RULES
from firstlight.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tests.helpers import get_query_plan
from tests.llm.corpus import collect_multiset, documents, generate_text

SCANNER = LicenseScanner(RULES)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
        ("the GNU Lesser General Public License, version 3", ["lgpl-3.0"]),
        ("GNU Affero General\nPublic Licence", ["agpl"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("https://creativecommons.org/licenses/by-nd/3.0/", ["cc-by-nd"]),
        (
            "Released under the MIT License. All rights reserved.",
            ["mit", "all-rights-reserved"],
        ),
        (
            "Neither the name of Acme nor its staff may be used to endorse it",
            ["bsd-3-clause"],
        ),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("Komm mit, the apache flew by. Submit license plates to acc by noon.", []),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert [
        detection["label"]
        for detection in SCANNER.findings(text.encode())["detections"]
    ] == labels


def test_resolves_overlaps_by_containment_then_priority_then_length():
    outer = Detection(0, 5, "outer", 0.6)
    inner = Detection(1, 3, "inner", 0.9)
    longer = Detection(10, 20, "long", 0.6)
    higher_priority = Detection(19, 21, "sure", 0.9)
    first = Detection(30, 32, "first", 0.7)
    second = Detection(30, 32, "a later rule", 0.7)
    assert resolve_overlaps([inner, outer, longer, higher_priority, first, second]) == [
        outer,
        higher_priority,
        first,
    ]


def test_every_pattern_alternative_contains_rule_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        required = rule.pattern
        while (stripped := re.sub(r"\([^()]*\)", " ", required)) != required:
            required = stripped
        assert all(
            rule.keyword in re.findall(r"\w+", part) for part in required.split("|")
        ), rule


def test_handles_edge_case_rows(spark):
    long_text = f"mit license {generate_text(500_000, 1)} CC-BY-NC"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(None, "É_cc by  MIT\x00LICENSE")] * 2,
    ]
    findings = scan_licenses(documents(spark, rows))
    actual = findings.selectExpr(
        *findings.columns[:5], "score", "array_join(labels, ',')"
    )
    assert collect_multiset(actual) == {
        (1, 0, 0, None, None, 0.0, ""): 1,
        (2, 0, 0, None, None, 0.0, ""): 1,
        (3, 500_005, 2, 0, 500_002, 0.85, "cc-by,cc-by-nc,mit"): 1,
        (None, 5, 1, 3, 3, 0.7, "mit"): 2,
    }
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_scan_finds_all_base_phrases_without_shuffle(spark, sample_dir):
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        lowercase_text = row["text"].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        span = min(starts, default=None), max(starts, default=None)
        expected[row["doc_id"], len(words), len(matches), *span, labels] += 1
    findings = queries.license_scan(spark, sample_dir)
    assert collect_multiset(findings, *findings.columns[:6]) == expected
    assert "Exchange" not in get_query_plan(findings)
