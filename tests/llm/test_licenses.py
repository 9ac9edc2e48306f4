"""Tests for license detection. The notices are synthetic and do not state this library's terms."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm.licenses import (
    CONFIDENCE_BY_MATCH_TYPE,
    Signature,
    scan_licenses,
    standard_signatures,
)
from spendlake.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    normalized_words,
    make_documents_df,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support.compare import physical_plan, rows_of

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "GPLv2 or the BSD 3-Clause License": ["bsd-3-clause", "gpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "see creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "TOUS DROITS RÉSERVÉS. All rights reserved.": ["all-rights-reserved"],
    "Ich komme mit. Submit licenses to the Apache helicopter.": [],
}


def reference_detections(text):
    """Detect licenses by brute force, applying every rule and checking suppression pairwise."""
    normalized_text = "".join(f" {word}" for word in normalized_words(text))
    detections = [
        (
            normalized_text.count(" ", 0, m.start()),
            normalized_text.count(" ", 0, m.end()) - 1,
            i,
            rule.label,
            confidence,
        )
        for i, rule in enumerate(standard_signatures())
        for confidence in [CONFIDENCE_BY_MATCH_TYPE[rule.kind]]
        for m in re.finditer(
            rf" (?:{rule.pattern.lower()})(?![^ ])", normalized_text, re.ASCII
        )
    ]

    def suppresses(other, detection):
        if other[4] != detection[4]:
            return (
                other[4] > detection[4]
                and other[0] <= detection[1]
                and detection[0] <= other[1]
            )
        if other[:2] == detection[:2]:
            return other[2] < detection[2]
        return other[0] <= detection[0] and detection[1] <= other[1]

    return [
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in sorted(detections)
    ]


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(make_documents_df(spark, NOTICES))
    assert dict(rows_of(scanned_df, "text", "licenses")) == NOTICES


def test_detections_match_reference_without_prefilter(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        " ".join(NOTICES) * 3,
        "under the mit license gpl v3 " * 40,
    ]
    scanned_rows = (
        scan_licenses(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    for row, text in zip(scanned_rows, texts, strict=True):
        assert list(map(tuple, row.detections)) == reference_detections(text)


def test_every_signature_match_contains_its_keywords():
    signatures = standard_signatures()
    assert len(signatures) > 250
    for signature in signatures:

        @settings(max_examples=6, deadline=None, database=None, derandomize=True)
        @given(
            st.from_regex(
                re.compile(signature.pattern.lower(), re.ASCII), fullmatch=True
            )
        )
        def assert_contains_keywords(match):
            assert set() < set(signature.keywords) <= set(match.split(" "))

        assert_contains_keywords()


def test_resolves_overlaps_by_priority_then_containment_then_order(spark):
    signatures = [
        Signature("first", "name", "A b"),
        Signature("twin", "name", "a B"),
        Signature("neighbor", "name", "B c"),
        Signature("strong", "tag", "C d"),
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, ["a b", "a b c", "a b c d", "b"]), signatures
    )
    assert rows_of(scanned_df.orderBy("doc_id"), "licenses", "score") == [
        (["first"], 0.7),
        (["first", "neighbor"], 0.7),
        (["first", "strong"], 0.99),
        ([], 0.0),
    ]


def test_counts_base_license_names_even_when_suppressed(spark, tmp_path):
    long_text = prose(1, 100_000) + " MIT license" * 20_000
    texts = [
        "Lesser General Public License; mit-LICENSE.",
        "mit licenses",
        None,
        long_text,
    ]
    findings_df = license_findings(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert "Exchange" not in physical_plan(findings_df)
    assert rows_of(findings_df) == [
        (0, 6, 2, 1, 4, "gpl,mit", "gpl,lgpl,mit", 0.7),
        (1, 2, 0, None, None, "", "", 0.0),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 140_000, 20_000, 100_000, 139_998, "mit", "mit", 0.7),
    ]


def test_overwrites_output_columns_and_preserves_others(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["GPLv3"]), "score", "words", "row"
    )
    assert rows_of(scan_licenses(docs_df), "score", "words", "row") == [
        (0.9, "words", "row")
    ]
