"""Tests for patience alignment and license scanning. All documents are synthetic."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.license_texts import BSD_2_CLAUSE, MIT, TEMPLATES
from roadtally.llm.licenses import MIN_COVERAGE, LicenseScanner, scan_licenses
from roadtally.llm.patience import align, longest_increasing
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import values

SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)


def scan(text):
    (matches,) = SCANNER([text.encode()]).to_pylist()
    return [
        (match["license"], match["coverage"], text[match["start"] : match["stop"]])
        for match in matches
    ]


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(positions):
    subsequence = [
        position for _, position in longest_increasing(list(enumerate(positions)))
    ]
    longer_candidates = itertools.combinations(positions, len(subsequence) + 1)
    assert subsequence == sorted(subsequence) and all(
        list(seq) != sorted(seq) for seq in longer_candidates
    )


@settings(deadline=None)
@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))
    assert len(align(f"xy{template}z", template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    assert align("B-a-X-a-Y", "aXaYB") == [(2, 0), (4, 1), (6, 2), (8, 3)]


@pytest.mark.parametrize(
    ("license", "wording"), TEMPLATES, ids=[name for name, _ in TEMPLATES]
)
def test_distinguishes_similar_license_templates(license, wording):
    license_text = wording.replace("{", "").replace("}", "")
    matches = scan(
        f"the {generate_text(50, 1)} of the\n{license_text.upper()}\nand {generate_text(50, 2)}"
    )
    assert [match[:2] for match in matches] == [(license, 1)]


def test_detects_edited_license_with_lower_coverage():
    edited = MIT.replace('"Software"', "“Software”").replace(
        "any person", "Jo Example of Nowhere"
    )
    ((license, coverage, passage),) = scan("Café. " + edited.replace("\n", "\n * "))
    assert (license, coverage) == ("MIT", pytest.approx(85 / 87))
    assert passage.startswith("Permission is") and passage.endswith("of the Software")


def test_reports_each_occurrence_of_repeated_license():
    assert [match[:2] for match in scan(f"{BSD_2_CLAUSE} " * 2)] == [
        ("BSD-2-Clause", 1)
    ] * 2
    assert len(scan("All rights reserved. " * 500)) == 500


@pytest.mark.parametrize(
    "text",
    [
        " ".join(sorted(MIT.split())),
        " one two ".join(MIT.split()),
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.1.",
    ],
    ids=["shuffled", "scattered", "other name", "other version"],
)
def test_word_overlap_alone_does_not_match(text):
    assert scan(text) == []


def test_scans_edge_case_documents_without_truncation_or_shuffle(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (1, f"{VERY_LONG_TEXT} Licensed under CC BY-NC 4.0. All rights reserved"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "license", "coverage", "it"
        )
    )
    summary_df = scanned_df.selectExpr(
        "license", "coverage", "size(license_matches) AS matches"
    )
    assert values(summary_df, *summary_df.columns) == [(None, None, 0)] * 7 + [
        ("CC-BY-NC-4.0", 1, 2)
    ]
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and scan_licenses(make_documents_df(spark, [])).isEmpty()
    )
