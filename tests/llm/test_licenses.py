"""Tests for license scanning. The modified notices and copyright lines are synthetic test data."""

import textwrap

import pytest

from panelwatch.llm import jobs
from panelwatch.llm.license_templates import TEMPLATES, Template
from panelwatch.llm.licenses import LicenseScanner, scan_licenses

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_dicts,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

SCANNER = LicenseScanner()
MIT_TEXT = TEMPLATES[0].wording


def found(text):
    return [match.license for match in SCANNER.scan(text)]


@pytest.mark.parametrize("n_words", [0, 5, 300])
def test_distinguishes_each_template_from_similar_ones(n_words):
    for template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template.wording.upper(), 60), " * ")
        (match,) = SCANNER.scan(
            f"{generate_text(template, n_words)}\n{comment}\n{generate_text(1, n_words)}"
        )
        assert (match.license, match.form, match.differences) == (
            template.license,
            template.form,
            [],
        )


def test_reports_minor_differences_and_rejects_substantive_changes():
    (match,) = SCANNER.scan(MIT_TEXT.replace("any person", "anybody"))
    assert (match.license, match.differences) == ("MIT", [("any person", "anybody")])
    assert found(MIT_TEXT.replace("hereby granted", "hereby not granted")) == []
    assert found("Licensed under the GNU General Public License, version 7.") == []
    assert found("This is not licensed under the MIT License.") == []
    assert found("Her driving licence gave her permission to visit MIT.") == []


@pytest.mark.parametrize(
    "before",
    [
        "Creo que no.\n",
        "Creo que no. ",
        "No lo sé\r\n",
        "Why not? ",
        "MAIS NON\n *\n * ",
    ],
)
def test_ignores_negation_in_previous_sentence(before):
    assert found(f"{before}All rights reserved.") == ["LicenseRef-All-Rights-Reserved"]
    assert found(f"{before}Licensed under the MIT License.") == ["MIT"]
    assert found(f"{before}SPDX-License-Identifier: MIT") == ["MIT"]


@pytest.mark.parametrize(
    "before",
    ["It is not\n * licensed", "IT IS NOT\nLICENSED", "No. Never", "But not 1.2"],
)
def test_rejects_match_with_negation_in_same_sentence(before):
    assert found(f"{before} under the MIT License.") == []


def test_reports_span_of_each_license_statement():
    text = "Copyright 2020 Nobody. All rights reserved. 日本語 Offered under the MIT licence or under CC BY-SA 4.0."
    spans = [text[match.start : match.end] for match in SCANNER.scan(text)]
    assert spans == [
        "All rights reserved",
        "under the MIT licence",
        "under CC BY-SA 4.0",
    ]


def test_finds_all_licenses_in_long_document(spark):
    templates = [template for template in TEMPLATES if template.form != "notice"] * 5
    text = generate_text(1, 30_000) + "\n".join(
        f"\nPart {generate_text(n, n)}\n{template.wording}"
        for n, template in enumerate(templates)
    )
    (row,) = collect_dicts(scan_licenses(make_documents_df(spark, [(1, text)])))
    assert [match["license"] for match in row["license_matches"]] == [
        template.license for template in templates
    ]
    assert row["licenses"] == sorted({template.license for template in templates})


def test_custom_templates_break_ties_by_order_and_require_cue_word():
    tied_templates = [
        Template(name, "notice", "shared under the garden license")
        for name in ("First", "Second")
    ]
    assert [
        match.license
        for match in LicenseScanner(tied_templates).scan(
            "Shared under the Garden License."
        )
    ] == ["First"]
    with pytest.raises(ValueError, match="cues"):
        LicenseScanner([Template("Odd", "notice", "help yourself")])


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = collect_dicts(
        scan_licenses(odd_docs.withColumn("licenses", odd_docs.doc_id))
    )
    assert [(row["licenses"], row["license_matches"]) for row in rows] == [
        ([], [])
    ] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(rows)
    assert collect_dicts(scan_licenses(no_docs)) == []


def test_job_finds_all_substring_search_matches(spark, large_sample):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    rows = collect_dicts(jobs.license_scan(spark, large_sample))
    actual = {(row["doc_id"], name) for row in rows for name in row["licenses"]}
    texts = read_sample_rows(large_sample)
    expected = {
        (doc_id, name)
        for doc_id, text in texts
        for name, phrase in phrases.items()
        if f"{phrase}." in text
    }
    assert expected and expected <= actual and len(actual) <= 1.03 * len(expected)
